"""Keeping to a provider's rate from several tasks, which cannot talk to each other."""

import math
import threading
import time
from dataclasses import dataclass


@dataclass(frozen=True)
class RateLimit:
    """What one provider allows all tasks together.

    Calls start ``calls_per_second`` apart, and up to ``burst`` unused ones can be made up for. To reach that rate,
    ``in_flight``, the most calls that may await their answers, must be at least the rate times a call's duration.
    """

    calls_per_second: float = 5.0
    burst: int = 0
    in_flight: int = 64

    def __post_init__(self) -> None:
        if self.calls_per_second <= 0 or self.burst < 0 or self.in_flight < 1:
            raise ValueError(
                "a limit needs a positive rate, no negative burst, and room for one call in flight"
            )


class TokenBucket:
    """The share of a limit that belongs to the task numbered ``task`` among ``tasks``.

    Tokens fall due at fixed instants of the clock, and go to the tasks in turn. So tasks that start together, or one
    after the other, or again after a failure, never use the same token, as long as their clocks agree.
    """

    def __init__(self, limit: RateLimit, task: int = 0, tasks: int = 1) -> None:
        self._interval = tasks / limit.calls_per_second
        self._phase = task / limit.calls_per_second
        self._capacity = limit.burst // tasks
        self._next_token = self._upcoming()
        self._lock = threading.Lock()

    def take(self) -> None:
        """Wait for a token. Threads get theirs in the order in which they ask."""
        with self._lock:
            token = max(self._next_token, self._upcoming() - self._capacity)
            self._next_token = token + 1
        time.sleep(max(self._phase + token * self._interval - time.time(), 0.0))

    def _upcoming(self) -> int:
        return math.ceil((time.time() - self._phase) / self._interval)
