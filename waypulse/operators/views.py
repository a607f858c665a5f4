"""Query settings for dashboard panels: log filters, time range and resolution."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.functions.labels import get_label
from waypulse.functions.time import EPOCH, timestamp_literal
from waypulse.operators.log_search import LogFilter, filter_logs
from waypulse.operators.series import STEP, WINDOW, Steps, count_over_time


@dataclass(frozen=True)
class View:
    """A dashboard's filters and time range. Unset filters match everything.

    The ``job``, ``component`` and ``stage`` patterns must match the whole label; ``line`` can match any substring.
    Steps are aligned to ``as_of`` and cover the preceding ``period``. If ``window`` is None, it falls back to ``step``.
    """

    job: str | None = None
    component: str | None = None
    stage: str | None = None
    line: str | None = None
    as_of: datetime | None = None
    period: timedelta | None = None
    step: timedelta = STEP
    window: timedelta | None = WINDOW

    @property
    def steps(self) -> Steps:
        """The range of time steps to evaluate."""
        if self.period is not None and not self.as_of:
            raise ValueError("a period needs as_of, the time at which it ends")
        start = None if self.period is None else self.as_of - self.period
        return Steps(
            start, self.as_of, self.step, self.window or self.step, self.as_of or EPOCH
        )

    @property
    def tests(self) -> LogFilter:
        """The log filter built from this view's label and line patterns."""
        patterns = {"job": self.job, "component": self.component, "stage": self.stage}
        label_patterns = {
            name: pattern for name, pattern in patterns.items() if pattern is not None
        }
        return LogFilter(
            label_patterns=label_patterns,
            line_patterns=[self.line] if self.line else [],
        )

    def select(self, entries: DataFrame) -> DataFrame:
        """Return the log entries that match this view's patterns."""
        return filter_logs(entries, self.tests)

    def in_period(self, entries: DataFrame) -> DataFrame:
        """Return the log entries between the start of the period and ``as_of``, inclusive."""
        entries = (
            entries.filter(F.col("ts") >= timestamp_literal(self.steps.start))
            if self.steps.start
            else entries
        )
        return (
            entries.filter(F.col("ts") <= timestamp_literal(self.as_of))
            if self.as_of
            else entries
        )


def count_by_label(entries: DataFrame, view: View, label: str) -> DataFrame:
    """Count the view's entries per ``label`` value as ``(series, step_ts, entries)``, omitting empty windows."""
    matching_entries = view.select(entries).select(
        "ts", get_label(label).alias("series"), F.lit(1).alias("entries")
    )
    return count_over_time(matching_entries, ["series"], view.steps)


def count_by_request(
    entries: DataFrame, requests: Mapping[str, tuple[View, str]]
) -> DataFrame:
    """Union the :func:`count_by_label` results for each named ``(view, label)`` pair, with its name in ``request``."""
    results = (
        count_by_label(entries, *request).select(F.lit(name), "*")
        for name, request in requests.items()
    )
    return reduce(DataFrame.union, results).toDF(
        "request", "series", "step_ts", "entries"
    )
