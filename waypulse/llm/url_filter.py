"""Allow or block URLs by pattern rules, each indexed under its rarest literal token.

Each URL's tokens are looked up in the index, and only the few candidate rules have their regexes evaluated. The cost
per URL is therefore nearly independent of the number of rules, and pages are evaluated without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache, cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.workspace import unique_name

VERDICTS = ("allow", "block")
# Limit on the total length of all patterns, because every task holds the index in memory.
MAX_RULE_CHARACTERS = 32 * 1024 * 1024

_TOKEN_PATTERN = "[A-Za-z0-9]+"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Index key for rules without a literal token. It is looked up for every URL.
_CATCH_ALL_TOKEN = ""


@dataclass(frozen=True)
class Rule:
    """A URL ``pattern``, such as ``example.org/en/``, and the verdict for matching URLs.

    The part before the first slash matches a host and its subdomains, or any host if empty. The rest is a
    case-sensitive path prefix. ``*`` matches any characters, and a trailing ``$`` anchors to the end of the path.
    """

    pattern: str
    verdict: str

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}, not {self.verdict!r}")

    @property
    def precedence(self) -> tuple[int, bool, str]:
        """The sort key for matching rules. The highest wins: longest pattern first, then block over allow."""
        return len(self.pattern), self.verdict == "block", self.pattern

    def tokens(self) -> list[str]:
        """Return the full tokens every matching URL contains. Those next to a wildcard or open end may be partial."""
        full_token_regex = rf"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"
        return [
            token
            for glob in self._globs()
            for token in re.findall(full_token_regex, glob)
        ]

    def fits(self, host: str, path: str) -> bool:
        """Return whether the rule matches ``host`` (already lowercased) and ``path``."""
        host_regex, path_regex = self._expressions
        return bool(path_regex.fullmatch(path) and host_regex.fullmatch(f".{host}"))

    def _globs(self) -> tuple[str, str]:
        host, slash, path = self.pattern.partition("/")
        path = slash + path
        return f"*.{host.encode().lower().decode()}" if host else "*", (
            path[:-1] if path.endswith("$") else f"{path}*"
        )

    @cached_property
    def _expressions(self) -> tuple[re.Pattern, ...]:
        return tuple(map(_compile_glob, self._globs()))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (after the first ``://``, ASCII-lowercased) and ``path`` from ``url``; both are empty if missing."""
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    lower_host = F.translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return pages.withColumns({"host": lower_host, "path": path})


def index_rules(
    pages: DataFrame, rules: Sequence[Rule]
) -> dict[str, list[tuple[str, str]]]:
    """Index each rule's ``(pattern, verdict)`` under its token that occurs in the fewest URLs in ``pages``."""
    if sum(len(rule.pattern) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(
            f"the rules have more than {MAX_RULE_CHARACTERS} characters; apply them in several passes"
        )
    tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens()}), pa.string()
    )
    rule_tokens = pages.sparkSession.createDataFrame(pa.table({"token": tokens}))
    distinct_tokens = F.array_distinct(
        F.regexp_extract_all(F.concat("host", "path"), F.lit(_TOKEN_PATTERN), 0)
    )
    url_tokens = with_host_and_path(pages.select("url")).select(
        F.explode(distinct_tokens).alias("token")
    )
    frequency = dict(
        url_tokens.join(F.broadcast(rule_tokens), "token")
        .groupBy("token")
        .count()
        .collect()
    )
    index = defaultdict(list)
    for rule in rules:
        rarest_token = min(
            rule.tokens(),
            key=lambda token: frequency.get(token, 0),
            default=_CATCH_ALL_TOKEN,
        )
        index[rarest_token].append((rule.pattern, rule.verdict))
    return dict(index)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its highest-precedence matching ``rule`` and the ``verdict``.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has no ``://`` gets an
    empty host and path. Duplicate rows are preserved, and empty input returns no rows. Existing columns with these
    four names are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"a verdict is one of {VERDICTS}, not {default!r}")
    index = pages.sparkSession.sparkContext.broadcast(index_rules(pages, rules))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_cached_rule = cache(Rule)

        def evaluate_url(host: str, path: str) -> tuple[str | None, str]:
            tokens = {_CATCH_ALL_TOKEN, *re.findall(_TOKEN_PATTERN, host + path)}
            candidates = (
                get_cached_rule(*rule)
                for token in tokens
                for rule in index.value.get(token, ())
            )
            matches = [rule for rule in candidates if rule.fits(host, path)]
            return (
                astuple(max(matches, key=lambda rule: rule.precedence))
                if matches
                else (None, default)
            )

        for hosts, paths in batches:
            verdicts = list(map(evaluate_url, hosts.to_pylist(), paths.to_pylist()))
            yield pa.array(
                verdicts, pa.struct({"rule": pa.string(), "verdict": pa.string()})
            )

    match_col = unique_name("winner")
    evaluated = with_host_and_path(pages).withColumn(
        match_col, match_rules("host", "path")
    )
    return evaluated.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": F.col(match_col)["verdict"]}
    ).drop(match_col)


def _compile_glob(glob: str) -> re.Pattern:
    """Compile a glob to a regex, matching inner literals in atomic groups to prevent catastrophic backtracking."""
    first, *rest = map(re.escape, glob.split("*"))
    inner = "".join(f"(?>.*?{literal})" for literal in rest[:-1])
    return re.compile(f"{first}{inner}.*{rest[-1]}" if rest else first, re.DOTALL)
