"""Redact provider access keys from request URLs and logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.operators.screening import with_candidate_substrings
from waypulse.operators.skew import salted_join
from waypulse.workspace import materialize

MASK = "****"


def extract_query_parameters(url: Column | str) -> Column:
    """Return the ``name=value`` pairs of a URL's query string, in order and without decoding."""
    return F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&")


def extract_access_keys(url: Column | str) -> Column:
    """Return the distinct non-empty values of a URL's ``key`` parameters."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return F.array_distinct(F.regexp_extract_all(query, F.lit("(?:^|&)key=([^&]+)")))


def masked_url(url: Column | str) -> Column:
    """Return the URL with every occurrence of its own access keys masked, longest key first."""
    by_length = F.transform(
        extract_access_keys(url), lambda key: F.struct(-F.length(key), key.alias("key"))
    )
    return F.aggregate(
        F.sort_array(by_length)["key"],
        url,
        lambda acc, key: F.replace(acc, key, F.lit(MASK)),
    )


def redact_requests(responses: DataFrame) -> DataFrame:
    """Return each call's URL and query parameters with access keys redacted, safe to log and share."""
    safe_params = F.filter(
        extract_query_parameters("url"), lambda parameter: ~parameter.startswith("key=")
    )
    calls = responses.select("call_id", "kind", "url").distinct()
    return calls.select(
        "call_id",
        "kind",
        masked_url("url").alias("masked_url"),
        F.array_join(safe_params, "&").alias("safe_params"),
    )


def get_known_access_keys(responses: DataFrame) -> DataFrame:
    """Return every distinct access ``key`` sent to a provider."""
    return responses.select(
        F.explode(extract_access_keys("url")).alias("key")
    ).distinct()


def redact_leaked_keys(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Return log entries containing any of the distinct ``keys``, with a ``leaks`` count and a ``masked_line``.

    Keys are masked from left to right, preferring the longest match at each position. To scale to any number of
    keys, a Bloom filter prefilters the lines without a shuffle, and only candidate substrings are joined to the keys.
    """
    keys = materialize(keys.selectExpr("binary(key) AS piece"))
    candidates = materialize(with_candidate_substrings(entries, "line", keys))
    matches = salted_join(
        candidates.select("entry_id", F.explode("pieces").alias("piece")),
        keys,
        ["piece"],
        ["entry_id"],
    )
    escaped_key = F.regexp_replace(
        F.col("piece").cast("string"), r"(\p{Punct})", r"\\$1"
    ).alias("quoted")
    longest_first = F.sort_array(
        F.collect_list(F.struct(F.length("piece"), escaped_key)), asc=False
    )
    patterns = matches.groupBy("entry_id").agg(
        F.array_join(longest_first["quoted"], "|").alias("pattern")
    )
    return candidates.join(patterns, "entry_id").select(
        *entries.columns,
        F.regexp_count("line", "pattern").alias("leaks"),
        F.regexp_replace("line", F.col("pattern"), F.lit(MASK)).alias("masked_line"),
    )
