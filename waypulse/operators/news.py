"""Extract news about congested locations: search hits, selected links and article text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.json import json_field, to_json_with_nulls, with_json_variant
from waypulse.operators.answers import get_latest_responses, get_successful_responses
from waypulse.operators.keyed import first_per_key
from waypulse.operators.skew import salted_join

SEARCH_ITEMS_SCHEMA = "array<struct<title: string, link: string>>"
NO_CONTENT = "no content found"
LINK_PATTERN = r"https?://\S+"


def extract_search_hits(responses: DataFrame) -> DataFrame:
    """Return ``(call_id, hit_no, subject, title, link)`` for every hit of every successful search."""
    hits = _parse_searches(responses).select(
        "call_id", "subject", F.posexplode("items").alias("position", "hit")
    )
    return hits.selectExpr(
        "call_id", "position + 1 AS hit_no", "subject", "hit.title", "hit.link"
    )


def serialize_search_hits(responses: DataFrame) -> DataFrame:
    """Serialize each search's hits to a JSON string in rank order, as input for a ranking model."""

    def add_rank(hit: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("rank"),
            hit["title"].alias("title"),
            hit["link"].alias("link"),
        )

    hits_json = to_json_with_nulls(F.transform("items", add_rank)).alias("digest")
    with_hits = _parse_searches(responses).filter(F.size("items") > 0)
    return with_hits.select(
        "call_id", "subject", F.size("items").cast("bigint").alias("hits"), hits_json
    )


def extract_links(df: DataFrame, column: str) -> DataFrame:
    """Replace a text column with one ``link`` row per URL it contains, numbered from 1 in ``link_no``."""
    links = F.posexplode(F.regexp_extract_all(column, F.lit(LINK_PATTERN), 0)).alias(
        "link_no", "link"
    )
    return (
        df.select("*", links).drop(column).withColumn("link_no", F.col("link_no") + 1)
    )


def get_latest_article_texts(responses: DataFrame) -> DataFrame:
    """Return ``(link, article_text)`` from each link's latest successful fetch; the text may be null."""
    articles = with_json_variant(
        get_latest_responses(responses, "article", "subject"), "answer", "body"
    )
    text = json_field("answer", "$.objects[0].text", "string")
    return articles.select(F.col("subject").alias("link"), text.alias("article_text"))


def get_selected_articles(responses: DataFrame) -> DataFrame:
    """Join each link in a ranking response to its title from that subject's searches and to its article text."""
    links = extract_links(
        get_successful_responses(responses, "ranking", "subject"), "body"
    )
    titles = first_per_key(
        extract_search_hits(responses), ["subject", "link"], ["call_id", "hit_no"]
    ).drop("call_id", "hit_no")
    with_titles = salted_join(links, titles, ["subject", "link"], ["call_id"], "left")
    articles = salted_join(
        with_titles,
        get_latest_article_texts(responses),
        ["link"],
        ["call_id"],
        "left",
        keys_from=links,
    )
    text = F.coalesce("article_text", F.lit(NO_CONTENT)).alias("article_text")
    return articles.select("call_id", "link_no", "subject", "link", "title", text)


def _parse_searches(responses: DataFrame) -> DataFrame:
    searches = with_json_variant(
        get_successful_responses(responses, "search", "subject"), "answer", "body"
    )
    return searches.select(
        "call_id",
        "subject",
        json_field("answer", "$.items", SEARCH_ITEMS_SCHEMA).alias("items"),
    )
