"""Select the hit that best answers each news search's question, and summarize its article.

Model inputs are deduplicated across searches: each distinct title is scored once per place and question, and each
selected article is summarized once per place. Scoring and summarization are delegated to a model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.operators.keyed import first_per_key, last_per_key
from waypulse.operators.news import NO_CONTENT
from waypulse.operators.skew import salted_join
from waypulse.workspace import materialize

# Keywords that indicate a text is about congestion.
CONGESTION_KEYWORDS = ("congestion", "delays", "jam", "queues", "traffic")

_WORD_CHARS = r"\p{L}\p{M}\p{Nd}"
_RANKING_INPUT_COLUMNS = ["topic", "question", "title"]


class NewsModel(Protocol):
    """Interface for ranking and summarization. Python or external models can be implemented with ``mapInArrow``."""

    def rank(self, hits: DataFrame) -> DataFrame:
        """Add ``relevance`` to ``(topic, question, title)`` rows: higher is better, and null means irrelevant."""

    def summarize(self, articles: DataFrame) -> DataFrame:
        """Add a topic-focused ``summary`` to ``(topic, link, text)`` rows. Each text contains at least one word."""


@dataclass(frozen=True)
class KeywordModel:
    """A deterministic, case-insensitive keyword matching model that needs no network access.

    A text is on topic if it contains every word of the place name and at least one of the ``holdup_words``.
    """

    holdup_words: Sequence[str] = CONGESTION_KEYWORDS
    summary_words: int = 40

    def rank(self, hits: DataFrame) -> DataFrame:
        """Score on-topic titles by the cosine similarity between the title's and the question's word sets."""
        title, question = (
            F.array_distinct(_tokenize(name)) for name in ("title", "question")
        )
        similarity = F.size(F.array_intersect(title, question)) / F.sqrt(
            F.size(title) * F.size(question) + 1
        )
        return hits.withColumn(
            "relevance", F.when(self._closeness(title) == 2, similarity)
        )

    def summarize(self, articles: DataFrame) -> DataFrame:
        """Greedily select the most relevant sentences that fit in ``summary_words``, and join them in article order.

        Off-topic sentences, such as bylines, are skipped unless there are no others, in which case the longest is
        used. If the top sentence exceeds the word limit, it is truncated.
        """

        def score_sentence(sentence: Column, position: Column) -> Column:
            topic_score = self._closeness(_tokenize(sentence))
            word_count = F.size(_tokenize(sentence))
            sort_key = F.struct(
                -topic_score, F.when(topic_score == 0, -word_count).otherwise(position)
            )
            indexed_sentence = F.struct(
                position.alias("position"), sentence.alias("sentence")
            )
            fields = (
                topic_score.alias("closeness"),
                word_count.alias("words"),
                indexed_sentence.alias("placed"),
            )
            return F.struct(sort_key.alias("order"), *fields)

        def append_if_eligible(acc: Column, candidate: Column) -> Column:
            total_words = F.aggregate(
                acc["words"], candidate["words"], lambda total, count: total + count
            )
            is_eligible = (F.size(acc) == 0) | (candidate["closeness"] >= 1) & (
                total_words <= self.summary_words
            )
            return F.when(is_eligible, F.array_append(acc, candidate)).otherwise(acc)

        lines = F.array_distinct(
            F.transform(F.split("text", r"\r?\n"), lambda line: F.trim(line))
        )
        ranked = F.sort_array(
            F.filter(
                F.transform(lines, score_sentence),
                lambda candidate: candidate["words"] > 0,
            )
        )
        selected = F.aggregate("rated", F.slice("rated", 1, 0), append_if_eligible)
        summary = F.array_join(F.sort_array(selected["placed"])["sentence"], " ")
        truncate_pattern = rf"(?s)\A((?:[^{_WORD_CHARS}]*+[{_WORD_CHARS}]++){{{self.summary_words}}}).*?[{_WORD_CHARS}].*"
        return articles.withColumn("rated", ranked).withColumn(
            "summary", F.regexp_replace(summary, truncate_pattern, "$1…")
        )

    def _closeness(self, words: Column) -> Column:
        """Return a topic score from 0 to 2: one point for every place word being present, one for any keyword."""
        place_words = _tokenize("topic")
        keywords = F.lit([word.upper() for word in self.holdup_words])
        mentions_place = (F.size(place_words) > 0) & (
            F.size(F.array_except(place_words, words)) == 0
        )
        return mentions_place.cast("int") + F.arrays_overlap(words, keywords).cast(
            "int"
        )


def summarize_searches(
    searches: DataFrame, articles: DataFrame, model: NewsModel = KeywordModel()
) -> DataFrame:
    """Return each search's best ``title`` and ``link``, the latest article for that link, and its ``summary``.

    These are all null if no hit is relevant. Ties are broken by title and link, so hit order and duplicate hits do
    not affect the result. A null question defaults to the search's place.
    """
    topic = F.coalesce("place", F.lit(""))
    queries = searches.withColumns(
        {"topic": topic, "question": F.coalesce("question", topic)}
    )
    hits = materialize(
        queries.select("search_id", "topic", "question", F.inline("hits")).dropna()
    )
    relevant_titles = (
        model.rank(hits.select(*_RANKING_INPUT_COLUMNS).distinct())
        .select(*_RANKING_INPUT_COLUMNS, "relevance")
        .dropna(subset="relevance")
    )
    scored_hits = salted_join(
        hits, relevant_titles, _RANKING_INPUT_COLUMNS, ["search_id"]
    ).drop("question")
    best_hits = materialize(
        first_per_key(scored_hits, ["search_id"], ["-relevance", "title", "link"])
    )

    topic_links = best_hits.select("topic", "link").distinct()
    latest = last_per_key(
        articles.join(topic_links, "link", "left_semi"),
        ["link"],
        ["fetched_at", "article_id"],
    )
    fetched = materialize(
        salted_join(topic_links, latest, ["link"], ["topic"], keys_from=best_hits)
    )
    non_empty = fetched.filter(F.col("text").rlike(f"[{_WORD_CHARS}]")).select(
        "topic", "link", "text"
    )
    summaries = fetched.join(
        model.summarize(non_empty).select("topic", "link", "summary"),
        ["topic", "link"],
        "left",
    )
    briefs = salted_join(
        best_hits, summaries, ["topic", "link"], ["search_id"], "left"
    ).fillna({"summary": NO_CONTENT})
    results = searches.select("search_id", "place").join(briefs, "search_id", "left")
    return results.select(
        "search_id", "place", "title", "link", "article_id", "summary"
    )


def _tokenize(text: Column | str) -> Column:
    """Split text into uppercase tokens, so that words match all-caps headlines (Straße matches STRASSE)."""
    return F.regexp_extract_all(F.upper(text), F.lit(f"[{_WORD_CHARS}]+"), 0)
