"""Select and summarize the most relevant hit of each news search, without a hosted model.

Both steps use unigram language models of the fetched articles. Hits are ranked by query likelihood
with Dirichlet smoothing (Zhai and Lafferty, 2001). Summaries are extractive: they use the sentences
whose words contribute most to the article's KL divergence from the corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.text import strip
from waypulse.operators.keyed import first_per_key
from waypulse.operators.news import NO_CONTENT
from waypulse.operators.skew import salted_join
from waypulse.workspace import materialize, run_concurrently

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
# Dirichlet prior: each hit is smoothed with this many pseudo-counts from the corpus distribution.
_PRIOR_WORDS = 500


def build_news_briefs(
    hits: DataFrame, articles: DataFrame, max_sentences: int = 2
) -> DataFrame:
    """Return the best hit for each search, with its ``relevance`` and a ``summary`` of its article.

    Hits with a fetched article rank above those without. Ties are broken by search result order.
    """
    hits, articles = run_concurrently(
        hits.sparkSession,
        lambda: materialize(hits.filter(F.isnotnull("link"))),
        lambda: materialize(
            articles.filter(F.col("article_text").rlike(_WORD_PATTERN))
        ),
    )
    terms = materialize(_term_counts(articles))
    corpus_word_count = terms.agg(F.sum("count")).first()[0] or 0
    corpus = terms.groupBy("word").agg(
        ((F.sum("count") + 1) / (corpus_word_count + 1)).alias("background")
    )

    best_hits = materialize(
        _select_best_hits(hits, terms, corpus, unseen_word=1 / (corpus_word_count + 1))
    )
    selected_links = best_hits.select("link").distinct()
    selected_terms = salted_join(
        terms.join(selected_links, "link"), corpus, ["word"], ["link"], keys_from=terms
    )
    summaries = _summarize_articles(
        articles.join(selected_links, "link"), selected_terms, max_sentences
    )
    briefs = salted_join(best_hits, summaries, ["link"], ["call_id"], "left").fillna(
        {"summary": NO_CONTENT}
    )
    return briefs.select(
        "call_id", "subject", "hit_no", "title", "link", "relevance", "summary"
    )


def _tokenize(text_col: str) -> Column:
    return F.coalesce(
        F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0), F.array()
    )


def _term_counts(articles: DataFrame) -> DataFrame:
    """Return term frequencies per article as ``(link, word, count, article_words)``."""
    counts = (
        articles.select("link", F.explode(_tokenize("article_text")).alias("word"))
        .groupBy("link", "word")
        .count()
    )
    return counts.withColumn(
        "article_words", F.sum("count").over(Window.partitionBy("link"))
    )


def _select_best_hits(
    hits: DataFrame, terms: DataFrame, corpus: DataFrame, unseen_word: float
) -> DataFrame:
    """For each search, select the hit whose title and article give the highest query likelihood."""
    article_lengths = terms.select("link", "article_words").distinct()
    query_terms = materialize(
        salted_join(hits, article_lengths, ["link"], ["call_id"], "left")
        .withColumn("title_words", _tokenize("title"))
        .withColumn("word", F.explode_outer(_tokenize("subject")))
    )
    term_stats = (
        salted_join(query_terms, corpus, ["word"], ["call_id"], "left")
        .join(terms.drop("article_words"), ["link", "word"], "left")
        .fillna({"count": 0, "article_words": 0, "background": unseen_word})
    )
    term_frequency = F.col("count") + F.size(
        F.filter("title_words", lambda word: word == F.col("word"))
    )
    doc_length = F.col("article_words") + F.size("title_words")
    log_likelihood = F.log(
        (term_frequency + _PRIOR_WORDS * F.col("background"))
        / (doc_length + _PRIOR_WORDS)
    )
    relevance = F.round(
        F.sum(F.when(F.isnotnull("word"), log_likelihood).otherwise(0.0)), 9
    ).alias("relevance")
    scored = term_stats.groupBy(*hits.columns, "article_words").agg(relevance)
    return first_per_key(
        scored, ["call_id"], ["article_words = 0", "-relevance", "hit_no"]
    )


def _summarize_articles(
    articles: DataFrame, terms: DataFrame, max_sentences: int
) -> DataFrame:
    """Summarize each article with its highest-divergence sentences, in their original order."""
    sentences = articles.select(
        "link",
        F.posexplode(F.split("article_text", _SENTENCE_END_PATTERN)).alias(
            "position", "sentence"
        ),
    )
    words = sentences.select(
        "link",
        "position",
        F.explode(F.array_distinct(_tokenize("sentence"))).alias("word"),
    )
    term_probability = F.col("count") / F.col("article_words")
    divergence = F.round(
        F.sum(term_probability * F.log(term_probability / F.col("background"))), 9
    )
    rank_window = Window.partitionBy("link").orderBy(F.desc("divergence"), "position")
    top_sentences = (
        words.join(terms, ["link", "word"])
        .groupBy("link", "position")
        .agg(divergence.alias("divergence"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_sentences)
    )
    ordered_sentences = F.sort_array(
        F.collect_list(F.struct("position", strip("sentence").alias("sentence")))
    )
    summary = F.array_join(ordered_sentences["sentence"], " ").alias("summary")
    return (
        sentences.join(top_sentences, ["link", "position"]).groupBy("link").agg(summary)
    )
