"""Queries over the recorded news searches."""

from pyspark.sql import DataFrame, SparkSession

from waypulse.models.news_briefs import build_news_briefs
from waypulse.models.news_desk import NewsModel, KeywordModel, summarize_searches
from waypulse.operators import news
from waypulse.sources.datasets import read_table, read_tables


def news_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles and links that the searches returned."""
    return news.extract_search_hits(read_table(spark, data_dir, "provider_responses"))


def news_search_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each search's titles and links, in order, into one string for a ranking model."""
    return news.serialize_search_hits(read_table(spark, data_dir, "provider_responses"))


def article_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest text of every fetched article, whether or not the ranking model selected it."""
    articles = news.get_latest_article_texts(
        read_table(spark, data_dir, "provider_responses")
    )
    return articles.fillna({"article_text": news.NO_CONTENT})


def congestion_news_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title and article text for each link selected by the ranking model."""
    return news.get_selected_articles(read_table(spark, data_dir, "provider_responses"))


def recorded_news_briefs(
    spark: SparkSession, data_dir: str, sentences: int = 2
) -> DataFrame:
    """Select and summarize each recorded search's most relevant hit, using a language model of the articles."""
    responses = read_table(spark, data_dir, "provider_responses")
    return build_news_briefs(
        news.extract_search_hits(responses),
        news.get_latest_article_texts(responses),
        sentences,
    )


def news_ranking_and_summary(
    spark: SparkSession, data_dir: str, model: NewsModel = KeywordModel()
) -> DataFrame:
    """Use ``model`` to select and summarize a relevant article, if any, for each search about a congested location."""
    return summarize_searches(
        *read_tables(spark, data_dir, "news_searches", "news_articles"), model
    )
