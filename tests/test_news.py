"""Tests for news search, link selection and summarization. All headlines and articles are synthetic."""

import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from tests.builders import response
from tests.support import (
    at,
    run_duckdb_query,
    make_df,
    append_parquet_file,
    collect_rows,
    collect_values,
)
from waypulse.models.news_desk import (
    CONGESTION_KEYWORDS,
    KeywordModel,
    summarize_searches,
)
from waypulse.operators.news import (
    NO_CONTENT,
    get_selected_articles,
    serialize_search_hits,
    extract_search_hits,
)
from waypulse.plans.news.queries import news_ranking_and_summary, recorded_news_briefs

DELAY_KEYWORDS = [word.upper() for word in CONGESTION_KEYWORDS]


def search(subject, *hits):
    return response(
        "search",
        {"items": [{"title": title, "link": link} for title, link in hits]},
        subject=subject,
    )


def article(link, text, **overrides):
    return response("article", {"objects": [{"text": text}]}, subject=link, **overrides)


def test_search_hits_preserve_rank_and_nulls(spark):
    searches = [
        response("search", {"items": [{"title": 'é "a"/\n'}, 5]}),
        search("none"),
        response("search", "{"),
    ]
    responses = make_df(spark, "provider_responses", searches * 2)
    assert collect_rows(extract_search_hits(responses), "hit_no", "title", "link") == [
        (1, 'é "a"/\n', None),
        (2, None, None),
    ]
    expected_json = '[{"rank":1,"title":"é \\"a\\"/\\n","link":null},{"rank":2,"title":null,"link":null}]'
    assert collect_values(serialize_search_hits(responses), "digest") == [expected_json]


def test_selected_links_use_first_title_and_latest_text(spark):
    link = "http://n.example/1"
    calls = [
        search("other", ("Other subject", link)),
        search("ring", ("First", link), ("Second", link)),
        article(link, "new", fetched_at=at(minutes=1)),
        article(link, "old"),
        response(
            "ranking",
            f"See {link}\tor {link}. Not HTTP://X or http:// but\n{link}",
            subject="ring",
        ),
    ]
    articles = get_selected_articles(make_df(spark, "provider_responses", calls))
    assert collect_rows(articles, "link_no", "link", "title", "article_text") == [
        (1, link, "First", "new"),
        (2, f"{link}.", None, NO_CONTENT),
        (3, link, "First", "new"),
    ]


def test_brief_selects_relevant_article_and_key_sentences(spark, inputs):
    filler = "It is a day in the town. "
    key_sentences = [
        "A lorry overturned on Ring Road bridge.",
        "Ring Road bridge stays closed while the lorry is lifted.",
    ]
    calls = [
        search(
            "Ring Road closed",
            ("Cake fair", "a"),
            ("Ring Road closed", "unfetched"),
            ("Traffic", "b"),
        ),
        search("Hill Lane", ("Cake", "x"), ("Hill Lane works", "y")),
        search(None, ("Anything", "c"), ("No link", None)),
        article("a", filler * 3 + "The cake fair opens."),
        article("b", f"{filler}{key_sentences[0]}\n{filler * 2}{key_sentences[1]}"),
        article("c", "Short"),
    ]
    append_parquet_file(inputs, "provider_responses", calls)
    assert collect_rows(
        recorded_news_briefs(spark, inputs), "subject", "link", "summary"
    ) == [
        (None, "c", "Short"),
        ("Hill Lane", "y", NO_CONTENT),
        ("Ring Road closed", "b", " ".join(key_sentences)),
    ]


def words(text):
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text or "").upper())


def is_on_topic(text, place):
    return (
        bool(words(place))
        and set(words(place)) <= set(words(text))
        and not set(words(text)).isdisjoint(DELAY_KEYWORDS)
    )


def test_each_search_returns_relevant_title_and_extractive_summary_when_available(
    spark, data_dir
):
    searches = {
        row["search_id"]: row
        for row in run_duckdb_query(data_dir, "FROM news_searches").to_pylist()
    }
    sorted_articles = run_duckdb_query(
        data_dir, "FROM news_articles ORDER BY fetched_at, article_id"
    ).to_pylist()
    latest_by_link = {
        row["link"]: (row["article_id"], row["text"]) for row in sorted_articles
    }
    briefs = collect_rows(news_ranking_and_summary(spark, data_dir))
    assert [brief[0] for brief in briefs] == sorted(searches)
    for search_id, place, title, link, article_id, summary in briefs:
        hits = searches[search_id]["hits"] or []
        relevant_hits = [
            hit for hit in hits if hit["link"] and is_on_topic(hit["title"], place)
        ]
        if not relevant_hits:
            assert title is link is article_id is summary is None
            continue
        latest_id, text = latest_by_link.get(link, (None, None))
        assert {
            "title": title,
            "link": link,
        } in relevant_hits and article_id == latest_id
        if not words(text):
            assert summary == NO_CONTENT
            continue
        assert 1 <= len(words(summary)) <= 40 and not Counter(words(summary)) - Counter(
            words(text)
        )
        assert is_on_topic(summary, place) or not any(
            is_on_topic(line, place) for line in text.split("\n")
        )


def test_title_ranking_uses_question_and_model_is_pluggable(spark):
    class ShortestTitleModel(KeywordModel):
        def rank(self, hits):
            return hits.withColumn("relevance", -F.length("title"))

    titles = [
        "Jam on Weiße Road",
        "WHY DELAYS HIT WEISSE ROAD",
        "Weiße Road jamboree",
        "Jam",
    ]
    hits = [{"title": title, "link": title[:3]} for title in titles] + [
        None,
        {"title": "Why delays: Weiße Road"},
    ]
    search_rows = [
        (1, at(), "weiße road", "why delays", hits),
        (2, at(), "weiße road", None, hits[::-1]),
    ]
    search_rows += [(3, at(), "!", "", hits)]
    texts = {"WHY": "By Ann\nQueues grow.\nWeiße Road has a jam.\nQueues grow."}
    texts["Jam"] = "a, " * 5 + "Weiße Road jam, ab."
    searches = make_df(spark, "news_searches", search_rows)
    articles = make_df(
        spark,
        "news_articles",
        [(i, link, at(), text) for i, (link, text) in enumerate(texts.items())],
    )
    assert collect_rows(
        summarize_searches(searches, articles, KeywordModel(summary_words=8)),
        "search_id",
        "title",
        "summary",
    ) == [
        (1, titles[1], "Queues grow. Weiße Road has a jam."),
        (2, titles[0], "a, a, a, a, a, Weiße Road jam…"),
        (3, None, None),
    ]
    assert (
        collect_values(
            summarize_searches(searches, articles, ShortestTitleModel()), "title"
        )
        == ["Jam"] * 3
    )
