"""Tests for URL filtering against brute-force matching of every rule on every URL."""

import random
from fnmatch import fnmatchcase

import pytest

from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows, make_df, collect_rows
from waypulse.llm.queries import URL_RULES, url_verdicts
from waypulse.llm.url_filter import Rule, index_rules, apply_url_rules

PAGES_SCHEMA = "page_id bigint, url string, rule int, token string"


def fits(pattern, host, path):
    host_pattern, slash, rest = pattern.partition("/")
    path_pattern = (slash + rest)[:-1] if rest.endswith("$") else f"{slash}{rest}*"
    return fnmatchcase(path, path_pattern) and (
        not host_pattern or fnmatchcase(f".{host}", f"*.{host_pattern}")
    )


def test_verdicts_match_reference_sql(spark, data_dir):
    assert_same_rows(
        url_verdicts(spark, data_dir), run_reference_sql(data_dir, "url_verdicts")
    )


def test_applies_longest_rule_matching_full_host_labels_and_path_prefix(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/en/123?x#y",
            "www.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        (
            "://É.com/de/\n" + "x" * 100_000,
            "É.com",
            "/de/\n" + "x" * 100_000,
            "com/de/",
            "block",
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts = apply_url_rules(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(i, case[0], 7, "mine") for i, case in enumerate(cases)] * 2,
        ),
        URL_RULES,
    )
    actual = collect_rows(
        verdicts, "page_id", "token", "url", "host", "path", "rule", "verdict"
    )
    assert actual == [
        (i, "mine", *case) for i, case in enumerate(cases) for _ in range(2)
    ]


def test_index_matches_brute_force_with_wildcards_and_anchors(spark):
    rng = random.Random(1)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    patterns = {
        f"{random_string('ab.*', 4)}/{random_string('ab/-*', 5)}{random_string('$', 1)}"
        for _ in range(150)
    }
    rules = [
        Rule(pattern, rng.choice(["allow", "block"])) for pattern in sorted(patterns)
    ]
    addresses = [
        (random_string("ab.", 6), "/" + random_string("ab/-", 7)) for _ in range(1500)
    ]
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"x://{host}{path}") for i, (host, path) in enumerate(addresses)],
    )
    expected_rules = [
        max(
            (rule for rule in rules if fits(rule.pattern, *address)),
            key=lambda rule: rule.precedence,
            default=None,
        )
        for address in addresses
    ]
    assert len(set(expected_rules)) > 20
    assert collect_rows(apply_url_rules(pages, rules), "page_id", "rule") == [
        (i, r and r.pattern) for i, r in enumerate(expected_rules)
    ]


def test_indexes_rule_by_its_rarest_complete_token(spark):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        enumerate(
            ["x://example.org/es/", "x://example.org/en/", "x://example.com/en/"] * 2
        ),
    )
    index = index_rules(
        pages,
        [
            Rule(pattern, "block")
            for pattern in ("example.org/es/", "example.com/en/9", "/a*")
        ],
    )
    assert {token: pattern for token, [(pattern, _)] in index.items()} == {
        "es": "example.org/es/",
        "com": "example.com/en/9",
        "": "/a*",
    }


def test_handles_empty_pages_or_rules_and_rejects_unknown_verdicts(spark):
    assert apply_url_rules(make_df(spark, PAGES_SCHEMA, []), URL_RULES).count() == 0
    assert collect_rows(
        apply_url_rules(make_df(spark, PAGES_SCHEMA, [(None, "x://a/")]), [], "block"),
        "verdict",
    ) == [("block",)]
    with pytest.raises(ValueError):
        Rule("org/", "maybe")
