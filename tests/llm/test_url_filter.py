import random

import pytest

from headword.llm.url_filter import UrlFilter
from tests.helpers import make_df, get_physical_plan

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "a.org/": "allow",
    "org/xy": "block",
}


def make_synthetic_urls(seed, count):
    """Yield synthetic labeled URLs. Each host is unique, so the model can only learn from subword features."""
    rng = random.Random(seed)
    for i in range(count):
        blocked = i % 4 == 0
        word = rng.choice(
            ["casino", "pills", "poker"]
            if blocked
            else ["library", "garden", "physics"]
        )
        noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
        host, path = rng.choice([(noise + word, i), (noise, f"{word}-{i}")])
        yield f"https://{host}.example.com/{path}", blocked


@pytest.fixture(scope="module")
def url_filter(spark):
    return UrlFilter.train(
        make_df(
            spark,
            [*make_synthetic_urls(0, 400), (None, True), ("http://x/", None)],
            LABELLED_SCHEMA,
        )
    )


def test_classifies_unseen_urls_by_host_and_path_ngrams(spark, url_filter):
    classified_df = url_filter.judge(
        make_df(spark, make_synthetic_urls(1, 300), LABELLED_SCHEMA)
    )
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified_df.collect())
        >= 297
    )
    assert not any(
        node in get_physical_plan(classified_df) for node in ("Exchange", "Python")
    )


def test_parses_urls_and_applies_rules(spark, url_filter):
    long_path = "/" + "x" * 100_000
    cases = [
        (
            "http://WWW.Example.NET/en/A?q=/#f",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (
            "http://badexample.net/en/casino",
            "badexample.net",
            "/en/casino",
            "net/",
            "block",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("://net" + long_path, "net", long_path, "net/", "block"),
        ("http://a.org/xyz", "a.org", "/xyz", "org/xy", "block"),
        ("http://garden.net?u=http://b.net/", "garden.net", "", None, "allow"),
        ("http://garden.net:80/a\nb#c", "garden.net:80", "/a\nb", None, "allow"),
        ("http://ÉGARDEN.planet/", "Égarden.planet", "/", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("", None, None)],
    ]
    classified_df = url_filter.judge(
        make_df(spark, [case[:1] for case in cases], "url string"), RULES
    )
    assert list(map(tuple, classified_df.drop("score").collect())) == cases


def test_allows_all_urls_when_training_set_is_empty(spark):
    classified_df = UrlFilter.train(make_df(spark, [], LABELLED_SCHEMA)).judge(
        make_df(spark, make_synthetic_urls(2, 4), LABELLED_SCHEMA)
    )
    assert {(row.verdict, row.score) for row in classified_df.collect()} == {
        ("allow", 0.0)
    }


def test_handles_conflicting_column_names_and_empty_input(spark, url_filter):
    schema = "url string, given string, features string, probability string, ngrams string, HOST string"
    pages_df = make_df(spark, [("http://garden.org/", *["theirs"] * 5)], schema)
    assert url_filter.judge(pages_df).first()[1:6] == (*["theirs"] * 4, "garden.org")
    assert url_filter.judge(pages_df.limit(0), RULES).collect() == []
