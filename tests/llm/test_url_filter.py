"""Test URL filtering. All URLs are synthetic and use reserved domains."""

import random

import numpy as np
import pytest

from tests.llm.support import generate_random_text, with_conflicting_columns
from tests.support import tuples
from tillwise.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tillwise.session import create_local_dataframe

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        blocked = rng.random() < 0.4
        topic = rng.choice(
            ["casino", "pills", "warez"] if blocked else ["news", "wiki", "docs"]
        )
        site, page = generate_random_text(rng.random(), 2).split()
        url_template = rng.choice(
            ["https://{0}{1}.test/{2}", "http://www.{0}.test/{2}/{1}-7?from=x"]
        )
        yield url_template.format(site, topic, page), blocked


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_labelled_urls(1, 300), (None, True), ("https://a.test/", None)]
    return fit_url_model(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, LABELLED_SCHEMA), "text", "size"
        )
    )


def test_held_out_accuracy(spark, model):
    predictions = classify_urls(
        create_local_dataframe(spark, generate_labelled_urls(2, 500), LABELLED_SCHEMA),
        model,
    ).collect()
    assert sum(row.blocked == (row.verdict == "block") for row in predictions) >= 495
    assert all(0 <= row.block_score <= 1 and row.rule is None for row in predictions)


def test_applies_longest_matching_rule_and_falls_back_to_model(
    spark, model, tiny_batches
):
    rules = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/")]
    rules += [UrlRule("allow", "www.example.com", "/en/"), UrlRule("allow", "tie.test")]
    rules += [UrlRule("block", "tie.test")]
    long_path = "/wiki" * 50_000
    cases = [
        ("http://casino.example.com/", "casino.example.com", "/", "com/", "allow"),
        (
            "x://News.EXAMPLE.com/en/A?b#c",
            "news.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "//://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://xwww.example.com/en/",
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://tie.test/news", "tie.test", "/news", "tie.test/", "block"),
        (
            "http://casino.example.com?to=http://a.com/",
            "casino.example.com",
            "",
            None,
            "block",
        ),
        (
            "http://wiki.example.com:80/en/\n#/",
            "wiki.example.com:80",
            "/en/\n",
            None,
            "allow",
        ),
        ("http://ÉNEWS.test/", "Énews.test", "/", None, "allow"),
        (f"http://a.test{long_path}", "a.test", long_path, None, "allow"),
    ]
    urls_df = create_local_dataframe(
        spark, [case[:1] for case in cases * 2], "url string"
    )
    urls_df = with_conflicting_columns(
        urls_df, "host", "path", "rule", "block_score", "verdict"
    )
    classified_df = classify_urls(urls_df, model, rules)
    assert classified_df.columns == urls_df.columns
    assert (
        tuples(classified_df.select("url", "host", "path", "rule", "verdict"))
        == cases * 2
    )


def test_rule_host_is_case_insensitive(spark, model):
    urls_df = create_local_dataframe(
        spark, [("https://wiki.example.org/A",)], "url string"
    )
    classified_df = classify_urls(
        urls_df, model, [UrlRule("block", "Example.ORG", "/A")]
    )
    assert tuples(classified_df.select("rule", "verdict")) == [
        ("example.org/A", "block")
    ]


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    rows = list(generate_labelled_urls(3, 200))
    original_df = create_local_dataframe(spark, rows, LABELLED_SCHEMA)
    duplicated_df = create_local_dataframe(
        spark, rows[::-1] * 2, LABELLED_SCHEMA
    ).repartition(3)
    original_weights, duplicated_weights = (
        fit_url_model(df, max_examples=20).weights
        for df in (original_df, duplicated_df)
    )
    assert np.array_equal(original_weights, duplicated_weights)
    assert (
        0
        < np.count_nonzero(original_weights)
        < np.count_nonzero(fit_url_model(original_df).weights) / 3
    )


def test_empty_tables_and_missing_urls(spark, model):
    empty_df = create_local_dataframe(spark, [], LABELLED_SCHEMA)
    assert classify_urls(empty_df, model).collect() == []
    urls_df = create_local_dataframe(
        spark, [(None,), ("",), ("example.com/en/",)], "url string"
    )
    classified_df = classify_urls(
        urls_df, fit_url_model(empty_df), [UrlRule("block", "com")]
    )
    assert tuples(classified_df.drop("url")) == [("", "", 0.5, None, "allow")] * 3
