"""Test URL parsing, rule matching and model predictions. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from claimbook.llm.queries import URL_RULES
from claimbook.llm.url_filter import (
    NUM_FEATURES,
    UrlRule,
    fit_url_model,
    classify_urls,
    generate_seed_labels,
)
from tests.llm.corpus import assert_preserves_columns, get_executed_plan, table
from tests.support.tables import assert_same_rows, collect_tuples

LONG_PATH = "/" + "é😀x" * 50_000

# Each URL with its expected host, path, matching rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (
        "https://WWW.Example.ORG/es/1?q=/#x",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/17#/",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("x://É.com/de/\n?u=http://a.org/", "É.com", "/de/\n", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    (
        "http://poker-casino.example.org/",
        "poker-casino.example.org",
        "/",
        "org/",
        "allow",
    ),
    (
        "http://poker-casino.example.net/",
        "poker-casino.example.net",
        "/",
        None,
        "block",
    ),
    (f"http://a.test{LONG_PATH}", "a.test", LONG_PATH, None, "allow"),
]

HOLDOUT_CONDITION = "pmod(xxhash64(url), 4) = 0"


@pytest.fixture(scope="module")
def weights(spark):
    train_df = generate_seed_labels(spark).filter(f"NOT {HOLDOUT_CONDITION}")
    nulls_df = spark.sql("VALUES (NULL, 1), ('http://a.test/', NULL)")
    return fit_url_model(train_df.union(train_df).union(nulls_df))


def test_url_components_rules_and_verdicts_match_expected_values(spark, weights):
    pages = table(spark, "pages", [(1, case[0]) for case in CASES * 2])
    result = classify_urls(pages, weights, URL_RULES)
    assert not any(node in get_executed_plan(result) for node in ("Python", "Exchange"))
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), CASES * 2)


def test_accuracy_on_held_out_urls(spark, weights):
    result = classify_urls(
        generate_seed_labels(spark).filter(HOLDOUT_CONDITION), weights
    )
    accuracy = F.avg(
        ((F.col("verdict") == "block") == (F.col("blocked") == 1)).cast("int")
    )
    accuracy_by_label = dict(collect_tuples(result.groupBy("blocked").agg(accuracy)))
    assert accuracy_by_label[0] >= 0.85 and accuracy_by_label[1] >= 0.85


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "test", "/ab"), UrlRule("allow", "a.test", "/")]
    result = classify_urls(
        table(spark, "pages", [(1, "http://a.test/ab")]), [0.0] * NUM_FEATURES, rules
    )
    assert collect_tuples(result.select("rule", "verdict")) == [("test/ab", "block")]


def test_preserves_columns_and_handles_empty_input(spark):
    untrained = fit_url_model(generate_seed_labels(spark).limit(0))
    pages = table(spark, "pages", [(1, "http://casino.test/")])
    assert collect_tuples(
        classify_urls(pages, untrained).select("block_score", "verdict")
    ) == [(0.5, "allow")]
    assert_preserves_columns(lambda df: classify_urls(df, untrained, URL_RULES), pages)
