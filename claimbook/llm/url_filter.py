"""Allow or block URLs using logistic regression on hashed character n-grams.

Features, gradients and scores use only built-in functions and aggregates. The model is a fixed-size
weight vector embedded as a literal, so classifying any table takes one pass without a shuffle.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.frames import bind, bounded_sample, sanitize_text, with_struct_fields
from claimbook.storage.folders import Scratch

NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 1 << 15

# Resilient gradient descent (Rprop): a weight's step size grows while its gradient keeps its sign.
FIRST_STEP, STEP_GROWTH, STEP_CUT = 0.1, 1.3, 0.5
REG_PARAM = 0.5

# Features are scaled down above this count so hash collisions alone don't block a long URL.
TYPICAL_FEATURE_COUNT = 256

# Site topics used to generate the blocked and allowed seed labels.
BLOCKED_TOPICS = """
    casino poker slots roulette jackpot lottery bets betting gambling
    adult xxx porn escort erotic webcams
    pills viagra cialis steroids
    ads adserver banners tracker tracking clickbait popups
    spam linkfarm backlinks phishing scam payday warez keygen
""".split()
ALLOWED_TOPICS = """
    news journal weather history science physics biology medicine health
    university school library museum archive wiki docs manual forum software
    recipes garden travel music books film football photos family
    council court energy market careers transport housing
    cooking learning hiking reading engineering banking shopping
""".split()


class UrlRule(NamedTuple):
    """A fixed verdict for a host and its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def parse_url_parts(url: Column | str) -> Column:
    """Parse a URL into a struct of ``host`` and ``path``. Both are empty if it has no ``://``.

    The host runs from the first ``://`` to the next ``/``, with ASCII letters lowercased. Both
    fields end at ``?`` or ``#``.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.struct(host.alias("host"), path.alias("path"))


def url_features(parts: Column) -> Column:
    """Return the distinct feature indices of the host and path n-grams, hashed separately.

    Index 0 is reserved for the intercept.
    """

    def hash_field(field: str) -> Column:
        def hash_ngrams(encoded: Column, size: int) -> Column:
            def hash_ngram_at(start: Column) -> Column:
                ngram = F.substr(encoded, start, F.lit(2 * size))
                return F.pmod(F.hash(ngram, F.lit(field)), F.lit(NUM_FEATURES - 1)) + 1

            last_start = F.greatest(F.length(encoded) - 2 * size + 1, F.lit(1))
            return F.transform(
                F.sequence(F.lit(1), last_start, F.lit(2)), hash_ngram_at
            )

        # Fixed-width code units allow constant-time slicing regardless of URL length.
        padded = F.encode(
            F.concat(F.lit("^"), F.lower(parts[field]), F.lit("$")), "UTF-16BE"
        )
        return bind(
            padded,
            lambda encoded: F.concat(
                *(hash_ngrams(encoded, size) for size in NGRAM_SIZES)
            ),
        )

    return F.array_distinct(F.concat(hash_field("host"), hash_field("path")))


def generate_seed_labels(spark: SparkSession) -> DataFrame:
    """Generate a small ``(url, blocked)`` training set for users without labelled data.

    The URLs are synthetic: every topic is combined with every common URL pattern, so the label
    depends only on the topic.
    """
    patterns = (
        "https://www.{0}.example.com/",
        "http://{0}.example.net/en/{1}",
        "https://best-{0}.example.org/de/{1}.html",
        "http://m.{0}-online.example.com/fr/{1}/",
        "https://blog.free-{0}.example.net/es/{1}",
        "http://my{0}.test/index.php",
        "https://{0}24.example.com/shop/{1}",
        "https://site{1}.example.org/{0}/page",
        "http://www.example.net/{1}/top-{0}.html",
        "https://example.com/tag/{0}",
        "http://home.test/{0}-offers/{1}",
    )
    topics = dict.fromkeys(BLOCKED_TOPICS, 1) | dict.fromkeys(ALLOWED_TOPICS, 0)
    rows = [
        f"('{pattern.format(topic, 37 * index + len(pattern))}', {blocked})"
        for index, (topic, blocked) in enumerate(sorted(topics.items()))
        for pattern in patterns
    ]
    return spark.sql(f"VALUES {', '.join(rows)} AS labels(url, blocked)")


def fit_url_model(
    labelled: DataFrame, max_rows: int = 100_000, steps: int = 20
) -> list[float]:
    """Fit weights on a hash-based sample of at most ``max_rows`` ``(url, blocked)`` rows.

    N-gram weights are constrained to be non-negative, so a URL with only unseen n-grams is allowed
    and benign words can't offset blocked ones. Duplicate rows count once and rows with nulls are
    dropped. Empty input yields all-zero weights, which allow every URL.
    """
    valid = labelled.selectExpr("url", "double(boolean(blocked)) AS blocked").dropna()
    sample = bounded_sample(valid, "url", max_rows)
    weights, updates = [0.0] * NUM_FEATURES, {}
    with Scratch(labelled.sparkSession, "url-model") as scratch:
        features = bind(parse_url_parts("url"), url_features).alias("slots")
        examples = scratch.table(sample.select("blocked", features))
        for _ in range(0 if examples.isEmpty() else steps):
            for index, loss_gradient in _compute_gradient(examples, weights).collect():
                gradient = loss_gradient + (REG_PARAM * weights[index] if index else 0)
                previous = updates.get(index, -math.copysign(FIRST_STEP, gradient))
                updates[index] = previous * (
                    STEP_GROWTH if previous * gradient < 0 else -STEP_CUT
                )
                weights[index] += updates[index]
                if index and weights[index] < 0:
                    weights[index], updates[index] = 0.0, updates[index] / STEP_GROWTH
    return weights


def classify_urls(
    pages: DataFrame,
    weights: Sequence[float],
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to every row.

    The longest matching rule applies, with ties broken by list order. If no rule matches, the
    verdict is 'block' when the model's score exceeds the threshold and 'allow' otherwise. A null
    URL, or one without ``://``, is scored as an empty host and path. Duplicate URLs get the same
    result.
    """
    pages = with_struct_fields(pages, parse_url_parts(url_column), ("host", "path"))
    host, path = F.col("host"), F.col("path")
    score = bind(
        url_features(F.struct(host, path)),
        lambda features: _predict_probability(features, weights),
    )
    rule_name = F.lit(None).cast("string")
    verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    if rules:
        rule_name = verdict_by_rule = F.when(F.lit(False), F.lit(""))
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
            matches = F.concat(F.lit("."), host).endswith(
                f".{rule.host}"
            ) & path.startswith(rule.path)
            rule_name = rule_name.when(matches, rule.host + rule.path)
            verdict_by_rule = verdict_by_rule.when(matches, rule.verdict)
        verdict = verdict_by_rule.otherwise(verdict)
    return pages.withColumns({"rule": rule_name, "block_score": score}).withColumn(
        "verdict", verdict
    )


def _compute_gradient(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Compute the logistic loss gradient per observed feature (at most ``NUM_FEATURES`` rows)."""
    return (
        examples.withColumn(
            "error", _predict_probability(F.col("slots"), weights) - F.col("blocked")
        )
        .withColumn("slot", F.explode(F.array_append("slots", 0)))
        .groupBy("slot")
        .agg(
            F.sum(
                F.col("error")
                * F.when(F.col("slot") > 0, _feature_scale("slots")).otherwise(1)
            )
        )
    )


def _feature_scale(features: Column | str) -> Column:
    return F.least(TYPICAL_FEATURE_COUNT / F.size(features), F.lit(1.0))


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    def sum_weights(weight_array: Column) -> Column:
        return F.aggregate(
            features, F.lit(0.0), lambda acc, index: acc + weight_array[index]
        )

    # One string literal is much faster to build and plan than thousands of numeric literals.
    weight_strings = F.split(F.lit(",".join(f"{weight:g}" for weight in weights)), ",")
    log_odds = weights[0] + bind(
        weight_strings.cast("array<double>"), sum_weights
    ) * _feature_scale(features)
    return 1 / (1 + F.exp(-log_odds))
