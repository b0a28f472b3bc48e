"""Predefined queries, each applying one corpus operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url), each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    url_filter,
)
from claimbook.llm.additive_model import AdditiveModel
from claimbook.llm.url_filter import UrlRule

QUALITY_THRESHOLD = 0.7
SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Spark config key for the pseudonymization secret, and a public fallback secret for demos.
PII_KEY_SETTING = "spark.claimbook.pii.secret"
DEMO_PII_KEY = "not a secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 25% of document ids held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Train the quality classifier on the labelled ``docs`` that aren't held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return quality_classifier.fit_quality_model(docs, labels)


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Return the word-level vocabulary in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the quality rules.

    The two base rules are derived from the statistics, so the cascade only evaluates the remaining
    rules, and only on texts that pass both.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.STYLE_RULES
    rules = quality_rules.order_rules(rules, quality_rules.profile_rules(docs, rules))
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = quality_rules.too_short(n_words) | quality_rules.too_repetitive(
        n_repeated, n_words
    )
    with_stats = quality_rules.with_text_statistics(docs).withColumn(
        "base_failed", failed
    )
    base_rule = quality_rules.Rule("base", lambda *_: F.col("base_failed"))
    evaluated = quality_rules.apply_cascade(with_stats, [base_rule, *rules])
    return evaluated.select("doc_id", *quality_rules.STATISTICS, "base_failed", "kept")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the number removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of a good label and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_classifier.score_quality(
        docs, train_quality_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model fit on the seed labels."""
    weights = url_filter.fit_url_model(url_filter.generate_seed_labels(spark))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(pages, weights, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by row count and source mix."""
    text = F.coalesce("text", F.lit(""))
    keys = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
    )
    return sharding.assign_shards(keys, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates. For real data, set a secret key in the session config."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = pii.pseudonymize(
        docs, spark.conf.get(PII_KEY_SETTING, DEMO_PII_KEY).encode()
    )
    return replaced.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fit on the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.filter(~held_out()))
    predicted = language_id.identify_language(docs, model)
    return predicted.select(
        "doc_id", held_out().alias("held_out"), *language_id.OUTPUT_COLUMNS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard similarity 0.8 on word 5-grams."""
    return jaccard_join.similarity_classes(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, vocabulary(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.expr(
            "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
