"""Test the additive model, its features and its accuracy on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimbook.llm import additive_model, queries
from claimbook.llm.quality_classifier import (
    FEATURES,
    UNTRAINED_SCORE,
    fit_quality_model,
    score_quality,
    text_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    generate_text,
    table,
    write_corpus,
)
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_tuples,
)

# Every third text is deliberately degraded and labelled as low quality.
ROWS = [
    (n, generate_text(n) if n % 3 else generate_text(n, 6).upper() * 9)
    for n in range(150)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(150)]


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return np.mean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:])

    baseline, pairwise = (
        additive_model.fit(features[:2_000], labels[:2_000], pairs=n) for n in (0, 1)
    )
    assert list(pairwise.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert accuracy(baseline) < 0.6 and accuracy(pairwise) > 0.95


def test_features_match_reference_and_are_batch_independent():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(0) * 2,
        "a b a b a b",
        "a b",
        "y" * 99,
    ]
    for text, row in zip(texts, text_features(pa.array(texts))):
        assert row.tolist() == text_features(pa.array([text]))[0].tolist()
        actual, words = dict(zip(FEATURES, row)), text.encode().split()
        num_words = max(len(words), 1)
        for name, width in {"words": 1, "pairs": 2, "phrases": 4}.items():
            ngrams = [
                tuple(words[n : n + width]) for n in range(len(words) - width + 1)
            ]
            assert actual[f"repeated_{name}"] == pytest.approx(
                (len(ngrams) - len(set(ngrams))) / num_words
            )
        assert actual["word_length"] == pytest.approx(sum(map(len, words)) / num_words)
        assert (
            actual["commonest_word"]
            == (max(Counter(words).values(), default=1) - 1) / num_words
        )


def test_accuracy_on_held_out_documents(spark, samples):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(samples / "sf0.01", "labels")
    }
    scores = collect_dicts(queries.quality_scores(spark, samples / "sf0.01"))
    assert len(scores) == len(read_rows(samples / "sf0.01", "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scores)
    for label in (0, 1):
        held_out = [
            row
            for row in scores
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(flip):
        held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n, _ in LABELS]
        labels = [(n, label ^ (flip and held_out[n])) for n, label in LABELS]
        result = queries.quality_scores(
            spark, write_corpus(tmp_path, documents=ROWS, labels=labels)
        )
        assert [row[1] for row in sorted(collect_tuples(result))] == held_out
        return collect_tuples(result)

    assert_same_rows(compute_scores(flip=True), compute_scores(flip=False))


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    edge_cases = [
        (None, text) for text in [*EDGE_CASE_TEXTS, generate_text(0, 500_000)]
    ]
    baseline = fit_quality_model(documents(spark, ROWS), table(spark, "labels", LABELS))
    labels = table(
        spark, "labels", [*LABELS, *LABELS, (None, 1), (1, None), (2, 7), (999, 0)]
    )
    model = fit_quality_model(documents(spark, ROWS * 2 + edge_cases), labels)
    assert all(
        np.array_equal(model.tables[term], expected)
        for term, expected in baseline.tables.items()
    )
    scores = dict(
        collect_tuples(
            score_quality(documents(spark, edge_cases), model).drop("doc_id")
        )
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


def test_training_sample_size_is_capped(spark, monkeypatch):
    monkeypatch.setattr(
        additive_model, "fit", lambda features, labels, **_: len(labels)
    )
    assert (
        fit_quality_model(documents(spark, ROWS), table(spark, "labels", LABELS), 40)
        == 40
    )


def test_preserves_columns_and_handles_empty_input(spark):
    docs = documents(spark, ROWS[:3])
    model = fit_quality_model(docs, table(spark, "labels", []))
    assert_same_rows(
        score_quality(docs, model).select("score"), [(UNTRAINED_SCORE,)] * 3
    )
    assert_preserves_columns(lambda df: score_quality(df, model), docs)
