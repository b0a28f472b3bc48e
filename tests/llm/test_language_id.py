"""Test language identification: codewords, decoding and accuracy on held-out texts."""

from random import Random

import numpy as np
import pytest

from claimbook.llm import queries
from claimbook.llm.language_id import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_preserves_columns,
    documents,
    generate_text,
    table,
    write_corpus,
)
from tests.support.tables import collect_dicts, read_rows, collect_tuples

# Twelve synthetic languages, each using its own subset of a shared set of syllables.
LANGUAGES = {f"l{n:02}": Random(n).sample(SYLLABLES, 10) for n in range(12)}


def generate_labeled_texts(languages, seeds, size=40):
    return [
        (seed, generate_text(seed, size, LANGUAGES[lang]), lang)
        for lang in languages
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, None, "l00"),
        (2, "123", "digits"),
    ]
    return fit_language_model(
        table(
            spark,
            "documents",
            generate_labeled_texts(LANGUAGES, range(40)) * 2 + edge_cases,
        )
    )


@pytest.mark.parametrize("languages, correctable", [(4, 1), (6, 7), (12, 6), (100, 9)])
def test_decode_corrects_bit_errors(languages, correctable):
    codebook = codewords(languages)
    uniform_model = LanguageModel(
        [], codebook, np.full(codebook.shape, 1 / codebook.shape[1]), None
    )
    noise = np.ones(codebook.shape)
    noise[:, :correctable] = -1
    margins = codebook * np.random.default_rng(0).permuted(noise, axis=1)
    assert uniform_model.decode(margins).argmax(axis=1).tolist() == list(
        range(languages)
    )


def test_decode_downweights_unreliable_bits_per_language():
    codebook = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    uniform = np.full((2, 2), 0.5)
    skewed = np.array([[0.9, 0.1], [0.5, 0.5]])
    models = [
        LanguageModel([], codebook, weights, None) for weights in (uniform, skewed)
    ]
    assert [model.decode(margins).argmax() for model in models] == [1, 0]


def test_distinguishes_many_similar_languages(spark, model):
    rows = collect_dicts(
        identify_language(
            table(spark, "documents", generate_labeled_texts(LANGUAGES, [50, 51])),
            model,
        )
    )
    assert model.languages == list(LANGUAGES)
    assert all(row["lang_pred"] == row["lang"] and not row["ambiguous"] for row in rows)


def test_handles_edge_case_mixed_language_and_long_texts(spark, model):
    (_, text_a, _), (_, text_b, _) = generate_labeled_texts(["l01", "l02"], [60], 3_000)
    texts = [*EDGE_CASE_TEXTS, f"{text_a} {text_b}", f"{text_a} {text_b * 100}"]
    result = identify_language(documents(spark, enumerate(texts)), model)
    *edge_case_preds, mixed_pred, long_pred = (
        row[2:] for row in sorted(collect_tuples(result))
    )
    assert edge_case_preds[:5] == [("und", 0.0, True)] * 5
    assert all(
        lang in LANGUAGES and 0 < score <= 1 for lang, score, _ in edge_case_preds[5:]
    )
    assert mixed_pred[0] in ("l01", "l02") and mixed_pred[2]
    assert long_pred[0] == "l02" and not long_pred[2]


def test_accuracy_on_held_out_documents(spark, samples):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(samples / "sf0.01", "documents")
    }
    rows = collect_dicts(queries.predicted_languages(spark, samples / "sf0.01"))
    assert len(rows) == len(labels)
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        >= 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [(1, "some text", "known"), (5, "other words", "hidden")]
    result = queries.predicted_languages(spark, write_corpus(tmp_path, documents=rows))
    assert set(collect_tuples(result)) == {
        (1, False, "known", 1.0, False),
        (5, True, "known", 1.0, False),
    }


def test_preserves_columns_and_handles_empty_input(spark, model):
    docs = documents(spark, [(1, "some text")])
    untrained = fit_language_model(table(spark, "documents", []))
    assert collect_tuples(identify_language(docs, untrained)) == [
        (1, "some text", "und", 0.0, True)
    ]
    assert_preserves_columns(lambda df: identify_language(df, model), docs)
