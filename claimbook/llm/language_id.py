"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code has a logistic classifier on hashed byte
n-grams. A text is assigned the language whose codeword is nearest to the classifiers' outputs under
loss-weighted decoding (Escalera et al., 2010), which tolerates a few misclassified bits.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.batches import LOWER_ALNUM_TRANSLATION, make_sliced_udf, text_bytes
from claimbook.llm.frames import sanitize_text, with_struct_fields
from claimbook.operators.skew import top_n_per_group

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 14

# For up to this many languages, use an exhaustive code with one bit per binary split.
EXHAUSTIVE_CODE_LIMIT = 6

# Spark applies per-group limits up to this size in each task, so a skewed language shuffles little.
ROWS_PER_LANGUAGE = 1000

# Feature vectors are dense, so limit the batch size to bound memory use.
BATCH_ROWS = 128

# A prediction is ambiguous unless it is this many times as likely as the runner-up.
CONFIDENCE_MARGIN = 4.0

OUTPUT_COLUMNS = ("lang_pred", "score", "ambiguous")

_PREDICTION_TYPE = pa.struct(
    zip(OUTPUT_COLUMNS, (pa.string(), pa.float64(), pa.bool_()))
)
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f2")])


class LanguageModel(NamedTuple):
    """A model with per-language ``codewords`` (-1 or 1) and bit decoding weights (``trust``)."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's classifier margins to per-language probabilities."""
        losses = np.logaddexp(0, -margins[:, None, :] * self.codewords)
        distances = (losses * self.trust).sum(axis=2)
        # Two codewords differ in about half their bits, which makes this an odds ratio.
        odds = np.exp(2.0 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.Array:
        probabilities = self.decode(ngram_vectors(texts) @ self.weights)
        runner_up, best = np.sort(np.c_[np.zeros(len(texts)), probabilities], axis=1)[
            :, -2:
        ].T
        labels = pa.array(self.languages).take(probabilities.argmax(axis=1))
        columns = [
            labels,
            pa.array(best),
            pa.array(best < CONFIDENCE_MARGIN * runner_up),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def ngram_vectors(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    data, offsets = text_bytes(pc.utf8_lower(texts), " " * max(NGRAM_SIZES))
    windows = np.ndarray(
        len(data) - 3, "<u4", data.translate(LOWER_ALNUM_TRANSLATION), strides=(1,)
    )
    # Each multiplier shifts out the bytes beyond its n-gram, and mixes the rest into the top bits.
    multipliers = [0x9E3779B1 << 8 * (4 - size) & 0xFFFFFFFF for size in NGRAM_SIZES]
    multipliers = np.array(multipliers, np.uint32)[:, None]
    counts = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for row, (start, end) in zip(counts, pairwise(offsets)):
        for pos in range(start, end - 3, 1 << 16):
            features = (
                windows[pos : min(pos + (1 << 16), end - 3)] * multipliers
                >> 32 - FEATURE_BITS
            )
            row += np.bincount(features.ravel(), minlength=len(row)).astype(np.float32)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def codewords(num_languages: int) -> np.ndarray:
    """Build a -1/1 codeword per language from an exhaustive code or the best of 100 random ones."""
    if num_languages <= EXHAUSTIVE_CODE_LIMIT:
        splits = np.arange(1, max(2, 2 ** (num_languages - 1)))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 * 2 - 1, num_bits)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 10_000,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train on distinct texts sampled by hash, up to ``max_rows`` in total and 1,000 per language.

    Rows with a null label or no letters are ignored.
    """
    text = sanitize_text(text_column)
    labelled = docs.select(
        F.col(label_column).cast("string").alias("label"),
        F.xxhash64(text).alias("lot"),
        text.alias("text"),
    ).filter(F.isnotnull("label") & _has_letter(F.col("text")))
    languages = sorted(
        row.label for row in labelled.select("label").distinct().head(max_rows + 1)
    )
    if len(languages) > max_rows:
        raise ValueError(
            f"{max_rows} rows are too few for the languages in '{label_column}'"
        )
    quota = min(ROWS_PER_LANGUAGE, max_rows // max(len(languages), 1))
    sampled = top_n_per_group(
        labelled.drop("text").distinct(), ["label"], ["lot"], quota, "rank"
    )
    vectorize_udf = make_sliced_udf(
        lambda: _sparse_vectors, pa.binary(), rows=BATCH_ROWS
    )
    examples = (
        labelled.join(F.broadcast(sampled), ["label", "lot"], "left_semi")
        .distinct()
        .select("label", "lot", vectorize_udf("text").alias("vector"))
        .toArrow()
        .sort_by([("lot", "ascending"), ("label", "ascending")])
    )
    labels = pc.index_in(examples["label"], pa.array(languages, pa.string())).to_numpy()
    return _train(languages, labels, examples["vector"].to_pylist())


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns without a shuffle.

    Texts that are null or have no letters are labelled 'und', scored 0 and marked ambiguous, as are
    all texts if the model has no languages. Ties go to the first language in sorted order.
    """
    text = sanitize_text(text_column)
    prediction = F.struct(
        *map(Column.alias, map(F.lit, (UNDETERMINED, 0.0, True)), OUTPUT_COLUMNS)
    )
    if model.languages:
        predict_udf = make_sliced_udf(
            lambda: model.predict, _PREDICTION_TYPE, rows=BATCH_ROWS
        )
        prediction = F.when(_has_letter(text), predict_udf(text)).otherwise(prediction)
    return with_struct_fields(docs, prediction, OUTPUT_COLUMNS)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sparse_vectors(texts: pa.Array) -> pa.Array:
    vectors = ngram_vectors(texts)
    entries = [
        np.rec.fromarrays([np.flatnonzero(row), row[row > 0]], _SPARSE_ENTRY_DTYPE)
        for row in vectors
    ]
    return pa.array([entry.tobytes() for entry in entries], pa.binary())


def _dense_vectors(vectors: list[bytes]) -> np.ndarray:
    dense = np.zeros((len(vectors), 1 << FEATURE_BITS), np.float32)
    for row, vector in zip(dense, vectors):
        entries = np.frombuffer(vector, _SPARSE_ENTRY_DTYPE)
        row[entries["feature"]] = entries["value"]
    return dense


def _train(
    languages: list[str], labels: np.ndarray, vectors: list[bytes]
) -> LanguageModel:
    """Fit all bit classifiers together with AdaGrad and weight each by its per-language accuracy."""
    code = codewords(len(languages)).astype(np.float32)
    weights = np.zeros((1 << FEATURE_BITS, code.shape[1]), np.float32)
    grad_sq_sum = np.full_like(weights, 1e-6)
    n_correct = np.ones(code.shape)
    batches = [
        slice(start, start + BATCH_ROWS) for start in range(0, len(labels), BATCH_ROWS)
    ]
    for batch in batches * max(6, 40 // max(len(batches), 1)):
        features = _dense_vectors(vectors[batch])
        targets = code[labels[batch]]
        gradient = (
            features.T
            @ (np.tanh(features @ weights / 2) - targets)
            / (2 * len(features))
        )
        grad_sq_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    for batch in batches:
        is_correct = _dense_vectors(vectors[batch]) @ weights * code[labels[batch]] > 0
        np.add.at(n_correct, labels[batch], is_correct)
    return LanguageModel(
        languages, code, n_correct / n_correct.sum(axis=1, keepdims=True), weights
    )
