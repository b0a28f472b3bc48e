"""Document quality scoring with an additive model over full-text statistics."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.llm import additive_model
from claimbook.llm.additive_model import AdditiveModel
from claimbook.llm.batches import (
    WHITESPACE_TRANSLATION,
    Words,
    mix64,
    offsets,
    make_sliced_udf,
    text_bytes,
)
from claimbook.llm.frames import bounded_sample, sanitize_text

# Each byte class defines one feature: the fraction of a text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_feeds": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "brackets": b"()[]{}",
    "other_marks": b"\"'+-/=@\\^_`~",
    "non_ascii": bytes(range(128, 256)),
}

FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "word_length",
    "word_length_spread",
    "short_words",
    "long_words",
    "doubled_words",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
)

# Default score when there are no training labels, and so no evidence for rejecting any text.
UNTRAINED_SCORE = 0.75


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. All features are 0 for an empty text."""
    data, byte_offsets = text_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    histograms = np.stack(
        [
            np.bincount(byte_values[start:end], minlength=256)
            for start, end in pairwise(byte_offsets)
        ]
    )
    sizes = np.maximum(np.diff(byte_offsets), 1)
    features = {
        name: histograms[:, list(byte_class)].sum(1) / sizes
        for name, byte_class in BYTE_CLASSES.items()
    }
    features |= _word_features(Words.of(texts, WHITESPACE_TRANSLATION))
    features["repeated_lines"] = [
        _duplicate_line_ratio(data[start:end].split(b"\n"))
        for start, end in pairwise(byte_offsets)
    ]
    return np.column_stack([features[name] for name in FEATURES])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    id_column: str = "doc_id",
    label_column: str = "quality",
    text_column: str = "text",
) -> AdditiveModel:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by a hash of the id.

    Labels other than 0 and 1, and those without an id or a document, are ignored. Duplicate rows
    count once, and an id with both labels counts for both. Only the sampled labels are broadcast,
    and only their features are collected to the driver.
    """
    labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    )
    valid_labels = labels.filter("id IS NOT NULL AND double(label) IN (0, 1)")
    sampled_labels = bounded_sample(valid_labels, "id", max_rows)
    features_udf = make_sliced_udf(lambda: _feature_lists, pa.list_(pa.float64()))
    examples = (
        docs.select(
            F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        .join(F.broadcast(sampled_labels), "id")
        .select(
            "id", F.col("label").cast("double"), features_udf("text").alias("features")
        )
        .distinct()
        .orderBy(F.xxhash64("id"), "label", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return additive_model.fit(
        features.reshape(-1, len(FEATURES)),
        examples["label"].to_numpy(),
        prior=UNTRAINED_SCORE,
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, to every row without a shuffle.

    The score depends only on the text, so duplicates get the same score. Null is scored as empty.
    """
    score_udf = make_sliced_udf(
        lambda: lambda texts: pa.array(model.probabilities(text_features(texts))),
        pa.float64(),
    )
    return docs.withColumn("score", score_udf(sanitize_text(text_column)))


def _feature_lists(texts: pa.Array) -> pa.Array:
    bounds = offsets(np.full(len(texts), len(FEATURES)))
    return pa.ListArray.from_arrays(bounds, text_features(texts).ravel())


def _word_features(words: Words) -> dict[str, np.ndarray]:
    counts = words.counts()
    lengths = words.lengths
    hashes = words.hashes()
    text_ids = np.repeat(np.arange(len(counts)), counts)
    non_empty = np.flatnonzero(counts)

    def aggregate_per_word(
        values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        totals = np.zeros(len(counts))
        totals[non_empty] = reducer.reduceat(
            values, words.first[non_empty], dtype=np.int64
        )
        return totals / np.maximum(counts, 1)

    def lead(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` words ahead, or a distinct sentinel past the text's end."""
        remaining = words.first[text_ids + 1] - np.arange(len(values))
        return np.where(
            remaining > offset, np.roll(values, -offset), remaining.astype(np.uint64)
        )

    def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
        """Count each value's earlier occurrences in its text.

        Results are reordered within each text, which doesn't affect sums or maxima.
        """
        keys = np.sort(text_ids.astype(np.uint64) << 44 | values >> 20)
        positions = np.arange(len(keys))
        return positions - np.maximum.accumulate(positions * (keys != np.roll(keys, 1)))

    next_hashes = lead(hashes, 1)
    bigrams = mix64(3 * hashes + next_hashes)
    prior_counts = count_prior_occurrences(hashes)
    mean_length = aggregate_per_word(lengths)
    return {
        "log_words": np.log1p(counts),
        "word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(aggregate_per_word(lengths**2) - mean_length**2, 0)
        ),
        "short_words": aggregate_per_word(lengths <= 3),
        "long_words": aggregate_per_word(lengths >= 12),
        "doubled_words": aggregate_per_word(hashes == next_hashes),
        "commonest_word": aggregate_per_word(prior_counts, np.maximum),
        "repeated_words": aggregate_per_word(prior_counts > 0),
        "repeated_pairs": aggregate_per_word(count_prior_occurrences(bigrams) > 0),
        "repeated_phrases": aggregate_per_word(
            count_prior_occurrences(mix64(3 * bigrams + lead(bigrams, 2))) > 0
        ),
    }


def _duplicate_line_ratio(lines: list[bytes]) -> float:
    total_bytes = sum(map(len, lines))
    return (total_bytes - sum(map(len, set(lines)))) / max(total_bytes, 1)
