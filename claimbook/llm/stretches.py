"""Blocking keys for edit-distance joins on lines, based on substrings that edits leave intact.

The key generators take ``(form, line, length)`` rows and return *postings*: a ``bucket``, the
``form``, the ``length`` and the substring's ``start`` (0 if unused). The longer line of a pair
determines how both are split, so a pair is a candidate only if a posting has ``is_owner`` set.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each entry is (minimum line length, n-gram size in characters, N for 1-in-N key sampling).
# Randomly editing 20% of the characters usually leaves several of these keys intact.
NGRAM_CLASSES = (
    (32, 8, 1),
    (64, 10, 1),
    (128, 12, 2),
    (256, 14, 4),
    (1024, 17, 4),
    (3072, 22, 4),
)
DESIGN_EDIT_RATIO = 0.2

MAX_SHORT_LINE_LENGTH = NGRAM_CLASSES[0][0] - 1


class PostingScheme(NamedTuple):
    """The postings of one blocking scheme and the estimated number of postings per form."""

    postings: DataFrame
    per_form: Column


def keys(forms: DataFrame, similarity: float) -> list[PostingScheme]:
    """Build segment keys for short lines and n-gram keys for each length class of longer lines."""
    max_lengths = [min_length - 1 for min_length, *_ in NGRAM_CLASSES[1:]] + [2**31 - 1]
    ngram_schemes = [
        _ngram_blocking_keys(forms, similarity, max_length, *params)
        for max_length, params in zip(max_lengths, NGRAM_CLASSES)
    ]
    return [_segment_blocking_keys(forms, similarity), *ngram_schemes]


def max_edit_distance(length: Column, similarity: float) -> Column:
    """Return the maximum edit distance between similar lines, given the longer line's length."""
    return F.floor(length * (1 - similarity) + 1e-9).cast("int")


def can_align(a: Column, b: Column, similarity: float) -> Column:
    """Check whether the substrings of two postings can be aligned within the allowed edits."""
    shift = F.zeroifnull(a["start"] - b["start"])
    min_edits = F.abs(shift) + F.abs(a["length"] - b["length"] - shift)
    max_edits = max_edit_distance(F.greatest(a["length"], b["length"]), similarity)
    return (a["is_owner"] | b["is_owner"]) & (min_edits <= max_edits)


def _segment_blocking_keys(forms: DataFrame, similarity: float) -> PostingScheme:
    """Build keys that similar short lines always share, as in Pass-Join (Li et al., 2011).

    If a line is split into ``k + 1`` segments, ``k`` edits leave some segment ``n`` intact, with at
    most ``n`` edits before it and ``k - n`` after. That bounds its shift in the other line.
    """
    shifts = F.expr("sequence(greatest(-n, gap - k + n), least(n, gap + k - n))")
    is_short = F.col("length") <= MAX_SHORT_LINE_LENGTH
    postings = (
        forms.filter(is_short)
        .withColumn(
            "longer", F.explode(F.sequence("length", F.lit(MAX_SHORT_LINE_LENGTH)))
        )
        .withColumn("k", max_edit_distance(F.col("longer"), similarity))
        .filter("longer - length <= k")
        .selectExpr("*", "length - longer AS gap", "explode(sequence(0, k)) AS n")
        .selectExpr(
            "*", "n * longer DIV (k + 1) AS cut", "(n + 1) * longer DIV (k + 1) AS next"
        )
        .withColumn("shift", F.explode(shifts))
        .selectExpr(
            "xxhash64(longer, n, substr(line, cut + shift + 1, next - cut)) AS bucket",
            "form",
            "length",
            "0 AS start",
            "gap = 0 AND shift = 0 AS is_owner",
        )
    )
    return PostingScheme(
        postings,
        F.when(is_short, 2 * (max_edit_distance(F.col("length"), similarity) + 1) ** 2),
    )


def _ngram_blocking_keys(
    forms: DataFrame,
    similarity: float,
    max_length: int,
    min_length: int,
    size: int,
    sample_mod: int,
) -> PostingScheme:
    """Build n-gram keys over entire lines, for pairs whose longer line is in the length range."""
    size = round(size * DESIGN_EDIT_RATIO / max(1 - similarity, DESIGN_EDIT_RATIO))
    in_range = F.col("length").between(
        max(int(min_length * similarity), size), max_length
    )
    postings = (
        forms.filter(in_range)
        # UTF-32 is fixed-width, so each n-gram can be sliced in constant time.
        .withColumn("wide", F.encode("line", "UTF-32"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - size)))
        .withColumn(
            "bucket", F.expr(f"xxhash64(substr(wide, 4 * start + 1, {4 * size}))")
        )
        # Always keep the leading n-grams: a line that repeats one word has so few distinct n-grams
        # that hash sampling might select none.
        .filter(f"{sample_mod} = 1 OR start < {size} OR bucket % {sample_mod} = 0")
        .selectExpr(
            "bucket", "form", "length", "start", f"length >= {min_length} AS is_owner"
        )
    )
    return PostingScheme(
        postings, F.when(in_range, (F.col("length") - 2 * size) / sample_mod + size + 1)
    )
