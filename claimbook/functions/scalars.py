"""Utility column expressions shared across jobs."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LIST_SEPARATOR = "; "


def digest(col: Column | str) -> Column:
    """Return the SHA-256 hash as 64 lowercase hex digits."""
    return F.sha2(col, 256)


def lower_hex(col: Column | str) -> Column:
    return F.lower(F.hex(col))


def is_finite(col: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(col) < float("inf")


def total(col: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def concat_sorted_distinct(col: Column | str) -> Column:
    """Concatenate a group's distinct non-null strings in code point order; null if it has none."""
    values = F.sort_array(F.collect_set(col))
    return F.when(F.size(values) > 0, F.array_join(values, LIST_SEPARATOR))


def date_partition_columns(date_col: str) -> dict[str, Column]:
    """Return the zero-padded year, month and day of a date or timestamp column."""
    partition_date = F.col(date_col).cast("date")
    patterns = {"year": "yyyy", "month": "MM", "day": "dd"}
    return {
        name: F.date_format(partition_date, pattern)
        for name, pattern in patterns.items()
    }


def normalize_process_id(process_id: Column | str) -> Column:
    """Strip spaces, dots and leading zeros from a process ID, and replace ``-`` with ``/``."""
    return F.ltrim(F.translate(process_id, "- .", "/"), F.lit("0"))


@F.arrow_udf(StringType())
def _fold_case_and_accents(texts: pa.Array) -> pa.Array:
    """Lowercase text and strip combining marks; Spark has no built-in Unicode decomposition."""

    def normalize_text(text: str) -> str:
        chars = unicodedata.normalize("NFD", text)
        if not chars.isascii():
            chars = "".join(
                c for c in chars if not unicodedata.category(c).startswith("M")
            )
        return chars.lower()

    return pa.array(
        [text and normalize_text(text) for text in texts.to_pylist()], pa.string()
    )


def normalize_name(name: Column | str) -> Column:
    """Normalize a name's case, accents and whitespace, returning null if the result is empty."""
    return F.nullif(
        F.trim(F.regexp_replace(_fold_case_and_accents(name), r"\s+", " ")), F.lit("")
    )


def normalize_tax_id(tax_id: Column | str) -> Column:
    """Strip non-digits from a tax ID, returning null if it has no nonzero digit."""
    return F.when(
        F.regexp_like(tax_id, F.lit("[1-9]")), F.regexp_replace(tax_id, "[^0-9]", "")
    )
