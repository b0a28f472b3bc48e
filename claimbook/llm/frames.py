"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimbook.session import default_settings
from claimbook.storage.folders import Scratch

STEP_SETTINGS = {
    # A step's shuffle files are never read again once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join, which avoids sorting, if every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Intermediate tables mostly hold hashes, which don't benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}

SMALL_TABLE_ROWS = 50_000

# Each broadcast row has several words of overhead, so the Bloom filter packs many words per row.
BLOOM_FILTER_ROWS = 73_000
BLOOM_WORDS_PER_ROW = 8


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Provide scratch space for an operator, cleaning up its tables and shuffle files."""
    with default_settings(spark, STEP_SETTINGS), Scratch(spark, purpose) as scratch:
        yield scratch


def limit_small_files(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition a small DataFrame to avoid writing many tiny files."""
    return df.repartition(4) if estimated_rows < SMALL_TABLE_ROWS else df


def sanitize_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    The optimizer may inline an expression at every use, even inside a loop over an array. Binding
    it to a lambda variable prevents that.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as columns, without a temporary name that could collide."""
    first_name = names[0]
    return df.withColumn(first_name, struct_col).withColumns(
        {n: F.col(first_name)[n] for n in names}
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the lowest key hashes.

    Prefiltering on the hash sends the final task about twice ``max_rows`` rows in total, rather
    than ``max_rows`` from every partition.
    """
    distinct_df = df.distinct()
    unit_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2**53
    candidates = distinct_df.filter(
        unit_hash < (2 * max_rows + 100) / max(distinct_df.count(), 1)
    )
    return candidates.orderBy(unit_hash, *df.columns).limit(max_rows)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` (a long) is in ``keys_df``, plus some false positives.

    This prunes the large side of a join without shuffling it. The broadcast Bloom filter is at most
    9 MB regardless of key count; tens of millions of keys only raise the false positive rate. A
    hashed key sets two bits. Sequential IDs set one adjacent bit each, so they use few filter rows.
    """
    return split_by_bloom_filter(df, keys_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> list[DataFrame]:
    """Split rows into those passing ``bloom_prefilter`` and those definitely not in ``keys_df``."""
    num_words = BLOOM_WORDS_PER_ROW
    row_idx = F.expr(f"pmod(xxhash64({key} DIV {64 * num_words}), {BLOOM_FILTER_ROWS})")
    word_idx = F.expr(f"int(shiftright({key}, 6) & {num_words - 1})")
    bit_exprs = key, f"({key} ^ ({key} DIV {2**57}))"
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {bit_expr} & 63)" for bit_expr in bit_exprs)
    )
    word_aggs = ", ".join(
        f"bit_or(if(word_no = {n}, bits, 0))" for n in range(num_words)
    )
    bloom_df = (
        keys_df.select(
            row_idx.alias("sieve_row"), word_idx.alias("word_no"), mask.alias("bits")
        )
        .groupBy("sieve_row")
        .agg(F.expr(f"array({word_aggs}) AS sieve_words"))
    )
    word = F.col("sieve_words")[word_idx]
    may_match = (F.col("sieve_row") == row_idx) & (word.bitwiseAND(mask) == mask)
    return [
        df.join(F.broadcast(bloom_df), may_match, how)
        for how in ("left_semi", "left_anti")
    ]


def document_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a non-null ``document`` struct key for equi-joins that sorts by ID, nulls last.

    Its fields are nullable to match stored tables. Otherwise, joining with one would add a cast
    and an extra shuffle.
    """
    id_type = docs.select(id_column).schema[0].dataType
    schema = (
        StructType()
        .add("unnamed", "boolean")
        .add("id", id_type)
        .add("text_hash", "long")
    )
    key = F.struct(F.isnull(id_column), id_column, F.xxhash64(text_column))
    return key.cast(schema).alias("document")


def distinct_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per ``document`` key with its ``text``, partitioned by that key."""
    key = document_key(docs, id_column, text_column)
    text = F.col(text_column).alias("text")
    return docs.select(key, text).groupBy("document").agg(F.first("text").alias("text"))


def pack_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add the ``document`` key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        document_key(docs, id_column, text_column), F.struct("*").alias("row")
    )


def unpack_rows(df: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct back into columns, adding or replacing those in ``updates``."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(f"`{name.strip('`')}`", value)
    return df.select(row.alias("row")).select("row.*")
