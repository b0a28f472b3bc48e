"""Small test corpora. All texts are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.tables import collect_tuples

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu zen ard est ing".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "one",
    "a\tb\x0bc\x0cd\re\x00f\x1cg\x85h\xa0i\u2028j\u3000k",
    "İSTANBUL ΟΔΟΣ Straße ǅ e\u0301 ﬁ",
    "数据 管道 😀😀 \U0010ffff",
    "same\nsame\n \n \nsame\r\nSAME",
    "x " * 9,
]

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMN_NAMES = """
    row document node digest line line_nos cut new attempts place position fraction lot size first
    head block tile count length found key_echo a.b `c`
""".split()


def words(rng, count, syllables=SYLLABLES):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, word_count=80, syllables=SYLLABLES):
    """Generate a single line of sentences, deterministic for a given seed."""
    tokens = words(Random(seed), word_count, syllables)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, word_count, 9)
    )


def replace_random_words(text, seed, num_replacements=1):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, tokens = Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = words(rng, 1)[0] + "z"
    return " ".join(tokens)


def to_arrow_table(name, rows):
    """Convert tuples to an Arrow table, filling omitted trailing columns with nulls."""
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def table(spark, name, rows):
    return spark.createDataFrame(to_arrow_table(name, rows))


def documents(spark, rows):
    return table(spark, "documents", rows).select("doc_id", "text")


def write_corpus(folder, **rows_by_table):
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).fetchall()


def with_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in {*COLLIDING_COLUMN_NAMES, *extra_columns}
        ),
    )


def assert_preserves_columns(operator, df):
    """Assert that extra columns pass through unless an output column overwrites them.

    Also check that empty input gives an empty result with the same schema.
    """
    baseline_df = operator(df)
    added_columns = [name for name in baseline_df.columns if name not in df.columns]
    output_rows = (
        operator(with_conflicting_columns(df, *added_columns)).toArrow().to_pylist()
    )
    assert all(
        row[name] == "mine"
        for row in output_rows
        for name in set(COLLIDING_COLUMN_NAMES) - set(added_columns)
    )
    actual = [tuple(row[name] for name in baseline_df.columns) for row in output_rows]
    assert actual and sorted(actual, key=repr) == sorted(
        collect_tuples(baseline_df), key=repr
    )
    empty_df = operator(df.limit(0))
    assert empty_df.dtypes == baseline_df.dtypes and not collect_tuples(empty_df)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
