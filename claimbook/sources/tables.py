"""Read the cadastre tables from a folder."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions import shapes
from claimbook.schemas import TABLES, require_columns
from claimbook.sources.text import TYPE_PATTERNS, type_mismatch_expr, cast_expr

# Reader options for each text format that load every field as its raw string.
TEXT_OPTIONS = {
    "csv": {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"'},
    "json": {"primitivesAsString": True},
}

# Any mapping of table names to DataFrames: a ``TableFolder``, a store's release or a plain dict.
Tables = Mapping[str, DataFrame]


class TableFolder(Mapping):
    """Mapping of tables at ``<folder>/<name>.<file_format>``, loaded and validated lazily.

    Parquet and ORC files store geometries as WKB; CSV and line-delimited JSON files use WKT.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format
        self._opened: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._read(name), name)
        return self._opened[name]

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read.format(self.file_format)
        path = f"{self.folder}/{name}.{self.file_format}"
        if self.file_format not in TEXT_OPTIONS:
            return reader.load(path)
        return _cast_text_columns(
            reader.load(path, mode="FAILFAST", **TEXT_OPTIONS[self.file_format]), name
        )


def _cast_text_columns(raw_df: DataFrame, name: str) -> DataFrame:
    """Cast to declared types, failing on invalid values. Keep unparseable shapes for the audit."""
    require_columns(raw_df, TABLES[name], name)
    casts = {
        column: F.expr(
            f"if({type_mismatch_expr({column: dtype})},"
            f" raise_error('{name}.{column} is no {dtype}: ' || {column}),"
            f" {cast_expr(column, dtype)})"
        )
        for column, dtype in TABLES[name].items()
        if dtype in TYPE_PATTERNS
    }
    if "shape" in TABLES[name]:
        casts["shape"] = F.coalesce(
            shapes.from_text("shape"), F.col("shape").cast("binary")
        )
    return raw_df.withColumns(casts)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Check required columns and cast them to their declared types. Extra columns pass through."""
    expected, actual = TABLES[name], dict(df.dtypes)
    require_columns(df, expected, name)
    casts = {
        c: df[c].cast(dtype) for c, dtype in expected.items() if actual[c] != dtype
    }
    return df.withColumns(casts) if casts else df


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create one row per name, so that grouped reports can include names with no data."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(column)
    )
