"""Extract files and CSV records from zipped exports and validate them for loading.

Python tasks only decompress and parse text into fields, streaming each member. Spark validates
types and keys across the records of all archives at once.
"""

import csv
import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimbook.kernels.encoding import MULTIPOLYGON, POLYGON, from_wkt, to_wkb
from claimbook.schemas import LAYERS
from claimbook.sources.text import type_mismatch_expr, cast_expr

# Validation errors in precedence order. An archive's verdict is the first that applies to it.
ERROR_CODES = (
    "corrupt",
    "unsafe_name",
    "missing_layer",
    "missing_column",
    "bad_row",
    "bad_key",
)
VALID_VERDICT = "sound"

# Layers whose fid must be non-null and unique.
KEYED_LAYERS = [name for name, columns in LAYERS.items() if "fid" in columns]

BATCH_BYTES = 8 << 20
MAX_FIELD_CHARS = 2**31 - 1

# Matches a 2D polygon or multipolygon with a single ring of plain decimal coordinates.
_VERTEX_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+ -?[0-9]++(?:\.[0-9]++)?+"
_SINGLE_RING_PATTERN = re.compile(
    rf"(MULTI)?POLYGON ?(?(1)\()\(\(({_VERTEX_PATTERN}(?:, ?{_VERTEX_PATTERN})*+)\)\)(?(1)\))"
)

_UNZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# The rows extracted from one archive, as (approximate size in bytes, row) pairs.
SizedRows = Iterator[tuple[int, tuple]]


def expand_members(archives: DataFrame) -> DataFrame:
    """Expand each ``(archive_id, payload)`` into file chunks, or a single error row on failure.

    Each chunk holds the ``content`` starting at ``offset``. The last chunk of a file also has
    the file's ``sha256``.
    """
    columns = (
        "member_name string, offset bigint, content binary, sha256 string, fault string"
    )
    return _unpack(archives, _member_rows, columns)


def read_records(archives: DataFrame, with_shapes: bool = True) -> DataFrame:
    """Parse each ``(archive_id, payload)`` into one row per CSV record and one per read error.

    ``fields`` holds the layer's declared columns as strings in schema order, null where empty.
    ``shape`` holds canonical WKB if ``with_shapes`` is set and the record has a parseable geometry.
    """
    columns = "layer_name string, fields array<string>, shape binary, fault string"
    records = _unpack(archives, partial(_record_rows, with_shapes=with_shapes), columns)
    when_clauses = " ".join(
        f"WHEN '{layer}' THEN {type_mismatch_expr({field_text(layer, c): dtype for c, dtype in dtypes.items()})}"
        for layer, dtypes in LAYERS.items()
    )
    type_error = F.when(F.expr(f"CASE layer_name {when_clauses} END"), "bad_row")
    return records.withColumns(
        {
            "fault": F.coalesce("fault", type_error),
            "fid": shared_column(KEYED_LAYERS, "fid"),
        }
    )


def get_first_errors(records: DataFrame) -> DataFrame:
    """Return the highest-precedence ``verdict`` and its ``layer_name`` for each invalid archive."""
    key_errors = (
        records.filter(F.col("layer_name").isin(KEYED_LAYERS) & F.col("fault").isNull())
        .groupBy("archive_id", "layer_name", "fid")
        .count()
        .filter("fid IS NULL OR count > 1")
        .select("archive_id", "layer_name", F.lit("bad_key").alias("fault"))
    )
    errors = (
        records.filter("fault IS NOT NULL")
        .select(*key_errors.columns)
        .unionByName(key_errors)
    )
    precedence = F.array_position(F.lit(list(ERROR_CODES)), F.col("fault"))
    return (
        errors.groupBy("archive_id")
        .agg(F.min(F.struct(precedence, "layer_name", "fault")).alias("first"))
        .select("archive_id", F.col("first.fault").alias("verdict"), "first.layer_name")
    )


def field_text(layer: str, column: str) -> str:
    """Return the SQL expression for the raw text of ``column`` in a record of ``layer``."""
    return f"get(fields, {list(LAYERS[layer]).index(column)})"


def typed_columns(layer: str) -> list[Column]:
    """Return the columns of ``layer`` with their declared names and types, with shapes as WKT."""
    return [
        F.expr(cast_expr(field_text(layer, column), dtype)).alias(column)
        for column, dtype in LAYERS[layer].items()
    ]


def shared_column(layers: Iterable[str], column: str) -> Column:
    """Return a typed column common to ``layers``, resolving its field index per layer."""
    when_clauses = " ".join(
        f"WHEN '{layer}' THEN {cast_expr(field_text(layer, column), LAYERS[layer][column])}"
        for layer in layers
    )
    return F.expr(f"CASE layer_name {when_clauses} END").alias(column)


def _unpack(
    archives: DataFrame, unpacker: Callable[[bytes], SizedRows], columns: str
) -> DataFrame:
    schema = StructType.fromDDL(f"archive_id bigint, {columns}")
    row_type = pa.struct(to_arrow_schema(schema))

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_id, payload in zip(
                batch["archive_id"].to_pylist(), batch["payload"]
            ):
                for size, row in unpacker(payload.as_py()):
                    rows.append((archive_id, *row))
                    buffered_bytes += size + 200
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return archives.select("archive_id", "payload").mapInArrow(unpack_partition, schema)


def _verify_members(
    archive: zipfile.ZipFile, members: Iterable[zipfile.ZipInfo]
) -> str | None:
    """Raise if any of ``members`` is corrupt. Return 'unsafe_name' if any archive path is unsafe."""
    for member in members:
        with archive.open(member) as stream:
            _drain(stream)
    unsafe = any(
        name.startswith("/") or ".." in name.split("/") for name in archive.namelist()
    )
    return "unsafe_name" if unsafe else None


def _drain(stream: io.IOBase) -> None:
    """Read a member to EOF, which triggers its CRC check."""
    while stream.read(BATCH_BYTES):
        pass


def _member_rows(payload: bytes) -> SizedRows:
    """Verify the whole archive, then yield its file chunks or a single error row.

    Verification must finish before any row is emitted, so archives too large to buffer are
    read twice.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        files = [
            m
            for m in {m.filename: m for m in archive.infolist()}.values()
            if not m.is_dir()
        ]
        chunks, unverified = _pieces(archive, files), set(archive.infolist())
        if sum(member.file_size for member in files) <= BATCH_BYTES:
            chunks, unverified = list(chunks), unverified - set(files)
        fault = _verify_members(archive, unverified)
    except _UNZIP_ERRORS:
        fault = "corrupt"
    yield from [(0, (None, None, None, None, fault))] if fault else chunks


def _pieces(archive: zipfile.ZipFile, files: list[zipfile.ZipInfo]) -> SizedRows:
    for member in files:
        with archive.open(member) as stream:
            offset, hasher, sha256 = 0, hashlib.sha256(), None
            while not sha256:
                chunk = stream.read(BATCH_BYTES)
                hasher.update(chunk)
                sha256 = None if stream.peek() else hasher.hexdigest()
                yield len(chunk), (member.filename, offset, chunk, sha256, None)
                offset += len(chunk)


def _record_rows(payload: bytes, with_shapes: bool) -> SizedRows:
    """Yield an archive's CSV records and error rows, decompressing each member once.

    An error found later in the archive invalidates the records already yielded.
    """
    csv.field_size_limit(MAX_FIELD_CHARS)
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        members_by_name = {member.filename: member for member in archive.infolist()}
        layer_members = {layer: members_by_name.get(f"{layer}.csv") for layer in LAYERS}
        if fault := _verify_members(
            archive, set(archive.infolist()) - set(layer_members.values())
        ):
            yield _error_row(None, fault)
        for layer, member in layer_members.items():
            if member is None:
                yield _error_row(layer, "missing_layer")
                continue
            stream = archive.open(member)
            with io.TextIOWrapper(
                stream, "utf-8", "surrogateescape", newline="\n"
            ) as lines:
                yield from _layer_rows(
                    layer, csv.reader(lines, strict=True), with_shapes
                )
                _drain(stream)
    except _UNZIP_ERRORS:
        yield _error_row(None, "corrupt")


def _layer_rows(
    layer: str, records: Iterator[list[str]], with_shapes: bool
) -> SizedRows:
    try:
        header = next(records, [])
        if not LAYERS[layer].keys() <= set(header):
            yield _error_row(layer, "missing_column")
            return
        _utf8_size(header)
        column_indices = {column: header.index(column) for column in LAYERS[layer]}
        shape_index = column_indices.get("shape") if with_shapes else None
        for record in records:
            if len(record) != len(header):
                raise csv.Error(
                    "the record and the header differ in their number of fields"
                )
            fields = [record[index] or None for index in column_indices.values()]
            shape = (
                None if shape_index is None else _parse_wkt_shape(record[shape_index])
            )
            yield _utf8_size(record), (layer, fields, shape, None)
    except (csv.Error, UnicodeEncodeError):
        yield _error_row(layer, "bad_row")


def _parse_wkt_shape(text: str) -> bytes | None:
    """Convert WKT to canonical WKB. A single 2D ring takes a fast path to avoid array overhead."""
    match = _SINGLE_RING_PATTERN.fullmatch(text)
    if not match:
        return to_wkb(from_wkt(text))
    ordinates = [float(number) + 0.0 for number in match[2].replace(",", " ").split()]
    polygon = struct.pack(
        f"<BIII{len(ordinates)}d", 1, POLYGON, 1, len(ordinates) // 2, *ordinates
    )
    return struct.pack("<BII", 1, MULTIPOLYGON, 1) + polygon if match[1] else polygon


def _error_row(layer: str | None, fault: str) -> tuple[int, tuple]:
    return 0, (layer, None, None, fault)


def _utf8_size(record: list[str]) -> int:
    """Return the record's size in bytes. Raise UnicodeEncodeError if its source wasn't UTF-8."""
    return len("".join(record).encode())
