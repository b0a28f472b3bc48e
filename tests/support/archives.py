"""Helpers for building ZIP exports and the snapshot runs that download them."""

import csv
import io
import warnings
import zipfile
from datetime import datetime, timedelta

from claimbook.schemas import LAYERS


def csv_bytes(columns, rows, line_end="\n"):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(columns), lineterminator=line_end)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a deterministic ZIP archive from ``(name, bytes)`` pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def members(**layers):
    """Return the nine layers as ``(name, bytes)`` archive members.

    Rows are serialized to CSV, bytes are used as is, and None omits the layer.
    Unspecified layers get a header-only CSV.
    """
    contents = {name: layers.get(name, []) for name in LAYERS}
    return [
        (
            f"{name}.csv",
            content if isinstance(content, bytes) else csv_bytes(LAYERS[name], content),
        )
        for name, content in contents.items()
        if content is not None
    ]


def build_valid_archive(*process_ids, flag="S"):
    """Build a valid archive with one registry row and one square claim per process."""
    rows = [
        {"fid": fid, "process_id": process_id}
        for fid, process_id in enumerate(process_ids)
    ]
    square = "POLYGON ((0 0,100 0,100 100,0 100,0 0))"
    return build_zip(
        members(
            process_registry=[
                row | {"active_flag": flag, "request_type_id": 1} for row in rows
            ],
            active_areas=[row | {"area_ha": 1.0, "shape": square} for row in rows],
        )
    )


def run(run_id, payload, source_id=1, day=None, status=200, interrupted=False):
    """Build a snapshot run row for the given day of 2024. ``day`` defaults to ``run_id``."""
    return {
        "run_id": run_id,
        "source_id": source_id,
        "started_at": datetime(2023, 12, 31, 1) + timedelta(days=day or run_id),
        "http_status": status,
        "interrupted": interrupted,
        "payload": payload,
    }
