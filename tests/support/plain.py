"""Pure-Python reference implementations of the job logic, operating on lists of dicts."""

import csv
import hashlib
import io
import math
import zipfile
import zlib
from collections import defaultdict
from datetime import date, datetime
from functools import cache

from claimbook.schemas import AREA_LAYERS, LAYERS
from tests.support import shapes
from tests.support.tables import read_rows

TYPE_PARSERS = {
    "bigint": int,
    "int": int,
    "double": float,
    "string": str,
    "binary": str,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def sha256(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def total(values):
    return float(sum(value for value in values if value is not None))


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return groups


def components(nodes, edges):
    """Map each node to the sorted list of nodes in its connected component."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = sorted(component_by_node[a] + component_by_node[b])
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def get_active_process_ids(registry):
    active = group_by(
        (row for row in registry if row["active_flag"] == "S"), "process_id"
    )
    typed = {
        p
        for p, rows in active.items()
        if None not in [r["request_type_id"] for r in rows]
    }
    return typed - {None}


def records(registry):
    sorted_rows = sorted(registry, key=lambda row: row["fid"])
    return {
        row["process_id"]: row for row in sorted_rows if row["process_id"] is not None
    }


def merge_layers(layers, decode=shapes.read):
    """Union the area layers in order, adding a ``key`` and the decoded geometry as ``plain``."""
    return [
        row | {"key": (layer_no, row["fid"]), "plain": decode(row["shape"])}
        for layer_no, name in enumerate(AREA_LAYERS)
        for row in sorted(layers[name], key=lambda row: row["fid"])
    ]


def content(feature):
    area = feature["area_ha"]
    area = "NaN" if area is not None and math.isnan(area) else area
    return feature["process_id"], area, shapes.to_canonical_wkb(feature["plain"])


def classify_features(features, registry):
    allowed_ids = get_active_process_ids(registry) | {None}
    seen = set()
    classified = []
    for feature in features:
        is_duplicate = content(feature) in seen and None not in content(feature)
        status = (
            "purged"
            if feature["process_id"] not in allowed_ids
            else "deduplicated" if is_duplicate else "kept"
        )
        seen.add(content(feature))
        classified.append(feature | {"fate": status})
    return classified


def filter_kept_features(features):
    return [feature for feature in features if feature["fate"] == "kept"]


def _with_surface_metrics(row, jts):
    surface = jts.surface(row["plain"])
    return row | {
        "reason": row["plain"] and jts.reason(row["plain"]),
        "surface": surface,
        "surface_ha": row["plain"] and (surface.getArea() / 10_000 if surface else 0.0),
        "bounds": surface and jts.bounds(surface),
    }


@cache
def features(folder, jts):
    """Load a folder's features with their ``fate``, ``reason``, ``surface`` and ``bounds``."""
    merged = merge_layers({name: read_rows(folder, name) for name in AREA_LAYERS})
    return [
        _with_surface_metrics(row, jts)
        for row in classify_features(merged, read_rows(folder, "process_registry"))
    ]


def mapped(folder, jts):
    return [
        feature
        for feature in filter_kept_features(features(folder, jts))
        if feature["surface"]
    ]


@cache
def municipalities(folder, jts):
    rows = read_rows(folder, "municipalities")
    return [
        _with_surface_metrics(row | {"plain": shapes.read(row["shape"])}, jts)
        for row in rows
    ]


def bounds_within_distance(left, right, distance=0):
    a, b = left["bounds"], right["bounds"]
    return (
        a
        and b
        and all(
            a[i] - distance <= b[i + 2] and b[i] - distance <= a[i + 2] for i in (0, 1)
        )
    )


@cache
def unzip(payload):
    """Return an archive's file contents by name, or the rejection reason as a string."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        files = {member.filename: archive.read(member) for member in archive.infolist()}
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt"
    if any(name.startswith("/") or ".." in name.split("/") for name in files):
        return "unsafe_name"
    return {name: content for name, content in files.items() if not name.endswith("/")}


def texts(payload, layer):
    """Read a layer's CSV records as tuples of raw strings, keeping only its schema columns."""
    header, *rows = csv.reader(
        io.StringIO(unzip(payload)[f"{layer}.csv"].decode(), newline="")
    )
    return [
        tuple(dict(zip(header, row, strict=True))[c] for c in LAYERS[layer])
        for row in rows
    ]


def parse_layer_rows(payload, layer):
    return [
        {
            c: TYPE_PARSERS[dtype](text) if text else None
            for (c, dtype), text in zip(LAYERS[layer].items(), row)
        }
        for row in texts(payload, layer)
    ]


@cache
def verdict(payload):
    files = unzip(payload)
    if isinstance(files, str):
        return files, None

    def has_missing_column(layer):
        header = (
            files[f"{layer}.csv"].splitlines()[0].decode().replace('"', "").split(",")
        )
        return not set(LAYERS[layer]) <= set(header)

    def has_bad_row(layer):
        try:
            return parse_layer_rows(payload, layer) is None
        except ValueError:
            return True

    def has_bad_key(layer):
        fids = [row["fid"] for row in parse_layer_rows(payload, layer) if "fid" in row]
        return len(set(fids) - {None}) < len(fids)

    checks = {
        "missing_layer": lambda layer: f"{layer}.csv" not in files,
        "missing_column": has_missing_column,
        "bad_row": has_bad_row,
        "bad_key": has_bad_key,
    }
    failures = (
        (name, layer)
        for name, fails in checks.items()
        for layer in sorted(LAYERS)
        if fails(layer)
    )
    return next(failures, ("sound", None))


def downloaded(run):
    return (
        run["http_status"] is not None
        and run["http_status"] < 300
        and run["payload"] is not None
    )


def replay_runs(runs):
    """Replay runs in order, adding each ``outcome``, ``previous`` load and published state."""
    last_load, last_success, processed = {}, {}, []
    for run in sorted(runs, key=lambda run: (run["started_at"], run["run_id"])):
        source = run["source_id"]
        previous = last_load.get(run["source_id"])
        if not downloaded(run):
            outcome = "download_failed"
        elif run["interrupted"]:
            outcome = "interrupted"
        elif verdict(run["payload"])[0] != "sound":
            outcome = "rejected"
        elif previous and previous["payload"] == run["payload"]:
            outcome, last_success[source] = "unchanged", run
        else:
            outcome, last_success[source], last_load[source] = "loaded", run, run
        state = {"shown": last_load.get(source), "last_good": last_success.get(source)}
        processed.append(run | {"outcome": outcome, "previous": previous} | state)
    return processed


def loads(folder):
    return [
        run
        for run in replay_runs(read_rows(folder, "snapshot_runs"))
        if run["outcome"] == "loaded"
    ]


@cache
def archive_features(payload):
    merged = merge_layers(
        {name: parse_layer_rows(payload, name) for name in AREA_LAYERS},
        shapes.parse_text,
    )
    return classify_features(merged, parse_layer_rows(payload, "process_registry"))
