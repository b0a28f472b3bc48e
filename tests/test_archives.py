"""Tests for archive extraction, validation and ingestion. The malformed files are synthetic."""

import zipfile

from claimbook.jobs import ingest, ledger
from claimbook.kernels.encoding import from_wkt, to_wkb
from claimbook.operators import loads
from claimbook.plans import geometry, snapshots
from claimbook.schemas import LAYERS
from claimbook.sources import archives
from claimbook.storage.store import Store
from tests.support import plain, shapes
from tests.support.archives import build_valid_archive, members, build_zip, run
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_tuples,
)

HOLDERS_HEADER = b"person_id,holder_name,holder_kind,tax_id\n"


def build_archive_with_holders(body):
    return build_zip(members(holders=HOLDERS_HEADER + body))


def build_archive_with_row(layer, **values):
    return build_zip(members(**{layer: [values]}))


def corrupt_payload(payload, text):
    return payload.replace(text, text.swapcase(), 1)


UNCOMPRESSED_ARCHIVE = build_zip(
    [("notes.txt", b"old note"), *members(), ("notes.txt", b"new note")],
    zipfile.ZIP_STORED,
)
VALIDATION_CASES = [
    (build_zip(members()), "sound", None),
    (UNCOMPRESSED_ARCHIVE, "sound", None),
    (
        build_zip(
            [("holders.csv", b"junk"), *members(), ("a..b/..c", b""), ("more/", b"")]
        ),
        "sound",
        None,
    ),
    (
        build_zip(
            members(holders=b"x,tax_id,holder_kind,holder_name,person_id\r\n,,,,\r\n")
        ),
        "sound",
        None,
    ),
    (
        build_archive_with_holders(
            b'1,"a ""b"",\r\nc",' + b"k" * 300_000 + b",last line without an end"
        ),
        "sound",
        None,
    ),
    (
        build_archive_with_row(
            "active_areas", fid=-(2**63), area_ha="-1.5e3", shape="see paper"
        ),
        "sound",
        None,
    ),
    (b"", "corrupt", None),
    (UNCOMPRESSED_ARCHIVE[:-1], "corrupt", None),
    (corrupt_payload(UNCOMPRESSED_ARCHIVE, b"old note"), "corrupt", None),
    (
        corrupt_payload(
            build_zip([("../x", b"some text")], zipfile.ZIP_STORED), b"some text"
        ),
        "corrupt",
        None,
    ),
    (build_zip([("/etc/x", b"")]), "unsafe_name", None),
    (build_zip([*members(), ("a/../../", b"")]), "unsafe_name", None),
    (build_zip([]), "missing_layer", "active_areas"),
    (
        build_zip(
            [*members(holders=None, active_areas=b"x"), ("Holders.csv", HOLDERS_HEADER)]
        ),
        "missing_layer",
        "holders",
    ),
    (
        build_zip(members(process_events=b"", holders=HOLDERS_HEADER + b"x\n")),
        "missing_column",
        "process_events",
    ),
    (build_zip(members(holders=b" " + HOLDERS_HEADER)), "missing_column", "holders"),
    (build_archive_with_holders(b"1,a,b\n"), "bad_row", "holders"),
    (build_archive_with_holders(b"1,a,b,c,d\n"), "bad_row", "holders"),
    (build_archive_with_holders(b"1,a,b,c\n\n2,a,b,c\n"), "bad_row", "holders"),
    (build_archive_with_holders(b"1,Jos\xe9,b,c\n"), "bad_row", "holders"),
    (build_archive_with_holders(b'1,a,b,"never closed\n'), "bad_row", "holders"),
    (build_archive_with_row("holders", person_id="1.0"), "bad_row", "holders"),
    (build_archive_with_row("holders", person_id=2**63), "bad_row", "holders"),
    (
        build_archive_with_row("available_areas", fid=1, auction_round=2**31),
        "bad_row",
        "available_areas",
    ),
    (
        build_archive_with_row("available_areas", fid=1, area_ha="1d"),
        "bad_row",
        "available_areas",
    ),
    (
        build_archive_with_row("process_holders", start_date="2023-02-29"),
        "bad_row",
        "process_holders",
    ),
    (
        build_archive_with_row("process_events", event_ts="2024-01-31"),
        "bad_row",
        "process_events",
    ),
    (
        build_zip(members(active_areas=[{}], holders=[{"person_id": "x"}])),
        "bad_row",
        "holders",
    ),
    (
        build_archive_with_row("process_registry", process_id="1/2000"),
        "bad_key",
        "process_registry",
    ),
    (
        build_zip(
            members(leased_areas=[{"fid": "7"}, {"fid": "07"}], process_registry=[{}])
        ),
        "bad_key",
        "leased_areas",
    ),
]


def test_invalid_archives_are_classified_and_quarantined(spark, tmp_path):
    runs_df = create_dataframe(
        spark,
        "snapshot_runs",
        [run(n, case[0]) for n, case in enumerate(VALIDATION_CASES)],
    )
    release = ingest.validate_archives(runs_df, Store(spark, tmp_path))
    expected = [
        (n, 1, verdict, layer, payload)
        for n, (payload, verdict, layer) in enumerate(VALIDATION_CASES)
    ]
    assert_same_rows(release["verdicts"], [row[:-1] for row in expected])
    assert_same_rows(
        release["quarantine"], [row for row in expected if row[2] != "sound"]
    )


def test_archive_validation(spark, folder):
    downloads = filter(plain.downloaded, read_rows(folder, "snapshot_runs"))
    assert_same_rows(
        snapshots.archive_validation(spark, folder),
        [
            (r["run_id"], r["source_id"], *plain.verdict(r["payload"]))
            for r in downloads
        ],
    )


def test_archive_extraction(spark, folder, tmp_path):
    downloads = filter(plain.downloaded, read_rows(folder, "snapshot_runs"))
    extracted = {row["run_id"]: plain.unzip(row["payload"]) for row in downloads}
    rejected = {
        run_id: reason
        for run_id, reason in extracted.items()
        if isinstance(reason, str)
    }
    assert_same_rows(
        snapshots.archive_expand(spark, folder, tmp_path),
        [
            (run_id, name, len(content), plain.sha256(content))
            for run_id in extracted.keys() - rejected.keys()
            for name, content in extracted[run_id].items()
        ],
    )
    assert_same_rows(
        Store(spark, tmp_path).current()["refused"].drop("error"), rejected.items()
    )


def test_extraction_keeps_last_duplicate_member_and_skips_directories(spark, tmp_path):
    payload = build_zip(
        [("é/A.txt", b"old"), ("é/", b""), ("é/A.txt", b"new"), ("é/a.txt", b"")]
    )
    release = ingest.expand_archives(
        create_dataframe(spark, "snapshot_runs", [run(1, payload)]),
        Store(spark, tmp_path),
    )
    assert_same_rows(
        release["contents"].select("member_name", "content"),
        [("é/A.txt", b"new"), ("é/a.txt", b"")],
    )


def test_large_member_is_stored_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "BATCH_BYTES", 4)
    runs_df = create_dataframe(
        spark,
        "snapshot_runs",
        [run(1, build_zip([("a", b"12345678"), ("b", b"12345")]))],
    )
    release = ingest.expand_archives(runs_df, Store(spark, tmp_path))
    assert_same_rows(
        release["contents"].drop("run_id"),
        [("a", 0, b"1234"), ("a", 4, b"5678"), ("b", 0, b"1234"), ("b", 4, b"5")],
    )
    assert_same_rows(
        release["members"].drop("run_id"),
        [("a", 8, plain.sha256(b"12345678")), ("b", 5, plain.sha256(b"12345"))],
    )


def test_each_member_is_extracted_once(monkeypatch):
    contents = [*members(), ("notes", b"")]
    opened = []
    original_open = zipfile.ZipFile.open
    payload = build_zip(contents)
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda zf, member: opened.append(member.filename) or original_open(zf, member),
    )
    assert not list(archives._record_rows(payload, True)) and list(
        archives._member_rows(payload)
    )
    assert sorted(opened) == sorted(name for name, _ in contents * 2)


def test_ingest_limits_lookback_and_is_idempotent(spark, tmp_path, monkeypatch):
    opened, open_archives = [], loads.open_archives

    def spy_open_archives(runs_df, selected_df, **options):
        opened.extend(collect_tuples(selected_df.select("source_id")))
        return open_archives(runs_df, selected_df, **options)

    monkeypatch.setattr(loads, "open_archives", spy_open_archives)
    runs = [run(n, build_valid_archive(f"p{n}")) for n in range(1, 101)] + [
        run(101, b"junk")
    ]
    runs += [run(200, build_valid_archive("deep"), 2)] + [
        run(n, b"junk %d" % n, 2) for n in range(201, 221)
    ]
    for _ in range(2):
        release = ingest.ingest_layers(
            create_dataframe(spark, "snapshot_runs", runs), Store(spark, tmp_path)
        )
        assert release.number == 1 and sorted(opened) == [(1,)] * 3 + [(2,)] * 21
    assert_same_rows(
        release["active_areas"].select("process_id"), [("p100",), ("deep",)]
    )


def test_geometry_from_wkt(spark, folder):
    expected = []
    for load in plain.loads(folder):
        for f in plain.archive_features(load["payload"]):
            status = "ok" if f["plain"] else "unreadable" if f["shape"] else "missing"
            expected.append(
                (
                    load["run_id"],
                    *f["key"],
                    status,
                    f["plain"] and shapes.to_canonical_wkb(f["plain"]).hex(),
                )
            )
    assert_same_rows(geometry.geometry_from_text(spark, folder), expected)


def test_ingest_stores_latest_valid_archive_per_source(spark, folder, tmp_path):
    summary = collect_tuples(snapshots.layer_ingest(spark, folder, tmp_path))
    release = Store(spark, tmp_path).current()
    latest_by_source = {
        r["source_id"]: r["last_good"]
        for r in plain.replay_runs(read_rows(folder, "snapshot_runs"))
    }
    expected_summary = []
    for layer in LAYERS:
        expected_rows = []
        for latest in filter(None, latest_by_source.values()):
            rows = plain.parse_layer_rows(latest["payload"], layer)
            for row in rows if "shape" in LAYERS[layer] else ():
                row["shape"] = shapes.to_canonical_wkb(shapes.parse_text(row["shape"]))
            expected_rows += [
                (latest["source_id"], latest["run_id"], *row.values()) for row in rows
            ]
            cells = [value for row in rows for value in row.values()]
            char_count = sum(len(value) for value in cells if isinstance(value, str))
            expected_summary.append(
                (
                    latest["source_id"],
                    layer,
                    latest["run_id"],
                    len(rows),
                    cells.count(None),
                    char_count,
                )
            )
        assert_same_rows(ledger.published(release, layer), expected_rows)
    assert_same_rows(summary, expected_summary)


def test_reload_overwrites_only_its_source_and_ignores_stale_data(spark, tmp_path):
    def ingest_runs(*runs):
        release = ingest.ingest_layers(
            create_dataframe(spark, "snapshot_runs", runs), Store(spark, tmp_path)
        )
        return sorted(
            collect_tuples(
                ledger.published(release, "active_areas").select(
                    "source_id", "process_id"
                )
            )
        )

    first_batch = [
        run(n, build_valid_archive(process), source_id=n, day=5)
        for n, process in enumerate("abcd", start=1)
    ]
    assert ingest_runs(*first_batch) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    second_batch = [
        run(6, build_valid_archive("e"), 1),
        run(7, build_valid_archive(), 2),
        run(8, b"junk", 3),
        run(9, build_valid_archive("f"), 4, day=1),
    ]
    assert ingest_runs(*second_batch) == [(1, "e"), (3, "c"), (4, "d")]
    assert collect_tuples(Store(spark, tmp_path).current()["refused"]) == [
        (8, 3, "corrupt", None)
    ]


def test_single_2d_ring_uses_fast_path_and_matches_general_parser(monkeypatch):
    ring = "(-0.0 0,10.25 -3, 007 0.1,-0 0)"
    parser_calls = []
    simple = [
        f"POLYGON ({ring})",
        f"MULTIPOLYGON(({ring}))",
        f"POLYGON ((1 {'9' * 400}))",
    ]
    fallback = [
        f"POLYGON (({ring}))",
        f"MULTIPOLYGON ({ring})",
        f"POLYGON ({ring},{ring})",
    ]
    fallback += [
        "POLYGON Z ((1 2 3))",
        "POLYGON ((1 2 3))",
        "POLYGON ((nan 1e3))",
        "POLYGON EMPTY",
    ]
    monkeypatch.setattr(
        archives, "from_wkt", lambda text: parser_calls.append(text) or from_wkt(text)
    )
    rows = [{"fid": fid, "shape": text} for fid, text in enumerate(simple + fallback)]
    records = archives._record_rows(
        build_zip(members(active_areas=rows)), with_shapes=True
    )
    actual = [shape for _, (layer, _, shape, _) in records if layer == "active_areas"]
    assert actual == [to_wkb(from_wkt(text)) for text in simple + fallback]
    assert parser_calls == fallback
