"""Test that shards have balanced row counts, contiguous slots and the corpus source mix."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from claimbook.llm import queries
from claimbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    generate_text,
    table,
    write_corpus,
)
from tests.support import plain
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples

SOURCE_SIZES = {"hot": 700, "large": 331, None: 90, "small": 17, "single": 1}
ROWS = [
    (n, f"text {n}", None, source)
    for source, size in SOURCE_SIZES.items()
    for n in range(size)
]
ROWS += [
    (None, text, None, "odd") for text in [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
]
ROWS += [(1, "the very same row", None, "copies")] * 150


def assert_balanced(rows, num_shards):
    by_shard = plain.group_by(rows, "shard")
    assert sorted(by_shard) == list(range(num_shards))
    assert {len(shard) for shard in by_shard.values()} <= {
        len(rows) // num_shards,
        len(rows) // num_shards + 1,
    }
    source_totals = Counter(row["source"] for row in rows)
    for shard in by_shard.values():
        shard.sort(key=lambda row: row["slot"])
        assert [row["slot"] for row in shard] == list(range(len(shard)))
        for prefix in (shard, shard[:40]):
            counts = Counter(row["source"] for row in prefix)
            assert all(
                abs(counts[s] - n * len(prefix) / len(rows)) < 3
                for s, n in source_totals.items()
            )


def test_assigns_all_rows_to_shards_stratified_by_source(scattered, tmp_path):
    rows = collect_dicts(
        queries.shard_assignments(scattered, write_corpus(tmp_path, documents=ROWS))
    )
    assert_balanced(rows, 8)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in ROWS]
    assert_same_rows(
        [
            (r["doc_id"], r["size"], r["text_crc32"], r["law"], r["grown_shard"])
            for r in rows
        ],
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded
        ],
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_assignments(df, seed):
        return set(
            collect_tuples(assign_shards(df.select("doc_id", "source"), 5, seed))
        )

    docs = table(spark, "documents", ROWS)
    baseline = collect_assignments(docs, 1)
    assert baseline == collect_assignments(
        table(spark, "documents", ROWS[::-1]).repartition(7), 1
    )
    assert len(baseline & collect_assignments(docs, 2)) < len(baseline) / 10


def test_written_shards_contain_all_rows_in_slot_order(scattered, tmp_path):
    docs = table(scattered, "documents", ROWS)
    write_shards(docs, str(tmp_path / "shards"), 3)
    written = scattered.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select(docs.columns), collect_tuples(docs))
    assert_balanced(collect_dicts(written), 3)
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_preserves_columns_on_small_input_and_rejects_zero_shards(spark):
    docs = table(spark, "documents", ROWS[:1])
    assert_preserves_columns(lambda df: assign_shards(df, 8), docs)
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(docs, 0)
