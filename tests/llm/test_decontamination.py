"""Test the FM-index against naive search, and decontamination against a join on all n-grams."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimbook.llm import queries, statements
from claimbook.llm.decontamination import decontaminate, find_contamination
from claimbook.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    get_executed_plan,
    generate_text,
    run_sql,
    table,
    write_corpus,
)
from tests.support.tables import assert_same_rows, collect_tuples

PASSAGE = generate_text(0, 40).split()
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE[:20])),
    (9, " ".join(PASSAGE[5:33])),
    (9, " ".join(PASSAGE[5:33])),
    (None, " ".join(PASSAGE[33:])),
    (2, "Straße ǅ"),
    (3, "SAME"),
    (4, None),
    (5, "..."),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(PASSAGE),
    "é😀 " + " -- ".join(PASSAGE[3:18]).upper(),
    " ".join(PASSAGE[:12]),
    " ".join(PASSAGE[12:24]),
    f"{generate_text(1, 247)} {' '.join(PASSAGE[:13])}",
    f"{generate_text(1, 248)} {' '.join(PASSAGE[:13])}",
    "same " * 3_000,
]
ROWS = [(n % 15 or None, text) for n, text in enumerate(TEXTS)] * 2


@given(st.lists(st.integers(1, 3), max_size=200), st.sampled_from([1, 2**25]))
def test_suffix_array(symbols, scale):
    text = [symbol * scale for symbol in symbols] + [0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


@given(
    st.lists(st.integers(1, 4), max_size=300),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_backward_search_locates_every_occurrence(symbols, pattern):
    index = FmIndex(np.array([*symbols, 0]), 6)
    size = np.array([len(pattern)])
    (low,), (high,) = index.search(np.array(pattern), size, size)
    expected = [
        n for n in range(len(symbols)) if symbols[n : n + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_overlaps_match_reference_sql(spark, samples, tmp_path, tables):
    data_dir = samples / tables
    if tables == "odd":
        data_dir = write_corpus(tmp_path, documents=ROWS, benchmark=BENCHMARK_ITEMS)
    expected = run_sql(data_dir, statements.BENCHMARK_OVERLAPS_SQL)
    result = queries.benchmark_overlaps(spark, data_dir)
    assert {row[-1] for row in expected if row[2]} == {False, True}
    assert "Exchange" not in get_executed_plan(result)
    assert_same_rows(result, expected)


def test_result_is_independent_of_shard_and_block_size(spark):
    docs = documents(spark, ROWS)
    benchmark = table(spark, "benchmark", BENCHMARK_ITEMS)
    result = find_contamination(docs, benchmark, shard_bytes=100, block_bytes=100)
    assert_same_rows(result, collect_tuples(find_contamination(docs, benchmark)))


def test_spans_are_merged_and_removed_from_retained_documents(spark):
    filler = generate_text(2, 400_000)
    rows = [
        (1, f"😀 Red, fox; JUMPS! é red fox {filler} fox jumps"),
        (2, "a red fox"),
        (3, None),
    ]
    benchmark = table(spark, "benchmark", [(1, "red fox"), (2, "fox jumps")])
    cleaned = decontaminate(documents(spark, rows), benchmark)
    assert_same_rows(
        cleaned.selectExpr(
            "doc_id", "text", "n_hit", "item_ids", "slice(spans.start, 1, 2)"
        ),
        [(1, f"😀 ! é  {filler} ", 7, ["1", "2"], [2, 21]), (3, None, 0, [], [])],
    )


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, [], [(1, None)]])
def test_preserves_columns_and_handles_empty_input(spark, items):
    benchmark = table(spark, "benchmark", items)
    assert_preserves_columns(
        lambda df: find_contamination(df, benchmark), documents(spark, ROWS)
    )
