"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Every
benchmark n-gram is looked up by backward search, matches are located through the sampled suffix
array, and overlapping matches are merged into spans. Documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections import defaultdict
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.batches import (
    LOWER_ALNUM_TRANSLATION,
    Words,
    concat_ranges,
    make_sliced_udf,
)
from claimbook.llm.fm_index import FmIndex
from claimbook.llm.frames import bind, sanitize_text, with_struct_fields
from claimbook.storage.folders import checkpoint

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

# Reserved FM-index symbols. A shard's words are numbered from FIRST_WORD.
END_OF_SHARD, END_OF_TEXT, UNKNOWN_WORD, FIRST_WORD = range(4)

OUTPUT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")

_RUN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int32())
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "runs": pa.list_(_RUN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    threshold_pct: int = 5,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with its n-gram overlap with a benchmark of ``(item_id, text)`` rows.

    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter.
    The added columns are:

    - ``n_words``: the number of words in the text.
    - ``n_hit``: the number of words covered by a matching n-gram.
    - ``item_ids``: the distinct ids of the matching items, sorted as strings.
    - ``spans``: the runs of matched words, as zero-based ``start`` and ``end`` character offsets.
    - ``contaminated``: whether ``n_hit`` is nonzero and at least ``threshold_pct`` percent of
      ``n_words``.

    In both tables, null and empty texts have no words. A null item id is treated as an empty
    string. Duplicate rows get the same result. The benchmark is measured and broadcast in blocks
    of about ``block_bytes``, with one pass over the documents per block.
    """
    items = benchmark.select(
        sanitize_text("item_id").alias("id"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("id") + F.octet_length("text"))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    temp_column = OUTPUT_COLUMNS[0]
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block_idx
        )
        overlap = _find_overlaps(
            block, ngram_size, shard_bytes, sanitize_text(text_column)
        )
        if block_idx:
            docs = checkpoint(docs).withColumn(
                temp_column, F.array(temp_column, overlap)
            )
            overlap = _merge_overlaps(F.col(temp_column))
        docs = docs.withColumn(temp_column, overlap)
    return with_struct_fields(
        docs, _build_report(F.col(temp_column), threshold_pct), OUTPUT_COLUMNS
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    threshold_pct: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``find_contamination`` and remove matched spans from the rest."""
    annotated = find_contamination(
        docs, benchmark, ngram_size, threshold_pct, text_column
    )
    cleaned = remove_spans(F.col(text_column), F.col("spans"))
    return annotated.filter("NOT contaminated").withColumn(text_column, cleaned)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans``, which must be sorted and disjoint, from the text."""

    def concat_gaps(full_text: Column) -> Column:
        def gap_before(span: Column, i: Column) -> Column:
            start = F.zeroifnull(F.get(spans, i - 1)["end"])
            return F.substr(full_text, start + 1, span["start"] - start)

        tail = F.substr(full_text, F.element_at(spans, -1)["end"] + 1)
        return F.concat(F.array_join(F.transform(spans, gap_before), ""), tail)

    return F.when(F.size(spans) > 0, bind(sanitize_text(text), concat_gaps)).otherwise(
        text
    )


class NgramIndex:
    """The n-grams of a benchmark block, stored as ranges into a single array of word ids."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = Words.of(items["text"].combine_chunks(), LOWER_ALNUM_TRANSLATION)
        self.codes, self.vocabulary = words.coded()
        sizes = np.minimum(words.counts(), ngram_size)
        n_ngrams = np.where(sizes, words.counts() - sizes + 1, 0)
        self.item_ids = items["id"].to_pylist()
        self.item = np.repeat(np.arange(len(n_ngrams)), n_ngrams)
        self.ends, self.lengths = (
            concat_ranges(words.first[:-1] + sizes, n_ngrams),
            sizes[self.item],
        )


def _find_overlaps(
    block: DataFrame, ngram_size: int, shard_bytes: int, text: Column
) -> Column:
    items = block.sparkSession.sparkContext.broadcast(block.toArrow())
    search = make_sliced_udf(
        lambda: partial(_search_shard, NgramIndex(items.value, ngram_size)),
        _OVERLAP_TYPE,
        shard_bytes,
    )
    return search(text)


def _search_shard(phrases: NgramIndex, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, LOWER_ALNUM_TRANSLATION)
    codes, vocabulary = words.coded()
    shard = np.insert(codes + FIRST_WORD, words.first[1:], END_OF_TEXT)
    shard[-1] = END_OF_SHARD
    index = FmIndex(shard, len(vocabulary) + FIRST_WORD)

    symbols = pc.add(pc.index_in(phrases.vocabulary, vocabulary), FIRST_WORD)
    symbols = symbols.fill_null(UNKNOWN_WORD).to_numpy()[phrases.codes]
    low, high = index.search(symbols, phrases.ends, phrases.lengths)
    matched = np.flatnonzero(low < high)
    # Identical n-grams share a suffix array range, so deduplicate to locate each range only once.
    distinct, inverse = np.unique(
        np.stack([low, high, phrases.lengths])[:, matched], axis=1, return_inverse=True
    )
    low, high, lengths = distinct
    ngram_idx = np.repeat(np.arange(len(low)), high - low)
    positions = index.locate(concat_ranges(low, high - low))
    text_idx = (words.first + np.arange(len(words.first))).searchsorted(
        positions, "right"
    ) - 1

    ngram_item_ids = defaultdict(set)
    item_ids = defaultdict(set)
    for n, item in zip(inverse.tolist(), phrases.item[matched].tolist()):
        ngram_item_ids[n].add(phrases.item_ids[item])
    for row, n in set(zip(text_idx.tolist(), ngram_idx.tolist())):
        item_ids[row] |= ngram_item_ids[n]
    runs = _merge_hit_runs(texts, words, positions, lengths[ngram_idx])
    counts = enumerate(words.counts().tolist())
    return pa.array(
        [(n, sorted(item_ids[row]), runs.get(row, [])) for row, n in counts],
        _OVERLAP_TYPE,
    )


def _merge_hit_runs(
    texts: pa.Array, words: Words, positions: np.ndarray, lengths: np.ndarray
) -> dict:
    """Merge matches into contiguous runs per text, with both word and character offsets."""
    text_positions = words.first + np.arange(len(words.first))
    bincount = partial(np.bincount, minlength=text_positions[-1])
    is_hit = np.cumsum(bincount(positions) - bincount(positions + lengths)) > 0
    bounds = np.flatnonzero(np.diff(is_hit, prepend=False))
    rows, starts = np.unique(
        text_positions.searchsorted(bounds, "right") - 1, return_index=True
    )
    runs = {}
    for row, row_bounds in zip(rows.tolist(), np.split(bounds, starts[1:])):
        word_offsets = (row_bounds - text_positions[row]).reshape(-1, 2)
        first, last = (words.first[row] + word_offsets - [0, 1]).T
        byte_offsets = np.c_[
            words.starts[first], words.starts[last] + words.lengths[last]
        ].ravel()
        encoded = texts[row].as_buffer().to_pybytes()
        byte_ranges = pairwise([0, *(byte_offsets - words.text_starts[row])])
        char_offsets = list(
            accumulate(len(encoded[a:b].decode()) for a, b in byte_ranges)
        )
        runs[row] = list(
            map(tuple, np.c_[word_offsets, np.reshape(char_offsets, (-1, 2))].tolist())
        )
    return runs


def _merge_overlaps(overlaps: Column) -> Column:
    """Merge a text's overlaps from multiple benchmark blocks, as if they were a single block."""

    def merge(merged: Column, run: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        ends = [F.greatest(last[end], run[end]) for end in ("end_word", "end")]
        extended = last.withField("end_word", ends[0]).withField("end", ends[1])
        return F.when(
            run["first_word"] <= last["end_word"],
            F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended),
        ).otherwise(F.array_append(merged, run))

    runs = F.sort_array(F.flatten(overlaps["runs"]))
    return F.struct(
        overlaps[0]["n_words"].alias("n_words"),
        F.sort_array(F.array_distinct(F.flatten(overlaps["item_ids"]))).alias(
            "item_ids"
        ),
        F.aggregate(runs, F.slice(runs, 1, 0), merge).alias("runs"),
    )


def _build_report(overlap: Column, threshold_pct: int) -> Column:
    runs = overlap["runs"]
    n_words = overlap["n_words"]
    n_hit = F.aggregate(
        runs, F.lit(0).cast("long"), lambda acc, r: acc + r.end_word - r.first_word
    )
    spans = F.transform(
        runs, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))
    )
    contaminated = (n_hit > 0) & (100 * n_hit >= threshold_pct * n_words)
    values = (n_words, n_hit, overlap["item_ids"], spans, contaminated)
    return F.struct(*(value.alias(name) for name, value in zip(OUTPUT_COLUMNS, values)))
