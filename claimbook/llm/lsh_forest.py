"""Word shingles, MinHash signatures and LSH forest search (Bawa et al., 2005).

Each tree labels a text with a sequence of MinHash values. Texts with Jaccard similarity ``s`` share
a prefix of ``d`` values with probability ``s ** d``, so the search starts with the longest prefixes
and shortens them until even pairs at the similarity threshold reach the target recall.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from claimbook.llm.batches import (
    LOWER_ALNUM_TRANSLATION,
    Words,
    cut,
    mix64,
    offsets,
    concat_ranges,
)

# Shingles are hashed in batches of this size to keep the working set in the CPU cache.
HASH_BATCH = 512

SKETCH_TYPE = pa.struct({"digest": pa.binary(), "stems": pa.list_(pa.int64())})


class LshForest(NamedTuple):
    """A MinHash LSH forest with a Jaccard similarity threshold and a target recall."""

    similarity: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 12

    def chance(
        self, similarity: np.ndarray | float, prefix_len: int
    ) -> np.ndarray | float:
        """Return the probability that a pair shares a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def shortest_prefix(self) -> int:
        """Return the longest prefix length that meets the target recall at the threshold."""
        lengths = range(1, self.depth + 1)
        valid_lengths = [
            n for n in lengths if self.chance(self.similarity, n) >= self.recall
        ]
        if not valid_lengths:
            raise ValueError(
                f"{self.trees} trees can't reach a recall of {self.recall}"
            )
        return max(valid_lengths)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set ``digest`` and a hash of its shortest prefix per tree."""
        prefix_len = self.shortest_prefix()
        shingle_sets = list(self._hashed_sets(self._words(texts)))
        prefix_hashes = np.tile(
            np.arange(self.trees, dtype=np.uint64), (len(shingle_sets), 1)
        )
        for minhashes in self._labels(shingle_sets, prefix_len).transpose(2, 0, 1):
            prefix_hashes = mix64(mix64(prefix_hashes) + minhashes)
        bounds = offsets([self.trees] * len(shingle_sets))
        columns = [
            pa.array(
                [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets],
                pa.binary(),
            ),
            pa.ListArray.from_arrays(bounds, prefix_hashes.view(np.int64).ravel()),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(SKETCH_TYPE))

    def search(self, texts: pa.Array, pair_mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the rows, columns and Jaccard similarities of the similar pairs in ``pair_mask``.

        Each shorter prefix adds candidates, which are verified against their exact shingles. The
        search only stops before the shortest prefix if no pairs are pending, so the target recall
        holds for every pair, regardless of how many closer neighbours its texts have.
        """
        words = self._words(texts)
        tries = Tries(self._labels(list(self._hashed_sets(words)), self.depth))
        shingle_sets = ShingleSets(*self._shingles(words, words.coded()[0] + 1))
        jaccard = np.zeros(pair_mask.shape)
        pending = pair_mask.copy()
        for prefix_len in range(self.depth, self.shortest_prefix() - 1, -1):
            candidates = pending & tries.sharing(prefix_len)
            pending &= ~candidates
            for row in np.flatnonzero(candidates.any(axis=1)):
                jaccard[row, candidates[row]] = shingle_sets.jaccard(
                    row, candidates[row]
                )
            if not pending.any():
                break
        is_similar = jaccard >= self.similarity
        return *np.nonzero(is_similar), jaccard[is_similar]

    def _words(self, texts: pa.Array) -> Words:
        """Tokenise into lowercase words. A wordless text becomes one token unique to its value."""
        lower = pc.utf8_lower(texts)
        wordless = pc.invert(pc.match_substring_regex(lower, r"[a-z0-9]|[^\x00-\x7F]"))
        if wordless.true_count:
            hex_tokens = [
                f"\uffff{t.encode().hex()}" for t in lower.filter(wordless).to_pylist()
            ]
            lower = pc.replace_with_mask(
                lower, wordless, pa.array(hex_tokens, lower.type)
            )
        return Words.of(lower, LOWER_ALNUM_TRANSLATION)

    def _shingles(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of word values per shingle and per-text offsets. Zero-pad short texts."""
        width = self.shingle_words
        word_counts = words.counts()
        padded_offsets = offsets(np.maximum(word_counts, width))
        padded = np.zeros(padded_offsets[-1], values.dtype)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = values
        shingle_counts = np.diff(padded_offsets) - width + 1
        return sliding_window_view(padded, width)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ], offsets(shingle_counts)

    def _hashed_sets(self, words: Words) -> Iterator[np.ndarray]:
        shingles, bounds = self._shingles(words, words.hashes())
        hashes = mix64(shingles @ _odd_numbers(self.shingle_words))
        for start, end in pairwise(bounds):
            sorted_hashes = np.sort(hashes[start:end])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]

    def _labels(self, shingle_sets: list[np.ndarray], prefix_len: int) -> np.ndarray:
        """Compute the first ``prefix_len`` MinHash values of each set in each tree."""
        permutations = _odd_numbers(prefix_len * self.trees).astype(np.uint32)[:, None]
        signatures = np.full(
            (len(shingle_sets), len(permutations)), 2**32 - 1, np.uint32
        )
        for row, hashes in zip(signatures, shingle_sets):
            hashes32 = hashes.astype(np.uint32) | 1
            for start in range(0, len(hashes32), HASH_BATCH):
                np.minimum(
                    row,
                    (permutations * hashes32[start : start + HASH_BATCH]).min(1),
                    out=row,
                )
        return signatures.reshape(len(shingle_sets), prefix_len, self.trees).transpose(
            0, 2, 1
        )


class Tries:
    """One trie per tree, stored as sorted labels and the common prefix lengths of neighbours."""

    def __init__(self, labels: np.ndarray):
        self.order = np.lexsort(labels.T[::-1])
        sorted_labels = np.take_along_axis(
            labels.transpose(1, 0, 2), self.order[:, :, None], axis=1
        )
        self.common = np.zeros(self.order.shape, np.int64)
        self.common[:, 1:] = (
            (sorted_labels[:, 1:] == sorted_labels[:, :-1]).cumprod(axis=2).sum(axis=2)
        )

    def sharing(self, prefix_len: int) -> np.ndarray:
        """Return a mask of the text pairs that share a prefix of this length in any tree."""
        node_ids = np.empty(self.order.shape, np.int32)
        np.put_along_axis(
            node_ids, self.order, (self.common < prefix_len).cumsum(axis=1), axis=1
        )
        chunks = np.array_split(node_ids, -(-node_ids.shape[1] // 64), axis=1)
        return np.concatenate(
            [
                (chunk[:, :, None] == node_ids[:, None, :]).any(axis=0)
                for chunk in chunks
            ]
        )


class ShingleSets:
    """Exact shingle sets, stored as bitsets over the shingles that occur in multiple texts."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray):
        shingle_bytes = cut(
            shingles.tobytes(), np.arange(len(shingles) + 1) * shingles[0].nbytes
        )
        text_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        entries = pc.unique(
            text_ids << 32 | shingle_bytes.dictionary_encode().indices.to_numpy()
        ).to_numpy()
        text_ids = entries >> 32
        shingle_ids = entries & 0xFFFFFFFF
        self.sizes = np.bincount(text_ids)
        is_shared = np.bincount(shingle_ids) > 1
        entry_mask = is_shared[shingle_ids]
        text_ids = text_ids[entry_mask]
        bit_indices = np.cumsum(is_shared)[shingle_ids[entry_mask]]
        self.bits = np.zeros((len(self.sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self.bits,
            (text_ids, bit_indices >> 6),
            np.uint64(1) << (bit_indices & 63).astype(np.uint64),
        )

    def jaccard(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(self.bits[other_rows] & self.bits[row]).sum(
            axis=1, dtype=np.int64
        )
        return intersection / (self.sizes[row] + self.sizes[other_rows] - intersection)


def _odd_numbers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
