"""An FM-index over one shard's sequence of word IDs (Ferragina and Manzini, 2000).

The index stores the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array. All
methods are vectorized, so every phrase is searched in a single batch.
"""

import numpy as np

# Suffix array sampling interval. Locating an occurrence takes at most this many steps.
SAMPLE_RATE = 16


class BitVector:
    """A packed bit vector with constant-time rank queries (the count of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words)
        self.before = np.cumsum(counts, dtype=np.int64) - counts
        self.zeros = len(bits) - int(self.before[-1]) - int(counts[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions through a stable partition that places zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A sequence of symbols with rank queries, stored as one bit vector per level of the tree."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for bit in (
            1 << shift for shift in reversed(range((alphabet_size - 1).bit_length()))
        ):
            is_set = symbols & bit != 0
            self.levels.append((bit, BitVector(is_set)))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        bounds = np.stack([np.zeros_like(positions), positions])
        for bit, level in self.levels:
            bounds = level.follow(bounds, symbols & bit != 0)
        return bounds[1] - bounds[0]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(positions)
        for bit, level in self.levels:
            is_set = level[positions]
            symbols += bit * is_set
            positions = level.follow(positions, is_set)
        return symbols


class FmIndex:
    """An FM-index over symbols below ``alphabet_size``. The text must end in a unique 0 sentinel."""

    def __init__(self, text: np.ndarray, alphabet_size: int):
        suffixes = suffix_array(text)
        counts = np.bincount(text, minlength=alphabet_size)
        self.size = len(text)
        self.smaller = np.cumsum(counts) - counts
        self.preceding = WaveletTree(text[suffixes - 1], alphabet_size)
        sample_mask = suffixes % SAMPLE_RATE == 0
        self.is_sampled = BitVector(sample_mask)
        self.samples = suffixes[sample_mask]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the suffix array range ``low:high`` of each phrase using backward search.

        A phrase is ``symbols[end - length:end]``, and ``low == high`` if it doesn't occur.
        """
        bounds = np.tile([[0], [self.size]], len(ends))
        active, matched = np.arange(len(ends)), 0
        while len(active):
            matched += 1
            bounds[:, active] = self._step_back(
                symbols[ends[active] - matched], bounds[:, active]
            )
            active = active[
                (lengths[active] > matched) & (bounds[0, active] < bounds[1, active])
            ]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by LF-mapping to the nearest sample."""
        positions = np.empty_like(rows)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            sampled = self.is_sampled[rows]
            positions[active[sampled]] = (
                self.samples[self.is_sampled.rank(rows[sampled])] + steps
            )
            active = active[~sampled]
            rows = rows[~sampled]
            steps = steps + 1
            rows = self._step_back(self.preceding[rows], rows)
        return positions

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.preceding.rank(symbols, rows)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes in each pass."""
    size = len(text)
    bit_width = max(size, int(text.max())).bit_length()
    suffixes = np.arange(size)
    rank = text.astype(np.int64)
    tied, prefix_len = np.arange(size), 1
    while len(tied):
        starts = suffixes[tied]
        keys = (
            rank[starts] << bit_width | rank[np.minimum(starts + prefix_len, size - 1)]
        )
        if 3 * bit_width < 64:
            # Sorting packed integers is several times faster than argsort.
            packed = np.sort(keys << bit_width | starts)
            keys = packed >> bit_width
            starts = packed & (1 << bit_width) - 1
        else:
            order = keys.argsort()
            keys, starts = keys[order], starts[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_len = 2 * prefix_len
    return suffixes
