"""Helpers for processing Arrow text batches in bounded slices, as NumPy byte and word arrays."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2 << 20
SLICE_ROWS = 10_000

SPACE = ord(" ")

# ``bytes.translate`` tables that map word delimiters to spaces. The first splits on ASCII
# whitespace. The second splits on all non-alphanumeric ASCII and lowercases A-Z.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_ALNUM_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()


def make_sliced_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: pa.DataType,
    max_size: int = SLICE_BYTES,
    rows: int = SLICE_ROWS,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies the function returned by ``func_factory`` to input slices.

    The factory is called once per task. The UDF is marked nondeterministic only to stop Spark
    from re-evaluating it for every filter on its result.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield from map(func, iter_slices(batch, max_size, rows))

    return F.arrow_udf(
        process_batches, from_arrow_type(return_type)
    ).asNondeterministic()


def iter_slices(values: pa.Array, max_size: int, rows: int) -> Iterator[pa.Array]:
    """Slice texts or lists by total size and row count. An oversized value gets its own slice."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    value_offsets = offsets(length_func(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_count = (
            value_offsets.searchsorted(value_offsets[start] + max_size, "right")
            - 1
            - start
        )
        count = min(max(max_count, 1), rows)
        yield values.slice(start, count)
        start += count


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    range_offsets = offsets(counts)
    return np.arange(range_offsets[-1]) + np.repeat(starts - range_offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def text_bytes(texts: pa.Array, suffix: str = "") -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 and offsets of non-null texts, each followed by ``suffix``."""
    parts = [
        text + suffix.encode() for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return b"".join(parts), offsets([len(part) for part in parts])


def cut(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at ``bounds`` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges into ``data``.

    Text ``n`` starts at byte ``text_starts[n]`` and contains words ``first[n]:first[n + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        data, text_starts = text_bytes(texts, " ")
        data = data.translate(translation)
        bounds = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = bounds[::2].copy()
        lengths = bounds[1::2] - starts
        return cls(data, text_starts, starts, lengths, starts.searchsorted(text_starts))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = cut(
            self.data.translate(None, b" "), offsets(self.lengths)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, computed in 8-byte chunks and stable across batches."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        hashes = mix64(chunks[self.starts] & masks[np.minimum(self.lengths, 8)])
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_words] - 1) // 8
        word = np.repeat(long_words, n_extra)
        offset = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        tail = (
            chunks[self.starts[word] + offset]
            & masks[np.minimum(self.lengths[word] - offset, 8)]
        )
        np.add.at(hashes, word, mix64(mix64(tail) + offset.astype(np.uint64)))
        return hashes
