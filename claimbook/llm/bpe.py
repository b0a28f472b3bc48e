"""Byte-pair encoding and decoding with the vocabulary file of a ``tokenizers`` tokenizer.

Two bytes that are not adjacent in any token can never be merged, so it is safe to split between
them. Texts are split at these forced boundaries and the fragments are encoded independently, with
short fragments vectorised as rows of a matrix. The ``tokenizers`` library is used only for Unicode
normalisation and pre-tokenization, and processes each distinct word once per task.
"""

import heapq
import json
import re
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.batches import SPACE, cut, offsets, make_sliced_udf, text_bytes
from claimbook.llm.frames import sanitize_text, with_struct_fields

ENCODE_BYTES = 4 << 20
DECODE_TOKENS = 1 << 20

# The per-task cache of words and their token ids is cleared when it exceeds this size.
MEMORY_BYTES = 48 << 20

# Fragments longer than this are merged individually using a heap.
MATRIX_WIDTH = 48

# Vocabularies map bytes to code points below this. Code points from here on denote special tokens.
FIRST_SPECIAL = 0x200

# ``tokenizers`` settings that affect token ids in ways this encoder doesn't implement.
UNSUPPORTED_SETTINGS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_SETTINGS = ("single_word", "lstrip", "rstrip", "normalized")


def byte_characters() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next one from U+0100."""
    unused = iter(range(256, FIRST_SPECIAL))
    return [
        chr(b if chr(b).isprintable() and b != SPACE else next(unused))
        for b in range(256)
    ]


class Vocabulary:
    """An array-backed byte-level BPE model with an optional end-of-word suffix.

    Its normalisation and pre-tokenization rules must not span a space that follows a word.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        specials = config["added_tokens"]
        _require_supported(config)
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.rules = json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        self.specials = {
            s["content"]: chr(FIRST_SPECIAL + n) for n, s in enumerate(specials)
        }

        # Token id per character: row 0 within a word, row 1 at the end of a word.
        self.symbols = np.zeros((2, FIRST_SPECIAL + len(specials)), np.int32)
        self.symbols[:, FIRST_SPECIAL:] = [special["id"] for special in specials]
        for character in byte_characters():
            self.symbols[:, ord(character)] = ids[character], ids[character + suffix]

        self.joinable = np.zeros([self.symbols.shape[1]] * 2, bool)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        for left, right in merges:
            self.joinable[ord(left[-1]), ord(right[0])] = True

        # Sorted id pairs and their merge ranks. A trailing sentinel keeps searches in bounds.
        ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self.no_rank = len(merges)
        self.pairs, self.ranks = np.array(
            [*sorted(ranks.items()), (2**62, self.no_rank)]
        ).T.copy()
        self.merged = np.array([ids[left + right] for left, right in merges], np.int32)

        tokens = {n: token for token, n in ids.items()} | {
            s["id"]: s["content"] for s in specials
        }
        self.separator = b"" if config["decoder"] else b" "
        decoded = _token_bytes(tokens) if config["decoder"] else tokens
        self.tokens = pa.array(
            [decoded.get(n) for n in range(max(tokens) + 2)], pa.binary()
        )

    def encode_pieces(self, pieces: list[str]) -> np.ndarray:
        """Return the pieces' token ids in order, with one slot per character and -1 if unused."""
        characters = np.frombuffer("".join(pieces).encode("utf-16-le"), np.uint16)
        is_last = np.zeros(len(characters), bool)
        is_last[offsets(list(map(len, pieces)))[1:] - 1] = True
        symbols = self.symbols[is_last.view(np.uint8), characters]
        is_boundary = is_last | ~self.joinable[characters, np.roll(characters, -1)]
        bounds = np.r_[0, np.flatnonzero(is_boundary) + 1]
        return self._merge_fragments(symbols, bounds[:-1], np.diff(bounds))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            np.minimum(ids.astype(np.uint64), len(self.tokens) - 1)
        )
        valid_offsets = offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
        bounds = valid_offsets[
            offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        grouped = pa.ListArray.from_arrays(bounds, tokens.drop_null())
        joined = pc.binary_join(grouped, self.separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = np.asarray(left, np.int64) << 32 | right
        pos = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[pos] == pair_keys, self.ranks[pos], self.no_rank)

    def _merge_fragments(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to fragments in batches of equal length, longest first.

        Merging a fragment's lowest-rank pair moves it into the next shorter batch.
        """
        slots = np.full(len(symbols), -1, np.int32)
        for start, length in np.c_[starts, lengths][lengths > MATRIX_WIDTH]:
            ids = self._merge_long(symbols[start : start + length])
            slots[start : start + len(ids)] = ids
        row_starts = starts[:0]
        rows = np.empty((0, MATRIX_WIDTH), np.int32)
        for width in range(MATRIX_WIDTH, 0, -1):
            cols = np.arange(width)
            new_starts = starts[lengths == width]
            row_starts = np.r_[row_starts, new_starts]
            rows = np.r_[rows, symbols[new_starts[:, None] + cols]]
            ranks = np.c_[
                self._rank(rows[:, :-1], rows[:, 1:]), np.full(len(rows), self.no_rank)
            ]
            pos = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), pos]
            done = best == self.no_rank
            slots[row_starts[done, None] + cols] = rows[done]
            row_starts = row_starts[~done]
            rows = rows[~done]
            pos = pos[~done]
            best = best[~done]
            rows = np.where(cols[:-1] < pos[:, None], rows[:, :-1], rows[:, 1:])
            rows[np.arange(len(rows)), pos] = self.merged[best]
        return slots

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        ids, size = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), self.no_rank]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self.no_rank
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos] or rank == self.no_rank:
                continue
            removed = next_pos[pos]
            ids[pos], ids[removed] = int(self.merged[rank]), -1
            ranks[pos] = ranks[removed] = self.no_rank
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = int(self._rank(ids[left], ids[next_pos[left]]))
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in ids if token >= 0]


class Encoder:
    """Per-task text encoder that caches token ids by word."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = tokenizers.Tokenizer.from_str(vocabulary.rules)
        self.vocabulary = vocabulary
        self.normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        bounds = _word_bounds(data, starts)
        words = cut(data, bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(bounds.searchsorted(starts)), ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > MEMORY_BYTES:
            self.words, self.ids = self.words[:0], self.ids[:0]
        input_idx = pc.index_in(self.words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.words) + np.arange(len(misses))
        uncached = words.take(misses)
        self.words = pa.concat_arrays([self.words, uncached])
        self.ids = pa.concat_arrays(
            [self.ids, self._encode(uncached.cast(pa.large_string()))]
        )
        return self.ids.take(cache_idx)

    def _encode(self, words: pa.Array) -> pa.Array:
        pieces, sizes = [], []
        for word in words.to_pylist():
            word_pieces = self._pieces(word)
            pieces += word_pieces
            sizes.append(sum(map(len, word_pieces)))
        slots = self.vocabulary.encode_pieces(pieces)
        return pa.ListArray.from_arrays(
            offsets(slots >= 0)[offsets(sizes)], slots[slots >= 0]
        )

    def _pieces(self, word: str) -> list[str]:
        if not self.special.search(word):
            return [piece for piece, _ in self.split(self.normalise(word))]
        if word in self.vocabulary.specials:
            return [self.vocabulary.specials[word]]
        return list(chain.from_iterable(map(self._pieces, self.special.split(word))))


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text to ids, matching ``tokenizers`` without inserted tokens, truncation or padding.

    Null or empty text yields an empty array. A literal special token in the text maps to its id.
    """
    encode = make_sliced_udf(
        lambda: Encoder(vocabulary), pa.list_(pa.int32()), ENCODE_BYTES
    )
    return encode(sanitize_text(text))


def decode_token_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to text, including special tokens. Null decodes to an empty string.

    If the tokenizer file has no decoder, tokens are joined with spaces, as in ``tokenizers``.
    """
    return make_sliced_udf(lambda: vocabulary.decode, pa.string(), DECODE_TOKENS)(ids)


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, including duplicates, without a shuffle."""
    return _with_token_count(
        docs.withColumn("token_ids", token_ids(text_column, vocabulary))
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add the ``tokenize`` columns plus ``decoded``, encoding and decoding in a single UDF."""
    schema = pa.struct({"token_ids": pa.list_(pa.int32()), "decoded": pa.string()})

    def encode_decode(encoder: Encoder, texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], fields=list(schema)
        )

    udf = make_sliced_udf(
        lambda: partial(encode_decode, Encoder(vocabulary)), schema, ENCODE_BYTES
    )
    return _with_token_count(
        with_struct_fields(docs, udf(sanitize_text(text_column)), schema.names)
    )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def _word_bounds(data: bytes, text_starts: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces known not to follow other whitespace."""
    raw = np.frombuffer(b"  " + data, np.uint8)
    spaces = np.flatnonzero(raw[2:] == SPACE)
    last, second_last = raw[spaces + 1], raw[spaces]
    # In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
    ambiguous = (last <= SPACE) | (last >= 0x80) & np.isin(
        second_last, (0x80, 0x81, 0x9A, 0xC2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = is_boundary[spaces[~ambiguous]] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(tokens: dict[int, str]) -> dict[int, bytes]:
    """Decode tokens to bytes. Tokens outside the byte-level alphabet are encoded as plain UTF-8."""
    byte_map = {character: byte for byte, character in enumerate(byte_characters())}
    return {
        n: (
            bytes(map(byte_map.get, token))
            if byte_map.keys() >= set(token)
            else token.encode()
        )
        for n, token in tokens.items()
    }


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = json.dumps(config["pre_tokenizer"])
    unsupported = [name for name in UNSUPPORTED_SETTINGS if model.get(name)]
    unsupported += [
        name
        for name in UNSUPPORTED_TOKEN_SETTINGS
        for t in config["added_tokens"]
        if t[name]
    ]
    if (
        model["type"] != "BPE"
        or '"ByteLevel", "add_prefix_space": false' not in pre_tokenizer
    ):
        unsupported.append("a model other than byte-level BPE without a prefix space")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer: {', '.join(unsupported)}")
