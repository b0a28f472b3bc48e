"""Test BPE encoding and decoding against the tokenizers library applied to whole texts."""

import hashlib
import json
import os
from functools import cache, partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimbook.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    generate_text,
    words,
    write_corpus,
)
from tests.support.tables import assert_same_rows, read_rows, collect_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Tokenization edge cases: special tokens, contractions, whitespace, combining marks and casing.
TEXT_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|".split(),
    *"'s 'LL ' the ing aaa 12 </w> Σ İ ß 数 😀".split(),
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u202f\u205f\u3000\ufeff\u0301\x00",
    *(" ", "  ", "e", "é", "à", "ᄀ", "ᅡ", "Å"),
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.text(max_size=3)), max_size=25
).map("".join)
LONG_TEXTS = ["a" * 30_001, "ha" * 5_000 + "!" * 999, "".join(words(Random(0), 9_000))]


@cache
def both(name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(name, texts, encoder=None):
    vocabulary, reference = both(name)
    ids = (encoder or bpe.Encoder(vocabulary))(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_matches_reference_on_arbitrary_texts(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_very_long_words(name):
    assert_matches_reference_tokenizer(name, LONG_TEXTS)


@pytest.mark.parametrize("memory", [0, 20_000, 1 << 30])
def test_word_cache_size_does_not_affect_output(monkeypatch, memory):
    monkeypatch.setattr(bpe, "MEMORY_BYTES", memory)
    encoder = bpe.Encoder(both(TOKENIZER_FILES[0])[0])
    for seed in (1, 2, 1, 1, 3):
        assert_matches_reference_tokenizer(
            TOKENIZER_FILES[0], [generate_text(seed, 500)], encoder
        )


def test_joinable_byte_pairs_match_pairs_in_vocabulary():
    vocabulary, reference = both(TOKENIZER_FILES[1])
    tokens = set(reference.get_vocab()) - set(vocabulary.specials)
    byte_pairs = {
        (ord(a), ord(b)) for token in tokens for a, b in zip(token, token[1:])
    }
    assert (
        set(zip(*vocabulary.joinable.nonzero())) == byte_pairs
        and len(byte_pairs) < 256 * 256 / 4
    )


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = both(TOKENIZER_FILES[1])[0]
    encoded_df = bpe.tokenize(documents(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary)
    decoded_df = encoded_df.select(
        "doc_id", bpe.decode_token_ids("token_ids", vocabulary)
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    )
    invalid_ids_df = spark.sql(
        "VALUES (array(64, NULL, -1, 99999, 65, 158)), (NULL) AS t(ids)"
    )
    assert collect_tuples(
        invalid_ids_df.select(bpe.decode_token_ids("ids", vocabulary))
    ) == [("ab\ufffd",), ("",)]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_token_digests_match_reference(spark, samples, tmp_path, tables):
    rows = [
        (i % 4 or None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)])
    ]
    folder = (
        write_corpus(tmp_path, documents=rows * 2)
        if tables == "odd"
        else samples / tables
    )
    reference = both(queries.TOKENIZER_FILE)[1]
    expected = []
    for row in read_rows(folder, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_digests(spark, folder), expected)


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1]).read_text("utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unsupported tokenizer: dropout"):
        bpe.Vocabulary(tmp_path / "other.json")


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    for operator in (bpe.tokenize, bpe.round_trip):
        assert_preserves_columns(
            partial(operator, vocabulary=both(TOKENIZER_FILES[0])[0]), docs_df
        )
