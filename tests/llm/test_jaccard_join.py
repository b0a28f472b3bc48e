"""Test the Jaccard join against a brute-force pairwise comparison of shingle sets."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimbook.llm import jaccard_join, queries
from claimbook.llm.lsh_forest import LshForest, Tries
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import plain
from tests.support.tables import assert_same_rows, read_rows, collect_tuples
from tests.support.work import measured_work


def shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}


def find_similar_pairs(texts):
    sets = list(map(shingles, texts))
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(texts)), 2)
    )
    scores = ((a, b, n / (len(sets[a]) + len(sets[b]) - n)) for a, b, n in overlaps)
    return [pair for pair in scores if pair[2] >= 0.8]


def expected_clusters(texts):
    edges = [pair[:2] for pair in find_similar_pairs(texts)]
    clusters = plain.components(range(len(texts)), edges)
    return [
        (n, cluster[0], sum(n in edge for edge in edges))
        for n, cluster in clusters.items()
    ]


@pytest.fixture(scope="module")
def texts():
    """Return unrelated texts, a cluster and a chain of near-duplicates, and exact duplicates."""
    rng, corpus = Random(1), [generate_text(n, 60 + n) for n in range(40)]
    corpus += [
        replace_random_words(generate_text(100, 150), n, rng.randint(1, 3))
        for n in range(120)
    ]
    for n in range(30):
        corpus.append(replace_random_words(corpus[-1], n, 3))
    corpus += [text.upper() for text in rng.choices(corpus, k=60)]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_bytes", [jaccard_join.BLOCK_BYTES, 30_000])
def test_clusters_and_edge_counts_are_independent_of_block_size(
    scattered, texts, block_bytes
):
    docs = documents(scattered, enumerate(texts))
    result = jaccard_join.similarity_classes(docs, block_bytes=block_bytes)
    assert_same_rows(result, expected_clusters(texts))


def test_clusters_match_reference_on_sample_data(spark, samples):
    texts = [row["text"] for row in read_rows(samples / "sf0.001", "documents")]
    expected = expected_clusters(texts)
    assert any(degree for *_, degree in expected)
    assert_same_rows(
        queries.near_duplicate_classes(spark, samples / "sf0.001"), expected
    )


def test_similar_pairs_returns_representative_pairs_and_members(spark, texts):
    result = jaccard_join.similar_pairs(documents(spark, enumerate(texts)))
    lowered = [text.lower() for text in texts]
    representatives = [lowered.index(text) for text in lowered]
    assert_same_rows(result.members, enumerate(representatives))
    assert_same_rows(
        result.pairs,
        [
            pair
            for pair in find_similar_pairs(texts)
            if {*pair[:2]} <= {*representatives}
        ],
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, 1, 0),
        (2, None, 2, 0),
        (3, "", 3, 1),
        (4, "", 3, 1),
        (5, "?!", 5, 0),
        (6, "Two words", 6, 3),
        (6, "Two words", 6, 3),
        (None, "two, WORDS", 6, 3),
        (7, "two\nwords!", 6, 3),
        (8, "two words more", 8, 0),
        (None, "on its own", None, 0),
        (9, "a b c d e f g h", 9, 1),
        (10, "a b c d e f g h É", 9, 1),
        (11, "a b c d e f g", 11, 0),
        (12, long_text, 12, 1),
        (13, replace_random_words(long_text, 0, 1_000), 12, 1),
        (14, long_text[: len(long_text) // 2] + generate_text(2, 100_000), 14, 0),
    ]
    docs = documents(spark, [row[:2] for row in rows])
    assert_same_rows(
        jaccard_join.similarity_classes(docs), [(r[0], *r[2:]) for r in rows]
    )
    assert_same_rows(
        jaccard_join.drop_near_duplicates(docs), {r[:2] for r in rows if r[0] == r[2]}
    )


def test_tries_find_pairs_with_common_prefix():
    labels = np.random.default_rng(0).integers(0, 3, (150, 4, 6))
    for prefix_len in range(1, 7):
        matches = labels[:, None, :, :prefix_len] == labels[None, :, :, :prefix_len]
        assert np.array_equal(
            Tries(labels).sharing(prefix_len), matches.all(axis=3).any(axis=2)
        )


def test_prefix_shortening_stops_at_target_recall(texts, monkeypatch):
    prefix_lens, original = [], Tries.sharing
    monkeypatch.setattr(
        Tries, "sharing", lambda self, n: prefix_lens.append(n) or original(self, n)
    )
    pair_mask = np.triu(np.ones((len(texts),) * 2, bool), 1)
    total = len(find_similar_pairs(texts))
    final_prefix_lens = []
    for recall in (0.9, 0.99, 0.999):
        forest = LshForest(recall=recall, trees=16, depth=24)
        matches = forest.search(pa.array(texts), pair_mask)[0]
        assert (
            len(matches) >= recall * total
            and prefix_lens[-1] == forest.shortest_prefix()
        )
        final_prefix_lens.append(prefix_lens[-1])
    assert final_prefix_lens[0] > final_prefix_lens[1] > final_prefix_lens[2]


def test_dense_cluster_does_not_stop_search_for_borderline_match():
    base = generate_text(0, 400)
    cluster = [f"{base} ending{n}" for n in range(80)]
    for seed in range(30):
        texts = [*cluster, replace_random_words(base, seed, 9)]
        result = LshForest().search(
            pa.array(texts), np.triu(np.ones((len(texts),) * 2, bool), 1)
        )
        assert list(zip(*result)) == find_similar_pairs(texts)


def test_unreachable_recall_raises(spark):
    with pytest.raises(ValueError, match="can't reach a recall"):
        jaccard_join.similarity_classes(documents(spark, []), LshForest(trees=2))


def test_preserves_columns_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "some text"), (2, "some text")])
    assert_preserves_columns(jaccard_join.drop_near_duplicates, docs)
    assert not collect_tuples(jaccard_join.similarity_classes(docs.limit(0)))


def test_texts_without_near_duplicates_are_not_shuffled(scattered):
    rows = [(n, generate_text(n, 3_000)) for n in range(100)]
    duplicates = [
        rows[0],
        (None, rows[1][1]),
        (100, replace_random_words(rows[2][1], 0)),
    ]
    with measured_work(scattered) as metrics:
        deduplicated = jaccard_join.drop_near_duplicates(
            documents(scattered, rows + duplicates)
        ).collect()
    assert sorted(map(tuple, deduplicated)) == rows
    assert metrics.shuffled < sum(len(text) for _, text in rows) / 3
