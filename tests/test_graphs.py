"""Tests for connected components and pointer chains, including graphs split across tasks."""

import re
import unicodedata
from random import Random

import pytest

from claimbook.operators import graphs
from claimbook.operators.graphs import connected_components, resolve_chains
from claimbook.plans import histories
from tests.support import plain
from tests.support.tables import assert_same_rows, read_rows, settings, collect_tuples

SHUFFLED_NODE_IDS = Random(1).sample(range(-(2**62), 2**62, 2**50), 1_500)
GRAPHS = {
    "ordered path": [(n, n + 1) for n in range(1_500)],
    "shuffled paths": [
        pair
        for n, pair in enumerate(zip(SHUFFLED_NODE_IDS, SHUFFLED_NODE_IDS[1:]))
        if n % 400
    ],
    "star, loop and repeats": [(7, n) for n in range(1_000)]
    + [(-1, -1), (-2, -3), (-3, -2)],
    "nothing": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(scattered, monkeypatch, name):
    monkeypatch.setattr(graphs, "LINKS_AT_ONCE", 200)
    edges = GRAPHS[name]
    with settings(scattered, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = collect_tuples(
            connected_components(scattered.createDataFrame(edges, "a bigint, b bigint"))
        )
    members = {
        label: sorted(n for n, _ in rows)
        for label, rows in plain.group_by(actual, lambda r: r[1]).items()
    }
    assert all(label in nodes for label, nodes in members.items())
    nodes = {node for edge in edges for node in edge}
    assert {node: members[label] for node, label in actual} == plain.components(
        nodes, edges
    )


def test_resolve_chains_handles_long_chains_broken_pointers_and_cycles(spark):
    pointers = {n: n - 1 for n in range(1, 300)} | {
        0: None,
        400: 999,
        401: 400,
        500: 500,
        501: 500,
    }
    pointers |= {600 + n: 600 + (n + 1) % 64 for n in range(64)}
    resolved_df = resolve_chains(
        spark.createDataFrame(list(pointers.items()), "node bigint, target bigint")
    )
    expected = [(n, 0, n, "rooted") for n in range(300)] + [
        (400, 400, 0, "broken"),
        (401, 400, 1, "broken"),
    ]
    assert_same_rows(
        resolved_df, expected + [(n, None, None, "cycle") for n in pointers if n >= 500]
    )


def build_edges(person_keys):
    groups = plain.group_by(person_keys, lambda pair: pair[1]).values()
    return [(group[0][0], person) for group in groups for person, _ in group]


def test_holder_networks(spark, folder):
    holdings = {
        (row["person_id"], row["process_id"])
        for row in read_rows(folder, "process_holders")
        if row["link_kind"] == "holder" and row["end_date"] is None
    }
    holdings = [pair for pair in holdings if None not in pair]
    assert_same_rows(
        histories.holder_networks(spark, folder),
        [
            (
                person,
                network[0],
                len(network),
                len({process for holder, process in holdings if holder in network}),
            )
            for person, network in plain.components(
                dict(holdings), build_edges(holdings)
            ).items()
        ],
    )


def test_identity_resolution(spark, folder):
    holders = read_rows(folder, "holders")
    match_keys = []
    for row in holders:
        decomposed = unicodedata.normalize("NFD", row["holder_name"] or "")
        name = b" ".join(
            "".join(c for c in decomposed if not unicodedata.combining(c))
            .lower()
            .encode()
            .split()
        )
        digits = re.sub("[^0-9]", "", row["tax_id"] or "")
        match_keys += [
            (row["person_id"], key)
            for key in (name, digits.strip("0") and digits)
            if key
        ]
    entities = plain.components(
        [row["person_id"] for row in holders], build_edges(match_keys)
    )
    assert_same_rows(
        histories.holder_identity_resolution(spark, folder),
        [(person, entity[0], len(entity)) for person, entity in entities.items()],
    )
