"""Compare load waves and consistency groups with brute-force results on several graph topologies."""

from __future__ import annotations

import random

import pytest

from tests.support import values
from tidemark.plans.dependencies import find_consistency_groups, compute_load_waves
from tidemark.sources.catalog import CONSTRAINTS_SCHEMA, TABLES_SCHEMA

NUM_NODES = 120
RNG = random.Random(3)

# Foreign key edges as (child, parent) pairs, keyed by source alias.
CYCLE_EDGES = {(n, (n + 1) % 7) for n in range(7)}
GRAPHS = {
    "chain": {(n + 1, n) for n in range(NUM_NODES - 1)},
    "star": {(n, 0) for n in range(1, NUM_NODES - 5)},
    "ladder": {(n, n - step) for n in range(2, NUM_NODES) for step in (1, 2)},
    "rungs": {(n, n // 2 * 2 - step) for n in range(2, NUM_NODES) for step in (1, 2)},
    "dense": {(n, parent) for n in range(60) for parent in range(n)},
    "ring_with_tail": CYCLE_EDGES | {(n + 1, n) for n in range(6, 30)} | {(0, 40)},
    "tangle": {tuple(RNG.sample(range(NUM_NODES), 2)) for _ in range(NUM_NODES)},
    "pair": {(1, 0)},
}


def name(node: int) -> str:
    return f"t{node:03}"


@pytest.fixture(scope="module")
def catalog(frame):
    tables = [
        (alias, "s", name(node), "BASE TABLE")
        for alias in GRAPHS
        for node in range(NUM_NODES)
    ]
    foreign_keys = [
        (alias, "s", name(child), f"to_{parent}", "FOREIGN KEY", "s", name(parent))
        for alias, graph in GRAPHS.items()
        for child, parent in graph
    ]
    return frame(TABLES_SCHEMA, *tables), frame(CONSTRAINTS_SCHEMA, *foreign_keys)


def test_load_waves_match_topological_levels(catalog):
    expected = []
    for alias, graph in sorted(GRAPHS.items()):
        parents = [
            {parent for child, parent in graph if child == node}
            for node in range(NUM_NODES)
        ]
        waves = {}
        for wave in range(NUM_NODES):
            ready = [
                n
                for n in range(NUM_NODES)
                if n not in waves and parents[n] <= waves.keys()
            ]
            waves |= dict.fromkeys(ready, wave)
        expected += [
            (alias, "s", name(n), len(parents[n]), waves.get(n))
            for n in range(NUM_NODES)
        ]
    assert values(compute_load_waves(*catalog)) == expected


def test_consistency_groups_match_connected_components(catalog):
    expected = []
    for alias, graph in sorted(GRAPHS.items()):
        groups = {node: {node} for node in range(NUM_NODES)}
        for child, parent in graph:
            merged = groups[child] | groups[parent]
            groups |= dict.fromkeys(merged, merged)
        expected += [
            (alias, "s", name(n), "s", name(min(g)), len(g)) for n, g in groups.items()
        ]
    assert values(find_consistency_groups(*catalog)) == expected
