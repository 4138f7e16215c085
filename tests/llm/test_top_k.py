from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import values
from tidemark.llm.top_k import quantize, top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        neighbors += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize(("slices", "reach"), [(2, 100), (3, 1)])
def test_top_k_matches_brute_force(frame, no_broadcasts, slices, reach):
    rng = random.Random(slices)
    vectors = [(n, [rng.randint(-reach, reach) for _ in range(7)]) for n in range(400)]
    vectors += [(n, [reach] * 7) for n in range(400, 600)] + [(600, [0] * 7)]
    queries = vectors[::10]
    result_df = top_k(
        frame(VECTORS_SCHEMA, *queries),
        frame(VECTORS_SCHEMA, *vectors),
        3,
        slices,
        block_rows=50,
    )
    assert values(result_df) == brute_force_top_k(queries, vectors, 3)


def test_handles_edge_case_vectors(frame):
    valid_rows = [(1, [-3, -4]), (2, [5, 6]), (3, [7]), (4, []), (5, [2**55 + 1, 1])]
    ignored_rows = [(None, [9, 9]), (6, None), (7, [9, None]), (2, [5, 6]), (2, [8, 8])]
    vectors_df = frame(
        f"{VECTORS_SCHEMA}, score int",
        *((*row, 0) for row in valid_rows + ignored_rows),
    )
    assert values(top_k(vectors_df, vectors_df, 5)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_returns_no_rows_when_either_input_is_empty(frame):
    single_row_df = frame(VECTORS_SCHEMA, (1, [1]))
    empty_df = frame(VECTORS_SCHEMA)
    assert (
        top_k(single_row_df, empty_df, 5).count()
        == top_k(empty_df, single_row_df, 5).count()
        == 0
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(frame):
    rows = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = frame("id int, v array<float>", *enumerate(rows))
    actual = values(vectors_df.select("id", quantize(F.col("v"), 256)))
    assert [vector for _, vector in actual] == [[128, -1], None, None, None, None]
