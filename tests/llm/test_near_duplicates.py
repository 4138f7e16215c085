from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    brute_force_components,
    generate_words,
    build_shingles,
    text,
    words_of,
)
from tests.support import values
from tidemark.llm import jaccard
from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import (
    LshForest,
    drop_near_duplicates,
    find_near_duplicates,
)


def build_varied_corpus() -> list[str]:
    """Build variants of an omitted original, a chain, templated texts and near-threshold pairs."""
    variants = [
        apply_random_edits(generate_words(1, 150), n % 4 + 1, n) for n in range(300)
    ]
    chain = [generate_words(2, 700)[start : start + 200] for start in range(0, 500, 12)]
    templated = [
        generate_words(3, 120) + generate_words(100 + n, 10 + n % 9) for n in range(120)
    ]
    near_threshold = [
        generate_words(500 + n, 104)[:length]
        for n in range(20)
        for length in (104, 88 + n % 3)
    ]
    texts = [
        " ".join(words)
        for words in variants + chain + templated + near_threshold + variants[:1] * 50
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_clusters_match_brute_force(frame, no_broadcasts, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 6000)
    texts = build_varied_corpus()
    shingle_sets = [build_shingles(words_of(text)) for text in texts]
    component_ids = brute_force_components(shingle_sets, "0.85")
    expected = [
        (n, len(shingle_sets[n]), component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]
    assert (
        values(find_near_duplicates(frame(DOCS_SCHEMA, *enumerate(texts)), 0.85))
        == expected
    )


EDGE_CASE_ROWS = [
    (None, "ONE  two\n", 1, 3, False),
    (None, "alone", 1, None, True),
    (-1, " \t", 0, -1, True),
    (0, None, 0, 0, True),
    (1, "", 0, 1, True),
    (2, "", 0, 2, True),
    (3, "one two", 1, 3, True),
    (3, "one two", 1, 3, True),
    (4, "one two three", 1, 4, True),
    (4, "É a a a a a a a", 2, 4, True),
    (5, "é a a a a a a a", 2, 5, True),
    (6, text(9, 200_000), 199_996, 6, True),
    (7, text(9, 190_000), 189_996, 6, False),
]


def test_clusters_edge_case_rows(frame):
    result_df = find_near_duplicates(
        frame(f"{DOCS_SCHEMA}, size int", *((*row[:2], 0) for row in EDGE_CASE_ROWS))
    )
    expected = [
        (doc_id, *expected_fields) for doc_id, _, *expected_fields in EDGE_CASE_ROWS
    ]
    assert sorted(values(result_df), key=str) == sorted(expected, key=str)


def test_keeps_one_row_per_cluster(frame):
    docs = frame(
        f"{DOCS_SCHEMA}, Document int, `row.hash` int",
        *((*row[:2], 0, 1) for row in EDGE_CASE_ROWS),
    )
    expected = {(*row[:2], 0, 1) for row in EDGE_CASE_ROWS if row[-1]}
    assert sorted(values(drop_near_duplicates(docs)), key=str) == sorted(
        expected, key=str
    )


def test_lsh_forest_uses_longer_prefixes_for_dense_buckets(frame):
    keys = [
        0x1_00,
        0x1_50,
        0x1_F0,
        0x2_10,
        0x2_11,
        0x2_12,
        0x2_20,
        0x2_30,
        0x2_3F,
        0x3_00,
    ]
    entries = frame("set_id long, key long", *enumerate(keys))
    candidates_df = LshForest(more_depth=2, crowd_size=3).candidates(entries)
    bucket_pairs = [(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5), (7, 8)]
    adjacent_pairs = [(5, 6), (6, 7)]
    assert values(candidates_df) == sorted(bucket_pairs + adjacent_pairs)


def test_compares_full_tile_across_arrow_batches(spark, frame):
    members = [(n // 5, n % 5 == 0, n, 3, n) for n in range(200)]
    members = frame(
        "group long, is_left boolean, set_id long, size long, node long", *members
    )
    shingle_sets = frame(
        "set_id long, shingles array<long>",
        *((n, [0, 1, 2 + n % 2]) for n in range(200)),
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        edges = values(jaccard.link_similar_sets(members, shingle_sets, Fraction(1)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert edges == [(n, n - n % 5) for n in range(200) if n % 5 in (2, 4)]


def test_connected_components_on_long_path_and_large_star_graphs(frame, no_broadcasts):
    path = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((2000, n) for n in range(1000, 1900)),
        (5000, 5000),
    ]
    expected = [(n, 0) for n in range(1, 400)] + [
        (n, 1000) for n in [*range(1001, 1900), 2000]
    ]
    assert (
        values(connected_components(frame("node long, parent long", *edges)))
        == expected
    )


def test_rejects_out_of_range_similarity_threshold(frame):
    with pytest.raises(ValueError, match="similarity"):
        find_near_duplicates(frame(DOCS_SCHEMA), 85)
