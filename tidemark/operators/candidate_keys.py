"""Discover candidate keys for a table without a declared key.

A single duplicate rules out a column set, and most sets have many. Two sketches prune nearly all
of those sets with a small shuffle. The remaining candidates are validated against all rows, so
every reported key is unique across the whole table.

Validation shuffles hashes instead of values, one hash range at a time, and cleans up the shuffle
files after each pass. Disk usage is therefore about one hash per row, regardless of the number of
candidates. A candidate is rejected only for duplicate values, never for a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import quote_identifiers
from tidemark.functions.types import NESTED_TYPES
from tidemark.session import collect_and_cleanup_shuffle, create_local_dataframe

# A sketch of this size almost certainly detects a duplicate rate of one row in a thousand.
SKETCH_SIZE = 8_192

HASH_BITS = 63
# Cap each pass at this multiple of the hash range already scanned, so that candidates with rare
# duplicates are pruned early.
PASS_GROWTH_FACTOR = 16

# A column set, represented by its column indices.
CandidateKey = tuple[int, ...]


def find_minimal_keys(
    df: DataFrame, max_size: int = 3, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Return each minimal unique set of non-null, non-nested columns as `key_columns`."""
    flat_columns = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NESTED_TYPES)
    ]
    row_count, *counts = df.agg(
        F.count("*"), *map(F.count, quote_identifiers(flat_columns))
    ).first()
    non_null_columns = [
        name for name, count in zip(flat_columns, counts) if count == row_count
    ]
    indices = range(len(non_null_columns))
    sizes = range(1, max_size + 1)
    values_df = df.select(quote_identifiers(non_null_columns)).toDF(
        *(f"column_{i}" for i in indices)
    )

    fraction = sketch_size / (row_count + sketch_size)
    full_range = range(2**HASH_BITS)
    sketch_range = range(math.ceil(fraction * 2**HASH_BITS))
    candidates = [
        candidate for size in sizes for candidate in combinations(indices, size)
    ]
    # Each pass has a total budget of one hash per row, or that of a sketch pass for a small table.
    pass_budget = max(full_range.stop, sketch_range.stop * len(candidates))
    # Row sampling catches a few frequent values; hash sampling catches many rarely repeated ones.
    candidates = _filter_unique_in_ranges(
        values_df.sample(fraction, seed=0), dict.fromkeys(candidates, full_range)
    )
    candidates = _filter_unique_in_ranges(
        values_df, dict.fromkeys(candidates, sketch_range)
    )

    keys: list[CandidateKey] = []
    for size in sizes:
        level = [
            c
            for c in candidates
            if len(c) == size and not any(set(k) < set(c) for k in keys)
        ]
        keys += _filter_unique_from_hash(
            values_df, level, sketch_range.stop, pass_budget
        )
    key_rows = (([non_null_columns[i] for i in key],) for key in keys)
    return create_local_dataframe(
        df.sparkSession, key_rows, "key_columns array<string>"
    )


def _filter_unique_from_hash(
    df: DataFrame, candidates: Sequence[CandidateKey], start: int, pass_budget: int
) -> list[CandidateKey]:
    """Return the candidates with no duplicates among values whose hash is at least `start`."""
    duplicate_hashes = _find_min_duplicate_hashes(df, candidates, start, pass_budget)
    unique = [
        candidate for candidate in candidates if candidate not in duplicate_hashes
    ]
    for collided in _filter_unique_in_ranges(
        df, {c: range(h, h + 1) for c, h in duplicate_hashes.items()}
    ):
        unique += _filter_unique_from_hash(
            df, [collided], duplicate_hashes[collided] + 1, pass_budget
        )
    return unique


def _find_min_duplicate_hashes(
    df: DataFrame, candidates: Sequence[CandidateKey], start: int, pass_budget: int
) -> dict[CandidateKey, int]:
    """Return each candidate's smallest duplicate hash at or above `start`, if it has one."""
    duplicate_hashes, end = {}, 2**HASH_BITS
    while candidates and start < end:
        width = 1 + min(start * PASS_GROWTH_FACTOR, pass_budget // len(candidates))
        hash_range = range(start, min(start + width, end))
        counts = (
            _explode_candidate_values(df, dict.fromkeys(candidates, hash_range))
            .groupBy("number", "hash")
            .count()
        )
        min_hashes = counts.where("count > 1").groupBy("number").min("hash")
        duplicate_hashes |= {
            candidates[i]: h for i, h in collect_and_cleanup_shuffle(min_hashes)
        }
        candidates, start = [
            c for c in candidates if c not in duplicate_hashes
        ], hash_range.stop
    return duplicate_hashes


def _filter_unique_in_ranges(
    df: DataFrame, ranges: Mapping[CandidateKey, range]
) -> list[CandidateKey]:
    """Return the candidates with no duplicate values within their hash range."""
    if not ranges:
        return []
    counts = _explode_candidate_values(df, ranges).groupBy("number", "value").count()
    non_unique_df = counts.where("count > 1").select("number").distinct()
    rejected = {i for (i,) in collect_and_cleanup_shuffle(non_unique_df)}
    return [candidate for i, candidate in enumerate(ranges) if i not in rejected]


def _explode_candidate_values(
    df: DataFrame, ranges: Mapping[CandidateKey, range]
) -> DataFrame:
    """Explode each row into a `value` and `hash` per candidate, indexed by `number`.

    Similar to grouping sets, but a row is emitted only for candidates whose range contains its hash.
    """
    width = max(map(len, ranges))
    used_indices = sorted(set().union(*ranges))
    columns = [f"column_{i}" for i in used_indices]
    # Pad shorter candidates with a sentinel index whose hash is zero.
    padded = (
        (*map(used_indices.index, indices), *[len(used_indices)] * width)[:width]
        for indices in ranges
    )
    structs_sql = ", ".join(
        f"struct{(i, hash_range.start, hash_range.stop - 1, *indices)}"
        for i, (indices, hash_range) in enumerate(zip(padded, ranges.values()))
    )
    members = [f"member_{i}" for i in range(width)]
    hashes_sql = ", ".join(
        f"xxhash64({i}, {name})" for i, name in zip(used_indices, columns)
    )
    key_hash_sql = " ^ ".join(f"hashes[{member}]" for member in members)
    key_values_sql = ", ".join(
        f"IF({i} IN ({', '.join(members)}), {name}, NULL)"
        for i, name in enumerate(columns)
    )
    return (
        df.selectExpr("*", f"array({hashes_sql}, 0L) AS hashes")
        .selectExpr(
            "*",
            f"inline(array({structs_sql})) AS (number, low, high, {', '.join(members)})",
        )
        .selectExpr(
            "*", f"shiftrightunsigned({key_hash_sql}, {64 - HASH_BITS}) AS hash"
        )
        .where("hash >= low AND hash <= high")
        .selectExpr("number", "hash", f"struct({key_values_sql}) AS value")
    )
