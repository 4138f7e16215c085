"""Cluster near-duplicate documents or paragraphs using a pluggable MinHash index.

Identical shingle sets are deduplicated first. Sets that share an index key form a bucket, and the
index generates candidate pairs from the small buckets. Pairs in a *hot bucket* (more than
`crowd_size` sets) are never enumerated: its members are compared with a representative, the *hub*,
and an exact search handles those left unlinked. Every edge is verified on the full shingle sets,
and clusters are the connected components of the resulting graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from fractions import Fraction
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import arrays, shingles
from tidemark.llm.components import connected_components
from tidemark.llm.groups import (
    select_hashed_texts,
    join_salted,
    filter_by_row_hash,
    materialize_and_free_shuffles,
    temporary,
    salt_bitmask,
    with_group_aggregates,
)
from tidemark.llm.jaccard import link_similar_sets
from tidemark.session import materialize

# Selects the units to compare from tokenized texts, as (row indices, word offsets, word counts).
type Units = Callable[
    [shingles.TokenizedTexts], tuple[np.ndarray, np.ndarray, np.ndarray]
]

# Candidates are pruned without verification if the Hamming distance between their sketches is more
# than this many standard deviations above the distance expected at the similarity threshold. The
# false negative rate for pairs at the threshold is below one in a million.
_NUM_STD_DEVS = 6
_UNIT_SCHEMA = (
    "doc_id long, row_hash long, start long, words long, size long, digest binary"
)


class CandidateIndex(Protocol):
    """Maps signatures of `hashes` values to keys, and sets with related keys to candidate pairs."""

    hashes: int
    crowd_size: int

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket keys of each signature."""

    def family(self, key: Column) -> Column:
        """Return the blocking key that two keys must share for their sets to become candidates."""

    def candidates(self, entries: DataFrame) -> DataFrame:
        """Generate pairs (one, other) from entries (key, set_id), at most `crowd_size` per key."""


def cluster(
    docs: DataFrame, select_units: Units, index: CandidateIndex, threshold: float
) -> DataFrame:
    """Cluster the text units of `docs`, linking those with Jaccard similarity >= `threshold`.

    Returns one row per unit with `doc_id`, `row_hash`, its `start` and length in `words`, the
    `size` of its shingle set, its cluster's `first_doc_id`, and `is_first`, which flags the first
    unit in the cluster. Units are ordered by id, nulls last, and then by position. Units with no
    words are never linked.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    texts = select_hashed_texts(docs)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with ExitStack() as stack:
        with temporary(
            _compute_signatures(texts, select_units, index), "signed"
        ) as signatures:
            distinct_sets = stack.enter_context(
                temporary(_distinct_sets(signatures), "distinct")
            )
            units = materialize_and_free_shuffles(
                signatures.drop("keys", "sketch"), "units"
            )
        pairs, hot_buckets = _generate_candidates(distinct_sets, index, threshold)
        members = _group_by_min_neighbour(pairs).unionByName(_group_by_hub(hot_buckets))
        set_metadata = distinct_sets.select(
            "set_id", "size", "digest", "place.row_hash"
        )
        members = members.join(set_metadata, "set_id")
        members = materialize_and_free_shuffles(
            members.withColumn("node", F.col("set_id")), "members"
        )
        shingle_sets = stack.enter_context(
            temporary(_rebuild_shingle_sets(texts, select_units, members), "sets")
        )
        roots = connected_components(
            link_similar_sets(members, shingle_sets, exact_threshold)
        )
        roots = _link_remaining_bucket_members(
            hot_buckets, shingle_sets, roots, exact_threshold
        )
        first_positions = materialize_and_free_shuffles(
            _find_first_positions(distinct_sets, roots), "firsts"
        )

    first_position = F.coalesce("first", _unit_position())
    return join_salted(units, first_positions, "digest", "row_hash", "left").select(
        "doc_id",
        "row_hash",
        "start",
        "words",
        "size",
        first_position["doc_id"].alias("first_doc_id"),
        (first_position == _unit_position()).alias("is_first"),
    )


def _unit_position() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash", "start"
    )


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, adding a `set_id`, unit count and the first unit's position."""
    first_unit = F.min(
        F.struct(_unit_position().alias("place"), "size", "keys", "sketch")
    ).alias("first")
    by_digest = signatures.where(F.col("size") > 0).groupBy("digest")
    return by_digest.agg(
        first_unit, F.count("*").alias("units"), salt_bitmask("row_hash")
    ).select(
        F.monotonically_increasing_id().alias("set_id"),
        "digest",
        "units",
        "salts",
        "first.*",
    )


def _find_first_positions(distinct_sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Find the `first` position in the cluster of each set that is linked or has several units."""
    linked = roots.union(roots.select("root", "root").distinct()).toDF("set_id", "root")
    sets = distinct_sets.join(linked, "set_id", "left").where(
        "root IS NOT NULL OR units > 1"
    )
    sets = sets.withColumn("root", F.coalesce("root", "set_id"))
    clustered = with_group_aggregates(sets, "root", "set_id", first=F.min("place"))
    return clustered.select("digest", "salts", "first")


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], select_units: Units
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield the unit metadata columns and flattened shingle hashes for each slice of texts."""
    for sub_batch in (
        sub_batch for batch in batches for sub_batch in arrays.slices(batch, "text")
    ):
        words = shingles.split_words(sub_batch["text"])
        row_idx, starts, lengths = select_units(words)
        shingle_hashes, sizes = shingles.build_shingle_sets(
            words.hashes, starts, lengths
        )
        metadata = {
            "doc_id": sub_batch["doc_id"].take(row_idx),
            "row_hash": sub_batch["row_hash"].take(row_idx),
            "start": starts - arrays.lengths_to_offsets(words.counts)[row_idx],
            "words": lengths,
            "size": sizes,
            "digest": shingles.hash_shingle_sets(shingle_hashes, sizes),
        }
        yield metadata, shingle_hashes


def _compute_signatures(
    texts: DataFrame, select_units: Units, index: CandidateIndex
) -> DataFrame:
    """Compute each unit's index `keys` and a `sketch` that holds one bit per MinHash value."""

    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return arrays.to_lists(
            matrix.ravel().view(np.int64), np.full(len(matrix), matrix.shape[1])
        )

    def minhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, shingle_hashes in _shingle_batches(batches, select_units):
            signatures = shingles.compute_minhash_signatures(
                shingle_hashes, metadata["size"], index.hashes
            )
            bits = signatures >> 63 << (np.arange(index.hashes, dtype=np.uint64) & 63)
            sketches = np.bitwise_or.reduceat(
                bits, np.arange(0, index.hashes, 64), axis=1
            )
            signature_cols = {
                "keys": to_list_array(index.keys(signatures)),
                "sketch": to_list_array(sketches),
            }
            yield pa.record_batch(metadata | signature_cols)

    return texts.mapInArrow(
        minhash_batches, f"{_UNIT_SCHEMA}, keys array<long>, sketch array<long>"
    )


def _rebuild_shingle_sets(
    texts: DataFrame, select_units: Units, members: DataFrame
) -> DataFrame:
    """Recompute the members' shingle sets, not stored earlier as they are larger than the text."""

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, shingle_hashes in _shingle_batches(batches, select_units):
            shingle_lists = arrays.to_lists(shingle_hashes, metadata["size"])
            yield pa.record_batch(
                {"digest": metadata["digest"], "shingles": shingle_lists}
            )

    schema = "digest binary, shingles array<long>"
    shingle_sets = filter_by_row_hash(texts, members).mapInArrow(
        extract_shingles, schema
    )
    member_ids = members.select("digest", "set_id").distinct()
    return (
        shingle_sets.dropDuplicates(["digest"])
        .join(member_ids, "digest")
        .drop("digest")
    )


def _generate_candidates(
    distinct_sets: DataFrame, index: CandidateIndex, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (one, other) and hot bucket members (hub, set_id).

    A hot bucket's hub is the member whose hot buckets have the largest total size. Buckets with
    the same hub are merged.
    """
    entries = distinct_sets.select("set_id", F.explode("keys").alias("key"))
    entries = entries.withColumn("family", index.family(F.col("key")))
    collisions = with_group_aggregates(
        entries, "family", "set_id", F.col("sets") > 1, sets=F.count("*")
    )
    collisions = materialize_and_free_shuffles(
        collisions.select("key", "set_id"), "related"
    )
    collisions = materialize(
        with_group_aggregates(collisions, "key", "set_id", sets=F.count("*")), "keys"
    )
    is_hot = F.col("sets") > index.crowd_size

    hot_entries = collisions.where(is_hot)
    hot_entries = hot_entries.withColumn(
        "reach", F.sum("sets").over(Window.partitionBy("set_id"))
    )
    hub = F.max(F.struct("reach", "set_id"))["set_id"]
    hot_buckets = (
        with_group_aggregates(hot_entries, "key", "set_id", hub=hub)
        .select("hub", "set_id")
        .distinct()
    )

    pairs = index.candidates(collisions.where(~is_hot).drop("sets"))
    pairs = pairs.select(F.least("one", "other"), F.greatest("one", "other"))
    pairs = pairs.toDF("one", "other").distinct()
    for side in ("one", "other"):
        pairs = pairs.join(
            distinct_sets.select("set_id", "sketch").toDF(side, f"{side}_sketch"), side
        )
    bit_diffs = F.expr("zip_with(one_sketch, other_sketch, (a, b) -> bit_count(a ^ b))")
    expected_distance = index.hashes * (1 - threshold) / 2
    max_distance = expected_distance + _NUM_STD_DEVS * math.sqrt(expected_distance)
    pairs = pairs.where(
        F.aggregate(bit_diffs, F.lit(0), lambda acc, x: acc + x) <= max_distance
    )
    return materialize(pairs.select("one", "other"), "pairs"), materialize(
        hot_buckets, "crowds"
    )


def _group_by_min_neighbour(pairs: DataFrame) -> DataFrame:
    """Group pairs by minimum neighbour id, listing each set once per group and side.

    A set has few candidates per key, so its window partition stays small.
    """
    endpoints = pairs.withColumn("end", F.explode(F.array("one", "other")))
    endpoints = endpoints.withColumn(
        "group", F.min("one").over(Window.partitionBy("end"))
    )
    sides = endpoints.where(F.col("end") == F.col("one")).select(
        "group", F.posexplode(F.array("one", "other")).alias("side", "set_id")
    )
    return sides.select(
        "group", (F.col("side") == 0).alias("is_left"), "set_id"
    ).distinct()


def _group_by_hub(hot_buckets: DataFrame) -> DataFrame:
    """Group each hub with its bucket, using negative ids to avoid those of neighbour groups."""
    is_hub = F.col("set_id") == F.col("hub")
    return hot_buckets.select(
        F.bitwise_not("hub").alias("group"), is_hub.alias("is_left"), "set_id"
    )


def _with_component_nodes(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `node` column that identifies the connected component of each row's set."""
    with_roots = df.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return with_roots.withColumn("node", F.coalesce("root", "set_id")).drop("root")


def _link_remaining_bucket_members(
    hot_buckets: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    threshold: Fraction,
):
    """Compare members outside their hub's component with the whole bucket; return updated `roots`.

    Shingles unique to one component cannot link two components. Counting them prunes most members
    without any comparison, such as pages that share a template and little else.
    """
    node = F.col("node")
    is_unlinked = F.col("node") != F.col("hub_node")
    split_buckets = with_group_aggregates(
        _with_component_nodes(hot_buckets, roots),
        "hub",
        "set_id",
        having=F.col("is_divided"),
        is_divided=F.min(node) != F.max(node),
        hub_node=F.max(F.when(F.col("set_id") == F.col("hub"), node)),
    )
    split_buckets = materialize_and_free_shuffles(split_buckets, "divided")
    if split_buckets.isEmpty():
        return roots

    postings = shingle_sets.join(
        split_buckets.select("set_id", "node").distinct(), "set_id"
    ).select(
        "set_id",
        "node",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    postings = with_group_aggregates(
        postings,
        "shingle",
        "set_id",
        F.col("is_shared"),
        is_shared=F.min(node) != F.max(node),
    )
    shared_shingles = postings.groupBy("set_id", "size").agg(
        F.collect_list("shingle").alias("shingles")
    )
    shared_shingles = materialize_and_free_shuffles(
        shared_shingles.withColumn("own", F.col("size") - F.size("shingles")), "shared"
    )

    members = split_buckets.join(shared_shingles.drop("shingles"), "set_id")
    members = with_group_aggregates(members, "hub", "set_id", least_own=F.min("own"))
    max_intersection = F.col("size") - F.col("own")
    min_union = F.col("size") + F.col("least_own")
    members = members.where(
        max_intersection * threshold.denominator >= min_union * threshold.numerator
    )
    sides = F.explode(F.array_distinct(F.array(F.lit(False), is_unlinked))).alias(
        "is_left"
    )
    members = members.select(
        F.col("hub").alias("group"), sides, "set_id", "size", "node"
    )
    edges = materialize(
        link_similar_sets(materialize(members, "apart"), shared_shingles, threshold),
        "links",
    )
    return roots if edges.isEmpty() else connected_components(edges.union(roots))
