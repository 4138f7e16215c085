"""Exact Jaccard similarity join of each group's left and right shingle sets, in bounded tiles."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.components import LINKS_SCHEMA, build_spanning_stars
from tidemark.llm.groups import with_group_aggregates

# Approximate limits on the number of shingles and sets on each side of a tile.
TILE_SHINGLES = 1 << 19
TILE_SETS = 1024
_SHINGLES_PER_BLOCK = 4096
_TILES_PER_BATCH = 256


class _Tile(NamedTuple):
    """The sets in one tile. `shingles` is flattened, and `lengths` gives the count per set."""

    is_left: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray


def link_similar_sets(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges with the same connectivity as the similar left-right pairs in each group.

    `members` has `group`, `is_left`, `set_id`, the set's `size`, and the `node` it represents.
    `sets` has the `shingles` of each `set_id`, and may omit shingles unique to one node. Each set
    is shuffled once per tile rather than once per pair, and each tile emits fewer edges than it
    has nodes.
    """
    is_left = F.col("is_left")
    left_blocks = F.col("lefts")
    right_blocks = F.col("rights")
    weight = F.greatest(F.col("size"), F.lit(TILE_SHINGLES // TILE_SETS))
    with_block_counts = with_group_aggregates(
        members,
        "group",
        "set_id",
        having=left_blocks * right_blocks > 0,
        lefts=F.ceil(F.sum(F.when(is_left, weight)) / TILE_SHINGLES),
        rights=F.ceil(F.sum(F.when(~is_left, weight)) / TILE_SHINGLES),
    )
    tile_row, tile_col = (
        F.pmod(F.xxhash64("set_id"), blocks) for blocks in (left_blocks, right_blocks)
    )
    tile_ids = F.when(
        is_left, F.sequence(tile_row * right_blocks, (tile_row + 1) * right_blocks - 1)
    ).otherwise(F.sequence(tile_col, left_blocks * right_blocks - 1, right_blocks))

    def compute_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (_compute_tile_links(tile, threshold) for tile in _iter_tiles(batches))
        return map(pa.concat_batches, itertools.batched(edges, _TILES_PER_BATCH))

    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_block_counts.join(sets.select("set_id", "shingles"), "set_id")
        .select(
            "group",
            F.explode(tile_ids).alias("tile"),
            "is_left",
            "node",
            "size",
            "shingles",
        )
        .repartition(num_partitions, "group", "tile")
        .sortWithinPartitions("group", "tile")
        .mapInArrow(compute_edges, LINKS_SCHEMA)
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[_Tile]:
    """Group sorted rows into tiles. Most tiles are too small to justify their own Arrow batch."""
    chunks = (item for batch in batches for item in _split_batch_by_tile(batch))
    for _, tile_chunks in itertools.groupby(chunks, key=lambda item: item[0]):
        yield _Tile(*map(np.concatenate, zip(*(chunk for _, chunk in tile_chunks))))


def _split_batch_by_tile(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[int, int], _Tile]]:
    """Yield each (group, tile) key in `batch` with the slice of the batch that belongs to it."""
    column_names = ("group", "tile", "is_left", "node", "size")
    group_ids, tile_ids, *columns = (np.asarray(batch[name]) for name in column_names)
    shingles, lengths = arrays.from_lists(batch["shingles"])
    offsets = arrays.lengths_to_offsets(lengths)
    boundaries = np.flatnonzero(np.diff(group_ids) | np.diff(tile_ids)) + 1
    for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
        column_slices = (column[start:end] for column in (*columns, lengths))
        yield (group_ids[start], tile_ids[start]), _Tile(
            *column_slices, shingles[offsets[start] : offsets[end]]
        )


def _compute_tile_links(tile: _Tile, threshold: Fraction) -> pa.RecordBatch:
    is_left = tile.is_left
    sizes = tile.sizes.astype(np.int64)
    intersection = _count_intersections(tile.shingles, tile.lengths, is_left)
    union = sizes[is_left, None] + sizes[~is_left] - intersection
    left_indices, right_indices = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return build_spanning_stars(
        tile.nodes[is_left][left_indices], tile.nodes[~is_left][right_indices]
    )


def _count_intersections(
    shingles: np.ndarray, lengths: np.ndarray, is_left: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left-right pair by multiplying incidence matrices."""
    set_indices = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = set_indices[order]
    shingle_ids = np.cumsum(np.diff(shingles, prepend=shingles[:1]) != 0)
    left_counts = np.bincount(shingle_ids, is_left[set_indices])
    is_shared = (left_counts > 0) & (left_counts < np.bincount(shingle_ids))
    set_indices = set_indices[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    counts = np.zeros((is_left.sum(), (~is_left).sum()), np.int64)
    num_shared = is_shared.sum()
    for start in range(0, num_shared, _SHINGLES_PER_BLOCK):
        block = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BLOCK]))
        incidence = np.zeros(
            (len(lengths), min(_SHINGLES_PER_BLOCK, num_shared - start)), np.float32
        )
        incidence[set_indices[block], columns[block] - start] = 1
        counts += (incidence[is_left] @ incidence[~is_left].T).astype(np.int64)
    return counts
