"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Vectors are sliced by dimension, so a score is the sum of one partial score from each slice's list
(Cao and Wang, "Efficient top-k query calculation in distributed networks", 2004):

1. Collect the top entries of every list. Their k-th best total is a safe cutoff. Partial scores can
   be negative and give no lower bound, so the entries' other partial scores are looked up first.
2. Collect every entry of at least cutoff / slices. A vector with no such entry cannot reach the
   cutoff. Fully scored vectors raise the cutoff, and the others are pruned by their upper bounds.
3. Look up the missing partial scores of the remaining candidates.

Both vectors and queries are partitioned into blocks. Each pair of blocks is scored separately, so
neither side has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.expressions import integer_divide
from tidemark.session import materialize

# Extra candidates are cheap and give a much tighter cutoff.
_CANDIDATES_PER_RESULT = 8
# Block size grows with the square root of the row count, up to 32 MB, to limit the rows emitted.
_BLOCK_ROWS_SQRT_FACTOR = 16
_MAX_BLOCK_VALUES = 1 << 22
_SCORE_BATCH_SIZE = 1 << 20


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    slices: int = 2,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top `k` vectors for each query as (query_id, rank, vec_id, score).

    Both inputs need a `vec_id` and an integer array `vector`; other columns are ignored. Ties go
    to the smaller id. A query never matches its own id, and gets fewer than `k` rows only if there
    are too few vectors. Rows with a null id, vector or component are dropped. Duplicate ids keep
    their smallest vector. Short vectors are zero-padded. Scores are exact up to 2^62 / `slices`
    per slice, where they saturate. The result is empty if either input is empty.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    # Only the first k identical vectors can rank. Keep one more to replace an excluded self-match.
    copy_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = (
        _get_valid_vectors(vectors)
        .withColumn("copy", copy_number)
        .where(F.col("copy") <= k + 1)
    )
    score_lists = _PartialScoreLists.build(
        _get_valid_vectors(queries), eligible.drop("copy"), slices, block_rows
    )

    initial_top_k = materialize(
        _top_n_per_group(score_lists.resolve(score_lists.heads(k)), k), "leaders"
    )
    cutoff = F.min("score")
    slice_threshold = integer_divide(cutoff + F.pmod(-cutoff, F.lit(slices)), slices)
    thresholds = initial_top_k.groupBy("query_id").agg(
        slice_threshold.alias("threshold")
    )

    candidates = materialize(score_lists.at_least(thresholds), "reported")
    num_missing = F.size("missing")
    score_columns = ["query_id", "vec_id", "score"]
    fully_scored = (
        candidates.where(num_missing == 0)
        .select(score_columns)
        .union(initial_top_k.select(score_columns))
        .distinct()
    )
    cutoffs = (
        _top_n_per_group(fully_scored, k)
        .groupBy("query_id")
        .agg(cutoff.alias("cutoff"))
    )
    upper_bound = F.col("score") + num_missing * (F.col("threshold") - 1)
    remaining = candidates.join(thresholds.join(cutoffs, "query_id"), "query_id")
    remaining = remaining.where(upper_bound >= F.col("cutoff")).select(
        candidates.columns
    )
    return _top_n_per_group(score_lists.resolve(remaining), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return df.where(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _top_n_per_group(scores: DataFrame, n: int, *group_columns: str) -> DataFrame:
    window = Window.partitionBy("query_id", *group_columns).orderBy(
        F.desc("score"), "vec_id"
    )
    return scores.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= n
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _assign_block(id_column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(num_blocks)).cast("int")


# Scoring callback. Takes a batch of requests, their query slices, and a block's sorted ids and
# vector slices. Returns the request indices, vector indices and partial scores of its matches.
type _Answer = Callable[
    [pa.Table, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]


@dataclass(frozen=True)
class _PartialScoreLists:
    """Per-slice lists of partial scores, computed on demand.

    Candidates have `query_id`, `vec_id`, the accumulated `score` and the slices `missing` from it.
    """

    queries: DataFrame
    vectors: DataFrame
    slices: int
    width: int
    query_blocks: int
    blocks: int

    @classmethod
    def build(
        cls, queries: DataFrame, vectors: DataFrame, slices: int, block_rows: int | None
    ):
        queries, vectors = materialize(queries, "queries"), materialize(
            vectors, "vectors"
        )
        num_vectors, dimensions = vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        width = math.ceil((dimensions or 1) / slices)
        vector_slice = F.slice("vector", F.col("slice") * width + 1, width)
        default_rows = min(
            _BLOCK_ROWS_SQRT_FACTOR * math.isqrt(num_vectors),
            _MAX_BLOCK_VALUES // width,
        )
        block_rows = block_rows or max(1, default_rows)
        block_counts = [
            max(1, math.ceil(count / block_rows))
            for count in (queries.count(), num_vectors)
        ]
        inputs = queries.withColumnRenamed("vec_id", "query_id"), vectors
        inputs = (df.withColumn("slice", _explode_range(slices)) for df in inputs)
        inputs = [df.withColumn("vector", vector_slice) for df in inputs]
        return cls(*inputs, slices, width, *block_counts)

    def heads(self, k: int) -> DataFrame:
        """Return each query's initial candidates, including the top `k` of every list."""
        num_candidates = k * _CANDIDATES_PER_RESULT
        # Take one extra entry per block in case one is a self-match.
        per_block = max(k, math.ceil(num_candidates / self.blocks)) + 1

        def select_top_scores(requests, queries, ids, vectors):
            scores = queries @ vectors.T
            top_n = min(per_block, len(ids))
            vector_idx = np.argpartition(scores, -top_n, axis=1)[:, -top_n:].ravel()
            request_idx = np.repeat(np.arange(len(queries)), top_n)
            return request_idx, vector_idx, scores[request_idx, vector_idx]

        entries = self._ask(
            self.queries.withColumn("block", _explode_range(self.blocks)),
            select_top_scores,
        )
        return materialize(
            self._report(_top_n_per_group(entries, num_candidates, "slice")), "heads"
        )

    def at_least(self, thresholds: DataFrame) -> DataFrame:
        """Scan every block for entries that meet their query's `threshold`."""
        limit = self._limit

        def filter_by_threshold(requests, queries, ids, vectors):
            scores = queries @ vectors.T
            min_scores = np.asarray(requests["threshold"])[:, None]
            request_idx, vector_idx = np.nonzero(
                (scores >= min_scores) | (min_scores <= -limit)
            )
            return request_idx, vector_idx, scores[request_idx, vector_idx]

        requests = self.queries.join(thresholds, "query_id")
        return self._report(
            self._ask(
                requests.withColumn("block", _explode_range(self.blocks)),
                filter_by_threshold,
            )
        )

    def resolve(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates' exact scores, computing only the missing partial scores."""

        def compute_missing_scores(requests, queries, ids, vectors):
            requested_ids, counts = arrays.from_lists(requests["wanted"])
            vector_idx = np.searchsorted(ids, requested_ids)
            idx_per_query = np.split(vector_idx, np.cumsum(counts)[:-1])
            scores = np.concatenate(
                [vectors[idx] @ query for query, idx in zip(queries, idx_per_query)]
            )
            return np.repeat(np.arange(len(queries)), counts), vector_idx, scores

        requests = (
            candidates.select("query_id", "vec_id", F.explode("missing").alias("slice"))
            .groupBy(
                "query_id", "slice", _assign_block("vec_id", self.blocks).alias("block")
            )
            .agg(F.collect_list("vec_id").alias("wanted"))
            .join(self.queries, ["query_id", "slice"])
        )
        partial_scores = (
            self._ask(requests, compute_missing_scores)
            .drop("slice")
            .unionByName(candidates.drop("missing"))
        )
        return partial_scores.groupBy("query_id", "vec_id").agg(
            F.sum("score").alias("score")
        )

    @property
    def _limit(self) -> int:
        return (1 << 62) // self.slices

    def _report(self, entries: DataFrame) -> DataFrame:
        missing = F.array_except(
            F.lit(list(range(self.slices))), F.collect_list("slice")
        )
        return entries.groupBy("query_id", "vec_id").agg(
            F.sum("score").alias("score"), missing.alias("missing")
        )

    def _ask(self, requests: DataFrame, score_fn: _Answer) -> DataFrame:
        """Cogroup requests with the vectors of their block and slice, and apply `score_fn`."""
        width, limit = self.width, self._limit
        columns = ("query_id", "vec_id", "slice", "score")

        def score_block(requests: pa.Table, block: pa.Table) -> pa.Table:
            entries = [np.empty((len(columns), 0), np.int64)]
            if len(requests) and len(block):
                block = block.sort_by("vec_id")
                ids = np.asarray(block["vec_id"])
                queries, vectors = _build_exact_matrices(
                    requests["vector"], block["vector"], width
                )
                batch_size = math.ceil(_SCORE_BATCH_SIZE / len(ids))
                for start in range(0, len(requests), batch_size):
                    batch = requests.slice(start, batch_size)
                    request_idx, vector_idx, scores = score_fn(
                        batch, queries[start:][: len(batch)], ids, vectors
                    )
                    query_ids, slice_ids = (
                        np.asarray(batch[c])[request_idx] for c in ("query_id", "slice")
                    )
                    scores = scores.clip(-limit, limit).astype(np.int64)
                    batch_entries = np.stack(
                        [query_ids, ids[vector_idx], slice_ids, scores]
                    )
                    entries.append(batch_entries[:, query_ids != ids[vector_idx]])
            return pa.table(dict(zip(columns, np.concatenate(entries, axis=1))))

        group_keys = ("query_block", "block", "slice")
        request_side = requests.withColumn(
            "query_block", _assign_block("query_id", self.query_blocks)
        )
        vector_side = self.vectors.withColumn(
            "query_block", _explode_range(self.query_blocks)
        )
        vector_side = vector_side.withColumn(
            "block", _assign_block("vec_id", self.blocks)
        )
        # Groups are small but compute-heavy, so their partitions must not be coalesced by size.
        max_partitions = int(
            requests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(
            max_partitions, self.query_blocks * self.blocks * self.slices
        )
        request_side, vector_side = (
            df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
            for df in (request_side, vector_side)
        )
        entries = request_side.cogroup(vector_side).applyInArrow(
            score_block, ", ".join(f"{c} long" for c in columns)
        )
        return entries.withColumn("slice", F.col("slice").cast("int"))


def _build_exact_matrices(
    queries: pa.ChunkedArray, vectors: pa.ChunkedArray, width: int
) -> list:
    """Build both matrices, zero-padded to `width`, in the fastest dtype with an exact product."""
    matrices, bound = [], width
    for column in (queries, vectors):
        values, lengths = arrays.from_lists(column)
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = values
        matrices.append(matrix)
        bound *= max(1, int(matrix.max()), -int(matrix.min()))
    dtype = np.float64 if bound < 1 << 53 else np.int64 if bound < 1 << 63 else object
    return [matrix.astype(dtype) for matrix in matrices]
