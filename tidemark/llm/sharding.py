"""Uniform random shuffle into exactly sized shards, using an allocation matrix.

In a uniform permutation, the row counts sent from each source partition to each target follow a
hypergeometric distribution. Sampling those counts first leaves only local work: permute each
partition, split it according to its matrix row, exchange, and permute each target (Gustedt,
"Randomized permutations in a coarse grained parallel environment", 2003).

The targets are *segments*, contiguous slot ranges within a shard, so a shard need not fit in a
single task. Everything, including the matrix, is computed with Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import quote_identifiers
from tidemark.llm.expressions import bind, uniform, integer_divide

# Outcomes further than _MAX_STDDEVS * (stddev + 1) from the mean have a probability that is
# negligible at double precision.
_MAX_STDDEVS = 10
_SPLIT_LEVELS_PER_STAGE = 3


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Assign each row a `shard`, a `slot` in it (consecutive from 0) and the slot's `segment`.

    Shard sizes differ by at most one. A row's source partition is a hash of its `key`, so the
    result depends only on the rows and the seed, not on input partitioning or task retries. By
    default, n rows use sqrt(n) / 4 partitions and as many segments, which keeps both the tasks
    and the matrix small.

    Nulls and texts of any length are handled like any other value, and each duplicate row gets
    its own slot. Empty input produces empty output. Input columns with the same name as an output
    column are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "segment", "slot")
    num_rows = df.count()
    partitions = partitions or max(1, math.isqrt(num_rows) // 4)
    layout = _ShardLayout(num_rows, num_shards, math.ceil(partitions / num_shards))

    string_columns = [
        F.col(name).cast("string") for name in quote_identifiers(df.columns)
    ]
    bucketed = df.select(
        F.pmod(
            F.xxhash64(F.lit(seed), *quote_identifiers(key)), F.lit(partitions)
        ).alias("source"),
        F.xxhash64(*string_columns, F.lit(seed)).alias("lot"),
        F.struct("*").alias("row"),
    )
    source_sizes = bucketed.groupBy("source").agg(F.count("*").alias("size"))
    matrix = _sample_allocation_matrix(source_sizes, partitions, layout, seed)

    # Each matrix cell is shuffled with its source partition, as a marker row at its starting rank.
    source_window = Window.partitionBy("source")
    rank = F.row_number().over(source_window.orderBy(F.asc_nulls_last("lot"))) - 1
    assigned = (
        bucketed.unionByName(matrix, allowMissingColumns=True)
        .withColumn("rank", F.coalesce("first_rank", rank))
        .withColumn("target", F.max("target").over(source_window.orderBy("rank")))
        .where(F.col("first_rank").isNull())
    )
    target = F.col("target")
    target_window = Window.partitionBy(target).orderBy(
        F.xxhash64("source", "rank", F.lit(seed)), "lot"
    )
    return assigned.select(
        "row.*",
        layout.shard(target).cast("int").alias("shard"),
        (target % layout.segments).cast("int").alias("segment"),
        (layout.first_slot(target) + F.row_number().over(target_window) - 1).alias(
            "slot"
        ),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shuffle_into_shards` to a new directory, one sorted file per segment."""
    ordered = sharded.sortWithinPartitions("shard", "segment", "slot")
    ordered.write.partitionBy("shard", "segment").parquet(path)


@dataclass(frozen=True)
class _ShardLayout:
    """Even split of `total` slots into shards and segments. A target is a global segment index."""

    total: int
    shards: int
    segments: int

    def shard(self, target: Column) -> Column:
        return integer_divide(target, self.segments)

    def first_slot(self, target: Column) -> Column:
        base_size, remainder = divmod(self.total, self.shards)
        shard_size = (self.shard(target) < remainder).cast("long") + base_size
        return integer_divide(shard_size * (target % self.segments), self.segments)

    def places_before(self, target: Column) -> Column:
        base_size, remainder = divmod(self.total, self.shards)
        shard = self.shard(target)
        offset = (
            shard * base_size
            + F.least(shard, F.lit(remainder))
            + self.first_slot(target)
        )
        return F.least(offset, F.lit(self.total))


def _sample_allocation_matrix(
    source_sizes: DataFrame, partitions: int, layout: _ShardLayout, seed: int
) -> DataFrame:
    """Sample the matrix and return its non-zero cells as `source`, `target` and `first_rank`.

    `first_rank` is the rank, within the source, of the first row sent to the target. Each node
    holds a group of sources and their cumulative row counts per target. Nodes are bisected until
    they hold one source, and a random draw divides each target's count between the two halves.
    """
    depth = (layout.shards * layout.segments - 1).bit_length()
    all_targets = F.sequence(F.lit(0), F.lit(1 << depth))
    nodes = source_sizes.agg(
        F.sort_array(F.collect_list(F.struct("source", "size"))).alias("sources")
    )
    nodes = nodes.withColumn(
        "owed", F.transform(all_targets, lambda t: layout.places_before(t))
    )

    sources = F.col("sources")
    offsets = F.col("owed")
    left_offsets = F.col("paid")
    first_source = F.get(sources, 0)["source"]
    half = F.shiftright(F.size(sources), 1)
    left = F.slice(sources, 1, half)
    right = F.slice(sources, half + 1, F.size(sources))
    left_size = F.aggregate(left["size"], F.lit(0).cast("long"), lambda acc, x: acc + x)
    left_sample = _sample_multivariate_hypergeometric(
        offsets, left_size, depth, F.xxhash64(F.lit(seed), first_source, half)
    )
    children = F.array(
        F.struct(left.alias("sources"), left_offsets.alias("owed")),
        F.struct(
            right.alias("sources"),
            F.zip_with(offsets, left_offsets, lambda a, b: a - b).alias("owed"),
        ),
    )
    for level in range((partitions - 1).bit_length()):
        if level and level % _SPLIT_LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(1 << level, first_source)
        nodes = (
            nodes.withColumn("paid", left_sample)
            .select(F.inline(children))
            .where(F.size(sources) > 0)
        )

    cells = F.transform(
        offsets,
        lambda start, target: F.when(
            F.get(offsets, target + 1) > start,
            F.struct(
                first_source.alias("source"),
                target.alias("target"),
                start.alias("first_rank"),
            ),
        ),
    )
    return nodes.select(F.inline(F.array_compact(cells)))


def _sample_multivariate_hypergeometric(
    cumulative_counts: Column, draws: Column, depth: int, seed: Column
) -> Column:
    """Draw a multivariate hypergeometric sample over 2^depth categories, using cumulative counts.

    The sample's totals are known at both endpoints, and each step samples the midpoints between
    the known totals.
    """

    def refine(known_totals: Column, stride: Column) -> Column:
        def with_midpoint(total: Column, i: Column) -> Column:
            low, middle, high = (
                cumulative_counts[(2 * i + step) * stride] for step in range(3)
            )
            interval_draws = F.get(known_totals, i + 1) - total
            interval_seed = F.xxhash64(seed, stride, i)
            midpoint = total + hypergeometric(
                middle - low, high - middle, interval_draws, interval_seed
            )
            return F.when(interval_draws.isNull(), F.array(total)).otherwise(
                F.array(total, midpoint)
            )

        return F.flatten(F.transform(known_totals, with_midpoint))

    strides = F.lit([1 << level for level in reversed(range(depth))]).cast("array<int>")
    return F.aggregate(strides, F.array(F.lit(0), draws).cast("array<long>"), refine)


def hypergeometric(good: Column, bad: Column, draws: Column, seed: Column) -> Column:
    """Sample the number of good items among `draws` taken without replacement, using `seed`.

    Uses weighted reservoir sampling: each outcome replaces the current choice with a probability
    equal to its share of the cumulative mass so far. This needs only the ratio of consecutive
    probabilities, so it works for counts of any size.
    """

    def sample(params: Column) -> Column:
        good, bad, draws = (
            params[name].cast("double") for name in ("good", "bad", "draws")
        )
        population = F.greatest(good + bad, F.lit(1.0))
        mean = draws * good / population
        max_deviation = _MAX_STDDEVS * (F.sqrt(mean * bad / population) + 1)
        lower_bound = F.floor(F.greatest(F.lit(0.0), draws - bad, mean - max_deviation))
        upper_bound = F.ceil(F.least(draws, good, mean + max_deviation))

        def update_state(state: Column, count: Column) -> Column:
            pmf_ratio = (
                count
                * (bad - draws + count)
                / ((good - count + 1) * (draws - count + 1))
            )
            total_weight = state["seen"] * pmf_ratio + 1
            choice = F.when(uniform(params["seed"], count) * total_weight < 1, count)
            return F.struct(
                total_weight.alias("seen"),
                choice.otherwise(state["choice"]).alias("choice"),
            )

        initial = F.struct(F.lit(0.0).alias("seen"), lower_bound.alias("choice"))
        return F.aggregate(F.sequence(lower_bound, upper_bound), initial, update_state)[
            "choice"
        ]

    params = F.struct(
        good.alias("good"), bad.alias("bad"), draws.alias("draws"), seed.alias("seed")
    )
    return bind(params, sample)
