"""Derive table load order and connected components from the foreign key graph.

Both are computed with iterative joins, where each iteration traverses multiple edges of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.model import TABLE_ID_COLUMNS
from tidemark.operators.skew import skew_aware_join
from tidemark.plans.scope import get_base_tables
from tidemark.session import materialize
from tidemark.sources.catalog import FOREIGN_KEY

NODE_KEY = ["source_alias", "node"]
PARENT_KEY = ["source_alias", "parent"]

# Path lengths on a cycle double every iteration, so cap them at a value no real wave can reach.
_INFINITE_DEPTH = 2**40

# Path compression limits each node to this many paths, or to its parent count if that is higher.
MAX_PATHS = 1_024


def _build_node_id(schema_col: str, table_col: str) -> Column:
    """Build a string ID that is unique within a source, even if names contain special characters."""
    return F.to_json(F.array(schema_col, table_col))


def _build_nodes(tables_df: DataFrame) -> DataFrame:
    return get_base_tables(tables_df).withColumn(
        "node", _build_node_id("source_schema", "source_table")
    )


def _build_edges(nodes_df: DataFrame, constraints_df: DataFrame) -> DataFrame:
    """Return the distinct foreign key edges from one base table (`node`) to another (`parent`)."""
    foreign_keys_df = constraints_df.where(
        F.col("constraint_type") == FOREIGN_KEY
    ).select(
        "source_alias",
        _build_node_id("source_schema", "source_table").alias("node"),
        _build_node_id("ref_schema", "ref_table").alias("parent"),
    )
    node_keys_df = nodes_df.select(NODE_KEY)
    edges_df = (
        foreign_keys_df.where("node <> parent")
        .distinct()
        .join(node_keys_df, NODE_KEY, "left_semi")
    )
    edges_df = skew_aware_join(
        edges_df, node_keys_df.toDF(*PARENT_KEY), PARENT_KEY, ["node"], "left_semi"
    )
    return materialize(edges_df, "links")


def compute_load_waves(tables_df: DataFrame, constraints_df: DataFrame) -> DataFrame:
    """Compute each table's `parent_count` and `wave`: 0 for roots, else its highest parent wave + 1.

    The wave is null for tables in or downstream of a cycle.
    """
    nodes_df = _build_nodes(tables_df)
    edges_df = _build_edges(nodes_df, constraints_df)
    parent_counts_df = edges_df.groupBy(NODE_KEY).agg(
        F.count("*").alias("parent_count")
    )

    # Each path places its node at least `steps` waves after its parent, or after wave 0 if the
    # parent is null. A node is resolved once its only remaining path has a null parent.
    roots_df = (
        edges_df.select(PARENT_KEY)
        .distinct()
        .toDF(*NODE_KEY)
        .join(parent_counts_df, NODE_KEY, "left_anti")
    )
    paths_df = edges_df.selectExpr(*NODE_KEY, "parent", "1L AS steps")
    paths_df = paths_df.union(roots_df.selectExpr(*NODE_KEY, "NULL", "0"))
    paths_df, unresolved_count = _materialize_path_counts(paths_df)
    while unresolved_count:
        previous_count, (paths_df, unresolved_count) = (
            unresolved_count,
            _materialize_path_counts(_compress_paths(paths_df)),
        )
        if unresolved_count == previous_count:
            # No progress means that every unresolved node is in or downstream of a cycle.
            break

    waves_df = paths_df.where("parent IS NULL AND paths = 1").select(*NODE_KEY, "steps")
    joined_df = nodes_df.join(parent_counts_df, NODE_KEY, "left").join(
        waves_df, NODE_KEY, "left"
    )
    return joined_df.select(
        *TABLE_ID_COLUMNS,
        F.coalesce("parent_count", F.lit(0)).alias("parent_count"),
        F.when(F.isnull("parent_count"), 0)
        .otherwise(F.col("steps").cast("int"))
        .alias("wave"),
    )


def _materialize_path_counts(paths_df: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized paths with a per-node `paths` count, and the number of unresolved nodes."""
    paths_df = materialize(paths_df, "paths")
    observation = Observation()
    counts_df = paths_df.groupBy(NODE_KEY).agg(
        F.count("*").alias("paths"), F.count("parent").alias("open")
    )
    counts_df = materialize(
        counts_df.observe(observation, F.expr("count_if(open > 0) AS waiting")), "sizes"
    )
    return (
        skew_aware_join(paths_df, counts_df.drop("open"), NODE_KEY, ["parent"]),
        observation.get["waiting"],
    )


def _compress_paths(paths_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, extending paths through their parents within `MAX_PATHS`.

    This halves the depth of chains and narrow subgraphs. Paths are always extended through a
    parent that has a single path, such as a resolved node.
    """
    path_list = F.collect_list(F.struct("parent", "steps")).alias("onward")
    parent_paths_df = (
        paths_df.where(F.col("paths") <= MAX_PATHS**0.5)
        .groupBy(NODE_KEY)
        .agg(path_list)
    )
    fan_out = F.size("onward")
    eligible_paths = F.when(
        (fan_out == 1) | (fan_out * F.col("paths") <= MAX_PATHS), F.col("onward")
    )
    extended_df = (
        skew_aware_join(
            paths_df,
            parent_paths_df.withColumnRenamed("node", "parent"),
            PARENT_KEY,
            ["node"],
            "left",
        )
        .withColumn("next", F.explode_outer(eligible_paths))
        .withColumn("parent", F.expr("IF(next IS NULL, parent, next.parent)"))
    )
    max_steps = F.max(F.col("steps") + F.coalesce("next.steps", F.lit(0)))
    return extended_df.groupBy(*NODE_KEY, "parent").agg(
        F.least(max_steps, F.lit(_INFINITE_DEPTH)).alias("steps")
    )


def find_consistency_groups(
    tables_df: DataFrame, constraints_df: DataFrame
) -> DataFrame:
    """Group tables into foreign key connected components, each labeled by its smallest table name."""
    nodes_df = _build_nodes(tables_df)
    edges_df = _build_edges(nodes_df, constraints_df)
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mapping_df, edges_df = _contract_graph(edges_df, seed=len(mappings))
        mappings.append(mapping_df)

    # The mappings shrink with each iteration, so compose them in reverse order.
    components_df = mappings.pop()
    for previous_mapping_df in reversed(mappings):
        join_keys = ["source_alias", "merged_into"]
        composed_df = skew_aware_join(
            previous_mapping_df,
            components_df.toDF(*join_keys, "at_last"),
            join_keys,
            ["node"],
            "left",
        )
        components_df = composed_df.select(
            *NODE_KEY, F.coalesce("at_last", "merged_into").alias("merged_into")
        )
        components_df = materialize(components_df, "renamed")
    members_df = nodes_df.join(components_df, NODE_KEY, "left")
    members_df = members_df.select(
        *TABLE_ID_COLUMNS, F.coalesce("merged_into", "node").alias("node")
    )
    members_df = materialize(members_df, "members")

    groups_df = members_df.groupBy(NODE_KEY).agg(
        F.min(F.struct("source_schema", "source_table")).alias("smallest"),
        F.count("*").alias("group_size"),
    )
    return skew_aware_join(
        members_df, groups_df, NODE_KEY, TABLE_ID_COLUMNS
    ).selectExpr(
        *TABLE_ID_COLUMNS,
        "smallest.source_schema AS group_schema",
        "smallest.source_table AS group_table",
        "group_size",
    )


def _contract_graph(edges_df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once, returning the `node` to `merged_into` mapping and the new edges.

    Each node takes the ID with the lowest hash among itself and its neighbours. Reseeding the hash
    in each iteration removes a constant fraction of the nodes, regardless of graph topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    endpoints = ["node", "parent"]
    min_hash_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("name"))
            for endpoint in endpoints
        )
    )
    exploded_endpoints = F.explode(F.array(endpoints))
    candidates_df = edges_df.select(
        "source_alias",
        exploded_endpoints.alias("node"),
        min_hash_endpoint.alias("offer"),
    )
    mapping_df = candidates_df.groupBy(NODE_KEY).agg(
        F.min("offer")["name"].alias("merged_into")
    )
    mapping_df = materialize(mapping_df, "merged")

    # Each pass relabels one endpoint and reverses the edge, so two passes relabel both.
    for _ in range(2):
        edges_df = skew_aware_join(edges_df, mapping_df, NODE_KEY, ["parent"])
        edges_df = edges_df.selectExpr(
            "source_alias", "parent AS node", "merged_into AS parent"
        )
    return mapping_df, materialize(edges_df.where("node <> parent").distinct(), "links")
