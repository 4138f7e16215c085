"""Near-duplicate document detection using an LSH forest over MinHash signatures.

Implements the LSH forest of Bawa, Condie and Ganesan (2005), storing each tree as sorted keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import arrays, shingles
from tidemark.llm.clustering import cluster
from tidemark.llm.groups import (
    doc_join_key,
    row_hash,
    materialize_and_free_shuffles,
    unique_column_name,
)

_DIGIT_BITS = 4


@dataclass(frozen=True)
class LshForest:
    """LSH forest in which each tree sorts documents by a key built from its own MinHash values.

    A key consists of a root, which combines the first `root_depth` values, and one digit for each
    of the next `more_depth` values. A document's bucket is the shortest key prefix, including the
    root, that at most `crowd_size` documents share. This widens the search in sparse parts of a
    tree and narrows it in parts that are dense with boilerplate.

    With the defaults, the false negative probability at similarity 0.85 is 6e-11 in sparse parts
    and at most 4e-5 in the densest. At 0.8 the probabilities are 5e-8 and 3e-3.
    """

    trees: int = 32
    root_depth: int = 4
    more_depth: int = 4
    crowd_size: int = 8

    @property
    def hashes(self) -> int:
        return self.trees * (self.root_depth + self.more_depth)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        paths = signatures.reshape(-1, self.trees, self.root_depth + self.more_depth)
        tree_keys = paths[:, :, : self.root_depth].sum(axis=2)
        for depth in range(self.root_depth, paths.shape[2]):
            tree_keys = tree_keys << _DIGIT_BITS | paths[:, :, depth] % (
                1 << _DIGIT_BITS
            )
        return tree_keys

    def family(self, key: Column) -> Column:
        return F.shiftright(key, _DIGIT_BITS * self.more_depth)

    def candidates(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with the rest of its bucket and with the next entry under its root.

        The per-root sort is bounded: a root has a fixed number of possible keys, none of them hot.
        """
        key = F.col("key")
        root_window = Window.partitionBy("root").orderBy(key, "set_id")
        lookahead_window = root_window.rowsBetween(1, self.crowd_size)
        following = F.collect_list(F.struct(key, "set_id")).over(lookahead_window)
        entries = entries.withColumn("root", self.family(key)).withColumn(
            "following", following
        )
        # A prefix is too short if the first and last of crowd_size + 1 adjacent entries share it.
        run_depth = self._common_digits(
            key, F.get("following", self.crowd_size - 1)["key"]
        )
        max_overflow_depth = F.max(run_depth).over(
            root_window.rowsBetween(-self.crowd_size, 0)
        )
        entries = entries.withColumn(
            "depth", F.coalesce(max_overflow_depth + 1, F.lit(0))
        )
        neighbors = F.filter(
            "following",
            lambda entry, i: (i == 0)
            | (self._common_digits(key, entry["key"]) >= F.col("depth")),
        )
        return entries.select("set_id", F.explode(neighbors["set_id"])).toDF(
            "one", "other"
        )

    def _common_digits(self, key: Column, other_key: Column) -> Column:
        """Return the length of the longest common prefix of two keys with the same root."""
        diff_bits = key.bitwiseXOR(other_key)
        prefix_matches = (
            diff_bits < 1 << _DIGIT_BITS * n for n in range(self.more_depth + 1)
        )
        return sum(is_match.cast("int") for is_match in prefix_matches) - 1


def _whole_document_units(
    words: shingles.TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.arange(len(words.counts)),
        arrays.lengths_to_offsets(words.counts)[:-1],
        words.counts,
    )


def find_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, forest: LshForest = LshForest()
) -> DataFrame:
    """Cluster documents whose five-word shingle sets meet the Jaccard `similarity` threshold.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `kept`, which is true for the component's first document. A text with fewer than five words is
    a single shingle. A null or blank text has no shingles and matches nothing.

    Null ids sort last. Rows with the same id but different texts are separate documents, and
    duplicate rows all get the same result. Other columns are ignored. Empty input produces empty
    output.
    """
    return cluster(docs, _whole_document_units, forest, similarity).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first_doc_id").alias("component_id"),
        F.col("is_first").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, forest: LshForest = LshForest()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with their columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_col = unique_column_name(docs, "document")
    duplicates = cluster(docs, _whole_document_units, forest, similarity).where(
        ~F.col("is_first")
    )
    duplicates = materialize_and_free_shuffles(
        duplicates.select(doc_join_key(F.col("row_hash")).alias(key_col)).distinct(),
        "dropped",
    )
    distinct_docs = docs.withColumn(key_col, doc_join_key(row_hash())).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(duplicates, key_col, "left_anti").drop(key_col)
