"""Find long passages that appear verbatim in an earlier document, ignoring line breaks.

Each sliding window of words gets a single-value MinHash, its *anchor*: its minimum n-gram hash.
Identical windows have the same anchor, and adjacent windows usually do too. Texts are therefore
first matched on *segments*, runs of windows with the same anchor, at about one row per twenty
words. Identical segments are marked as duplicates in full. Only distinct segments that share an
anchor are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays, shingles
from tidemark.llm.groups import (
    doc_join_key,
    filter_by_row_hash,
    materialize_and_free_shuffles,
    temporary,
    with_group_aggregates,
)

_SEGMENT_SCHEMA = "doc_id long, row_hash long, anchor long, start long"
_MAX_DOC_ID = (1 << 63) - 1


def find_repeated_passages(texts: DataFrame, least_words: int) -> DataFrame:
    """Return spans covering exactly the runs of `least_words` words also found under a smaller id.

    `texts` is the output of `select_hashed_texts`, and null ids sort last. Each span has `doc_id`,
    `row_hash`, and the word range [`start`, `end`). Spans may overlap.
    """
    with temporary(_build_segments(texts, least_words), "stretches") as segments:
        candidates = _filter_shared_keys(
            segments, "anchor", differ=F.min("content") != F.max("content")
        )
        candidates = materialize_and_free_shuffles(
            candidates.drop("first").withColumn(
                "content", F.struct("anchor", "content")
            ),
            "met",
        )
    candidates = with_group_aggregates(
        candidates, "content", "row_hash", first=F.min(_rank())
    )
    candidates = materialize_and_free_shuffles(candidates.drop("content"), "copies")
    is_duplicate = _rank() > F.col("first")
    start = F.col("start")

    variants = candidates.where(F.col("differ") & ~is_duplicate)
    with temporary(_hash_windows(texts, variants, least_words), "windows") as windows:
        exploded = windows.select(
            "*", F.posexplode("hashes").alias("step", "hash")
        ).select(
            "doc_id",
            "row_hash",
            (start + F.col("step")).alias("start"),
            F.struct("anchor", "hash").alias("window"),
        )
        exploded = _filter_shared_keys(exploded, "window").withColumn(
            "windows", F.lit(1)
        )
        duplicates = candidates.unionByName(exploded, allowMissingColumns=True).where(
            is_duplicate
        )
        end = start + F.col("windows") + least_words - 1
        return materialize_and_free_shuffles(
            duplicates.select("doc_id", "row_hash", start, end.alias("end")), "passages"
        )


def _rank() -> Column:
    return F.coalesce("doc_id", F.lit(_MAX_DOC_ID))


def _filter_shared_keys(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Keep rows whose `key` occurs under multiple document ids, adding the smallest as `first`."""
    id_bounds = {"first": F.min(_rank()), "last": F.max(_rank())}
    is_shared = F.col("first") != F.col("last")
    return with_group_aggregates(
        df, key, "row_hash", is_shared, **id_bounds, **aggregates
    ).drop("last")


def _build_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per segment with its number of `windows` and a hash of their `content`."""
    ngram_size = max(1, width // 4)

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in arrays.slices(batch, "text")
        ):
            words = shingles.split_words(chunk["text"])
            text_offsets = arrays.lengths_to_offsets(words.counts)
            counts = np.maximum(words.counts - width + 1, 0)
            window_starts = arrays.concat_ranges(text_offsets[:-1], counts)
            row_indices = np.repeat(np.arange(len(chunk)), counts)
            ngram_hashes = shingles.hash_ngrams(words.hashes, ngram_size)
            anchors = shingles.sliding_window_reduce(
                ngram_hashes, width - ngram_size + 1, np.minimum
            )[window_starts].view(np.int64)
            window_hashes = shingles.hash_ngrams(words.hashes, width)[
                window_starts
            ].view(np.int64)
            segment_starts = np.flatnonzero(
                np.diff(anchors, prepend=0) | np.diff(row_indices, prepend=-1)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices[segment_starts]),
                    "row_hash": chunk["row_hash"].take(row_indices[segment_starts]),
                    "anchor": anchors[segment_starts],
                    "start": window_starts[segment_starts]
                    - text_offsets[row_indices[segment_starts]],
                    "windows": np.diff(segment_starts, append=len(window_starts)),
                    "content": np.add.reduceat(window_hashes, segment_starts),
                }
            )

    return texts.mapInArrow(
        extract_segments, f"{_SEGMENT_SCHEMA}, windows long, content long"
    )


def _hash_windows(texts: DataFrame, segments: DataFrame, width: int) -> DataFrame:
    """Return the given segments with the `hashes` of their windows."""

    def compute_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in arrays.slices(batch, "text")
        ):
            words = shingles.split_words(chunk["text"])
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["stretches"].value_lengths()
            )
            anchors, starts, counts = map(
                np.asarray, chunk["stretches"].flatten().flatten()
            )
            window_starts = arrays.concat_ranges(
                arrays.lengths_to_offsets(words.counts)[row_indices] + starts, counts
            )
            window_hashes = shingles.hash_ngrams(words.hashes, width)[
                window_starts
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "row_hash": chunk["row_hash"].take(row_indices),
                    "anchor": anchors,
                    "start": starts,
                    "hashes": arrays.to_lists(window_hashes, counts),
                }
            )

    join_key = doc_join_key(F.col("row_hash"))
    segment_set = F.collect_set(F.struct("anchor", "start", "windows")).alias(
        "stretches"
    )
    segments_by_doc = segments.groupBy(join_key.alias("document")).agg(segment_set)
    matched_texts = (
        filter_by_row_hash(texts, segments)
        .withColumn("document", join_key)
        .join(segments_by_doc, "document")
    )
    return matched_texts.drop("document").mapInArrow(
        compute_hashes, f"{_SEGMENT_SCHEMA}, hashes array<long>"
    )
