"""Deduplicate paragraphs and passages, keeping the first occurrence.

Candidate paragraph pairs are found with MinHash LSH banding, verified by exact Jaccard similarity,
and deduplicated by connected component. A passage pasted into the middle of other text does not
produce similar paragraphs, so verbatim passages are detected as well.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays, shingles
from tidemark.llm.clustering import cluster
from tidemark.llm.expressions import bind
from tidemark.llm.groups import (
    materialize_for_join,
    select_hashed_texts,
    doc_join_key,
    row_hash,
    materialize_and_free_shuffles,
    unique_column_name,
)
from tidemark.llm.passages import find_repeated_passages

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(_SPAN_ARROW_TYPE),
        "removed_words": pa.int64(),
    }
)
_SPANS_DDL = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class LSHBands:
    """LSH banding: sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int
    hashes: int
    crowd_size: int = 8

    @classmethod
    def tuned(cls, similarity: float, recall: float, num_hashes: int = 128) -> LSHBands:
        """Find the most selective banding within `num_hashes` meeting `recall` at `similarity`."""
        for rows in range(num_hashes, 0, -1):
            for bands in range(1, num_hashes // rows + 1):
                if (banding := cls(bands, rows, num_hashes)).recall(
                    similarity
                ) >= recall:
                    return banding
        raise ValueError(f"{num_hashes} hash values cannot reach a recall of {recall}")

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        return banded.sum(axis=2)

    def family(self, key: Column) -> Column:
        return key

    def candidates(self, entries: DataFrame) -> DataFrame:
        left, right = (
            entries.withColumnRenamed("set_id", side) for side in ("one", "other")
        )
        return left.join(right, "key").where(F.col("one") < F.col("other"))


def split_paragraphs(
    words: shingles.TokenizedTexts, least_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word offset and length of paragraphs of at least `least_words` words.

    A line of that length is its own paragraph. Consecutive shorter lines are merged until they
    reach it, and any remainder is appended to the last merged paragraph. Paragraphs never overlap;
    otherwise a text would be flagged as a duplicate of itself.
    """
    text_offsets = arrays.lengths_to_offsets(words.counts)
    line_offsets = np.append(words.line_starts, len(words.hashes))
    long_lines = np.flatnonzero(np.diff(line_offsets) >= least_words)
    hard_bounds = np.union1d(
        text_offsets, line_offsets[np.append(long_lines, long_lines + 1)]
    )
    split_points = [hard_bounds]
    starts = hard_bounds[:-1]
    stops = hard_bounds[1:]
    while len(starts):
        ends = line_offsets[
            np.searchsorted(line_offsets, np.minimum(starts + least_words, stops))
        ]
        can_split = stops - ends >= least_words
        starts, stops = ends[can_split], stops[can_split]
        split_points.append(starts)
    bounds = np.sort(np.concatenate(split_points))
    lengths = np.diff(bounds)
    starts = bounds[:-1][lengths >= least_words]
    return (
        np.searchsorted(text_offsets[1:], starts, side="right"),
        starts,
        lengths[lengths >= least_words],
    )


def find_duplicate_paragraphs(
    docs: DataFrame,
    least_words: int = 50,
    similarity: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return the paragraphs from `split_paragraphs` that are not the first in their cluster.

    Each row has `doc_id`, `row_hash`, the word range [`start`, `end`), and the cluster's
    `first_doc_id`. `recall` is the probability of finding a pair exactly at the Jaccard
    `similarity` threshold; more similar pairs are almost always found.
    """
    splitter = partial(split_paragraphs, least_words=least_words)
    clustered = cluster(docs, splitter, LSHBands.tuned(similarity, recall), similarity)
    end = (F.col("start") + F.col("words")).alias("end")
    duplicates = clustered.where(~F.col("is_first"))
    return materialize_and_free_shuffles(
        duplicates.select("doc_id", "row_hash", "start", end, "first_doc_id"),
        "paragraphs",
    )


def remove_duplicate_spans(
    docs: DataFrame,
    least_words: int = 50,
    similarity: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Remove the `find_duplicate_paragraphs` and `find_repeated_passages` spans from each `text`.

    `removed` lists the character ranges [start, end) removed from the original text, and
    `removed_words` counts their words. Duplicates shorter than `least_words` words are kept.

    All rows are kept, even if their text becomes empty, and null and empty texts are unchanged.
    Null ids sort last. Duplicate rows count as one document and all get the same result. Input
    columns with the same name as an output column are replaced. Empty input produces empty output.
    """
    result_col = unique_column_name(docs, "cut")
    result = F.col(result_col)
    updates = {
        "text": F.coalesce(result["text"], "text"),
        "removed": F.coalesce(result["removed"], F.array().cast(_SPANS_DDL)),
        "removed_words": F.coalesce(result["removed_words"], F.lit(0)),
    }
    return (
        _with_removal_result(docs, result_col, least_words, similarity, recall)
        .withColumns(updates)
        .drop(result_col)
    )


def deduplicate_corpus(
    docs: DataFrame,
    least_words: int = 50,
    similarity: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Deduplicate texts as `remove_duplicate_spans` does, returning only the input columns.

    Rows that lose all their words are dropped. If an `n_chars` column exists, it is recomputed for
    modified texts.
    """
    result_col = unique_column_name(docs, "cut")
    deduped_text = F.col(result_col)["text"]
    updates = {"text": F.coalesce(deduped_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(deduped_text), "n_chars")
    annotated = _with_removal_result(docs, result_col, least_words, similarity, recall)
    return (
        annotated.where(deduped_text.isNull() | deduped_text.rlike(_WORD_PATTERN))
        .withColumns(updates)
        .drop(result_col)
    )


def _with_removal_result(
    docs: DataFrame, result_col: str, least_words: int, similarity: float, recall: float
) -> DataFrame:
    """Add the `remove_word_spans` result as `result_col`, null for texts with no duplicates."""
    if least_words < 1:
        raise ValueError("a repeat has at least one word")
    paragraphs = find_duplicate_paragraphs(docs, least_words, similarity, recall).drop(
        "first_doc_id"
    )
    spans = paragraphs.unionByName(
        find_repeated_passages(select_hashed_texts(docs), least_words)
    )

    key_col = unique_column_name(docs, "document")
    spans = spans.groupBy(doc_join_key(F.col("row_hash")).alias(key_col))
    spans = spans.agg(
        _merged(F.collect_set(F.struct("start", "end"))).alias(result_col)
    )
    annotated = docs.withColumn(key_col, doc_join_key(row_hash()))
    annotated = annotated.join(materialize_for_join(spans, "spans"), key_col, "left")

    @F.arrow_udf(f"text string, removed {_SPANS_DDL}, removed_words long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist())
        return pa.array(
            [
                row_spans and remove_word_spans(text.as_py(), row_spans)
                for text, row_spans in rows
            ],
            _REMOVAL_RESULT_ARROW_TYPE,
        )

    result = remove_spans_udf(
        F.when(F.col(result_col).isNotNull(), F.col("text")), F.col(result_col)
    )
    # Wrap the UDF in a generator so it runs once even if its result is both filtered and selected.
    return annotated.withColumn(result_col, F.explode(F.array(result))).drop(key_col)


def _merged(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_intervals(endpoints: Column) -> Column:
        starts, ends = endpoints[0], endpoints[1]
        last = F.size(ends) - 1
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == last) | (end < F.get(starts, i + 1))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(
            "array<struct<start:long,end:long>>"
        )

    return bind(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])),
        merge_intervals,
    )


def remove_word_spans(text: str, spans: Iterable[dict]) -> dict:
    """Remove sorted, disjoint word ranges from a text.

    The whitespace on one side of each range is removed with it. Line breaks are preserved where
    possible, and interior whitespace never becomes leading or trailing whitespace.
    """
    in_word = shingles.is_non_whitespace(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(
        -1, 2
    )
    kept_parts = []
    removed = []
    removed_words = 0
    cursor = 0
    for span in spans:
        start_word, end_word = span["start"], span["end"]
        start = word_bounds[start_word][0]
        end = word_bounds[end_word - 1][1]
        next_start = word_bounds[end_word][0] if end_word < len(word_bounds) else end
        if start_word and (
            end_word == len(word_bounds) or "\n" in text[end:next_start]
        ):
            start = word_bounds[start_word - 1][1]
        else:
            end = next_start
        kept_parts.append(text[cursor:start])
        removed.append({"start": start, "end": end})
        removed_words = removed_words + end_word - start_word
        cursor = end
    return {
        "text": "".join(kept_parts) + text[cursor:],
        "removed": removed,
        "removed_words": removed_words,
    }
