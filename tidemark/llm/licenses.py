"""Licence detection by canonical digest, so texts that differ only in formatting hash equally.

Normalization follows the SPDX matching guidelines. Changing a word changes the digest, so a
licence with modified terms never matches the original.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import license_texts
from tidemark.llm.expressions import bind

# A digest and an identifier take under 200 bytes, so a broadcast catalogue stays under 20 MB.
MAX_BROADCAST_DIGESTS = 100_000

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_LINE_PATTERN = (
    rf"(?m)^{_LINE_PREFIX_PATTERN}(?:copyright[ \t:]*(?:\(c\)|©|[\[<{{\d])|©|c\)[ \t]*\d{{4}})"
    rf".*?(?=(?:licen[cs]ed|released|distributed) under|$)(?:\n{_LINE_PREFIX_PATTERN}all rights reserved)?"
)
_LIST_MARKER_PATTERN = rf"(?m)^{_LINE_PREFIX_PATTERN}(?:\d{{1,2}}[.)]|[a-z]\))[ \t]"


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default (license_id, text) catalogue of titled and untitled texts and notices."""
    text_pairs = [*license_texts.TEXTS.items(), *license_texts.load_full_texts()]
    texts = _pairs_to_df(spark, text_pairs, "text")
    name_pairs = [
        (id_, name)
        for id_, names in license_texts.NAMES.items()
        for name in (id_, *names)
    ]
    names = _pairs_to_df(spark, name_pairs, "name")
    prefixes = [
        " ".join(words) for words in itertools.product(*license_texts.NOTICE_PHRASES)
    ]
    notices = names.withColumn(
        "lead", F.explode(F.lit(prefixes + license_texts.NOTICE_LABELS))
    )
    titled_texts = names.join(texts, "license_id").withColumn(
        "lead", F.explode(F.lit(["", "The"]))
    )
    return texts.union(
        notices.select("license_id", F.concat_ws(" ", "lead", "name"))
    ).union(
        titled_texts.select("license_id", F.concat_ws("\n", "lead", "name", "text"))
    )


def _pairs_to_df(spark: SparkSession, pairs, value_col: str) -> DataFrame:
    rows = [
        F.struct(F.lit(id_).alias("license_id"), F.lit(v).alias(value_col))
        for id_, v in pairs
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the normalized text.

    Normalization ignores case, punctuation, whitespace, list markers and copyright lines, and
    unifies equivalent spellings. The digest is null if no letters or digits remain.
    """
    return _digest(F.array_join(F.flatten(_canonicalize_lines(text)), ""))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Look up each document in a `catalogue` of (license_id, text), by default the built-in one.

    Returns `doc_id`, the canonical `digest` of the full text, `license_id` if the full text matches
    a known licence, and `licenses`, which also includes matches on a whole paragraph or line. If
    several licences share a digest, all are listed and `license_id` is the first in sort order.

    A text that is null or has no letters or digits gets no digest and no licence. Rows are
    deduplicated on `doc_id` (including nulls) and digest. Other columns are ignored, and empty
    input produces empty output. Texts are never shuffled.
    """
    catalogue = (
        build_license_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    known_digests = catalogue.select(
        "license_id", canonical_digest(F.col("text")).alias("probe")
    )
    if known_digests.count() <= MAX_BROADCAST_DIGESTS:
        known_digests = F.broadcast(known_digests)

    def hash_segments(paragraphs: Column) -> Column:
        paragraph_texts = F.transform(paragraphs, lambda lines: F.array_join(lines, ""))
        segments = F.concat(
            F.array(F.array_join(paragraph_texts, "")),
            paragraph_texts,
            F.flatten(paragraphs),
        )
        return F.transform(F.array_distinct(segments), lambda segment: _digest(segment))

    segment_digests = bind(
        _canonicalize_lines(F.coalesce("text", F.lit(""))), hash_segments
    )
    probes = docs.select("doc_id", segment_digests.alias("found")).select(
        "doc_id",
        F.col("found")[0].alias("digest"),
        F.posexplode_outer("found").alias("at", "probe"),
    )
    is_full_text = F.col("at") == 0
    license_id = F.col("license_id")
    return (
        probes.join(known_digests, "probe", "left")
        .where(is_full_text | license_id.isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(is_full_text, license_id)).alias("license_id"),
            F.sort_array(F.collect_set(license_id)).alias("licenses"),
        )
    )


def _canonicalize_lines(text: Column) -> Column:
    """Normalize `text` and split it into paragraphs, each an array of lines."""
    text = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    text = F.regexp_replace(
        F.regexp_replace(text, _COPYRIGHT_LINE_PATTERN, ""), _LIST_MARKER_PATTERN, ""
    )
    text = F.regexp_replace(text, r"[^\p{L}\p{N}&\n]+", "")
    return F.transform(
        F.split(text, r"\n\n+"), lambda paragraph: F.split(paragraph, "\n")
    )


def _digest(text: Column) -> Column:
    normalized = text
    for variant, canonical in license_texts.EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return F.when(text != "", F.sha2(normalized, 256))
