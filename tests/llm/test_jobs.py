"""End-to-end tests for the built-in jobs and the corpus pipeline."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import DOCS_SCHEMA, apply_random_edits, generate_words, text
from tests.support import assert_matches_sql, get_physical_plan, run_sql, values
from tidemark.llm import jobs
from tidemark.llm.bpe import get_tokenizer_path
from tidemark.session import materialize

FULL_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(sample_dir) -> list[tuple]:
    return run_sql(
        "SELECT doc_id, text, lang FROM documents ORDER BY doc_id", sample_dir
    )[1]


def get_reference_token_ids(
    tokenizer_name: str, documents: list[tuple]
) -> list[list[int]]:
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [row[1] for row in documents]
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("job", [jobs.document_quality, jobs.nearest_embeddings])
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), jobs.get_job_sql(job.__name__), sample_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.shard_documents,
        jobs.document_quality,
        jobs.chat_perspectives,
        jobs.document_licenses,
    ],
)
def test_physical_plan_has_no_python_operators(spark, sample_dir, job):
    assert not re.search(
        "Python|Pandas|Arrow|RDD", get_physical_plan(job(spark, sample_dir))
    )


def test_shard_record_sizes_and_checksums_match_texts(spark, sample_dir, documents):
    expected = [
        (doc_id, len(body.encode()) + 8, zlib.crc32(body.encode()))
        for doc_id, body, _ in documents
    ]
    sharded_df = jobs.shard_documents(spark, sample_dir)
    assert values(sharded_df, "doc_id", "size", "text_crc32") == expected


def test_null_text_is_sharded_as_empty_bytes(spark, frame, tmp_path):
    frame(DOCS_SCHEMA, (1, None)).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(jobs.shard_documents(spark, str(tmp_path))) == [
        (1, 8, 0, "rows", 0, 0, None)
    ]


def test_language_id_is_accurate_on_holdout_set(spark, sample_dir, documents):
    predictions = values(jobs.document_languages(spark, sample_dir))
    assert [row[1] for row in predictions] == [
        zlib.crc32(b"%d" % row[0]) % 3 == 1 for row in documents
    ]
    assert (
        np.mean(
            [row[2] == doc[2] for row, doc in zip(predictions, documents) if row[1]]
        )
        > 0.98
    )


def test_token_digests_match_reference_tokenizer(spark, sample_dir, documents):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(body.encode()).hexdigest(),
        )
        for (doc_id, body, _), ids in zip(
            documents, get_reference_token_ids(jobs.BYTE_TOKENIZER, documents)
        )
    ]
    assert values(jobs.token_round_trip(spark, sample_dir)) == expected


def test_packed_chunks_match_reference_tokenizer(spark, sample_dir, documents):
    chunks = jobs.packed_documents(spark, sample_dir).collect()
    reference_ids = get_reference_token_ids(jobs.WORD_TOKENIZER, documents)
    ids_by_doc = {
        row[0]: np.array([*token_ids, 2], "<u4")
        for row, token_ids in zip(documents, reference_ids)
    }
    assert all(
        chunk.ids_crc32
        == zlib.crc32(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.97 * 4096 * len({chunk.sequence_id for chunk in chunks})


def test_each_stage_processes_previous_stage_output(spark, frame):
    texts = {
        1: text(1, 200),
        2: None,
        3: "too short",
        4: " ".join(chr(0x1F600 + n) * 3 for n in range(60)),
        5: " ".join(apply_random_edits(generate_words(1, 200), 2, 0)),
        6: f"{text(6, 100)} {text(1, 60)}",
        7: text(1, 80),
        None: text(8, 20_000),
    }
    rows = [
        (doc_id, body, "xx" if doc_id else None, None, 0, "extra")
        for doc_id, body in texts.items()
    ]
    docs, doc_ids_by_stage = (
        frame(f"{FULL_DOCS_SCHEMA}, removed string", *rows, rows[0]),
        {},
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        before_packing, docs = docs, materialize(stage(spark, docs, "unused"), name)
        doc_ids_by_stage[name] = [doc_id for (doc_id,) in values(docs, "doc_id")]
    assert set(doc_ids_by_stage.pop("packing")) == {None, 1, 6}
    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 1, 4, 5, 6, 7],
        "language_id": [None, 1, 1, 5, 6, 7],
        "near_dedup": [None, 1, 6, 7],
        "substring_dedup": [None, 1, 6],
    }
    trimmed_row = (6, text(6, 100), "xx", None, len(text(6, 100)), "extra")
    assert values(before_packing) == [rows[-1], rows[0], trimmed_row]


def test_pipeline_runs_on_an_empty_table(spark, frame, tmp_path):
    frame(FULL_DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
