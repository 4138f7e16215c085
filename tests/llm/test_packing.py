from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import DOCS_SCHEMA, text
from tests.support import values
from tidemark.llm.bpe import TOKEN_ID_DTYPE, BytePairCodec, get_tokenizer_path
from tidemark.llm.jobs import WORD_TOKENIZER
from tidemark.llm.packing import SumOfSquaresPacker, assemble_sequences, pack


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(get_tokenizer_path(WORD_TOKENIZER))


def get_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist()


def test_each_placement_minimizes_sum_of_squares():
    packer = SumOfSquaresPacker(20)
    bin_loads = Counter()

    def compute_placement_cost(bin_id: int, size: int) -> int:
        load_counts = Counter((bin_loads + Counter({bin_id: size})).values())
        return sum(count**2 for load, count in load_counts.items() if load < 20)

    for size in random.Random(0).choices(range(1, 21), k=300):
        candidate_bins = [
            bin_id
            for bin_id in range(len(bin_loads) + 1)
            if bin_loads[bin_id] + size <= 20
        ]
        bin_id, offset = packer.place(size)
        assert bin_id in candidate_bins and offset == bin_loads[bin_id]
        assert compute_placement_cost(bin_id, size) == min(
            compute_placement_cost(candidate, size) for candidate in candidate_bins
        )
        bin_loads[bin_id] += size


def test_packs_every_token_once_regardless_of_partitioning(frame, codec):
    texts = [text(n, random.Random(n).randrange(40)) for n in range(600)] + [
        text(0, 30_000)
    ]
    docs = frame(DOCS_SCHEMA, *enumerate(texts))
    chunks_df = pack(docs, codec, 64, end_id=2, lane_docs=200)
    assert values(
        pack(docs.repartition(5), codec, 64, end_id=2, lane_docs=200)
    ) == values(chunks_df)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df, 64, 1).collect()
    }
    ids_by_doc = defaultdict(list)
    for chunk in chunks_df.orderBy("doc_id", "start").collect():
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        assert chunk.length == min(64, chunk.doc_tokens - chunk.start)
        ids_by_doc[chunk.doc_id] += get_token_ids(sequences[chunk.sequence_id])[
            chunk.offset :
        ][: chunk.length]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert list(ids_by_doc.values()) == [
        encoding.ids + [2] for encoding in reference_tokenizer.encode_batch(texts)
    ]
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        map(len, ids_by_doc.values())
    )
    assert sum(row.n_tokens for row in sequences.values()) > 0.98 * 64 * len(sequences)
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert get_token_ids(row)[row.n_tokens :] == [1] * padding


def test_packs_all_edge_case_rows(frame, codec):
    rows = [(None, "a", 0), (1, None, 0), (2, "", 0), (3, "a", 0), (3, "a", 0)]
    chunks_df = pack(frame(f"{DOCS_SCHEMA}, lane int", *rows), codec, 8, end_id=2)
    expected = [(None, 2, 0), (1, 1, 0), (2, 1, 0), (3, 2, 0), (3, 2, 0)]
    assert values(chunks_df, "doc_id", "length", "sequence_id") == expected
    assert pack(frame(DOCS_SCHEMA), codec, 8, end_id=2).count() == 0
