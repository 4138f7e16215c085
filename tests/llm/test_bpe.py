from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import DOCS_SCHEMA, text
from tests.support import values
from tidemark.llm.bpe import (
    TOKEN_ID_DTYPE,
    BytePairCodec,
    decode_tokens,
    encode_texts,
    get_tokenizer_path,
)
from tidemark.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER

EDGE_CASE_FRAGMENTS = [
    *" \n\t'.1aAé́\xa0\x85\x1c　İΣß中😀\0",
    "'ll",
    "the",
    "aaaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def both(request) -> tuple[BytePairCodec, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return BytePairCodec(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER))


def assert_same_ids(tokenizer_pair, texts):
    codec, reference_tokenizer = tokenizer_pair
    slices = codec.encode(pa.record_batch({"text": pa.array(texts, pa.string())}))
    packed_ids = (
        ids for _, encoded_slice in slices for ids in encoded_slice.to_pylist()
    )
    actual = [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed_ids]
    assert actual == [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]


@settings(max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
)
def test_encode_matches_reference_tokenizer(both, texts):
    assert_same_ids(both, texts)


def test_encodes_long_texts_long_words_and_low_code_points(both):
    code_point_texts = [
        f"a{chr(code_point)} {chr(code_point)}b  {chr(code_point)}"
        for code_point in range(0x3100)
    ]
    assert_same_ids(
        both,
        [
            text(0, 200_000),
            "a" * 50_001,
            text(1, 2000).replace(" ", ""),
            *code_point_texts,
        ],
    )


@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(codec, byte_library, ids):
    decoded = codec.decode(pa.array([np.array(ids, TOKEN_ID_DTYPE).tobytes()]))
    assert decoded.to_pylist() == [byte_library.decode(ids, skip_special_tokens=False)]


@pytest.fixture(scope="module")
def byte_library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


def test_round_trips_edge_case_rows(frame, codec):
    rows = [(None, "é <|endoftext|>\n"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    docs = frame(
        f"{DOCS_SCHEMA}, token_ids int, `meta.lang` string",
        *((*row, 0, None) for row in rows),
    )
    expected = [(doc_id, None, text or "") for doc_id, text in rows]
    assert values(decode_tokens(encode_texts(docs, codec), codec)) == expected
    assert (
        values(encode_texts(docs, codec, decode_again=True).drop("token_ids"))
        == expected
    )
    assert decode_tokens(encode_texts(frame(DOCS_SCHEMA), codec), codec).count() == 0


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="words"):
        BytePairCodec(str(tmp_path / "other.json"))
