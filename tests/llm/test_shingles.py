from __future__ import annotations

import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tidemark.llm import shingles

# Synthetic fragments for generating words that differ only in case, length or block order.
TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "\x00",
    "é",
    "aaaaaaaa",
    "bbbbbbbb",
    "AAAAAAA",
    " ",
    " ",
    "\n",
]
TEXTS = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@given(st.lists(TEXTS, max_size=8))
@example(
    [
        "aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa a \x00a a\x00",
        "aaaaaaaa",
        "aaaaaaaaa AAAAAAAA",
    ]
)
def test_hashes_match_iff_words_are_equal(texts):
    tokenized = shingles.split_words(pa.array(texts, pa.string()))
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    hashes = tokenized.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
