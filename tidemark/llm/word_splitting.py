"""Pre-tokenization: split text into the words that a byte-level BPE tokenizer encodes separately.

Text is first split into *chunks* at guaranteed word boundaries. Most chunks recur, and most are a
single plain Latin word. Only the rest need the tokenizer's own normalizer and pre-tokenizer, whose
Unicode tables define what counts as a letter.
"""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm import arrays

_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Final UTF-8 bytes of whitespace characters. The highest is the ideographic space (U+3000).
_WHITESPACE_LAST_BYTES = {
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
}
# A tokenizer is supported if chunked splitting matches its own pre-tokenization of this text.
_PROBE_TEXT = "It's a  CamelCase test,\n\n isn't-it? 12345 x9 (Éclair) \t$5 a_b. \nEnd"

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_CODE_POINT_TO_BYTE = {256 + i: byte for i, byte in enumerate(_UNPRINTABLE_BYTES)}


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class WordSplitter:
    """Splits text using the normalizer, pre-tokenizer and added tokens in a tokenizer's JSON."""

    def __init__(self, description: dict):
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in description["added_tokens"] for flag in flags):
            raise ValueError("added tokens must match as they are written")
        added_tokens = sorted(
            (t["content"] for t in description["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._cuts = _build_word_boundary_table(
            [token.encode() for token in added_tokens]
        )

        overrides = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(description | overrides))
        self._normalizer = tokenizer.normalizer
        self._pattern = tokenizer.pre_tokenizer
        sample, _ = self._words_by_rules(" A")[-1]
        self._keeps_space = sample.startswith(b" ")
        self._keeps_case = sample.endswith(b"A")

        words, _, _ = self.words(self.chunks(pa.array([_PROBE_TEXT]))[0])
        if words.to_pylist() != [word for word, _ in self._words_by_rules(_PROBE_TEXT)]:
            raise ValueError(
                "the tokenizer's words do not end where runs of letters end"
            )

    def chunks(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the flattened chunks of all texts and the chunk count per text."""
        data, lengths = arrays.from_binary(texts)
        offsets = arrays.lengths_to_offsets(lengths)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_binary(data, np.diff(boundaries)), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def words(
        self, chunks: pa.BinaryArray
    ) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
        """Return the flattened words, a mask of added tokens, and the word count per chunk."""
        chunks = chunks.cast(pa.string())
        is_latin = np.asarray(pc.match_substring_regex(chunks, _LATIN_WORD_PATTERN))
        latin_words = chunks.filter(is_latin)
        latin_words = (
            latin_words if self._keeps_space else pc.ascii_ltrim(latin_words, " ")
        )
        latin_words = latin_words if self._keeps_case else pc.utf8_lower(latin_words)
        fallback_splits = [
            self._words_by_rules(chunk)
            for chunk in chunks.filter(~is_latin).to_pylist()
        ]

        counts = np.ones(len(chunks), np.int64)
        counts[~is_latin] = [len(words) for words in fallback_splits]
        from_latin = np.repeat(is_latin, counts)
        indices = (
            np.where(
                from_latin,
                from_latin.cumsum(),
                len(latin_words) + (~from_latin).cumsum(),
            )
            - 1
        )
        fallback_words = pa.array(
            [word for words in fallback_splits for word, _ in words], pa.binary()
        )
        is_added = np.zeros(len(indices), bool)
        is_added[~from_latin] = [
            added for words in fallback_splits for _, added in words
        ]
        return (
            pa.concat_arrays([latin_words.cast(pa.binary()), fallback_words]).take(
                indices
            ),
            is_added,
            counts,
        )

    def _words_by_rules(self, text: str) -> list[tuple[bytes, bool]]:
        words = []
        for i, part in enumerate(self._added.split(text)):
            if i % 2:
                words.append((part.encode(), True))
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            words += [
                (token_bytes(w), False) for w, _ in self._pattern.pre_tokenize_str(part)
            ]
        return words


def _build_word_boundary_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs with a guaranteed word boundary between them."""
    letters = list(string.ascii_letters.encode())
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[
        np.ix_(letters, [byte for byte in range(128) if byte not in letters])
    ] = True
    is_boundary[
        [byte for byte in range(33, 256) if byte not in _WHITESPACE_LAST_BYTES],
        ord(" "),
    ] = True
    for token in added_tokens:
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary.ravel()
