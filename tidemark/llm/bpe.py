"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.names import quote_identifiers
from tidemark.llm import arrays
from tidemark.llm.word_splitting import WordSplitter, token_bytes

# Token ids are packed into binary values with this dtype, the format that trainers memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")

_NO_MERGE = np.iinfo(np.int32).max
# Words are deduplicated within text blocks of this size, so each is merged only once per block.
_SHARED_BYTES = 32 << 20
_WORDS_PER_MERGE = 16_384


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class MergeTable:
    """BPE merge rules as (left, right, merged) ids in rank order, indexed by sorted pair keys."""

    def __init__(self, merges: np.ndarray, symbols: int):
        left, right, self._merged = merges.astype(np.int32).reshape(-1, 3).T
        ranks = np.arange(len(left), dtype=np.int32)
        creation_ranks = np.full(symbols, -1)
        creation_ranks[self._merged] = ranks
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        self._symbols = symbols
        keys = self._pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], symbols**2)
        self._ranks = np.append(ranks[order], _NO_MERGE).astype(np.int32)

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._symbols + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(self._pair_keys(left, right)).dictionary_encode()
        keys = np.asarray(pairs.dictionary)
        positions = np.searchsorted(self._keys, keys)
        ranks = np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        )
        return ranks.take(np.asarray(pairs.indices))

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of non-empty words. Return the tokens and the token count per word.

        Each iteration merges all occurrences of every word's lowest-ranked pair. Only pairs
        adjacent to a merge are looked up again, and finished words are removed from the flat array.
        """
        word_starts = arrays.lengths_to_offsets(lengths)[:-1]
        counts = np.zeros(len(lengths), np.int64)
        tokens = np.empty_like(symbols)
        active_words = np.arange(len(lengths))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_words):
            offsets = arrays.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            word_idx = np.repeat(np.arange(len(active_words)), lengths)
            target_ranks = min_ranks.take(word_idx)
            keep_mask = target_ranks != _NO_MERGE
            done = min_ranks == _NO_MERGE
            counts[active_words[done]] = lengths[done]
            tokens[
                arrays.concat_ranges(word_starts[active_words[done]], lengths[done])
            ] = symbols[~keep_mask]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            merged = self._merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            lengths = (
                lengths - np.bincount(word_idx[merge_idx], minlength=len(active_words))
            )[~done]
            merge_idx = np.cumsum(keep_mask)[merge_idx] - 1
            keep_idx = np.flatnonzero(keep_mask)
            active_words = active_words[~done]
            symbols = symbols.take(keep_idx)
            ranks = ranks.take(keep_idx)
            symbols[merge_idx] = merged
            changed = np.concatenate([merge_idx - 1, merge_idx])
            ranks[changed] = self._rank(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return tokens[arrays.concat_ranges(word_starts, counts)], counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in `aaaa`), from left to right."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) & 1 == 0]


class BytePairCodec:
    """A byte-level BPE tokenizer that loads a `tokenizers` JSON file and produces the same ids.

    Added tokens found in the text are encoded as their ids. No special tokens are prepended or
    appended.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{path} is no plain BPE tokenizer")
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        vocab_size = max([*vocab.values(), *added_tokens.values()]) + 1
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]), vocab_size
        )
        self._splitter = WordSplitter(config)

        alphabet = sorted(
            (token for token in vocab if len(token) == 1), key=token_bytes
        )
        if len(alphabet) != 256:
            raise ValueError(f"{path} does not have a token for every byte")
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self._added_words = pa.array(
            [token.encode() for token in added_tokens], pa.binary()
        )
        self._added_ids = np.array(list(added_tokens.values()), np.int32)

        id_to_bytes = [b""] * (vocab_size + 1)
        for token, token_id in vocab.items():
            stem = token.removesuffix(suffix)
            id_to_bytes[token_id] = token_bytes(stem) + b" " * (stem != token)
        for token, token_id in added_tokens.items():
            id_to_bytes[token_id] = token.encode()
        self._spellings = pa.array(id_to_bytes, pa.binary())

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, pa.BinaryArray]]:
        """Yield consecutive slices of a batch, each with the token ids of its `text` column."""
        for block in arrays.slices(batch, "text", _SHARED_BYTES):
            sub_batches = list(arrays.slices(block, "text"))
            chunks, chunk_counts = zip(
                *(self._splitter.chunks(sub_batch["text"]) for sub_batch in sub_batches)
            )
            dict_encoded = pa.chunked_array(chunks).dictionary_encode()
            distinct = (
                dict_encoded.chunk(0).dictionary
                if len(dict_encoded)
                else pa.array([], pa.binary())
            )
            indices = pa.chunked_array(
                [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
            )
            starts = range(0, max(1, len(distinct)), _WORDS_PER_MERGE)
            tokens = pa.concat_arrays(
                [
                    self._encode_chunks(distinct.slice(start, _WORDS_PER_MERGE))
                    for start in starts
                ]
            )
            for sub_batch, counts in zip(sub_batches, chunk_counts):
                sub_indices = indices.slice(0, counts.sum())
                indices = indices.slice(counts.sum())
                ids, lengths = arrays.from_lists(tokens.take(sub_indices))
                yield sub_batch, arrays.to_binary(
                    ids.astype(TOKEN_ID_DTYPE), arrays.row_sums(lengths, counts)
                )

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        words, is_added, words_per_chunk = self._splitter.words(chunks)
        added_idx = pc.index_in(words.filter(is_added), self._added_words)
        data, lengths = arrays.from_binary(pc.if_else(is_added, b"?", words))
        symbols = self._byte_ids.take(data)
        ends = arrays.lengths_to_offsets(lengths)[1:] - 1
        symbols[ends] = self._last_byte_ids[data[ends]]
        symbols[ends[is_added]] = self._added_ids[np.asarray(added_idx)]
        tokens, counts = self._merges.apply(symbols, lengths)
        return arrays.to_lists(tokens, arrays.row_sums(counts, words_per_chunk))

    def decode(self, token_ids: pa.BinaryArray) -> pa.StringArray:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, sizes = arrays.from_binary(token_ids)
        ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(self._spellings) - 1)
        text_bytes, lengths = arrays.from_binary(self._spellings.take(ids))
        texts = arrays.to_binary(
            text_bytes, arrays.row_sums(lengths, sizes // TOKEN_ID_DTYPE.itemsize)
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, decode_again: bool = False
) -> DataFrame:
    """Tokenize `docs`, replacing `text` with `token_ids` (packed little-endian uint32 values).

    With `decode_again`, the same pass adds `decoded` to show what is lost in a round trip. Texts
    are encoded in full, row by row and without a shuffle, so duplicate rows are preserved and empty
    input produces empty output. Null text is treated as empty. Input columns with the same name as
    an output column are overwritten.
    """

    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for sub_batch, ids in codec.encode(batch):
            yield (
                (sub_batch, ids, codec.decode(ids))
                if decode_again
                else (sub_batch, ids)
            )

    result_ddl = (
        "token_ids binary, decoded string" if decode_again else "token_ids binary"
    )
    return _replace_column(docs, "text", "string", encode_batch, result_ddl)


def decode_tokens(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Replace `token_ids` and any existing `text` with the decoded text. Null ids decode to ''."""

    def decode_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for sub_batch in arrays.slices(batch, "token_ids"):
            yield sub_batch, codec.decode(sub_batch["token_ids"])

    return _replace_column(encoded, "token_ids", "binary", decode_batch, "text string")


def _replace_column(
    df: DataFrame,
    column: str,
    input_type: str,
    convert: Callable[..., Iterator[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Replace `column` with the `result_ddl` columns. `convert` yields (sub-batch, *results)."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = df.drop(column, *result_schema.names).columns
    # Use temporary names because `mapInArrow` cannot handle column names that contain dots.
    input_df = df.select(
        *quote_identifiers(passthrough_cols), F.col(column).cast(input_type)
    )
    input_df = input_df.toDF(
        *(f"column_{i}" for i in range(len(passthrough_cols))), column
    )
    schema = StructType([*input_df.drop(column).schema, *result_schema])

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch, *results in convert(batch):
                yield pa.record_batch([*sub_batch.columns[:-1], *results], schema.names)

    return input_df.mapInArrow(convert_batches, schema).toDF(
        *passthrough_cols, *result_schema.names
    )
