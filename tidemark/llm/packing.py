"""Pack documents into training sequences using online sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006) keeps open
bins spread across many fill levels, so most later documents fill one of them exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.bpe import TOKEN_ID_DTYPE, BytePairCodec

_PIECE_NUMBERS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_NO_WINDOW = 1 << 30


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared bin counts over partial fill levels.

    Two arrays, indexed by fill level, track how that sum changes when a bin leaves or reaches it.
    """

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._open: dict[int, list[int]] = defaultdict(list)
        self._leaving = np.full(capacity + 1, _NO_WINDOW, np.int32)
        self._reaching = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._reaching[capacity] = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset. Ties go to the fullest bin."""
        cost_deltas = self._leaving[: self._capacity - size + 1] + self._reaching[size:]
        level = self._capacity - size - int(cost_deltas[::-1].argmin())
        if level:
            bin_id = self._open[level].pop()
            self._recount(level)
        else:
            bin_id, self._opened = self._opened, self._opened + 1
        if level + size < self._capacity:
            self._open[level + size].append(bin_id)
            self._recount(level + size)
        return bin_id, level

    def _recount(self, level: int) -> None:
        count = len(self._open[level])
        self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW
        self._reaching[level] = 1 + 2 * count


def pack(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int,
    end_id: int,
    lane_docs: int = 8192,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack it into sequences of `capacity` tokens.

    Only documents longer than a sequence are split, into full sequences and a remainder. Each
    output row is one piece, with `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, its `sequence_id`, its `offset` in that sequence, and its `token_ids`.

    Documents are hash-partitioned into lanes of about `lane_docs` documents, and each lane is
    streamed through its own packer in hash order. The result is therefore deterministic regardless
    of input partitioning or task retries. Larger lanes need less padding.

    A null or empty text produces only the end id, a null `doc_id` is preserved, and duplicate rows
    are all packed. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    num_lanes = max(1, math.ceil(docs.count() / lane_docs))
    num_partitions = min(
        num_lanes, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    doc_hash = F.xxhash64("doc_id", "text")

    def pack_lanes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, current_lane = None, None
        for chunk, token_ids in (
            encoded for batch in batches for encoded in codec.encode(batch)
        ):
            data, sizes = arrays.from_binary(token_ids)
            sizes = sizes // TOKEN_ID_DTYPE.itemsize
            pieces = []
            for i, (lane, size) in enumerate(
                zip(chunk["lane"].to_pylist(), (sizes + 1).tolist())
            ):
                if lane != current_lane:
                    packer = SumOfSquaresPacker(capacity)
                    current_lane = lane
                for start in range(0, size, capacity):
                    length = min(capacity, size - start)
                    bin_id, offset = packer.place(length)
                    pieces.append(
                        (i, start, length, size, bin_id * num_lanes + lane, offset)
                    )
            row_indices, *numeric_columns = np.array(pieces, np.int64).T
            numeric_columns = dict(zip(_PIECE_NUMBERS, numeric_columns))
            tokens_with_eos = np.insert(
                data.view(TOKEN_ID_DTYPE), np.cumsum(sizes), end_id
            )
            piece_tokens = arrays.to_binary(tokens_with_eos, numeric_columns["length"])
            doc_ids = chunk["doc_id"].take(row_indices)
            yield pa.record_batch(
                {"doc_id": doc_ids, **numeric_columns, "token_ids": piece_tokens}
            )

    numeric_schema = ", ".join(f"{name} long" for name in _PIECE_NUMBERS)
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .withColumn("lane", F.pmod(doc_hash, F.lit(num_lanes)))
        .repartitionById(num_partitions, (F.col("lane") % num_partitions).cast("int"))
        .sortWithinPartitions("lane", doc_hash, "doc_id")
        .mapInArrow(pack_lanes, f"doc_id long, {numeric_schema}, token_ids binary")
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its `token_ids`, piece `offsets` and `n_tokens`.

    Token ids are padded to `capacity` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    pad_bytes = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(
            token_ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), pad_bytes
        ).alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
        "n_tokens",
    )
