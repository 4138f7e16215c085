"""Determine what a merge will change by comparing keys only.

A single shuffle of the key columns detects inserts, updates, deletes and duplicate keys. Because
it is an aggregation, hot keys are combined map-side before the shuffle.

If the key has an integer column, each block of 64 consecutive values is packed into one bitmap row.
Sequential ids are stored close together, so partial aggregation shrinks the shuffle by up to 64
times. Any other key takes its own row and uses a single bit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidemark.errors import InvalidMergeKeyError
from tidemark.functions.names import quote_identifiers, quote_identifier
from tidemark.operators.conform import get_column_type

DELETE_FLAG = "_etl_gone"


class _KeyBitmapEncoding:
    """SQL expressions to encode a key as block `columns` and a `bit` mask, and to decode it."""

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        integer_columns = {
            name
            for name in key
            if isinstance(get_column_type(rows, name), IntegralType)
        }
        self.key = sorted(key, key=integer_columns.__contains__)
        self.names = [f"part_{i}" for i in range(len(key))]
        encoded = quote_identifiers(self.key)
        decoded = list(self.names)
        self.size, self.bit = 1, "1L"
        if integer_columns:
            packed_column = encoded[-1]
            sql_type = get_column_type(rows, self.key[-1]).simpleString()
            self.size = 64
            self.bit = f"shiftleft(1L, int(coalesce({packed_column}, 0) & 63))"
            encoded[-1] = f"shiftright(bigint({packed_column}), 6)"
            decoded[-1] = f"CAST(shiftleft({decoded[-1]}, 6) + place AS {sql_type})"
        self.columns = [f"{sql} AS {name}" for sql, name in zip(encoded, self.names)]
        self.key_at_place = [
            f"{sql} AS {quote_identifier(name)}" for sql, name in zip(decoded, self.key)
        ]


class KeyDiff:
    """Compare a target's keys with those of a batch and, optionally, the full source."""

    def __init__(
        self,
        target: DataFrame,
        batch: DataFrame,
        key: Sequence[str],
        source_keys: DataFrame | None = None,
    ):
        self._key = key
        self._blocks = _KeyBitmapEncoding(target, key)
        sides = [self._side(target, "target"), self._side(batch, "batch")]
        if source_keys is not None:
            sides.append(self._side(source_keys, "source"))
        # Deletes cannot be detected without source keys, so treat every key as present.
        in_source = (
            F.lit(-1).cast("bigint") if source_keys is None else F.bit_or("in_source")
        )
        self._masks = (
            reduce(DataFrame.union, sides)
            .groupBy(self._blocks.names)
            .agg(
                F.expr("bit_or(in_target) AS in_target"),
                F.expr("bit_or(in_batch) AS in_batch"),
                in_source.alias("in_source"),
                F.expr("count_if(in_target <> 0) AS target_rows"),
                F.expr("count_if(in_batch <> 0) AS batch_rows"),
            )
        )

    def _side(self, rows: DataFrame, side: str) -> DataFrame:
        bits = dict.fromkeys(["target", "batch", "source"], "0L") | {
            side: self._blocks.bit
        }
        return rows.selectExpr(
            *self._blocks.columns, *(f"{b} AS in_{s}" for s, b in bits.items())
        )

    def _tallies(self) -> list[Column]:
        has_null_key = " OR ".join(f"{part} IS NULL" for part in self._blocks.names)
        metric_exprs = {
            "rows_before": "target_rows",
            "inserted": "bit_count(in_batch & ~in_target)",
            "updated": "bit_count(in_batch & in_target)",
            "deleted": "bit_count((in_target | in_batch) & ~in_source)",
            "vanished": "bit_count(in_batch & ~in_source)",
            "repeats_in_batch": "batch_rows - bit_count(in_batch)",
            "repeats_in_target": "target_rows - bit_count(in_target)",
            "incomplete": f"IF({has_null_key}, batch_rows + target_rows, 0)",
        }
        return [
            F.expr(f"coalesce(sum({sql}), 0) AS {name}")
            for name, sql in metric_exprs.items()
        ]

    def counts(self) -> DataFrame:
        """Return a one-row summary of the row counts the merge would produce."""
        return self._masks.agg(*self._tallies()).selectExpr(
            "rows_before",
            "inserted + updated AS rows_loaded",
            "inserted AS rows_inserted",
            "updated AS rows_updated",
            "deleted AS rows_deleted",
            "rows_before + inserted - deleted AS rows_after",
        )

    def outdated_keys(self, observation: Observation | None = None) -> DataFrame:
        """Return the keys to update or delete. `DELETE_FLAG` marks those missing from the source.

        Evaluating the result also populates `observation`, so metrics and validation need no
        extra pass.
        """
        masks = (
            self._masks.observe(observation, *self._tallies())
            if observation
            else self._masks
        )
        outdated_mask = (
            "((in_target & in_batch) | ((in_target | in_batch) & ~in_source))"
        )
        return (
            masks.where(f"{outdated_mask} <> 0")
            .selectExpr("*", f"explode(sequence(0, {self._blocks.size - 1})) AS place")
            .where(f"getbit({outdated_mask}, place) = 1")
            .selectExpr(
                *self._blocks.key_at_place,
                f"getbit(in_source, place) = 0 AS {DELETE_FLAG}",
            )
        )

    def require_safe(self, metrics: Mapping[str, int] | None = None) -> None:
        """Raise `InvalidMergeKeyError` if the target or batch has duplicate or null keys."""
        if metrics is None:
            metrics = self._masks.agg(*self._tallies()).first().asDict()
        messages = {
            "repeats_in_batch": "repeat a key in the batch",
            "repeats_in_target": "repeat a key in the target",
            "incomplete": "have a null in their key",
        }
        errors = [
            f"{metrics[name]} row(s) {text}"
            for name, text in messages.items()
            if metrics[name]
        ]
        if errors:
            raise InvalidMergeKeyError(
                f"cannot merge on ({', '.join(self._key)}): {'; '.join(errors)}"
            )
