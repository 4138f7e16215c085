"""Build training examples from multi-party dialogues, one from each participant's perspective."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.session import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a message as `<begin>role[ name=speaker]\\ntext<end>\\n`."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def header(self, message: Column) -> Column:
        name = self._disarm(F.regexp_replace(message["name"], r"\s", "_"))
        role = F.concat_ws(" name=", message["role"], name)
        return F.concat(F.lit(self.begin), role, F.lit("\n"))

    def body(self, message: Column) -> Column:
        return F.concat(self._disarm(message["content"]), F.lit(self.end))

    def _disarm(self, text: Column) -> Column:
        """Escape delimiters in `text` by inserting a space, so speakers cannot inject a turn."""
        delimiter_pattern = f"{re.escape(self.begin)}|{re.escape(self.end)}"
        return F.regexp_replace(text, f"(?s)(?={delimiter_pattern})(.)", "$1 ")


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Render each dialogue in `turns` (conv_id, turn, `speaker_col`, text) once per participant.

    That participant gets the assistant role, the others become named users, and speaker `system`
    keeps the system role. Each output row has `conv_id`, `part`, `perspective`, `messages` as
    (role, name, content), the rendered `text`, and `loss_spans`: the [start, end) character ranges
    to train on, which cover the assistant's message contents and their end delimiters.

    A dialogue longer than `part_turns` turns is split into the fewest evenly sized parts within
    that limit, numbered from 0. Each part is rendered for every participant of the dialogue. No
    turn is dropped, and sorting by `part` restores turn order. Each part is prefixed with the first
    and the latest preceding system turn: the system prompt and the currently active instruction.

    Turns are ordered by number, nulls first, then by speaker and text. Duplicate rows are removed.
    A null speaker becomes `unknown`, null text is treated as empty, and rows with a null `conv_id`
    form one dialogue. A system-only dialogue produces one row with a null perspective and no
    spans. Other columns are ignored, and empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("a part has at least one turn")
    turn_struct = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.select(
        F.struct("conv_id").alias("dialogue"), turn_struct.alias("said")
    )
    # Row count bounds distinct turn count, so other dialogues fit in one part and need no ranking.
    large_dialogues = (
        turns.groupBy("dialogue").count().where(F.col("count") > part_turns)
    )
    large_dialogues = materialize(large_dialogues.select("dialogue"), "large-dialogues")
    views = _build_full_views(
        turns.join(large_dialogues, "dialogue", "left_anti")
    ).unionByName(
        _build_chunked_views(
            turns.join(large_dialogues, "dialogue", "left_semi"), part_turns
        )
    )
    views = views.withColumn("messages", F.transform("said", _build_message))
    rendered = F.transform(
        "messages",
        lambda message: F.struct(
            template.header(message).alias("header"),
            template.body(message).alias("body"),
            (message["role"] == "assistant").alias("trained"),
        ),
    )
    text = F.transform(
        "rendered", lambda m: F.concat(m["header"], m["body"], F.lit("\n"))
    )
    return views.withColumn("rendered", rendered).select(
        "dialogue.conv_id",
        "part",
        "perspective",
        "messages",
        F.array_join(text, "").alias("text"),
        _compute_loss_spans(F.col("rendered")).alias("loss_spans"),
    )


def _build_message(said: Column) -> Column:
    role = (
        F.when(said["speaker"] == SYSTEM, SYSTEM)
        .when(said["speaker"] == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    name = F.when(role == "user", said["speaker"])
    return F.struct(
        role.alias("role"), name.alias("name"), said["text"].alias("content")
    )


def _compute_loss_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + F.length(message["header"])
        end = start + F.length(message["body"])
        extended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["trained"], extended).otherwise(acc["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(rendered, initial, accumulate_spans)["spans"]


def _build_full_views(turns: DataFrame) -> DataFrame:
    """Collect each dialogue's turns into a single `part`, with one row per `perspective`."""
    dialogues = turns.groupBy("dialogue").agg(
        F.sort_array(F.collect_set("said")).alias("said")
    )
    participants = F.array_remove(F.array_distinct("said.speaker"), SYSTEM)
    dialogues = dialogues.withColumn("part", F.lit(0).cast("long"))
    return dialogues.withColumn("perspective", F.explode_outer(participants))


def _build_chunked_views(turns: DataFrame, part_turns: int) -> DataFrame:
    """Collect each part's turns, prefixed with its system prompts, once per `perspective`."""
    turns = _assign_parts(turns.distinct(), part_turns)
    is_system = F.col("said.speaker") == SYSTEM
    participants = turns.where(~is_system).select("dialogue", "said.speaker").distinct()
    participants = materialize(
        participants.toDF("dialogue", "perspective"), "participants"
    )

    by_part = turns.groupBy("dialogue", "part")
    system_turn = F.when(is_system, F.col("said"))
    system_bounds = by_part.agg(
        F.min(system_turn).alias("first"), F.max(system_turn).alias("latest")
    )
    window = _preceding_rows_window("part")
    prior_prompts = F.array_compact(
        F.array(F.min("first").over(window), F.max("latest").over(window))
    )
    prompts = system_bounds.select(
        "dialogue", "part", F.array_distinct(prior_prompts).alias("prompts")
    )
    return (
        by_part.agg(F.sort_array(F.collect_list("said")).alias("said"))
        .join(materialize(prompts, "prompts"), ["dialogue", "part"], "left")
        .select("dialogue", "part", F.concat("prompts", "said").alias("said"))
        .join(participants, "dialogue", "left")
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign a `part` to each of the distinct `turns`, based on its rank within its dialogue.

    Turns are range-partitioned and sorted so that no task has to hold a whole dialogue. A turn's
    rank is its position among the dialogue's turns in its partition, plus the number of the
    dialogue's turns in earlier partitions.
    """
    sorted_turns = turns.repartitionByRange("dialogue", "said").sortWithinPartitions(
        "dialogue", "said"
    )
    position_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_turns = materialize(sorted_turns.withColumns(position_cols), "sorted-turns")
    partition_stats = sorted_turns.groupBy("dialogue", "range")
    partition_stats = partition_stats.agg(
        F.count("*").alias("turns"), F.min("place").alias("lowest")
    )
    turns_before = F.coalesce(
        F.sum("turns").over(_preceding_rows_window("range")), F.lit(0)
    )
    offsets = partition_stats.select(
        "dialogue",
        "range",
        (turns_before - F.col("lowest")).alias("offset"),
        F.sum("turns").over(Window.partitionBy("dialogue")).alias("turns"),
    )
    rank = F.col("place") + F.col("offset")
    num_parts = F.ceil(F.col("turns") / part_turns)
    part = F.call_function("div", rank * num_parts, F.col("turns"))
    ranked = sorted_turns.join(
        materialize(offsets, "turn-offsets"), ["dialogue", "range"]
    )
    return ranked.select("dialogue", "said", part.alias("part"))


def _preceding_rows_window(order_col: str) -> WindowSpec:
    return (
        Window.partitionBy("dialogue")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
