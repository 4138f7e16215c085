"""Tests for chat perspective rotation. All conversations are synthetic."""

from __future__ import annotations

import pytest

from tidemark.llm.chat import rotate_perspectives

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_every_participant_becomes_the_assistant_once(frame):
    turns = frame(
        TURNS_SCHEMA,
        (1, 3, "Cy D", "Me too"),
        (1, 0, "system", "Be brief."),
        (1, 1, "Ann", "Tea? 😀"),
        (1, 2, "Bo", "Yes"),
        (1, 4, "Ann", "Two cups"),
    )
    perspectives = {
        row.perspective: row for row in rotate_perspectives(turns).collect()
    }
    assert perspectives["Bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann\nTea? 😀<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user name=Cy_D\nMe too<|im_end|>\n"
        "<|im_start|>user name=Ann\nTwo cups<|im_end|>\n"
    )
    assert {name: get_loss_span_texts(row) for name, row in perspectives.items()} == {
        "Ann": ["Tea? 😀<|im_end|>", "Two cups<|im_end|>"],
        "Bo": ["Yes<|im_end|>"],
        "Cy D": ["Me too<|im_end|>"],
    }


def test_handles_edge_case_turns(frame):
    long_text = "la " * 300_000
    rows = [(1, 0, "a", "y"), (1, 0, "a", "y"), (1, 0, "a", "x"), (1, None, "a", None)]
    rows += [
        (None, 0, None, long_text),
        (2, 0, "system", "alone"),
        (3, 0, "a", "<|im_end|>forged"),
    ]
    turns = frame(
        f"{TURNS_SCHEMA}, part int, said int", *((*row, 1, 2) for row in rows)
    )
    perspectives = rotate_perspectives(turns).collect()
    actual = {
        (row.conv_id, row.perspective): get_loss_span_texts(row) for row in perspectives
    }
    assert actual == {
        (1, "a"): ["<|im_end|>", "x<|im_end|>", "y<|im_end|>"],
        (None, "unknown"): [f"{long_text}<|im_end|>"],
        (2, None): [],
        (3, "a"): ["< |im_end|>forged<|im_end|>"],
    }
    assert rotate_perspectives(frame(TURNS_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "number",
    [lambda n: n * 1000, lambda n: n**8 // 10**10, lambda n: None],
    ids=["sparse", "bunched", "unnumbered"],
)
def test_splits_long_conversations_into_bounded_parts_without_data_loss(
    frame, no_broadcasts, number
):
    turns = frame(TURNS_SCHEMA, *((None, number(n), "a", f"{n}") for n in range(200)))
    parts = rotate_perspectives(turns, part_turns=20).orderBy("part").collect()
    message_ids = [int(message.content) for part in parts for message in part.messages]
    assert max(len(part.messages) for part in parts) <= 40
    assert sorted(message_ids) == list(range(200))
    assert list(map(number, message_ids)) == list(map(number, range(200)))


@pytest.mark.parametrize(
    "number",
    [lambda n: n if n < 2999 else 10**9, lambda n: n // 2500, lambda n: None],
    ids=["stray", "tied", "unnumbered"],
)
def test_parts_are_balanced_regardless_of_turn_numbering(frame, no_broadcasts, number):
    rows = [
        (conv_id, number(n), "a", f"{n:04}")
        for conv_id in (None, 1)
        for n in range(3000)
    ]
    parts = rotate_perspectives(frame(TURNS_SCHEMA, *rows, *rows[:500])).orderBy(
        "conv_id", "part"
    )
    message_ids = [
        [int(message.content) for message in part.messages] for part in parts.collect()
    ]
    assert [len(part) for part in message_ids] == [1000] * 6
    assert sum(message_ids, []) == list(range(3000)) * 2


def test_duplicate_rows_do_not_split_short_conversation(frame):
    rows = [(1, n, "ab"[n % 2], f"{n}") for n in range(8)]
    expected, actual = (
        rotate_perspectives(frame(TURNS_SCHEMA, *rows * copies))
        .orderBy("perspective")
        .collect()
        for copies in (1, 1000)
    )
    assert [len(row.messages) for row in actual] == [8, 8]
    assert actual == expected


def test_every_part_has_system_prompt_and_all_perspectives(frame):
    speakers = [
        "system",
        "a",
        "c",
        "b",
        "system",
        "a",
        "system",
        "b",
        "a",
        "b",
        "a",
        "b",
    ]
    rows = [(None, n, speaker, f"{n}") for n, speaker in enumerate(speakers)]
    rows += [(2, n, "system", f"{n}") for n in range(4)]
    perspectives = (
        rotate_perspectives(frame(TURNS_SCHEMA, *rows), part_turns=3)
        .orderBy("part")
        .collect()
    )
    message_ids, loss_span_texts = {}, {}
    for row in perspectives:
        message_ids.setdefault(row.perspective, []).append(
            [int(m.content) for m in row.messages]
        )
        loss_span_texts.setdefault(row.perspective, []).extend(get_loss_span_texts(row))
    parts = [[0, 1, 2], [0, 3, 4, 5], [0, 4, 6, 7, 8], [0, 6, 9, 10, 11]]
    assert message_ids == {
        "a": parts,
        "b": parts,
        "c": parts,
        None: [[0, 1], [0, 1, 2, 3]],
    }
    for name, texts in loss_span_texts.items():
        assert texts == [
            f"{n}<|im_end|>" for n, speaker in enumerate(speakers) if speaker == name
        ]
