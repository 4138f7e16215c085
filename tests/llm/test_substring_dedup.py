from __future__ import annotations

import random
from itertools import groupby, islice

from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    brute_force_components,
    generate_words,
    build_shingles,
    text,
    words_of,
)
from tests.support import values
from tidemark.llm.substring_dedup import (
    LSHBands,
    remove_word_spans,
    remove_duplicate_spans,
)


def merge_short_lines(doc_text: str, min_words: int) -> list[list[bytes]]:
    merged = []
    for _, lines in groupby(
        map(words_of, doc_text.split("\n")), lambda line: len(line) >= min_words
    ):
        paragraphs, buffer = [], []
        for line in lines:
            buffer += line
            if len(buffer) >= min_words:
                paragraphs, buffer = [*paragraphs, buffer], []
        merged += (
            [*paragraphs[:-1], paragraphs[-1] + buffer] if paragraphs else [buffer]
        )
    return merged


def brute_force_deduplicate(texts: list[str], min_words: int) -> list[list[bytes]]:
    removed, paragraphs, first_doc_by_ngram = set(), [], {}
    for doc_id, doc_text in enumerate(texts):
        start, words = 0, words_of(doc_text)
        for line in merge_short_lines(doc_text, min_words):
            if len(line) >= min_words:
                paragraphs.append(
                    (
                        build_shingles(line),
                        {(doc_id, start + n) for n in range(len(line))},
                    )
                )
            start += len(line)
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + min_words]), doc_id
                )
                != doc_id
            ):
                removed |= {(doc_id, start + n) for n in range(min_words)}
    for i, root in enumerate(
        brute_force_components([shingles for shingles, _ in paragraphs], "0.8")
    ):
        removed |= paragraphs[i][1] if root != i else set()
    indexed_docs = (enumerate(words_of(doc_text)) for doc_text in texts)
    return [
        [w for n, w in words if (doc_id, n) not in removed]
        for doc_id, words in enumerate(indexed_docs)
    ]


def test_span_removal_matches_brute_force(frame, no_broadcasts):
    rng = random.Random(0)
    shared_passages = [
        generate_words(n, size) for n, size in enumerate([20, 49, 50, 90, 160])
    ]

    def generate_fragment(seed: int) -> str:
        passage = rng.choice(shared_passages)
        shortened = passage[rng.randrange(15) :]
        choices = [
            generate_words(seed, 70),
            passage,
            shortened,
            apply_random_edits(passage, 2, seed),
        ]
        return " ".join(rng.choice(choices)) + rng.choice([" ", "\n", "\n", "\n\n"])

    texts = [
        "".join(generate_fragment(100 + 10 * doc_id + n) for n in range(4))
        for doc_id in range(150)
    ]
    actual = (
        remove_duplicate_spans(frame(DOCS_SCHEMA, *enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [words_of(row.text) for row in actual] == brute_force_deduplicate(texts, 50)
    for row, original in zip(actual, texts):
        removed_offsets = {
            i for span in row.removed for i in range(span.start, span.end)
        }
        assert row.text == "".join(
            c for i, c in enumerate(original) if i not in removed_offsets
        )
        assert row.removed_words == len(words_of(original)) - len(words_of(row.text))


def test_handles_edge_case_rows(frame):
    passage, long_text = text(1, 60), text(2, 200_000)
    near_duplicate = " ".join(
        [*generate_words(1, 60)[:30], "changed", *generate_words(1, 60)[31:]]
    )
    cases = [
        (None, f"late {passage.upper()} {text(3, 40)}", f"late {text(3, 40)}", 60),
        (0, None, None, 0),
        (1, "", "", 0),
        (2, passage, passage, 0),
        (2, passage, passage, 0),
        (3, f"head\n{near_duplicate}\ntail", "head\ntail", 60),
        (3, "other text", "other text", 0),
        (4, passage.replace(" ", "\n"), "", 60),
        (5, f"{long_text} {passage}", long_text, 60),
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, found int, removed int", *((*case[:2], 7, 8) for case in cases)
    )
    actual = values(
        remove_duplicate_spans(docs_df), "doc_id", "text", "removed_words", "found"
    )
    assert actual == [
        (doc_id, expected_text, count, 7) for doc_id, _, expected_text, count in cases
    ]


def test_lsh_tuning_maximizes_rows_per_band_for_target_recall():
    bands = LSHBands.tuned(0.8, 0.999)
    assert (bands.bands, bands.rows) == (18, 5)
    assert bands.recall(0.8) >= 0.999 > LSHBands(128 // 6, 6, 128).recall(0.8)


def test_span_removal_preserves_line_breaks():
    def remove_span(doc_text: str, start: int, end: int) -> str:
        return remove_word_spans(doc_text, [{"start": start, "end": end}])["text"]

    expected = ["b\nc d", "é\nc d", "é b\nd", "é b\nc"]
    assert [remove_span("é b\nc d", n, n + 1) for n in range(4)] == expected


def test_removes_near_duplicates_spanning_short_lines(frame):
    def make_lines(
        seed: int, line_lengths: list[int], edit_positions: range = range(0)
    ) -> str:
        original = enumerate(generate_words(seed, sum(line_lengths)))
        words = ("changed" if n in edit_positions else word for n, word in original)
        return "\n".join(" ".join(islice(words, length)) for length in line_lengths)

    uneven_lengths = [25, 48, 2, 21]
    uniform_lengths = [10] * 16
    seeds = range(2, 5000, 5)
    originals = [
        make_lines(1, uneven_lengths),
        text(3, 60),
        make_lines(4, [20, 29]),
        make_lines(4, [20, 29]),
    ]
    cases = [
        (doc, doc)
        for doc in originals + [make_lines(seed, uniform_lengths) for seed in seeds]
    ]
    cases += [
        (make_lines(1, uneven_lengths, range(48, 49)), ""),
        (make_lines(3, [12] * 5, range(30, 31)), ""),
    ]
    # Each document has a unique line, then three paragraphs that barely meet the similarity threshold.
    prefixes = {seed: text(seed + 3, 60) for seed in seeds}
    borderline_docs = [
        f"{prefix}\n{make_lines(seed, uniform_lengths, range(25, 160, 50))}"
        for seed, prefix in prefixes.items()
    ]
    docs_df = frame(
        DOCS_SCHEMA, *enumerate([before for before, _ in cases] + borderline_docs)
    )
    deduplicated = [
        row[1] for row in values(remove_duplicate_spans(docs_df), "doc_id", "text")
    ]
    assert deduplicated[: len(cases)] == [after for _, after in cases]
    outcomes = list(zip(deduplicated[len(cases) :], prefixes.values(), strict=True))
    assert all(actual.startswith(prefix) for actual, prefix in outcomes)
    # At a recall of 0.999, LSH may miss one in a thousand borderline paragraphs.
    assert (
        sum(actual != prefix for actual, prefix in outcomes)
        <= 3 * len(borderline_docs) // 1000
    )
