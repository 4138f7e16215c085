"""Synthetic text generators and pure-Python reference implementations for the tests."""

from __future__ import annotations

import itertools
import random
import re
from fractions import Fraction

DOCS_SCHEMA = "doc_id long, text string"


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. In practice, different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeghilmnorstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    edited_words = list(words)
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    for position, word in zip(positions, generate_words(~seed, num_edits)):
        edited_words[position] = f"{word}x"
    return edited_words


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def build_shingles(words: list) -> frozenset:
    starts = range(max(1, len(words) - 4)) if words else []
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def brute_force_components(sets: list[frozenset], similarity: str) -> list[int]:
    """Return the lowest index in each set's connected component, using all-pairs Jaccard."""
    threshold, component_ids = Fraction(similarity), list(range(len(sets)))
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if (
            component_ids[i] != component_ids[j]
            and a & b
            and len(a & b) >= threshold * len(a | b)
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids
