"""Text metrics as Spark expressions. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.expressions import bind

SYMBOL_PATTERN = "[#*$%&|<>]"
NGRAM_SIZE = 3
# Exceeds the maximum array length.
_MAX_POSITIONS = 1 << 31


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def split_non_blank_lines(text: Column) -> Column:
    """Split text into lines and drop the blank ones."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def count_characters(text: Column, character_class: str) -> Column:
    matches = F.regexp_extract_all(
        text, F.lit(f"{character_class}{character_class}*"), 0
    )
    return total_length(matches)


def total_length(items: Column) -> Column:
    return F.length(F.array_join(items, "")).cast("long")


def count_repeats(items: Column) -> Column:
    """Count duplicate items, excluding the first occurrence of each."""
    return (F.size(items) - F.size(F.array_distinct(items))).cast("long")


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(NGRAM_SIZE))
        )
        return F.struct(ngram.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, i + offset)["phrase"] for offset in (-1, 1)
            )
            return (before == entry["phrase"]) | (after == entry["phrase"])

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda i: F.array(*(i + n for n in range(NGRAM_SIZE)))
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return bind(
        F.sort_array(F.transform(_find_repeated_ngram_candidates(words), build_ngram)),
        count_covered_words,
    ).cast("long")


def _find_repeated_ngram_candidates(words: Column) -> Column:
    """Return the start positions of all repeated n-grams, with rare false positives.

    Each n-gram's hash and position are packed into a long, which sorts far faster than a string.
    """

    def pack_ngram(word: Column, i: Column) -> Column:
        return (
            F.hash(word, *(words[i + offset] for offset in range(1, NGRAM_SIZE)))
            * _MAX_POSITIONS
            + i
        )

    def find_hash_matches(sorted_keys: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(sorted_keys))
        matches = F.filter(
            indices,
            lambda i: F.get(sorted_keys, i + 1) - F.get(sorted_keys, i)
            < _MAX_POSITIONS,
        )
        candidates = F.array_union(matches, F.transform(matches, lambda i: i + 1))
        return F.transform(
            candidates,
            lambda i: F.pmod(sorted_keys[i], F.lit(_MAX_POSITIONS)).cast("int"),
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - NGRAM_SIZE + 1, F.lit(0))
    )
    return bind(F.sort_array(F.transform(first_words, pack_ngram)), find_hash_matches)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. All are zero for null text."""
    text = F.coalesce(text, F.lit(""))
    return bind(
        words(text),
        lambda word_array: F.struct(
            F.size(word_array).cast("long").alias("n_words"),
            total_length(word_array).alias("word_chars"),
            count_characters(text, SYMBOL_PATTERN).alias("n_symbols"),
            bind(split_non_blank_lines(text), count_repeats).alias("n_dup_lines"),
            count_repeated_words(word_array).alias("n_repeat_words"),
        ),
    )
