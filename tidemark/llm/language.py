"""Language identification by averaging a recurrent network's per-byte predictions over a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays, gru
from tidemark.llm.expressions import uniform
from tidemark.session import materialize

UNDETERMINED = "und"
# Texts are split into consecutive windows of this size, processed in batches of several hundred.
WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities averaged over each text's bytes, shaped [text, language]."""
        data, lengths = arrays.from_binary(texts)
        offsets = arrays.lengths_to_offsets(lengths)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * arrays.concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            symbols = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            byte_probs = gru.predict_label_probabilities(self.network, symbols)
            byte_probs *= symbols != gru.PAD
            np.add.at(totals, text_indices[batch], byte_probs.sum(axis=1).T)
        return np.minimum(1.0, totals / np.maximum(lengths, 1)[:, None])


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size=WINDOW_BYTES
) -> np.ndarray:
    indices = starts + np.arange(size)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.intp(gru.PAD))


def fit_language_model(
    labelled_docs: DataFrame,
    sample_docs: int = 4000,
    sample_chars: int = 2048,
    units: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of a sample balanced across languages.

    Collects at most `sample_docs` excerpts of `sample_chars` characters, each from a random
    offset in its text. Sampling is hash-based, so the same rows produce the same model.
    Duplicates count once, and rows with no language or no letters are skipped. If no rows remain,
    the model has no languages.
    """
    valid_docs = labelled_docs.where(F.col("lang").isNotNull() & _has_letter())
    valid_docs = valid_docs.select(F.col("lang").cast("string"), "text")
    distinct_count = F.count_distinct(F.xxhash64("text")).alias("texts")
    counts = materialize(valid_docs.groupBy("lang").agg(distinct_count), "languages")
    docs_per_language = sample_docs / max(1, counts.count())
    max_offset = F.greatest(F.length("text") - sample_chars, F.lit(0))
    start = (uniform(F.col("text"), F.lit(seed + 1)) * max_offset).cast("int") + 1
    sample = (
        valid_docs.join(counts, "lang")
        .where(uniform(F.col("text"), F.lit(seed)) * F.col("texts") < docs_per_language)
        .select("lang", F.substring("text", start, F.lit(sample_chars)).alias("text"))
        .distinct()
        .orderBy(F.xxhash64("text"), "lang")
        .limit(sample_docs)
        .collect()
    )
    languages = tuple(sorted({row.lang for row in sample}))
    if not languages:
        return LanguageModel((), None)
    excerpts = [
        [row.text for row in sample if row.lang == language] for language in languages
    ]
    rng = np.random.default_rng(seed)
    network = gru.init_network(len(languages), units, rng)
    gru.train(network, _iter_training_batches(excerpts, rng), steps, _LEARNING_RATE)
    return LanguageModel(languages, network)


def _iter_training_batches(
    excerpts: Sequence[list[str]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random (windows, labels) batches forever, augmented with short and uppercase windows."""
    excerpts = [texts + [text.upper() for text in texts[::8]] for texts in excerpts]
    counts = np.array([len(texts) for texts in excerpts])
    data, lengths = arrays.from_binary(
        pa.array([text for texts in excerpts for text in texts])
    )
    label_offsets = arrays.lengths_to_offsets(counts)
    offsets = arrays.lengths_to_offsets(lengths)
    while True:
        for size in (
            WINDOW_BYTES // 8,
            WINDOW_BYTES // 4,
            WINDOW_BYTES // 2,
            WINDOW_BYTES,
        ):
            labels = rng.integers(
                len(counts), size=_TRAINING_BATCH_SIZE * WINDOW_BYTES // (2 * size)
            )
            text_indices = label_offsets[labels] + rng.integers(counts[labels])
            starts = offsets[text_indices] + rng.integers(
                np.maximum(1, lengths[text_indices] - size + 1)
            )
            yield _extract_windows(
                data, starts, offsets[text_indices + 1], size
            ), labels


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its `score` to `docs`.

    Predictions depend only on the text, so duplicate rows get the same result. Ties are broken
    alphabetically. A text that is null or has no letters gets `und` with score 0, as does every
    text if the model has no languages. Existing `lang_pred` and `score` columns are replaced, and
    empty input produces empty output.
    """
    return docs.drop("lang_pred", "score").select(
        "*", F.inline(F.array(_predict_language(model)))
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep the rows in one of `languages` (default: all model languages), preserving the schema.

    Texts that are null or have no letters are dropped. If the model has no languages, all other
    rows are kept. The default `min_score` is low enough to keep bilingual texts.
    """
    if not model.languages:
        return docs.where(_has_letter())
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(_predict_language(model)))
    )
    return predictions.where(is_target_language & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    language_codes = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        scores = probabilities.max(axis=1)
        labels = np.where(
            scores > 0, probabilities.argmax(axis=1), len(model.languages)
        )
        return pa.StructArray.from_arrays(
            [language_codes.take(labels), scores], ["lang_pred", "score"]
        )

    return predict(F.when(_has_letter(), F.col("text")))
