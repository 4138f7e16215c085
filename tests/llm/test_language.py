"""Language ID tests using two synthetic languages with the same letters in different orders."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import DOCS_SCHEMA
from tests.support import values
from tidemark.llm import gru
from tidemark.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)

SYLLABLES = {"ka": ["ka", "to", "mi", "ré"], "ak": ["ak", "ot", "im", "ér"]}
LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (n, generate_text(lang, 30, n), lang)
        for n in range(1, 40)
        for lang in SYLLABLES
    ]
    edge_case_rows = [
        (None, None, "zz"),
        (0, "123", "zz"),
        (0, generate_text("ka", 5), None),
    ]
    return fit_language_model(frame(LABELLED_SCHEMA, *rows, *edge_case_rows), steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(np.float64) for param in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(3, size=(6, 5))
    labels = rng.integers(3, size=5)
    symbols[4:, 0] = gru.PAD

    def compute_loss() -> float:
        probabilities = gru.predict_label_probabilities(network, symbols)[
            labels, :, np.arange(5)
        ].T
        return -np.log(probabilities[symbols != gru.PAD]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, symbols, labels)
    ):
        delta = 1e-7 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weights -= delta


def test_padding_does_not_change_predictions(model):
    symbols = np.frombuffer(generate_text("ka", 4).encode(), np.uint8).astype(int)[
        :, None
    ]
    padded_probs = gru.predict_label_probabilities(
        model.network, np.vstack([symbols, np.full((9, 1), gru.PAD)])
    )
    assert padded_probs[:, :-9] == pytest.approx(
        gru.predict_label_probabilities(model.network, symbols), abs=1e-5
    )


def test_long_text_is_scored_without_truncation(model):
    mixed_text = f"{generate_text('ak', 10_000)} {generate_text('ka', 30_000)}"
    assert model.languages == ("ak", "ka")
    assert model.probabilities(pa.array([mixed_text]))[0] == pytest.approx(
        [0.25, 0.75], abs=0.02
    )


def test_classifies_unseen_and_edge_case_texts(frame, model):
    unseen_rows = [
        (n, generate_text(lang, 3, 100 + n), lang)
        for n, lang in enumerate(["ka", "ak"] * 20)
    ]
    non_alpha_rows = [(50, None, "und"), (51, "", "und"), (52, "12 + 3 😀", "und")]
    valid_rows = [(None, *unseen_rows[0][1:]), unseen_rows[0], *unseen_rows]
    docs = frame(f"{DOCS_SCHEMA}, score string", *valid_rows, *non_alpha_rows)
    predictions_df = identify_language(docs, model)
    assert (
        values(predictions_df, "doc_id", "text", "lang_pred")
        == valid_rows + non_alpha_rows
    )
    for lang, score in values(predictions_df, "lang_pred", "score"):
        assert score == 0 if lang == "und" else 0.5 < score <= 1
    assert values(filter_by_language(docs, model)) == valid_rows
    assert values(filter_by_language(docs, model, ["ak"])) == unseen_rows[1::2]
    assert identify_language(frame(DOCS_SCHEMA), model).count() == 0


def test_model_without_labels_predicts_undetermined_and_keeps_text(frame):
    docs = frame(LABELLED_SCHEMA, (1, "words", None), (2, None, "ka"))
    for model in (fit_language_model(docs), fit_language_model(frame(LABELLED_SCHEMA))):
        assert (
            values(identify_language(docs, model), "lang_pred", "score")
            == [("und", 0)] * 2
        )
        assert values(filter_by_language(docs, model), "doc_id") == [(1,)]


@pytest.mark.parametrize(
    "filler",
    [lambda n: generate_text("ak", 30), lambda n: f"{n}"],
    ids=["copies", "letterless"],
)
def test_training_sample_excludes_duplicate_and_non_alpha_texts(frame, filler):
    rows = [(n, generate_text("ka", 30, n), "ka") for n in range(40)] + [
        (40, generate_text("ak", 30), "ak")
    ]
    filler_rows = [(n, filler(n), "ak") for n in range(41, 5000)]
    baseline_model, model_with_filler = (
        fit_language_model(
            frame(LABELLED_SCHEMA, *rows, *extra_rows), sample_docs=20, steps=4
        )
        for extra_rows in ([], filler_rows)
    )
    assert model_with_filler.languages == baseline_model.languages == ("ak", "ka")
    assert all(map(np.array_equal, model_with_filler.network, baseline_model.network))
