"""Test language identification on held-out texts and against a reference GRU and numerical gradients."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from random import Random

import numpy as np
import pytest

from ladderlens.llm import gru
from ladderlens.llm.language import fit_language_model, identify_language
from ladderlens.llm.texts import TextBatch
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_handles_extra_columns,
    make_docs_df,
    make_edge_case_rows,
    prose,
)


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, text string, lang string")


def corpus(seed):
    rng = Random(seed)
    languages = ["en"] * 100 + ["de"] * 30 + ["ru"] * 5
    return [
        (doc_id, prose(rng, rng.randint(8, 200), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (-1, None, "xx"),
        (-2, "12 + 3", "xx"),
        (-3, "word", None),
        (None, "word", "xx"),
    ]
    return fit_language_model(
        make_labelled_df(spark, corpus(1) + invalid_rows), steps=60
    )


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == ("de", "en", "ru")
    assert collect_sorted_rows(
        identify_language(make_labelled_df(spark, corpus(2)), model),
        "doc_id",
        "text",
        "lang_pred",
    ) == corpus(2)


def test_handles_edge_cases_and_texts_without_letters(spark, model):
    rows = [*make_edge_case_rows(), (0, "12 € \U0001f3c1 ×"), (1, "12 ж")]
    actual = collect_sorted_rows(
        identify_language(make_docs_df(spark, rows), model),
        "text",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(rows)
    for text, language, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in model.languages and 0 < score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_long_text_is_scored_without_truncation(model):
    rng = Random(3)
    english = prose(rng, 20_000).encode()
    german = prose(rng, 40_000, "de").encode()
    batch_probs = model.probabilities(TextBatch.of([b"the", english + german]))
    assert batch_probs[1, 0] == pytest.approx(
        len(german) / len(english + german), abs=0.03
    )
    assert batch_probs[0] == pytest.approx(
        model.probabilities(TextBatch.of([b"the"]))[0], abs=1e-5
    )


def reference_language_scores(network, text):
    def softsign(values):
        return values / (1 + abs(values))

    scores = np.tile(network.bias.T.astype(float), (len(text), 1))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.inputs.shape[-1])
        for pos in positions:
            input_proj = network.inputs[direction, :, text[pos]]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            scores[pos] += network.outputs[direction] @ state
    return (np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)).sum(
        axis=0
    ) / max(len(text), 1)


@pytest.mark.parametrize("forgets_slowly", [False, True])
@pytest.mark.parametrize("segment", [1, 7, 48, 1024])
def test_probabilities_match_reference_for_any_segment_length(
    model, monkeypatch, segment, forgets_slowly
):
    monkeypatch.setattr(gru, "_SEGMENTS_PER_SLAB", 20)
    rng = Random(4)
    inputs = model.network.inputs.copy()
    inputs[:, 0] -= 200 * forgets_slowly
    network = model.network._replace(inputs=inputs)
    texts = [
        prose(rng, 150) + "\n" + prose(rng, 150, "ru"),
        "",
        "é",
        prose(rng, 30, "de"),
        "a" * 500,
    ]
    actual = replace(model, network=network).probabilities(
        TextBatch.of(map(str.encode, texts)), segment
    )
    assert actual == pytest.approx(
        np.array([reference_language_scores(network, text.encode()) for text in texts]),
        abs=1e-4,
    )


def test_language_ties_break_alphabetically(model):
    network = model.network._replace(
        outputs=0 * model.network.outputs, bias=0 * model.network.bias
    )
    assert replace(model, network=network).predict(TextBatch.of([b"the"]))[
        "lang_pred"
    ] == ["de"]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "word", "en")], ("en", 1))]
)
def test_fits_on_empty_or_single_language_training_data(spark, rows, expected):
    predictions_df = identify_language(
        make_docs_df(spark, [(1, "text")]),
        fit_language_model(make_labelled_df(spark, rows)),
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [expected]


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = gru.BidirectionalGru(
        *(weights.astype(np.float64) for weights in gru.init_network(3, 2, rng))
    )
    symbols = rng.choice([0, 1, 2, gru.PAD], (6, 5))
    labels = rng.integers(2, size=5)
    loss, gradient = gru.compute_loss_and_gradient(network, symbols, labels)
    for name, weights in network._asdict().items():
        perturbation = rng.normal(0, 1e-7, weights.shape)
        if name == "inputs":
            perturbation[:, :, gru.PAD] = 0
        perturbed_loss, _ = gru.compute_loss_and_gradient(
            network._replace(**{name: weights + perturbation}), symbols, labels
        )
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradient, name) * perturbation).sum(), rel=1e-4
        )


def test_handles_extra_columns_and_empty_input(spark, model):
    assert_handles_extra_columns(spark, partial(identify_language, model=model))
