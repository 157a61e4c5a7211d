"""Test the quality classifier on held-out texts and check that training minimizes its loss."""

from __future__ import annotations

import re
from functools import partial
from random import Random

import numpy as np
import pytest

from ladderlens.llm.quality import (
    QualityModel,
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_quality,
    log_count_ratios,
    ngram_features,
    score_quality,
)
from ladderlens.llm.sampling import sample_training_data
from ladderlens.llm.texts import TextBatch
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_handles_extra_columns,
    make_docs_df,
    junk,
    make_edge_case_rows,
    prose,
)


def corpus(seed, size):
    """Generate (doc_id, text) rows in which every fifth text is junk."""
    rng = Random(seed)
    return [
        (doc_id, (prose if doc_id % 5 else junk)(rng, rng.randint(15, 300)))
        for doc_id in range(size)
    ]


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]
    labels += [(None, 1), (-1, 0), (-4, None), (-5, 1), (7, 9)]
    return fit_quality_model(
        make_docs_df(spark, corpus(1, 300) + make_edge_case_rows()),
        make_labels_df(spark, labels),
    )


def test_filter_drops_held_out_junk_and_keeps_prose(spark, model):
    held_out_rows = corpus(2, 200)
    assert collect_sorted_rows(
        filter_by_quality(make_docs_df(spark, held_out_rows), model, 0.3)
    ) == [row for row in held_out_rows if row[0] % 5]


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    rng = Random(3)
    rows = [
        *make_edge_case_rows(),
        (0, prose(rng, 200) + " | ".join(prose(rng, 3000).split())),
    ]
    scored_rows = collect_sorted_rows(
        score_quality(make_docs_df(spark, rows), model), "text", "score"
    )
    assert len(scored_rows) == len(rows)
    for text, score in scored_rows:
        assert 0 <= score == model.scores(TextBatch.of([(text or "").encode()]))[0] <= 1
    assert dict(scored_rows)[rows[-1][1]] < 0.3


@pytest.mark.parametrize(("label", "expected"), [(None, 0.5), (0, 0), (1, 1)])
def test_fits_on_single_class_or_null_labels(spark, label, expected):
    docs_df = make_docs_df(spark, corpus(4, 40))
    fitted_model = fit_quality_model(
        docs_df, make_labels_df(spark, [(doc_id, label) for doc_id in range(40)])
    )
    assert [
        row[0]
        for row in collect_sorted_rows(score_quality(docs_df, fitted_model), "score")
    ] == pytest.approx([expected] * 40, abs=0.05)


def test_features_are_indicators_scaled_by_log_count_ratios():
    features, offsets = ngram_features(TextBatch.of([b"a b c " * 11, b"a b c " * 20]))
    assert features[: offsets[1]].tolist() == features[offsets[1] :].tolist()
    ratios = log_count_ratios(
        [np.array(feature_ids) for feature_ids in ([0, 1], [0], [1, 2], [2])],
        np.array([1, 1, -1, -1]),
    )
    assert ratios[:4] == pytest.approx(np.log([3, 1, 1 / 3, 1]))


def plain_features(text):
    """Return the n-gram features of a text without the feature hashing that the library applies."""

    def get_char_class(byte):
        return (
            "a"
            if byte > 127 or chr(byte).islower()
            else re.sub("[0-9]", "0", re.sub("[A-Z]", "A", chr(byte)))
        )

    words = re.findall(rb"[A-Za-z0-9\x80-\xff]+|[!-/:-@\[-`{-~]+", text.encode())
    shapes = [
        (
            get_char_class(word[0]),
            get_char_class(word[-1]),
            word in words[max(i - 2, 0) : i],
        )
        for i, word in enumerate(words)
    ]
    ngram_specs = [(words, 1), (words, 2), (shapes, 2), (shapes, 4)]
    ngrams = {
        (size, *items[i : i + size])
        for items, size in ngram_specs
        for i in range(len(words))
    }
    return ngrams | {len(words).bit_length()}


def test_scores_match_reference_using_unhashed_ngrams():
    texts = [text for _, text in corpus(5, 40)]
    signs = np.array([1.0 if doc_id % 5 else -1.0 for doc_id in range(30)])
    feature_sets = list(map(plain_features, texts))
    indicators = np.array(
        [
            [feature in feature_set for feature_set in feature_sets]
            for feature in set().union(*feature_sets)
        ]
    ).T
    positive_freqs, negative_freqs = (
        indicators[:30][signs == sign].mean(axis=0) + 1 / 6 for sign in (1, -1)
    )
    scaled = indicators * np.log(positive_freqs / negative_freqs)
    design_matrix = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(40)]
    )
    signed_kernel = design_matrix @ design_matrix[:30].T * signs
    duals = np.zeros(30)
    for _ in range(3000):
        duals = np.clip(duals + (1 - signs * (signed_kernel[:30] @ duals)) / 60, 0, 1)

    features, offsets = ngram_features(TextBatch.of(map(str.encode, texts)))
    examples = np.split(features, offsets[1:-1])[:30]
    ratios = log_count_ratios(examples, signs)
    model = QualityModel(
        ratios, *dual_coordinate_descent(examples, ratios, signs, 1.0, tolerance=1e-4)
    )
    assert np.diff(offsets) == pytest.approx(list(map(len, feature_sets)), abs=2)
    expected = 1 / (1 + np.exp(-signed_kernel @ duals))
    assert model.scores(TextBatch.of(map(str.encode, texts))) == pytest.approx(
        expected, abs=0.01
    )


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    scales = rng.normal(size=12).astype(np.float32)
    indicators = rng.random((60, 12)) < 0.5
    design_matrix = np.column_stack(
        [
            indicators
            * scales
            / np.linalg.norm(indicators * scales, axis=1, keepdims=True),
            np.ones(60),
        ]
    )
    signs = np.sign(design_matrix @ rng.normal(size=13) + rng.normal(size=60))

    def loss(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - signs * (design_matrix @ weights), 0).sum()
        )

    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights
            - (signs * (signs * (design_matrix @ reference_weights) < 1))
            @ design_matrix
        ) / step
    weights, bias = dual_coordinate_descent(
        [np.flatnonzero(row) for row in indicators], scales, signs, 1.0, tolerance=1e-3
    )
    assert loss(np.append(weights, bias)) == pytest.approx(
        loss(reference_weights), rel=2e-3
    )


def test_sample_respects_size_limits_and_keeps_rare_labels(spark):
    docs_df = make_docs_df(
        spark, [(doc_id, f"{doc_id:010}") for doc_id in range(500)] * 2
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id == 77)) for doc_id in range(500)]
    )
    assert (
        len(sample_training_data(docs_df, labels_df, max_rows=30, max_bytes=10_000))
        == 30
    )
    sample = sample_training_data(
        docs_df, labels_df, max_rows=30, max_bytes=200, rows_per_label=100
    )
    assert (len(sample), set(sample["label"].to_pylist())) == (20, {0, 1})
    assert sample == sample_training_data(
        docs_df.repartition(7),
        labels_df,
        max_rows=30,
        max_bytes=200,
        rows_per_label=100,
    )


def test_handles_extra_columns_and_empty_input(spark, model):
    assert_handles_extra_columns(spark, partial(score_quality, model=model))
