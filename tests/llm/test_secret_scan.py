"""Tests for secret detection. All credentials in this file are fake."""

from __future__ import annotations

import string
from functools import partial
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from ladderlens.llm import secret_scan
from ladderlens.llm.crf import OUTSIDE, TAGS, Crf
from ladderlens.llm.secret_scan import fit_secret_tagger, match_patterns, scan_secrets
from ladderlens.llm.texts import TextBatch
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_handles_extra_columns,
    make_docs_df,
    make_edge_case_rows,
    prose,
)

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits


@pytest.fixture(scope="module")
def tagger(spark):
    random = Random(1)
    texts = [prose(random, 400, random.choice(["en", "de"])) for _ in range(300)]
    return fit_secret_tagger(
        make_docs_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"é ApiKey\" : '{HEX}", [("assign", 2, 29, 13), ("hex", 13, 29, 13)]),
        ("passwd=made-up.word", [("assign", 0, 19, 7)]),
        ("passwd=made-up.one", []),
        ("token=secret: made-up.words", []),
        ("to\N{KELVIN SIGN}en=made-up.words", []),
        ("AKIA" + "X" * 13, []),
        ("\U0001f3c1AKIA" + "X" * 14 + "x", [("access", 1, 19, 1)]),
        (f"{HEX[1:]} {HEX.upper()}", []),
    ],
)
def test_match_patterns(text, expected):
    assert match_patterns(text) == expected


def test_tagger_detects_unseen_keys_missed_by_patterns(spark, tagger):
    random, cases = Random(2), []
    for doc_id in range(100):
        key = random.choice(["", "zq_", "made-up-"]) + "".join(
            random.choices(ALPHANUMERIC, k=30)
        )
        prefix = prose(random, 30, "de") + random.choice(
            [" ", "\nsigning_seed = ", " Bearer "]
        )
        cases.append((doc_id, f"{prefix}{key} {prose(random, 30)}", len(prefix + key)))
    scanned_df = scan_secrets(make_docs_df(spark, [case[:2] for case in cases]), tagger)
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "spans.kind", "spans.start", "spans.end"
    )
    exact_matches = [
        kinds == ["tagged"] and end - 38 <= starts[0] <= end - 30 and ends == [end]
        for (_, _, end), (_, kinds, starts, ends) in zip(cases, actual, strict=True)
    ]
    assert sum(exact_matches) >= 95


def test_spans_fully_cover_passwords_with_symbols(spark, tagger):
    random, cases = Random(4), []
    for doc_id in range(200):
        characters = [*random.choices(ALPHANUMERIC, k=random.randint(10, 16)), "!", "#"]
        random.shuffle(characters)
        prefix = prose(random, 30) + random.choice(
            ['\npassword = "', ' "passwd": "', ' DB_PASSWORD="']
        )
        cases.append(
            (
                doc_id,
                f'{prefix}{"".join(characters)}"\n{prose(random, 30)}',
                len(prefix),
                len(characters),
            )
        )
    actual = collect_sorted_rows(
        scan_secrets(make_docs_df(spark, [case[:2] for case in cases]), tagger),
        "doc_id",
        "spans",
    )
    covered = [
        any(span["start"] <= start and start + size <= span["end"] for span in spans)
        for (_, _, start, size), (_, spans) in zip(cases, actual, strict=True)
    ]
    assert sum(covered) >= 180


def test_chunking_long_text_does_not_change_spans(tagger, monkeypatch):
    random = Random(5)
    keys = [
        "-".join("".join(random.choices(ALPHANUMERIC, k=12)) for _ in range(3))
        for _ in range(300)
    ]
    texts = TextBatch.of(
        [" ".join(f"{prose(random, 20, 'de')} auth={key}" for key in keys).encode()]
    )
    (unchunked_spans,) = secret_scan._tag_texts(tagger, texts)
    monkeypatch.setattr("ladderlens.llm.texts.CHUNK_BYTES", 5000)
    assert (
        secret_scan._tag_texts(tagger, texts) == [unchunked_spans]
        and len(unchunked_spans) >= 290
    )


def test_clean_and_edge_case_texts_are_not_redacted(spark, tagger):
    random = Random(3)
    non_secrets = [
        "mail me.7@mail3.example.com",
        "version = 10.2.33",
        "call readConfigFile now",
        "see /usr/share/doc",
    ]
    rows = [
        *enumerate(
            f"{prose(random, 50)} {phrase} {prose(random, 50)}"
            for phrase in non_secrets
        ),
        *make_edge_case_rows(),
    ]
    actual = collect_sorted_rows(
        scan_secrets(make_docs_df(spark, rows), tagger),
        "size(spans)",
        "redacted_text = nvl(text, '')",
    )
    assert actual == [(0, True)] * len(rows)


def test_pattern_matches_are_reported_and_redacted_regardless_of_tagger(spark, tagger):
    docs = make_docs_df(spark, [(1, f'ü token = "{HEX}" and {HEX}.')])
    matches_expr = "filter(spans, span -> span.kind <> 'tagged')"
    for model in (tagger, fit_secret_tagger(make_docs_df(spark, []))):
        assert collect_sorted_rows(
            scan_secrets(docs, model, "#"),
            f"{matches_expr}.kind",
            f"{matches_expr}.start",
            "redacted_text",
        ) == [(["assign", "hex", "hex"], [2, 11, 33], 'ü token = "#" and #.')]


def make_random_crf(length):
    random = np.random.default_rng(length)
    return Crf(random.normal(size=(5, 3)), random.normal(size=(3, 3))), random.integers(
        5, size=(2, length)
    )


def path_score(field, features, tags):
    transition_score = sum(
        field.transitions[transition] for transition in pairwise([OUTSIDE, *tags])
    )
    return transition_score + field.emissions(features)[range(len(tags)), tags].sum()


@pytest.mark.parametrize("length", range(1, 8))
def test_viterbi_finds_best_path_for_each_sequence(length):
    crf, features = make_random_crf(length)
    best_path = max(
        product(TAGS, repeat=length), key=partial(path_score, crf, features)
    )
    assert (
        crf.decode(np.tile(features, 3), np.arange(3) * length).tolist()
        == [*best_path] * 3
    )


def test_forward_backward_matches_numerical_gradient():
    (crf, features), tags = make_random_crf(4), (1, 2, 0, 1)

    def compute_loss(model):
        scores = [path_score(model, features, path) for path in product(TAGS, repeat=4)]
        return np.logaddexp.reduce(scores) - path_score(model, features, tags)

    direction = make_random_crf(5)[0]
    gradient = crf.gradient(features[:, :, None], np.array([OUTSIDE, *tags])[:, None])
    perturbed_crf = Crf(
        crf.weights + 1e-7 * direction.weights,
        crf.transitions + 1e-7 * direction.transitions,
    )
    expected = (gradient.weights * direction.weights).sum() + (
        gradient.transitions * direction.transitions
    ).sum()
    assert (compute_loss(perturbed_crf) - compute_loss(crf)) / 1e-7 == pytest.approx(
        expected, rel=1e-4
    )


def test_handles_extra_columns_and_empty_input(spark, tagger):
    assert_handles_extra_columns(spark, partial(scan_secrets, tagger=tagger))
