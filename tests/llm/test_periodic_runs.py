"""Test periodic run detection against a brute-force search over all periods and positions."""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from ladderlens.llm.periodic_runs import collapse_runs
from ladderlens.llm.queries import compute_run_digests
from ladderlens.llm.suffix_automaton import ColouredPaths, find_runs
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_handles_extra_columns,
    make_docs_df,
    junk,
    make_edge_case_rows,
    prose,
)


def brute_force_runs(items):
    """Return each maximal run as (start, length, period). Periods are tried in ascending order, so the smallest is kept."""
    item_ids = {}
    items, runs = (
        np.array(
            [item_ids.setdefault(item, len(item_ids)) for item in items], np.int32
        ),
        {},
    )
    for period in range(1, len(items) // 2 + 1):
        match_mask = items[period:] == items[:-period]
        if match_mask[period - 1 :: period].any():
            bounds = np.flatnonzero(
                np.diff(match_mask, prepend=False, append=False)
            ).reshape(-1, 2)
            for start, stop in bounds[bounds[:, 1] - bounds[:, 0] >= period].tolist():
                runs.setdefault((start, stop + period - start), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(words, min_length=12):
    runs = [run for run in brute_force_runs(words) if run[1] >= min_length]
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        runs,
        b" ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ).decode(),
    )


def reference_run_summary(doc_id, words):
    runs, text = reference_collapse_runs(words)
    start, length, period = max(runs, key=lambda run: run[1], default=[None] * 3)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    hashes = (sha256(value.encode()).hexdigest() for value in (serialized_runs, text))
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *hashes,
    )


def fibonacci_word(length):
    """Return a prefix of the Fibonacci word, which is known to contain unusually many runs."""
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_suffix_automaton_finds_each_run_exactly_once():
    short_sequences = [
        items for size in range(12) for items in product(range(2), repeat=size)
    ]
    rng = Random(1)
    random_sequences = [
        rng.choices(range(rng.randint(1, 4)), k=rng.randrange(300)) for _ in range(100)
    ]
    for items in [
        *short_sequences,
        *product(range(3), repeat=7),
        *random_sequences,
        fibonacci_word(3000),
    ]:
        assert sorted(find_runs(items)) == sorted(brute_force_runs(items))


@pytest.mark.parametrize(
    "items",
    [[0] * 20_000, [*range(7)] * 3000, ([0] * 140 + [1]) * 140, fibonacci_word(20_000)],
)
def test_rotation_count_is_near_linear_with_deep_suffix_links(monkeypatch, items):
    original_rotate = ColouredPaths._rotate
    rotations = []
    monkeypatch.setattr(
        ColouredPaths,
        "_rotate",
        lambda paths, node: rotations.append(original_rotate(paths, node)),
    )
    assert max(run.length for run in find_runs(items)) > len(items) / 2
    assert len(rotations) < len(items) * np.log2(len(items))


@pytest.mark.parametrize("min_length", [2, 12])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_length):
    rng = Random(2)

    def make_repeated_phrase():
        phrase = prose(rng, rng.choice([1, 2, 3, 6, 7, 40]), "ru").split()
        return " ".join((phrase * 20)[: rng.randrange(4 * len(phrase) + 12)])

    texts = [
        rng.choice(" \n\t").join(
            make_repeated_phrase() for _ in range(rng.randrange(6))
        )
        for _ in range(150)
    ]
    texts += [junk(rng, 50) for _ in range(10)] + [
        f"{text} " * 2 for text in texts[:20]
    ]
    texts += [
        " ".join(map(str, fibonacci_word(500))),
        "a " * 6,
        "a " * 6,
        "a " * 11,
        "a\xa0" * 12,
        "a A " * 6,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    single_batch_df = make_docs_df(spark, rows).orderBy("doc_id").coalesce(1)
    actual = collect_sorted_rows(
        collapse_runs(single_batch_df, min_length),
        "text",
        "n_words",
        "collapsed_text",
        "runs",
    )
    assert len(actual) == len(rows)
    for text, n_words, collapsed_text, runs in actual:
        words = (text or "").encode().split()
        assert (n_words, [tuple(run.values()) for run in runs], collapsed_text) == (
            len(words),
            *reference_collapse_runs(words, min_length),
        )


def test_longest_run_ties_break_by_earliest_start(spark):
    texts = [None, "no run here", "x " + "a b " * 7 + "y " + "c " * 14 + "d " * 12]
    actual = collect_sorted_rows(
        compute_run_digests(make_docs_df(spark, enumerate(texts)))
    )
    assert actual == [
        reference_run_summary(doc_id, (text or "").encode().split())
        for doc_id, text in enumerate(texts)
    ]
    assert [row[1:6] for row in actual[1:]] == [
        (0, None, None, None, None),
        (3, 1, 14, 2, 7000),
    ]


def test_handles_extra_columns_and_empty_input(spark):
    assert_handles_extra_columns(spark, partial(collapse_runs, min_length=4))
