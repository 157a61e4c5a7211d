"""Tests for importance resampling against a brute-force reference that enumerates every n-gram."""

from __future__ import annotations

from collections import Counter
from functools import partial
from hashlib import sha256
from math import floor, log
from random import Random
from zlib import crc32

import pytest

from ladderlens.llm.resampling import (
    NgramHasher,
    resample_documents,
    fit_importance_model,
    add_importance_weights,
)
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_handles_extra_columns,
    make_docs_df,
    make_edge_case_rows,
    prose,
)
from tests.llm.test_decontamination import split_words


def gumbel_noise(seed, doc_id):
    hash_value = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((hash_value + 0.5) / 2**32)))


def brute_force_resample(rows, target, max_ngram_size, num_buckets, percent, seed):
    def hash_ngrams(text):
        words = split_words(text)
        ngrams = (
            words[start : start + size]
            for size in range(1, max_ngram_size + 1)
            for start in range(len(words) - size + 1)
        )
        return [crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    raw_counts, target_counts = (
        Counter(bucket for _, text in table for bucket in hash_ngrams(text))
        for table in (rows, target)
    )
    raw_total = raw_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        b: floor(
            1000
            * log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    results, candidates = [], []
    for doc_id, text in rows:
        features = hash_ngrams(text)
        weight = sum(map(log_ratios.get, features)) // len(features) if features else 0
        results.append(
            [
                doc_id,
                len(features),
                weight,
                None if doc_id is None else weight + gumbel_noise(seed, doc_id),
                None,
            ]
        )
        if doc_id is not None and len(split_words(text)) >= 20:
            candidates.append(results[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], start=1):
        row[4] = rank
    return Counter(map(tuple, results))


def resampled(docs, target, ngrams, percent):
    return resample_documents(
        add_importance_weights(docs, fit_importance_model(docs, target, ngrams)),
        percent,
        seed=7,
    )


@pytest.mark.parametrize(
    ("longest", "buckets", "percent"), [(1, 10_000, 10), (2, 97, 100), (4, 5000, 35)]
)
def test_weights_scores_and_ranks_match_brute_force(large, longest, buckets, percent):
    random = Random(1)
    texts = [
        prose(random, random.randrange(60), random.choice(["en", "de", "ru"]))
        for _ in range(200)
    ]
    rows = [
        *enumerate([*texts, "One", "TWO wÖrds", "_under_score_", "?!"]),
        *make_edge_case_rows(),
    ]
    target = [(None, prose(random, 30, "de")) for _ in range(30)] + [(1, None), (1, "")]
    result_df = resampled(
        make_docs_df(large, rows),
        make_docs_df(large, target),
        NgramHasher(longest, buckets),
        percent,
    )
    actual = Counter(
        collect_sorted_rows(
            result_df, "doc_id", "n_features", "weight", "score", "rank"
        )
    )
    assert actual == brute_force_resample(
        rows, target, longest, buckets, percent, seed=7
    )


def test_sample_is_biased_toward_target_distribution(spark):
    random = Random(2)
    docs = make_docs_df(
        spark,
        [
            (doc_id, prose(random, 50, "en" if doc_id % 10 else "de"))
            for doc_id in range(1000)
        ],
    )
    target = make_docs_df(
        spark, [(doc_id, prose(random, 500, "de")) for doc_id in range(100)]
    )
    sampled = collect_sorted_rows(
        resampled(docs, target, NgramHasher(longest=1), 5).filter("rank IS NOT NULL"),
        "doc_id % 10 = 0",
    )
    assert len(sampled) == 50 and sampled.count((True,)) >= 25


def test_breaks_ties_at_cutoff_by_smallest_doc_id(large):
    tied_rows = [
        (doc_id, 19 if doc_id == 1 else 20, -gumbel_noise(0, doc_id))
        for doc_id in range(40)
    ]
    result_df = resample_documents(
        create_literal_df(
            large, tied_rows, "doc_id bigint, n_words bigint, weight bigint"
        ),
        percent=10,
    )
    assert collect_sorted_rows(
        result_df.filter("rank IS NOT NULL"), "rank", "doc_id", "score"
    ) == [(1, 0, 0), (2, 2, 0), (3, 3, 0)]


def test_empty_target_is_uniform_and_too_few_rows_yield_empty_sample(spark):
    rows = [(1, prose(Random(3), 30)), (2, None)]
    result_df = resampled(
        make_docs_df(spark, rows), make_docs_df(spark, []), NgramHasher(), 10
    )
    actual = Counter(
        collect_sorted_rows(
            result_df, "doc_id", "n_features", "weight", "score", "rank"
        )
    )
    assert actual == brute_force_resample(rows, [], 2, 10_000, 10, seed=7)


def test_handles_extra_columns_and_empty_input(spark):
    target = make_docs_df(spark, [(1, "a b c")])
    assert_handles_extra_columns(
        spark, partial(resampled, target=target, ngrams=NgramHasher(), percent=70)
    )
