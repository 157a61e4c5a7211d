"""Tests for exact substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from itertools import groupby, product
from random import Random

import numpy as np
import pytest

from ladderlens.llm import repeats
from ladderlens.llm.repeats import remove_repeats
from ladderlens.llm.suffix_sort import find_duplicate_suffixes
from ladderlens.storage.scratch import stage
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_handles_extra_columns,
    make_docs_df,
    make_edge_case_rows,
    prose,
)


def brute_force_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(text), [span[0] for span in spans], [
            span[-1] + 1 for span in spans
        ], kept_bytes


def brute_force_repeated_ngrams(rows, ngram_size):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        words[start : start + ngram_size]
        for words in texts
        for start in range(len(words) - ngram_size + 1)
    )
    for (doc_id, _), words in zip(rows, texts, strict=True):
        starts = (
            start
            for start in range(len(words) - ngram_size + 1)
            if counts[words[start : start + ngram_size]] > 1
        )
        yield doc_id, sorted(
            {start + offset for start in starts for offset in range(ngram_size)}
        )


def assert_matches_brute_force(spark, rows, length, **options):
    result_df = remove_repeats(make_docs_df(spark, rows), length, **options)
    actual = collect_sorted_rows(
        result_df, "doc_id", "n_bytes", "spans.start", "spans.end", "kept"
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, length), key=repr
    )


def test_handles_shared_passages_near_duplicates_periodic_texts_and_edge_cases(either):
    random = Random(1)
    passage = prose(random, 200)
    original = prose(random, 400, "ru")
    texts = [
        f"{prose(random, 70)}<{passage[:size]}>{prose(random, 70)}"
        for size in (398, 399, 400, 700, 900)
    ]
    texts += [original, original[:900] + "é" + original[901:]]
    texts += ["a" * 400, "b" * 401, "xyz " * 300, "z" * 399, "z" * 399]
    assert_matches_brute_force(either, [*enumerate(texts), *make_edge_case_rows()], 400)


@pytest.mark.parametrize("length", [1, 13, 16])
def test_handles_oversized_buckets_from_small_alphabet(spark, length):
    random = Random(length)
    texts = [
        "".join(random.choices("abé", k=random.randrange(120))) for _ in range(80)
    ] + ["q"]
    assert_matches_brute_force(spark, list(enumerate(texts)), length, bucket_runs=3)


def test_bucket_size_stays_bounded_for_frequent_passage(large, monkeypatch):
    random = Random(2)
    original_sort_buckets = repeats._sort_buckets
    bucket_sizes = []

    def sort_buckets_spy(runs_df, length):
        bucket_sizes.extend(
            size
            for (size,) in collect_sorted_rows(
                runs_df.groupBy("bucket").count(), "count"
            )
        )
        return original_sort_buckets(runs_df, length)

    monkeypatch.setattr(repeats, "_sort_buckets", sort_buckets_spy)
    passage = prose(random, 25)
    texts = [
        prose(random, 20) + passage * (doc_id % 3 == 0) + prose(random, 20)
        for doc_id in range(900)
    ]
    assert_matches_brute_force(large, list(enumerate(texts)), 100, bucket_runs=20)
    assert max(bucket_sizes) <= 20


def test_reports_repeated_passages_of_short_words_regardless_of_whitespace(large):
    random = Random(3)
    short_passage, long_passage = (
        [str(random.randrange(1000)) for _ in range(size)] for size in (50, 51)
    )
    texts = [
        f"a{n} {sep.join(passage)} b{n}"
        for n, (passage, sep) in enumerate(
            product([short_passage, long_passage], [" ", "\n "])
        )
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = stage(remove_repeats(make_docs_df(large, rows), passage_words=51))
    actual = collect_sorted_rows(
        result_df,
        "doc_id",
        "flatten(transform(passages, each -> sequence(each.start, each.end - 1)))",
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeated_ngrams(rows, 51), key=repr
    )
    below_min_bytes_df = result_df.filter("size(spans) = 0 AND size(passages) > 0")
    assert collect_sorted_rows(
        below_min_bytes_df, "doc_id", "passages.start", "passages.end"
    ) == [(2, [1], [52]), (3, [1], [52])]


def test_clean_text_drops_partial_utf8_characters(spark):
    """The characters before the repeat share their last UTF-8 byte, and those after it share their first."""
    texts = ["één ä twice é one", "two Ĥ twice ü twö", "whöle"]
    actual = collect_sorted_rows(
        remove_repeats(make_docs_df(spark, enumerate(texts)), length=9),
        "doc_id",
        "kept",
        "clean_text",
    )
    assert actual[0][1] == "één ".encode() + b"\xc3\xa9 one"
    assert [row[2] for row in actual] == ["één  one", "two  twö", "whöle"]


def test_joins_spans_without_shuffling_documents(large, capsys):
    remove_repeats(make_docs_df(large, [(1, "text")]), passage_words=5).explain()
    exchanges = re.findall(r"Exchange .*\n.*", capsys.readouterr().out)
    assert len(exchanges) == 2 and all(
        "FileScan" in exchange and "row#" not in exchange for exchange in exchanges
    )


def test_suffix_sort_respects_depth_limit_and_leading_digit():
    data = b"0123456789ab" b"0123456789aX" b"0123456789Xb" b"0123456789ab"
    suffixes = np.array([0, 12, 24, 36])
    leading_digits = np.array([5, 5, 5, 6])
    duplicates = [
        sorted(find_duplicate_suffixes(data, suffixes, leading_digits, depth))
        for depth in (10, 11, 12)
    ]
    assert duplicates == [[0, 12, 24], [0, 12], []]


def test_handles_extra_columns_and_empty_input(spark):
    assert_handles_extra_columns(spark, partial(remove_repeats, length=50))
