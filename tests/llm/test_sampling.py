"""Tests for training data sampling against a sequential scan of the documents in hash order."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql.functions import xxhash64

from ladderlens.llm.sampling import sample_training_data
from tests.llm.corpora import make_docs_df, make_edge_case_rows


def collect_sampled_texts(docs, max_rows, max_bytes):
    sample = sample_training_data(
        docs, docs.selectExpr("doc_id", "1 AS label").distinct(), max_rows, max_bytes
    )
    return [text.decode() for text in sample["text"].to_pylist()]


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(20, 1_000_000), (150, 8000)])
def test_samples_in_hash_order_within_row_and_byte_limits(spark, max_rows, max_bytes):
    docs = make_docs_df(
        spark, [(doc_id, f"{doc_id} " * doc_id) for doc_id in range(200)]
    )
    candidates = [
        row.text
        for row in docs.orderBy(xxhash64("doc_id")).head(max_rows)
        if len(row.text) <= max_bytes / 16
    ]
    expected = [
        text
        for text, total in zip(
            candidates, accumulate(map(len, candidates)), strict=True
        )
        if total <= max_bytes
    ]
    assert len(expected) >= 20
    assert collect_sampled_texts(docs, max_rows, max_bytes) == expected


def test_sample_with_duplicate_ids_is_bounded_and_independent_of_partitioning(spark):
    docs = make_docs_df(
        spark, [*((7, f"text {i}") for i in range(100)), *make_edge_case_rows()]
    )
    sample = collect_sampled_texts(docs, 30, 100_000)
    assert len(sample) == 30
    assert collect_sampled_texts(docs.repartition(7), 30, 100_000) == sample


def test_empty_input_returns_empty_sample(spark):
    assert collect_sampled_texts(make_docs_df(spark, []), 10, 1000) == []
