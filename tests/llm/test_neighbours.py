"""Test approximate nearest neighbour search against a brute-force reference."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

from ladderlens.llm.neighbours import build_index, find_nearest_neighbours, tune_search
from ladderlens.llm.reranking import Region
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows


def make_vectors_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<float>")


def brute_force_knn(points, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(points.astype(float) * points[query_id], axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids[:k], start=1)
        )


def mean_candidate_count(index, queries, leaves):
    table = index.rows.toArrow()
    region_tables = (
        table.filter(pc.field("region") == region_id)
        for region_id in np.flatnonzero(index.region_sizes)
    )
    regions = (
        Region(region_table, index.width, index.longest)
        for region_table in region_tables
    )
    return np.mean(
        [
            len(region.candidates(query, leaves, 1))
            for region in regions
            for query in queries
        ]
    )


@pytest.mark.parametrize("spread", [0.2, 100])
def test_recall_on_clustered_and_unclustered_vectors_with_varying_norms(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=4000)] + rng.normal(
        0, spread, (4000, 16)
    )
    points = (points * rng.uniform(0.5, 2, (4000, 1))).astype(np.float32)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, trees=8, leaf_size=32, region_size=1000)
    actual = collect_sorted_rows(
        find_nearest_neighbours(index, vectors_df.filter("vec_id % 8 = 0"), k=10)
    )
    expected = list(brute_force_knn(points, range(0, 4000, 8), 10))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) >= 0.9 * len(expected)

    num_regions, num_leaves, recall = tune_search(index, index.rows, 10, 0.95)
    assert index.region_sizes.sum() == 4000
    assert (
        recall >= 0.95
        and num_regions * mean_candidate_count(index, points[:50], num_leaves)
        < 4000 / 2
    )


def test_region_and_leaf_sizes_stay_bounded_as_table_grows(spark):
    embedding_expr = (
        "transform(sequence(1, 8), axis -> float(hash(id, axis) / 1e9 + id % 3))"
    )
    for num_rows in (500, 40_000):
        index = build_index(
            spark.range(num_rows).selectExpr(
                "id AS vec_id", f"{embedding_expr} AS embedding"
            ),
            2,
            16,
            3000,
        )
        assert index.region_sizes.sum() == num_rows and index.region_sizes.max() <= 3000
        assert 8 <= mean_candidate_count(index, np.eye(8), leaves=1) <= 16


def test_handles_many_duplicate_vectors_and_breaks_ties_by_smaller_id(large):
    points = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    points[::3] = 9
    vectors_df = make_vectors_df(large, enumerate(points.tolist()))
    index = build_index(vectors_df, trees=3, leaf_size=32, region_size=100)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 6 = 0"), k=5, block_size=50
    )
    assert collect_sorted_rows(neighbours_df) == list(
        brute_force_knn(points, range(0, 600, 6), 5)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 0]), (2, [2, 1]), (2, [2, 1]), (3, [-1])]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [1, nan]),
        (9, [-inf, 1]),
        (None, [5, 5]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows).withColumns(
        {name: lit("x") for name in ("id", "vector", "score")}
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(build_index(vectors_df), vectors_df)
    ) == [
        (1, 1, 2, 2),
        (1, 2, 3, -1),
        (2, 1, 1, 2),
        (2, 2, 3, -2),
        (3, 1, 1, -1),
        (3, 2, 2, -2),
    ]


@pytest.mark.parametrize(("indexed", "asking"), [(0, 0), (1, 1), (3, 0)])
def test_returns_no_rows_without_queries_or_neighbours(spark, indexed, asking):
    rows = [(vec_id, [1, vec_id]) for vec_id in range(3)]
    index = build_index(make_vectors_df(spark, rows[:indexed]))
    assert not collect_sorted_rows(
        find_nearest_neighbours(index, make_vectors_df(spark, rows[:asking]))
    )
