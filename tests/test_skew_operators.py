"""Tests that skew-aware operators match their built-in Spark equivalents and split hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from ladderlens.operators.joins import find_hot_keys, join_lookup
from ladderlens.operators.ordered import (
    prepare_ordered_scan,
    forward_fill,
    running_row_number,
    previous_value,
    running_sum,
)
from ladderlens.operators.ranking import (
    leaderboard_sort_key,
    leaderboard_order,
    top_n_per_group,
)
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows

NUM_ROWS = 6000


def skewed(spark):
    """Return a skewed DataFrame where about half the rows share one hot key and a quarter have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE pmod(hash(id), 4) WHEN 0 THEN NULL WHEN 1 THEN string(id % 97) ELSE 'hot' END AS key",
        "pmod(hash(id, 1), 50) AS value",
        "if(pmod(hash(id, 2), 1500) = 0, id, NULL) AS rare",
    )


def max_partition_rows(df):
    return max(collect_sorted_rows(df.groupBy(spark_partition_id()).count(), "count"))[
        0
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_window_functions(either, keys):
    scan_result = (
        prepare_ordered_scan(skewed(either), keys, [desc("value"), "id"])
        .scan(
            nth=running_row_number(),
            total=running_sum("value"),
            before=previous_value("rare"),
            known=forward_fill("rare"),
        )
        .scan(total_before=previous_value("total"))
    )
    over_clause = (
        f"OVER (PARTITION BY {keys[0] if keys else 'id < 0'} ORDER BY value DESC, id)"
    )
    expected_df = skewed(either).selectExpr(
        "*",
        f"count(*) {over_clause}",
        f"sum(value) {over_clause} AS total",
        f"lag(rare) {over_clause}",
        f"last(rare) IGNORE NULLS {over_clause}",
    )
    assert collect_sorted_rows(scan_result.rows) == collect_sorted_rows(
        expected_df, "*", f"lag(total) {over_clause}"
    )


def test_ordered_scan_splits_hot_key_into_balanced_slices(large):
    slice_counts_df = (
        prepare_ordered_scan(skewed(large), ["key"], ["id"])
        .large.sliced.groupBy("_slice")
        .count()
    )
    assert max(collect_sorted_rows(slice_counts_df, "count"))[0] < NUM_ROWS / 3
    scanned_df = (
        prepare_ordered_scan(skewed(large), ["key"], ["id"])
        .scan(nth=running_row_number())
        .rows
    )
    assert max_partition_rows(scanned_df.filter("nth > 0")) < NUM_ROWS / 3


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_matches_builtin_join(either, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("5", 3), ("unused", 4), (None, 5)]
    skewed_df = skewed(either)
    lookup_df = create_literal_df(either, lookup_rows, "key string, found int")
    assert collect_sorted_rows(
        join_lookup(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_join_lookup_salts_hot_key_when_lookup_is_too_large_to_broadcast(large):
    lookup_df = create_literal_df(large, [("hot", 1)], "key string, found int")
    assert (
        max_partition_rows(join_lookup(skewed(large), lookup_df, ["key"], "left"))
        < NUM_ROWS / 3
    )


def test_only_hot_keys_are_salted_in_proportion_to_row_count(large):
    assert not collect_sorted_rows(find_hot_keys(skewed(large).groupBy("id").count()))
    key_counts_df = create_literal_df(
        large, [("a", 900), ("b", 60), ("c", 25), ("d", 15)], "key string, count bigint"
    )
    assert collect_sorted_rows(find_hot_keys(key_counts_df)) == [("a", 36), ("b", 3)]


@pytest.mark.parametrize("has_counts", [False, True])
def test_join_lookup_computes_large_side_once(large, has_counts):
    rows_computed = large.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    skewed_df = skewed(large)
    lookup_df = create_literal_df(large, [("hot", 1)], "key string, found int")
    key_counts_df = skewed_df.groupBy("key").count() if has_counts else None
    assert (
        join_lookup(
            skewed_df.mapInArrow(count_rows, skewed_df.schema),
            lookup_df,
            ["key"],
            "left",
            key_counts_df,
        ).count()
        == NUM_ROWS
    )
    assert rows_computed.value == NUM_ROWS


def test_ordered_scan_does_not_slice_unskewed_groups(large):
    assert prepare_ordered_scan(skewed(large), ["value"], ["id"]).large is None


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group_matches_row_number_filter(large, monkeypatch, n):
    monkeypatch.setattr("ladderlens.operators.ranking._HEATS_PER_MERGE", 2)
    ranked_df = skewed(large).selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value, id) AS rank"
    )
    assert collect_sorted_rows(
        top_n_per_group(skewed(large), ["key"], ["value", "id"], n)
    ) == collect_sorted_rows(ranked_df.filter(f"rank <= {n}"))


def test_leaderboard_order_is_exact(spark):
    """The first two win rates are equal in double precision, so ordering them requires an exact comparison."""
    expected_order = [
        ("f", 333_333_333_332, 333_333_333_333),
        ("e", 666_666_666_663, 666_666_666_665),
        ("d", 113, 116),
        ("c", 974, 1000),
        ("b", 80, 160),
        ("A", 40, 80),
        ("a", 40, 80),
    ]
    assert (
        expected_order[0][1] / expected_order[0][2]
        == expected_order[1][1] / expected_order[1][2]
    )
    totals_df = create_literal_df(
        spark, expected_order[::-1], "id string, win bigint, count bigint"
    )
    for sort_cols in (leaderboard_order("id"), [leaderboard_sort_key("id")]):
        assert [
            tuple(row) for row in totals_df.orderBy(*sort_cols).collect()
        ] == expected_order
