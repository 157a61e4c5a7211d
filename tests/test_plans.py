"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from ladderlens.analytics.cards import card_counters
from ladderlens.graphs import propagation
from ladderlens.graphs.strength import fit_bradley_terry_ratings
from ladderlens.jobs.match_ledger import append_new_matches, find_new_matches
from ladderlens.jobs.sampling import sample_by_player_pair
from ladderlens.plans.cleaning import (
    after_collection_start,
    clean_battles,
    recent_battles,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.plans.subsets import subset_counts
from ladderlens.quality.log_format import winner_flag_audit
from ladderlens.storage.scratch import stage, stage_by, stage_in_buckets
from tests.builders import (
    battle,
    make_battles_df,
    swap_sides,
    collect_sorted_rows,
    make_sides_df,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    """Return the operator names in a formatted plan, ordered from the scan upwards if the plan has no joins."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_shuffles_twice_and_deduplicates_before_first_shuffle(
    spark, folders, plan_of
):
    nodes = operators(plan_of(clean_battles(spark, folders["sf0.001"])))
    assert nodes.count("Exchange") == 2
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_cleaning_prunes_unused_nested_player_fields(spark, folders, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(clean_battles(spark, folders["sf0.001"]))
    )
    players_schema = "players:array<struct<utag:string,elixir:double>>"
    assert (
        read_schema
        == f"struct<rec_id:bigint,date:string,round:int,winner:int,{players_schema}>"
    )


@pytest.mark.parametrize(
    ("query", "cutoff"),
    [
        (recent_battles, "09-30T00"),
        (after_collection_start, "09-26T09"),
        (clean_battles, "09-30T00"),
    ],
)
def test_date_cutoff_is_pushed_down_to_scan(spark, folders, plan_of, query, cutoff):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", plan_of(query(spark, folders["empty"]))
    )
    assert f"GreaterThanOrEqual(date,2024-{cutoff}:00:00)" in pushed_filters


def test_rows_staged_by_join_key_are_not_reshuffled_or_sorted(large, plan_of):
    edges_df = stage_by(
        large.range(100).selectExpr("id % 7 AS source", "id AS target"), 5, "source"
    )
    nodes = operators(
        plan_of(edges_df.join(large.range(7).selectExpr("id * 1 AS source"), "source"))
    )
    assert (nodes.count("Exchange"), nodes.count("Sort")) == (1, 1)


def test_join_does_not_shuffle_bucketed_side(large, plan_of):
    bucketed_df = stage_in_buckets(
        large.range(100, numPartitions=4).selectExpr("id div 25 AS block", "id"),
        "block",
    )
    joined_df = bucketed_df.join(large.range(4).selectExpr("id * 1 AS block"), "block")
    assert (
        operators(plan_of(joined_df)).count("Exchange") == 1
        and joined_df.count() == 100
    )


def test_incremental_load_shuffles_batch_once_and_not_bucketed_ledger(
    large, tmp_path, plan_of
):
    first_batch_df = make_battles_df(large, [battle(0, rec_id=5), battle(60, rec_id=6)])
    second_batch_df = make_battles_df(
        large, [swap_sides(battle(0)), battle(120), battle(120), battle(date="soon")]
    )
    for batch_df in (first_batch_df, second_batch_df, second_batch_df):
        append_new_matches(batch_df, "ledger", buckets=5, path=str(tmp_path / "ledger"))
    assert collect_sorted_rows(large.table("ledger"), "rec_id") == [(2,), (5,), (6,)]
    plan = plan_of(find_new_matches(second_batch_df, "ledger"))
    assert operators(plan).count("Exchange") == 1 and "Bucketed: true" in plan


def test_rating_update_does_not_shuffle_or_sort_edges(large, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        propagation, "stage", lambda df: plans.append(plan_of(df)) or stage(df)
    )
    fit_bradley_terry_ratings(make_sides_df(large, [battle()]), updates=2)
    shuffles_and_sorts = re.findall(
        r"^\(\d+\) (?:Exchange|Sort)\b.*\nInput.*", plans[-1], re.MULTILINE
    )
    assert (
        "weight#" in plans[-1]
        and shuffles_and_sorts
        and not any("weight#" in node for node in shuffles_and_sorts)
    )


def test_lines_and_dates_are_parsed_once(spark, folders, plan_of):
    plan = plan_of(winner_flag_audit(spark, folders["sf0.001"]))
    assert (plan.count("from_json("), plan.count("as timestamp)")) == (1, 1)


@pytest.mark.parametrize("query", [subset_counts, card_counters])
def test_decks_are_aggregated_before_and_after_explode(spark, folders, plan_of, query):
    nodes = operators(plan_of(query(spark, folders["sf0.001"])))
    post_explode_idx = len(nodes) - nodes[::-1].index("Generate")
    assert "HashAggregate" in nodes[:post_explode_idx]
    assert nodes.index("HashAggregate", post_explode_idx) < nodes.index(
        "Exchange", post_explode_idx
    )
    assert not any("Python" in node for node in nodes)


def test_sampling_does_not_shuffle(spark, folders, plan_of):
    sample_df = sample_by_player_pair(
        Dataset(spark, folders["sf0.001"]).table("battles"), 0.1, seed=0
    )
    assert "Exchange" not in operators(plan_of(sample_df))
