"""Count triangles in the opponent graph, including the directed win cycles typical of win trading.

Each edge is oriented from the lower-degree player to the higher-degree one. This bounds out-degree by the square
root of twice the edge count and leaves hubs with almost no outgoing edges. Each triangle is found once, at the edge
between its two lowest-degree vertices, by intersecting their adjacency lists. Neighbour pairs are never enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.plans.dataset import Dataset
from ladderlens.session import get_parallelism
from ladderlens.storage.scratch import stage

# Maps each per-player adjacency list to the predicate that selects its outgoing edges.
_ADJACENCY_FILTERS = {
    "met": "true",
    "led": "lead > 0",
    "trailed": "lead < 0",
    "led_often": "lead > 0 AND is_repeated",
    "trailed_often": "lead < 0 AND is_repeated",
}
_COUNT_COLUMNS = ("triangles", "cycles", "repeated_cycles")


def win_trading_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's triangles of mutual opponents, and how many of them form a directed win cycle."""
    return count_triangles(Dataset(spark, data_dir).sides())


def count_triangles(sides: DataFrame) -> DataFrame:
    """Count ``opponents``, ``triangles``, ``cycles`` and ``repeated_cycles`` for each player with an opponent.

    ``sides`` must contain both sides of each battle. A player leads an opponent if they have more head-to-head wins.
    In a cycle, each of three players leads exactly one other. A cycle is repeated if every pair played at least twice.
    """
    edges = stage(
        sides.filter("utag <> opponent")
        .groupBy(
            *aliased_exprs(
                one="least(utag, opponent)", other="greatest(utag, opponent)"
            )
        )
        .agg(
            *aliased_exprs(
                lead="sum(if(win > 0, if(utag < opponent, 1, -1), 0))",
                is_repeated="count(*) >= 4",
            )
        )
    )
    degrees = (
        edges.selectExpr("explode(array(one, other)) AS utag").groupBy("utag").count()
    )
    players = stage(degrees.selectExpr("*", "monotonically_increasing_id() AS id"))
    sum_exprs = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    totals = (
        _compute_triangle_contributions(_orient_edges(edges, players), players)
        .groupBy("id")
        .agg(*aliased_exprs(**sum_exprs))
    )
    count_exprs = (f"nvl({name}, 0) AS {name}" for name in _COUNT_COLUMNS)
    return players.join(totals, "id", "left").selectExpr(
        "utag", "count AS opponents", *count_exprs
    )


def _orient_edges(edges: DataFrame, players: DataFrame) -> DataFrame:
    """Orient edges from the lower-degree ``source`` to the ``target``, with ``lead`` relative to the source."""
    for endpoint in ("one", "other"):
        degree_keys = players.selectExpr(
            f"utag AS {endpoint}", f"struct(count, id) AS {endpoint}_standing"
        )
        edges = join_lookup(
            edges,
            degree_keys,
            [endpoint],
            counts=players.withColumnRenamed("utag", endpoint),
        )
    return edges.selectExpr(
        "least(one_standing, other_standing).id AS source",
        "greatest(one_standing, other_standing).id AS target",
        "if(one_standing < other_standing, lead, -lead) AS lead",
        "is_repeated",
    )


def _compute_triangle_contributions(edges: DataFrame, players: DataFrame) -> DataFrame:
    """Return partial counts for each of `_COUNT_COLUMNS`, to be summed by player ``id``."""
    adjacency_sql = ", ".join(
        f"collect_list(if({predicate}, target, NULL)) AS {name}"
        for name, predicate in _ADJACENCY_FILTERS.items()
    )
    by_source = edges.repartition(
        get_parallelism(edges.sparkSession), "source"
    ).groupBy("source")
    adjacency_aggs = aliased_exprs(
        links="collect_list(struct(target, lead, is_repeated))",
        own=f"struct({adjacency_sql})",
    )
    adjacency = stage(by_source.agg(*adjacency_aggs))
    edges_with_adjacency = join_lookup(
        adjacency.filter("size(links) > 1").selectExpr(
            "source", "own", "inline(links)"
        ),
        adjacency.selectExpr("source AS target", "own AS next"),
        ["target"],
        counts=players.withColumnRenamed("id", "target"),
    )

    def build_cycle_vertices_sql(suffix: str) -> str:
        forward = f"array_intersect(next.led{suffix}, own.trailed{suffix})"
        backward = f"array_intersect(own.led{suffix}, next.trailed{suffix})"
        return f"CASE WHEN lead > 0 THEN {forward} WHEN lead < 0 THEN {backward} ELSE array() END"

    closing_vertices = edges_with_adjacency.select(
        "source",
        "target",
        *aliased_exprs(
            triangles="array_intersect(own.met, next.met)",
            cycles=build_cycle_vertices_sql(""),
            repeated_cycles=f"if(is_repeated, {build_cycle_vertices_sql('_often')}, array())",
        ),
    )
    increments = {"array(source, target)": [f"size({name})" for name in _COUNT_COLUMNS]}
    increments |= {
        name: [str(int(name == column)) for column in _COUNT_COLUMNS]
        for name in _COUNT_COLUMNS
    }
    contributions_sql = " || ".join(
        f"transform({ids}, id -> struct(id, {', '.join(exprs)}))"
        for ids, exprs in increments.items()
    )
    return closing_vertices.selectExpr(
        f"inline({contributions_sql}) AS (id, {', '.join(_COUNT_COLUMNS)})"
    )
