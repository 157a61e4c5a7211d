"""Iterative message passing along the edges of a graph."""

from __future__ import annotations

import math
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import get_broadcast_limit, join_lookup, join_salted
from ladderlens.session import overridden, get_parallelism
from ladderlens.storage.scratch import (
    stage,
    stage_with_metrics,
    stage_by,
    stage_in_buckets,
)

EDGES_PER_SHARD_KEY = "spark.ladderlens.edgesPerShard"
_DEFAULT_EDGES_PER_SHARD = 250_000
_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 4_000_000
_CELLS_PER_TASK = 2
# Each step's broadcast goes through the driver, so this many combined must fit within the broadcast limit.
_BROADCAST_STEPS = 64
_ENDPOINT_COLUMNS = ("source", "target")
_EXTRAPOLATION_JOBS = 4
_MAX_JOBS = 200


def get_edges_per_shard(spark: SparkSession) -> int:
    """Return the maximum number of a single node's edges assigned to one task."""
    return int(spark.conf.get(EDGES_PER_SHARD_KEY, str(_DEFAULT_EDGES_PER_SHARD)))


@dataclass(frozen=True)
class PropagationStep:
    """One synchronous update of every node's ``value``.

    Attributes:
        message: SQL for the message an edge sends to its target. It can reference the edge's ``weight`` and the
            source's value and attributes, prefixed as in ``source_value``; with ``both_ends``, also the target's.
        value: SQL for a node's new value. It can reference the node's attributes and the message sum ``received``;
            with ``both_ends``, also its current ``value``.
        memory: SQL for additional per-node state columns. When set, all updates can also reference the node's
            columns from the previous step. These are passed along a self-loop, which every node must have.
    """

    message: str
    value: str
    memory: Mapping[str, str] = field(default_factory=dict)


class Graph:
    """A weighted graph whose edges are partitioned once, avoiding repeated shuffles and skew from high-degree nodes.

    For very small node sets, values are broadcast. Otherwise each node's edges are split into shards of bounded
    size and stay partitioned by source, and its value is replicated to every shard. If messages need both
    endpoints, shards are hashed into bands and edges are partitioned on a 2D grid of band pairs. A node's value is
    then replicated to the cells that contain its edges. Nodes get integer ids once, so that steps shuffle integers.
    Unless the node set is very small, names and ids are also shuffle-joined, and only high-degree nodes' names
    go through the driver.

    Args:
        edges: Staged rows of ``source``, ``target`` and ``weight``.
        nodes: One row per ``name``, with numeric attributes. ``degree`` is the node's edge count.
        both_ends: Whether messages depend on the target node as well as the source node.
    """

    def __init__(
        self, edges: DataFrame, nodes: DataFrame, *, both_ends: bool = False
    ) -> None:
        self._spark = edges.sparkSession
        self._ends = _ENDPOINT_COLUMNS if both_ends else _ENDPOINT_COLUMNS[:1]
        # Steps are chained before their result is staged. Reading both endpoints would triple the plan size per step.
        self._steps_per_job = 1 if both_ends else 6
        shard_size = get_edges_per_shard(self._spark)
        indexed_nodes, metrics = stage_with_metrics(
            nodes.selectExpr(
                "*",
                f"degree div {shard_size} + 1 AS shards",
                "monotonically_increasing_id() AS id",
            ),
            nodes="count(*)",
            edges="coalesce(sum(degree), 0)",
        )
        self._names = indexed_nodes.select("id", "name")
        self._nodes = indexed_nodes.drop("name")
        self._tasks = _choose_task_count(self._spark, metrics["edges"])
        value_bytes = metrics["nodes"] * len(indexed_nodes.columns) * 8
        self._broadcast = _BROADCAST_STEPS * value_bytes <= get_broadcast_limit(
            self._spark
        )
        self._routes = None
        for end in _ENDPOINT_COLUMNS:
            edges = self._number_end(
                edges, indexed_nodes.withColumnRenamed("name", end), end
            )
        edges = edges.drop("source", "target")
        if self._broadcast:
            self._edges = stage(
                edges.repartition(self._tasks, "target_id", "target_shard")
            )
        elif both_ends:
            self._edges, self._routes = self._grid(edges)
        else:
            self._edges = stage_by(edges, self._tasks, "source_id", "source_shard")

    def start(self, value: str) -> DataFrame:
        """Return the indexed nodes with ``value`` initialized from a SQL expression."""
        return self._nodes.withColumn("value", expr(value))

    def advance(
        self, values: DataFrame, step: PropagationStep, num_steps: int | None = None
    ) -> DataFrame:
        """Run ``num_steps`` steps and return the staged values. Defaults to the number of steps in one job."""
        num_steps = self._steps_per_job if num_steps is None else num_steps
        with self._fixed_plans():
            for completed_steps in range(0, num_steps, self._steps_per_job):
                values = stage(
                    self._advance(
                        values,
                        step,
                        min(self._steps_per_job, num_steps - completed_steps),
                    )
                )
        return values

    def with_names(self, values: DataFrame) -> DataFrame:
        """Join each node's ``name`` back on by id."""
        return values.join(
            self._names if self._broadcast else self._names.hint("merge"), "id"
        )

    def converge(
        self, start: str, step: PropagationStep, tolerance: float
    ) -> DataFrame:
        """Iterate a convergent linear step until the maximum relative change in a job is within ``tolerance``.

        Uses Anderson acceleration (Anderson, 1965): each job starts from the combination of recent results that
        minimizes the residual. This removes the slowly decaying error components and halves the number of steps.
        """
        values = self._nodes.selectExpr(
            "*", f"{start} AS value", "array() AS results", "array() AS moves"
        )
        with self._fixed_plans():
            for job in range(1, _MAX_JOBS + 1):
                history_size = min(job, _EXTRAPOLATION_JOBS)
                previous = values.selectExpr("id", "value AS start", "results", "moves")
                updated = self._advance(values, step, self._steps_per_job).join(
                    previous, "id"
                )
                values, metrics = stage_with_metrics(
                    updated.selectExpr(
                        *self._nodes.columns,
                        "value",
                        f"slice(concat(array(value), results), 1, {history_size}) AS results",
                        f"slice(concat(array(value - start), moves), 1, {history_size}) AS moves",
                    ),
                    change="coalesce(max(abs(moves[0] / value)), 0)",
                    **{
                        f"m{i}{j}": f"sum(moves[{i}] * moves[{j}] / pow(value, 2))"
                        for i, j in np.ndindex(history_size, history_size)
                    },
                )
                if metrics.pop("change") <= tolerance:
                    return self.with_names(values)
                weights = _solve_extrapolation_weights(
                    np.reshape(list(metrics.values()), (history_size, history_size))
                )
                weighted_sum_sql = " + ".join(
                    f"{weight}D * results[{lag}]" for lag, weight in enumerate(weights)
                )
                values = values.withColumn("value", expr(weighted_sum_sql))
        raise ArithmeticError(f"no convergence in {_MAX_JOBS * step.per_job} steps")

    def _number_end(self, edges: DataFrame, nodes: DataFrame, end: str) -> DataFrame:
        """Add the node id of the given endpoint to each edge, and assign the edge to one of that node's shards."""
        node_ids = nodes.selectExpr(end, f"id AS {end}_id", "shards")
        if self._broadcast:
            edges = join_lookup(edges, node_ids, [end])
        else:
            edges = join_salted(
                edges,
                node_ids,
                [end],
                "inner",
                nodes.selectExpr(end, "degree AS count"),
            )
        return edges.selectExpr(
            "* EXCEPT (shards)",
            f"pmod(xxhash64(source, target), shards) AS {end}_shard",
        )

    def _grid(self, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges bucketed by grid ``cell`` and a routing table of each node's ``cells``.

        An edge and its reverse usually share a cell. Each extra band adds a replica of most values, so the grid
        has just enough cells to fill the tasks.
        """
        num_bands = math.isqrt(2 * _CELLS_PER_TASK * self._tasks)
        band_pair_sql = ", ".join(
            f"pmod(hash({end}_id, {end}_shard), {num_bands})"
            for end in _ENDPOINT_COLUMNS
        )
        cell = expr(f"least({band_pair_sql}) * {num_bands} + greatest({band_pair_sql})")
        with self._fixed_plans():
            edges = stage_in_buckets(
                edges.withColumn("cell", cell).repartition(self._tasks, "cell"), "cell"
            )
        node_cells = edges.selectExpr(
            "explode(array(source_id, target_id)) AS id", "cell"
        ).distinct()
        return edges, stage_by(
            node_cells.groupBy("id").agg(*aliased_exprs(cells="collect_list(cell)")),
            self._tasks,
            "id",
        )

    def _advance(
        self, values: DataFrame, step: PropagationStep, num_steps: int
    ) -> DataFrame:
        is_staged = self._steps_per_job == 1
        state_cols = ["value", *step.memory] if step.memory or is_staged else []
        passthrough_aggs = {
            name: f"max({name})"
            for name in (*self._nodes.columns, *state_cols)
            if name != "id"
        }
        aggregates = aliased_exprs(
            received="coalesce(sum(message), 0)", **passthrough_aggs
        )
        self_loop_exprs = [
            f"if(source_id = target_id, source_{name}, NULL) AS {name}"
            for name in state_cols
            if not is_staged
        ]
        for _ in range(num_steps):
            edges = self._edges
            for end in self._ends:
                edges = self._with_end(
                    edges,
                    values.select(*self._nodes.columns, "value", *step.memory),
                    end,
                )
            node_rows = (
                values.select(*self._nodes.columns, *state_cols)
                if is_staged
                else self._nodes
            )
            values = (
                edges.selectExpr(
                    "target_id AS id", f"{step.message} AS message", *self_loop_exprs
                )
                .unionByName(node_rows, allowMissingColumns=True)
                .groupBy("id")
                .agg(*aggregates)
                .select(
                    *self._nodes.columns,
                    *aliased_exprs(value=step.value, **step.memory),
                )
            )
        return values

    def _with_end(self, edges: DataFrame, values: DataFrame, end: str) -> DataFrame:
        prefixed_cols = [f"{name} AS {end}_{name}" for name in values.columns]
        if self._broadcast:
            return edges.join(broadcast(values.selectExpr(*prefixed_cols)), f"{end}_id")
        if self._routes is not None:
            replicas = values.join(self._routes, "id").selectExpr(
                *prefixed_cols, "explode(cells) AS cell"
            )
            return edges.join(
                replicas.repartition(self._tasks, "cell").hint("shuffle_hash"),
                ["cell", f"{end}_id"],
            )
        replicas = values.selectExpr(
            *prefixed_cols, f"explode(sequence(0L, shards - 1)) AS {end}_shard"
        )
        return edges.join(replicas, [f"{end}_id", f"{end}_shard"])

    def _fixed_plans(self) -> AbstractContextManager[None]:
        config = {
            # Skew is already handled and every step is the same size, so AQE replanning only adds overhead.
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(self._tasks),
            # Disable the timeout, since each broadcast waits for all preceding steps.
            "spark.sql.broadcastTimeout": "-1",
            # Let joins on cell and node id reuse the existing partitioning by cell.
            "spark.sql.requireAllClusterKeysForCoPartition": "false",
        }
        if not self._broadcast:
            # Otherwise Spark would size each step's values in isolation and broadcast them anyway.
            config["spark.sql.autoBroadcastJoinThreshold"] = "-1"
        return overridden(self._spark, config)


def _choose_task_count(spark: SparkSession, edges: int) -> int:
    """Use at most one task per core until those are full, since each task shuffles a partial sum for each target."""
    active_cores = min(
        edges // _EDGES_PER_TASK + 2, spark.sparkContext.defaultParallelism
    )
    return min(
        get_parallelism(spark), max(active_cores, edges // _MAX_EDGES_PER_TASK + 1)
    )


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, of the minimum-norm combination of vectors with this Gram matrix."""
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-10 * np.eye(len(norms)), 1 / norms) / norms
    return weights / weights.sum()
