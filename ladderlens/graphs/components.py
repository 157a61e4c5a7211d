"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges always point
from a ``child`` to a smaller ``parent``. Each iteration contracts the components within each partition,
then reattaches each node's children to its minimum parent, until every component is a star.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ladderlens.functions.columns import aliased_exprs
from ladderlens.graphs.propagation import get_edges_per_shard
from ladderlens.operators.joins import join_lookup
from ladderlens.storage.scratch import stage, stage_with_metrics

_SHARDS_PER_TASK = 8


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's minimum node."""
    edges = edges.selectExpr(
        f"greatest({source_col}, {target_col}) AS child",
        f"least({source_col}, {target_col}) AS parent",
    )
    edges, metrics = stage_with_metrics(
        edges.filter("child <> parent"), edges="count(*)"
    )
    # Larger partitions contract more edges locally and need fewer iterations. The edge count never grows.
    num_partitions = (
        metrics["edges"] // (_SHARDS_PER_TASK * get_edges_per_shard(edges.sparkSession))
        + 1
    )
    while True:
        # Also contract before the shuffle, so that even a high-degree node has only one edge per partition.
        edges = stage(
            _contract_local_components(
                _contract_local_components(edges.coalesce(num_partitions)).repartition(
                    num_partitions, "child"
                )
            )
        )
        nodes, metrics = stage_with_metrics(
            edges.selectExpr("stack(2, child, parent, parent, NULL) AS (node, parent)")
            .groupBy("node")
            .agg(
                *aliased_exprs(
                    lowest="min(parent)",
                    highest="max(parent)",
                    has_children="bool_or(parent IS NULL)",
                )
            ),
            unsettled="count_if(lowest < highest OR (has_children AND lowest IS NOT NULL))",
        )
        if not metrics["unsettled"]:
            return nodes.selectExpr("node", "coalesce(lowest, node) AS component")
        grandparents = nodes.filter("has_children AND lowest IS NOT NULL").selectExpr(
            "node AS parent", "lowest"
        )
        edges = join_lookup(edges, grandparents, ["parent"], "left").selectExpr(
            "child", "coalesce(lowest, parent) AS parent"
        )


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Replace each partition-local component with a star rooted at its minimum node."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract_partition(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        nodes = (
            pa.chunked_array(table["child"].chunks + table["parent"].chunks)
            .unique()
            .sort()
        )
        child, parent = (
            pc.index_in(table[endpoint], nodes).to_numpy()
            for endpoint in ("child", "parent")
        )
        root = np.arange(len(nodes))
        while (root[child] != root[parent]).any():
            np.minimum.at(
                root,
                np.maximum(root[child], root[parent]),
                np.minimum(root[child], root[parent]),
            )
            while (root[root] != root).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"child": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
        )

    return edges.mapInArrow(contract_partition, edges.schema)
