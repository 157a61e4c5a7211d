"""Measure a job's data movement from its physical plan metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass
class DataMovementMetrics:
    """Running totals of ``rows`` shuffled or written, bytes shuffled, and rows broadcast through the driver."""

    rows: int = 0
    shuffled_bytes: int = 0
    broadcast_rows: int = 0

    def add(self, df: DataFrame) -> DataFrame:
        """Execute ``df``, add its metrics to the totals, and return it. The plan must not use adaptive query execution."""
        plan_nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
        self.rows += plan_nodes[0].execute().count()
        while plan_nodes:
            node = plan_nodes.pop()
            plan_nodes += map(node.children().apply, range(node.children().size()))
            if node.nodeName() == "Exchange":
                self.rows += node.longMetric("shuffleRecordsWritten").value()
                self.shuffled_bytes += node.longMetric("dataSize").value()
            elif node.nodeName() == "BroadcastExchange":
                self.broadcast_rows += node.longMetric("numOutputRows").value()
        return df
