"""Size-bounded training samples. Models are fitted on a sample and then applied to every row."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length, row_number, xxhash64

from ladderlens.operators.joins import join_lookup
from ladderlens.storage.scratch import stage

# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_SHARE = 1 / 16
_TEXTS_PER_TASK = 1000
_EXPECTED_POSITION_SQL = "count * (draw / pow(2, 64) + 0.5)"


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    rows_per_label: int | None = None,
) -> pa.Table:
    """Sample the ``text`` and ``label`` of up to ``max_rows`` documents totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. Documents are sampled
    in order of their hashed id, so the result does not depend on partitioning. If ``rows_per_label`` is set, the
    sample is stratified with up to roughly that many rows per label, which keeps rare labels represented.
    Texts larger than 1/16 of ``max_bytes`` are excluded.
    """
    candidates = (
        labels.select("doc_id", "label").dropna().withColumn("draw", xxhash64("doc_id"))
    )
    order = ["draw", "label"]
    if rows_per_label:
        # Estimate each row's rank within its label from its hash and the label count, to avoid a single-task sort.
        counts = candidates.groupBy("label").count()
        ranked = join_lookup(candidates, counts, ["label"], counts=counts).withColumn(
            "turn", expr(_EXPECTED_POSITION_SQL)
        )
        candidates = ranked.filter(col("turn") <= rows_per_label)
        order = ["turn", *order]
    sampled_labels = broadcast(candidates.orderBy(*order).limit(max_rows))
    texts = docs.selectExpr("doc_id", "binary(nvl(string(text), '')) AS text").join(
        sampled_labels, "doc_id"
    )
    eligible_texts = texts.filter(length("text") <= max_bytes * _MAX_SHARE)
    return _take_within_limits(eligible_texts, order, max_rows, max_bytes).select(
        ["text", "label"]
    )


def _take_within_limits(
    texts: DataFrame, order: Sequence[str], max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect the first rows in ``order`` within both limits, selecting on sizes so no other text is collected."""
    metadata_exprs = (
        "length(text) AS size",
        "xxhash64(text) AS digest",
        "monotonically_increasing_id() AS serial",
    )
    staged = stage(
        texts.repartition(max_rows // _TEXTS_PER_TASK + 1).selectExpr(
            "*", *metadata_exprs
        )
    )
    order = [*order, "digest", "serial"]
    top_rows = staged.select(*order, "size").orderBy(*order).limit(max_rows)
    running_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = top_rows.select(
        "serial",
        row_number().over(running_window).alias("place"),
        F.sum("size").over(running_window).alias("bytes"),
    )
    return (
        staged.join(
            broadcast(running_totals.filter(col("bytes") <= max_bytes)), "serial"
        )
        .toArrow()
        .sort_by("place")
    )
