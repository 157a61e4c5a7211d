"""Logistic regression on feature differences between two sides, fitted with block-diagonal Newton steps.

Cards that are played together make the loss ill-conditioned, so gradient methods need hundreds of
passes over the battles. Here each pass also aggregates the Hessian entries of co-occurring features.
Features are ranked by frequency and partitioned into blocks, and each block's step is solved in one task. The
game's real cards all fall in the first block, so the fit takes about six passes. Weights stay in a DataFrame,
so the fit scales to any number of unknown codes in the log.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import broadcast_if_small, join_lookup
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.session import register_pickle_by_value
from ladderlens.storage.scratch import stage, stage_with_metrics

register_pickle_by_value(__name__)

_TOLERANCE = 1e-9
# Sentinel values for the second feature index (``other``) that mark gradient and loss rows in the sums table.
_GRADIENT, _LOSS = -1, -2
_BATCH_SCHEMA = "features array<string>, uses array<bigint>, labels binary, cells binary, values binary"
_WEIGHTS_SCHEMA = (
    "feature string, uses bigint, place bigint, weight double, step double, loss double"
)


def fit_logistic_regression(
    examples: DataFrame, numbers: Sequence[str], penalty: float, block_size: int = 512
) -> DataFrame:
    """Minimize the total logistic loss plus ``penalty`` times the sum of squared weights.

    Features are the columns ``numbers`` and the tokens in the arrays ``own`` and ``opposing``. A token's
    value is 1 if it is only in ``own``, -1 if it is only in ``opposing``, and 0 otherwise. There is no intercept,
    so the model is symmetric between the two sides as long as the numeric features are also differences.

    Args:
        examples: Rows of ``label`` (0 or 1), ``own``, ``opposing`` and finite ``numbers``.
        numbers: The names of the numeric feature columns; at least one is required.
        penalty: The L2 regularization strength, which must be positive.
        block_size: The number of features solved per task. It affects only the number of passes.

    Returns:
        Each ``feature`` with its ``weight`` and ``uses``, the number of examples in which it is non-zero.
    """
    packed = examples.select("label", "own", "opposing", *numbers).mapInArrow(
        partial(_pack_sparse_batches, numbers), _BATCH_SCHEMA
    )
    batches = stage(packed.withColumn("batch", monotonically_increasing_id()))
    batch_features = batches.selectExpr(
        "batch", "posexplode(arrays_zip(features, uses)) AS (slot, listed)"
    ).selectExpr("batch", "slot", "listed.features AS feature", "listed.uses")
    # Break ties by first occurrence: rare features first seen together likely always co-occur, so keep them adjacent.
    features = batch_features.groupBy("feature").agg(
        *aliased_exprs(uses="sum(uses)", debut="min(struct(batch, slot))")
    )
    ranked = (
        prepare_ordered_scan(features, [], [desc("uses"), "debut"])
        .scan(place=running_row_number())
        .rows
    )
    weights = stage(
        ranked.selectExpr("feature", "uses", "place - 1 AS place", "0D AS weight")
    )
    best_loss, prev_max_step = np.inf, 0.0
    while True:
        new_weights, metrics = stage_with_metrics(
            _newton_step(
                batches, batch_features.drop("uses"), weights, penalty, block_size
            ),
            loss="nvl(sum(loss), 0)",
            longest="nvl(max(abs(step)), 0)",
        )
        if not np.isfinite(metrics["loss"]):
            raise ArithmeticError("the examples hold numbers that are not finite")
        if metrics["loss"] > best_loss * (1 + _TOLERANCE):
            weights = weights.withColumns(
                {"weight": expr("weight + step / 2"), "step": expr("step / 2")}
            )
            continue
        # Converged if, at the current rate of decay, the remaining steps sum to less than the tolerance.
        max_step = metrics["longest"]
        if max_step < _TOLERANCE or max_step**2 < _TOLERANCE * (
            prev_max_step - max_step
        ):
            return new_weights.select("feature", "uses", "weight")
        weights = new_weights
        best_loss = metrics["loss"]
        prev_max_step = max_step


def log_odds(
    examples: DataFrame, keys: Sequence[str], numbers: Sequence[str], weights: DataFrame
) -> DataFrame:
    """Return the ``log_odds`` of label 1 for each example, identified by ``keys``. Unseen tokens contribute 0."""
    feature_exprs = [
        "transform(array_except(own, opposing), token -> struct(token AS feature, 1D AS value))",
        "transform(array_except(opposing, own), token -> struct(token AS feature, -1D AS value))",
        *(
            f"array(struct('{name}' AS feature, double({name}) AS value))"
            for name in numbers
        ),
    ]
    entries = examples.selectExpr(*keys, f"inline(concat({', '.join(feature_exprs)}))")
    counts = weights.selectExpr("feature", "uses AS count")
    weighted_entries = join_lookup(
        entries, weights.select("feature", "weight"), ["feature"], "left", counts
    )
    return weighted_entries.groupBy(*keys).agg(
        *aliased_exprs(log_odds="nvl(sum(value * weight), 0)")
    )


def _newton_step(
    batches: DataFrame,
    batch_features: DataFrame,
    weights: DataFrame,
    penalty: float,
    block_size: int,
) -> DataFrame:
    """Return the weights after one Newton ``step``, with a ``loss`` column that sums to the loss before the step.

    Each batch is joined with only the weights it uses.
    """
    batch_weights = batch_features.join(weights, "feature").groupBy("batch")
    batch_weights = batch_weights.agg(
        *aliased_exprs(weights="sort_array(collect_list(struct(slot, place, weight)))")
    )
    sums = (
        batches.join(broadcast_if_small(batch_weights), "batch")
        .select("labels", "cells", "values", "weights.place", "weights.weight")
        .mapInArrow(
            partial(_compute_loss_and_derivatives, block_size),
            "one bigint, other bigint, value double",
        )
        .groupBy("one", "other")
        .agg(*aliased_exprs(value="sum(value)"))
    )
    blocks = weights.selectExpr("*", f"place div {block_size} AS block").groupBy(
        "block"
    )
    block_sums = sums.selectExpr("*", f"one div {block_size} AS block").groupBy("block")
    return blocks.cogroup(block_sums).applyInArrow(
        partial(_solve_block, penalty), _WEIGHTS_SCHEMA
    )


def _pack_sparse_batches(
    numbers: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of examples into one row that holds its features, labels and sparse design matrix."""
    for batch in batches:
        sides = batch["own"], batch["opposing"]
        rows = [pc.list_parent_indices(side).to_numpy() for side in sides]
        row_order = np.argsort(np.concatenate(rows), kind="stable")
        tokens = pc.unique(
            pa.concat_arrays([side.flatten() for side in sides]).take(row_order)
        )
        num_cols = len(tokens) + len(numbers)
        own, opposing = (
            rows[side] * num_cols
            + pc.index_in(sides[side].flatten(), tokens).to_numpy()
            for side in (0, 1)
        )
        flat_indices = [np.setdiff1d(own, opposing), np.setdiff1d(opposing, own)]
        values = [np.ones(len(flat_indices[0])), -np.ones(len(flat_indices[1]))]
        for col_index, name in enumerate(numbers, len(tokens)):
            column = batch[name].to_numpy()
            flat_indices.append(np.flatnonzero(column) * num_cols + col_index)
            values.append(column[column != 0])
        flat_indices = np.concatenate(flat_indices)
        yield pa.record_batch(
            {
                "features": [[*tokens.to_pylist(), *numbers]],
                "uses": [np.bincount(flat_indices % num_cols, minlength=num_cols)],
                "labels": [batch["label"].to_numpy().astype(np.int8).tobytes()],
                "cells": [flat_indices.tobytes()],
                "values": [np.concatenate(values).tobytes()],
            }
        )


def _compute_loss_and_derivatives(
    block_size: int, packed: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's loss, gradient and block-diagonal Hessian entries."""
    for batch in (row for record_batch in packed for row in record_batch.to_pylist()):
        feature_ids, labels = np.array(batch["place"]), np.frombuffer(
            batch["labels"], np.int8
        )
        rows, cols = np.divmod(
            np.frombuffer(batch["cells"], np.int64), len(feature_ids)
        )
        order = np.lexsort((feature_ids[cols], rows))
        rows = rows[order]
        cols = cols[order]
        values = np.frombuffer(batch["values"])[order]
        margins = np.bincount(
            rows, values * np.array(batch["weight"])[cols], len(labels)
        )
        probs = (1 + np.tanh(margins / 2)) / 2
        yield _to_sums_batch(
            feature_ids[:1],
            _LOSS,
            (np.logaddexp(0, margins) - labels * margins).sum(keepdims=True),
        )
        yield _to_sums_batch(
            feature_ids,
            _GRADIENT,
            np.bincount(cols, values * (probs - labels)[rows], len(feature_ids)),
        )

        is_run_start = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(feature_ids[cols] // block_size, prepend=-1) != 0
        )
        # All blocks update at once, so scale each example's curvature by its block count to prevent overshooting.
        hessian_weights = (
            probs * (1 - probs) * np.bincount(rows[is_run_start], minlength=len(labels))
        )
        left, right = _pairs_within_runs(np.cumsum(is_run_start))
        pairs = pc.dictionary_encode(cols[left] * len(feature_ids) + cols[right])
        hessian = np.bincount(
            pairs.indices, values[left] * values[right] * hessian_weights[rows[left]]
        )
        yield _to_sums_batch(
            *(
                feature_ids[col]
                for col in np.divmod(pairs.dictionary.to_numpy(), len(feature_ids))
            ),
            hessian,
        )


def _pairs_within_runs(run_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``i <= j`` that belong to the same run."""
    positions = np.arange(len(run_ids))
    counts = np.searchsorted(run_ids, run_ids, "right") - positions
    left = np.repeat(positions, counts)
    return left, left + np.arange(len(left)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def _to_sums_batch(
    left_ids: np.ndarray, right_ids: np.ndarray | int, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "one": left_ids,
            "other": np.full(len(left_ids), right_ids),
            "value": values.astype(float),
        }
    )


def _solve_block(penalty: float, features: pa.Table, sums: pa.Table) -> pa.Table:
    features = features.sort_by("place")
    offset = features["place"][0].as_py()
    weights = features["weight"].to_numpy()
    left_ids, right_ids, values = (
        sums[name].to_numpy() for name in ("one", "other", "value")
    )
    gradient = (
        np.bincount(left_ids - offset, values * (right_ids == _GRADIENT), len(weights))
        + 2 * penalty * weights
    )
    hessian = np.zeros((len(weights), len(weights)))
    is_hessian_entry = right_ids >= 0
    indices = left_ids[is_hessian_entry] - offset, right_ids[is_hessian_entry] - offset
    hessian[indices] = hessian[indices[::-1]] = values[is_hessian_entry]
    step = np.linalg.solve(hessian + 2 * penalty * np.eye(len(weights)), gradient)
    loss = (
        np.bincount(left_ids - offset, values * (right_ids == _LOSS), len(weights))
        + penalty * weights**2
    )
    passthrough_columns = {
        name: features[name] for name in ("feature", "uses", "place")
    }
    return pa.table(
        {**passthrough_columns, "weight": weights - step, "step": step, "loss": loss}
    )
