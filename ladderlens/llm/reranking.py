"""Executor-side helpers for `neighbours`: search a region's trees and rerank candidates by exact inner product."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladderlens.llm.forest import RandomProjectionForest, lift_to_unit_sphere

TOP_K_SCHEMA = "query_id bigint, id bigint, score double"


class Region:
    """A searchable, in-memory region of a `VectorIndex`."""

    def __init__(self, rows: pa.Table, width: int, longest: float) -> None:
        rows = rows.sort_by("id")
        (serialized_forest,) = rows["forest"].drop_null().to_pylist()
        self._ids = rows["id"].to_numpy()
        self._vectors = to_padded_matrix(rows["vector"], width)
        self._width = width
        self._search = RandomProjectionForest.from_bytes(serialized_forest).searcher(
            lift_to_unit_sphere(self._vectors, longest)
        )

    def candidates(self, query: np.ndarray, leaves: int, k: int) -> np.ndarray:
        """Return the distinct row indices in the first ``leaves`` leaves, visiting more if needed to reach ``k``."""
        leaf_iter = self._search(query)
        is_candidate = np.zeros(len(self._ids), bool)
        is_candidate[np.concatenate(list(islice(leaf_iter, leaves)))] = True
        while np.count_nonzero(is_candidate) < min(k, len(self._ids)):
            is_candidate[next(leaf_iter)] = True
        return np.flatnonzero(is_candidate)

    def answer(self, queries: pa.Table, leaves: int, k: int) -> pa.Table:
        """Return the top ``k`` `candidates` for each query, with schema `TOP_K_SCHEMA`."""
        query_matrix = to_padded_matrix(queries["vector"], self._width)
        query_candidates = (
            (query, self.candidates(query, leaves, k)) for query in query_matrix
        )
        return _to_results_table(
            queries,
            (
                _top_k_by_inner_product(
                    query, self._vectors[indices], self._ids[indices], k
                )
                for query, indices in query_candidates
            ),
        )

    def leaves_needed(self, queries: pa.Table) -> pa.Table:
        """For each of a query's ``wanted`` ids, return how many ``leaves`` must be visited to retrieve it."""
        records = []
        for query, query_row in zip(
            to_padded_matrix(queries["vector"], self._width),
            queries.to_pylist(),
            strict=True,
        ):
            missing = set(np.searchsorted(self._ids, query_row["wanted"]).tolist())
            leaf_iter = enumerate(self._search(query), start=1)
            while missing:
                num_leaves, members = next(leaf_iter)
                retrieved = missing.intersection(members.tolist())
                records += [
                    {
                        "query_id": query_row["id"],
                        "region": query_row["region"],
                        "leaves": num_leaves,
                    }
                ] * len(retrieved)
                missing -= retrieved
        return pa.Table.from_pylist(records)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per list, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def brute_force_top_k(
    queries: pa.Table, rows: pa.RecordBatch, k: int, width: int
) -> pa.Table:
    """Return the exact top ``k`` of all rows for each query, with schema `TOP_K_SCHEMA`."""
    vectors = to_padded_matrix(rows["vector"], width)
    ids = rows["id"].to_numpy()
    return _to_results_table(
        queries,
        (
            _top_k_by_inner_product(query, vectors, ids, k)
            for query in to_padded_matrix(queries["vector"], width)
        ),
    )


def _top_k_by_inner_product(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the ``k`` vectors with the largest inner products.

    Rounding in a matrix product varies with row position, so it is used only to build a shortlist. Final scores
    are summed sequentially, which makes them independent of which other rows were candidates.
    """
    if len(ids) > k:
        approx_scores = vectors @ query
        is_shortlisted = (
            approx_scores
            >= np.partition(approx_scores, -k)[-k] - 1e-9 * np.abs(approx_scores).max()
        )
        vectors = vectors[is_shortlisted]
        ids = ids[is_shortlisted]
    scores = np.cumsum(vectors * query, axis=1)[:, -1]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _to_results_table(
    queries: pa.Table, results: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    ids, scores = zip(*results, strict=True)
    query_ids = queries["id"].to_numpy().repeat(list(map(len, ids)))
    return pa.table(
        {
            "query_id": query_ids,
            "id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
