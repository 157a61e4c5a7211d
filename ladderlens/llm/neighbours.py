"""Approximate nearest neighbour search by inner product, using a random projection forest.

The forest is built on all rows, so its depth scales with the table and its leaves stay small. All trees share
their top levels, the *region tree*, whose median splits are computed by Spark and partition the vectors into
*regions* that fit in one task. Below those levels the trees are independent and are built by each region's task.

A query probes its highest-priority regions. In each, it pops leaves from a priority queue shared by all trees
and reranks the deduplicated candidates by exact inner product. Each vector is stored in one region, regardless
of the number of trees. The numbers of regions and leaves to probe are tuned by comparing a sample of queries
against a brute-force search over all rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, desc, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderlens.functions.columns import aliased_exprs
from ladderlens.llm.forest import (
    RandomProjectionForest,
    RegionTree,
    compute_tree_depth,
    lift_to_unit_sphere,
)
from ladderlens.llm.reranking import (
    TOP_K_SCHEMA,
    Region,
    to_padded_matrix,
    brute_force_top_k,
)
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ranking import top_n_per_group
from ladderlens.session import get_parallelism
from ladderlens.storage.scratch import stage, stage_with_metrics

# The region tree and region sizes are sent to every task; this limit caps them at 64 MiB. With the default
# region size it covers 68 billion vectors, beyond which regions get larger.
_MAX_REGION_TREE_DEPTH = 22
_DIGEST_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class VectorIndex:
    """A random projection forest index over a table of vectors.

    Attributes:
        rows: Each distinct ``vector`` with its minimum ``id`` and ``region``. One row per region stores the ``forest``.
        copies: Maps the ``id`` of each duplicated vector to the ``vec_id`` of every row with that vector.
        trunk: The region tree, which routes vectors and queries to regions.
        region_sizes: The number of vectors in each region.
        width: The vector dimension.
        longest: The maximum L2 norm of the indexed vectors.
    """

    rows: DataFrame
    copies: DataFrame
    trunk: RegionTree
    region_sizes: np.ndarray
    width: int
    longest: float


class SearchParams(NamedTuple):
    """The number of regions to probe per query, the number of leaves per region, and the measured recall."""

    regions: int
    leaves: int
    recall: float


def build_index(
    vectors: DataFrame, trees: int = 16, leaf_size: int = 48, region_size: int = 16_384
) -> VectorIndex:
    """Index a table of ``vec_id`` and ``embedding``, partitioned into regions of up to about ``region_size`` vectors.

    Each leaf holds at most ``leaf_size`` vectors. Identical vectors are deduplicated, so they cannot skew regions
    or leaves. Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite
    element. Shorter vectors are zero-padded. For duplicate ids, the lexicographically smallest vector is used.
    """
    if trees < 1 or leaf_size < 2 or region_size < 1:
        raise ValueError(
            "trees and region_size must be positive, and leaf_size at least 2"
        )
    valid_df = stage(
        _clean_vectors(vectors).selectExpr(
            "*", "xxhash64(0, vector) AS high", "xxhash64(1, vector) AS low"
        )
    )
    distinct_df, metrics = stage_with_metrics(
        valid_df.groupBy(*_DIGEST_COLUMNS).agg(
            *aliased_exprs(id="min(id)", vector="first(vector)", count="count(*)")
        ),
        count="count(*)",
        width="nvl(max(size(vector)), 1)",
        longest="nvl(max(aggregate(vector, 0D, (so_far, x) -> hypot(so_far, x))), 1D)",
    )
    dim = metrics["width"]
    max_norm = metrics["longest"]
    duplicated_df = distinct_df.where("count > 1").select(*_DIGEST_COLUMNS, "id")
    copies_df = join_lookup(
        valid_df.selectExpr(*_DIGEST_COLUMNS, "id AS vec_id"),
        duplicated_df,
        _DIGEST_COLUMNS,
        counts=distinct_df,
    ).drop(*_DIGEST_COLUMNS)

    def build_region_forest(region: pa.Table) -> pa.Table:
        region = region.sort_by("id")
        forest = RandomProjectionForest.grow(
            lift_to_unit_sphere(to_padded_matrix(region["vector"], dim), max_norm),
            trees,
            leaf_size,
        )
        return region.append_column(
            "forest", pa.array([forest.to_bytes(), *[None] * (len(region) - 1)])
        )

    depth = min(
        compute_tree_depth(metrics["count"], region_size), _MAX_REGION_TREE_DEPTH
    )
    region_tree, assigned_df = _build_region_tree(
        distinct_df.select("id", "vector"), depth, dim, max_norm
    )
    by_region = assigned_df.repartition(
        min(get_parallelism(vectors.sparkSession), 4 * 2**depth), "region"
    ).groupBy("region")
    index_df = stage(
        by_region.applyInArrow(
            build_region_forest,
            StructType(list(assigned_df.schema)).add("forest", "binary"),
        )
    )
    counts = index_df.groupBy("region").count().toArrow()
    region_sizes = np.zeros(2**depth, np.int64)
    region_sizes[counts["region"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(index_df, copies_df, region_tree, region_sizes, dim, max_norm)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    block_size: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query, excluding the query's own id.

    ``queries`` has ``vec_id`` and ``embedding`` columns and is cleaned as in `build_index`. Returns ``query_id``,
    a one-based ``rank``, ``vec_id`` and the exact ``score``; ties are broken by the smaller id. A query gets fewer
    than ``k`` rows only if the index has fewer, and the result is empty if either input is. All queries use the
    parameters that `tune_search` selects for ``recall``. A region is replicated once per ``block_size`` queries
    that probe it.
    """
    region_tree = index.trunk
    region_sizes = index.region_sizes
    dim = index.width
    queries = stage(
        _clean_vectors(queries.withColumn("embedding", F.slice("embedding", 1, dim)))
    )
    num_regions, num_leaves, _ = tune_search(index, queries, k, recall)

    def route_queries(vectors: pa.Array) -> pa.Array:
        region_ids = [
            _choose_regions(region_tree.search(query), region_sizes, num_regions, k + 1)
            for query in to_padded_matrix(vectors, dim)
        ]
        return pa.array(region_ids, pa.list_(pa.int64()))

    routed_df = stage(
        queries.withColumn(
            "regions", arrow_udf(route_queries, "array<bigint>")("vector")
        )
    )
    probes_df = routed_df.selectExpr("id", "vector", "explode(regions) AS region")
    # Fetch k + 1 candidates, since the query's own vector is likely to be one of them.
    candidates_df = _apply_by_region(
        index,
        probes_df,
        partial(Region.answer, leaves=num_leaves, k=k + 1),
        TOP_K_SCHEMA,
        block_size,
    )
    first_copies_df = top_n_per_group(index.copies, ["id"], ["vec_id"], k + 1).drop(
        "rank"
    )
    expanded_df = join_lookup(
        _top_k_per_query(candidates_df, "id", k + 1).drop("rank"),
        first_copies_df,
        ["id"],
        "left",
    )
    neighbours_df = expanded_df.withColumn("vec_id", coalesce("vec_id", "id")).where(
        "vec_id <> query_id"
    )
    return _top_k_per_query(neighbours_df, "vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def tune_search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    max_queries: int = 256,
) -> SearchParams:
    """Find search parameters that reach the target ``recall``, with up to half the misses due to unprobed regions.

    Recall is measured on a sample of at most ``max_queries`` rows of ``id`` and ``vector``. The ground truth
    comes from one brute-force scan of the whole index.
    """
    sample_df = stage(
        queries.select("id", "vector").orderBy(xxhash64("id")).limit(max_queries)
    )
    dim = index.width
    sample = sample_df.toArrow()

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                brute_force_top_k(sample, batch, k + 1, dim).to_batches()
                if len(sample)
                else ()
            )

    scored_df = index.rows.select("id", "vector").mapInArrow(
        brute_force_search, TOP_K_SCHEMA
    )
    ground_truth_df = _top_k_per_query(scored_df.where("id <> query_id"), "id", k)
    neighbour_regions_df = index.rows.select("id", "region").join(
        broadcast(ground_truth_df), "id"
    )
    targets_df = neighbour_regions_df.groupBy("query_id", "region").agg(
        *aliased_exprs(wanted="collect_list(id)")
    )
    probes_df = stage(
        targets_df.withColumnRenamed("query_id", "id").join(broadcast(sample_df), "id")
    )
    schema = "query_id bigint, region bigint, leaves bigint"
    leaves_needed = defaultdict(lambda: defaultdict(list))
    for query_id, region, num_leaves in _apply_by_region(
        index, probes_df, Region.leaves_needed, schema, max_queries
    ).collect():
        leaves_needed[query_id][region].append(num_leaves)

    search_costs = []
    for query_id, query in zip(
        sample["id"].to_pylist(), to_padded_matrix(sample["vector"], dim), strict=True
    ):
        ranked_regions = enumerate(index.trunk.search(query), start=1)
        while leaves_needed[query_id]:
            region_rank, region = next(ranked_regions)
            search_costs += [
                (region_rank, num_leaves)
                for num_leaves in leaves_needed[query_id].pop(region, ())
            ]
    return (
        _min_search_params(*np.transpose(search_costs), recall)
        if search_costs
        else SearchParams(1, 1, 1.0)
    )


def _min_search_params(
    regions_needed: np.ndarray, leaves_needed: np.ndarray, recall: float
) -> SearchParams:
    num_regions = np.quantile(regions_needed, (1 + recall) / 2, method="inverted_cdf")
    leaves_needed = np.where(
        regions_needed <= num_regions, leaves_needed, np.iinfo(np.int64).max
    )
    num_leaves = np.quantile(leaves_needed, recall, method="inverted_cdf")
    return SearchParams(
        int(num_regions), int(num_leaves), float((leaves_needed <= num_leaves).mean())
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid_sql = "forall(embedding, x -> nvl(abs(x) < double('inf'), false)) AND exists(embedding, x -> x <> 0)"
    valid_df = vectors.where(f"vec_id IS NOT NULL AND {is_valid_sql}")
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def _build_region_tree(
    vectors_df: DataFrame, depth: int, dim: int, max_norm: float
) -> tuple[RegionTree, DataFrame]:
    """Split each node at the approximate median projection of all its rows, and assign each row a ``region``."""
    normals = np.random.default_rng(0).normal(size=(depth, dim + 1))
    region_tree = RegionTree(
        normals / np.linalg.norm(normals, axis=1, keepdims=True), np.zeros(2**depth)
    )

    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(
                lift_to_unit_sphere(to_padded_matrix(vectors, dim), max_norm)
                @ region_tree.normals.T
            ),
            pa.list_(pa.float64()),
        )

    def node_at_level(level: int) -> Column:
        def descend(projections: pa.Array) -> pa.Array:
            return pa.array(
                region_tree.descend(to_padded_matrix(projections, depth), level)
            )

        return arrow_udf(descend, "bigint")("heights").alias("node")

    projected_df = stage(
        vectors_df.withColumn("heights", arrow_udf(project, "array<double>")("vector"))
    )
    for level in range(depth):
        level_df = projected_df.select(
            node_at_level(level), col("heights")[level].alias("height")
        )
        medians = (
            level_df.groupBy("node")
            .agg(*aliased_exprs(cut="percentile_approx(height, 0.5, 1000)"))
            .toArrow()
        )
        region_tree.cuts[medians["node"].to_numpy()] = medians["cut"].to_numpy()
    return region_tree, projected_df.select(
        "id", "vector", (node_at_level(depth) - 2**depth).alias("region")
    )


def _choose_regions(
    ranked_regions: Iterator[int],
    region_sizes: np.ndarray,
    min_regions: int,
    min_rows: int,
) -> list[int]:
    """Return the top ``min_regions`` regions, adding more until they contain at least ``min_rows`` rows."""
    selected, row_count = [], 0
    for region in ranked_regions:
        selected.append(region)
        row_count += region_sizes.item(region)
        if len(selected) >= min_regions and row_count >= min_rows:
            break
    return selected


def _apply_by_region(
    index: VectorIndex,
    probes_df: DataFrame,
    func: Callable[[Region, pa.Table], pa.Table],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``func`` to each region and each block of its probes. Regions without probes are not shuffled."""
    dim = index.width
    max_norm = index.longest
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def apply_to_cogroup(probes: pa.Table, region_rows: pa.Table) -> pa.Table:
        return (
            func(Region(region_rows, dim, max_norm), probes)
            if len(probes) and len(region_rows)
            else empty_result
        )

    # There is at most one row per region, which bounds the broadcast size.
    block_counts_df, metrics = stage_with_metrics(
        probes_df.groupBy("region").agg(
            *aliased_exprs(blocks=f"int(ceil(count(*) / {block_size}))")
        ),
        total="nvl(sum(blocks), 1)",
    )
    num_partitions = min(get_parallelism(probes_df.sparkSession), 4 * metrics["total"])
    grouped_probes, grouped_index = (
        df.join(broadcast(block_counts_df), "region")
        .selectExpr(
            *(f"{name} AS {name}" for name in df.columns), f"{block_sql} AS block"
        )
        .repartition(num_partitions, "region", "block")
        .groupBy("region", "block")
        for df, block_sql in (
            (probes_df, "pmod(hash(id), blocks)"),
            (index.rows, "explode(sequence(0, blocks - 1))"),
        )
    )
    return grouped_probes.cogroup(grouped_index).applyInArrow(apply_to_cogroup, schema)


def _top_k_per_query(candidates_df: DataFrame, tiebreak_col: str, k: int) -> DataFrame:
    return top_n_per_group(
        candidates_df, ["query_id"], [desc("score"), tiebreak_col], k
    )
