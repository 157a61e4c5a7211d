"""Learn card embeddings from co-occurrence in decks, and use them to recommend substitutes.

The embeddings factorize the positive pointwise mutual information (PPMI) of card pairs, which is what skip-gram
models approximate (Levy and Goldberg, 2014). Pair counts, vectors and scores are all DataFrames. The columns
of the PPMI matrix are bucketed into a fixed number of contexts, so only their Gram matrix is factorized
outside Spark, and its size is independent of both the battle log and the catalog.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, to_json

from ladderlens.functions.codes import CODE_WIDTH
from ladderlens.functions.columns import json_literal, aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.operators.ranking import top_n_per_group
from ladderlens.operators.subsets import held_subsets
from ladderlens.operators.totals import roll_up
from ladderlens.plans.dataset import Dataset
from ladderlens.session import register_pickle_by_value, get_parallelism
from ladderlens.storage.scratch import stage, stage_with_metrics

register_pickle_by_value(__name__)

_CONTEXT_DIMENSIONS = 256


def card_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's embedding, serialized as JSON, and its best substitutes."""
    dataset = Dataset(spark, data_dir)
    substitutes = find_substitutes(dataset.eligible_sides(), dataset.table("cards"))
    return substitutes.withColumn("vector", to_json("vector"))


def find_substitutes(
    sides: DataFrame, cards: DataFrame, dimensions: int = 16, top_n: int = 5
) -> DataFrame:
    """Return the top substitutes for each played catalog card, along with the card's unit ``vector``.

    Complementary cards have similar contexts just as substitutes do, but appear in the *same* deck. The
    ``score`` is therefore the cosine ``similarity`` discounted by ``overlap``: the fraction of the rarer card's
    uses that include the other card. Each deck is counted once per player, so no single account dominates.
    """
    catalog = cards.filter("kind <> 'tower'").select("code", "name")
    pairs = stage(_count_cooccurrences(sides, catalog))
    embeddings = stage(_compute_embeddings(pairs, dimensions).join(catalog, "code"))
    # Score each card against the whole catalog, one hash bucket per task. The catalog does not grow with the log.
    num_buckets = get_parallelism(sides.sparkSession)
    queries = embeddings.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS share"
    )
    candidates = embeddings.selectExpr(
        "struct(*) AS other",
        "code AS partner",
        f"pmod(hash(code), {num_buckets}) AS share",
    )
    scored = (
        queries.join(candidates, "share")
        .filter("code <> partner")
        .join(pairs, ["code", "partner"], "left")
        .selectExpr(
            *(
                "code",
                "name",
                "vector",
                "partner AS substitute",
                "other.name AS substitute_name",
            ),
            f"{_dot_product_sql('vector', 'other.vector')} AS similarity",
            "nvl(count, 0) / least(uses, other.uses) AS overlap",
        )
        .selectExpr("*", "similarity * (1 - overlap) AS score")
    )
    return top_n_per_group(
        scored, ["code"], [F.round("score", 9).desc(), "substitute"], top_n
    ).selectExpr(
        "code",
        "name",
        "transform(vector, x -> round(x, 6)) AS vector",
        "rank",
        *scored.columns[3:],
    )


def _count_cooccurrences(sides: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count co-occurrences of each catalog ``code`` and ``partner``. A self-pair holds the card's usage count."""
    decks = sides.groupBy("deck_id").agg(*aliased_exprs(count="count(DISTINCT utag)"))
    left = f"left(id, {CODE_WIDTH})"
    right = f"right(id, {CODE_WIDTH})"
    symmetric_pairs_sql = f"inline(array_distinct(array(({left}, {right}), ({right}, {left})))) AS (code, partner)"
    pairs = roll_up(held_subsets(decks, "deck_id", (1, 2)), ["id"]).selectExpr(
        symmetric_pairs_sql, "count"
    )
    for join_key in ("code", "partner"):
        pairs = join_lookup(
            pairs, catalog.select("code").toDF(join_key), [join_key], "semi"
        )
    return pairs


def _compute_embeddings(pairs: DataFrame, dimensions: int) -> DataFrame:
    """Compute each card's usage count, ``uses``, and its L2-normalized embedding, ``vector``."""
    totals = pairs.groupBy("code").agg(
        *aliased_exprs(uses="max(count)", company="sum(count) - max(count)")
    )
    ranked = (
        prepare_ordered_scan(totals, [], [desc("uses"), "code"])
        .scan(place=running_row_number())
        .rows
    )
    totals, metrics = stage_with_metrics(ranked, company="greatest(sum(company), 1)")
    contexts = totals.select(
        *aliased_exprs(
            partner="code",
            partner_company="company",
            context=f"int(place % {_CONTEXT_DIMENSIONS})",
        )
    )
    expected_count_sql = f"double(company) * partner_company / {metrics['company']}"
    # Add-one smoothing of both counts keeps a chance co-occurrence of two rare cards from looking significant.
    ppmi_sql = f"if(code = partner, 0, greatest(ln((count + 1) / ({expected_count_sql} + 1)), 0))"
    ppmi_rows = stage(
        pairs.join(totals, "code")
        .join(contexts, "partner")
        .groupBy("code", "uses", "context")
        .agg(*aliased_exprs(value=f"sum({ppmi_sql})"))
        .groupBy("code", "uses")
        .agg(
            *aliased_exprs(
                given="map_from_entries(collect_list(struct(context, value)))"
            )
        )
        .selectExpr(
            "code",
            "uses",
            f"transform(sequence(0, {_CONTEXT_DIMENSIONS - 1}), each -> nvl(given[each], 0)) AS row",
        )
    )
    return (
        ppmi_rows.withColumn(
            "axes",
            json_literal(
                _compute_svd_projection(ppmi_rows, dimensions).tolist(),
                "array<array<double>>",
            ),
        )
        .selectExpr(
            "code",
            "uses",
            f"transform(axes, axis -> {_dot_product_sql('row', 'axis')}) AS vector",
        )
        .selectExpr(
            "*",
            f"greatest(sqrt({_dot_product_sql('vector', 'vector')}), 1e-9) AS length",
        )
        .selectExpr("code", "uses", "transform(vector, x -> x / length) AS vector")
    )


def _compute_svd_projection(ppmi_rows: DataFrame, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors, each divided by the square root of its singular value."""
    entries = (
        ppmi_rows.select("row")
        .mapInArrow(_compute_gram_entries, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.bincount(
        entries[0].to_numpy(), entries[1].to_numpy(), _CONTEXT_DIMENSIONS**2
    ).reshape(_CONTEXT_DIMENSIONS, _CONTEXT_DIMENSIONS)
    _, eigenvalues, components = np.linalg.svd(gram, hermitian=True)
    scales = (
        np.where(components.sum(axis=1) < 0, -1, 1)
        * (eigenvalues > 1e-9)
        / np.maximum(eigenvalues, 1e-9) ** 0.25
    )
    return (components * scales[:, None])[:dimensions]


def _compute_gram_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = batch["row"].flatten().to_numpy().reshape(-1, _CONTEXT_DIMENSIONS)
        gram = (matrix.T @ matrix).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(gram), "value": gram[gram != 0]})


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"
