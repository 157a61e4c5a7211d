"""Near-duplicate detection using SimHash fingerprints, with no false negatives within the Hamming radius.

Candidate pairs come from the covering masks in Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
Each hash table ignores some *free* bits of the fingerprint, and any set of up to ``radius`` bits is free in at least
one table, so two fingerprints within the radius always share a bucket. Members of an oversized bucket differ only
in its free bits, so the bucket is split further using covering masks over just those bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, struct
from xxhash import xxh64_intdigest

from ladderlens.functions.columns import json_literal, aliased_exprs
from ladderlens.graphs.components import connected_components
from ladderlens.llm.frames import (
    DOC_KEYS,
    annotation_column,
    wrap_with_keys,
    unwrap_rows,
    rebatch_by_group,
)
from ladderlens.llm.texts import (
    NON_SPACE,
    TextBatch,
    sizes_to_offsets,
    spans_to_positions,
)
from ladderlens.operators.joins import broadcast_if_small, join_lookup
from ladderlens.session import get_parallelism
from ladderlens.storage.scratch import stage, stage_with_metrics

_SEED = 42
_ALL_BITS = -1


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, bucket_size: int = 512
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Texts are split on ASCII whitespace and A-Z are lowercased. A fingerprint bit is set if it is set in more than
    half of the XXH64 hashes of the text's ``shingle``-word shingles; a shorter text is a single shingle.
    Fingerprints within Hamming distance ``radius`` are linked, and groups are the connected components.

    Null and blank texts have fingerprint 0 and are linked like any other. There is one output row per input row, so
    empty input gives empty output. A group whose ids are all null has a null ``component_id``. Long texts are hashed
    in overlapping segments, using less than 10x the text size in memory. ``bucket_size`` caps the number of
    fingerprints compared pairwise in a bucket; it affects the query plan but not the result.
    """
    return _assign_components(docs, shingle, radius, bucket_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, bucket_size: int = 512
) -> DataFrame:
    """Keep exactly one input row, with the minimum id, for each group from `find_near_duplicate_groups`."""
    members_df = _assign_components(docs, shingle, radius, bucket_size).filter(
        "component IS NOT NULL"
    )
    key_counts_df = stage(
        members_df.groupBy(
            "component", isnull("doc_id").alias("unnamed"), *DOC_KEYS
        ).count()
    )
    canonical_df = key_counts_df.groupBy("component").agg(
        F.min(struct("unnamed", *DOC_KEYS, "count")).alias("leader")
    )
    canonical_df = stage(canonical_df.select("leader.*"))
    keyed_df = wrap_with_keys(docs)
    duplicate_keys_df = key_counts_df.join(
        canonical_df.filter("count = 1"), DOC_KEYS, "anti"
    ).select(*DOC_KEYS)
    deduplicated_df = join_lookup(
        keyed_df, duplicate_keys_df, DOC_KEYS, "anti", key_counts_df
    )
    # The anti join removes every copy of a canonical row that has exact duplicates, so add one copy back.
    if not (repeated_df := canonical_df.filter("count > 1")).isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            join_lookup(
                keyed_df, repeated_df, DOC_KEYS, "semi", key_counts_df
            ).dropDuplicates(DOC_KEYS)
        )
    return unwrap_rows(deduplicated_df)


def compute_fingerprints(texts: TextBatch, shingle: int) -> np.ndarray:
    """Return the SimHash of each text as a signed 64-bit integer."""
    votes = np.zeros((64, len(texts)), np.int64)
    for segment in texts.stretches(NON_SPACE, after=shingle - 1):
        normalized, words = segment.texts.words(NON_SPACE)
        widths = np.minimum(words.counts, shingle)
        shingle_counts = np.where(
            widths > 0, np.minimum(words.counts - widths + 1, segment.own.stop), 0
        )
        first_words = spans_to_positions(words.offsets[:-1], shingle_counts)
        last_words = first_words + np.repeat(widths, shingle_counts) - 1
        bounds = zip(
            words.starts[first_words].tolist(),
            words.ends[last_words].tolist(),
            strict=True,
        )
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], _SEED) for start, end in bounds],
            np.uint64,
        )
        non_empty = np.flatnonzero(shingle_counts)
        hash_offsets = sizes_to_offsets(shingle_counts)[non_empty]
        for bit, bit_votes in enumerate(votes):
            bit_votes[non_empty] += (
                2 * np.add.reduceat((hashes.view(np.int64) >> bit) & 1, hash_offsets)
                - shingle_counts[non_empty]
            )
    return np.bitwise_or.reduce((votes > 0) << np.arange(64)[:, None])


def build_covering_masks(free_mask: int, radius: int) -> list[int]:
    """Return proper submasks of ``free_mask`` such that any ``radius`` of its bits are contained in one submask.

    Each bit is labelled with a binary vector of length ``radius + 1``, and each non-zero vector selects the
    bits whose label is orthogonal to it. Any ``radius`` labels have such an orthogonal vector in common. Unit
    vectors are assigned first so that no mask selects every bit. Masks are signed to match Spark's ``bigint``.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [
        1 << pos if pos < 63 else -(1 << 63)
        for pos in range(64)
        if free_mask >> pos & 1
    ]
    labelled_bits = list(zip(bits, cycle(vectors)))
    return sorted(
        {
            sum(
                bit
                for bit, label in labelled_bits
                if (label & vector).bit_count() % 2 == 0
            )
            for vector in vectors
        }
    )


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect distinct fingerprints just as all pairs within ``radius`` would."""
    if not 0 <= radius <= 8 or bucket_size < 2**radius:
        raise ValueError(
            "radius must be from 0 to 8, and bucket_size at least 2 ** radius"
        )
    spark = fingerprints_df.sparkSession
    bucket_keys = ["free", "fixed"]
    members_df, free_masks, bucketed_dfs = (
        fingerprints_df.selectExpr("fingerprint", f"{_ALL_BITS}L AS free"),
        [_ALL_BITS],
        [],
    )
    # This terminates: a bucket with f free bits has at most 2 ** f members, and each pass reduces f (by over half at radius 2).
    while free_masks:
        submasks = json_literal(
            {mask: build_covering_masks(mask, radius) for mask in free_masks},
            "map<string, array<bigint>>",
        )
        members_df = members_df.withColumn(
            "free", explode(submasks[col("free").cast("string")])
        )
        members_df = members_df.selectExpr(
            "free", "fingerprint & ~free AS fixed", "fingerprint"
        )
        counts_df = members_df.groupBy(*bucket_keys).count()
        oversized_df = counts_df.filter(f"count > {bucket_size}").select(*bucket_keys)
        staged_oversized_df, metrics = stage_with_metrics(
            oversized_df, frees="collect_set(free)"
        )
        free_masks = metrics["frees"]
        bucketed_dfs.append(
            join_lookup(members_df, staged_oversized_df, bucket_keys, "anti", counts_df)
            if free_masks
            else members_df
        )
        if free_masks:
            members_df = stage(
                join_lookup(
                    members_df, staged_oversized_df, bucket_keys, "semi", counts_df
                )
            )
    buckets_df = (
        reduce(DataFrame.unionByName, bucketed_dfs)
        .repartition(get_parallelism(spark), *bucket_keys)
        .sortWithinPartitions(*bucket_keys)
    )
    return buckets_df.mapInArrow(
        partial(_link_buckets, radius), "one bigint, other bigint"
    )


def _assign_components(
    docs: DataFrame, shingle: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return the `find_near_duplicate_groups` columns plus `DOC_KEYS` and ``component``, which is null for singletons."""
    annotation = annotation_column(
        "row.text",
        lambda texts: {"value": compute_fingerprints(texts, shingle)},
        "value bigint",
    )
    fingerprinted_df = stage(
        wrap_with_keys(docs).select(
            "row.doc_id", *DOC_KEYS, annotation["value"].alias("fingerprint")
        )
    )
    distinct_df = stage(
        fingerprinted_df.groupBy("fingerprint").agg(
            *aliased_exprs(least_id="min(doc_id)", count="count(*)")
        )
    )
    components_df = connected_components(
        link_fingerprints(distinct_df, radius, bucket_size), "one", "other"
    )
    duplicates_df = stage(
        distinct_df.join(
            broadcast_if_small(components_df.withColumnRenamed("node", "fingerprint")),
            "fingerprint",
            "left",
        )
        .filter("count > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "least_id", "nvl(component, fingerprint) AS component"
        )
    )
    component_ids_df = duplicates_df.groupBy("component").agg(
        *aliased_exprs(component_id="min(least_id)")
    )
    groups_df = join_lookup(
        duplicates_df.drop("least_id"), component_ids_df, ["component"]
    )
    assigned_df = join_lookup(
        fingerprinted_df, groups_df, ["fingerprint"], "left", distinct_df
    )
    return assigned_df.withColumn("component_id", coalesce("component_id", "doc_id"))


def _link_buckets(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare Hamming distances within each bucket and yield a spanning forest with at most one edge per member."""
    for batch, bucket_ids in rebatch_by_group(batches, ["free", "fixed"]):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        indices = np.arange(len(fingerprints))
        remaining_in_bucket = np.searchsorted(bucket_ids, bucket_ids, "right") - indices
        for offset in range(1, remaining_in_bucket.max()):
            indices = indices[remaining_in_bucket[indices] > offset]
            matches = indices[
                np.bitwise_count(
                    (fingerprints[indices] ^ fingerprints[indices + offset]).view(
                        np.uint64
                    )
                )
                <= radius
            ]
            while len(matches := matches[roots[matches] != roots[matches + offset]]):
                root_pairs = roots[matches], roots[matches + offset]
                np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )
