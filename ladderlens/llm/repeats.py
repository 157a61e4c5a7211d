"""Exact substring deduplication using a depth-limited suffix sort.

A *window* is the first ``length`` bytes of a suffix. Suffixes are sorted only to that depth, most significant
digit first, so those still tied at the end are exactly the duplicate windows. To keep shuffle volume close to
the corpus size, adjacent suffixes are shuffled together in *runs* that share their bytes:

1. The first digit is the window's anchor (see `suffix_sort`), which is shared by about 150 adjacent windows.
   This pass shuffles only hashes. A run that is alone in its bucket is unique and needs no further work.
2. The remaining runs load their bytes. Identical runs are deduplicated with a copy count, and oversized buckets
   are split on further digits: the anchor's position and the bytes around it.
3. Tasks sort their buckets eight bytes at a time.

Each pass emits the windows it has proved *unique*, so results never fan out to the copies of a passage, however
many there are. The documents are shuffled once, and the output of each pass is joined to them without
repartitioning them again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first

from ladderlens.functions.columns import aliased_exprs
from ladderlens.llm.frames import (
    DOC_KEY_SCHEMA,
    DOC_KEYS,
    annotation_column,
    wrap_with_keys,
    let_sql,
    stage_with_shuffle_cleanup,
    unwrap_rows,
    rebatch_by_group,
)
from ladderlens.llm.suffix_sort import (
    AnchoredRuns,
    count_anchor_positions,
    find_anchored_runs,
    find_duplicate_suffixes,
)
from ladderlens.llm.texts import (
    NON_SPACE,
    TextBatch,
    sizes_to_offsets,
    hash_ranges,
    slice_by_total_size,
    spans_to_positions,
)
from ladderlens.operators.joins import join_lookup
from ladderlens.session import get_parallelism
from ladderlens.storage.scratch import stage, stage_by

_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, bucket bigint, copies bigint"
_WINDOWS_PER_SEGMENT = 256 * 1024
_SPLIT_FACTOR = 8
_RUNS_PER_SORT = 500
_BYTES_PER_WORD = 3


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    bucket_runs: int = 1000,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or share a document, but never span two
    documents. Adds ``n_bytes``, the maximal removed ``spans`` as end-exclusive byte offsets, and the ``kept``
    bytes. A span boundary can split a multi-byte character, so ``clean_text`` is ``kept`` without partial characters.

    A passage of many short words can be under ``length`` bytes. If ``passage_words`` is set, suffixes are also
    sorted by whole words to that depth, and ``passages`` lists the maximal word ranges covered by duplicate
    windows. Words are split on ASCII whitespace and compared by a 24-bit hash.

    Null text is treated as empty, text shorter than ``length`` is unchanged, and empty input gives empty output.
    Duplicate rows count as copies of each other; ids are ignored. Long texts are sorted in overlapping 256 KiB
    segments. Hashes are used only to partition suffixes, so collisions do not affect what is removed. Neither does
    ``bucket_runs``, the maximum number of runs sorted as one bucket.
    """
    if (
        length < 1
        or bucket_runs < 1
        or (passage_words is not None and passage_words < 1)
    ):
        raise ValueError("length, bucket_runs and passage_words must be positive")
    rows = stage_by(wrap_with_keys(docs), get_parallelism(docs.sparkSession), *DOC_KEYS)
    if passage_words:
        passages = stage_with_shuffle_cleanup(
            _find_repeated_passages(rows, passage_words, bucket_runs)
        ).hint("merge")
        row_with_passages = col("row").withField(
            "passages", expr("nvl(passages, array())")
        )
        rows = rows.join(passages, DOC_KEYS, "left").select(
            row_with_passages.alias("row"), *DOC_KEYS
        )
    return _keep_safe_bytes(
        _with_repeated_spans(
            rows, expr("binary(nvl(string(row.text), ''))"), length, bucket_runs
        )
    )


def _find_repeated_passages(rows: DataFrame, words: int, bucket_runs: int) -> DataFrame:
    """Return ``passages`` for documents that have any, by running the byte-level sort on fixed-width word hashes."""
    encoded_words = annotation_column("row.text", _encode_words, "bytes binary")[
        "bytes"
    ]
    word_range_sql = f"struct((r.start + {_BYTES_PER_WORD - 1}) div {_BYTES_PER_WORD} AS start, r.end div {_BYTES_PER_WORD} AS end)"
    docs_with_repeats = _with_repeated_spans(
        rows, encoded_words, words * _BYTES_PER_WORD, bucket_runs
    ).filter("size(spans) > 0")
    return docs_with_repeats.selectExpr(
        *DOC_KEYS, f"transform(spans, r -> {word_range_sql}) AS passages"
    ).distinct()


def _with_repeated_spans(
    rows: DataFrame, bytes_col: Column, length: int, bucket_runs: int
) -> DataFrame:
    """Add ``bytes`` from ``bytes_col``, the ``spans`` covered by duplicate windows, and their complement ``safe``."""
    initial_rows = rows.selectExpr("*", "array() AS starts", "array() AS ends")
    unique_ranges = stage_with_shuffle_cleanup(
        _merge_ranges(
            _find_unique_anchor_ranges(
                _with_bytes(initial_rows, bytes_col, length), length
            )
        )
    )
    runs = stage(
        _find_candidate_runs(
            _with_bytes(
                rows.join(unique_ranges.hint("merge"), DOC_KEYS, "left"),
                bytes_col,
                length,
            ),
            length,
        )
    )
    unique_after_sort = _sort_buckets(
        _split_oversized_buckets(runs, length, bucket_runs), length
    )
    unique_ranges = unique_ranges.selectExpr(
        *DOC_KEYS, "inline(arrays_zip(starts, ends)) AS (start, end)"
    ).union(unique_after_sort)
    texts = _with_bytes(
        rows.join(
            stage_with_shuffle_cleanup(_merge_ranges(unique_ranges)).hint("merge"),
            DOC_KEYS,
            "left",
        ),
        bytes_col,
        length,
    )

    inner_range_sql = f"struct(if(s = 0, 0L, s + {length - 1}) AS start, if(e = windows, length(bytes), e) AS end)"
    full_range_sql = "array(struct(0L AS start, bigint(length(bytes)) AS end))"
    safe_sql = f"filter(if(windows < 1, {full_range_sql}, zip_with(starts, ends, (s, e) -> {inner_range_sql})), r -> r.start < r.end)"
    spans_sql = _gaps_sql("safe.start", "safe.end", "bigint(length(bytes))")
    return texts.withColumn("safe", expr(safe_sql)).withColumn("spans", expr(spans_sql))


def _find_unique_anchor_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Return the ranges of windows whose anchor occurs in no other run."""
    runs = _split_into_segments(texts, length).mapInArrow(
        partial(_count_anchors, length), f"{_RUN_SCHEMA}, count bigint"
    )
    return (
        _deduplicate_runs(runs, "bucket")
        .filter("copies = 1")
        .selectExpr(*DOC_KEYS, "start", "start + count AS end")
    )


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows not yet known to be unique, with their bytes."""
    segments = _split_into_segments(texts, length)
    return segments.mapInArrow(
        partial(_slice_runs, length), f"{_RUN_SCHEMA}, anchor bigint, bytes binary"
    )


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Split the ``bytes`` of windows not yet known to be unique into segments small enough to fit in task memory."""
    segment_sql = f"struct(at, substring(bytes, at + 1, least(gap.end - at, {_WINDOWS_PER_SEGMENT}) + {length - 1}))"
    gap_segments_sql = f"transform(sequence(gap.start, gap.end - 1, {_WINDOWS_PER_SEGMENT}), at -> {segment_sql})"
    gaps_sql = _gaps_sql("starts", "ends", "windows")
    all_segments_sql = _bind_bytes_once(
        f"flatten(transform({gaps_sql}, gap -> {gap_segments_sql}))"
    )
    return texts.selectExpr(*DOC_KEYS, f"inline({all_segments_sql}) AS (start, bytes)")


def _split_oversized_buckets(runs: DataFrame, length: int, max_runs: int) -> DataFrame:
    """Split buckets until none exceeds ``max_runs`` runs. In the worst case a bucket shrinks to a single window."""
    finished_parts = []
    width = count_anchor_positions(length)
    while True:
        counts = runs.groupBy("bucket").count()
        oversized = stage(counts.filter(f"count > {max_runs}").select("bucket"))
        if oversized.isEmpty():
            break
        finished_parts.append(join_lookup(runs, oversized, ["bucket"], "anti", counts))
        width = -(-width // _SPLIT_FACTOR)
        split_runs = _split_runs_by_band(
            join_lookup(runs, oversized, ["bucket"], "semi", counts), length, width
        )
        runs = stage(_deduplicate_runs(split_runs, "bucket", "anchor", "bytes"))
        if width == 1:
            break
    return reduce(DataFrame.unionByName, finished_parts, runs)


def _split_runs_by_band(runs: DataFrame, length: int, width: int) -> DataFrame:
    """Split runs into bands wherever the anchor position crosses a multiple of ``width``.

    All windows in a band share a longer substring around the anchor, which becomes their next sort digit.
    """
    min_anchor_sql = f"anchor - length(bytes) + {length}"
    banded = runs.selectExpr(
        "*",
        f"explode(sequence(({min_anchor_sql}) div {width}, anchor div {width})) AS band",
    ).selectExpr(
        "*",
        f"greatest(band * {width}, {min_anchor_sql}) AS low",
        f"least((band + 1) * {width} - 1, anchor) AS high",
    )
    shared_length_sql = f"{length + 1} - least({width}, {count_anchor_positions(length)} - band * {width})"
    return banded.selectExpr(
        *DOC_KEYS,
        "start + anchor - high AS start",
        f"xxhash64(bucket, band, substring(bytes, anchor - band * {width} + 1, {shared_length_sql})) AS bucket",
        "copies",
        "high AS anchor",
        f"substring(bytes, anchor - high + 1, high - low + {length}) AS bytes",
    )


def _sort_buckets(runs: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes in each bucket and return the ranges of unique windows."""
    deduplicated = _deduplicate_runs(
        runs.repartition(get_parallelism(runs.sparkSession), "bucket"),
        "bucket",
        "anchor",
        "bytes",
    )
    schema = f"{DOC_KEY_SCHEMA}, start bigint, end bigint"
    return deduplicated.sortWithinPartitions("bucket").mapInArrow(
        partial(_find_unique_windows_by_bucket, length), schema
    )


def _deduplicate_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate runs on ``keys``, summing ``copies``. The source location matters only when ``copies`` is 1."""
    first_values = [
        first(name).alias(name)
        for name in runs.columns
        if name not in (*keys, "copies")
    ]
    return runs.groupBy(*keys).agg(F.sum("copies").alias("copies"), *first_values)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into sorted ``starts`` and ``ends``, merging adjacent ranges."""
    collected = ranges.groupBy(*DOC_KEYS).agg(
        *aliased_exprs(starts="collect_list(start)", ends="collect_list(end)")
    )
    return collected.selectExpr(
        *DOC_KEYS,
        "sort_array(array_except(starts, ends)) AS starts",
        "sort_array(array_except(ends, starts)) AS ends",
    )


def _with_bytes(rows: DataFrame, bytes_col: Column, length: int) -> DataFrame:
    """Return each document with its ``bytes``, its number of ``windows``, and its known unique window ranges."""
    range_cols = aliased_exprs(starts="nvl(starts, array())", ends="nvl(ends, array())")
    texts = rows.select("row", *DOC_KEYS, bytes_col.alias("bytes"), *range_cols)
    return texts.selectExpr("*", f"bigint(length(bytes)) - {length - 1} AS windows")


def _keep_safe_bytes(rows: DataFrame) -> DataFrame:
    """Build the output columns, keeping only the bytes in the ``safe`` ranges."""
    is_char_boundary_sql = (
        "at -> at >= 0 AND substring(bytes, at + 1, 1) NOT BETWEEN X'80' AND X'BF'"
    )
    aligned_start_sql = f"nvl(array_min(filter(sequence(r.start, r.start + 3), {is_char_boundary_sql})), r.start)"
    aligned_end_sql = f"nvl(array_max(filter(sequence(r.end - 3, r.end), {is_char_boundary_sql})), r.end)"
    return unwrap_rows(
        rows,
        n_bytes=expr("bigint(length(bytes))"),
        spans="spans",
        kept=expr(f"binary({_concat_ranges_sql('safe')})"),
        clean_text=expr(
            _concat_ranges_sql(
                f"transform(safe, r -> struct({aligned_start_sql} AS start, {aligned_end_sql} AS end))"
            )
        ),
    )


def _concat_ranges_sql(ranges_sql: str) -> str:
    """Return SQL that concatenates the given ranges of ``bytes``."""
    substrings_sql = f"transform({ranges_sql}, r -> string(substring(bytes, r.start + 1, r.end - r.start)))"
    return _bind_bytes_once(f"array_join({substrings_sql}, '')")


def _bind_bytes_once(sql: str) -> str:
    """Evaluate ``bytes`` once. Each reference to a binary column copies it, which makes loops over it quadratic."""
    return let_sql("bytes", "bytes", sql)


def _gaps_sql(starts: str, ends: str, stop: str) -> str:
    """Return SQL for the gaps between 0 and ``stop`` that the given sorted ranges do not cover."""
    zip_args_sql = f"concat(array(0L), {ends}), concat({starts}, array({stop})), (s, e) -> struct(s AS start, e AS end)"
    return f"filter(zip_with({zip_args_sql}), r -> r.start < r.end)"


def _encode_words(texts: TextBatch) -> dict[str, list[bytes]]:
    hashes, counts = [], 0
    for segment in texts.stretches(NON_SPACE):
        words = segment.texts.tokens(NON_SPACE)
        hashes.append(
            hash_ranges(segment.texts.data, words.starts, words.ends)[segment.own]
        )
        counts += np.bincount(words.owners[segment.own], minlength=len(texts))
    encoded = np.concatenate(hashes).view(np.uint8).reshape(-1, 8)[:, :_BYTES_PER_WORD]
    return {
        "bytes": [
            encoded_text.tobytes()
            for encoded_text in np.split(encoded, np.cumsum(counts)[:-1])
        ]
    }


def _iter_anchored_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[TextBatch, AnchoredRuns, pa.RecordBatch]]:
    """Yield each chunk of text segments, its runs, and a batch of the runs' document keys, starts and buckets."""
    for batch in batches:
        row_offset = 0
        for texts in TextBatch.chunks(batch["bytes"]):
            runs = find_anchored_runs(texts, length)
            source_rows = batch.select([*DOC_KEYS, "start"]).take(
                runs.owners + row_offset
            )
            starts = (
                source_rows["start"].to_numpy()
                + runs.starts
                - texts.offsets[runs.owners]
            )
            yield texts, runs, _append_columns(
                source_rows.select(DOC_KEYS), start=starts, bucket=runs.buckets
            )
            row_offset += len(texts)


def _count_anchors(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, runs, locations in _iter_anchored_runs(batches, length):
        _, first_indices, copies = np.unique(
            runs.buckets, return_index=True, return_counts=True
        )
        yield _append_columns(
            locations.take(first_indices),
            copies=copies,
            count=runs.counts[first_indices],
        )


def _slice_runs(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts, runs, locations in _iter_anchored_runs(batches, length):
        # Periodic text produces one run per period, so deduplicate runs here before their bytes accumulate.
        first_index_by_bytes: dict[bytes, int] = {}
        bounds = zip(
            runs.starts.tolist(),
            (runs.starts + runs.counts + length - 1).tolist(),
            strict=True,
        )
        canonical_indices = [
            first_index_by_bytes.setdefault(texts.data[start:end], i)
            for i, (start, end) in enumerate(bounds)
        ]
        first_indices, copies = np.unique(
            np.array(canonical_indices, np.int64), return_counts=True
        )
        run_bytes = pa.array(list(first_index_by_bytes), pa.binary())
        yield _append_columns(
            locations.take(first_indices),
            copies=copies,
            anchor=runs.anchors[first_indices],
            bytes=run_bytes,
        )


def _find_unique_windows_by_bucket(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, buckets in rebatch_by_group(batches, ["bucket"]):
        sizes = np.bincount(buckets)
        offsets = sizes_to_offsets(sizes)
        for bucket_slice in slice_by_total_size(sizes, _RUNS_PER_SORT):
            row_slice = slice(offsets[bucket_slice.start], offsets[bucket_slice.stop])
            yield _find_unique_windows(batch[row_slice], buckets[row_slice], length)


def _find_unique_windows(
    runs: pa.RecordBatch, buckets: np.ndarray, length: int
) -> pa.RecordBatch:
    texts = TextBatch.of(runs["bytes"].to_pylist())
    run_offsets = texts.offsets[:-1]
    window_counts = texts.sizes - length + 1
    suffixes = spans_to_positions(run_offsets, window_counts)
    bucket_anchor_keys = (
        np.repeat(
            buckets * length + run_offsets + runs["anchor"].to_numpy(), window_counts
        )
        - suffixes
    )
    is_unique = np.zeros(len(texts.data), bool)
    is_unique[suffixes] = np.repeat(runs["copies"].to_numpy() == 1, window_counts)
    is_unique[
        find_duplicate_suffixes(texts.data, suffixes, bucket_anchor_keys, length)
    ] = False
    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    run_indices = np.searchsorted(run_offsets, starts, "right") - 1
    shift = (runs["start"].to_numpy() - run_offsets)[run_indices]
    return _append_columns(
        runs.select(DOC_KEYS).take(run_indices), start=starts + shift, end=ends + shift
    )


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name] for name in batch.schema.names}, **columns}
    )
