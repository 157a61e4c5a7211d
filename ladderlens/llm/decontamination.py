"""Benchmark decontamination: find benchmark passages in training texts and remove the spans or whole documents.

The benchmark's word n-grams are broadcast as a set of hashes that reference a single copy of its items. Tasks hash
every n-gram of every text and verify the few hash matches word by word. The corpus is scanned once, and is
neither shuffled nor rewritten.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    when,
)

from ladderlens.functions.columns import aliased_exprs
from ladderlens.llm.frames import (
    DOC_KEYS,
    wrap_rows,
    annotation_column,
    wrap_with_keys,
    unwrap_rows,
    remove_positions_sql,
)
from ladderlens.llm.texts import TextBatch
from ladderlens.llm.window_index import (
    BloomFilter,
    WindowIndex,
    Windows,
    count_words,
    item_windows,
)
from ladderlens.operators.joins import broadcast_if_small, join_lookup
from ladderlens.storage.scratch import stage_with_metrics

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]++"
_HITS_SCHEMA = "n_words bigint, hits array<int>, ids array<string>"
# Upper bounds on the memory of the index and its Bloom filter: per n-gram, and per item excluding its text and id.
_WINDOW_BYTES = 24
_ITEM_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Find all occurrences of ``window`` consecutive words of a benchmark item, or of the whole item if it is shorter.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores punctuation, whitespace and ASCII case.
    Adds ``n_words``, ``hit_words`` (sorted positions of the matched words), ``item_ids`` (sorted distinct ids as
    strings) and ``clean_text`` (the text without the matched words and their trailing separators).

    Null and empty texts have no words, in either input. Items with a null id still match but are not listed.
    Duplicate items count once, duplicate documents each keep their row, and empty input gives empty output. Long
    texts are scanned in overlapping chunks, using less than ten times their size in memory.

    The index is about five times the size of the benchmark. If it would exceed ``max_index_bytes``, only its
    Bloom filter is broadcast, and candidate n-grams are verified with a join. The result is the same.
    """
    if window < 1 or max_index_bytes >= 2**32:
        raise ValueError("window must be positive, and max_index_bytes below 4 GiB")
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    items, metrics = stage_with_metrics(
        items.withColumn("words", regexp_count("text", lit(_WORD_PATTERN))).filter(
            "words > 0"
        ),
        words="nvl(sum(words), 0)",
        bytes=f"nvl(sum(octet_length(concat_ws('', item_id, text)) + {_ITEM_BYTES}), 0)",
    )
    if metrics["bytes"] + _WINDOW_BYTES * metrics["words"] <= max_index_bytes:
        # Broadcast only the fields: executors without this package could not unpickle an instance of the class.
        index = docs.sparkSession.sparkContext.broadcast(
            vars(WindowIndex.of_items(items.toArrow(), window))
        )
        scanned_df = wrap_rows(docs).select(
            "row",
            annotation_column(
                "row.text", partial(_scan_for_matches, index), _HITS_SCHEMA
            ).alias("found"),
        )
        scanned_df = scanned_df.select("row", "found.*")
    else:
        scanned_df = _find_matches_by_join(wrap_with_keys(docs), items, window)
    contaminated_text = when(size("hits") > 0, col("row.text"))
    words_with_separators = regexp_extract_all(
        contaminated_text, lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*+"), 0
    )
    leading_separators = regexp_extract(contaminated_text, f"^[{_SEPARATORS}]*+", 0)
    cleaned_text = concat(
        leading_separators, array_join(expr(remove_positions_sql("pieces", "hits")), "")
    )
    return unwrap_rows(
        scanned_df.withColumn("pieces", words_with_separators),
        n_words="n_words",
        hit_words="hits",
        item_ids="ids",
        clean_text=coalesce(cleaned_text, "row.text"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = 10
) -> DataFrame:
    """Drop contaminated ``"documents"``, or remove the matched ``"spans"`` from ``text``, keeping the input columns."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")
    scanned_df = find_contamination(
        wrap_rows(docs).select("row", "row.text"), benchmark, window
    )
    return (
        unwrap_rows(scanned_df, text="clean_text")
        if remove == "spans"
        else unwrap_rows(scanned_df.filter("size(hit_words) = 0"))
    )


def _scan_for_matches(index: Broadcast, texts: TextBatch) -> dict[str, Any]:
    hits = defaultdict(set)
    item_ids = defaultdict(set)
    for text_idx, positions, matched_ids in WindowIndex(**index.value).hits(texts):
        hits[text_idx].update(positions)
        item_ids[text_idx] |= matched_ids
    return {
        "n_words": count_words(texts),
        "hits": [sorted(hits.get(text_idx, ())) for text_idx in range(len(texts))],
        "ids": [
            sorted(item_ids.get(text_idx, set()) - {None})
            for text_idx in range(len(texts))
        ],
    }


def _find_matches_by_join(
    keyed_docs: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Compute the same columns as `_scan_for_matches` with a join, for benchmarks too large to broadcast."""
    item_ngrams, metrics = stage_with_metrics(
        _explode_ngrams(
            items, "text", ["item_id"], partial(item_windows, window=window)
        ),
        count="count(*)",
        lengths="collect_set(length)",
    )
    bits = np.zeros(BloomFilter.size_for(metrics["count"]), np.int64)
    ngrams_by_slot = item_ngrams.groupBy(
        *aliased_exprs(slot=f"(hash >> 32) & {len(bits) - 1}")
    )
    slot_masks = ngrams_by_slot.agg(
        *aliased_exprs(bits="bit_or(1L << int(hash >>> 58))")
    ).toArrow()
    bits[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    bloom_filter = keyed_docs.sparkSession.sparkContext.broadcast(
        (bits, metrics["lengths"])
    )

    candidates = _explode_ngrams(
        keyed_docs,
        "row.text",
        DOC_KEYS,
        lambda texts: BloomFilter(*bloom_filter.value).suspects(texts),
    ).drop("hash")
    matches = join_lookup(
        candidates, item_ngrams.select("phrase", "item_id").distinct(), ["phrase"]
    )
    hits_by_doc = (
        matches.selectExpr(
            *DOC_KEYS, "item_id", "explode(sequence(place, place + length - 1)) AS hit"
        )
        .groupBy(*DOC_KEYS)
        .agg(
            *aliased_exprs(
                hits="sort_array(collect_set(hit))",
                ids="sort_array(collect_set(item_id))",
            )
        )
    )
    n_words = (
        regexp_count(expr("nvl(string(row.text), '')"), lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("n_words")
    )
    hit_columns = aliased_exprs(hits="nvl(hits, array())", ids="nvl(ids, array())")
    return keyed_docs.join(broadcast_if_small(hits_by_doc), DOC_KEYS, "left").select(
        "row", n_words, *hit_columns
    )


def _explode_ngrams(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str],
    find_ngrams: Callable[[TextBatch], Iterator[Windows]],
) -> DataFrame:
    """Return one row per n-gram from ``find_ngrams``, with the ``keys``, ``hash``, ``place``, ``length`` and ``phrase``."""

    def collect_ngrams(texts: TextBatch) -> dict[str, Any]:
        ngrams_by_text = [[] for _ in range(len(texts))]
        for ngrams in find_ngrams(texts):
            for hash_value, text_idx, position, phrase in ngrams.listed():
                ngrams_by_text[text_idx].append(
                    (hash_value, position, ngrams.length, phrase)
                )
        return {"windows": ngrams_by_text}

    schema = "windows array<struct<hash bigint, place int, length int, phrase binary>>"
    return df.withColumn(
        "found", annotation_column(text_col, collect_ngrams, schema)
    ).selectExpr(*keys, "inline(found.windows)")
