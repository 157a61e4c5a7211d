"""Importance resampling over hashed n-grams, to select the documents most similar to a target corpus.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The first pass counts
each corpus's n-grams in a fixed number of hash buckets. The second weights each document by the mean log-ratio of
its buckets. Adding Gumbel noise and taking the top scores then samples without replacement (Gumbel top-k).

Log-ratios, weights and scores are fixed-point integers in thousandths, so results do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from ladderlens.functions.columns import aliased_exprs
from ladderlens.llm.frames import annotate, wrap_rows, unwrap_rows
from ladderlens.llm.texts import (
    TextBatch,
    dictionary_encode_words,
    sizes_to_offsets,
    spans_to_positions,
)
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.storage.scratch import stage

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MILLI = 1000


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that assigns n-grams of 1 to ``longest`` words to buckets by CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("longest and buckets must be positive")

    def of(self, texts: TextBatch) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """For each n, yield the distinct n-grams' buckets, the n-gram id at each position, and per-text offsets.

        Each n-gram is dictionary-encoded as a pair of its prefix and last word, so its string is never
        materialized and its checksum is computed incrementally from the prefix's.
        """
        words, word_offsets = dictionary_encode_words(
            pc.split_pattern_regex(pc.ascii_lower(texts.strings()), _SEPARATORS)
        )
        word_bytes = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        checksums = np.fromiter(map(crc32, word_bytes), np.int64)
        ngram_ids = words.indices
        offsets = word_offsets
        yield checksums % self.buckets, ngram_ids, offsets
        for shift in range(1, self.longest):
            counts = np.maximum(np.diff(word_offsets) - shift, 0)
            prefix_ids = ngram_ids.to_numpy()[spans_to_positions(offsets[:-1], counts)]
            last_word_ids = words.indices.to_numpy()[
                spans_to_positions(word_offsets[:-1] + shift, counts)
            ]
            pairs = pc.dictionary_encode(
                prefix_ids.astype(np.int64) << 32 | last_word_ids
            )
            prefix_ids, last_word_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
            extended_checksums = map(
                crc32,
                (b" " + word for word in word_bytes[last_word_ids]),
                checksums[prefix_ids].tolist(),
            )
            checksums = np.fromiter(extended_checksums, np.int64)
            ngram_ids = pairs.indices
            offsets = sizes_to_offsets(counts)
            yield checksums % self.buckets, ngram_ids, offsets

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the features in each bucket across all documents. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for texts in (
                chunk for batch in batches for chunk in TextBatch.chunks(batch["text"])
            ):
                for buckets, ngram_ids, _ in self.of(texts):
                    np.add.at(
                        counts,
                        buckets,
                        np.bincount(ngram_ids.to_numpy(), minlength=len(buckets)),
                    )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        texts = docs.selectExpr("binary(string(text)) AS text")
        partial_counts = texts.mapInArrow(
            count_partition, "bucket bigint, count bigint"
        )
        bucket_counts = (
            partial_counts.groupBy("bucket")
            .agg(*aliased_exprs(count="sum(count)"))
            .toArrow()
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
        return totals


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram model whose ``gains`` hold each bucket's log-ratio of target to corpus probability."""

    ngrams: NgramHasher
    gains: np.ndarray

    def weigh(self, texts: TextBatch) -> dict[str, np.ndarray]:
        """Return each text's word count, feature count and weight (its features' mean log-ratio, rounded down)."""
        counts, totals = [], 0
        for buckets, ngram_ids, offsets in self.ngrams.of(texts):
            counts.append(np.diff(offsets))
            totals += np.diff(
                sizes_to_offsets(pc.take(self.gains[buckets], ngram_ids).to_numpy())[
                    offsets
                ]
            )
        return {
            "n_words": counts[0],
            "n_features": sum(counts),
            "weight": totals // np.maximum(sum(counts), 1),
        }


def fit_importance_model(
    docs: DataFrame, target: DataFrame, ngrams: NgramHasher
) -> ImportanceModel:
    """Fit per-bucket log-ratios on the ``text`` of both tables, with add-one smoothing to avoid zero probabilities.

    Null and empty texts have no features, and duplicate rows each count. An empty table gives a uniform distribution.
    """
    corpus_counts = ngrams.count(docs) + 1
    target_counts = ngrams.count(target) + 1
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        ngrams,
        np.array([math.floor(_MILLI * math.log(ratio)) for ratio in ratios.tolist()]),
    )


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` for each full text. All are 0 if it is null or has no words.

    Rows are processed independently with no shuffle, so duplicate rows get the same result and empty input gives
    empty output. Memory use is about ten times the text size for unigrams, and twice that for bigrams.
    """
    return annotate(
        docs, model.weigh, "n_words bigint, n_features bigint, weight bigint"
    )


def resample_documents(
    weighted_docs: DataFrame, percent: int, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Add a ``score`` to every row from `add_importance_weights`, and a 1-based ``rank`` to the sampled rows.

    The score is the weight plus Gumbel noise derived from a hash of ``seed`` and ``doc_id``. Among rows with at
    least ``min_words`` words, the top ``percent`` by score are sampled, with the count rounded down. Ties go to the
    smaller id, and duplicate rows each get their own rank. Rows with a null id have no score and are not eligible.

    The input is staged, so pass only the columns you need. Only rows at or above the score cutoff are sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    hash_sql = (
        f"bigint(conv(left(sha2(concat('{seed}:', row.doc_id), 256), 8), 16, 10))"
    )
    score_sql = (
        f"row.weight + floor(-{_MILLI} * ln(-ln(({hash_sql} + 0.5D) / {2**32}D)))"
    )
    is_eligible_sql = f"row.doc_id IS NOT NULL AND row.n_words >= {min_words}"
    scored = stage(
        wrap_rows(weighted_docs).select(
            "row", *aliased_exprs(score=score_sql, competes=is_eligible_sql)
        )
    )

    # Safe to collect: log-ratios come from 64-bit counts, so there are fewer than 120,000 distinct scores.
    score_counts = sorted(
        scored.filter("competes").groupBy("score").count().collect(), reverse=True
    )
    cumulative_counts = sizes_to_offsets([count for _, count in score_counts])
    sample_size = percent * int(cumulative_counts[-1]) // 100
    if not sample_size:
        return unwrap_rows(scored, score="score", rank=lit(None).cast("bigint"))
    meets_cutoff = col("competes") & (
        col("score")
        >= score_counts[np.searchsorted(cumulative_counts, sample_size) - 1]["score"]
    )
    order = [desc("score"), "row.doc_id", "row.n_words"]
    ranked = (
        prepare_ordered_scan(scored.filter(meets_cutoff), [], order)
        .scan(place=running_row_number())
        .rows
    )
    all_rows = ranked.unionByName(
        scored.filter(~meets_cutoff), allowMissingColumns=True
    )
    return unwrap_rows(
        all_rows, score="score", rank=when(col("place") <= sample_size, col("place"))
    )
