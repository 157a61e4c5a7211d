"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names.
Every stage processes texts of any length without truncation and returns empty output for empty input. The stages
share executors, so they lower the session's Arrow batch size unless it has been set explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ladderlens.llm.decontamination import decontaminate
from ladderlens.llm.frames import (
    wrap_rows,
    let_sql,
    set_default_arrow_batch_size,
    unwrap_rows,
)
from ladderlens.llm.lines import remove_repeated_lines
from ladderlens.llm.quality import filter_by_quality
from ladderlens.llm.queries import (
    QUALITY_THRESHOLD,
    read_corpus_table,
    packed,
    train_quality_model,
)
from ladderlens.llm.simhash import drop_near_duplicates
from ladderlens.storage.scratch import stage

# A document is a near duplicate if more than this fraction of its text repeats earlier documents.
MAX_REPETITION_RATIO = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there are no labels,
    all documents are kept.
    """
    set_default_arrow_batch_size(spark)
    return filter_by_quality(
        docs,
        train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        QUALITY_THRESHOLD,
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated three-line windows, keeping the first occurrence, and update ``n_chars``.

    A document is dropped if this leaves it blank or removes more than `MAX_REPETITION_RATIO` of its text: the few
    edited lines left of a near duplicate match no other document, so the next stage could not detect them. Null and
    empty texts pass through unchanged, and rows with the same id and text do not count as repeats of each other.
    """
    cleaned = remove_repeated_lines(
        wrap_rows(docs).select("row", "row.doc_id", "row.text"), window=3
    )
    updated_columns = {"text": col("clean_text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = expr(
            "if(n_removed = 0, row.n_chars, length(clean_text))"
        )
    has_enough_text = rf"rest RLIKE '\\S' AND length(row.text) - length(rest) <= {MAX_REPETITION_RATIO} * length(row.text)"
    return unwrap_rows(
        cleaned.filter(
            let_sql("rest", "clean_text", f"rest <=> row.text OR ({has_enough_text})")
        ),
        **updated_columns,
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates.

    Null and blank texts form a single cluster, and duplicate rows are reduced to one.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle=3, radius=2)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the full text of a shorter item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    set_default_arrow_batch_size(spark)
    return decontaminate(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        remove="documents",
        window=10,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with token ids and positions in 4096-token sequences.

    A null or empty text yields only the end-of-document token. Every row is packed, including duplicates.
    """
    return packed(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for index, (_, transform) in enumerate(STAGES):
        docs = transform(spark, stage(docs) if index else docs, sf_dir)
    return docs
