"""Queries that run the corpus operators on a directory of tables and return compact results for comparing runs.

The directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``files``, each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ladderlens.functions.columns import aliased_exprs
from ladderlens.llm.bpe import round_trip
from ladderlens.llm.decontamination import find_contamination
from ladderlens.llm.language import fit_language_model, identify_language
from ladderlens.llm.licenses import scan_licenses
from ladderlens.llm.lines import remove_repeated_lines
from ladderlens.llm.neighbours import build_index, find_nearest_neighbours
from ladderlens.llm.packing import pack_documents
from ladderlens.llm.periodic_runs import collapse_runs
from ladderlens.llm.quality import QualityModel, fit_quality_model, score_quality
from ladderlens.llm.repeats import remove_repeats
from ladderlens.llm.resampling import (
    NgramHasher,
    resample_documents,
    fit_importance_model,
    add_importance_weights,
)
from ladderlens.llm.secret_scan import (
    PATTERNS,
    TAGGED_KIND,
    fit_secret_tagger,
    scan_secrets,
)
from ladderlens.llm.simhash import find_near_duplicate_groups
from ladderlens.llm.vocabulary import Vocabulary

# Favour recall: dropping a high-quality document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document counts, the cleaned text and a kept-bytes digest.

    ``n_repeated_words`` counts the words in duplicate passages of over 50 words, which may be under 400 bytes.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=400, passage_words=51).select(
        "doc_id",
        "n_bytes",
        *aliased_exprs(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
        *aliased_exprs(
            n_repeated_words="aggregate(passages, 0L, (words, passage) -> words + passage.end - passage.start)"
        ),
        "clean_text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, with a digest of the matched item ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        *aliased_exprs(
            n_hit="bigint(size(hit_words))",
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="size(hit_words) > 0",
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained without the labels of the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(5, 0), "score", predicted)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches.

    For assignments, ``spans`` and the digest include the variable name. ``value_spans`` covers only the values.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_spans_sql = f"filter(spans, span -> span.kind <> '{TAGGED_KIND}')"
    return scan_secrets(docs, fit_secret_tagger(docs)).select(
        "doc_id",
        *aliased_exprs(
            **{
                f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
                for kind in PATTERNS
            }
        ),
        *aliased_exprs(
            base_sha256=f"sha2({_format_spans_sql(pattern_spans_sql, 'start')}, 256)",
            spans=_format_spans_sql("spans", "start"),
            value_spans=_format_spans_sql("spans", "value_start"),
        ),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    return packed(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest id in its near-duplicate group.

    Groups are the connected components of documents linked by a Hamming distance of at most 2.
    """
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the declared or inherited license of each row in ``files`` (``doc_id``, ``path``, ``text``)."""
    return scan_licenses(read_corpus_table(spark, data_dir, "files"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and list the removed lines as ``start:end``."""
    spans_sql = "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',') AS spans"
    cleaned = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), window=3
    )
    return cleaned.selectExpr("doc_id", "n_lines", "n_removed", spans_sql, "clean_text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a neural network trained without the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    round_tripped = round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        Vocabulary.load(get_vocabulary_path()),
    )
    digests = aliased_exprs(
        ids_sha256="sha2(id_bytes, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return round_tripped.select(
        "doc_id", *aliased_exprs(n_tokens="bigint(size(ids))"), *digests
    )


def compute_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of its runs and collapsed text."""
    longest_run_sql = "array_min(transform(runs, run -> struct(-run.length AS shortness, run.start, run.period, run.length)))"
    serialized_runs_sql = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    collapsed = collapse_runs(docs.select("doc_id", "text"), min_length=12).withColumn(
        "longest", expr(longest_run_sql)
    )
    return collapsed.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        *(f"longest.{name} AS {name}" for name in ("start", "length", "period")),
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2({serialized_runs_sql}, 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark, then draw and rank a 10% importance sample."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_importance_model(
        docs,
        read_corpus_table(spark, data_dir, "benchmark"),
        NgramHasher(longest=1, buckets=10_000),
    )
    weighted_docs = add_importance_weights(docs, model).select(
        "doc_id", "n_words", "n_features", "weight"
    )
    return resample_documents(weighted_docs, percent=10, min_words=20, seed=2024).drop(
        "n_words"
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model to predict ``labels.quality``, holding out 20% of the documents for evaluation."""
    return fit_quality_model(
        docs,
        labels.filter(~_is_held_out(5, 0)).selectExpr("doc_id", "quality AS label"),
    )


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_documents` and add an ``ids_crc32`` checksum to each piece."""
    return pack_documents(
        docs, get_vocabulary_path(tokenizer_dir), END_OF_DOCUMENT, capacity=4096
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}").alias("held_out")


def _format_spans_sql(spans_sql: str, start_field: str) -> str:
    return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.{start_field}, span.end)), ',')"
