"""End-to-end tests for the registered corpus queries and the corpus pipeline."""

from __future__ import annotations

import os
import re
from hashlib import sha256
from random import Random
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from ladderlens.definitions import load_sql
from ladderlens.llm import queries
from ladderlens.sources.tables import create_literal_df
from ladderlens.storage.scratch import stage
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm import (
    test_decontamination,
    test_neighbours,
    test_packing,
    test_repeats,
    test_resampling,
    test_simhash,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    junk,
    make_edge_case_rows,
    prose,
)
from tests.query_runs import runs


@pytest.fixture
def read(folders, tables):
    return lambda name: pd.read_parquet(
        os.path.join(folders[tables], f"{name}.parquet")
    )


def to_pairs(table):
    return list(table.iloc[:, :2].itertuples(index=False, name=None))


def to_sorted_tuples(result):
    return sorted(tuple(row.values()) for row in result.to_pylist())


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def fold(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: crc32(str(doc_id).encode()) % num_folds)


@runs([queries.repeated_substrings], "sf0.001")
def test_repeated_substrings(result, read):
    cleaned = result.to_pandas().merge(read("documents"))
    assert (cleaned.clean_text == cleaned.text).equals(cleaned.n_removed == 0)
    passages = test_repeats.brute_force_repeated_ngrams(to_pairs(read("documents")), 51)
    assert [row[:6:5] for row in to_sorted_tuples(result)] == [
        (doc_id, len(positions)) for doc_id, positions in passages
    ]
    assert [row[:5] for row in to_sorted_tuples(result)] == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, kept_bytes in test_repeats.brute_force_substring_dedup(
            to_pairs(read("documents")), 400
        )
    ]


@runs([queries.benchmark_overlap], "sf0.01")
def test_benchmark_overlap(result, read):
    expected = test_decontamination.brute_force_contamination(
        to_pairs(read("documents")), to_pairs(read("benchmark"))
    )
    assert to_sorted_tuples(result) == [
        (*doc, len(hits), len(ids), digest(ids), bool(hits))
        for *doc, hits, ids in expected
    ]


@runs([queries.quality_scores], "sf0.01")
def test_quality_scores(result, read):
    scored = result.to_pandas()
    assert len(scored) == len(read("documents")) and scored.held_out.equals(
        fold(scored.doc_id, 5) == 0
    )
    assert (
        scored.merge(read("labels"))
        .query("held_out")
        .eval("predicted == quality")
        .mean()
        >= 0.97
    )


def reference_secret_spans(text):
    assignment_pattern = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return {
        "assign": [
            match.span()
            for match in re.finditer(assignment_pattern, text, re.ASCII)
            if len(match[2]) >= 12
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ],
    }


@runs([queries.secret_spans], "sf0.01")
def test_secret_spans(result, read):
    for (doc_id, text), actual in zip(
        to_pairs(read("documents")), to_sorted_tuples(result), strict=True
    ):
        spans_by_kind = reference_secret_spans(text)
        spans = sorted(
            ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
            key=lambda span: span[1],
        )
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert actual[:5] == (
            doc_id,
            *map(len, spans_by_kind.values()),
            digest(formatted_spans),
        )
        assert set(formatted_spans) <= set(actual[5].split(","))


@runs([queries.embedding_neighbours], "sf0.1")
def test_embedding_neighbours(result, read):
    vectors = np.stack(read("embeddings").sort_values("vec_id").embedding)
    expected = {
        (query, *match)
        for query, _, *match in test_neighbours.brute_force_knn(
            vectors, range(0, len(vectors), 20), 20
        )
    }
    assert len(result) == len(expected)
    assert len(
        expected & {(query, *match) for query, _, *match in to_sorted_tuples(result)}
    ) >= 0.9 * len(expected)


@runs([queries.packed_pieces], "sf0.01")
def test_packed_pieces(result, read):
    docs = read("documents")
    pieces = result.to_pandas()
    encodings = Tokenizer.from_file(test_packing.get_tokenizer_path()).encode_batch(
        docs.text.tolist(), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(docs.doc_id, encodings, strict=True)
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    assert all(
        row.ids_crc32 == crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in pieces.itertuples()
    )
    assert pieces.groupby("sequence_id").length.sum().mean() >= 0.99 * 4096


@runs([queries.simhash_groups], "sf0.01")
def test_simhash_groups(result, read):
    docs = read("documents")
    fingerprints = np.array(
        [test_simhash.fingerprint(text) % 2**64 for text in docs.text], np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    group_ids = docs.doc_id.to_numpy()
    while (
        (propagated_ids := np.where(adjacency, group_ids, group_ids.max()).min(axis=1))
        < group_ids
    ).any():
        group_ids = propagated_ids
    assert to_sorted_tuples(result) == list(
        zip(docs.doc_id, map("{:016x}".format, fingerprints), group_ids, strict=True)
    )
    assert (group_ids < docs.doc_id).any()


@runs([queries.repeated_lines], "sf0.01")
def test_repeated_lines(result, read):
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", read("documents"))
            .sql(load_sql("repeated_lines"))
            .to_arrow_table()
        )
    assert_same_rows(result, expected)


@runs([queries.document_languages], "sf0.01")
def test_document_languages(result, read):
    predicted = result.to_pandas().merge(read("documents"), how="outer")
    assert predicted.held_out.equals(fold(predicted.doc_id, 4) == 2)
    assert predicted.query("held_out").eval("lang_pred == lang").mean() >= 0.98


@runs([queries.token_round_trip], "sf0.01")
def test_token_round_trip(result, read):
    docs = read("documents")
    tokenizer = Tokenizer.from_file(queries.get_vocabulary_path())
    token_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            docs.text.tolist(), add_special_tokens=False
        )
    ]
    assert to_sorted_tuples(result) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            digest([tokenizer.decode(ids, False)]),
        )
        for doc_id, ids in zip(docs.doc_id, token_ids, strict=True)
    ]


@runs([queries.importance_sample], "sf0.01")
def test_importance_sample(result, read):
    expected = test_resampling.brute_force_resample(
        to_pairs(read("documents")), to_pairs(read("benchmark")), 1, 10_000, 10, 2024
    )
    assert result.column_names == ["doc_id", "n_features", "weight", "score", "rank"]
    assert to_sorted_tuples(result) == sorted(expected)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory.

    It has 200 documents (every fifth is low quality), a test case for each later stage, and the edge-case rows.
    """
    random = Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    footer = "\n".join(prose(random, 9) for _ in range(3))
    long_text = prose(random, 20_000)
    question = prose(random, 30)
    texts = [
        (prose if doc_id % 5 else junk)(random, random.randint(20, 200))
        for doc_id in range(200)
    ]
    texts += [f"{texts[1]} too\n{footer}", f"{footer}\n{prose(random, 50)}", footer]
    texts += [
        long_text,
        f"{long_text} the",
        texts[2],
        f"{prose(random, 50)} {question}",
    ]
    docs = make_docs_df(spark, [*enumerate(texts), *make_edge_case_rows()]).withColumn(
        "n_chars", expr("bigint(length(text))")
    )
    tables = {
        "documents": docs.withColumns(
            {
                name: lit(name)
                for name in (*CONFLICTING_COLUMNS, "score", "clean_text", "spans")
            }
        ),
        "labels": create_literal_df(
            spark,
            [(n, int(n % 5 > 0)) for n in range(150)],
            "doc_id bigint, quality int",
        ),
        "benchmark": create_literal_df(
            spark, [(1, question)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, planted):
    docs = original_df = queries.read_corpus_table(spark, planted, "documents")
    remaining_ids = set(range(207))
    for (_, run_stage), removed_ids in zip(
        corpus_pipeline.STAGES,
        [range(0, 200, 5), [202], [204, 205], [206]],
        strict=False,
    ):
        docs = stage(run_stage(spark, docs, planted))
        remaining_ids -= set(removed_ids)
        assert docs.dtypes == original_df.dtypes
        assert [
            row[0]
            for row in collect_sorted_rows(
                docs.where("doc_id BETWEEN 0 AND 999"), "doc_id"
            )
        ] == sorted(remaining_ids)
    changed_df = docs.exceptAll(original_df)
    assert collect_sorted_rows(
        changed_df, "doc_id", "contains(text, '\\n')", "n_chars = length(text)"
    ) == [(201, False, True)]
    packed_df = corpus_pipeline.run(spark, planted)
    assert collect_sorted_rows(
        packed_df.where("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_multiline_near_duplicate_is_dropped_entirely(spark, planted):
    random = Random(2)
    lines = [prose(random, 12) for _ in range(40)]
    near_duplicate = [*lines[:20], f"{lines[20]} indeed", *lines[21:]]
    partial_copy = [*lines[:10], prose(random, 100)]
    docs = make_docs_df(
        spark,
        enumerate(
            "\n".join(doc_lines) for doc_lines in (lines, near_duplicate, partial_copy)
        ),
    )
    for _, run_stage in corpus_pipeline.STAGES[1:3]:
        docs = run_stage(spark, docs, planted)
    assert collect_sorted_rows(docs) == [(0, "\n".join(lines)), (2, partial_copy[-1])]


def test_20mb_document_passes_every_stage_without_truncation(spark, planted):
    random = Random(3)
    tokenizer = Tokenizer.from_file(queries.get_vocabulary_path())
    phrases = [prose(random, 100) for _ in range(2000)]
    token_counts = dict(
        zip(
            phrases,
            map(len, tokenizer.encode_batch(phrases, add_special_tokens=False)),
            strict=True,
        )
    )
    lines = [random.choices(phrases, k=2) for _ in range(15_500)]
    docs = stage(make_docs_df(spark, [(1, "\n".join(map(" ".join, lines)))]))
    for _, run_stage in corpus_pipeline.STAGES:
        assert collect_sorted_rows(docs, "length(text) > 20000000") == [(True,)]
        docs = stage(run_stage(spark, docs, planted))
    assert collect_sorted_rows(docs.groupBy().sum("length")) == [
        (sum(token_counts[phrase] for line in lines for phrase in line) + 1,)
    ]


def test_every_stage_handles_empty_input(spark, planted):
    empty_df = stage(
        queries.read_corpus_table(spark, planted, "documents").where("false")
    )
    assert [
        run_stage(spark, empty_df, planted).count()
        for _, run_stage in corpus_pipeline.STAGES
    ] == [0] * 5
