"""Tests for benchmark decontamination, using brute-force n-gram matching as the reference."""

from __future__ import annotations

import re
from functools import partial
from random import Random

import pytest

from ladderlens.llm import window_index
from ladderlens.llm.decontamination import decontaminate, find_contamination
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_handles_extra_columns,
    make_docs_df,
    make_edge_case_rows,
    prose,
)


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(map(str, item_ids))


@pytest.mark.parametrize("case", ["plain", "joined", "colliding", "stretched"])
def test_hits_match_brute_force(spark, monkeypatch, case):
    random = Random(1)
    long_text = prose(random, 30, "de")
    short_text = prose(random, 14)
    null_id_text = prose(random, 12)
    items = [
        (10, long_text),
        (10, long_text),
        (9, long_text[40:]),
        (2, short_text),
        (3, "Zwei Wörter!"),
    ]
    items += [(None, null_id_text), (4, None), (5, "?")]
    texts = [
        f"{prose(random, 9)} {long_text.encode().upper().decode().replace(' ', ' -- ')} {null_id_text}",
        " ".join(short_text.split()[:9]),
        " ".join(short_text.split()[9:]),
        " ".join(short_text.split()[2:12] * 2),
        "zwei_wörter, zwei WÖRTER, zwei",
        "wörter",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    if case == "colliding":
        monkeypatch.setattr(
            window_index, "chained", lambda first, second: (first + second) % 3
        )
    if case == "stretched":
        monkeypatch.setattr("ladderlens.llm.texts.CHUNK_BYTES", 500)
        rows.append((6, f"{short_text} " * 3000))
    options = {"max_index_bytes": 0} if case == "joined" else {}
    single_batch_df = make_docs_df(spark, rows).orderBy("doc_id").coalesce(1)
    actual = find_contamination(
        single_batch_df, make_benchmark_df(spark, items), **options
    )
    actual = collect_sorted_rows(actual, "doc_id", "n_words", "hit_words", "item_ids")
    assert sorted(actual, key=repr) == sorted(
        brute_force_contamination(rows, items), key=repr
    )
    assert [
        (doc_id, item_ids)
        for doc_id, _, hit_positions, item_ids in actual
        if hit_positions
    ][:3] == [(0, ["10", "9"]), (3, ["2"]), (4, ["3"])]


def test_30mb_benchmark_scans_source_once_without_shuffle(spark, tmp_path, capsys):
    words_sql = "transform(sequence(1, 100), place -> hex(hash(id, place)))"
    benchmark_df = spark.range(34_000).selectExpr(
        "id AS item_id", f"array_join({words_sql}, ' ') AS text"
    )
    contaminated_df = benchmark_df.selectExpr(
        "item_id AS doc_id", "substring_index(text, ' ', 12) AS text"
    )
    contaminated_df.filter("doc_id % 10000 = 7").write.parquet(str(tmp_path / "docs"))
    result_df = find_contamination(
        spark.read.parquet(str(tmp_path / "docs")), benchmark_df
    )
    assert (
        collect_sorted_rows(
            result_df, "size(hit_words)", "item_ids = array(string(doc_id))"
        )
        == [(12, True)] * 4
    )
    assert all(str(tmp_path) in path for path in result_df.inputFiles())
    result_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("FileScan"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = make_docs_df(
        spark,
        enumerate(
            ['"Keep: THE answer, is 42! Keep.', "the answer", None, "the answer is 42"]
        ),
    )
    benchmark_df = make_benchmark_df(spark, [(1, "The answer is 42.")])
    clean_rows = [(1, "the answer"), (2, None)]
    assert collect_sorted_rows(decontaminate(docs_df, benchmark_df, "spans")) == [
        (0, '"Keep: Keep.'),
        *clean_rows,
        (3, ""),
    ]
    assert (
        collect_sorted_rows(decontaminate(docs_df, benchmark_df, "documents"))
        == clean_rows
    )
    assert collect_sorted_rows(
        decontaminate(docs_df, make_benchmark_df(spark, []))
    ) == collect_sorted_rows(docs_df)


def test_handles_extra_columns_and_empty_input(spark):
    assert_handles_extra_columns(
        spark,
        partial(find_contamination, benchmark=make_benchmark_df(spark, [(1, "b c")])),
    )
