"""Test line deduplication over sliding windows."""

from __future__ import annotations

from random import Random

import pytest

from ladderlens.llm.lines import remove_repeated_lines
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_handles_extra_columns,
    make_docs_df,
    make_edge_case_rows,
)


def brute_force_line_dedup(texts, window):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            window_lines = tuple(lines[start : start + window])
            if window_lines in seen and "".join(window_lines).strip():
                removed_indices.update(range(start, start + window))
            seen.add(window_lines)
        yield doc_id, len(lines), len(removed_indices), "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


@pytest.mark.parametrize("window", [1, 3])
def test_duplicate_window_removal_matches_brute_force(either, window):
    rng = Random(window)
    texts = [
        "\n".join(rng.choices(["", " ", "a", "b", "ab", "é\r"], k=rng.randint(1, 25)))
        for _ in range(60)
    ]
    cleaned_df = remove_repeated_lines(make_docs_df(either, enumerate(texts)), window)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "n_lines", "n_removed", "clean_text"
    ) == list(brute_force_line_dedup(texts, window))


def test_overlapping_windows_merge_into_spans(spark):
    rows = [(1, "a b c d"), (2, "x a b c d y b c d a b"), (None, "a b c")]
    cleaned_df = remove_repeated_lines(
        make_docs_df(
            spark, [(doc_id, text.replace(" ", "\n")) for doc_id, text in rows]
        )
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "spans.start", "spans.end", "clean_text"
    ) == [
        (None, [0], [3], ""),
        (1, [], [], "a\nb\nc\nd"),
        (2, [1, 6], [5, 9], "x\ny\na\nb"),
    ]


def test_preserves_edge_case_rows_and_collapses_long_repetition_to_one_line(spark):
    cleaned_df = remove_repeated_lines(
        make_docs_df(
            spark, [*make_edge_case_rows(), (0, "\n".join(["again"] * 100_000))]
        )
    )
    assert sorted(
        collect_sorted_rows(cleaned_df, "doc_id", "clean_text"), key=repr
    ) == sorted([*make_edge_case_rows(), (0, "again")], key=repr)


def test_handles_extra_columns_and_empty_input(spark):
    assert_handles_extra_columns(spark, remove_repeated_lines)
