"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows

# Names of the operators' internal columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id_key",
    "text_key",
    "found",
    "lines",
    "bytes",
    "starts",
    "hits",
    "count",
    "component",
    "a.b c",
)

_SYLLABLES = {
    "en": "the ing and er on th wh ly ed st".split(),
    "de": "sch ung keit ein ge ü ß tz pf ich".split(),
    "ru": "по ст ов ни ра ть ко ли же ый".split(),
}


def prose(random: Random, words: int, lang: str = "en") -> str:
    """Generate random words of one to four syllables, about 10% of them followed by a period."""
    sampled_words = (
        "".join(random.choices(_SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(word + "." * (random.random() < 0.1) for word in sampled_words)


def junk(random: Random, words: int) -> str:
    """Generate low-quality text: all-caps exclamations, a pipe-delimited row or a single repeated word."""
    sampled_words = prose(random, words).split()
    return random.choice(
        [
            "!! ".join(sampled_words).upper(),
            " | ".join(sampled_words),
            " ".join(sampled_words[:1] * words),
        ]
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank texts, a very long text, duplicate rows and a duplicate ID."""
    random = Random(99)
    duplicate_text = "\n".join(prose(random, 30) for _ in range(4))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t\n\n\n"),
        (-4, "\n".join(prose(random, 20) for _ in range(3000))),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-6, prose(random, 90)),
        (-6, prose(random, 90)),
        (None, prose(random, 90)),
        (None, None),
        (2**63 - 1, "\x00\U0001f3c1 İẞ\r\n K"),
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of document IDs and texts with three partitions."""
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def assert_handles_extra_columns(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame]
) -> None:
    """Assert that the operator overwrites its output columns, passes others through and returns no rows for empty input."""
    random = Random(5)
    docs_df = make_docs_df(
        spark, enumerate([prose(random, 100), None, *["a\nb\nc " * 200] * 2])
    )
    baseline_df = operator(docs_df)
    added_columns = [
        name for name in baseline_df.columns if name not in docs_df.columns
    ]
    result_df = operator(
        docs_df.withColumns(
            {name: lit(name) for name in (*CONFLICTING_COLUMNS, *added_columns)}
        )
    )
    assert sorted(result_df.columns) == sorted(
        [*baseline_df.columns, *CONFLICTING_COLUMNS]
    )
    passthrough_columns = [f"`{name}`" for name in CONFLICTING_COLUMNS]
    assert collect_sorted_rows(
        result_df, *baseline_df.columns, *passthrough_columns
    ) == [(*row, *CONFLICTING_COLUMNS) for row in collect_sorted_rows(baseline_df)]
    assert not collect_sorted_rows(operator(make_docs_df(spark, [])))
