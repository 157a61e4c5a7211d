"""Read and write the leaderboard as a single JSON document with one section per subset size::

    {"4": {"cards": [[0, 1, 2, 3], ...], "decks": [{"id": "091b2e3c", "evos": [], ...}, ...]}, ...}

``cards`` lists the deck positions that form the subsets of that size, and ``decks`` holds the entries
in rank order. Evolutions and towers are serialized as ``[code, count, win rate]``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
    to_json,
)

from ladderlens.functions.columns import with_pushdown_barrier
from ladderlens.settings import DECK_SIZE
from ladderlens.sources.schemas import to_schema_ddl, to_struct_ddl
from ladderlens.sources.tables import create_literal_df
from ladderlens.storage.files import HadoopPath, OwnedDirectory
from ladderlens.storage.scratch import stage_with_metrics

# Report entry fields in output order, mapped to their read schema types.
ENTRY_FIELDS = {
    "id": "string",
    "evos": "array<array<string>>",
    "towers": "array<array<string>>",
    "count": "bigint",
    "winrate": "double",
    "nbplayers": "bigint",
    "win": "bigint",
    "strength": "double",
    "league": "int",
    "ctrophy": "int",
}
_BREAKDOWNS = ("evos", "towers")
_HEADER, _ENTRY, _FOOTER = range(3)


class InvalidReportError(ValueError):
    """Raised when a report file is truncated or invalid."""


def serialize_breakdowns(stats: DataFrame) -> DataFrame:
    """Serialize ``evos`` and ``towers`` to JSON strings, such as ``[["01",3,66.7]]``."""
    return stats.withColumns(
        {name: to_json(_parse_breakdown(name)) for name in _BREAKDOWNS}
    )


def entry_json() -> Column:
    """Return a column that serializes a row of subset statistics as a JSON report entry."""
    return to_json(
        struct(
            *(
                _parse_breakdown(name) if name in _BREAKDOWNS else name
                for name in ENTRY_FIELDS
            )
        )
    )


def save_report(leaderboard: DataFrame, path: str, sizes: Sequence[int]) -> None:
    """Write the report to a single file at ``path``, replacing any existing one only after the write completes.

    Entries are serialized in parallel and concatenated in a single task. This is safe at any input size
    because a leaderboard has at most ``top_n`` entries per section.
    """
    spark = leaderboard.sparkSession
    entries = leaderboard.filter(col("k").isin(*sizes)).select(
        array_position(lit(list(sizes)), col("k")).alias("section"),
        lit(_ENTRY).alias("part"),
        "rank",
        concat(expr("if(rank > 1, ',', '')"), entry_json()).alias("text"),
    )
    skeleton = create_literal_df(
        spark,
        _build_json_skeleton(sizes),
        "section bigint, part int, rank int, text string",
    )
    document = (
        skeleton.unionByName(entries)
        .repartition(1)
        .sortWithinPartitions("section", "part", "rank")
    )
    with OwnedDirectory(spark, f"{path}.draft") as temp_dir:
        document.select("text").write.text(temp_dir.path, compression="none")
        (part_file,) = temp_dir.names("part-*")
        temp_dir.child(part_file).move_to(HadoopPath(spark, path), replace=True)


def load_report(spark: SparkSession, path: str, sizes: Sequence[int]) -> DataFrame:
    """Read the leaderboard from a report written by `save_report`."""
    section_type = to_struct_ddl({"decks": f"array<{to_struct_ddl(ENTRY_FIELDS)}>"})
    schema = to_schema_ddl({str(size): section_type for size in sizes})
    stack_args = ", ".join(f"{size}, report.`{size}`.decks" for size in sizes)
    report = spark.read.text(path, wholetext=True).select(
        from_json("value", schema, {"mode": "FAILFAST"})
    )
    return _parse_entries(
        report.toDF("report").selectExpr(
            f"stack({len(sizes)}, {stack_args}) AS (k, decks)"
        )
    )


def read_external_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the leaderboard from an external report with arbitrary sections, whitespace and key order.

    Raises `InvalidReportError` if the file is truncated or not a JSON report, an entry is missing a field, or
    a section or ID is duplicated. The document is parsed in a single task; its size is bounded by ``top_n``.
    """
    # Spark stops parsing after the first JSON value. Wrap the report and append a sentinel to detect trailing text.
    envelope = concat(lit('{"reports": ['), "value", lit('], "sealed": true}'))
    section_type = to_struct_ddl(
        {"cards": "array<array<int>>", "decks": f"array<{to_struct_ddl(ENTRY_FIELDS)}>"}
    )
    schema = to_schema_ddl(
        {
            "reports": f"array<map<string, {section_type}>>",
            "sealed": "boolean",
            "error": "string",
        }
    )
    parsed = from_json(
        envelope,
        schema,
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"},
    )
    sections, metrics = stage_with_metrics(
        spark.read.text(path, wholetext=True)
        .select(with_pushdown_barrier(parsed).alias("parsed"))
        .select("parsed.*")
        .selectExpr(
            "explode(if(sealed AND error IS NULL AND size(reports) = 1, reports[0], NULL))"
        )
        .selectExpr("try_cast(key AS int) AS k", "value.decks"),
        listed="count(*)",
        sound="count(DISTINCT if(decks IS NULL, NULL, k))",
    )
    if not 0 < metrics["listed"] == metrics["sound"]:
        raise InvalidReportError(
            f"{path} is cut off, or is no JSON object with one section per subset size"
        )

    entries, metrics = stage_with_metrics(
        _parse_entries(sections),
        incomplete=f"count_if({' OR '.join(f'{name} IS NULL' for name in ENTRY_FIELDS)})",
        repeated="count(id) - count(DISTINCT id)",
    )
    if any(metrics.values()):
        raise InvalidReportError(f"{path} has faulty entries: {metrics}")
    return entries


def _parse_entries(sections: DataFrame) -> DataFrame:
    """Explode the ``decks`` array of each subset size ``k`` into one typed row per entry."""
    struct_expr = "struct(e[0] AS code, bigint(e[1]) AS count, double(e[2]) AS winrate)"
    return (
        sections.selectExpr("k", "posexplode(decks) AS (place, entry)")
        .selectExpr("k", "place + 1 AS rank", "entry.*")
        .withColumns(
            {
                name: expr(f"transform({name}, e -> {struct_expr})")
                for name in _BREAKDOWNS
            }
        )
    )


def _parse_breakdown(col_name: str) -> Column:
    """Convert breakdown structs to variant arrays, so one JSON array can hold a string, an integer and a double."""
    array_expr = "array(e.code::variant, e.count::variant, e.winrate::variant)"
    return expr(f"transform({col_name}, e -> {array_expr}) AS {col_name}")


def _build_json_skeleton(sizes: Sequence[int]) -> Iterator[tuple[int, int, int, str]]:
    """Yield header and footer rows for each section, so that empty sections are also written."""
    for section, size in enumerate(sizes, start=1):
        positions = json.dumps(list(combinations(range(DECK_SIZE), size)))
        prefix = "{" if section == 1 else ""
        suffix = "}" if section == len(sizes) else ","
        yield section, _HEADER, 0, f'{prefix}"{size}": {{"cards": {positions}, "decks": ['
        yield section, _FOOTER, 0, "]}" + suffix
