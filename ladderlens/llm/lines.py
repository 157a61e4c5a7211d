"""Line-level deduplication using only built-in Spark functions.

Every window of consecutive lines is hashed, and an aggregation keeps the first occurrence of each hash.
Only the first occurrences are joined back to their documents: any other window is a duplicate. A window
shared by a third of the corpus therefore shuffles only one row per task, and no join has a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from ladderlens.llm.frames import (
    DOC_KEYS,
    wrap_with_keys,
    let_sql,
    unwrap_rows,
    remove_positions_sql,
)
from ladderlens.operators.joins import broadcast_if_small

_LINES_SQL = r"nvl(split(row.text, '\n'), array())"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of ``window`` consecutive lines that also occurs earlier in the corpus.

    Earlier means a lower ``doc_id``, or a lower line number in the same text. Lines are split on line feeds
    and compared exactly, using a 128-bit hash. A window of only blank lines is never a duplicate. Adds
    ``n_lines``, ``n_removed``, the removed ``spans`` as zero-based, end-exclusive line ranges, and
    ``clean_text``.

    A null text has no lines and stays null, an empty text is one blank line, and a text with fewer than
    ``window`` lines is unchanged. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are ordered by hash, and null ids sort last. Empty input gives empty
    output. A long text needs a few times its size in memory, plus a few hundred bytes per line.
    """
    if window < 1:
        raise ValueError("window must be positive")
    keyed_df = wrap_with_keys(docs)
    first_occurrences_df = broadcast_if_small(_find_first_occurrences(keyed_df, window))
    duplicate_starts_sql = (
        f"array_except({_window_starts_sql(window)}, nvl(firsts, array()))"
    )
    covered_sql = f"array_distinct(flatten(transform({duplicate_starts_sql}, start -> sequence(start, start + {window - 1}))))"
    next_lines_sql = "transform(covered, line -> line + 1)"
    span_bounds_sql = f"array_except(covered, {next_lines_sql}), array_except({next_lines_sql}, covered)"
    output_exprs = {
        "n_lines": "bigint(size(lines))",
        "n_removed": "bigint(size(covered))",
        "spans": f"zip_with({span_bounds_sql}, (s, e) -> struct(s AS start, e AS end))",
        "clean_text": f"if(size(covered) = 0, row.text, array_join({remove_positions_sql('lines', 'covered')}, '\\n'))",
    }
    struct_sql = f"struct({', '.join(f'{expr} AS {name}' for name, expr in output_exprs.items())})"
    result_col = F.expr(
        let_sql("lines", _LINES_SQL, let_sql("covered", covered_sql, struct_sql))
    )
    annotated_df = keyed_df.join(first_occurrences_df, DOC_KEYS, "left").withColumn(
        "found", result_col
    )
    return unwrap_rows(annotated_df, **{name: f"found.{name}" for name in output_exprs})


def _find_first_occurrences(keyed_df: DataFrame, window: int) -> DataFrame:
    """Return ``firsts`` per document: the start lines of its windows that have no earlier occurrence."""
    window_lines_sql = ", ".join(f"lines[i + {offset}]" for offset in range(window))
    hashes_sql = f"transform({_window_starts_sql(window)}, i -> struct(i, xxhash64(0, {window_lines_sql}), xxhash64(1, {window_lines_sql})))"
    windows_df = keyed_df.selectExpr(
        "row.doc_id IS NULL AS is_unnamed",
        *DOC_KEYS,
        f"inline({let_sql('lines', _LINES_SQL, hashes_sql)}) AS (start, high, low)",
    )
    earliest_df = windows_df.groupBy("high", "low").agg(
        F.min(struct("is_unnamed", *DOC_KEYS, "start")).alias("first")
    )
    return (
        earliest_df.select("first.*")
        .groupBy(*DOC_KEYS)
        .agg(collect_list("start").alias("firsts"))
    )


def _window_starts_sql(window: int) -> str:
    """Build SQL for the indices in ``lines`` at which non-blank windows start."""
    has_content_sql = (
        f"exists(slice(lines, i + 1, {window}), line -> btrim(line, ' \\t\\r') <> '')"
    )
    return f"filter(transform(lines, (line, i) -> i), i -> i + {window} <= size(lines) AND {has_content_sql})"
