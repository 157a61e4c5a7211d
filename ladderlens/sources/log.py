"""Read and validate the raw battle log: newline-delimited JSON with one battle record per line.

Decoding assigns each line a ``verdict``: ``accepted``, ``skipped`` if it is blank, or the first
matching rejection reason:

* ``malformed``: the line is not a single JSON object, or a known field has the wrong type;
* ``bad_date``: the date is not a valid timestamp;
* ``few_players``: the record has fewer than two players;
* ``no_tag``: one of the first two players has no tag.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, monotonically_increasing_id

from ladderlens.functions.columns import with_pushdown_barrier, aliased_exprs
from ladderlens.functions.times import parse_utc_timestamp
from ladderlens.operators.joins import broadcast_if_small
from ladderlens.operators.sightings import fill_null_numbers
from ladderlens.sources.schemas import BATTLE_FIELDS, to_schema_ddl
from ladderlens.sources.tables import overwrite_table
from ladderlens.storage.scratch import stage

_LINES_PER_LOAD = 10**12
MAX_LOADS = 2**63 // _LINES_PER_LOAD

_UNPARSED = "_unparsed"
_STRICT_JSON = {
    "columnNameOfCorruptRecord": _UNPARSED,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_IS_BLANK = r"NOT line RLIKE '[^ \t\r\n]'"
_VERDICT_EXPR = f"""
    CASE WHEN {_IS_BLANK} THEN 'skipped'
         WHEN record IS NULL OR record.{_UNPARSED} IS NOT NULL THEN 'malformed'
         WHEN ts IS NULL THEN 'bad_date'
         WHEN coalesce(array_size(record.players), 0) < 2 THEN 'few_players'
         WHEN get(record.players, 0).utag IS NULL OR get(record.players, 1).utag IS NULL THEN 'no_tag'
         ELSE 'accepted' END
"""
IS_REJECTED = "verdict NOT IN ('accepted', 'skipped')"


class RejectedLinesError(ValueError):
    """Raised when a job in strict mode encounters rejected lines."""


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that contain only spaces, tabs and line terminators."""
    return lines.filter(f"NOT ({_IS_BLANK})")


def decode_lines(
    lines: DataFrame, fields: Mapping[str, str] = BATTLE_FIELDS
) -> DataFrame:
    """Parse the ``line`` column once, adding ``verdict``, the timestamp ``ts`` and the record's fields."""
    record = from_json(
        "line", to_schema_ddl({**fields, _UNPARSED: "string"}), _STRICT_JSON
    )
    return (
        lines.withColumn("record", with_pushdown_barrier(record))
        .withColumn("ts", with_pushdown_barrier(parse_utc_timestamp("record.date")))
        .selectExpr(
            *lines.columns,
            f"{_VERDICT_EXPR} AS verdict",
            "ts",
            *(f"record.`{name}`" for name in fields),
        )
    )


def nullify_non_rejected_text(decoded: DataFrame) -> DataFrame:
    """Set ``line`` to null for all non-rejected rows to reduce storage size."""
    return decoded.withColumn("line", expr(f"if({IS_REJECTED}, line, NULL)"))


def select_accepted_records(decoded: DataFrame) -> DataFrame:
    """Return the unmodified nested record of each accepted line."""
    return decoded.filter("verdict = 'accepted'").drop("line", "verdict")


def select_accepted_battles(decoded: DataFrame) -> DataFrame:
    """Return the nested record of each accepted line, with null numeric fields filled with 0."""
    return fill_null_numbers(select_accepted_records(decoded))


def accepted_players(decoded: DataFrame) -> DataFrame:
    """Flatten `select_accepted_battles` to one row for each of a battle's first two players."""
    return (
        select_accepted_battles(decoded)
        .selectExpr("*", "posexplode(slice(players, 1, 2)) AS (side, player)")
        .selectExpr(
            *(
                "line_id",
                "side",
                "date",
                "ts",
                "game",
                "mode",
                "round",
                "type",
                "winner",
                "player.*",
            ),
            *(
                f"warclan.{name} AS war_{name}"
                for name in ("day", "hour_seg", "period")
            ),
            "get(warclan.training, side) AS war_training",
        )
    )


def select_rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return the raw text of each rejected line with its source location and rejection reason."""
    source_cols = [name for name in ("line_id", "file_name") if name in decoded.columns]
    return decoded.filter(IS_REJECTED).selectExpr(
        *source_cols, "verdict AS reason", "line"
    )


def quarantine(decoded: DataFrame, path: str, *, strict: bool = False) -> DataFrame:
    """Write the rejected lines to ``path`` and return them. If ``strict``, raise when there are any."""
    rejected = overwrite_table(select_rejected_lines(decoded), path)
    if strict and (reason_counts := dict(rejected.groupBy("reason").count().collect())):
        raise RejectedLinesError(
            f"rejected lines by reason: {reason_counts}; they are in {path}"
        )
    return rejected


def to_battle_records(decoded: DataFrame, load: int) -> DataFrame:
    """Return one load's accepted records, with a ``rec_id`` that sorts after those of all lower-numbered loads."""
    if not 0 <= load < MAX_LOADS:
        raise ValueError(f"a load's number must be from 0 to {MAX_LOADS - 1}")
    is_valid_id = (
        "line_id IS NOT NULL"
        if load == 0
        else f"line_id BETWEEN 0 AND {_LINES_PER_LOAD - 1}"
    )
    validated_id = f"if({is_valid_id}, line_id, raise_error('a line number is missing, or too large for a numbered load'))"
    return select_accepted_records(decoded).selectExpr(
        f"{load * _LINES_PER_LOAD}L + {validated_id} AS rec_id", "*"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob, optionally compressed, as ``line_id``, ``line`` and file metadata."""
    return assign_line_ids(with_file_metadata(_read_text_files(spark, path)))


def read_log(
    spark: SparkSession,
    path: str,
    id_key: str | None = None,
    narrow: Callable[[DataFrame], DataFrame] = lambda decoded: decoded,
) -> DataFrame:
    """Read and decode the log files at ``path`` in a single pass; see `decode_lines` and `with_file_metadata`.

    ``line_id`` numbers the lines from 1 across files in name order, which requires staging them. ``narrow``
    may nullify or drop columns before staging, but must preserve every row. If the collector adds its own
    sequence number to each record, pass that JSON key as ``id_key``; it is then used as ``line_id`` and the
    result is lazy. Raw text is retained only for rejected lines.
    """
    fields = {**BATTLE_FIELDS, id_key: "bigint"} if id_key else BATTLE_FIELDS
    decoded = narrow(
        nullify_non_rejected_text(
            decode_lines(with_file_metadata(_read_text_files(spark, path)), fields)
        )
    )
    return (
        decoded.withColumnRenamed(id_key, "line_id").drop("_block")
        if id_key
        else assign_line_ids(decoded)
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a text source with its file's name, path and modification time (``collected_at``)."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_name AS file_name",
        "_metadata.file_modification_time AS collected_at",
        "_metadata.file_block_start AS _block",
        "value AS line",
    )


def assign_line_ids(lines: DataFrame, files_by: Sequence[str] = ()) -> DataFrame:
    """Stage `with_file_metadata` output and add a ``line_id`` from 1, ordering files by ``files_by`` and path.

    Lines are numbered in place within each file block, avoiding a global sort. Only the per-block line counts
    are sorted, and their number is bounded by the input splits that Spark already lists to read the files.
    """
    lines = stage(lines.withColumn("_serial", monotonically_increasing_id()))
    block_id = "xxhash64(file_path, _block) AS _block_id"
    block_stats = lines.groupBy(*files_by, "file_path", "_block").agg(
        *aliased_exprs(lines="count(*)", first="min(_serial)")
    )
    order_by = ", ".join(
        [*files_by, "url_decode(replace(file_path, '+', '%2B'))", "_block"]
    )
    offsets = block_stats.selectExpr(
        block_id, f"sum(lines) OVER (ORDER BY {order_by}) - lines + 1 - first AS _shift"
    )
    with_offsets = lines.selectExpr("*", block_id).join(
        broadcast_if_small(offsets), "_block_id"
    )
    return with_offsets.selectExpr(
        "_serial + _shift AS line_id", "* EXCEPT (_block_id, _block, _serial, _shift)"
    )


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)
