"""Audit the raw log for schema drift and inspect fields outside the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, try_parse_json

from ladderlens.functions.columns import with_pushdown_barrier, aliased_exprs
from ladderlens.plans.dataset import Dataset
from ladderlens.sources.log import decode_lines
from ladderlens.sources.schemas import (
    BATTLE_FIELDS,
    PLAYER_FIELDS,
    WARCLAN_FIELDS,
    to_struct_ddl,
)

_KNOWN_FIELDS = {
    "battle": BATTLE_FIELDS,
    "player": PLAYER_FIELDS,
    "warclan": WARCLAN_FIELDS,
}
# Map the prefix of a variant's type name to its JSON type. All other types are numbers.
_JSON_KIND_SQL = """
    CASE entry.type WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' WHEN 'STR' THEN 'string'
                    WHEN 'BOO' THEN 'boolean' WHEN 'VOI' THEN 'null' ELSE 'number' END
"""


def winner_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the meaning of the winner flag against crown counts, which exist only in the raw log."""
    return compare_flag_with_crowns(Dataset(spark, data_dir).lines())


def compare_flag_with_crowns(lines: DataFrame) -> DataFrame:
    """Count the accepted lines by winner ``flag`` and by which side has more crowns.

    If flag 1 corresponds to ``side1``, run the jobs with ``winner_is_index``.
    """
    # Read crown as a variant so any type is accepted in the same parse without marking the line malformed.
    fields_with_crowns = {
        **BATTLE_FIELDS,
        "players": f"array<{to_struct_ddl({**PLAYER_FIELDS, 'crown': 'variant'})}>",
    }
    crown_exprs = [
        f"if(schema_of_variant({crown}) = 'BIGINT', bigint({crown}), NULL) AS crowns{side}"
        for side, crown in enumerate(["get(players, 0).crown", "get(players, 1).crown"])
    ]
    crown_lead_sql = """
        CASE WHEN crowns0 > crowns1 THEN 'side0' WHEN crowns0 < crowns1 THEN 'side1'
             WHEN crowns0 = crowns1 THEN 'level' ELSE 'unknown' END
    """
    return (
        decode_lines(lines, fields_with_crowns)
        .filter("verdict = 'accepted'")
        .selectExpr("winner", *crown_exprs)
        .groupBy(
            *aliased_exprs(
                flag="coalesce(string(winner), 'absent')", crown_lead=crown_lead_sql
            )
        )
        .agg(*aliased_exprs(lines="count(*)"))
        .selectExpr("*", "lines / sum(lines) OVER (PARTITION BY flag) AS share")
    )


def log_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every key and value type in the raw log to detect new, dropped and mistyped fields."""
    return profile_fields(Dataset(spark, data_dir).lines())


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the line count and first and last file per ``scope``, ``field`` and JSON type (``kind``).

    Lines have few distinct schemas, so they are pre-aggregated by file and schema before exploding.
    """
    players_sql = (
        "coalesce(try_variant_get(document, '$.players', 'array<variant>'), array())"
    )
    line_schema_sql = f"""
        concat({_fields_sql("battle", "document", "$")},
               flatten(transform({players_sql}, player -> {_fields_sql("player", "player", "$")})),
               {_fields_sql("warclan", "document", "$.warclan")})
    """
    field_types_sql = f"transform(shape, entry -> struct(entry.scope, entry.field, {_JSON_KIND_SQL} AS kind))"
    known_fields = [
        f"{scope}.{field}"
        for scope, fields in _KNOWN_FIELDS.items()
        for field in fields
    ]
    return (
        lines.withColumn("document", with_pushdown_barrier(try_parse_json("line")))
        .withColumn("shape", with_pushdown_barrier(expr(line_schema_sql)))
        .groupBy("file_name", "shape")
        .count()
        .selectExpr("file_name", "count", f"inline(array_distinct({field_types_sql}))")
        .groupBy("scope", "field", "kind")
        .agg(
            *aliased_exprs(
                lines="sum(count)",
                first_file="min(file_name)",
                last_file="max(file_name)",
            )
        )
        .withColumn("known", concat_ws(".", "scope", "field").isin(known_fields))
    )


def _fields_sql(scope: str, variant: str, path: str) -> str:
    """Build SQL for an array of (scope, field, type), one per key of the object at ``path``; empty for non-objects."""
    entries_sql = (
        f"map_entries(try_variant_get({variant}, '{path}', 'map<string, variant>'))"
    )
    field_struct_sql = f"struct('{scope}' AS scope, entry.key AS field, left(schema_of_variant(entry.value), 3) AS type)"
    return f"coalesce(transform({entries_sql}, entry -> {field_struct_sql}), array())"
