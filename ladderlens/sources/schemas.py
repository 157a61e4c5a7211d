"""Explicit schemas for the battle log and input tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping


def to_schema_ddl(fields: Mapping[str, str]) -> str:
    """Return the Spark DDL schema string for the given columns."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def to_struct_ddl(fields: Mapping[str, str]) -> str:
    """Return the Spark DDL struct type for the given fields."""
    return f"struct<{to_schema_ddl(fields)}>"


# JSON fields of a log record, mapped to their Spark types.
PLAYER_FIELDS = {
    "utag": "string",
    "ctag": "string",
    "trophies": "int",
    "ctrophies": "int",
    "exp": "int",
    "league": "int",
    "bestleague": "int",
    "deck": "string",
    "evo": "string",
    "tower": "string",
    "strength": "double",
    "elixir": "double",
    "touch": "int",
    "score": "int",
}
WARCLAN_FIELDS = {
    "day": "int",
    "hour_seg": "int",
    "period": "string",
    "training": "array<boolean>",
}
BATTLE_FIELDS = {
    "date": "string",
    "game": "string",
    "mode": "string",
    "round": "int",
    "type": "string",
    "winner": "int",
    "players": f"array<{to_struct_ddl(PLAYER_FIELDS)}>",
    "warclan": to_struct_ddl(WARCLAN_FIELDS),
}

_BATTLES_SCHEMA = to_schema_ddl(
    {"rec_id": "bigint", "collected_at": "timestamp", **BATTLE_FIELDS}
)

TABLE_SCHEMAS = {
    "battles": _BATTLES_SCHEMA,
    "moderated_battles": _BATTLES_SCHEMA,
    "account_reviews": "review_id bigint, reviewed_at timestamp, utag string, verdict string",
    "battle_lines": "line_id bigint, file_name string, line string",
    "player_profiles": (
        "fetch_id bigint, utag string, fetched_at timestamp, name string, region string, ctag string, "
        "trophies int, ctrophies int, exp int, league int, bestleague int, owned string"
    ),
    "deck_requests": "request_id bigint, requested_at timestamp, utag string, picks string",
    "cards": "code string, name string, kind string, rarity string, cost int, can_evolve boolean",
    "balance_changes": "change_id bigint, code string, effective_at timestamp, kind string, note string",
}

# ID and arrival time columns that jobs depend on. Any other missing column is read as null.
REQUIRED_COLUMNS = frozenset(
    "rec_id collected_at line_id fetch_id fetched_at request_id requested_at review_id reviewed_at".split()
)
