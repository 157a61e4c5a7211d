"""Builders for small test inputs. All players, clans and battles are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderlens import SEASON, clean_sightings
from ladderlens.operators.sides import to_sides
from ladderlens.sources.schemas import BATTLE_FIELDS, TABLE_SCHEMAS

START = datetime(2024, 10, 1, 12, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR
DECK_A = "0102030405060708"
DECK_B = "05060708090a0b0c"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `START`."""
    return START + timedelta(seconds=seconds)


def player(utag: str | None, deck: str | None = DECK_A, **fields) -> dict:
    """Build a player record that passes all eligibility checks by default."""
    profile_defaults = {
        "ctag": "#X",
        "trophies": 8000,
        "ctrophies": 1500,
        "exp": 50,
        "league": 7,
        "bestleague": 8,
    }
    battle_defaults = {
        "evo": "",
        "tower": "",
        "strength": 14.0,
        "elixir": 2.25,
        "touch": 1,
        "score": 0,
    }
    return {"utag": utag, "deck": deck, **profile_defaults, **battle_defaults, **fields}


def battle(
    seconds: float = 0, first: dict | None = None, second: dict | None = None, **fields
) -> dict:
    """Build an eligible battle record, won by the first player and collected one minute later."""
    return {
        "collected_at": at(seconds + 60),
        "date": at(seconds).isoformat().replace("+00:00", "Z"),
        "game": "ladder",
        "mode": "standard",
        "round": 0,
        "type": "pvp",
        "winner": 1,
        "players": [first or player("#A"), second or player("#B", DECK_B, elixir=4.5)],
        **fields,
    }


def swap_sides(sighting: dict) -> dict:
    """Return the same battle as reported by the other player."""
    return {
        **sighting,
        "players": sighting["players"][::-1],
        "winner": 1 - (sighting["winner"] or 0),
    }


def as_line(sighting: dict, **options) -> str:
    """Serialize the sighting as a JSON line of the raw log."""
    return json.dumps(
        {key: value for key, value in sighting.items() if key in BATTLE_FIELDS},
        **options,
    )


def assign_rec_ids(sightings: Iterable[dict]) -> list[dict]:
    """Default each sighting's ``rec_id`` to its 1-based position."""
    return [
        {"rec_id": rec_id, **sighting}
        for rec_id, sighting in enumerate(sightings, start=1)
    ]


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def make_battles_df(spark: SparkSession, sightings: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of sightings with the schema of the battles table."""
    return make_input_df(spark, "battles", assign_rec_ids(sightings))


def make_sides_df(spark: SparkSession, sightings: Iterable[dict]) -> DataFrame:
    """Clean the sightings and return one row per battle side."""
    return to_sides(clean_sightings(make_battles_df(spark, sightings), SEASON), SEASON)


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first. Timestamps stay timezone-aware."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )
