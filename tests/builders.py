"""Test data builders. All tags, decks, lines and logs created here are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckmeet.schemas import TABLE_SCHEMAS

DECK_A = "0001020304050607"
DECK_B = "0001020304050608"
DECK_C = "1011121314151617"
START_TIME = datetime(2024, 1, 1)
ABSENT = object()


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def line(
    seconds: float = 0,
    tags: Iterable = ("#P1", "#P2"),
    decks: Iterable = (DECK_A, DECK_B),
    **keys: Any,
) -> str:
    """Build a raw JSON line. ``keys`` override or add top-level fields; pass ``ABSENT`` to omit a field."""
    players = [
        {"utag": tag, "deck": deck} for tag, deck in zip(tags, decks, strict=True)
    ]
    record = {
        "date": f"{at(seconds).isoformat()}Z",
        "round": 0,
        "winner": 0,
        "players": players,
        **keys,
    }
    return json.dumps(
        {key: value for key, value in record.items() if value is not ABSENT},
        ensure_ascii=False,
    )


def match(
    deck0: str = DECK_A,
    deck1: str = DECK_B,
    winner: int = 0,
    seconds: float = 0,
    tags=("#P1", "#P2"),
    trophies=(0, 0),
) -> dict[str, Any]:
    """Build a match archive row without a ``match_id``."""
    player_fields = zip(tags, (deck0, deck1), trophies, strict=True)
    players = [
        {"utag": tag, "deck": deck, "trophies": trophy_count}
        for tag, deck, trophy_count in player_fields
    ]
    return {
        "played_at": at(seconds),
        "game_mode": "open",
        "round_no": 0,
        "winner": winner,
        "players": players,
    }


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return make_df(spark, "line_id bigint, raw string", enumerate(lines))


def make_archive_df(spark: SparkSession, matches: Iterable[dict]) -> DataFrame:
    return make_df(
        spark,
        TABLE_SCHEMAS["match_archive"],
        ({"match_id": match_id, **row} for match_id, row in enumerate(matches)),
    )


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in lines).encode())
    return str(path)
