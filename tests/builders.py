"""Builders for small test input tables. All names, prices and data errors are synthetic."""

import json
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from eventimpact.sources.schemas import SOURCE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

_ids = count(1)


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(rows, _to_arrow_schema(SOURCE_SCHEMAS[table_name]))


def make_df(spark, schema: str, rows):
    """Create a DataFrame from tuples without starting a Python worker."""
    arrow_schema = _to_arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def _to_arrow_schema(schema: str) -> pa.Schema:
    fields = [field.split() for field in schema.split(", ")]
    return pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])


def make_source_df(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def write_source_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table. Other tables are created empty if missing."""
    for table_name in SOURCE_SCHEMAS:
        table_dir = data_dir / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])),
                table_dir / "_landing",
            )
            (table_dir / "_landing").rename(table_dir / f"{next(_ids)}.parquet")
    return str(data_dir)


def payload(endpoint: str, body, race_round=None, **overrides) -> dict:
    return {
        "payload_id": next(_ids),
        "series": "cup",
        "endpoint": endpoint,
        "season": 2026,
        "round": race_round,
        "fetched_at": utc_timestamp("2026-04-01"),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_races_body(races: list) -> str:
    return json.dumps({"MRData": {"RaceTable": {"Races": races}}})


def race(
    race_round, race_date, race_name="Alpha GP", finishers=None, season=2026
) -> dict:
    """Build a race entry in the API's format; ``finishers`` are (driver, team, position) tuples."""
    entry = {
        "season": str(season),
        "round": str(race_round),
        "raceName": race_name,
        "date": race_date,
    }
    if finishers is not None:
        entry["Results"] = [
            {
                "position": position,
                "Driver": {"driverId": driver},
                "Constructor": {"constructorId": team},
            }
            for driver, team, position in finishers
        ]
    return entry


def make_calendar_payload(*races: dict, **overrides) -> dict:
    return payload("races", make_races_body(list(races)), **overrides)


def make_results_payload(
    race_round: int, race_date: str, race_name: str, finishers, **overrides
) -> dict:
    body = make_races_body(
        [
            race(
                race_round,
                race_date,
                race_name,
                finishers,
                overrides.get("season", 2026),
            )
        ]
    )
    return payload("results", body, race_round, **overrides)


def make_price_bar(ticker: str, timestamp: str, close, **overrides) -> dict:
    return {
        "bar_id": next(_ids),
        "ticker": ticker,
        "bar_ts": utc_timestamp(timestamp),
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 100,
        "fetched_at": utc_timestamp("2026-04-01"),
        **overrides,
    }


def make_sponsor_row(team, symbol, **overrides) -> dict:
    row = {"line_no": next(_ids), "constructor": team, "yfinance_ticker": symbol}
    return {**row, "currency": "USD", **overrides}


def make_stored_result(
    team, position, race_date="2025-06-08", race_round="1", **overrides
) -> dict:
    return {
        "series": "cup",
        "season": "2025",
        "round": race_round,
        "race_name": "Old GP",
        "date": race_date,
        "driver": f"{team}-1",
        "constructor": team,
        "position": position,
        "loaded_on": day("2025-12-31"),
        **overrides,
    }


def make_stored_price(ticker, team, race_date, timestamp, close, **overrides) -> dict:
    return {
        "ticker": ticker,
        "constructor": team,
        "race_date": race_date,
        "date": datetime.fromisoformat(timestamp),
        "currency": "USD",
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 100,
        **overrides,
    }


def make_example_tables() -> dict[str, list[dict]]:
    """Build a hand-checkable dataset with two races: Sunday 8 March and Wednesday 18 March."""
    first_race_finishers = [
        ("r1", "red", "10"),
        ("r2", "red", "2"),
        ("b1", "blue", "1"),
        ("g1", "green", "3"),
    ]
    closes = {
        "AAA": {
            "03-05": 90,
            "03-06": 100,
            "03-09": 110,
            "03-13": 120,
            "03-18": 999,
            "03-19": 90,
        },
        "EDGE": {"03-02": 50, "03-15": 40},
        "FAR": {"02-27": 5, "03-16": 6},
        "BOTH": {"03-06": 20, "03-09": 20},
        "ZERO": {"03-06": 0, "03-09": 1},
        "GAP": {"03-05": 7, "03-06": None, "03-09": 8},
    }
    sponsors = {
        "Red": ["AAA", "EDGE", "FAR", "BOTH"],
        "Blue": ["BOTH", "ZERO", "GAP", "GONE"],
    }
    return {
        "api_payloads": [
            make_calendar_payload(
                race(1, "2026-03-08"), race(2, "2026-03-18", "King's GP")
            ),
            make_results_payload(1, "2026-03-08", "Alpha GP", first_race_finishers),
            make_results_payload(2, "2026-03-18", "King's GP", [("r1", "red", "4")]),
        ],
        "teams": [
            {"constructor": t.lower(), "display_name": t}
            for t in ("Red", "Blue", "Green")
        ],
        "sponsors": [
            make_sponsor_row(team, symbol)
            for team in sponsors
            for symbol in sponsors[team]
        ],
        "price_bars": [
            make_price_bar(ticker, f"2026-{month_day}", close)
            for ticker in closes
            for month_day, close in closes[ticker].items()
        ],
    }
