"""Builders for small test tables. Rows specify only the columns relevant to their test."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from routecast.sources.feeds import MET
from routecast.sources.inputs import INPUT_SCHEMAS

NAN = float("nan")
MIDNIGHT = datetime(2026, 11, 1, tzinfo=timezone.utc)
DEFAULT_AS_OF = MIDNIGHT + timedelta(hours=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

_COLUMN_DEFAULTS = {
    "route_id": 1,
    "site_prefix": "T",
    "length_km": 40.0,
    "grid_sites": 5,
    "solar_sites": 2,
    "met_sites": 2,
    "met_accounts": 1,
    "time_zone": "UTC",
    "race_start": MIDNIGHT.replace(tzinfo=None),
    "file_name": "road.dat",
    "uploaded_at": MIDNIGHT,
    "product": "forecast",
    "account_no": 1,
    "latitude": -12.0,
    "longitude": 131.0,
    "period": "PT30M",
    "batch_at": MIDNIGHT,
    "received_at": MIDNIGHT,
    "attempt": 1,
    "status": 200,
    "prediction_date": MIDNIGHT,
    "period_end": MIDNIGHT,
    "as_of": DEFAULT_AS_OF,
    "folder": "prediction_date=2026-11-01 00:00:00",
}
_AUTO_INCREMENT_COLUMNS = (
    "vertex_id file_id row_id response_id request_id ingest_seq run_id".split()
)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of the test race."""
    return MIDNIGHT + timedelta(minutes=minutes)


def place(km: float) -> dict:
    """Return the coordinates at a distance along the test road, which runs due south."""
    return {"latitude": -12 - km / 20, "longitude": 131.0}


def road(*distances: float, route_id: int = 1) -> list[dict]:
    return [
        {"route_id": route_id, "distance_km": km, **place(km)}
        for km in distances or (0, 10, 20, 30, 40)
    ]


def make_solar_row(km: float, minute: float, **overrides) -> dict:
    """Build a solar row whose half-hour period is centred on ``minute``."""
    return {**place(km), "period_end": at(minute + 15), **overrides}


def body(*records) -> str:
    return json.dumps({"records": list(records)})


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table, filling omitted columns with defaults and auto-incrementing IDs."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    rows_with_defaults = [
        {
            **_COLUMN_DEFAULTS,
            **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_number),
            **row,
        }
        for row_number, row in enumerate(rows, 1)
    ]
    result = pa.Table.from_pylist(rows_with_defaults, schema)
    if name.endswith("_archive"):
        return result.rename_columns(
            [MET.fields.get(column, column) for column in schema.names]
        )
    return result


def table(spark, name: str, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet. By default they contain only one route and its road."""
    folder.mkdir(parents=True, exist_ok=True)
    rows_by_table = {"routes": [{}], "route_vertices": road(), **tables}
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


@contextmanager
def setting(spark, name: str, value: str):
    """Override a Spark config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
