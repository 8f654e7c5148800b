"""Input table schemas and DataFrame schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

SITE_KEYS = ("route_id", "latitude", "longitude")
SITE_CELL_KEYS = (*SITE_KEYS, "period_end")
ROUTE_CELL_KEYS = ("route_id", "distance_km", "period_end")
GRID_CELL_KEYS = ("route_id", "distance_km", "valid_time")

QUANTILE_COLUMNS = ("dni10", "dni90", "dhi10", "dhi90")
IRRADIANCE_COLUMNS = ("dni", "dhi", *QUANTILE_COLUMNS)
SOLAR_MEASURES = (
    *IRRADIANCE_COLUMNS,
    "air_temp",
    "pressure_surface_level",
    "wind_speed",
    "wind_direction",
)
SOLAR_VALUE_COLUMNS = (*SOLAR_MEASURES, "azimuth", "zenith")
MET_MEASURES = ("temperature", "pressure_surface_level", "wind_speed", "wind_direction")
SCALAR_MEASURES = ("dni", "dhi", "air_temp", "pressure_surface_level", "wind_speed")

ROUTES = {
    "route_id": "bigint",
    "route_name": "string",
    "site_prefix": "string",
    "length_km": "double",
    "grid_sites": "int",
    "solar_sites": "int",
    "met_sites": "int",
    "met_accounts": "int",
    "time_zone": "string",
    "race_start": "timestamp_ntz",
}

ROUTE_VERTICES = {
    "vertex_id": "bigint",
    "route_id": "bigint",
    "distance_km": "double",
    "latitude": "double",
    "longitude": "double",
}

ROAD_FILES = {
    "file_id": "bigint",
    "route_id": "bigint",
    "file_name": "string",
    "uploaded_at": "timestamp",
    "file_text": "string",
}

RESPONSES = {
    "response_id": "bigint",
    "request_id": "bigint",
    "route_id": "bigint",
    "product": "string",
    "account_no": "int",
    "location_name": "string",
    "latitude": "double",
    "longitude": "double",
    "period": "string",
    "batch_at": "timestamp",
    "received_at": "timestamp",
    "attempt": "int",
    "status": "int",
    "error_text": "string",
    "body": "string",
}

HISTORY_KEYS = {
    "ingest_seq": "bigint",
    "route_id": "bigint",
    "prediction_date": "timestamp",
    "period_end": "timestamp",
    "latitude": "double",
    "longitude": "double",
}

SOLAR_HISTORY = {
    **HISTORY_KEYS,
    "period": "string",
    "location_name": "string",
    **dict.fromkeys(SOLAR_VALUE_COLUMNS, "double"),
}

MET_HISTORY = {**HISTORY_KEYS, **dict.fromkeys(MET_MEASURES, "double")}

BUILD_RUNS = {"run_id": "bigint", "route_id": "bigint", "as_of": "timestamp"}

ARCHIVE_FILES = {"file_id": "bigint", "route_id": "bigint", "folder": "string"}
ARCHIVE_ROW = {"file_id": "bigint", "row_id": "bigint"}

WEATHER_GRID = {
    "route_id": "bigint",
    "valid_time": "timestamp",
    "day": "int",
    "time_hhmm": "string",
    "distance_km": "double",
    "dni": "double",
    "dhi": "double",
    "sun_azimuth_deg": "double",
    "sun_elevation_deg": "double",
    "air_temp_c": "double",
    "air_pressure_pa": "double",
    "wind_speed_ms": "double",
    "wind_dir_deg": "double",
    **dict.fromkeys(QUANTILE_COLUMNS, "double"),
    "latitude": "double",
    "longitude": "double",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def get_archive_schema(history_schema: Schema) -> Schema:
    """Return the schema of archived history rows, whose route and issue time come from their file."""
    excluded_columns = ("ingest_seq", "route_id", "prediction_date")
    return ARCHIVE_ROW | {
        name: dtype
        for name, dtype in history_schema.items()
        if name not in excluded_columns
    }


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, input_name: str, schema: Schema, columns: Iterable[str] | None = None
) -> None:
    """Raise ``SchemaError`` unless ``df`` has ``columns`` (default: all) with their ``schema`` types."""
    actual_types = dict(df.dtypes)
    errors = []
    for name in schema if columns is None else columns:
        if name not in actual_types:
            errors.append(f"required column {name} is missing")
        elif actual_types[name] != schema[name]:
            errors.append(
                f"column {name} must be {schema[name]}, not {actual_types[name]}"
            )
    if errors:
        raise SchemaError(f"{input_name}: {'; '.join(errors)}")
