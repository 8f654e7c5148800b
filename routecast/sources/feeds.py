"""Definitions of the two weather feeds and parsing of their response bodies."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast import schemas
from routecast.functions.numbers import finite_or_null
from routecast.functions.times import parse_iso_instant


@dataclass(frozen=True)
class Feed:
    """A forecast data source.

    Attributes:
        name: ``solar`` or ``met``.
        products: the response ``product`` values that belong to this feed.
        schema: the schema of the feed's history table.
        measures: the measure columns used by builds.
        fields: mapping from each measure's column name to its field name in a response.
        wrapper: the nested object within a record that contains the measures, if any.
    """

    name: str
    products: tuple[str, ...]
    schema: schemas.Schema
    measures: tuple[str, ...]
    fields: Mapping[str, str]
    wrapper: str | None = None

    @property
    def history(self) -> str:
        """The name of the table that stores every issue of the feed."""
        return f"{self.name}_history"

    @property
    def archive(self) -> str:
        """The name of the table that stores the feed's rows from single-route histories."""
        return f"{self.name}_archive"


SOLAR = Feed(
    "solar",
    ("forecast", "live"),
    schemas.SOLAR_HISTORY,
    schemas.SOLAR_MEASURES,
    {
        **{name: name for name in schemas.SOLAR_VALUE_COLUMNS},
        "pressure_surface_level": "surface_pressure",
        "wind_speed": "wind_speed_10m",
        "wind_direction": "wind_direction_10m",
    },
)

# The solar feed's estimates for past periods, which have no quantile columns.
SOLAR_LIVE = replace(
    SOLAR,
    products=("live",),
    fields={
        name: field
        for name, field in SOLAR.fields.items()
        if name not in schemas.QUANTILE_COLUMNS
    },
)

MET = Feed(
    "met",
    ("met",),
    schemas.MET_HISTORY,
    schemas.MET_MEASURES,
    {
        "temperature": "temperature",
        "pressure_surface_level": "pressureSurfaceLevel",
        "wind_speed": "windSpeed",
        "wind_direction": "windDirection",
    },
    wrapper="values",
)

FEEDS = (SOLAR, MET)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_response_body(responses_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse ``body`` into a ``records`` array using ``fields_ddl`` and add a ``verdict`` column.

    ``verdict`` is the parse status: ``no_body``, ``bad_json``, ``no_records`` or ``ok``. A field of
    the wrong type is parsed as null without affecting other fields.
    """

    def parse_records(element_type: str) -> Column:
        return F.from_json(
            "body", f"records array<{element_type}>", _STRICT_JSON_OPTIONS
        )["records"]

    # A non-object array element breaks the single-pass parse, so fall back to parsing each element.
    record_type = f"struct<{fields_ddl}>"
    records = F.coalesce(
        parse_records(record_type),
        F.transform(
            parse_records("string"),
            lambda text: F.from_json(text, record_type, _STRICT_JSON_OPTIONS),
        ),
    )
    parse_status = (
        F.when(F.array_size("records") > 0, "ok")
        .when(F.col("body").isNull() | ~F.col("body").rlike(r"(?U)\S"), "no_body")
        .when(_is_single_json_value("string", '"_end"', F.lit("_end")), "no_records")
        .otherwise("bad_json")
    )
    is_object = _is_single_json_value(
        "struct<_end: int>", '{"_end": 1}', F.struct(F.lit(1).alias("_end"))
    )
    parsed_df = responses_df.withColumn("records", F.when(is_object, records))
    return parsed_df.withColumn("verdict", parse_status)


def explode_records(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode responses to one row per record, with ``record_no``, ``period_end`` and measure columns.

    Missing or non-numeric measures are null. An invalid body produces a single row. That row, and
    any record with an unparseable timestamp, has a ``fault`` and the offending JSON in ``content``.
    """
    passthrough_columns = [name for name in responses_df.columns if name != "body"]
    measures_ddl = ", ".join(f"{field}: double" for field in feed.fields.values())
    struct_path = "_record"
    if feed.wrapper:
        measures_ddl, struct_path = (
            f"`{feed.wrapper}`: struct<{measures_ddl}>",
            f"_record.`{feed.wrapper}`",
        )
    measure_columns = [
        finite_or_null(f"{struct_path}.{field}").alias(name)
        for name, field in feed.fields.items()
    ]
    is_invalid = F.col("period_end").isNull()
    return (
        parse_response_body(responses_df, f"period_end: string, {measures_ddl}")
        .withColumn("_fault", F.nullif("verdict", F.lit("ok")))
        .selectExpr(
            *passthrough_columns,
            "_fault",
            "if(_fault IS NULL, NULL, body) AS _body",
            "records",
        )
        .select("*", F.posexplode_outer("records").alias("record_no", "_record"))
        .withColumn("period_end", parse_iso_instant(F.col("_record.period_end")))
        .select(
            *passthrough_columns,
            "record_no",
            "period_end",
            *measure_columns,
            F.when(is_invalid, F.coalesce("_fault", F.lit("bad_time"))).alias("fault"),
            F.when(is_invalid, F.coalesce("_body", F.to_json("_record"))).alias(
                "content"
            ),
        )
    )


def _is_single_json_value(dtype: str, sentinel_json: str, sentinel: Column) -> Column:
    """Check whether ``body`` is exactly one valid JSON value that can be parsed as ``dtype``.

    Spark ignores trailing text after the first value and continues past some errors in declared
    fields. The body is therefore validated separately, wrapped in an array and followed by a
    sentinel. The sentinel is the second and last element only if the body parsed cleanly.
    """
    wrapped_json = F.concat(
        F.lit('{"parts": ['), "body", F.lit(f", {sentinel_json}]}}")
    )
    parts = F.from_json(wrapped_json, f"parts array<{dtype}>", _STRICT_JSON_OPTIONS)[
        "parts"
    ]
    return F.slice(parts, 2, 2) == F.array(sentinel)
