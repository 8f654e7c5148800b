"""Read histories collected by single-route tools, which lack route IDs and row numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from routecast.functions.numbers import nan_as_null
from routecast.operators.joins import splittable_join
from routecast.schemas import (
    ARCHIVE_FILES,
    HISTORY_KEYS,
    get_archive_schema,
    require_columns,
)
from routecast.sources.feeds import Feed
from routecast.sources.inputs import conform_to_schema

# Default for archived solar rows with a null period.
DEFAULT_PERIOD = "PT5M"

_ISSUE_FOLDER_PATTERN = r"\Aprediction_date=(\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d)\z"


def read_single_route_history(
    spark: SparkSession, dataset_path: str, feed: Feed, route_id: int
) -> DataFrame:
    """One route's Parquet dataset, with a ``prediction_date=<UTC time>`` folder for each issue.

    Measures may have camel-case names, times need no zone and files may lack the band columns.
    Each file becomes one ``request_id`` and each of its rows a ``record_no``, so that of two rows
    for one cell the later still wins.
    """
    inferred_schema = spark.read.parquet(dataset_path, mergeSchema=True).schema
    # By default, Spark would parse the partition timestamp in the session time zone.
    data_fields = [
        field for field in inferred_schema if field.name != "prediction_date"
    ]
    read_schema = StructType(
        [*data_fields, StructField("prediction_date", TimestampNTZType())]
    )
    df = spark.read.schema(read_schema).parquet(dataset_path)
    id_cols = {
        "route_id": F.lit(route_id).cast("bigint"),
        "request_id": F.xxhash64(
            F.lit(route_id), "prediction_date", "_metadata.file_name"
        ),
        "record_no": F.col("_metadata.row_index").cast("int"),
    }
    df = conform_to_schema(
        df.withColumns(id_cols).select(*inferred_schema.names, *id_cols), feed.schema
    )
    require_columns(df, dataset_path, feed.schema, HISTORY_KEYS.keys() - {"ingest_seq"})
    feed_cols = [name for name in feed.schema if name in df.columns]
    return df.select("request_id", "record_no", *feed_cols)


def join_archive_metadata(
    archive_df: DataFrame, files_df: DataFrame, feed: Feed
) -> DataFrame:
    """Join archived rows to their file's route and issue time; set ``reason`` on invalid rows."""
    require_columns(files_df, "archive_files", ARCHIVE_FILES)
    missing_cols = {
        name: F.lit(None).cast("double")
        for name in feed.fields
        if name not in archive_df.columns
    }
    archive_df = archive_df.withColumns(missing_cols)
    require_columns(archive_df, feed.archive, get_archive_schema(feed.schema))
    if "period" in feed.schema:
        archive_df = archive_df.fillna({"period": DEFAULT_PERIOD})

    timestamp_str = F.regexp_extract(
        F.replace("folder", F.lit("%3A"), F.lit(":")), _ISSUE_FOLDER_PATTERN, 1
    )
    metadata_df = files_df.withColumn(
        "prediction_date", F.try_to_timestamp(F.concat(timestamp_str, F.lit("Z")))
    )
    rejection_reason = (
        F.when(F.col("folder").isNull(), "unknown_file")
        .when(F.col("prediction_date").isNull(), "bad_folder")
        .when(F.col("period_end").isNull(), "no_time")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_place")
    )
    cleaned_df = nan_as_null(archive_df, ["latitude", "longitude", *feed.fields])
    return splittable_join(cleaned_df, metadata_df, ["file_id"], "left").withColumn(
        "reason", rejection_reason
    )
