"""Input table locations, with batch and streaming readers."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast import schemas
from routecast.functions.times import local_to_instant
from routecast.sources.feeds import FEEDS, MET, Feed
from routecast.sources.history import HistoryTable, filter_issued_after
from routecast.sources.road_files import UPLOAD_GLOB, read_road_folder
from routecast.sources.scans import read_with_small_splits, with_file_name
from routecast.sources.storage import Storage
from routecast.sources.table import Table

INPUT_SCHEMAS = {
    "routes": schemas.ROUTES,
    "route_vertices": schemas.ROUTE_VERTICES,
    "road_files": schemas.ROAD_FILES,
    "responses": schemas.RESPONSES,
    "solar_history": schemas.SOLAR_HISTORY,
    "met_history": schemas.MET_HISTORY,
    "build_runs": schemas.BUILD_RUNS,
    "archive_files": schemas.ARCHIVE_FILES,
    "solar_archive": schemas.get_archive_schema(schemas.SOLAR_HISTORY),
    "met_archive": schemas.get_archive_schema(schemas.MET_HISTORY),
}

_HISTORY_TABLE_NAMES = {feed.history for feed in FEEDS}
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_CASTABLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float"),
}


class Inputs:
    """A job's input tables, read from ``<folder>/<name>.parquet`` unless overridden by name.

    A location is a Parquet file, a Parquet folder, or a versioned ``Table`` written by a job.

    >>> Inputs(spark, "/data/landing", solar_history="/data/store/solar_history").solar_history
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **locations: str
    ) -> None:
        if unknown := sorted(set(locations) - set(INPUT_SCHEMAS)):
            raise ValueError(f"Unknown input tables: {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._locations = locations

    @cached_property
    def routes(self) -> DataFrame:
        """Each route's length, site counts, time zone and race start."""
        return self.read("routes")

    @cached_property
    def route_vertices(self) -> DataFrame:
        """The stored road geometry of each route, with ``vertex_id`` defining the vertex order."""
        return self.read("route_vertices")

    @cached_property
    def road_files(self) -> DataFrame:
        """Uploaded road files, from a table or from a folder of ``route_id=<id>/*.dat``."""
        location = self.location("road_files")
        if Storage(self.spark, location).has_match(f"{location}/{UPLOAD_GLOB}"):
            return read_road_folder(self.spark, location)
        return self.read("road_files")

    @cached_property
    def responses(self) -> DataFrame:
        """All recorded attempts to fetch a site from a feed, with response status and body."""
        return self.read("responses")

    @cached_property
    def solar_history(self) -> DataFrame:
        """All stored issues of the solar feed: forecasts and live estimates."""
        return self.read("solar_history")

    @cached_property
    def met_history(self) -> DataFrame:
        """All stored issues of the met feed, with one copy per account that fetched the issue."""
        return self.read("met_history")

    @cached_property
    def build_runs(self) -> DataFrame:
        """The route and as-of time of every past grid build."""
        return self.read("build_runs")

    def location(self, name: str) -> str:
        """Return the path of an input table."""
        if name in self._locations:
            return self._locations[name]
        if self._folder is None:
            raise ValueError(f"No location was given for {name}")
        return f"{self._folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the table's location."""
        if self._folder is None and name not in self._locations:
            return False
        location = self.location(name)
        storage = Storage(self.spark, location)
        return storage.is_file(location) or storage.is_folder(location)

    def moved(self, **locations: str) -> "Inputs":
        """Return a copy with the given locations overridden and no cached DataFrames."""
        return Inputs(self.spark, self._folder, **{**self._locations, **locations})

    def read(self, name: str, file_names: bool = False) -> DataFrame:
        """Read a full input table, adding the source file name column if ``file_names`` is set."""
        location = self.location(name)
        schema = INPUT_SCHEMAS[name]
        table = self._kept(name)
        if table.exists:
            return table.read(file_names=file_names)

        def read_parquet(spark: SparkSession) -> DataFrame:
            df = spark.read.parquet(location)
            if not set(schema) <= set(conform_to_schema(df, schema).columns):
                # Spark infers the schema from one file, which may lack columns that others have.
                df = spark.read.parquet(location, mergeSchema=True)
            return conform_to_schema(with_file_name(df) if file_names else df, schema)

        return self._open(name, read_parquet)

    def history(self, feed: Feed) -> DataFrame:
        """Return all stored issues of a feed."""
        return self.met_history if feed.name == MET.name else self.solar_history

    def recent(self, feed: Feed, cutoff: datetime) -> DataFrame:
        """Return the feed's rows issued after ``cutoff``, pruning older partitions.

        The met feed is optional: if its history is missing, the result is empty.
        """
        if feed is MET and not self.has(feed.history):
            return self.spark.createDataFrame([], schemas.to_ddl(feed.schema))
        history_table = HistoryTable(self.spark, self.location(feed.history), feed)
        if history_table.exists:
            return history_table.read_after(cutoff)
        history_df = self.history(feed)
        schemas.require_columns(
            history_df, feed.history, feed.schema, ["prediction_date"]
        )
        return filter_issued_after(history_df, cutoff)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input's existing and new files as a stream, using its declared schema.

        A versioned table may contain uncommitted files, so its commit log is streamed instead:
        one row per commit, with the ``added`` folders to pass to ``read_added``.
        """
        location = self.location(name)
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        if self.is_kept(name):
            reader = self.spark.readStream.options(**options)
            return reader.schema("added array<string>").json(f"{location}/versions")
        if Storage(self.spark, location).is_file(location):
            # The file stream source accepts a folder or a glob, but not a plain file path.
            folder, separator, file_name = location.rpartition("/")
            location = f"{folder}{separator}{{{file_name}}}"
        schema = schemas.to_ddl(INPUT_SCHEMAS[name])
        return self._open(
            name,
            lambda spark: spark.readStream.options(**options)
            .schema(schema)
            .parquet(location),
        )

    def is_kept(self, name: str) -> bool:
        """Return whether an input is a versioned ``Table`` rather than plain Parquet."""
        return Table(self.spark, self.location(name)).exists

    def read_added(self, name: str, folders: Iterable[str]) -> DataFrame:
        """Read the given folders of a versioned table.

        Folders that have since been replaced are skipped; their rows arrive with the replacement.
        """
        table = self._kept(name, INPUT_SCHEMAS[name])
        return table.read(sorted(set(folders) & set(table.folders)))

    def _kept(self, name: str, schema: schemas.Schema | None = None) -> Table:
        table = Table(self.spark, self.location(name), schema=schema)
        table.holds_series = name in _HISTORY_TABLE_NAMES
        return table

    def _open(
        self, name: str, read_fn: Callable[[SparkSession], DataFrame]
    ) -> DataFrame:
        return (
            read_with_small_splits(self.spark, read_fn)
            if name in _HISTORY_TABLE_NAMES
            else read_fn(self.spark)
        )


def conform_to_schema(df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Conform data written by other tools to ``schema``.

    Renames camelCase measures, casts compatible numeric types and treats ``timestamp_ntz`` as UTC.
    """
    renames = {
        field: name for name, field in MET.fields.items() if name not in df.columns
    }
    if renames.keys() & set(df.columns):
        df = df.withColumnsRenamed(renames)
    casts = {}
    for name, actual_type in df.dtypes:
        expected_type = schema.get(name, actual_type)
        if (actual_type, expected_type) == ("timestamp_ntz", "timestamp"):
            casts[name] = local_to_instant(F.col(name), F.lit("UTC"))
        elif actual_type != expected_type and actual_type in _CASTABLE_TYPES.get(
            expected_type, ()
        ):
            casts[name] = F.col(name).cast(expected_type)
    return df.withColumns(casts) if casts else df
