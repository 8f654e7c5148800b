"""Versioned Parquet tables with atomic commits, so an interrupted job exposes no partial writes.

With plain Parquet folders, readers can see an incomplete append, and an overwrite deletes the old
data first. Here every write goes to a new folder, and a small, numbered JSON manifest then lists
the folders that make up the table::

    <table>/data/<write id>/<partition>=<value>/part-*.parquet
    <table>/versions/00000001.json

Files are never modified or deleted. A table supports a single writer; a concurrent writer fails
on commit.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.schemas import Schema, to_ddl, require_columns
from routecast.sources.partitions import Partitioning, partition_value
from routecast.sources.scans import (
    ROWS_PER_FILE,
    SPLIT_BYTES,
    read_with_small_splits,
    create_unsorted_writer,
    with_file_name,
)
from routecast.sources.storage import Storage


class Table:
    """A snapshot of a table at the time it was opened, plus changes made through this instance.

    Attributes:
        folders: the data folders, relative to the table path unless registered with ``adopt``.
        schema: the declared columns plus all columns ever written. Files may lack some of them.
        batch_id: the ID of the last committed micro-batch, which streams use to detect replays.
        ledgers: the folders of each ``IdempotencyLedger``, persisted by the next commit.
    """

    # Whether the data is so highly compressed that it must be read in small splits.
    holds_series = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        schema: Schema | None = None,
        continuous: Iterable[str] = (),
    ) -> None:
        """Open a table. High-cardinality columns in ``continuous`` are not dictionary-encoded."""
        self._options = {
            f"parquet.enable.dictionary#{name}": "false" for name in continuous
        }
        if self._options:
            # Snappy barely compresses numeric columns that are not dictionary-encoded.
            self._options["compression"] = "zstd"
        if self.holds_series:
            self._options["parquet.block.size"] = str(SPLIT_BYTES)
            self._options["maxRecordsPerFile"] = str(ROWS_PER_FILE)
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._storage = Storage(spark, path)
        versions = self._storage.names(f"{path}/versions")
        manifest = {"version": 0, "folders": [], "schema": {}, "batch_id": -1}
        if versions:
            manifest = json.loads(
                self._storage.read_text(f"{path}/versions/{versions[-1]}")
            )
        self.version: int = manifest["version"]
        self.folders: list[str] = manifest["folders"]
        self.schema: dict[str, str] = {**(schema or {}), **manifest["schema"]}
        self.batch_id: int = manifest["batch_id"]
        self.ledgers: dict[str, list[str]] = manifest.get("ledgers", {})
        self._committed_ledgers = dict(self.ledgers)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    def read(
        self, folders: Iterable[str] | None = None, file_names: bool = False
    ) -> DataFrame:
        """Read the given folders (default: all). ``file_names`` adds the source file column."""
        if not self.schema:
            raise FileNotFoundError(f"There is no table at {self.path}")
        paths = [
            f"{self.path}/{folder}" if folder.startswith("data/") else folder
            for folder in (self.folders if folders is None else folders)
        ]

        def read_parquet(spark: SparkSession) -> DataFrame:
            df = spark.read.schema(to_ddl(self.schema)).parquet(*paths)
            return with_file_name(df) if file_names else df

        if not paths:
            return read_parquet(self.spark).filter(F.lit(False))
        return (
            read_with_small_splits(self.spark, read_parquet)
            if self.holds_series
            else read_parquet(self.spark)
        )

    def folders_for(self, df: DataFrame) -> list[str]:
        """Return the folders that overlap the partitions of ``df``."""
        if not self.partitioning or not self.folders:
            return list(self.folders)
        # Collects only one small value per partition, regardless of the row count.
        partitions = df.select(self.partitioning.value()).distinct().collect()
        values = [str(value) for (value,) in partitions]
        prefixes = {
            value[:length] for value in values for length in range(len(value) + 1)
        }
        return [
            folder for folder in self.folders if partition_value(folder) in prefixes
        ]

    def unseen(
        self, df: DataFrame, keys: Sequence[str], scan_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows whose keys are not in the table. Equal keys must share a partition.

        ``scan_filter`` narrows the table scan and must hold for every row of ``df``.
        """
        folders = self.folders_for(df) if self.schema.keys() >= set(keys) else []
        if not folders:
            return df
        stored_df = (
            self.read(folders)
            if scan_filter is None
            else self.read(folders).filter(scan_filter)
        )
        stored_df = stored_df.selectExpr(*(f"{key} AS _stored_{key}" for key in keys))
        join_conditions = [
            F.col(key).eqNullSafe(F.col(f"_stored_{key}")) for key in keys
        ]
        return df.join(stored_df.distinct(), join_conditions, "left_anti")

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without modifying existing data."""
        self.commit(self.stage(df), batch_id=batch_id)

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows with new keys, which makes the append idempotent."""
        self.append(self.unseen(df, keys))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.commit(self.stage(df), drop=self.folders)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to existing and new rows."""
        affected_folders = self.folders_for(updates_df)
        if affected_folders:
            updates_df = self.read(affected_folders).unionByName(
                updates_df, allowMissingColumns=True
            )
        self.commit(
            self.stage(merge_fn(updates_df)), drop=affected_folders, batch_id=batch_id
        )

    def adopt(self, dataset_path: str) -> None:
        """Register an existing, unpartitioned Parquet dataset in place, without copying it."""
        self._admit(self.spark.read.parquet(dataset_path))
        self.commit([f"{self._storage.qualified(dataset_path)}/"])

    def stage(
        self, df: DataFrame, partitioning: Partitioning | None = None
    ) -> list[str]:
        """Write rows to new folders and return them. They stay invisible until committed."""
        self._admit(df)
        folder = f"data/{uuid.uuid4().hex}"
        target_path = f"{self.path}/{folder}"
        layout = partitioning or self.partitioning
        if not layout:
            df.write.options(**self._options).parquet(target_path)
            return [folder]
        partitioned_df = layout.arrange(df)
        skip_sort = layout.arrives_grouped and not layout.order
        writer = (
            create_unsorted_writer(partitioned_df)
            if skip_sort
            else partitioned_df.write
        )
        writer.options(**self._options).partitionBy(layout.name).parquet(target_path)
        return [f"{folder}/{name}" for name in self._storage.names(target_path)]

    def commit(
        self, add: Sequence[str], drop: Iterable[str] = (), batch_id: int | None = None
    ) -> None:
        """Atomically add the folders in ``add`` to the table and remove those in ``drop``."""
        dropped = set(drop)
        manifest = {
            "version": self.version + 1,
            "folders": [
                *(folder for folder in self.folders if folder not in dropped),
                *add,
            ],
            "added": list(add),
            "schema": self.schema,
            "batch_id": self.batch_id if batch_id is None else batch_id,
            "ledgers": self.ledgers,
        }
        previous_state = self.folders, self.batch_id, self._committed_ledgers
        if (
            self.exists
            and (manifest["folders"], manifest["batch_id"], self.ledgers)
            == previous_state
        ):
            return
        manifest_name = f"{manifest['version']:08d}.json"
        self._storage.create_text(
            f"{self.path}/versions", manifest_name, json.dumps(manifest)
        )
        self.version, self.folders = manifest["version"], manifest["folders"]
        self.batch_id, self._committed_ledgers = manifest["batch_id"], dict(
            self.ledgers
        )

    def unused_folders(self) -> list[str]:
        """Return replaced or uncommitted folders, safe to delete while no job uses the table."""
        used, unused = set(self.folders), []
        for write_id in self._storage.names(f"{self.path}/data"):
            names = self._storage.names(f"{self.path}/data/{write_id}")
            folders = [f"data/{write_id}/{name}" for name in names if "=" in name] or [
                f"data/{write_id}"
            ]
            unused += [
                f"{self.path}/{folder}" for folder in folders if folder not in used
            ]
        return unused

    def _admit(self, df: DataFrame) -> None:
        """Evolve the schema with the new columns of ``df``; existing ones must keep their type."""
        existing_cols = [name for name in df.columns if name in self.schema]
        require_columns(df, self.path, self.schema, existing_cols)
        self.schema.update(df.dtypes)
