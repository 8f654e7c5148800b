"""Incremental processing with idempotency ledgers and aggregate tables."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routecast.schemas import Schema
from routecast.sources.partitions import Partitioning, partition_value
from routecast.sources.table import Table

# A partition of an aggregate table is compacted once this many batches have appended to it.
FOLDERS_PER_PARTITION = 32


class IdempotencyLedger(Table):
    """Tracks the work items, such as requests or runs, that a table has already processed.

    Entries are committed together with their data rows in the owning table's next commit, and are
    retained after those rows are merged or expire. Items that produced no rows are also recorded.
    """

    def __init__(
        self,
        owner: Table,
        name: str,
        schema: Schema,
        partitioning: Partitioning | None = None,
    ) -> None:
        super().__init__(owner.spark, f"{owner.path}/{name}", partitioning, schema)
        self._owner, self._name = owner, name
        self.folders = owner.ledgers.get(name, [])

    def enter(self, processed_df: DataFrame) -> None:
        """Stage the ledger columns of ``processed_df`` for the owning table's next commit."""
        self.folders = [*self.folders, *self.stage(processed_df.select(*self.schema))]
        self._owner.ledgers[self._name] = self.folders


class AggregateTable(Table):
    """A merge-on-read table that aggregates all its input with ``combine_fn``.

    ``combine_fn`` must be associative and commutative. Each update writes only its own partial
    aggregates, which are merged with the rest at read time.
    """

    holds_series = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning,
        combine_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, partitioning)
        self._combine = combine_fn

    def read_combined(self) -> DataFrame:
        """Read the table and merge its partial aggregates."""
        return self._combine(self.read())

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate and append a micro-batch, skipping batches that were already committed."""
        if self.batch_id < batch_id:
            self.append(self._combine(batch_df), batch_id)
            self.compact(FOLDERS_PER_PARTITION)

    def compact(self, min_folders: int = 2) -> None:
        """Compact the partitions that span at least ``min_folders`` folders."""
        folder_counts = Counter(map(partition_value, self.folders))
        if to_compact := [
            name
            for name in self.folders
            if folder_counts[partition_value(name)] >= min_folders
        ]:
            self.commit(
                self.stage(self._combine(self.read(to_compact))), drop=to_compact
            )
