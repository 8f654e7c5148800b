"""Read and write forecast series in splits small enough to fit in task memory."""

import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import get_conf_bytes

# A row takes about 10 bytes in Parquet and 200 in memory, so Spark's default 128 MB split would
# expand to gigabytes in a single task.
SPLIT_BYTES = 8 * 2**20

# Roughly one split. Keeps one file's per-row results small enough to broadcast, regardless of how
# many rows a task writes.
ROWS_PER_FILE = 500_000

# Each open file buffers up to one row group.
OPEN_FILES_PER_TASK = 64

FILE_NAME_COLUMN = "_file"

_SPLIT_CONFIG_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": SPLIT_BYTES // 16,
}


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run the batch or streaming read ``read_fn`` with input splits of about ``SPLIT_BYTES``.

    Spark takes the split size from the session that opened the files. The read therefore runs in
    a separate session and is passed back through a global temp view, so the caller's config and
    other scans are unaffected. A Parquet row group is never split.
    """
    return _transfer_to_session(
        spark, read_fn(_clone_session(spark, frozenset(spark.conf.getAll.items())))
    )


def create_unsorted_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer whose tasks keep one file open per partition and write rows unsorted.

    By default, Spark first sorts each task's rows by partition, spilling large inputs to disk.
    This writer falls back to sorting only once a task has ``OPEN_FILES_PER_TASK`` files open.
    """
    spark = df.sparkSession
    return _transfer_to_session(
        _clone_session(spark, frozenset(spark.conf.getAll.items())), df
    ).write


def with_file_name(scan_df: DataFrame) -> DataFrame:
    """Add ``FILE_NAME_COLUMN`` with each row's source file. Filtering on it prunes other files.

    The value includes the parent folder, because a task reuses file names across partitions.
    """
    return scan_df.withColumn(
        FILE_NAME_COLUMN, F.substring_index("_metadata.file_path", "/", -2)
    )


def _transfer_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    view_name = f"scan_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=4)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A micro-batch session also lists application-level configs, which already apply.
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    for key, max_bytes in _SPLIT_CONFIG_LIMITS.items():
        session.conf.set(key, min(max_bytes, get_conf_bytes(spark, key)))
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK)
    return session
