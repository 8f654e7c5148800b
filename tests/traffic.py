"""Test helpers for inspecting the shuffles a job performs when writing to stored tables."""

import io
import re
import threading
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame

from routecast.sources.table import Table

_PRINT_LOCK = threading.Lock()


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges in the physical plan whose input includes ``column``."""
    with _PRINT_LOCK, redirect_stdout(io.StringIO()) as plan_buffer:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", plan_buffer.getvalue(), re.MULTILINE
    )
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)


@contextmanager
def staged_writes(table_name: str, column: str = "dni"):
    """Record the row count and ``count_shuffles_with_column`` for each non-empty write to a table."""
    original_stage, writes = Table.stage, []

    def stage_and_record(table, rows, partitioning=None):
        folders = original_stage(table, rows, partitioning)
        layout = partitioning or table.partitioning
        if table.path.endswith(table_name) and (n_rows := table.read(folders).count()):
            writes.append(
                (
                    n_rows,
                    count_shuffles_with_column(
                        layout.arrange(rows) if layout else rows, column
                    ),
                )
            )
        return folders

    with patch.object(Table, "stage", stage_and_record):
        yield writes
