"""Fault injection that simulates a node failure when a job commits to a table."""

import threading
from collections.abc import Callable
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from routecast.sources.table import Table


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


def run_with_commit_failures(job: Callable):
    """Retry a job until it completes, failing the first commit to each table.

    Each failure occurs after the rows are written but before they are committed to the table.
    """
    original_commit = Table.commit
    lock = threading.Lock()
    failed_paths = set()

    def failing_commit(table, *args, **kwargs):
        with lock:
            if table.path not in failed_paths:
                failed_paths.add(table.path)
                raise InjectedFailure(table.path)
        original_commit(table, *args, **kwargs)

    with patch.object(Table, "commit", failing_commit):
        while True:
            n_prior_failures = len(failed_paths)
            try:
                result = job()
            except (InjectedFailure, StreamingQueryException):
                if len(failed_paths) == n_prior_failures:
                    raise
            else:
                assert failed_paths
                return result
