"""Built-in queries: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that run a job return its persisted output. They take a ``store``, which defaults to a new
one in the shared folder; rerunning with the same store resumes the job. Time-dependent queries
take a ``clock``, which defaults to the reference time of the sample dataset.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""

from datetime import datetime, timezone

SAMPLE_CLOCK = datetime(2026, 11, 1, 1, 0, tzinfo=timezone.utc)
SAMPLE_CLOCK_AFTER_FETCHING = datetime(2026, 11, 1, 2, 45, tzinfo=timezone.utc)
SAMPLE_TRAINING_END = datetime(2026, 10, 31, 12, 0, tzinfo=timezone.utc)
