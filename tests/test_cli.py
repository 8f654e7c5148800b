"""Tests that the CLI dispatches to every job and query and forwards its options."""

import inspect
from unittest.mock import create_autospec, patch

import pytest

from routecast import cli
from routecast.jobs import maintenance
from routecast.sources.feeds import SOLAR
from routecast.sources.history import HistoryTable
from routecast.sources.partitions import partition_value
from routecast.sources.table import Table
from tests.builders import at, make_solar_row, write_tables
from tests.compare import tuples


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_job_receives_required_arguments(spark, command):
    job = cli.JOBS[command]
    job_params = inspect.signature(job).parameters
    required_options = {
        "feed": ["--feed", "met"],
        "dataset": ["--dataset", "old", "--route-id", "7"],
    }
    options = [
        option
        for name in required_options
        if name in job_params
        for option in required_options[name]
    ]
    with patch.dict(cli.JOBS, {command: create_autospec(job)}) as jobs:
        cli.main([command, "--store", "somewhere", *options])
        assert jobs[command].call_args.kwargs["store"] == "somewhere"


@pytest.mark.parametrize(
    "arguments, entry", [([], "stream-grids"), (["query"], "weather_grid")]
)
def test_help_lists_jobs_and_queries(capsys, arguments, entry):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert entry in capsys.readouterr().out


def test_jobs_streams_and_queries_run(spark, tmp_path, store):
    folder = write_tables(
        tmp_path / "input", solar_history=[make_solar_row(0, 120)], responses=[{}]
    )
    common_args = ["--input", folder, "--store", store]
    clock_args = ["--clock", "2026-11-01T10:30+09:30"]
    cli.main(["build", *common_args, *clock_args, "--step-minutes", "60"])
    cli.main(["stream-health", *common_args])
    cli.main(
        ["query", "site_coverage", "--input", folder, "--output", f"{store}/coverage"]
    )
    cli.main(
        [
            "query",
            "source_freshness",
            "--input",
            folder,
            "--output",
            f"{store}/ages",
            *clock_args,
        ]
    )
    assert Table(spark, f"{store}/weather_grid").read().count() == 5 * 3
    assert tuples(Table(spark, f"{store}/fetch_health").read(), "n_ok") == [(1,)]
    assert tuples(spark.read.parquet(f"{store}/coverage"), "coverage") == [(0.5,)]
    assert tuples(spark.read.parquet(f"{store}/ages"), "age_minutes") == [
        (None,),
        (60,),
    ]


def test_history_is_imported_compacted_and_expired(spark, tmp_path, store):
    solar_rows = [{"prediction_date": at(-300), "dni": 1}, {"dni": 2}, {"dni": 3}]
    folder = write_tables(tmp_path / "input", solar_history=solar_rows)
    cli.main(["import-history", "--input", folder, "--store", store, "--feed", "solar"])
    cli.main(["compact", "--store", store])
    cli.main(["expire", "--store", store, "--clock", "2026-11-01T01:00Z"])
    history = HistoryTable(spark, f"{store}/solar_history", SOLAR)
    assert tuples(history.read(), "dni", "n_merged") == [(3, 2)]
    # Expiry removed every row of the older day, so it also wrote a directory with no partitions.
    unused_partitions = sorted(
        map(partition_value, maintenance.list_unused(spark, store))
    )
    assert unused_partitions == ["", "20261031", "2026103119", "2026110100"]
