"""Command-line interface: ``python -m routecast <job> --input <folder> --store <folder>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from routecast.functions.times import DAY, MINUTE
from routecast.jobs import backfill, build, cycle, ingest, maintenance, roads
from routecast.queries.catalogue import discover_queries
from routecast.session import session_builder
from routecast.settings import DEFAULT_SETTINGS, Gaps, Settings
from routecast.sources.feeds import MET, SOLAR, SOLAR_LIVE
from routecast.sources.inputs import Inputs
from routecast.streaming import forecast, monitoring, refresh
from routecast.streaming import ingest as stream_ingest
from routecast.streaming.batches import CATCH_UP, Pace

# Each command's options are derived from its function's parameter names.
JOBS: dict[str, Callable[..., Any]] = {
    "cycle": cycle.run_cycle,
    "ingest": ingest.ingest_feed,
    "import-history": ingest.import_history,
    "import-route-history": ingest.import_route_history,
    "import-archive": ingest.import_archive,
    "current": build.build_current,
    "build": build.build_grids,
    "publish": build.publish_grids,
    "publish-blended": build.publish_blended_grids,
    "backfill": backfill.backfill_runs,
    "load-roads": roads.load_road_files,
    "replace-roads": roads.replace_roads,
    "upsert-current": maintenance.upsert_current,
    "quarantine": maintenance.quarantine_impossible,
    "summarise": maintenance.summarise_histories,
    "maintain": maintenance.maintain_histories,
    "compact": maintenance.compact_store,
    "expire": maintenance.expire_store,
    "list-unused": maintenance.list_unused,
    "stream-ingest": stream_ingest.ingest_responses,
    "stream-dedupe-met": stream_ingest.dedupe_met,
    "stream-current": forecast.track_current,
    "stream-grids": refresh.refresh_grids,
    "stream-scores": forecast.verify_temperatures,
    "stream-progress": monitoring.track_fetch_progress,
    "stream-health": monitoring.track_fetch_health,
    "stream-rate-limits": monitoring.track_rate_limits,
}

FEEDS = {"solar": SOLAR, "live": SOLAR_LIVE, "met": MET}

_NUMERIC_OPTIONS = {
    "--lookback-minutes": (
        DEFAULT_SETTINGS.lookback / MINUTE,
        "age of the oldest issue that counts",
    ),
    "--step-minutes": (DEFAULT_SETTINGS.step / MINUTE, "spacing of the grid's times"),
    "--days": (
        DEFAULT_SETTINGS.span / DAY,
        "how far the grid reaches from the race start",
    ),
    "--tolerance-deg": (
        DEFAULT_SETTINGS.tolerance_deg,
        "gap at which a site is off its route",
    ),
    "--wind-height-m": (
        DEFAULT_SETTINGS.wind_height_m,
        "height at which the grid states wind speed",
    ),
    "--roughness-m": (DEFAULT_SETTINGS.roughness_m, "roughness length of the ground"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, or run a query and write its result as Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("routecast").setLevel(logging.INFO)
    builder = session_builder(f"routecast {args.function.__name__}")
    spark = builder.config(map=dict(args.conf)).getOrCreate()

    result = args.function(**_build_job_kwargs(args, spark))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.command == "query":
        result.write.parquet(args.output)


def _build_job_kwargs(args: argparse.Namespace, spark: SparkSession) -> dict[str, Any]:
    """Build the selected function's keyword arguments from the parsed command line."""
    now = datetime.now(timezone.utc)
    factories = {
        "spark": lambda: spark,
        "folder": lambda: args.input,
        "inputs": lambda: Inputs(spark, args.input, **dict(args.table)),
        "store": lambda: args.store,
        "feed": lambda: FEEDS[args.feed],
        "dataset": lambda: args.dataset,
        "route_id": lambda: args.route_id,
        "clock": lambda: args.clock or now,
        "fixed_clock": lambda: args.clock,
        "trained_until": lambda: args.trained_until or now,
        "pace": lambda: Pace(args.every, args.files_per_batch),
        "settings": lambda: Settings(
            lookback=timedelta(minutes=args.lookback_minutes),
            tolerance_deg=args.tolerance_deg,
            step=timedelta(minutes=args.step_minutes),
            span=timedelta(days=args.days),
            gaps=Gaps(args.gaps),
            wind_height_m=args.wind_height_m,
            roughness_m=args.roughness_m,
            colons=not args.no_colons,
            storage_options=args.storage_options,
        ),
    }
    parameters = inspect.signature(args.function).parameters
    return {
        name: factory() for name, factory in factories.items() if name in parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routecast", description="Route weather jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers.add_parser, name, job)

    query_parser = subparsers.add_parser(
        "query", help="Write the result of a ready-made query as Parquet."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in discover_queries().items():
        command_parser = _add_command(query_subparsers.add_parser, name, function)
        command_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    function: Callable[..., Any],
) -> argparse.ArgumentParser:
    """Add a subcommand for ``function``, using the first line of its docstring as help text."""
    summary = (inspect.getdoc(function) or "").partition("\n")[0].replace("``", "")
    parser = add_parser(name, help=summary, description=summary)
    parser.set_defaults(function=function)
    parameters = inspect.signature(function).parameters
    add_arg = parser.add_argument
    param_names = parameters.keys()
    key_value_kwargs = {"nargs": 2, "action": "append", "default": []}

    if param_names & {"inputs", "folder"}:
        add_arg(
            "--input",
            required="folder" in param_names,
            help="folder of the tables, as <name>.parquet",
        )
    if "inputs" in param_names:
        add_arg(
            "--table",
            **key_value_kwargs,
            metavar=("NAME", "PATH"),
            help="take one table from elsewhere",
        )
    if "store" in param_names:
        is_required = parameters["store"].default is not None
        add_arg(
            "--store",
            required=is_required,
            help="folder for the tables and files that jobs keep",
        )
    if "feed" in param_names:
        add_arg(
            "--feed",
            required=True,
            choices=FEEDS,
            help="live is solar without its forecasts",
        )
    if "dataset" in param_names:
        add_arg(
            "--dataset",
            required=True,
            help="Parquet dataset with one folder for each issue",
        )
        add_arg(
            "--route-id",
            required=True,
            type=int,
            help="the route that the dataset belongs to",
        )
    if param_names & {"clock", "fixed_clock"}:
        add_arg("--clock", type=datetime.fromisoformat, help="ISO 8601; default: now")
    if "trained_until" in param_names:
        add_arg(
            "--trained-until",
            type=datetime.fromisoformat,
            help="ISO 8601; default: now",
        )
    if "pace" in param_names:
        add_arg(
            "--every",
            help="keep running at this interval, e.g. '1 minute'; default: catch up",
        )
        add_arg("--files-per-batch", type=int, default=CATCH_UP.files_per_batch)
    if "settings" in param_names:
        for option, (default, help_text) in _NUMERIC_OPTIONS.items():
            add_arg(
                option,
                type=float,
                default=default,
                metavar="N",
                help=f"{help_text} ({default:g})",
            )
        add_arg(
            "--gaps",
            choices=[gaps.value for gaps in Gaps],
            default=DEFAULT_SETTINGS.gaps.value,
        )
        add_arg(
            "--no-colons",
            action="store_true",
            help="name weather files without colons, for HDFS",
        )
        add_arg(
            "--storage-options",
            default="",
            help="URI query for Arrow's access to weather files",
        )
    add_arg(
        "--conf", **key_value_kwargs, metavar=("KEY", "VALUE"), help="a Spark setting"
    )
    return parser
