"""Track how the solar forecast for each site and period changes between issues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from routecast.functions.numbers import nan_as_null
from routecast.operators.ordering import latest_per
from routecast.schemas import SITE_CELL_KEYS, require_columns
from routecast.sources.feeds import SOLAR
from routecast.sources.history import get_ingest_order_columns

IS_FORECAST = "period_end > prediction_date"

_ENSEMBLE_STATISTICS = ("mean", "median", "min", "max", "stddev")


def deduplicate_issue_rows(solar: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep the last ingested row per issue, site and period, and convert NaN to null.

    This limits each cell to one row per issue, regardless of how many duplicates were ingested.
    """
    keys = [*SITE_CELL_KEYS, "prediction_date"]
    require_columns(solar, SOLAR.history, SOLAR.schema, [*keys, *measures])
    latest_rows = latest_per(solar, keys, get_ingest_order_columns(solar)).select(
        *keys, *measures
    )
    return nan_as_null(latest_rows, measures)


def versions(solar: DataFrame) -> DataFrame:
    """Build a type 2 SCD history of each cell's irradiance, with validity ranges in issue time."""
    irradiance = F.struct("dni", "dhi")
    cell_window = _issue_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    issue_columns = {
        "is_change": ~irradiance.eqNullSafe(
            F.lag(irradiance).over(_issue_order_window())
        ),
        "issue_no": F.row_number().over(_issue_order_window()),
        "end_no": F.count("*").over(cell_window) + 1,
    }
    version_columns = {
        "version_no": F.row_number().over(_issue_order_window()),
        "known_from": F.col("prediction_date"),
        "known_to": F.lead("prediction_date").over(_issue_order_window()),
        "n_issues": F.coalesce(F.lead("issue_no").over(_issue_order_window()), "end_no")
        - F.col("issue_no"),
    }
    return (
        deduplicate_issue_rows(solar, ["dni", "dhi"])
        .withColumns(issue_columns)
        .filter("is_change")
        .withColumns(version_columns)
        .select(
            *SITE_CELL_KEYS,
            "version_no",
            "known_from",
            "known_to",
            "dni",
            "dhi",
            "n_issues",
        )
    )


def compute_revisions(solar: DataFrame) -> DataFrame:
    """Summarise the change in DNI from each cell's previous forecast, per route and issue."""
    return (
        _get_dni_forecasts(solar)
        .withColumn("change", F.col("dni") - F.lag("dni").over(_issue_order_window()))
        .groupBy("route_id", "prediction_date")
        .agg(
            F.count("*").alias("n_cells"),
            F.count("change").alias("n_compared"),
            F.expr("count_if(change <> 0) AS n_changed"),
            F.avg("change").alias("mean_change"),
            F.avg(F.abs("change")).alias("mean_abs_change"),
            F.max(F.abs("change")).alias("max_abs_change"),
        )
    )


def lagged_ensemble(solar: DataFrame) -> DataFrame:
    """Compute ensemble statistics over all DNI forecasts issued for each cell.

    The median is taken from a sorted window because the ``median`` aggregate would buffer all
    ensemble members in memory.
    """
    dni_order_window = Window.partitionBy(*SITE_CELL_KEYS).orderBy("dni")
    cell_window = dni_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_members = F.count("*").over(cell_window)
    upper_median = F.when(
        n_members % 2 == 0, F.lead("dni").over(dni_order_window)
    ).otherwise(F.col("dni"))
    return (
        _get_dni_forecasts(solar)
        .select(
            *SITE_CELL_KEYS,
            F.row_number().over(dni_order_window).alias("rank"),
            n_members.alias("n_members"),
            ((F.col("dni") + upper_median) / 2).alias("dni_median"),
            F.avg("dni").over(cell_window).alias("dni_mean"),
            F.min("dni").over(cell_window).alias("dni_min"),
            F.max("dni").over(cell_window).alias("dni_max"),
            F.stddev_samp("dni").over(cell_window).alias("dni_stddev"),
        )
        .filter("rank = (n_members + 1) DIV 2")
        .select(
            *SITE_CELL_KEYS,
            "n_members",
            *(f"dni_{name}" for name in _ENSEMBLE_STATISTICS),
        )
    )


def _get_dni_forecasts(solar: DataFrame) -> DataFrame:
    return deduplicate_issue_rows(solar, ["dni"]).filter(
        f"{IS_FORECAST} AND dni IS NOT NULL"
    )


def _issue_order_window() -> WindowSpec:
    return Window.partitionBy(*SITE_CELL_KEYS).orderBy("prediction_date")
