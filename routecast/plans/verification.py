"""Score forecasts against the solar feed's later estimates of actual conditions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.functions.numbers import zero_noise
from routecast.functions.times import DAY, HOUR, add_micros, to_micros, micros_between
from routecast.plans.revisions import IS_FORECAST, deduplicate_issue_rows
from routecast.schemas import QUANTILE_COLUMNS, SCALAR_MEASURES, SITE_CELL_KEYS
from routecast.sources.history import get_recency_columns


def with_lead_hours(forecasts: DataFrame) -> DataFrame:
    """Add ``lead_hours``: the whole hours from a forecast's issue time to the end of its period."""
    lead_hours = micros_between("prediction_date", "period_end") / to_micros(HOUR)
    return forecasts.withColumn("lead_hours", lead_hours.cast("int"))


def join_forecasts_to_estimates(
    solar: DataFrame, measures: Sequence[str], extra_measures: Sequence[str] = ()
) -> DataFrame:
    """Return every forecast with its ``lead_hours`` and the latest estimate for its cell.

    The estimate's ``measures`` are in the ``observed`` struct, which is null if there is no
    estimate yet. ``extra_measures`` lists additional measures to keep from the forecast.
    """
    estimated_at = F.expr(f"if({IS_FORECAST}, NULL, prediction_date)")
    observed = F.max_by(F.struct(*measures), estimated_at).over(
        Window.partitionBy(*SITE_CELL_KEYS)
    )
    return (
        deduplicate_issue_rows(solar, [*measures, *extra_measures])
        .withColumn("observed", observed)
        .filter(IS_FORECAST)
        .transform(with_lead_hours)
    )


def compute_forecast_errors(solar: DataFrame) -> DataFrame:
    """Return the ``error`` (forecast minus estimate) per forecast and measure, excluding nulls."""
    return (
        join_forecasts_to_estimates(solar, SCALAR_MEASURES)
        .withColumns(
            {name: F.expr(f"{name} - observed.{name}") for name in SCALAR_MEASURES}
        )
        .unpivot(["route_id", "lead_hours"], list(SCALAR_MEASURES), "measure", "error")
        .filter("error IS NOT NULL")
    )


def aggregate_errors_by_lead(solar: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE by route, measure and lead time."""
    return (
        compute_forecast_errors(solar)
        .groupBy("route_id", "measure", "lead_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
        .transform(zero_noise, ["bias"])
    )


def compute_band_coverage(solar: DataFrame) -> DataFrame:
    """Compute the fraction of estimates within the forecast's P10-P90 band, excluding nights."""
    band_structs = ", ".join(
        f"struct('{name}' AS measure, {name}10 AS low, {name}90 AS high, observed.{name} AS actual)"
        for name in ("dni", "dhi")
    )
    return (
        join_forecasts_to_estimates(solar, ["dni", "dhi"], QUANTILE_COLUMNS)
        .selectExpr(
            "route_id",
            "int(lead_hours DIV 24) AS lead_days",
            f"inline(array({band_structs}))",
        )
        .filter("high > 0 AND low IS NOT NULL AND actual IS NOT NULL")
        .groupBy("route_id", "measure", "lead_days")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr("count_if(actual < low) AS n_below"),
            F.expr("count_if(actual > high) AS n_above"),
            F.expr("count_if(actual >= low AND actual <= high) / count(*) AS coverage"),
            F.expr("avg(high - low) AS mean_width"),
        )
    )


def compute_persistence_skill(solar: DataFrame) -> DataFrame:
    """Score the DNI forecast against a persistence baseline, by route and lead time in days.

    The baseline is the most recent estimate for the same time of day, using only data available
    when the forecast was issued. ``skill`` is the fraction of the baseline's squared error that
    the forecast removes: 1 is perfect, and below 0 the feed is worse than the baseline.
    """
    estimates = deduplicate_issue_rows(solar.filter(f"NOT {IS_FORECAST}"), ["dni"])
    baselines = estimates.selectExpr(
        *SITE_CELL_KEYS, "prediction_date", "struct(dni) AS estimate"
    )
    days_ahead = F.ceil(
        micros_between("prediction_date", "period_end") / to_micros(DAY)
    )
    # The window frame ends at the forecast's issue time and includes estimates from that issue.
    as_of_window = Window.partitionBy(*SITE_CELL_KEYS).orderBy("prediction_date")
    return (
        join_forecasts_to_estimates(solar, ["dni"])
        .withColumn("days_ahead", days_ahead)
        .withColumn(
            "period_end",
            add_micros("period_end", -F.col("days_ahead") * to_micros(DAY)),
        )
        .unionByName(baselines, allowMissingColumns=True)
        .withColumn(
            "rival", F.last("estimate", ignorenulls=True).over(as_of_window).dni
        )
        .filter("dni IS NOT NULL AND observed.dni IS NOT NULL AND rival IS NOT NULL")
        .groupBy("route_id", "days_ahead")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr("sqrt(avg(pow(dni - observed.dni, 2))) AS forecast_rmse"),
            F.expr("sqrt(avg(pow(rival - observed.dni, 2))) AS persistence_rmse"),
        )
        .withColumn(
            "skill", 1 - F.pow(F.try_divide("forecast_rmse", "persistence_rmse"), 2)
        )
    )


def build_temperature_entries(
    history: DataFrame, measure: str, output_col: str, ahead: bool
) -> DataFrame:
    """Return a history's forecasts (if ``ahead``) or estimates as cell keys plus ``output_col``.

    Each entry is a struct of the recency columns followed by ``degrees``, so the maximum entry is
    the latest.
    """
    entry_struct = f"struct({', '.join(get_recency_columns(history))}, nanvl({measure}, NULL) AS degrees)"
    predicate = IS_FORECAST if ahead else f"NOT {IS_FORECAST}"
    return history.filter(predicate).selectExpr(
        *SITE_CELL_KEYS, f"{entry_struct} AS {output_col}"
    )


def get_latest_entries(entries: DataFrame, entry_cols: Sequence[str]) -> DataFrame:
    """Return the latest ``build_temperature_entries`` struct per cell for each of ``entry_cols``."""
    return entries.groupBy(*SITE_CELL_KEYS).agg(
        *(F.max(name).alias(name) for name in entry_cols)
    )
