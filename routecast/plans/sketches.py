"""Approximate data profiles built from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.functions.times import to_local_date
from routecast.plans.units import select_from_feeds
from routecast.plans.verification import compute_forecast_errors
from routecast.schemas import SCALAR_MEASURES, SITE_KEYS, SITE_CELL_KEYS

# 2**14 HyperLogLog registers have a standard error of 0.8 percent.
REGISTER_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

_DAY_KEYS = ["feed", "issue_day"]


def count_series_rows(solar: DataFrame, met: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) per feed, site and issue, the unit in which a history is appended."""
    series = select_from_feeds(solar, met, *SITE_KEYS, "prediction_date")
    return series.groupBy(series.columns).agg(F.count("*").alias("n_rows"))


def daily_summaries(
    solar: DataFrame, met: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Return HLL sketches of distinct sites and cells, and total rows, per feed and issue day."""
    group_cols = ["feed", to_local_date("prediction_date").alias("issue_day")]
    return (
        select_from_feeds(solar, met, *SITE_CELL_KEYS, "prediction_date")
        .groupBy(group_cols)
        .agg(
            F.hll_sketch_agg(F.xxhash64(*SITE_KEYS), REGISTER_BITS).alias("sites"),
            F.hll_sketch_agg(F.xxhash64(*SITE_CELL_KEYS), REGISTER_BITS).alias("cells"),
        )
        .join(
            row_counts.groupBy(group_cols).agg(F.sum("n_rows").alias("n_rows")),
            _DAY_KEYS,
            "left",
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one per feed and issue day."""
    sketches = (F.hll_union_agg(name).alias(name) for name in ("sites", "cells"))
    return summaries.groupBy(_DAY_KEYS).agg(F.sum("n_rows").alias("n_rows"), *sketches)


def build_history_profile(summaries: DataFrame) -> DataFrame:
    """Estimate daily distinct counts and the cumulative cell count from ``daily_summaries``."""
    cumulative_cells = F.hll_union_agg("cells").over(
        Window.partitionBy("feed").orderBy("issue_day")
    )
    return summaries.select(
        "feed",
        "issue_day",
        "n_rows",
        F.hll_sketch_estimate("sites").alias("approx_sites"),
        F.hll_sketch_estimate("cells").alias("approx_cells"),
        F.hll_sketch_estimate(cumulative_cells).alias("approx_cells_to_date"),
    )


def compute_measure_percentiles(current: DataFrame) -> DataFrame:
    """Compute the range and approximate percentiles of the current forecast by route and measure."""
    long_df = current.unpivot("route_id", list(SCALAR_MEASURES), "measure", "value")
    return _summarize_distribution(long_df, ["route_id", "measure"], [10, 50, 90])


def compute_error_quantiles(solar: DataFrame) -> DataFrame:
    """Compute quantiles and the maximum of absolute error by measure and lead time, across routes."""
    abs_errors = compute_forecast_errors(solar).withColumn("value", F.abs("error"))
    return (
        _summarize_distribution(abs_errors, ["measure", "lead_hours"], [50, 90, 99])
        .drop("min_value")
        .withColumnsRenamed({"n_values": "n_pairs", "max_value": "max_error"})
    )


def _summarize_distribution(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", probabilities, RANK_ACCURACY).alias("found"),
            F.max("value").alias("max_value"),
        )
        .selectExpr(
            *keys,
            "n_values",
            "min_value",
            *(
                f"found[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
            "max_value",
        )
    )
