"""Lightweight models, trained on past forecasts and estimates, to correct and summarise forecasts.

Spark aggregates the training rows into a fixed number of statistics, and predictions are plain
column expressions. Models are trained on periods up to ``trained_until`` and applied to later ones.
"""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint
from routecast.functions.times import as_utc
from routecast.plans.revisions import IS_FORECAST, deduplicate_issue_rows
from routecast.plans.verification import (
    get_latest_entries,
    join_forecasts_to_estimates,
    build_temperature_entries,
    with_lead_hours,
)
from routecast.schemas import ROUTE_CELL_KEYS, SITE_CELL_KEYS

CLEAR_SKY_DNI = 1000.0
BAND_QUANTILES = (0.1, 0.9)

# Shrinkage strength: a bucket with this many rows weights its own and its parent's bands equally.
PRIOR_ROWS = 100

REGIME_MEASURES = ("dni", "dhi", "air_temp", "wind_speed")

_FORECAST_COLUMNS = (*SITE_CELL_KEYS, "prediction_date", "dni")

# Errors decrease with brightness and increase with lead time, so bucket by both (at most 4 x 6).
_BAND_BUCKETS = {
    "brightness": f"int(least(3D, dni * 4 / {CLEAR_SKY_DNI}D))",
    "lead_class": "int(least(5D, log(3, 1.5D + lead_hours)))",
}


def correct_dni_forecasts(solar: DataFrame, trained_until: datetime) -> DataFrame:
    """Scale daytime DNI forecasts by a learned factor that varies with brightness."""
    training_rows, scoring_rows = _split_daytime_forecasts(solar, trained_until)
    features = ["dni", f"dni * least(1D, dni / {CLEAR_SKY_DNI}D)"]
    correction = _fit_least_squares(training_rows, "label - dni", features)
    corrected = F.greatest(F.col("dni") + correction, F.lit(0.0))
    return scoring_rows.select(*_FORECAST_COLUMNS, corrected.alias("corrected_dni"))


def predict_dni_bands(
    solar: DataFrame, trained_until: datetime, prior_rows: float = PRIOR_ROWS
) -> DataFrame:
    """Return daytime DNI forecasts with 10th and 90th percentile bands learned from past errors.

    The bands use quantiles of the estimate-to-forecast ratio, bucketed by brightness and lead time.
    Each bucket is shrunk towards its brightness level, and each brightness level towards the global
    quantiles, with a prior weight of ``prior_rows`` rows.
    """
    bucket_columns = {name: F.expr(sql) for name, sql in _BAND_BUCKETS.items()}
    training_rows, scoring_rows = _split_daytime_forecasts(solar, trained_until)
    ratio_quantiles = F.percentile_approx(
        F.expr("greatest(0D, label / dni)"), BAND_QUANTILES
    )
    bucket_stats = (
        training_rows.withColumns(bucket_columns)
        .rollup(*bucket_columns)
        .agg(
            ratio_quantiles.alias("ratios"),
            F.count("*").alias("n"),
            F.grouping_id().alias("pooling"),
        )
        .collect()
    )
    factors, smoothed_ratios = F.lit([1.0, 1.0]), {}
    for bucket in sorted(bucket_stats, key=lambda row: row.pooling, reverse=True):
        predicates = tuple(
            f"{name} = {bucket[name]}"
            for name in bucket_columns
            if bucket[name] is not None
        )
        raw_ratios = np.array(bucket.ratios)
        weight = bucket.n / (bucket.n + prior_rows)
        smoothed_ratios[predicates] = weight * raw_ratios + (
            1 - weight
        ) * smoothed_ratios.get(predicates[:-1], raw_ratios)
        in_bucket = F.expr(" AND ".join(predicates) or "true")
        factors = F.when(
            in_bucket, F.lit(smoothed_ratios[predicates].tolist())
        ).otherwise(factors)
    return (
        scoring_rows.withColumns(bucket_columns)
        .withColumn("factors", factors)
        .selectExpr(
            *_FORECAST_COLUMNS,
            "dni * factors[0] AS dni_low",
            "dni * factors[1] AS dni_high",
        )
    )


def blend_temperature_forecasts(
    solar: DataFrame, met: DataFrame, trained_until: datetime
) -> DataFrame:
    """Blend the latest temperature forecasts of both feeds using a learned weight and offset."""
    entries = (
        build_temperature_entries(solar, "air_temp", "solar", ahead=True)
        .unionByName(
            build_temperature_entries(met, "temperature", "met", ahead=True), True
        )
        .unionByName(
            build_temperature_entries(solar, "air_temp", "estimate", ahead=False), True
        )
    )
    cells = (
        get_latest_entries(entries, ["solar", "met", "estimate"])
        .selectExpr(
            *SITE_CELL_KEYS,
            "solar.degrees AS solar_temp",
            "met.degrees AS met_temp",
            "estimate.degrees AS label",
        )
        .filter("solar_temp IS NOT NULL AND met_temp IS NOT NULL")
    )
    is_training = _is_in_training_period(trained_until)
    mean_sql = "(solar_temp + met_temp) / 2"
    training_rows = cells.filter(is_training).filter("label IS NOT NULL")
    correction = _fit_least_squares(
        training_rows, f"label - {mean_sql}", ["solar_temp - met_temp", "1D"]
    )
    blended = (F.expr(mean_sql) + correction).alias("blended_temp")
    return cells.filter(~is_training).select(
        *SITE_CELL_KEYS, "solar_temp", "met_temp", blended
    )


def cluster_weather_regimes(
    current: DataFrame, n_regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each daytime cell a k-means ``regime``, numbered by ascending mean DNI."""
    cells = checkpoint(
        current.select(*ROUTE_CELL_KEYS, *REGIME_MEASURES).dropna().filter("dhi > 0")
    )
    moments = cells.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name})) AS {name}"
            for name in REGIME_MEASURES
        )
    ).first()
    scaled_features = [
        f"({name} - {mean}D) / {stddev}D"
        for name, (mean, stddev) in moments.asDict().items()
        if stddev
    ]
    if not scaled_features:
        return cells.withColumn("regime", F.lit(0))

    features = array_to_vector(F.expr(f"array({', '.join(scaled_features)})")).alias(
        "features"
    )
    model = KMeans(k=n_regimes, seed=seed, tol=0.01).fit(cells.select(features))
    squared_distances = ", ".join(
        " + ".join(
            f"pow({feature} - {coordinate}D, 2)"
            for feature, coordinate in zip(scaled_features, centroid.tolist())
        )
        for centroid in model.clusterCenters()
    )
    clustered = cells.selectExpr(
        "*", f"array({squared_distances}) AS distances"
    ).selectExpr(
        *cells.columns, "array_position(distances, array_min(distances)) AS cluster"
    )
    cluster_means = (
        clustered.groupBy("cluster").agg(F.avg("dni").alias("dni")).collect()
    )
    ranked_clusters = [
        row.cluster
        for row in sorted(cluster_means, key=lambda row: (row.dni, row.cluster))
    ]
    regime = F.array_position(F.lit(ranked_clusters), F.col("cluster")) - 1
    return clustered.select(*cells.columns, regime.cast("int").alias("regime"))


def _is_in_training_period(trained_until: datetime) -> Column:
    return F.col("period_end") <= F.lit(as_utc(trained_until))


def _split_daytime_forecasts(
    solar: DataFrame, trained_until: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split forecasts with positive DNI into labelled training rows and later rows to score."""
    is_training = _is_in_training_period(trained_until)
    training_rows = join_forecasts_to_estimates(
        solar.filter(is_training), ["dni"]
    ).selectExpr("*", "observed.dni AS label")
    scoring_rows = with_lead_hours(
        deduplicate_issue_rows(solar.filter(~is_training), ["dni"]).filter(IS_FORECAST)
    )
    return training_rows.filter("dni > 0 AND label IS NOT NULL"), scoring_rows.filter(
        "dni > 0"
    )


def _fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Regress ``target`` on ``features`` and return the prediction; zero if ``df`` is empty."""
    sums = df.selectExpr(
        *(
            f"coalesce(sum(({a}) * ({b})), 0D)"
            for a in features
            for b in (*features, target)
        )
    ).first()
    normal_equations = np.reshape(sums, (len(features), -1))
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )[0].tolist()
    return F.expr(
        " + ".join(
            f"{weight}D * ({feature})" for weight, feature in zip(weights, features)
        )
    )
