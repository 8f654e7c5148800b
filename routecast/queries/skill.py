"""Queries for forecast revisions, verification and model-based post-processing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routecast.plans import learning, revisions, sketches, verification
from routecast.queries import SAMPLE_TRAINING_END
from routecast.sources.inputs import Inputs


def forecast_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the solar history into irradiance versions with validity intervals (SCD Type 2)."""
    return revisions.versions(Inputs(spark, folder).solar_history)


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each solar issue revised the direct irradiance forecast."""
    return revisions.compute_revisions(Inputs(spark, folder).solar_history)


def lagged_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Compute direct irradiance ensemble statistics, treating successive issues as members."""
    return revisions.lagged_ensemble(Inputs(spark, folder).solar_history)


def forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Score solar forecasts against the later estimates, by route, measure and lead time."""
    return verification.aggregate_errors_by_lead(Inputs(spark, folder).solar_history)


def quantile_band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often the later estimate falls within the feed's irradiance quantile bands."""
    return verification.compute_band_coverage(Inputs(spark, folder).solar_history)


def skill_against_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Score direct irradiance forecasts against a persistence baseline (the last known day)."""
    return verification.compute_persistence_skill(Inputs(spark, folder).solar_history)


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate forecast error quantiles by lead time across all routes."""
    return sketches.compute_error_quantiles(Inputs(spark, folder).solar_history)


def learned_dni_correction(
    spark: SparkSession, folder: str, trained_until: datetime = SAMPLE_TRAINING_END
) -> DataFrame:
    """Fit a bias correction for direct irradiance and apply it to later forecasts."""
    return learning.correct_dni_forecasts(
        Inputs(spark, folder).solar_history, trained_until
    )


def learned_dni_bands(
    spark: SparkSession, folder: str, trained_until: datetime = SAMPLE_TRAINING_END
) -> DataFrame:
    """Fit calibrated 10th and 90th percentile bands for direct irradiance forecasts."""
    return learning.predict_dni_bands(
        Inputs(spark, folder).solar_history, trained_until
    )


def learned_temperature_blend(
    spark: SparkSession, folder: str, trained_until: datetime = SAMPLE_TRAINING_END
) -> DataFrame:
    """Fit a blend of both feeds' temperature forecasts to improve on either feed alone."""
    inputs = Inputs(spark, folder)
    return learning.blend_temperature_forecasts(
        inputs.solar_history, inputs.met_history, trained_until
    )
