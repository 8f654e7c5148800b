"""Tests that compare sketches with exact results and evaluate models on holdout periods."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from routecast import Inputs
from routecast.plans import learning
from routecast.queries import SAMPLE_TRAINING_END, current, histories, skill
from routecast.queries.current_sql import CURRENT_ON_ROUTE
from routecast.queries.shared_sql import (
    BOTH_FEEDS,
    CELL_KEYS,
    MET,
    NEWEST_FIRST,
    SOLAR,
    first_row_per_key_sql,
)
from routecast.queries.skill_sql import ESTIMATES, FORECASTS, PER_FORECAST_ERRORS
from routecast.schemas import ROUTE_CELL_KEYS, SCALAR_MEASURES
from tests.builders import at, make_solar_row, write_tables
from tests.compare import assert_same_rows, run_duckdb_query, frame

HOLDOUT_FILTER = f"period_end > TIMESTAMPTZ '{SAMPLE_TRAINING_END}'"
HOLDOUT_FORECASTS_SQL = f"""SELECT {CELL_KEYS}, f.prediction_date, f.dni, e.dni AS seen
    FROM {FORECASTS} f LEFT JOIN {ESTIMATES} e USING ({CELL_KEYS}) WHERE f.dni > 0 AND {HOLDOUT_FILTER}"""
LATEST_FORECAST_CLAUSE = f"WHERE prediction_date < period_end {first_row_per_key_sql(CELL_KEYS, NEWEST_FIRST)}"
HOLDOUT_TEMPERATURES_SQL = f"""
    SELECT {CELL_KEYS}, s.air_temp AS solar_temp, temperature AS met_temp, e.air_temp AS seen
    FROM (FROM {SOLAR} {LATEST_FORECAST_CLAUSE}) s JOIN (FROM {MET} {LATEST_FORECAST_CLAUSE}) m USING ({CELL_KEYS})
    LEFT JOIN {ESTIMATES} e USING ({CELL_KEYS}) WHERE solar_temp + met_temp IS NOT NULL AND {HOLDOUT_FILTER}"""


def join_labels(predictions_df, folder, sql):
    expected = frame(run_duckdb_query(folder, sql))
    actual = frame(predictions_df)
    rows = expected.merge(actual, validate="1:1")
    assert len(rows) == len(expected) == len(actual)
    assert np.isfinite(actual.select_dtypes("float")).all(axis=None)
    return rows.dropna(subset="seen")


def rmse(predicted, observed):
    return np.sqrt(((predicted - observed) ** 2).mean())


def assert_quantiles(values, row, percentiles, rank_tolerance):
    for percentile in percentiles:
        estimate = row[f"p{percentile}"]
        assert (values < estimate).mean() <= percentile / 100 + rank_tolerance
        assert (values <= estimate).mean() >= percentile / 100 - rank_tolerance


def test_history_profile_is_close_to_exact_counts(spark, folder):
    rows = frame(
        run_duckdb_query(
            folder, f"SELECT *, prediction_date::DATE AS issue_day FROM {BOTH_FEEDS}"
        )
    )
    actual = frame(histories.approx_history_profile(spark, folder))
    assert len(actual) == rows.groupby(["feed", "issue_day"]).ngroups
    cell_keys = CELL_KEYS.split(", ")
    for profile in actual.itertuples():
        cumulative_rows = rows[
            (rows.feed == profile.feed) & (rows.issue_day <= profile.issue_day)
        ]
        daily_rows = cumulative_rows[cumulative_rows.issue_day == profile.issue_day]
        groupings = (
            daily_rows.groupby(cell_keys[:3]),
            daily_rows.groupby(cell_keys),
            cumulative_rows.groupby(cell_keys),
        )
        exact_counts = [grouping.ngroups for grouping in groupings]
        assert profile.n_rows == len(daily_rows)
        assert list(profile[-3:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_measure_percentiles_are_within_rank_tolerance(spark, folder):
    cells = frame(run_duckdb_query(folder, CURRENT_ON_ROUTE))
    keys = ["route_id", "measure"]
    groups = (
        cells.melt("route_id", SCALAR_MEASURES, "measure").dropna().groupby(keys).value
    )
    actual = frame(current.approx_measure_percentiles(spark, folder)).set_index(keys)
    assert len(actual) == groups.ngroups
    for key, values in groups:
        row = actual.loc[key]
        exact_stats = [len(values), values.min(), values.max()]
        assert [row.n_values, row.min_value, row.max_value] == exact_stats
        assert_quantiles(values, row, (10, 50, 90), 0.01)


def test_error_quantiles_are_within_rank_tolerance(spark, folder):
    errors = frame(
        run_duckdb_query(
            folder, f"SELECT *, abs(miss) AS amount FROM {PER_FORECAST_ERRORS}"
        )
    )
    groups = errors.groupby(["measure", "lead_hours"]).amount
    actual = frame(skill.approx_error_quantiles(spark, folder)).set_index(
        ["measure", "lead_hours"]
    )
    assert len(actual) == groups.ngroups
    for key, values in groups:
        row = actual.loc[key]
        assert (row.n_pairs, row.max_error) == (len(values), values.max())
        assert_quantiles(values, row, (50, 90, 99), 0.005)


def test_dni_correction_outperforms_raw_forecast(spark, sample):
    rows = join_labels(
        skill.learned_dni_correction(spark, sample), sample, HOLDOUT_FORECASTS_SQL
    )
    assert (rows.corrected_dni >= 0).all()
    assert rmse(rows.corrected_dni, rows.seen) <= 0.95 * rmse(rows.dni, rows.seen)


def test_prediction_intervals_are_calibrated_and_sharp(spark, sample):
    rows = join_labels(
        skill.learned_dni_bands(spark, sample), sample, HOLDOUT_FORECASTS_SQL
    )

    def pinball_loss(predicted, quantile):
        residual = rows.seen - predicted
        return np.maximum(quantile * residual, (quantile - 1) * residual).sum()

    assert rows.dni_low.between(0, rows.dni_high).all()
    assert 0.65 <= rows.seen.between(rows.dni_low, rows.dni_high).mean() <= 0.92
    model_loss = pinball_loss(rows.dni_low, 0.1) + pinball_loss(rows.dni_high, 0.9)
    assert model_loss <= 0.6 * (
        pinball_loss(rows.dni, 0.1) + pinball_loss(rows.dni, 0.9)
    )


def test_temperature_blend_outperforms_both_feeds(spark, sample):
    rows = join_labels(
        skill.learned_temperature_blend(spark, sample), sample, HOLDOUT_TEMPERATURES_SQL
    )
    best_feed_rmse = min(
        rmse(rows.solar_temp, rows.seen), rmse(rows.met_temp, rows.seen)
    )
    assert rmse(rows.blended_temp, rows.seen) <= 0.9 * best_feed_rmse


def fit_models(solar_df, met_df, training_end):
    return (
        learning.correct_dni_forecasts(solar_df, training_end),
        learning.predict_dni_bands(solar_df, training_end),
        learning.blend_temperature_forecasts(solar_df, met_df, training_end),
    )


def test_holdout_estimates_do_not_leak_into_predictions(spark, small_sample):
    inputs = Inputs(spark, small_sample)
    is_holdout = F.col("period_end") > F.lit(SAMPLE_TRAINING_END)
    offset = F.when(
        is_holdout & F.expr("period_end <= prediction_date"), 500
    ).otherwise(0)
    perturbed_df = inputs.solar_history.withColumns(
        {n: F.col(n) + offset for n in ("dni", "air_temp")}
    )
    for expected, actual in zip(
        fit_models(inputs.solar_history, inputs.met_history, SAMPLE_TRAINING_END),
        fit_models(perturbed_df, inputs.met_history, SAMPLE_TRAINING_END),
    ):
        assert_same_rows(actual, expected)


def test_untrained_models_fall_back_to_raw_forecasts(spark, awkward):
    inputs = Inputs(spark, awkward)
    corrected, bands, blend = map(
        frame, fit_models(inputs.solar_history, inputs.met_history, at(-1e5))
    )
    assert len(corrected) and (corrected.corrected_dni == corrected.dni).all()
    assert (
        len(bands)
        and (bands.dni_low == bands.dni).all()
        and (bands.dni_high == bands.dni).all()
    )
    assert (
        len(blend)
        and (blend.blended_temp == (blend.solar_temp + blend.met_temp) / 2).all()
    )


def test_regime_clusters_are_compact_and_ordered_by_dni(spark, sample):
    measures = list(learning.REGIME_MEASURES)
    rows = frame(current.learned_weather_regimes(spark, sample))
    cells = frame(run_duckdb_query(sample, CURRENT_ON_ROUTE))[
        [*ROUTE_CELL_KEYS, *measures]
    ].dropna()
    assert_same_rows(rows.drop(columns="regime"), cells[cells.dhi > 0])

    scaled = (rows[measures] - rows[measures].mean()) / rows[measures].std()
    centroids = scaled.groupby(rows.regime).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3] and centroids.dni.is_monotonic_increasing
    )
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        squared_distances[rows.index, rows.regime].sum()
        <= 0.55 * (scaled.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == rows.regime).mean() >= 0.9


@pytest.mark.parametrize(
    "sunshine, regimes", [([5, 5, 5], [0, 0, 0]), ([9, 1, 9], [1, 0, 1])]
)
def test_regime_count_is_limited_by_distinct_conditions(
    spark, tmp_path, sunshine, regimes
):
    solar_rows = [
        make_solar_row(0, 30 * step, dni=dni, dhi=0.1, air_temp=20, wind_speed=1)
        for step, dni in enumerate(sunshine)
    ]
    result_df = current.learned_weather_regimes(
        spark, write_tables(tmp_path, solar_history=solar_rows)
    )
    assert list(frame(result_df).sort_values("period_end").regime) == regimes
