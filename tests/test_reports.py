"""Tests for the grid, fetch and forecast skill reports, using hand-calculated expected values."""

from routecast.plans.fetching import audit_retry_waits
from routecast.plans.learning import predict_dni_bands
from routecast.plans.verification import compute_persistence_skill
from routecast.queries import current, grids
from tests.builders import at, make_solar_row, table, write_tables
from tests.compare import tuples


def test_site_with_null_bands_blocks_bands_for_entire_route(spark, tmp_path):
    solar_rows = [
        make_solar_row(km, minute, dni=1, dni10=None if km == 20 else 1)
        for km in (10, 20, 30)
        for minute in (0, 30)
    ]
    folder = write_tables(tmp_path, solar_history=solar_rows)
    measure_filter = "measure IN ('dni', 'dni10')"
    blocking_df = current.blocking_sites(spark, folder).filter(
        f"{measure_filter} AND n_blocked_alone > 0"
    )
    assert tuples(blocking_df, "distance_km", "measure", "n_blocked_alone") == [
        (20, "dni10", 2)
    ]

    # The grid has five sites and three timestamps; the sites at 0 and 40 km are outside the source range.
    held_values_df = grids.grid_held_values(spark, folder).filter(measure_filter)
    assert tuples(
        held_values_df, "measure", "n_cells", "n_empty", "n_held", "held_share"
    ) == [
        ("dni", 15, 0, 6, 0.4),
        ("dni10", 15, 15, 0, 0),
    ]


def test_retry_audit_handles_fractional_and_unknown_waits(spark):
    # These error messages are synthetic.
    error_messages = [
        "Retry in 30.5 seconds",
        "Retry in 2.5 seconds",
        None,
        "Slow down",
    ]
    responses = [
        {"request_id": request_id, **attempt}
        for request_id, message in enumerate(error_messages)
        for attempt in (
            {"status": 429, "error_text": message},
            {"attempt": 2, "received_at": at(0.2)},
        )
    ]
    waits_df = audit_retry_waits(table(spark, "responses", responses))
    assert tuples(waits_df, "request_id", "wait_seconds", "outcome") == [
        (0, 30.5, "too_early"),
        (1, 2.5, "waited"),
        (2, None, "unknown_wait"),
        (3, None, "unknown_wait"),
    ]


def test_persistence_baseline_ignores_estimates_issued_after_forecast(spark):
    def make_row(issue_minute, period_end_minute, dni):
        return {
            "prediction_date": at(issue_minute),
            "period_end": at(period_end_minute),
            "dni": dni,
        }

    yesterday_rows = [make_row(10, 0, 100), make_row(60, 0, 200), make_row(120, 0, 500)]
    today_rows = [
        make_row(5, 1440, 0),
        make_row(60, 1440, 470),
        make_row(1500, 1440, 500),
    ]
    skill_df = compute_persistence_skill(
        table(spark, "solar_history", yesterday_rows + today_rows)
    )
    assert tuples(skill_df, "n_pairs", "forecast_rmse", "persistence_rmse") == [
        (1, 30, 300)
    ]


def test_sparse_class_still_adjusts_dni_bands(spark):
    def make_cell_rows(km, minute, forecast, estimate):
        issues = ((minute - 60, forecast), (minute + 60, estimate))
        return [
            make_solar_row(km, minute, prediction_date=at(issue_minute), dni=dni)
            for issue_minute, dni in issues
        ]

    high_dni_rows = [row for km in range(30) for row in make_cell_rows(km, 0, 800, 800)]
    solar_df = table(
        spark,
        "solar_history",
        high_dni_rows
        + make_cell_rows(99, 0, 100, 50)
        + make_cell_rows(99, 600, 100, 0),
    )
    # The single low-DNI row moves the ratio halfway from 1 to 0.5 for its brightness class,
    # then halfway again for its lead time.
    assert tuples(predict_dni_bands(solar_df, at(300), prior_rows=1), "dni_low") == [
        (62.5,)
    ]
