"""Tests that each query with a reference SQL implementation returns the same rows as that SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from routecast.queries import grids_sql
from routecast.queries.catalogue import discover_queries
from tests.compare import assert_same_rows, run_duckdb_query

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
REFERENCE_SQL |= {
    "weather_grid": grids_sql.WEATHER_GRID_WITHOUT_SUN,
    "forecast_cycle": grids_sql.FORECAST_CYCLE_WITHOUT_SUN,
}


@pytest.fixture(scope="module")
def folders(sample, awkward, empty):
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' queries, run concurrently as each mostly waits on Spark."""

    def run_query(name, tables):
        result_df = QUERIES[name](spark, folders[tables])
        return result_df.drop("sun_azimuth_deg", "sun_elevation_deg").toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_duckdb_query(folders[tables], REFERENCE_SQL[name]),
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert len(results[name, tables].result()) == 0
