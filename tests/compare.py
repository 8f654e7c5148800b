"""Helpers for querying Parquet tables with DuckDB and comparing results regardless of row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from routecast.sources.inputs import INPUT_SCHEMAS

ANGLE_COLUMNS = ("wind_dir_deg", "heading_deg")


def run_duckdb_query(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def frame(rows: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame with all timezone-aware timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    pdf = rows.to_pandas() if isinstance(rows, pa.Table) else rows.copy()
    for name in pdf.select_dtypes("datetimetz"):
        pdf[name] = pdf[name].dt.tz_convert("UTC")
    return pdf


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples of plain Python values."""
    selected_df = rows.select(*columns) if columns else rows
    return [
        tuple(row.values())
        for row in selected_df.sort(*selected_df.columns).toArrow().to_pylist()
    ]


def assert_same_rows(actual, expected) -> None:
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        # pandas converts null doubles to NaN, so compare null counts before the conversion.
        for name in set(actual.column_names) & set(expected.column_names):
            assert (
                actual[name].null_count == expected[name].null_count
            ), f"nulls in {name}"
    left, right = frame(actual), frame(expected)
    assert list(left.columns) == list(right.columns)
    assert len(left) == len(right)
    left, right = _sort_rows(left), _sort_rows(right)
    for name in left.columns if len(left) else ():
        left_col, right_col = left[name], right[name]
        if _is_array_column(left_col):
            assert list(left_col.map(len)) == list(right_col.map(len)), name
            np.testing.assert_array_equal(
                np.concatenate(left_col), np.concatenate(right_col), name
            )
        elif name in ANGLE_COLUMNS:
            angle_diff = (left_col - right_col + 180) % 360 - 180
            assert (left_col.isna() == right_col.isna()).all() and not (
                angle_diff.abs() > 1e-6
            ).any(), name
        elif left_col.dtype.kind == "f":
            np.testing.assert_allclose(
                left_col, right_col.astype(float), 1e-9, 1e-9, err_msg=name
            )
        else:
            differs = (left_col != right_col) & ~(left_col.isna() & right_col.isna())
            assert (
                not differs.any()
            ), f"{name}:\n{left[differs].head()}\n{right[differs].head()}"


def _is_array_column(column: pd.Series) -> bool:
    return len(column) > 0 and isinstance(column.iloc[0], np.ndarray)


def _sort_rows(rows: pd.DataFrame) -> pd.DataFrame:
    sort_keys = [name for name in rows.columns if not _is_array_column(rows[name])]
    return rows.sort_values(sort_keys, ignore_index=True)
