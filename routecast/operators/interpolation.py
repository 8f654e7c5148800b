"""Linear interpolation of missing time series values using window functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Interpolate nulls linearly in time per series, using the nearest value at either edge.

    Each series must have one row per timestamp. All measures share a single sort, because the next
    non-null value comes from ``lead`` rather than from a second pass in descending order.
    """
    time_window = Window.partitionBy(*keys).orderBy(time_col)
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    current_time = F.unix_micros(time_col)

    neighbour_cols, filled_cols = {}, {}
    for name in measures:
        non_null_time = f"if({name} IS NULL, NULL, unix_micros({time_col}))"
        measure_neighbours = {
            f"_{name}_since": F.last(F.expr(non_null_time), ignorenulls=True).over(
                running_window
            ),
            f"_{name}_before": F.last(name, ignorenulls=True).over(running_window),
            f"_{name}_until": F.expr(f"lead({non_null_time}) IGNORE NULLS").over(
                time_window
            ),
            f"_{name}_after": F.expr(f"lead({name}) IGNORE NULLS").over(time_window),
        }
        prev_time, prev_value, next_time, next_value = map(F.col, measure_neighbours)
        interpolated = prev_value + (next_value - prev_value) * (
            (current_time - prev_time) / (next_time - prev_time)
        )
        neighbour_cols.update(measure_neighbours)
        filled_cols[name] = F.coalesce(name, interpolated, prev_value, next_value)
    return df.withColumns(neighbour_cols).withColumns(filled_cols).select(*df.columns)
