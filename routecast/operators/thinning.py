"""Douglas-Peucker simplification: keep the points that cannot be interpolated within a tolerance."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.cluster import broadcast_if_small, checkpoint, prepare_lookup_table
from routecast.operators.joins import splittable_join

# About 40 MB of points. Each distributed split costs a pass over the data, so avoid needless splits.
ROWS_PER_TASK = 1_000_000

_SPAN_KEY = ["line", "span"]


@dataclass(frozen=True)
class Deviation:
    """The squared distance between a point and its estimate from the endpoints of its span.

    Attributes:
        values: the columns that the formula reads, besides ``position``.
        sql: the formula as a SQL expression over those columns and the structs ``low`` and ``high``.
        arrays: the same formula over three dicts of NumPy arrays: point, low and high.
    """

    values: Sequence[str]
    sql: str
    arrays: Callable[[dict, dict, dict], np.ndarray]


def segment_deviation(x: str, y: str) -> Deviation:
    """Return the planar point-to-segment distance metric used by Douglas-Peucker."""
    dx = f"(high.{x} - low.{x})"
    dy = f"(high.{y} - low.{y})"
    dot_sql = f"({x} - low.{x}) * {dx} + ({y} - low.{y}) * {dy}"
    fraction_sql = (
        f"least(1D, greatest(0D, try_divide({dot_sql}, {dx} * {dx} + {dy} * {dy})))"
    )
    ex = f"({x} - (low.{x} + {fraction_sql} * {dx}))"
    ey = f"({y} - (low.{y} + {fraction_sql} * {dy}))"

    def squared_distance(point: dict, low: dict, high: dict) -> np.ndarray:
        run, rise = high[x] - low[x], high[y] - low[y]
        length_sq = run * run + rise * rise
        dot = (point[x] - low[x]) * run + (point[y] - low[y]) * rise
        fraction = np.clip(dot / np.where(length_sq > 0, length_sq, np.inf), 0, 1)
        return (point[x] - (low[x] + fraction * run)) ** 2 + (
            point[y] - (low[y] + fraction * rise)
        ) ** 2

    return Deviation((x, y), f"{ex} * {ex} + {ey} * {ey}", squared_distance)


def interpolation_deviation(value_col: str) -> Deviation:
    """Return a metric for the residual of linear interpolation between the span's endpoints."""
    fraction_sql = "(position - low.position) / (high.position - low.position)"
    residual_sql = f"({value_col} - (low.{value_col} + (high.{value_col} - low.{value_col}) * ({fraction_sql})))"

    def squared_residual(point: dict, low: dict, high: dict) -> np.ndarray:
        fraction = (point["position"] - low["position"]) / (
            high["position"] - low["position"]
        )
        return (
            point[value_col]
            - (low[value_col] + (high[value_col] - low[value_col]) * fraction)
        ) ** 2

    return Deviation((value_col,), f"{residual_sql} * {residual_sql}", squared_residual)


def simplify_series(
    df: DataFrame,
    key: str,
    position: str,
    deviation: Deviation,
    tolerance: float,
    sample: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Flag the positions needed to approximate each key's series within ``tolerance``.

    Both endpoints are kept. Between adjacent kept positions, the one with the largest error (the
    lowest on ties) is also kept if that error exceeds the tolerance, recursively. With ``sample``,
    every position has one row per sample and its error is the root mean square over them.

    The spans between kept positions are independent. Spans with more than ``rows_per_task`` rows
    are split using distributed aggregations until every span is small enough for a single task.

    Returns:
        ``key``, ``position``, ``is_kept`` and ``error``, which is null for kept positions.
    """
    columns = {"line": key, "span": f"{position} * 0", "position": position}
    if sample:
        columns["sample"] = sample
    alias_exprs = (f"{source} AS {name}" for name, source in columns.items())
    pending = checkpoint(df.selectExpr(*alias_exprs, *deviation.values))
    dtypes = dict(pending.dtypes)
    output_schema = (
        f"line {dtypes['line']}, position {dtypes['position']}, error double"
    )

    small_spans, resolved_spans = [], []
    while not (large_spans := _find_large_spans(pending, rows_per_task)).isEmpty():
        large_spans = broadcast_if_small(large_spans)
        small_spans.append(pending.join(large_spans, _SPAN_KEY, "left_anti"))
        pending, unsplit_errors = _split_spans(
            pending.join(large_spans, _SPAN_KEY, "left_semi"), deviation, tolerance
        )
        resolved_spans.append(unsplit_errors)

    result = (
        reduce(DataFrame.unionByName, small_spans, pending)
        .groupBy(*_SPAN_KEY)
        .applyInArrow(
            lambda span: _simplify_span(span, deviation, tolerance), output_schema
        )
    )
    if resolved_spans:
        # Deduplicate split points, which end one span and start the next.
        result = reduce(DataFrame.unionByName, resolved_spans, result).distinct()
    return result.selectExpr(
        f"line AS {key}", f"position AS {position}", "error IS NULL AS is_kept", "error"
    )


def _find_large_spans(df: DataFrame, rows_per_task: int) -> DataFrame:
    return checkpoint(
        df.groupBy(*_SPAN_KEY).count().filter(F.col("count") > rows_per_task)
    )


def _split_spans(
    df: DataFrame, deviation: Deviation, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Split each span at its largest error; also return the errors of spans already within tolerance."""
    errors = _compute_errors(df, deviation)
    exceeds_tolerance = F.col("error") > tolerance
    split_position = F.min_by(
        "position", F.when(exceeds_tolerance, F.struct(-F.col("error"), "position"))
    )
    split_points = prepare_lookup_table(
        errors.groupBy(*_SPAN_KEY)
        .agg(split_position.alias("cut"), F.min("position").alias("start"))
        .filter("cut IS NOT NULL")
    )
    # A span's ID is its first position, and the split point belongs to both new spans.
    new_span_ids = F.expr(
        "array(if(position <= cut, start, NULL), if(position >= cut, cut, NULL))"
    )
    split_df = df.join(split_points, _SPAN_KEY).withColumn(
        "span", F.explode(F.array_compact(new_span_ids))
    )
    unsplit_errors = errors.join(split_points, _SPAN_KEY, "left_anti").drop("span")
    return checkpoint(split_df.drop("start", "cut")), unsplit_errors


def _compute_errors(df: DataFrame, deviation: Deviation) -> DataFrame:
    """Compute each position's ``error`` relative to its span's endpoints, which get a null error."""
    has_samples = "sample" in df.columns
    series_keys = [*_SPAN_KEY, "sample"] if has_samples else _SPAN_KEY
    point = F.struct("position", *deviation.values)
    endpoints = df.groupBy(*series_keys).agg(
        F.min(point).alias("low"), F.max(point).alias("high")
    )
    is_interior = F.expr("position > low.position AND position < high.position")
    squared_error = F.when(is_interior, F.expr(deviation.sql))
    squared_df = splittable_join(df, endpoints, series_keys).withColumn(
        "square", squared_error
    )
    if has_samples:
        squared_df = squared_df.groupBy(*_SPAN_KEY, "position").agg(
            F.avg("square").alias("square")
        )
    return squared_df.select(*_SPAN_KEY, "position", F.sqrt("square").alias("error"))


def _simplify_span(span: pa.Table, deviation: Deviation, tolerance: float) -> pa.Table:
    """Fully simplify one span of bounded size in memory. Kept positions get a null error."""
    sort_cols = [name for name in ("position", "sample") if name in span.column_names]
    span = span.sort_by([(name, "ascending") for name in sort_cols])
    positions = np.unique(span["position"].to_numpy())
    size = len(positions)
    columns = {
        name: span[name].to_numpy().reshape(size, -1)
        for name in ("position", *deviation.values)
    }
    errors = np.full(size, np.nan)

    def take_points(indices: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values[indices] for name, values in columns.items()}

    # Vectorize over all unresolved segments: each pending index tracks its two kept endpoints.
    pending = np.arange(1, size - 1)
    low = np.zeros_like(pending)
    high = np.full_like(pending, size - 1)
    while len(pending):
        squared_errors = deviation.arrays(
            take_points(pending), take_points(low), take_points(high)
        )
        errors[pending] = rmse = np.sqrt(squared_errors.mean(axis=1))
        is_segment_start = np.diff(low, prepend=-1) > 0
        starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_error = np.maximum.reduceat(rmse, starts)[segment_ids]
        split_idx = np.minimum.reduceat(
            np.where(rmse == max_error, pending, size), starts
        )[segment_ids]
        errors[split_idx[max_error > tolerance]] = np.nan
        low = np.where(pending > split_idx, split_idx, low)
        high = np.where(pending < split_idx, split_idx, high)
        is_pending = (max_error > tolerance) & (pending != split_idx)
        pending = pending[is_pending]
        low = low[is_pending]
        high = high[is_pending]

    error_column = pa.array(errors, mask=np.isnan(errors))
    return pa.table(
        {"line": span["line"][:size], "position": positions, "error": error_column}
    )
