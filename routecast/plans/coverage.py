"""Measure the current solar forecast's coverage of each route and select the sites to fetch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.cluster import broadcast_if_small, checkpoint, prepare_lookup_table
from routecast.operators.ordering import rank_axis_values
from routecast.operators.thinning import (
    ROWS_PER_TASK,
    interpolation_deviation,
    simplify_series,
)
from routecast.plans.sites import grid_sites
from routecast.schemas import GRID_CELL_KEYS, SOLAR_MEASURES

IRRADIANCE_TOLERANCE_W_M2 = 50.0

_SERIES_KEYS = ["route_id", "distance_km"]


def compute_distance_extent(
    distances: DataFrame, routes: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Compute the range and widest gap of each route's source ``distances``.

    The result also flags whether the grid includes the start and the end of the route.
    """
    distance_window = Window.partitionBy("route_id").orderBy("distance_km")
    source_stats = (
        distances.withColumn(
            "gap_km", F.col("distance_km") - F.lag("distance_km").over(distance_window)
        )
        .groupBy("route_id")
        .agg(
            F.count("*").alias("n_distances"),
            F.min("distance_km").alias("min_km"),
            F.max("distance_km").alias("max_km"),
            F.max("gap_km").alias("widest_gap_km"),
        )
    )
    endpoint_flags = (
        grid_sites(routes, vertices, "length_km")
        .groupBy("route_id")
        .agg(
            F.expr("bool_or(distance_km = 0) AS grid_has_start"),
            F.expr("bool_or(distance_km = length_km) AS grid_has_end"),
        )
    )
    return (
        routes.select("route_id")
        .join(source_stats, "route_id", "left")
        .join(endpoint_flags, "route_id", "left")
        .fillna({"n_distances": 0, "grid_has_start": False, "grid_has_end": False})
    )


def find_complete_times(current: DataFrame, distances: DataFrame) -> DataFrame:
    """Summarize, per route and measure, the times at which all source ``distances`` have a value.

    The result also includes the extent of the source data: ``min_km``, ``max_km`` and ``last_time``.
    """
    extents = distances.groupBy("route_id").agg(
        F.count("*").alias("n_distances"),
        F.min("distance_km").alias("min_km"),
        F.max("distance_km").alias("max_km"),
    )
    # A bitmask with one bit per measure keeps rows narrow. Periods sharing a midpoint count only once.
    measure_bits = list(enumerate(SOLAR_MEASURES))
    non_null_mask = " + ".join(
        f"if({name} IS NULL, 0, {2**bit})" for bit, name in measure_bits
    )
    cell_window = Window.partitionBy("route_id", "valid_time", "distance_km").orderBy(
        "present"
    )
    seen_mask = F.bit_or("present").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unseen_mask = F.bitwise_not(F.coalesce(seen_mask, F.lit(0)))
    return (
        current.select(*GRID_CELL_KEYS, F.expr(non_null_mask).alias("present"))
        .repartition("route_id", "valid_time")
        .withColumn("new", F.col("present").bitwiseAND(unseen_mask))
        .groupBy("route_id", "valid_time")
        .agg(
            *(
                F.expr(f"sum(getbit(new, {bit})) AS {name}")
                for bit, name in measure_bits
            )
        )
        .join(extents, "route_id")
        .unpivot(
            [*extents.columns, "valid_time"],
            list(SOLAR_MEASURES),
            "measure",
            "n_values",
        )
        .withColumn(
            "complete_time", F.expr("if(n_values = n_distances, valid_time, NULL)")
        )
        .groupBy(*extents.columns, "measure")
        .agg(
            F.count("*").alias("n_times"),
            F.count("complete_time").alias("n_complete"),
            F.min("complete_time").alias("first_complete"),
            F.max("complete_time").alias("last_complete"),
            F.max("valid_time").alias("last_time"),
        )
    )


def find_blocking_sites(current: DataFrame, distances: DataFrame) -> DataFrame:
    """Count the times with a missing value per source distance and measure.

    A grid discards a measure at a time unless every distance has it. ``n_blocked_alone`` counts the
    times when only this distance is missing, which dropping or refetching its site would recover.
    """
    ranks = prepare_lookup_table(
        rank_axis_values(distances, ["route_id"], "distance_km")
    )
    has_value_exprs = (
        F.expr(f"bool_or({name} IS NOT NULL) AS {name}") for name in SOLAR_MEASURES
    )
    cells = checkpoint(
        current.groupBy(*GRID_CELL_KEYS).agg(*has_value_exprs).join(ranks, _SERIES_KEYS)
    ).unpivot(
        [*ranks.columns, "valid_time"], list(SOLAR_MEASURES), "measure", "has_value"
    )
    # If exactly one distance is missing, its rank is the sum of all ranks minus the sum of those present.
    total_rank_sum = "bigint(distance_km_count) * (distance_km_count - 1) DIV 2"
    missing_rank = f"{total_rank_sum} - sum(if(has_value, distance_km_rank, 0))"
    is_one_missing = "count_if(has_value) = distance_km_count - 1"
    blocked_counts = (
        cells.groupBy("route_id", "measure", "valid_time", "distance_km_count")
        .agg(F.expr(f"if({is_one_missing}, {missing_rank}, NULL) AS distance_km_rank"))
        .groupBy("route_id", "measure", "distance_km_rank")
        .agg(F.count("*").alias("n_blocked"))
    )
    time_counts = blocked_counts.groupBy("route_id", "measure").agg(
        F.sum("n_blocked").alias("n_times")
    )
    return (
        cells.groupBy(*_SERIES_KEYS, "distance_km_rank", "measure")
        .agg(F.count_if("has_value").alias("n_values"))
        .join(time_counts, ["route_id", "measure"])
        .join(blocked_counts, ["route_id", "measure", "distance_km_rank"], "left")
        .selectExpr(
            *_SERIES_KEYS,
            "measure",
            "n_times",
            "n_times - n_values AS n_lacking",
            "coalesce(n_blocked, 0) AS n_blocked_alone",
        )
    )


def compute_interpolation_errors(current: DataFrame) -> DataFrame:
    """Compute the error of interpolating each distance's direct irradiance from its two neighbours."""
    distance_window = Window.partitionBy("route_id", "period_end").orderBy(
        "distance_km"
    )
    point = F.struct("distance_km", "dni")
    fraction = (
        "(distance_km - below.distance_km) / (above.distance_km - below.distance_km)"
    )
    return (
        current.dropna(subset="dni")
        .withColumns(
            {
                "below": F.lag(point).over(distance_window),
                "above": F.lead(point).over(distance_window),
            }
        )
        .withColumn(
            "error",
            F.expr(f"abs(below.dni + (above.dni - below.dni) * {fraction} - dni)"),
        )
        .dropna(subset="error")
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("n_times"),
            F.avg("error").alias("mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.max("error").alias("max_abs_error"),
        )
    )


def select_fetch_sites(
    current: DataFrame,
    distances: DataFrame,
    tolerance: float = IRRADIANCE_TOLERANCE_W_M2,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Select the distances needed to interpolate the others' direct irradiance within ``tolerance``.

    Only times at which all of a route's distances have a value are compared. A route without such
    a time keeps all its distances.
    """
    ranks = checkpoint(rank_axis_values(distances, ["route_id"], "distance_km"))
    complete = (
        current.join(broadcast_if_small(ranks), _SERIES_KEYS)
        .withColumn(
            "n_values",
            F.count("dni").over(Window.partitionBy("route_id", "period_end")),
        )
        .filter("n_values = distance_km_count")
    )
    deviation = interpolation_deviation("dni")
    simplified = simplify_series(
        complete, *_SERIES_KEYS, deviation, tolerance, "period_end", rows_per_task
    )
    return ranks.join(simplified, _SERIES_KEYS, "left").selectExpr(
        *_SERIES_KEYS, "coalesce(is_kept, true) AS is_kept", "error AS rmse"
    )
