"""Skew-resistant equi-joins that spread hot keys across tasks when neither side can be broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.cluster import fits_broadcast

N_SALTS = 256

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, which bounds the hot key count.
MAX_HOT_KEYS = 1000


def skew_aware_join(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Join ``rows`` to ``details``, using a broadcast join for hot keys.

    ``details`` must be checkpointed and have one row per key, with the number of matching rows in
    ``count_col``. It is broadcast in full if small enough. Otherwise only the hot keys are
    broadcast, so their rows bypass the shuffle. Adaptive query execution (AQE) can miss this skew
    because it measures compressed bytes, and repeated rows compress to almost nothing.
    """
    keys = list(keys)
    if fits_broadcast(details.drop(count_col)):
        return rows.join(F.broadcast(details.drop(count_col)), keys)

    (total_rows,) = details.agg(F.sum(count_col)).first()
    hot_details = F.broadcast(
        details.filter(F.col(count_col) > (total_rows or 0) / MAX_HOT_KEYS).drop(
            count_col
        )
    )
    shuffled_details = details.drop(count_col).hint("merge")
    if hot_details.isEmpty():
        return rows.join(shuffled_details, keys)
    return rows.join(hot_details, keys).unionByName(
        rows.join(hot_details, keys, "left_anti").join(shuffled_details, keys)
    )


def splittable_join(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``details`` many-to-one, allowing skew splitting before a same-key groupBy.

    AQE splits a skewed partition only if no downstream operator relies on the join's output
    partitioning. Adding a hash of the key to the join keys ensures that none does.
    """
    left, right = (df.withColumn("_hash", F.xxhash64(*keys)) for df in (rows, details))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def repeat_for(
    items: DataFrame, occasions: DataFrame, keys: Sequence[str], salts: int = N_SALTS
) -> DataFrame:
    """Pair each key's ``items``, such as a route's sites, with each of its distinct ``occasions``.

    The output is far larger than either input, which AQE cannot predict. ``occasions`` is
    therefore salted, and each key's items are replicated only to the salt values that key uses.
    """
    salt = F.pmod(F.xxhash64(*occasions.columns), F.lit(salts))
    salted_occasions = occasions.distinct().withColumn("_salt", salt)
    replicated_items = items.join(
        salted_occasions.select(*keys, "_salt").distinct(), list(keys)
    )
    return replicated_items.join(salted_occasions, [*keys, "_salt"]).drop("_salt")
