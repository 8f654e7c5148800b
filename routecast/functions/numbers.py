"""Helpers for missing values, floating-point noise and number formatting."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOAT_TOLERANCE = 1e-9


def nan_as_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN with null in ``columns``, since Spark sorts NaN above every number."""
    return rows.withColumns({name: F.expr(f"nanvl({name}, NULL)") for name in columns})


def zero_noise(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set values within ``FLOAT_TOLERANCE`` of zero to zero, removing cancellation error."""
    return rows.withColumns(
        {
            name: F.expr(f"if(abs({name}) < {FLOAT_TOLERANCE}, 0D, {name})")
            for name in columns
        }
    )


def finite_or_null(column: str) -> Column:
    """Return the column's value, or null if it is NaN or infinite."""
    return F.expr(f"if(abs({column}) < double('inf'), {column}, NULL)")


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return the names whose SQL condition is true for the row, comma-separated and in order."""
    return F.concat_ws(
        ",",
        *(
            F.expr(f"if({condition}, '{name}', NULL)")
            for name, condition in conditions.items()
        ),
    )


def format_decimal(value: Column) -> Column:
    """Format a double in its shortest form, with at least one decimal place and no exponent."""
    text = value.cast("string")
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(text, r"^-|\.|0*E.*", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    expanded_small = F.concat(
        sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits
    )
    padded_digits = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    expanded_large = F.concat(
        sign, F.overlay(padded_digits, F.lit("."), exponent + 2, 0)
    )
    return (
        F.when(~text.contains("E"), text)
        .when(exponent < 0, expanded_small)
        .otherwise(expanded_large)
    )
