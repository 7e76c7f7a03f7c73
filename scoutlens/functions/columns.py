"""Column expressions shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The score scale: 1 to 100 in steps of 11.
SCORE_GRID = [1.0, 12.0, 23.0, 34.0, 45.0, 56.0, 67.0, 78.0, 89.0, 100.0]

# The verdict classes, in the text form that counts as valid.
VERDICT_CLASSES = ["average", "highlighted", "below_average"]


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition matching each key with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def not_equal_keep_null(column: str, value) -> Column:
    """Row filter ``column != value`` that keeps rows where the column is NULL."""
    return ~F.col(column).eqNullSafe(F.lit(value))


def usable_score(value: Column) -> Column:
    """The score if it is on the grid, else NULL (covers NULL, NaN, off-grid)."""
    return F.when(value.isin(SCORE_GRID), value)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def normalized_label(label: Column) -> Column:
    """Verdict text trimmed of blanks and lower-cased."""
    return F.lower(F.trim(label))


def valid_label(label: Column) -> Column:
    """Normalized verdict text when it names a class, else NULL."""
    norm = normalized_label(label)
    return F.when(norm.isin(VERDICT_CLASSES), norm)


def is_missing(value: Column, is_double: bool) -> Column:
    """NULL, or NaN for floating-point columns."""
    return (value.isNull() | F.isnan(value)) if is_double else value.isNull()


def as_text(value: Column, dtype: str) -> Column:
    """Render a value as display text.

    Integers in decimal, doubles as ``56.0`` or ``NaN``, timestamps in UTC as
    ``YYYY-MM-DD hh:mm:ss`` plus a fraction without trailing zeros.
    """
    if dtype == "timestamp":
        base = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
        micros = F.unix_micros(value) - F.floor(F.unix_micros(value) / 1_000_000) * 1_000_000
        frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
        return F.when(value.isNull(), F.lit(None).cast("string")).when(
            frac == "", base
        ).otherwise(F.concat(base, F.lit("."), frac))
    return value.cast("string")
