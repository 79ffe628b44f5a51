"""Aggregate expressions with exact decimal semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.functions.scalars import pct, rounded_ratio


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_mean(c: Column | str, dp: int, scale: int = 2) -> Column:
    """Mean of the non-NULL values, computed exactly and rounded once.

    ``avg`` on a decimal rounds to six places and on an integer returns a
    double, so the sum is divided by the count instead.  ``scale`` is the
    number of fraction digits the values carry (0 for integers).  No values
    give NULL.
    """
    col = _col(c)
    return rounded_ratio(F.sum(col), F.count(col), dp, scale=scale)


def conditional_share(cond: Column, dp: int = 2) -> Column:
    """Rows meeting ``cond`` as a percentage of all rows."""
    return pct(F.count_if(cond), F.count(F.lit(1)), dp)


def distinct_count(c: Column | str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(_col(c))


def grouped_totals(df, keys, measure: str):
    """Rows, sum and maximum of ``measure`` per group of ``keys``.

    NULL keys form a group of their own; a group whose values are all NULL
    sums to NULL.  With no keys the result is one row over the whole table.
    """
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(measure).alias(f"sum_{measure}"),
        F.max(measure).alias(f"max_{measure}"),
    )
