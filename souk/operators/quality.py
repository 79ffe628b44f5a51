"""Data-quality checks.  Each returns a DataFrame of violations.

A check passes when its DataFrame is empty.  All of them are single
aggregations or anti joins, so they run in one pass over the checked data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """One violation per row whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One violation per non-NULL value occurring twice or more, with its count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """One violation per child row whose non-NULL ``col`` has no parent ``key``."""
    parents = parent.select(F.col(key).alias("_parent_key"))
    return child.where(F.col(col).isNotNull()).join(
        parents, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """One violation per distinct non-NULL value outside ``values``, with its count."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
