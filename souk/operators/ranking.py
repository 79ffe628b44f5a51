"""Ranks over a whole table without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task.  The
operators here rank distinct values instead: rows are first collapsed to one
row per distinct value (a partial aggregate, so a value held by a third of
all rows costs nothing extra), the distinct values are range-partitioned so
each task holds one contiguous slice, and each slice learns how many rows
come before it from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.sources.catalog import shared_dir


def value_ranks(df: DataFrame, value: str, ascending: bool = True, partitions: int | None = None) -> DataFrame:
    """The distinct values of ``value`` as ``_v``, each with ``_n``, the rows that
    hold it, ``_before``, the rows whose value sorts strictly first, and
    ``_total``, the number of rows of ``df``.

    With ``ascending=False`` larger values sort first.  NULL sorts after every
    value, as in SQL's default ascending order, so ``1 + _before`` is SQL's
    ``rank()`` over the whole table.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    sliced = counts.repartitionByRange(n_parts, key).withColumn("_slice", F.spark_partition_id())
    within = Window.partitionBy("_slice").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    shared_dir(spark)
    # Checkpointed so that slice totals and local counts come from one
    # evaluation of the sampled range bounds.
    local = sliced.withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0))).checkpoint()
    # One row per slice: a table bounded by the partition count, safe to broadcast.
    totals = local.groupBy("_slice").agg(F.sum("_n").alias("_slice_rows"))
    offsets = totals.select(
        "_slice",
        F.coalesce(
            F.sum("_slice_rows").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_slice_rows").over(Window.partitionBy()).alias("_total"),
    )
    return local.join(F.broadcast(offsets), "_slice").select(
        F.col(value).alias("_v"), "_n", (F.col("_offset") + F.col("_local")).alias("_before"), "_total"
    )


def rows_before(df: DataFrame, value: str, ascending: bool = True, partitions: int | None = None) -> DataFrame:
    """Add ``_before`` and ``_total`` of :func:`value_ranks` to every row of ``df``."""
    ranked = value_ranks(df, value, ascending, partitions).drop("_n")
    return df.join(ranked, F.col(value).eqNullSafe(F.col("_v")), "left").drop("_v")


def running_totals(df: DataFrame, order: list[Column], measure: str, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` from 1 in ``order`` and sum ``measure`` up to each.

    Adds ``_rank``, ``_running`` (this row included) and ``_total``, the sum over
    all rows. ``order`` must tell all rows apart; ``measure`` is a decimal.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # Checkpointed so that both branches below see the same slices.
    sliced = df.repartitionByRange(n_parts, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: a table bounded by the partition count, safe to broadcast.
    totals = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"), F.sum(measure).alias("_sum"))
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        sliced.withColumn("_rank", F.row_number().over(within))
        .withColumn("_running", F.sum(measure).over(within))
        .join(F.broadcast(offsets), "_slice")
        .withColumn("_rank", F.col("_rank") + F.col("_rows_before"))
        .withColumn("_running", F.col("_running") + F.col("_sum_before"))
        .drop("_slice", "_rows_before", "_sum_before")
    )


def percent_rank_bucket(before: str, total: str, buckets: int) -> Column:
    """``1 + floor(buckets * (rank - 1) / (total - 1))``, capped at ``buckets``.

    ``before`` names the ``rank - 1`` column and ``total`` the row count.
    Integral division keeps the bucket boundaries exact; a single row
    (``total`` 1) falls in bucket 1.
    """
    raw = F.when(F.col(total) <= 1, F.lit(1)).otherwise(
        1 + F.expr(f"(CAST({before} AS BIGINT) * {int(buckets)}) div (CAST({total} AS BIGINT) - 1)")
    )
    return F.least(raw, F.lit(buckets)).cast("int")
