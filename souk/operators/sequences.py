"""Per-key sequence scans (previous value, running sum) that split hot keys.

``Window.partitionBy(key)`` puts every row of a key into one task, so a
person holding a third of all orders would be sorted by a single core.
Here the rows are range-partitioned on ``(key, order...)`` instead: a hot
key spreads over many slices, each task scans its slice with a window over
``(slice, key)``, and the first row of a key in a slice learns what came
before it from a table with one row per (key, slice) it touches: the last
row of that slice and the slice's total.  That table has at most one row
per slice for any key, however hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.sources.catalog import shared_dir


def scan_by_key(
    df: DataFrame,
    key: str,
    order: list[Column],
    lag_cols=(),
    sum_cols=(),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for ``lag_cols`` and ``cum_<c>`` for ``sum_cols``.

    ``prev_<c>`` is ``c`` of the previous row of the same key in ``order``
    (NULL for a key's first row); ``cum_<c>`` is the running sum of ``c``
    over the key's rows up to and including this one.  ``order`` must be a
    total order within a key for the results to be deterministic.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lag_cols, sum_cols = list(lag_cols), list(sum_cols)
    sliced = df.repartitionByRange(n_parts, F.col(key).asc_nulls_last(), *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    local = Window.partitionBy("_slice", key).orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared_dir(spark)
    # Checkpointed so that the rows and the per-slice table below come from
    # one evaluation: range bounds are sampled, and a second evaluation of
    # input in another row order could cut the slices differently.
    scanned = sliced.select(
        "*",
        *[F.lag(c).over(local).alias(f"_lag_{c}") for c in lag_cols],
        *[F.sum(c).over(running).alias(f"_run_{c}") for c in sum_cols],
        F.lag(F.lit(1)).over(local).isNull().alias("_first"),
        F.lead(F.lit(1)).over(local).isNull().alias("_last"),
    ).checkpoint()
    # One row per (key, slice): the slice's last values and running totals.
    tails = scanned.where("_last").select("_slice", key, *lag_cols, *[F.col(f"_run_{c}").alias(c) for c in sum_cols])
    across = Window.partitionBy(key).orderBy("_slice")
    before = tails.select(
        "_slice",
        key,
        *[F.lag(c).over(across).alias(f"_tail_{c}") for c in lag_cols],
        *[
            F.coalesce(F.sum(c).over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_off_{c}")
            for c in sum_cols
        ],
    )
    before = before.withColumnRenamed("_slice", "_b_slice").withColumnRenamed(key, "_b_key")
    joined = scanned.join(
        before, (F.col("_slice") == F.col("_b_slice")) & F.col(key).eqNullSafe(F.col("_b_key")), "left"
    )
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col(f"_tail_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in lag_cols
        ],
        *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )
