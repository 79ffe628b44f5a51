"""Hot-key scans and whole-table ranks against plain windows (synthetic rows)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from souk.operators.ranking import rows_before
from souk.operators.sequences import scan_by_key


def test_scan_splits_a_hot_key_and_matches_windows(spark):
    # One key holds most rows, so it spans many range slices.
    df = spark.range(3000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 37).cast("string"))).alias("k"),
        ((F.col("id") * 7919) % 3001).alias("t"),
        (F.col("id") % 3).alias("v"),
    )
    order = [F.col("t").asc()]
    got = scan_by_key(df, "k", order, lag_cols=["t"], sum_cols=["v"], partitions=16)
    slices = df.repartitionByRange(16, F.col("k").asc_nulls_last(), *order).select(F.spark_partition_id().alias("s"), "k")
    assert slices.where("k = 'hot'").select("s").distinct().count() > 4
    w = Window.partitionBy("k").orderBy("t")
    want = df.select(
        "*",
        F.lag("t").over(w).alias("prev_t"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum_v"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rows_before_is_sql_rank(spark):
    df = spark.range(2000).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 101)).alias("x")
    )
    for ascending in (True, False):
        got = rows_before(df, "x", ascending=ascending, partitions=16).select("x", (F.col("_before") + 1).alias("r"), "_total")
        key = F.col("x").asc_nulls_last() if ascending else F.col("x").desc_nulls_last()
        want = df.select("x", F.rank().over(Window.orderBy(key)).alias("r"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_total"))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_block_pairs_equal_self_join(spark):
    from souk.operators.pairs import pairs_within_groups

    # Made-up baskets: one group of 50 items, many small ones, blocks of 7 items.
    df = spark.range(400).select(
        F.when(F.col("id") < 50, F.lit("big")).otherwise((F.col("id") % 60).cast("string")).alias("g"),
        (F.col("id") % 173).cast("string").alias("i"),
    ).distinct()
    for ordered in (False, True):
        got = pairs_within_groups(df, "g", "i", ordered, block=7)
        a, b = df.alias("a"), df.alias("b")
        link = F.col("a.i") != F.col("b.i") if ordered else F.col("a.i") < F.col("b.i")
        want = a.join(b, (F.col("a.g") == F.col("b.g")) & link).select(F.col("a.g"), F.col("a.i"), F.col("b.i"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
