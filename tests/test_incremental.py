"""Incremental jobs end equal to a full rebuild, whatever the batches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from souk.plans import incremental as INC
from souk.plans import marts as M
from souk.plans import staging as S
from souk.sources.catalog import read_or_none
from souk.warehouse import Warehouse
from tests.fixtures import raw_tables
from tests.oracle import spark_bag


def test_merge_order_updates_any_split_and_order(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    orders = Warehouse(spark, source).stg_orders
    want = spark_bag(INC.current_orders(orders).select(*INC.ORDER_COLUMNS))
    for batches, order in ((3, (2, 0, 1)), (5, (4, 3, 2, 1, 0, 2))):
        path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
        tagged = orders.withColumn("_b", F.pmod(F.xxhash64(*orders.columns), F.lit(batches)))
        for b in order:
            got = INC.merge_order_updates(tagged.where(F.col("_b") == b).drop("_b"), path)
        assert spark_bag(got) == want
    assert orders.select("order_id").distinct().count() == got.count()


def test_monthly_sales_refresh_matches_rebuild(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    w = Warehouse(spark, source)
    orders, items = w.raw("order_headers"), w.raw("order_items")
    refresher = INC.MonthlySalesRefresher(spark, w.stg_products, name="mcs_test_" + os.urandom(4).hex())
    ob = orders.withColumn("_b", F.pmod(F.xxhash64(*orders.columns), F.lit(3)))
    ib = items.withColumn("_b", F.pmod(F.xxhash64(*items.columns), F.lit(3)))
    applied = [refresher.apply(b, ob.where(F.col("_b") == b).drop("_b"), ib.where(F.col("_b") == b).drop("_b")) for b in (1, 0, 1, 2)]
    assert applied == [True, True, False, True]
    want = M.monthly_category_sales(S.stg_order_items(items), S.stg_orders(orders), w.stg_products)
    assert spark_bag(refresher.table()) == spark_bag(want)


def test_batch_of_one_month_leaves_other_months_alone(spark):
    raw = raw_tables(spark)
    products = S.stg_products(raw["products"], raw["category_translation"])
    refresher = INC.MonthlySalesRefresher(spark, products, name="mcs_test_" + os.urandom(4).hex())
    refresher.apply(0, raw["order_headers"], raw["order_items"])

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(refresher.mart_path.removeprefix("file:")) for f in names if f.startswith("part-")}

    before = files()
    # A made-up late order of January 2018.
    order = [("o9", "c1", "delivered", "2018-01-05 10:00:00", None, None, None, None)]
    late = raw_tables(spark, {"order_headers": order, "order_items": [("o9", "1", "p1", "s1", None, "5.00", "1.00")]})
    refresher.apply(1, late["order_headers"], late["order_items"])
    after = files()
    assert before - after and all("month=2018-01-01" in f for f in before ^ after)
    assert any("month=2018-02-01" in f for f in before & after)
    want = M.monthly_category_sales(
        S.stg_order_items(raw["order_items"].union(late["order_items"])),
        S.stg_orders(raw["order_headers"].union(late["order_headers"])),
        products,
    )
    assert spark_bag(refresher.table()) == spark_bag(want)


def test_small_batch_leaves_stored_files_alone(spark, data_dir):
    orders = Warehouse(spark, os.path.join(data_dir, "sf0.001")).stg_orders
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "orders")
    whole = spark_bag(INC.merge_order_updates(orders, path))
    before = {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in os.listdir(path) if f.startswith("part-")}
    newer = orders.limit(3).withColumn("status", F.lit("zz"))
    got = INC.merge_order_updates(newer, path)
    after = {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in os.listdir(path) if f.startswith("part-")}
    assert before.items() <= after.items()
    assert spark_bag(got) != whole
    assert spark_bag(INC.merge_order_updates(newer, path)) == spark_bag(got)
    assert spark_bag(INC.compact_orders(spark, path, os.path.join(folder, "compacted"))) == spark_bag(got)


def test_unreadable_table_is_not_taken_for_a_missing_one(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert read_or_none(spark, os.path.join(folder, "missing")) is None
    # A file deliberately damaged for the test.
    with open(os.path.join(folder, "part-0.parquet"), "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_or_none(spark, folder).count()
