"""Sketches and the sample against their stated error bounds."""

import os

from pyspark.sql import functions as F

from souk import jobs
from souk.plans import approximate
from souk.warehouse import Warehouse


def test_distinct_persons_within_bound(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    fact = Warehouse(spark, source).order_fact.where(F.col("customer_unique_id").isNotNull())
    exact = {
        (r.state, r.purchase_month): r.e
        for r in fact.groupBy("state", "purchase_month").agg(F.count_distinct("customer_unique_id").alias("e")).collect()
    }
    got = jobs.approx_distinct_customers_by_state_month(spark, source).collect()
    assert len(got) == len(exact)
    misses = 0
    for r in got:
        e = exact[(r.state, r.purchase_month)]
        assert abs(r.customers_approx - e) <= 0.10 * e + 1
        misses += abs(r.customers_approx - e) > 0.05 * e + 1
    assert misses <= 0.01 * len(got)


def test_quantiles_within_rank_error(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    fact = Warehouse(spark, source).order_fact.where(F.col("delivery_days").isNotNull())
    values = {}
    for r in fact.select("state", "delivery_days").collect():
        values.setdefault(r.state, []).append(r.delivery_days)
    for r in jobs.approx_delivery_days_quantiles(spark, source).collect():
        vs = values[r.state]
        n = len(vs)
        assert r.deliveries == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert v in vs
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_heavy_hitters(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    items = Warehouse(spark, source).stg_order_items
    total = items.count()
    exact = {r.product_id: r.c for r in items.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.product_id: r.units_approx for r in jobs.approx_top_products(spark, source).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total and abs(u - exact[p]) <= 0.001 * total for p, u in got.items())


def test_sample_is_reproducible_subset(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    fact = Warehouse(spark, source).order_fact
    first = approximate.stratified_order_sample(fact).collect()
    again = approximate.stratified_order_sample(fact).collect()
    other = approximate.stratified_order_sample(fact, seed=99).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert sorted(map(tuple, first)) != sorted(map(tuple, other))
    assert fact.subtract(spark.createDataFrame(first, fact.schema)).count() == fact.distinct().count() - len({tuple(r) for r in first})
    n = fact.count()
    assert abs(len(first) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5


def test_copies_are_drawn_independently(spark):
    # One made-up row repeated 20,000 times and 500 distinct rows.
    df = spark.range(20500).select(F.when(F.col("id") < 20000, F.lit(-1)).otherwise(F.col("id")).alias("x"))
    got = approximate.stratified_order_sample(df, fraction=0.05, seed=3).collect()
    copies = sum(1 for r in got if r.x == -1)
    assert abs(copies - 1000) <= 4 * (1000 * 0.95) ** 0.5
    again = approximate.stratified_order_sample(df, fraction=0.05, seed=3).collect()
    assert sorted(r.x for r in got) == sorted(r.x for r in again)
