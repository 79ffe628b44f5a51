"""Streaming jobs end equal to their batch counterparts, across stops and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from souk import jobs
from souk.plans import staging as S
from souk.sources.raw import RAW_COLUMNS, text_schema
from souk.streaming import jobs as ST
from souk.warehouse import Warehouse
from tests.oracle import spark_bag


def test_hourly_counts_equal_batch(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    got = jobs.stream_hourly_order_counts(spark, source)
    orders = Warehouse(spark, source).stg_orders.where(F.col("purchased_at").isNotNull())
    hour = F.date_trunc("hour", "purchased_at").cast("timestamp_ntz")
    want = orders.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~F.coalesce(F.col("status").isin("canceled", "unavailable"), F.lit(True))).alias("live_orders")
    )
    assert spark_bag(got.select("window_start", "orders", "live_orders")) == spark_bag(want)


def test_dedup_equals_distinct(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    raw = Warehouse(spark, source).raw("order_headers")
    assert spark_bag(jobs.stream_dedup_order_rows(spark, source)) == spark_bag(raw.distinct())


def test_latest_review_equals_batch(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    assert spark_bag(jobs.stream_latest_review_per_order(spark, source)) == spark_bag(Warehouse(spark, source).stg_reviews)


def test_order_fact_stream_equals_batch(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    assert spark_bag(jobs.stream_order_fact(spark, source)) == spark_bag(Warehouse(spark, source).order_fact)


def test_weekly_revenue_counts_each_row_in_seven_windows(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    got = jobs.stream_weekly_revenue_by_state(spark, source)
    fact = Warehouse(spark, source).order_fact
    live = fact.where(~F.coalesce(F.col("status").isin("canceled", "unavailable"), F.lit(True)) & F.col("purchased_at").isNotNull())
    assert got.agg(F.sum("orders")).first()[0] == 7 * live.count()
    day = F.col("purchased_at").cast("date")
    starts = live.select("state", "total_value", F.explode(F.sequence(F.date_sub(day, 6), day)).alias("d"))
    want = starts.groupBy("state", F.col("d").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_value").cast("decimal(38,2)").alias("revenue")
    )
    assert spark_bag(got.select("state", "window_start", "orders", "revenue")) == spark_bag(want)


def _write_reviews(spark, rows, folder):
    df = spark.createDataFrame(rows, text_schema(RAW_COLUMNS["reviews"]))
    df.coalesce(1).write.mode("append").parquet(folder)


def test_latest_review_resumes_after_stop(spark):
    # Review rows invented for the test: the later batch holds a better review.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arriving = os.path.join(root, "arriving")
    work = os.path.join(root, "work")
    first = [("r1", "o1", "3", "2018-01-01 00:00:00", "2018-01-02 00:00:00"), ("r2", "o2", "4", None, "2018-01-05 00:00:00")]
    later = [("r3", "o1", "1", None, None), ("r4", "o2", "9", None, None), ("r2", "o2", "4", None, "2018-01-05 00:00:00")]
    _write_reviews(spark, first, arriving)
    ST.latest_review_per_order(spark, arriving, work)
    _write_reviews(spark, later, arriving)
    got = ST.latest_review_per_order(spark, arriving, work)
    batch = S.stg_reviews(spark.createDataFrame(first + later, text_schema(RAW_COLUMNS["reviews"])))
    assert spark_bag(got) == spark_bag(batch)
    assert {(r.order_id, r.review_id) for r in got.collect()} == {("o1", "r3"), ("o2", "r2")}


def test_ingest_is_exactly_once_across_restart(spark):
    # Text rows invented for the test, with quotes, commas and line breaks.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watch = os.path.join(root, "watch")
    os.makedirs(watch)
    cols = ["id", "note"]
    files = [[("1", 'a "quoted", value'), ("2", "line\r\nbreak")], [("3", None), ("04", "  padded\t")], [("1", 'a "quoted", value')]]

    def drop(i, rows):
        tmp = os.path.join(root, f"tmp{i}")
        spark.createDataFrame(rows, "id string, note string").coalesce(1).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false").option(
            "quoteAll", "true"
        ).option("escape", '"').csv(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".csv")][0]
        os.rename(os.path.join(tmp, name), os.path.join(watch, f"part{i}.csv"))

    out, ck = os.path.join(root, "table"), os.path.join(root, "ck")
    drop(0, files[0])
    ST.ingest_files(spark, watch, "notes", cols, out, ck)
    ST.ingest_files(spark, watch, "notes", cols, out, ck)
    drop(1, files[1])
    drop(2, files[2])
    got = ST.ingest_files(spark, watch, "notes", cols, out, ck)
    want = [r for f in files for r in f]
    assert sorted((r.id, r.note) for r in got.collect()) == sorted(want, key=lambda r: (r[0], r[1] or ""))
