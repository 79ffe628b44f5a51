"""Values of small reports, checked against plain Python."""

import collections
import os
import subprocess
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from souk import blocks, jobs
from souk.plans import models, profiling, quality, refresh
from souk.plans import staging as S
from souk.sources.raw import RAW_COLUMNS, text_schema
from souk.warehouse import Warehouse


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def reviews(spark, scores):
    rows = [{"review_id": f"r{k}", "order_id": f"o{k}", "review_score": s} for k, s in enumerate(scores)]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS["reviews"]) for r in rows], text_schema(RAW_COLUMNS["reviews"]))


def test_only_whole_scores_from_one_to_five_count(spark):
    raw = reviews(spark, ["1", "5", "4.6", "0.5", "abc", "0", "6", None, " 3 "])
    assert {r.order_id: r.score for r in S.stg_reviews(raw).collect()} == {"o0": 1, "o1": 5, "o8": 3}
    reasons = raw.select("order_id", profiling.reject_reason("reviews").alias("why")).where("why IS NOT NULL").collect()
    assert {r.order_id: r.why for r in reasons} == {f"o{k}": "invalid_score" for k in range(2, 8)}


def test_sums_counts_and_shares(spark, source):
    w = Warehouse(spark, source)
    items = w.stg_order_items.collect()
    by_seller = collections.defaultdict(list)
    for r in items:
        by_seller[r.seller_id].append(r.price)
    got = {r[0]: tuple(r)[1:] for r in blocks.grouped_totals(spark, source).collect()}
    assert got == {k: (len(v), sum(v), max(v)) for k, v in by_seller.items()}
    distinct = blocks.distinct_count(spark, source).first()
    assert sorted(distinct) == sorted(len({r[c] for r in items} - {None}) for c in ("order_id", "product_id", "seller_id"))
    status = [r.status for r in w.order_fact.select("status").collect()]
    shares = blocks.conditional_share(spark, source).first()
    for share, name in zip(shares, ("canceled", "delivered"), strict=True):
        assert abs(float(share) - 100 * status.count(name) / len(status)) <= 0.005


def test_checks_and_sources_by_value(spark, source):
    missing = blocks.check_not_null(spark, source)
    want = Warehouse(spark, source).stg_customers.where("customer_unique_id IS NULL").count()
    assert want in tuple(missing.first()) or missing.count() == want
    raw = Warehouse(spark, source).raw("order_headers")
    assert blocks.scan_source(spark, source).exceptAll(raw).isEmpty()
    assert blocks.scan_source(spark, source).count() == raw.count()


def test_monthly_sales_are_stored_in_order(spark, source):
    rows = [(r.month or date.min, -(r.revenue or 0)) for r in jobs.monthly_category_sales(spark, source).collect()]
    assert rows == sorted(rows)


def test_a_defect_in_a_stored_mart_is_reported(spark, source):
    assert jobs.quality_report(spark, source).count() == 36
    stored = refresh.published(spark)
    # A state repeated on purpose, as a faulty build would leave it.
    stored["sales_by_state"] = stored["sales_by_state"].union(stored["sales_by_state"].where("state IS NOT NULL").limit(1))
    failed = quality.quality_report(stored).where("model = 'sales_by_state' AND NOT passed").collect()
    assert [(r.check_name, r.failures) for r in failed] == [("unique", 1)]


def test_a_heavy_buyer_gets_a_full_list(spark):
    fact = spark.createDataFrame([(f"o{k}", f"p{k % 40}") for k in range(200)], "order_id string, customer_unique_id string")
    lines = [(f"o{k}", f"i{(k * 7 + j) % 60:02d}") for k in range(200) for j in range(3)]
    lines += [("o0", f"i{j:02d}") for j in range(45)]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    got = models.product_recommendations(fact, items).collect()
    bought = fact.join(items, "order_id").select("customer_unique_id", "product_id").distinct().collect()
    per_person = collections.Counter(r.customer_unique_id for r in got)
    owned = collections.Counter(r.customer_unique_id for r in bought)
    assert owned["p0"] >= 45
    assert per_person == {p: min(10, 60 - n) for p, n in owned.items()}
    assert not {(r.customer_unique_id, r.product_id) for r in got} & {tuple(r) for r in bought}


def test_forecast_uses_a_complete_last_month(spark):
    months = [(date(2020, m, 1), 100.0 * m) for m in range(1, 6)] + [(date(2020, 6, 1), 6000.0)]
    monthly = spark.createDataFrame(months, "month date, revenue double")
    cut_short = models.monthly_revenue_forecast(monthly, date(2020, 6, 20)).orderBy("month").first()
    complete = models.monthly_revenue_forecast(monthly, date(2020, 6, 30)).orderBy("month").first()
    assert cut_short.month == complete.month == date(2020, 7, 1)
    assert abs(float(cut_short.forecast_revenue) - 700) < 1 < float(complete.forecast_revenue) - 700


SESSIONS = """
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "3")
    .config("spark.shuffle.spill.numElementsForceSpillThreshold", "200").getOrCreate())
from souk.plans.customers import purchase_sessions
hours = [(f"o{k:04d}", "c" + str(k % 5), k // 5) for k in range(1500)]
orders = spark.createDataFrame(hours * 3, "order_id string, customer_id string, h int").selectExpr(
    "order_id", "customer_id", "timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, 0, h) AS purchased_at")
people = spark.createDataFrame([("c" + str(k), "p" + str(k)) for k in range(5)], "customer_id string, customer_unique_id string").selectExpr(
    "*", "'' AS zip_prefix", "'' AS city", "'' AS state")
rows = purchase_sessions(orders, people).collect()
assert len(rows) == 1500, len(rows)
assert all((r.orders, r.distinct_orders) == (3, 1) for r in rows)
"""


def test_sessions_of_repeated_orders_hold_when_sorts_spill():
    subprocess.run([sys.executable, "-c", SESSIONS], check=True, timeout=300, cwd=os.getcwd())
