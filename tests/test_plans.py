"""Plan shape and invariants: no cartesian products or Python UDFs; stable results."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from souk import blocks, jobs
from souk.plans import quality as Q
from souk.warehouse import Warehouse
from tests.fixtures import raw_tables
from tests.oracle import spark_bag

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
# Jobs that train models, iterate or run streams are checked by their own tests.
SKIP = {
    "low_review_classifier",
    "delivery_days_regression",
    "rfm_kmeans_segments",
    "monthly_revenue_forecast",
    "product_recommendations",
    "product_copurchase_components",
    "product_copurchase_rank",
}


def _batch_jobs():
    for module in (jobs, blocks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name.startswith("stream_") or name in SKIP or fn.__module__ != module.__name__:
                continue
            yield f"{module.__name__}.{name}", fn


@pytest.mark.parametrize("name,fn", list(_batch_jobs()))
def test_no_cartesian_product_or_python_udf(spark, data_dir, name, fn):
    plan = fn(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_refresh_twice_gives_the_same_tables(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    first = sorted(map(tuple, jobs.refresh_warehouse(spark, source).collect()))
    fact = spark_bag(spark.table("marts.order_fact"))
    second = sorted(map(tuple, jobs.refresh_warehouse(spark, source).collect()))
    assert first == second and len(first) == 11
    assert spark_bag(spark.table("marts.order_fact")) == fact


def test_results_do_not_depend_on_partitions_or_time_zone(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    base = spark_bag(Warehouse(spark, source).order_fact)
    old_parts, old_tz = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert spark_bag(Warehouse(spark, source).order_fact) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)


def test_state_order_counts_add_up_to_delivered_kpi(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    delivered = {r.metric: r.value for r in w.kpi_table.collect()}["delivered_orders"]
    assert w.sales_by_state.agg(F.sum("order_count")).first()[0] == delivered


def _report(spark, rows):
    w = Warehouse(spark, raw=raw_tables(spark, rows))
    relations = {**w.staging(), **w.marts()}
    failures = {(r.model, r.column_name, r.check_name): r.failures for r in Q.quality_report(relations).collect()}
    kpis = {r.metric: r.value for r in w.kpi_table.collect()}
    return w, failures, kpis


def test_corruptions_are_caught(spark):
    from decimal import Decimal

    from tests.fixtures import CUSTOMERS, ORDERS

    # Rows below are the hand-made fixtures with one defect each.
    no_person = [c if c[0] != "c6" else ("c6", None) + c[2:] for c in CUSTOMERS]
    w, failures, kpis = _report(spark, {"customers": no_person})
    assert failures[("stg_customers", "customer_unique_id", "not_null")] == 1
    assert kpis["customer_count"] == Decimal("4.00") and kpis["repeat_customer_pct"] == Decimal("20.00")

    w, failures, _ = _report(spark, {"customers": CUSTOMERS + [CUSTOMERS[0]]})
    assert failures[("stg_customers", "customer_id", "unique")] == 1
    assert failures[("order_fact", "order_id", "unique")] == 1

    w, failures, _ = _report(spark, {"customers": [c for c in CUSTOMERS if c[0] != "c4"]})
    assert failures[("stg_orders", "customer_id", "relationships")] == 1
    assert w.order_fact.where("order_id = 'o4'").count() == 0
    assert w.live_item_lines.where("order_id = 'o4'").count() == 1

    lost = [o if o[0] not in ("o5", "o6") else o[:2] + ("lost",) + o[3:] for o in ORDERS]
    w, failures, _ = _report(spark, {"order_headers": lost})
    assert failures[("stg_orders", "status", "accepted_values")] == 1
    assert Q.unaccepted_values(w.staging()).collect()[0].occurrences == 2

    no_status = [o if o[0] != "o1" else o[:2] + (None,) + o[3:] for o in ORDERS]
    w, failures, kpis = _report(spark, {"order_headers": no_status})
    assert all(v == 0 for v in failures.values())
    assert kpis["order_count"] == Decimal("6.00") and kpis["total_revenue"] == Decimal("40.50")


def test_tied_answer_times_and_bad_prices(spark):
    from tests.fixtures import ITEMS, REVIEWS

    # Made-up defects: r1 gets r2's answer time; a price that is not a number or too large.
    tied = [r if r[0] != "r1" else r[:4] + ("2018-01-18 00:00:00",) for r in REVIEWS]
    w = Warehouse(spark, raw=raw_tables(spark, {"reviews": tied}))
    assert {(r.order_id, r.review_id) for r in w.stg_reviews.collect()} == {("o1", "r2"), ("o2", "r5")}
    for bad in ("abc", "100000000"):
        items = [i if i[:2] != ("o1", "1") else i[:5] + (bad, i[6]) for i in ITEMS]
        with pytest.raises(Exception):
            Warehouse(spark, raw=raw_tables(spark, {"order_items": items})).stg_order_items.collect()
