"""Alerts and matched payments from streams that stop and start again."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.plans.incremental import current_orders
from souk.sources.raw import RAW_COLUMNS, text_schema
from souk.streaming import matching
from souk.warehouse import Warehouse
from tests.oracle import spark_bag


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_alerts_equal_the_batch_result(spark, data_dir, sample):
    source = os.path.join(data_dir, sample)
    w = Warehouse(spark, source)
    clock = w.stg_orders.agg(F.max("purchased_at")).first()[0]
    due = {r.order_id: r.due for r in w.stg_order_items.groupBy("order_id").agg(F.min("ship_by").alias("due")).collect()}
    want = set()
    for o in current_orders(w.stg_orders).collect():
        limit = due.get(o.order_id)
        if limit and limit < clock and o.status not in (None, "canceled", "unavailable"):
            if o.carrier_at > limit if o.carrier_at else o.status not in ("shipped", "delivered"):
                want.add((o.order_id, limit, o.carrier_at))
    got = jobs.stream_handover_alerts(spark, source).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def write(spark, table, rows, folder, day):
    """Rows made up for the test, in a file stamped with a day of June 2024."""
    columns = RAW_COLUMNS[table]
    rows = [tuple(row.get(c) for c in columns) for row in rows]
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(rows, text_schema(columns)).coalesce(1).write.mode("append").parquet(folder)
    time = datetime.datetime(2024, 6, day, tzinfo=datetime.timezone.utc).timestamp()
    for name in set(os.listdir(folder)) - before:
        os.utime(os.path.join(folder, name), (time, time))


def order(k, bought, status="approved", carrier=None):
    return {"order_id": k, "customer_id": "c", "order_status": status, "order_purchase_timestamp": bought, "order_delivered_carrier_date": carrier}


def test_alert_without_a_new_row_and_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders, items = f"{root}/orders", f"{root}/items"
    alerts = lambda: [tuple(r)[0] for r in matching.HandoverAlerts(spark, f"{root}/work").run(orders, items).collect()]
    write(spark, "order_headers", [order("a", "2018-01-01 00:00:00")], orders, 1)
    write(spark, "order_items", [{"order_id": "a", "product_id": "p", "price": "1", "shipping_limit_date": "2018-01-05 00:00:00"}], items, 1)
    assert alerts() == []
    write(spark, "order_headers", [order("b", "2018-01-06 00:00:00")], orders, 2)
    assert alerts() == ["a"]
    assert alerts() == ["a"]
    write(spark, "order_headers", [order("c", "2018-01-07 00:00:00")], orders, 3)
    assert alerts() == ["a"]
    assert [r.order_id for r in spark.read.parquet(f"{root}/work/raised").collect()] == ["a"]
    write(spark, "order_headers", [order("a", "2018-01-01 00:00:00", "shipped", "2018-01-04 00:00:00")], orders, 4)
    assert alerts() == []


def test_payments_wait_for_a_limited_time(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders, payments = f"{root}/orders", f"{root}/payments"
    run = lambda: {(r.order_id, r.matched) for r in matching.match_payments(spark, orders, payments, f"{root}/work", wait="2 days").collect()}
    pay = lambda *ids: [{"order_id": k, "payment_sequential": "1", "payment_type": "boleto", "payment_installments": "1", "payment_value": "5"} for k in ids]
    bought = "2018-01-01 00:00:00"
    write(spark, "payments", pay("now", "soon", "never"), payments, 10)
    write(spark, "order_headers", [order("now", bought), order("now", bought), order("early", bought)], orders, 10)
    assert run() == {("now", True)}
    write(spark, "order_headers", [order("soon", bought)], orders, 11)
    write(spark, "payments", pay("early"), payments, 11)
    assert run() == {("now", True), ("soon", True), ("early", True)}
    for day in (14, 15):
        write(spark, "order_headers", [order(f"o{day}", bought)], orders, day)
        write(spark, "payments", pay(f"o{day}"), payments, day)
        found = run()
    assert found == {(k, True) for k in ("now", "soon", "early", "o14", "o15")} | {("never", False)}
    assert matching.late_rows(spark, f"{root}/work") == 0
    write(spark, "payments", pay("never", "now"), payments, 11)
    assert run() == found and matching.late_rows(spark, f"{root}/work") == 2


def test_all_payments_of_known_orders_match(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    w = Warehouse(spark, source)
    got = jobs.stream_payment_matching(spark, source)
    want = w.stg_payments.join(w.stg_orders.select("order_id").distinct(), "order_id")
    assert spark_bag(got.where("matched").select(*want.columns)) == spark_bag(want)
