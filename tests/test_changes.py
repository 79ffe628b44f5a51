"""Changes between two loads, and documents that hold their rows unchanged."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.operators.changes import apply_changes, load_changes
from souk.plans.documents import check_documents, order_documents
from souk.warehouse import Warehouse
from tests.fixtures import raw_tables
from tests.oracle import spark_bag


def test_changes_turn_the_old_load_into_the_new(spark):
    rng = random.Random(5)
    values = [None, "", " ", "a", "A", "b"]
    old, new = ([(rng.choice(values), rng.choice(values)) for _ in range(n)] for n in (60, 45))
    old, new = (spark.createDataFrame(rows + [("k", "same")] * 3 + more, "order_id string, v string") for rows, more in ((old, [("gone", "x")]), (new, [("new", "x")] * 2)))
    changes = load_changes(old, new, "order_id")
    assert spark_bag(apply_changes(old, changes)) == spark_bag(new)
    before, after = spark_bag(old), spark_bag(new)
    ids = {i for i, _ in before}, {i for i, _ in after}
    want = {(row, "insert" if after[row] > before[row] else "delete", abs(after[row] - before[row])) for row in before | after if after[row] != before[row]}
    rows = changes.collect()
    assert {((r.order_id, r.v), r.change, r.copies) for r in rows} == want and len(rows) == len(want)
    assert all(r.order_change == ("new" if r.order_id not in ids[0] else "gone" if r.order_id not in ids[1] else "changed") for r in rows)
    assert load_changes(old, old, "order_id").count() == 0


def test_documents_hold_all_rows(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    raw = {t: df.collect() for t, df in Warehouse(spark, source).raw_tables().items()}
    rows = jobs.order_documents(spark, source).collect()
    tables = {"headers": "order_headers", "items": "order_items", "payments": "payments", "reviews": "reviews"}
    assert {r.order_id for r in rows} == {r.order_id for t in tables.values() for r in raw[t]} - {None} and len({r.order_id for r in rows}) == len(rows)
    fields = lambda row: tuple(sorted((k, v) for k, v in row.items() if v is not None))
    found = {name: [] for name in (*tables, "customers")}
    for r in rows:
        document = json.loads(r.document)
        assert document["order_id"] == r.order_id
        assert [len(document[n]) for n in (*tables, "customers")] == [r.header_rows, r.item_rows, r.payment_rows, r.review_rows, r.customer_rows]
        for name in tables:
            found[name] += [fields(row) for row in document[name]]
        buyers = {h.get("customer_id") for h in document["headers"]} - {None}
        assert {c["customer_id"] for c in document["customers"]} <= buyers
        found["customers"] += [(r.order_id, fields(c)) for c in document["customers"]]
    for name, table in tables.items():
        assert sorted(found[name]) == sorted(fields(r.asDict()) for r in raw[table] if r.order_id is not None)
    wanted = {(h.order_id, h.customer_id) for h in raw["order_headers"] if h.order_id is not None}
    people = {}
    for c in raw["customers"]:
        people.setdefault(c.customer_id, []).append(fields(c.asDict()))
    assert sorted(found["customers"]) == sorted((o, c) for o, i in wanted if i is not None for c in people.get(i, []))


def test_a_lost_row_is_noticed(spark):
    raw = raw_tables(spark)
    documents = order_documents(raw)
    assert check_documents(documents, raw).count() > 0
    with pytest.raises(ValueError, match="payments"):
        check_documents(documents.withColumn("document", F.replace("document", F.lit("boleto"), F.lit("voucher"))), raw)
