"""Erasing persons leaves nothing of them and everything else."""

import os

from souk.plans.erasure import erase_customers
from souk.plans.refresh import published, refresh_warehouse
from souk.sources import catalog
from souk.warehouse import MART_RELATIONS, Warehouse
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS, raw_tables

# c1 belongs to u1, who is erased, and in a second record to u7, who also owns c7.
SHARED = [("c1", "u7", "1", "santos", "SP"), ("c7", "u7", "1", "santos", "SP"), ("c6", None, "1", "santos", "SP"), (None, "u1", "1", "x", "SP")]
# o1 is repeated under another customer; o9 has no customer and stays.
REPEATED = [("o1", "c6", "shipped", *[None] * 5), ("o9", None, "shipped", *[None] * 5), (None, "c1", "shipped", *[None] * 5)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def folders(spark, layer, name):
    path = catalog.table_path(spark, name, layer).removeprefix("file:")
    return set(os.listdir(path)) if os.path.isdir(path) else set()


def test_erased_persons_leave_nothing_behind(spark, monkeypatch):
    odd = {
        "customers": CUSTOMERS * 2 + SHARED,
        "order_headers": ORDERS + REPEATED,
        "order_items": ITEMS + [(None, "1", "p1", "s1", None, "1", "1")],
    }
    tables = [("raw", "customers"), ("raw", "reviews"), ("marts", "order_fact"), ("staging", "kept_orders")]
    monkeypatch.setattr(catalog, "_written", set())
    others = {table: folders(spark, *table) for table in tables}  # of earlier test runs, perhaps
    refresh_warehouse(Warehouse(spark, raw=raw_tables(spark, odd)))
    catalog.publish_table(published(spark)["stg_orders"], "kept_orders")
    orders = {"o1", "o2"}  # of c1 and c2, the records of u1
    left = {
        "customers": [r for r in odd["customers"] if r[1] != "u1" and r[0] not in ("c1", "c2")],
        "order_headers": [r for r in odd["order_headers"] if r[0] not in orders and r[1] not in ("c1", "c2")],
        "order_items": [r for r in odd["order_items"] if r[0] not in orders],
        "payments": [r for r in PAYMENTS if r[0] not in orders],
        "reviews": [r for r in REVIEWS if r[1] not in orders],
    }
    before = {**odd, "payments": PAYMENTS, "reviews": REVIEWS}
    asked = spark.createDataFrame([("u1",), ("u1",), (None,), ("nobody",)], "customer_unique_id string")
    found = {r.table_name: tuple(r)[1:] for r in erase_customers(spark, asked).collect()}
    assert found == {t: (len(before[t]), len(before[t]) - len(left[t]), len(left[t])) for t in left}
    for table, want in left.items():
        assert rows(catalog.scan_source(spark, table)) == sorted(want, key=str)
    marts = Warehouse(spark, raw=raw_tables(spark, left)).marts()
    for name in MART_RELATIONS:
        assert rows(catalog.scan_source(spark, name, "marts")) == rows(marts[name])
    assert not orders & {r.order_id for r in spark.table("staging.kept_orders").collect()}
    for table in tables:
        assert others[table] < folders(spark, *table) and len(folders(spark, *table) - others[table]) == 1

    # Again, as if another process had stored the tables: nothing to erase, and its copies stay.
    monkeypatch.setattr(catalog, "_written", set())
    assert all(r.rows_erased == 0 for r in erase_customers(spark, asked).collect())
    assert len(folders(spark, "raw", "customers") - others["raw", "customers"]) == 2
    spark.sql("DROP TABLE staging.kept_orders")
