"""What a new session finds of a refreshed warehouse."""

import os

import pytest

from souk import jobs
from souk.plans import staging
from souk.plans.refresh import published, refresh_warehouse
from souk.sources.catalog import publish_table
from souk.warehouse import STAGING_RELATIONS, Warehouse
from tests.fixtures import raw_tables
from tests.oracle import assert_same

VIEW_SQL = {
    "stg_customers": staging.STG_CUSTOMERS_SQL,
    "stg_orders": staging.STG_ORDERS_SQL,
    "stg_order_items": staging.STG_ORDER_ITEMS_SQL,
    "stg_products": staging.STG_PRODUCTS_SQL,
    "stg_payments": staging.STG_PAYMENTS_SQL,
    "stg_reviews": staging.STG_REVIEWS_SQL,
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_new_session_reads_all_relations(spark, data_dir, sample):
    source = os.path.join(data_dir, sample)
    if not os.path.isdir(source):
        pytest.skip(f"no {sample} tables")
    found = {r.relation: r for r in jobs.reopen_warehouse(spark, source).collect()}
    assert len(found) == 18
    assert {name for name, r in found.items() if r.kind == "view"} == set(STAGING_RELATIONS)
    for table, df in Warehouse(spark, source).raw_tables().items():
        assert (found[table].layer, found[table].row_count) == ("raw", df.count())
    other = published(spark.newSession())
    for name, sql in VIEW_SQL.items():
        assert_same(other[name], source, sql)


def test_views_follow_the_raw_tables_and_marts_wait(spark):
    raw = raw_tables(spark)
    refresh_warehouse(Warehouse(spark, raw=raw))
    before = published(spark)
    orders, fact = before["stg_orders"].count(), before["order_fact"].count()
    publish_table(raw["order_headers"].where("order_id = 'o1'"), "order_headers", "raw")
    after = published(spark.newSession())
    assert (orders, after["stg_orders"].count()) == (6, 1)
    assert after["order_fact"].count() == fact
    assert before["stg_orders"].count() == orders  # read before the change, its files are still there
