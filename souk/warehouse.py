"""Lazy access to every relation of the warehouse over one set of raw tables.

``Warehouse(spark, source_dir)`` reads the raw tables from
``<source_dir>/<table>.parquet`` on first use and builds the cleaned
relations and marts as DataFrames on demand.  Nothing is computed until a
caller runs an action; each relation's plan is built once per instance.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from souk.plans import marts as M
from souk.plans import staging as S
from souk.sources.raw import RAW_TABLES, read_raw_table


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str | None = None, raw: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._raw = dict(raw or {})

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            if self.source_dir is None:
                raise KeyError(f"no raw table {table!r}")
            self._raw[table] = read_raw_table(self.spark, self.source_dir, table)
        return self._raw[table]

    def raw_tables(self) -> dict[str, DataFrame]:
        return {t: self.raw(t) for t in RAW_TABLES}

    # Cleaned relations.
    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stg_customers(self.raw("customers"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return S.stg_orders(self.raw("order_headers"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return S.stg_order_items(self.raw("order_items"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stg_products(self.raw("products"), self.raw("category_translation"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return S.stg_payments(self.raw("payments"))

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return S.stg_reviews(self.raw("reviews"))

    def staging(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAGING_RELATIONS}

    # Marts.
    @cached_property
    def order_fact(self) -> DataFrame:
        return M.order_fact(
            self.stg_orders, self.stg_customers, self.stg_order_items, self.stg_payments, self.stg_reviews
        )

    @cached_property
    def live_item_lines(self) -> DataFrame:
        return M.live_item_lines(self.stg_order_items, self.stg_orders, self.stg_products)

    @cached_property
    def monthly_category_sales(self) -> DataFrame:
        return M.monthly_category_sales(self.stg_order_items, self.stg_orders, self.stg_products)

    @cached_property
    def sales_by_state(self) -> DataFrame:
        return M.sales_by_state(self.order_fact)

    @cached_property
    def payment_mix(self) -> DataFrame:
        return M.payment_mix(self.stg_payments)

    @cached_property
    def kpi_table(self) -> DataFrame:
        return M.kpi_table(self.order_fact, self.stg_order_items, self.stg_payments, self.stg_products)

    def marts(self, fact: DataFrame | None = None) -> dict[str, DataFrame]:
        """The five marts; with ``fact``, the two marts built on the order fact read it instead."""
        built = {name: getattr(self, name) for name in MART_RELATIONS}
        if fact is not None:
            built["order_fact"] = fact
            built["sales_by_state"] = M.sales_by_state(fact)
            built["kpi_table"] = M.kpi_table(fact, self.stg_order_items, self.stg_payments, self.stg_products)
        return built


STAGING_RELATIONS = (
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "stg_payments",
    "stg_reviews",
)
MART_RELATIONS = ("order_fact", "monthly_category_sales", "sales_by_state", "payment_mix", "kpi_table")
