"""Each building block of the warehouse applied on its own to whole tables.

The reports in ``souk.jobs`` compose these blocks; the functions here run a
single block over the raw tables under ``source_dir`` (or the relations the
warehouse derives from them), so each can be inspected, timed and tested in
isolation.  Every function takes ``(spark, source_dir)`` and returns a
DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import aggregates as AG
from souk.functions import scalars as X
from souk.operators import filters as FL
from souk.operators import quality as QC
from souk.operators import windows as W
from souk.plans import marts as M
from souk.plans import refresh as R
from souk.plans import staging as S
from souk.sources import catalog
from souk.sources import files
from souk.sources.raw import RAW_TABLES
from souk.warehouse import Warehouse


def _stack(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Sources and sinks.
def load_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace each raw-layer table with the given raw table; rows stored per table."""
    w = Warehouse(spark, source_dir)
    catalog.ensure_layer(spark, "raw")
    return _stack(
        [
            files.load_full_refresh(w.raw(t), t)
            .agg(F.count(F.lit(1)).alias("rows_loaded"))
            .select(F.lit(t).alias("table_name"), "rows_loaded")
            for t in RAW_TABLES
        ]
    )


def scan_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw table ``order_headers``, then resolve it as a declared source."""
    catalog.publish_table(Warehouse(spark, source_dir).raw("order_headers"), "order_headers", "raw")
    return catalog.scan_source(spark, "order_headers")


def publish_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish cleaned orders as the view ``stg_orders`` and read it through the view."""
    catalog.publish_view(Warehouse(spark, source_dir).stg_orders, "stg_orders")
    return spark.table("stg_orders")


def publish_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store cleaned orders as ``staging.stg_orders_table``, replacing earlier content."""
    return catalog.publish_table(Warehouse(spark, source_dir).stg_orders, "stg_orders_table")


# Filters.
def require_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order headers whose order and customer ids are both present."""
    return FL.require_keys(Warehouse(spark, source_dir).raw("order_headers"), S.ORDER_KEYS)


def keep_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order items whose price is at least zero at full precision (NULL dropped)."""
    return FL.keep_non_negative(Warehouse(spark, source_dir).raw("order_items"), "price")


def drop_placeholder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payments whose type is present and not the placeholder for an unrecorded type."""
    return FL.drop_placeholder(Warehouse(spark, source_dir).raw("payments"), "payment_type")


def keep_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews whose score is an integer from 1 to 5."""
    return FL.keep_in_range(Warehouse(spark, source_dir).raw("reviews"), "review_score", *S.SCORE_RANGE)


def live_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact rows that are neither canceled nor unavailable (a NULL status is not live)."""
    return FL.live_orders(Warehouse(spark, source_dir).order_fact)


def delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact rows with status delivered, with or without a delivery time."""
    return FL.delivered_orders(Warehouse(spark, source_dir).order_fact)


# Joins.
def with_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with the raw English name of their category as ``_english``."""
    w = Warehouse(spark, source_dir)
    return S.with_translation(w.raw("products"), w.raw("category_translation"))


def with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders with person and place; an unknown customer drops the order, a repeated record repeats it."""
    w = Warehouse(spark, source_dir)
    return M.with_customer(w.stg_orders, w.stg_customers)


def with_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with their item totals; an order without items gets zeros."""
    w = Warehouse(spark, source_dir)
    return M.with_item_totals(w.stg_orders, w.stg_order_items)


def with_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with amount paid and largest instalment count; NULL when unpaid."""
    w = Warehouse(spark, source_dir)
    return M.with_payment_totals(w.stg_orders, w.stg_payments)


def with_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the score of their one surviving review, if any."""
    w = Warehouse(spark, source_dir)
    return M.with_review(w.stg_orders, w.stg_reviews)


def items_with_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items with their order's status and purchase time; orphans drop out."""
    w = Warehouse(spark, source_dir)
    return M.items_with_order(w.stg_order_items, w.stg_orders)


def items_with_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items with both category names; unknown products drop out."""
    w = Warehouse(spark, source_dir)
    return M.items_with_product(w.stg_order_items, w.stg_products)


# Aggregates and windows.
def item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows, goods, freight and goods plus freight per order."""
    return M.item_totals(Warehouse(spark, source_dir).stg_order_items)


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount paid, largest instalment count and payment rows per order."""
    return M.payment_totals(Warehouse(spark, source_dir).stg_payments)


def grouped_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, sum and maximum of item prices by seller; a NULL seller is a group."""
    items = Warehouse(spark, source_dir).stg_order_items
    return AG.grouped_totals(items, ["seller_id"], "price")


def distinct_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact numbers of distinct orders, products and sellers among cleaned items."""
    items = Warehouse(spark, source_dir).stg_order_items
    return items.agg(*[AG.distinct_count(c).alias(c) for c in ("order_id", "product_id", "seller_id")])


def rounded_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact mean amount and instalments per payment type, each rounded once."""
    payments = Warehouse(spark, source_dir).stg_payments
    return payments.groupBy("payment_type").agg(
        AG.rounded_mean("amount", 2).alias("avg_amount"),
        AG.rounded_mean("installments", 2, scale=0).alias("avg_installments"),
    )


def conditional_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canceled and delivered orders as percentages of all order fact rows."""
    fact = Warehouse(spark, source_dir).order_fact
    return fact.agg(
        AG.conditional_share(F.col("status") == "canceled").alias("canceled_pct"),
        AG.conditional_share(F.col("status") == "delivered").alias("delivered_pct"),
    )


def orders_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per person, the inner level of the repeat-customer share."""
    return M.orders_per_customer(Warehouse(spark, source_dir).order_fact)


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest valid review per order (NULL answer time first)."""
    return S.latest_review(S.valid_reviews(Warehouse(spark, source_dir).raw("reviews")))


def share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment type's share of all paid amounts."""
    per_type = Warehouse(spark, source_dir).stg_payments.groupBy("payment_type").agg(
        F.sum("amount").cast("decimal(38,2)").alias("total_amount")
    )
    return per_type.withColumn("amount_share_pct", W.share_of_total(per_type, "total_amount"))


# Sorting, previews and stacking.
def sort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category sales sorted by month, then revenue descending."""
    return Warehouse(spark, source_dir).monthly_category_sales


def preview_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten rows of monthly category sales in a fixed order."""
    return R.mart_preview(Warehouse(spark, source_dir).monthly_category_sales)


def stack_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen KPIs stacked in long form, one row each, by ordinal."""
    return Warehouse(spark, source_dir).kpi_table


# Data-quality checks, one instance each.
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null check: customer records without a person id."""
    return QC.check_not_null(Warehouse(spark, source_dir).stg_customers, "customer_unique_id")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness check: order ids repeated among the cleaned orders, with counts."""
    return QC.check_unique(Warehouse(spark, source_dir).stg_orders, "order_id")


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relationship check: cleaned orders whose customer record is missing."""
    w = Warehouse(spark, source_dir)
    return QC.check_relationship(w.stg_orders, "customer_id", w.stg_customers, "customer_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted-values check: order statuses outside the accepted list, with counts."""
    return QC.check_accepted_values(Warehouse(spark, source_dir).stg_orders, "status", FL.ORDER_STATUSES)


# Scalar functions, each applied to a whole raw column.
def _raw_column(spark, source_dir, table, fn, *cols):
    raw = Warehouse(spark, source_dir).raw(table)
    return raw.select(*[F.col(c).alias(f"raw_{c}") for c in cols], *[fn(c).alias(c) for c in cols])


def to_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item ids cut to their first 64 characters, next to the raw text."""
    return _raw_column(spark, source_dir, "order_items", X.to_id, "order_id", "product_id", "seller_id")


def to_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment sequence and instalments as integers, next to the raw text."""
    return _raw_column(spark, source_dir, "payments", X.to_int, "payment_sequential", "payment_installments")


def to_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item prices and freight as money to the cent, next to the raw text."""
    return _raw_column(spark, source_dir, "order_items", X.to_money, "price", "freight_value")


def to_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product measures as exact decimals, next to the raw text."""
    return _raw_column(
        spark, source_dir, "products", X.to_number, "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"
    )


def to_local_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order purchase and delivery text as zone-less timestamps."""
    return _raw_column(
        spark, source_dir, "order_headers", X.to_local_timestamp, "order_purchase_timestamp", "order_delivered_customer_date"
    )


def pad_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes left-padded with zeros to five characters."""
    return _raw_column(spark, source_dir, "customers", X.pad_zip, "customer_zip_code_prefix")


def title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """City names trimmed and capitalised per run of letters and digits."""
    return _raw_column(spark, source_dir, "customers", X.title_case, "customer_city")


def normalize_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer states trimmed of spaces and upper-cased."""
    raw = Warehouse(spark, source_dir).raw("customers")
    return raw.select(
        "customer_state", X.normalize_code("customer_state", "upper").alias("state")
    )


def default_if_blank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product categories trimmed, with blank or missing ones replaced by the placeholder."""
    return _raw_column(
        spark, source_dir, "products", lambda c: X.default_if_blank(c, S.UNKNOWN_CATEGORY), "product_category_name"
    )


def zero_if_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with item totals, zero-filled where an order has no items."""
    w = Warehouse(spark, source_dir)
    return M.with_item_totals(w.stg_orders, w.stg_order_items)


def month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """First day of each cleaned order's purchase month."""
    return Warehouse(spark, source_dir).stg_orders.select("purchased_at", X.month_start("purchased_at").alias("month"))


def calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from purchase to delivery of each cleaned order."""
    orders = Warehouse(spark, source_dir).stg_orders
    return orders.select("purchased_at", "delivered_at", X.calendar_days("delivered_at", "purchased_at").alias("days"))


def on_time_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each delivered order arrived no later than its estimate."""
    orders = Warehouse(spark, source_dir).stg_orders
    return orders.select("delivered_at", "estimated_at", X.on_time_flag("delivered_at", "estimated_at").alias("on_time"))


def rounded_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a percentage of price per item, rounded once."""
    items = Warehouse(spark, source_dir).stg_order_items
    return items.select("price", "freight", X.rounded_ratio(F.col("freight") * 100, "price", 2, d_scale=2).alias("pct"))


# The sixteen KPIs, one job each.
def _kpi(metric: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        w = Warehouse(spark, source_dir)
        return M.kpi(metric, w.order_fact, w.stg_order_items, w.stg_payments, w.stg_products)

    job.__name__ = f"kpi_{metric}"
    job.__doc__ = f"The {metric} KPI as a one-row DataFrame."
    return job


kpi_total_revenue = _kpi("total_revenue")
kpi_order_count = _kpi("order_count")
kpi_delivered_orders = _kpi("delivered_orders")
kpi_canceled_pct = _kpi("canceled_pct")
kpi_avg_order_value = _kpi("avg_order_value")
kpi_customer_count = _kpi("customer_count")
kpi_repeat_customer_pct = _kpi("repeat_customer_pct")
kpi_avg_items_per_order = _kpi("avg_items_per_order")
kpi_freight_revenue = _kpi("freight_revenue")
kpi_avg_delivery_days = _kpi("avg_delivery_days")
kpi_on_time_pct = _kpi("on_time_pct")
kpi_avg_review_score = _kpi("avg_review_score")
kpi_distinct_products = _kpi("distinct_products")
kpi_category_count = _kpi("category_count")
kpi_avg_installments = _kpi("avg_installments")
kpi_credit_card_pct = _kpi("credit_card_pct")
