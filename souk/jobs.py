"""Job entry points: one function per report, each ``(spark, source_dir)``.

``source_dir`` holds the seven raw tables as ``<table>.parquet``.  Each job
builds its relation lazily and returns a DataFrame; jobs whose purpose is to
store a relation (the marts) write it first and return the stored table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans import approximate as A
from souk.plans import backlog as BL
from souk.plans import baskets as B
from souk.plans import buyers as BU
from souk.plans import customers as C
from souk.plans import marts as M
from souk.plans import models as ML
from souk.plans import delivery as D
from souk.plans import documents as DOC
from souk.plans import profiling as P
from souk.plans import places as PL
from souk.plans import prices as PR
from souk.plans import quality as Q
from souk.plans import refresh as R
from souk.plans import revenue as RV
from souk.plans import sales as SA
from souk.plans import text as T
from souk.sources.catalog import computed_once, publish_table
from souk.sources.raw import raw_glob
from souk.streaming import jobs as ST
from souk.streaming import matching as MA
from souk.warehouse import STAGING_RELATIONS, Warehouse


def _store_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return publish_table(getattr(Warehouse(spark, source_dir), name), name, "marts")


# Cleaned relations.
def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records with a non-NULL id; codes padded, city title-cased."""
    return Warehouse(spark, source_dir).stg_customers


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with both keys; status normalised, five timestamps parsed."""
    return Warehouse(spark, source_dir).stg_orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of a known order and product with a price of at least zero."""
    return Warehouse(spark, source_dir).stg_order_items


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their English category and typed measures."""
    return Warehouse(spark, source_dir).stg_products


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments of a known order with a defined type; zero amounts stay."""
    return Warehouse(spark, source_dir).stg_payments


def stg_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single surviving valid review of each order."""
    return Warehouse(spark, source_dir).stg_reviews


# Marts, stored in the marts layer.
def order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order and matching customer record, of any status. Stored in the marts layer."""
    return _store_mart(spark, source_dir, "order_fact")


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of live orders per purchase month and both category names. Stored in the marts layer."""
    return _store_mart(spark, source_dir, "monthly_category_sales")


def sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, revenue, delivery time and score per state, delivered orders. Stored in the marts layer."""
    return _store_mart(spark, source_dir, "sales_by_state")


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, instalments and share of amount per payment type. Stored in the marts layer."""
    return _store_mart(spark, source_dir, "payment_mix")


def kpi_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen KPIs in long form, one row each, sorted by ordinal. Stored in the marts layer.

    The order fact is stored first and read by all KPIs over orders.
    """
    w = Warehouse(spark, source_dir)
    fact = publish_table(w.order_fact, "order_fact", "marts")
    return publish_table(M.kpi_table(fact, w.stg_order_items, w.stg_payments, w.stg_products), "kpi_table", "marts")


# Data quality.
def _built(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build the warehouse, then read back its published views and stored marts."""
    R.refresh_warehouse(Warehouse(spark, source_dir))
    return R.published(spark)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per check: model, column, check, failures and whether it passed."""
    relations = _built(spark, source_dir)
    # The views clean raw text anew for each check, so what is checked is kept.
    with ThreadPoolExecutor() as pool:
        kept = {name: pool.submit(computed_once, relations[name].select(*Q.checked_columns(name))) for name in STAGING_RELATIONS}
    return Q.quality_report(relations | {name: result.result() for name, result in kept.items()})


def duplicate_key_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each repeated non-NULL value behind the uniqueness checks, with its count."""
    return Q.duplicate_key_values(_built(spark, source_dir))


def referential_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child keys that match no parent, with the number of child rows holding each."""
    w = Warehouse(spark, source_dir)
    return Q.referential_violations(w.staging())


def unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the accepted lists, after cleaning, with their counts."""
    w = Warehouse(spark, source_dir)
    return Q.unaccepted_values({"stg_orders": w.stg_orders, "stg_reviews": w.stg_reviews})


# Sales and payments.
def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of what live-order customers pay that goes to freight, per English category."""
    return SA.freight_share_by_category(Warehouse(spark, source_dir).live_item_lines)


def revenue_rollup_state_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live item revenue by state and English category, with subtotals and a total."""
    w = Warehouse(spark, source_dir)
    return SA.revenue_rollup_state_category(w.stg_order_items, w.order_fact, w.stg_products)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, live orders, mean value and mean score per number of items."""
    return SA.basket_size_distribution(Warehouse(spark, source_dir).order_fact)


def product_dimension_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue size, weight, volume and photo statistics per category pair."""
    return SA.product_dimension_stats(Warehouse(spark, source_dir).stg_products)


def cancellation_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders lost to cancellation or unavailability per state."""
    return SA.cancellation_rate_by_state(Warehouse(spark, source_dir).order_fact)


def payment_type_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid amount per purchase month, one column per main payment type."""
    w = Warehouse(spark, source_dir)
    return SA.payment_type_by_month(w.stg_payments, w.stg_orders)


def multi_payment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders paid in two or more payments, with their types and voucher amount."""
    return SA.multi_payment_orders(Warehouse(spark, source_dir).stg_payments)


def order_value_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live orders in ten bands by rank of value, with each band's revenue share."""
    return SA.order_value_deciles(Warehouse(spark, source_dir).order_fact)


def monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live revenue per purchase month, change from the month before and running total."""
    return SA.monthly_revenue_trend(Warehouse(spark, source_dir).order_fact)


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per English category with growth over the year before."""
    return SA.category_yoy_growth(Warehouse(spark, source_dir).monthly_category_sales)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-selling products by revenue in each English category."""
    return SA.top_products_per_category(Warehouse(spark, source_dir).live_item_lines)


def installment_value_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalment behaviour of credit-card payments per payment value band."""
    return SA.installment_value_bands(Warehouse(spark, source_dir).stg_payments)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments are missing or differ from goods plus freight."""
    return SA.payment_reconciliation(Warehouse(spark, source_dir).order_fact)


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, orders, revenue, lateness and review score per seller."""
    w = Warehouse(spark, source_dir)
    return SA.seller_performance(w.stg_order_items, w.order_fact)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category codes that get no English name, with products and units covered."""
    w = Warehouse(spark, source_dir)
    return SA.untranslated_categories(w.raw("products"), w.raw("category_translation"), w.stg_order_items)


def item_previous_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unit sold with the price of the product's last sale before."""
    w = Warehouse(spark, source_dir)
    return PR.item_previous_price(w.stg_order_items, w.stg_orders)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by revenue and classed A, B or C by the share they carry together."""
    w = Warehouse(spark, source_dir)
    return RV.product_abc_classes(w.stg_order_items, w.stg_orders)


def installments_due_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """What payments bring in per month when instalments are spread over their due months."""
    w = Warehouse(spark, source_dir)
    return RV.installments_due_by_month(w.stg_payments, w.stg_orders)


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why revenue by state, the revenue KPI and revenue by category differ, step by step."""
    w = Warehouse(spark, source_dir)
    return RV.revenue_bridge(w.order_fact, w.stg_order_items, w.stg_orders, w.stg_customers, w.stg_products)


# Delivery and timing.
def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders awaiting the carrier, on their way and overdue at the end of each day."""
    return BL.daily_order_backlog(Warehouse(spark, source_dir).stg_orders)


def seller_peak_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most orders each seller had waiting for hand-over at once, and when first."""
    w = Warehouse(spark, source_dir)
    return BL.seller_peak_open_orders(w.stg_order_items, w.stg_orders)


def delivery_promise_slack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days by which each state's promised dates can move so that 95 % are kept."""
    return D.delivery_promise_slack(Warehouse(spark, source_dir).order_fact)


def seller_monthly_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late hand-offs per seller and month, next to the seller's earlier record."""
    w = Warehouse(spark, source_dir)
    return BL.seller_monthly_lateness(w.stg_order_items, w.stg_orders)


def delivery_performance_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time share, lateness and delivery days per state and purchase month."""
    return D.delivery_performance_by_state_month(Warehouse(spark, source_dir).order_fact)


def late_delivery_review_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores by how many days after the estimate the order arrived."""
    return D.late_delivery_review_impact(Warehouse(spark, source_dir).order_fact)


def seller_handoff_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each seller hands units to the carrier after the shipping limit."""
    w = Warehouse(spark, source_dir)
    return D.seller_handoff_delays(w.stg_order_items, w.stg_orders)


def approval_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact percentiles of seconds from purchase to approval, per purchase month."""
    return D.approval_lag_percentiles(Warehouse(spark, source_dir).stg_orders)


def delivery_days_percentiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact delivery-day percentiles and mean per state."""
    return D.delivery_days_percentiles_by_state(Warehouse(spark, source_dir).order_fact)


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery-day quantiles per state from a mergeable sketch."""
    return D.approx_delivery_days_quantiles(Warehouse(spark, source_dir).order_fact)


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer delay in hours and unanswered count per review score."""
    return D.review_response_times(Warehouse(spark, source_dir).stg_reviews)


def purchase_weekday_hour_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts by weekday (1 Monday to 7 Sunday) and hour of purchase."""
    return D.purchase_weekday_hour_matrix(Warehouse(spark, source_dir).stg_orders)


def order_timeline_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the cleaned orders showing each lifecycle anomaly (0 when none)."""
    return D.order_timeline_anomalies(Warehouse(spark, source_dir).stg_orders)


# Persons.
def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons of each first-purchase month active in each later month."""
    return C.cohort_retention(Warehouse(spark, source_dir).order_fact)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and money per person, each scored 1 to 5 by rank."""
    return C.rfm_scores(Warehouse(spark, source_dir).order_fact)


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime orders, dates, value, payments, states and score per person."""
    return C.customer_lifetime_summary(Warehouse(spark, source_dir).order_fact)


def repeat_purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between a person's consecutive orders, in buckets."""
    return C.repeat_purchase_intervals(Warehouse(spark, source_dir).order_fact)


def purchase_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's orders grouped into sessions split by more than ``gap`` of quiet."""
    w = Warehouse(spark, source_dir)
    return C.purchase_sessions(w.stg_orders, w.stg_customers)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each person's address with validity intervals, from their orders."""
    w = Warehouse(spark, source_dir)
    return C.customer_address_history(w.stg_orders, w.stg_customers)


def customer_address_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons whose customer records carry more than one address."""
    return C.customer_address_changes(Warehouse(spark, source_dir).stg_customers)


def city_name_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a customer city with the city's main spelling."""
    return PL.city_name_mapping(Warehouse(spark, source_dir).stg_customers)


def _buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return computed_once(BU.buyers(w.stg_order_items, w.stg_orders, w.stg_customers, w.stg_products))


def distinct_customer_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers of any mix of state, month and category.

    The bitmaps behind it are stored as ``marts.buyer_bitmaps``; with them,
    ``count_persons`` counts any other set of groups.
    """
    return BU.distinct_customer_cube(publish_table(BU.buyer_bitmaps(_buyers(spark, source_dir)), "buyer_bitmaps", "marts"))


def category_shared_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every two categories, about how many persons bought from both and from either."""
    return BU.category_shared_customers(_buyers(spark, source_dir))


def first_purchase_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """New persons per English category of their first purchased item."""
    w = Warehouse(spark, source_dir)
    return C.first_purchase_category(w.order_fact, w.stg_order_items, w.stg_products)


# Raw-table profiles.
def raw_text_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values, lengths and padding of every raw column."""
    return P.raw_text_profile(Warehouse(spark, source_dir).raw_tables())


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per raw table; NULL equals NULL."""
    return P.duplicate_raw_rows(Warehouse(spark, source_dir).raw_tables())


def key_skew_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most frequent values of each join key, with their share of rows."""
    return P.key_skew_profile(Warehouse(spark, source_dir).raw_tables())


def review_id_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids attached to two or more distinct orders."""
    return P.review_id_reuse(Warehouse(spark, source_dir).raw("reviews"))


def conflicting_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids whose distinct rows still number two or more."""
    return P.conflicting_order_versions(Warehouse(spark, source_dir).stg_orders)


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every rejected raw row in ``staging.quarantine``; count them by reason."""
    rejected = P.rejected_rows(Warehouse(spark, source_dir).raw_tables())
    return P.quarantine_counts(publish_table(rejected, "quarantine", "staging"))


# Sketches and samples.
def approx_distinct_customers_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons buying per state and month, counted with HyperLogLog++."""
    return A.approx_distinct_customers_by_state_month(Warehouse(spark, source_dir).order_fact)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least ``share`` of all units sold."""
    return A.approx_top_products(Warehouse(spark, source_dir).stg_order_items)


def stratified_order_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each order-fact row with probability ``fraction`` within its state."""
    return A.stratified_order_sample(Warehouse(spark, source_dir).order_fact)


# Text.
def review_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word occurrences and reviews containing each word, per review score."""
    return T.review_word_counts(Warehouse(spark, source_dir).raw("reviews"))


def complaint_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the comments of low-scored reviews are about, with size and telling words."""
    return T.complaint_topics(Warehouse(spark, source_dir).raw("reviews"))


def order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON document per order, stored as ``marts.order_documents`` and checked against the raw rows."""
    raw = Warehouse(spark, source_dir).raw_tables()
    return DOC.check_documents(publish_table(DOC.order_documents(raw), "order_documents", "marts"), raw)


# Baskets and the co-purchase graph.
def product_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unordered pairs of different products bought together in enough orders."""
    return B.product_pair_counts(Warehouse(spark, source_dir).stg_order_items)


def category_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules 'orders with category A also hold B' with support, confidence and lift."""
    return B.category_association_rules(Warehouse(spark, source_dir).live_item_lines)


def product_copurchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of products linked by shared orders, with their sizes."""
    return B.product_copurchase_components(Warehouse(spark, source_dir).stg_order_items)


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Damped random-walk rank and degree of each product in the co-purchase graph."""
    return B.product_copurchase_rank(Warehouse(spark, source_dir).stg_order_items)


# The batch refresh and reading back what it stored.
def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build everything from the raw tables, replacing earlier results."""
    return R.refresh_warehouse(Warehouse(spark, source_dir))


def reopen_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, then count every stored relation from a new session."""
    R.refresh_warehouse(Warehouse(spark, source_dir))
    return R.stored_relations(spark)


def mart_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first rows of stored monthly category sales in a fixed order."""
    stored = monthly_category_sales(spark, source_dir)
    return R.mart_preview(stored)


# Models.
def low_review_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that an order gets a score of 1 or 2, for held-out orders."""
    return ML.low_review_classifier(Warehouse(spark, source_dir).order_fact)


def delivery_days_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted calendar days to delivery for held-out orders."""
    return ML.delivery_days_regression(Warehouse(spark, source_dir).order_fact)


def rfm_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons clustered into ``k`` segments by log-scaled recency, frequency and value."""
    return ML.rfm_kmeans_segments(Warehouse(spark, source_dir).order_fact)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear-trend forecast of live revenue for the months after the data ends."""
    fact = Warehouse(spark, source_dir).order_fact
    data_end = fact.agg(F.max("purchased_at").cast("date")).first()[0]
    return ML.monthly_revenue_forecast(SA.monthly_revenue_trend(fact), data_end)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products each person has not bought yet, ranked by implicit-feedback ALS."""
    w = Warehouse(spark, source_dir)
    return ML.product_recommendations(w.order_fact, w.stg_order_items)


# Streams over the raw files, each run in a fresh working folder.
def stream_hourly_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and live orders per hour of purchase, from a stream of raw orders."""
    work = ST.new_work_dir(spark, "hourly_order_counts")
    return ST.hourly_order_counts(spark, raw_glob(source_dir, "order_headers"), work)


def stream_dedup_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw order row once, from a stream of raw orders."""
    work = ST.new_work_dir(spark, "dedup_order_rows")
    return ST.dedup_order_rows(spark, raw_glob(source_dir, "order_headers"), work)


def stream_latest_review_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The surviving review per order, from a stream of raw reviews."""
    work = ST.new_work_dir(spark, "latest_review_per_order")
    return ST.latest_review_per_order(spark, raw_glob(source_dir, "reviews"), work)


def stream_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact, from streams of its five raw tables."""
    work = ST.new_work_dir(spark, "order_fact")
    paths = {t: raw_glob(source_dir, t) for t in ST.FACT_SOURCES}
    return ST.OrderFactStream(spark, work).run(paths)


def stream_weekly_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams order-fact rows written as files into the job's own input folder."""
    work = ST.new_work_dir(spark, "weekly_revenue_by_state")
    fact = Warehouse(spark, source_dir).order_fact
    fact.write.parquet(f"{work}/input")
    return ST.weekly_revenue_by_state(spark, f"{work}/input", fact.schema, work)


def stream_handover_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that are not with the carrier by their shipping limit, from streams of orders and items."""
    alerts = MA.HandoverAlerts(spark, ST.new_work_dir(spark, "handover_alerts"))
    return alerts.run(raw_glob(source_dir, "order_headers"), raw_glob(source_dir, "order_items"))


def stream_payment_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with their orders, from streams of both."""
    work = ST.new_work_dir(spark, "payment_matching")
    return MA.match_payments(spark, raw_glob(source_dir, "order_headers"), raw_glob(source_dir, "payments"), work)
