"""The five marts: order fact, three grouped reports and the KPI table.

Revenue has three meanings here and they do not reconcile:
``monthly_category_sales`` sums item prices of live orders,
``sales_by_state`` sums goods plus freight of delivered orders, and the
``total_revenue`` KPI sums goods plus freight of live orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.aggregates import rounded_mean
from souk.functions.sql import pct_sql, rounded_mean_sql, rounded_ratio_sql
from souk.functions.scalars import (
    calendar_days,
    month_start,
    on_time_flag,
    pct,
    zero_if_null,
)
from souk.operators.filters import delivered_orders, is_live
from souk.operators.windows import share_of_total
from souk.plans.staging import STAGING_SQL

ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "city",
    "state",
    "status",
    "purchased_at",
    "purchase_month",
    "delivered_at",
    "estimated_at",
    "delivery_days",
    "on_time",
    "item_count",
    "goods_value",
    "freight_value",
    "total_value",
    "total_paid",
    "max_installments",
    "review_score",
)


def item_totals(items: DataFrame) -> DataFrame:
    """Per order: item rows, goods, freight and goods plus freight.

    A NULL freight removes that item's price from ``total_value`` only,
    because ``price + NULL`` is NULL.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("goods_value"),
        F.sum("freight").alias("freight_value"),
        F.sum(F.col("price") + F.col("freight")).alias("total_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: amount paid, the largest instalment count and the payment rows."""
    return payments.groupBy("order_id").agg(
        F.sum("amount").alias("total_paid"),
        F.max("installments").alias("max_installments"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with their item totals; an order without items gets zeros."""
    joined = orders.join(item_totals(items), "order_id", "left")
    return joined.select(
        *orders.columns,
        zero_if_null("item_count").alias("item_count"),
        zero_if_null("goods_value").cast("decimal(20,2)").alias("goods_value"),
        zero_if_null("freight_value").cast("decimal(20,2)").alias("freight_value"),
        zero_if_null("total_value").cast("decimal(21,2)").alias("total_value"),
    )


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with amount paid and largest instalment count; NULL when unpaid."""
    totals = payment_totals(payments).select(
        "order_id", F.col("total_paid").cast("decimal(20,2)").alias("total_paid"), "max_installments"
    )
    return orders.join(totals, "order_id", "left")


def with_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders with the score of their one surviving review, if any."""
    return orders.join(reviews.select("order_id", F.col("score").alias("review_score")), "order_id", "left")


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with person and place; an unknown customer drops the order and
    a repeated customer record repeats it."""
    people = customers.select("customer_id", "customer_unique_id", "city", "state")
    return orders.join(people, "customer_id", "inner")


def order_fact(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """One row per order and matching customer record, of any status.

    Items and payments are rolled up per order before they are joined, so
    they cannot multiply each other.  The three ``order_id`` joins come
    first so that they share one partitioning of the orders; the customer
    join follows on ``customer_id``.
    """
    by_order = with_review(with_payment_totals(with_item_totals(orders, items), payments), reviews)
    return with_customer(by_order, customers).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "city",
        "state",
        "status",
        "purchased_at",
        month_start("purchased_at").alias("purchase_month"),
        "delivered_at",
        "estimated_at",
        calendar_days("delivered_at", "purchased_at").alias("delivery_days"),
        on_time_flag("delivered_at", "estimated_at").alias("on_time"),
        "item_count",
        "goods_value",
        "freight_value",
        "total_value",
        "total_paid",
        "max_installments",
        "review_score",
    )


def items_with_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items with their order's status and purchase time; orphans drop out.

    Every match counts: a repeated order row repeats its items.
    """
    return items.join(orders.select("order_id", "status", "purchased_at"), "order_id", "inner")


def items_with_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with both category names; unknown products drop out."""
    return items.join(products.select("product_id", "category", "category_en"), "product_id", "inner")


def live_item_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items of live orders with purchase month and both category names.

    The status filter is applied to the orders before the join.
    """
    live = orders.where(is_live("status"))
    lines = items_with_product(
        items_with_order(items.select("order_id", "item_seq", "product_id", "seller_id", "price", "freight"), live),
        products,
    )
    return lines.withColumn("month", month_start("purchased_at")).drop("status")


def monthly_category_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of live orders per purchase month and both category names."""
    lines = live_item_lines(items, orders, products)
    return (
        lines.groupBy("month", "category", "category_en")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("units_sold"),
            F.sum("price").cast("decimal(38,2)").alias("revenue"),
            F.sum("freight").cast("decimal(38,2)").alias("freight_total"),
            rounded_mean("price", 2).alias("avg_price"),
        )
        .orderBy(F.col("month").asc_nulls_last(), F.col("revenue").desc_nulls_first())
    )


def sales_by_state(fact: DataFrame) -> DataFrame:
    """Customers, revenue, delivery time and score per state, delivered orders."""
    return (
        delivered_orders(fact)
        .groupBy("state")
        .agg(
            F.count_distinct("customer_unique_id").alias("customer_count"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_value").cast("decimal(38,2)").alias("revenue"),
            rounded_mean("total_value", 2).alias("avg_order_value"),
            rounded_mean("delivery_days", 1, scale=0).cast("decimal(38,1)").alias("avg_delivery_days"),
            rounded_mean("review_score", 2, scale=0).alias("avg_review_score"),
        )
        .orderBy(F.col("revenue").desc_nulls_first())
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Volume, instalments and share of amount per payment type."""
    grouped = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        rounded_mean("amount", 2).alias("avg_amount"),
        rounded_mean("installments", 2, scale=0).alias("avg_installments"),
        F.max("installments").alias("max_installments"),
    )
    return grouped.withColumn(
        "amount_share_pct", share_of_total(grouped, "total_amount").cast("decimal(38,2)")
    ).orderBy(F.col("total_amount").desc_nulls_first())


# The sixteen KPIs in output order: ordinal, metric, description.
KPI_DEFINITIONS = (
    (1, "total_revenue", "Goods plus freight of live orders"),
    (2, "order_count", "All orders with a known customer"),
    (3, "delivered_orders", "Orders with status delivered"),
    (4, "canceled_pct", "Percent of orders canceled"),
    (5, "avg_order_value", "Mean goods plus freight of a live order"),
    (6, "customer_count", "Distinct persons with an order"),
    (7, "repeat_customer_pct", "Percent of persons with more than one order"),
    (8, "avg_items_per_order", "Mean item count of orders that have items"),
    (9, "freight_revenue", "Freight of live orders"),
    (10, "avg_delivery_days", "Mean calendar days from purchase to delivery"),
    (11, "on_time_pct", "Percent of deliveries on or before the estimate"),
    (12, "avg_review_score", "Mean score of reviewed orders"),
    (13, "distinct_products", "Distinct products sold, canceled orders included"),
    (14, "category_count", "Distinct product categories in the catalogue"),
    (15, "avg_installments", "Mean instalments per payment"),
    (16, "credit_card_pct", "Percent of payments made by credit card"),
)


def kpi_expressions() -> dict[str, tuple[str, F.Column]]:
    """Each KPI as (input relation, aggregate expression over it).

    Inputs: ``fact`` (the order fact), ``persons`` (orders per person),
    ``items``, ``products`` and ``payments`` (cleaned relations).
    """
    live = is_live("status")
    rows = F.count(F.lit(1))
    return {
        "total_revenue": ("fact", F.sum(F.when(live, F.col("total_value")))),
        "order_count": ("fact", rows),
        "delivered_orders": ("fact", F.count_if(F.col("status") == "delivered")),
        "canceled_pct": ("fact", pct(F.count_if(F.col("status") == "canceled"), rows)),
        "avg_order_value": ("fact", rounded_mean(F.when(live, F.col("total_value")), 2)),
        "customer_count": ("fact", F.count_distinct("customer_unique_id")),
        # NULL persons form one group here, unlike customer_count.
        "repeat_customer_pct": ("persons", pct(F.count_if(F.col("n") > 1), rows)),
        "avg_items_per_order": ("fact", rounded_mean(F.when(F.col("item_count") > 0, F.col("item_count")), 2, scale=0)),
        "freight_revenue": ("fact", F.sum(F.when(live, F.col("freight_value")))),
        "avg_delivery_days": ("fact", rounded_mean("delivery_days", 1, scale=0)),
        "on_time_pct": ("fact", pct(F.count_if(F.col("on_time")), F.count("on_time"))),
        "avg_review_score": ("fact", rounded_mean("review_score", 2, scale=0)),
        "distinct_products": ("items", F.count_distinct("product_id")),
        "category_count": ("products", F.count_distinct("category")),
        "avg_installments": ("payments", rounded_mean("installments", 2, scale=0)),
        "credit_card_pct": ("payments", pct(F.count_if(F.col("payment_type") == "credit_card"), rows)),
    }


def orders_per_customer(fact: DataFrame) -> DataFrame:
    """Orders per person, the inner level of the repeat-customer share."""
    return fact.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))


def _kpi_inputs(fact, items, payments, products) -> dict[str, DataFrame]:
    return {
        "fact": fact,
        "persons": orders_per_customer(fact),
        "items": items,
        "products": products,
        "payments": payments,
    }


def stack_metrics(rows: list[DataFrame]) -> DataFrame:
    """Unpivot one-row aggregates whose columns are KPI names and stack them.

    Every value is widened to ``decimal(38,2)`` so one column holds counts,
    money and percentages alike.
    """
    parts = [
        row.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(ordinal).alias("ordinal"),
                            F.lit(metric).alias("metric"),
                            F.col(metric).cast("decimal(38,2)").alias("value"),
                            F.lit(description).alias("description"),
                        )
                        for ordinal, metric, description in KPI_DEFINITIONS
                        if metric in row.columns
                    ]
                )
            ).alias("k")
        ).select("k.*")
        for row in rows
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def kpi(metric: str, fact: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """One KPI as a one-row DataFrame: ordinal, metric, value, description."""
    source, expr = kpi_expressions()[metric]
    return stack_metrics([_kpi_inputs(fact, items, payments, products)[source].agg(expr.alias(metric))])


def kpi_table(fact: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """The sixteen KPIs in long form, one row each, sorted by ordinal.

    KPIs over the same input share one aggregate, so five global aggregates
    (fact, persons, items, products, payments) replace sixteen scans.
    """
    inputs = _kpi_inputs(fact, items, payments, products)
    by_source: dict[str, list[F.Column]] = {}
    for metric, (source, expr) in kpi_expressions().items():
        by_source.setdefault(source, []).append(expr.alias(metric))
    return stack_metrics([inputs[src].agg(*exprs) for src, exprs in by_source.items()]).orderBy("ordinal")


def marts(stg: dict[str, DataFrame], fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five marts from the staging relations.

    ``fact`` may be a stored copy of the order fact; the two marts that read
    it then start from the stored table, as a warehouse build does.
    """
    built_fact = order_fact(
        stg["stg_orders"],
        stg["stg_customers"],
        stg["stg_order_items"],
        stg["stg_payments"],
        stg["stg_reviews"],
    )
    source = built_fact if fact is None else fact
    return {
        "order_fact": built_fact,
        "monthly_category_sales": monthly_category_sales(
            stg["stg_order_items"], stg["stg_orders"], stg["stg_products"]
        ),
        "payment_mix": payment_mix(stg["stg_payments"]),
        "sales_by_state": sales_by_state(source),
        "kpi_table": kpi_table(source, stg["stg_order_items"], stg["stg_payments"], stg["stg_products"]),
    }


# Reference SQL (DuckDB) for the marts, over the raw tables.
_FACT_CTE = """, item_totals AS (
    SELECT order_id, count(*) AS item_count, sum(price) AS goods_value, sum(freight) AS freight_value,
           sum(price + freight) AS total_value
    FROM stg_order_items GROUP BY order_id
), payment_totals AS (
    SELECT order_id, sum(amount) AS total_paid, max(installments) AS max_installments
    FROM stg_payments GROUP BY order_id
), order_fact AS (
    SELECT o.order_id, o.customer_id, c.customer_unique_id, c.city, c.state, o.status, o.purchased_at,
           CAST(date_trunc('month', o.purchased_at) AS DATE) AS purchase_month,
           o.delivered_at, o.estimated_at,
           CAST(date_diff('day', CAST(o.purchased_at AS DATE), CAST(o.delivered_at AS DATE)) AS INTEGER) AS delivery_days,
           CASE WHEN o.delivered_at IS NULL THEN NULL WHEN o.delivered_at <= o.estimated_at THEN TRUE ELSE FALSE END AS on_time,
           CAST(coalesce(i.item_count, 0) AS BIGINT) AS item_count,
           CAST(coalesce(i.goods_value, 0) AS DECIMAL(20,2)) AS goods_value,
           CAST(coalesce(i.freight_value, 0) AS DECIMAL(20,2)) AS freight_value,
           CAST(coalesce(i.total_value, 0) AS DECIMAL(21,2)) AS total_value,
           CAST(p.total_paid AS DECIMAL(20,2)) AS total_paid,
           CAST(p.max_installments AS INTEGER) AS max_installments,
           r.score AS review_score
    FROM stg_orders o
    JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN item_totals i ON o.order_id = i.order_id
    LEFT JOIN payment_totals p ON o.order_id = p.order_id
    LEFT JOIN stg_reviews r ON o.order_id = r.order_id
), live_lines AS (
    SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS month, pr.category, pr.category_en,
           s.order_id, s.product_id, s.seller_id, s.price, s.freight
    FROM stg_order_items s
    JOIN stg_orders o ON s.order_id = o.order_id
    JOIN stg_products pr ON s.product_id = pr.product_id
    WHERE o.status NOT IN ('canceled', 'unavailable')
)"""

# Order fact and the relations derived from it, for other reports to build on.
FACT_SQL = STAGING_SQL + _FACT_CTE

ORDER_FACT_SQL = FACT_SQL + "\nSELECT * FROM order_fact"

_MONTHLY_CATEGORY_SALES_SELECT = f"""
SELECT month, category, category_en, count(DISTINCT order_id) AS order_count, count(*) AS units_sold,
       CAST(sum(price) AS DECIMAL(38,2)) AS revenue, CAST(sum(freight) AS DECIMAL(38,2)) AS freight_total,
       {rounded_mean_sql("price", 2)} AS avg_price
FROM live_lines GROUP BY month, category, category_en"""

_SALES_BY_STATE_SELECT = f"""
SELECT state, count(DISTINCT customer_unique_id) AS customer_count, count(*) AS order_count,
       CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue,
       {rounded_mean_sql("total_value", 2)} AS avg_order_value,
       {rounded_mean_sql("delivery_days", 1, scale=0)} AS avg_delivery_days,
       {rounded_mean_sql("review_score", 2, scale=0)} AS avg_review_score
FROM order_fact WHERE status = 'delivered' GROUP BY state"""

_PAYMENT_MIX_CTES = f""", payment_grouped AS (
    SELECT payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
           CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
           {rounded_mean_sql("amount", 2)} AS avg_amount,
           {rounded_mean_sql("installments", 2, scale=0)} AS avg_installments,
           max(installments) AS max_installments
    FROM stg_payments GROUP BY payment_type
)"""

_PAYMENT_MIX_SELECT = f"""
SELECT *, {rounded_ratio_sql("100 * total_amount", "sum(total_amount) OVER ()", 2, num_scale=2, den_scale=2)} AS amount_share_pct
FROM payment_grouped"""

_KPI_CTES = f""", live AS (
    SELECT * FROM order_fact WHERE status NOT IN ('canceled', 'unavailable')
), per_person AS (
    SELECT customer_unique_id, count(*) AS n FROM order_fact GROUP BY customer_unique_id
), metrics AS (
    SELECT 1 AS ordinal, 'total_revenue' AS metric, CAST((SELECT sum(total_value) FROM live) AS DECIMAL(38,2)) AS value
    UNION ALL SELECT 2, 'order_count', CAST((SELECT count(*) FROM order_fact) AS DECIMAL(38,2))
    UNION ALL SELECT 3, 'delivered_orders', CAST((SELECT count(*) FROM order_fact WHERE status = 'delivered') AS DECIMAL(38,2))
    UNION ALL SELECT 4, 'canceled_pct', CAST((SELECT {pct_sql("count(*) FILTER (WHERE status = 'canceled')", "count(*)")} FROM order_fact) AS DECIMAL(38,2))
    UNION ALL SELECT 5, 'avg_order_value', CAST((SELECT {rounded_mean_sql("total_value", 2)} FROM live) AS DECIMAL(38,2))
    UNION ALL SELECT 6, 'customer_count', CAST((SELECT count(DISTINCT customer_unique_id) FROM order_fact) AS DECIMAL(38,2))
    UNION ALL SELECT 7, 'repeat_customer_pct', CAST((SELECT {pct_sql("count(*) FILTER (WHERE n > 1)", "count(*)")} FROM per_person) AS DECIMAL(38,2))
    UNION ALL SELECT 8, 'avg_items_per_order', CAST((SELECT {rounded_mean_sql("item_count", 2, scale=0, where="item_count > 0")} FROM order_fact) AS DECIMAL(38,2))
    UNION ALL SELECT 9, 'freight_revenue', CAST((SELECT sum(freight_value) FROM live) AS DECIMAL(38,2))
    UNION ALL SELECT 10, 'avg_delivery_days', CAST((SELECT {rounded_mean_sql("delivery_days", 1, scale=0)} FROM order_fact) AS DECIMAL(38,2))
    UNION ALL SELECT 11, 'on_time_pct', CAST((SELECT {pct_sql("count(*) FILTER (WHERE on_time)", "count(on_time)")} FROM order_fact) AS DECIMAL(38,2))
    UNION ALL SELECT 12, 'avg_review_score', CAST((SELECT {rounded_mean_sql("review_score", 2, scale=0)} FROM order_fact) AS DECIMAL(38,2))
    UNION ALL SELECT 13, 'distinct_products', CAST((SELECT count(DISTINCT product_id) FROM stg_order_items) AS DECIMAL(38,2))
    UNION ALL SELECT 14, 'category_count', CAST((SELECT count(DISTINCT category) FROM stg_products) AS DECIMAL(38,2))
    UNION ALL SELECT 15, 'avg_installments', CAST((SELECT {rounded_mean_sql("installments", 2, scale=0)} FROM stg_payments) AS DECIMAL(38,2))
    UNION ALL SELECT 16, 'credit_card_pct', CAST((SELECT {pct_sql("count(*) FILTER (WHERE payment_type = 'credit_card')", "count(*)")} FROM stg_payments) AS DECIMAL(38,2))
)"""

_KPI_SELECT = f"""
SELECT CAST(m.ordinal AS INTEGER) AS ordinal, m.metric, CAST(m.value AS DECIMAL(38,2)) AS value, d.description
FROM metrics m JOIN (VALUES {", ".join(f"({o}, '{d}')" for o, _, d in KPI_DEFINITIONS)}) d(ordinal, description)
ON m.ordinal = d.ordinal"""

MONTHLY_CATEGORY_SALES_SQL = FACT_SQL + _MONTHLY_CATEGORY_SALES_SELECT
SALES_BY_STATE_SQL = FACT_SQL + _SALES_BY_STATE_SELECT
PAYMENT_MIX_SQL = STAGING_SQL + _PAYMENT_MIX_CTES + _PAYMENT_MIX_SELECT
KPI_TABLE_SQL = FACT_SQL + _KPI_CTES + _KPI_SELECT

# Every cleaned relation and mart as a named relation, for reports on all of them.
MARTS_SQL = (
    FACT_SQL
    + _PAYMENT_MIX_CTES
    + _KPI_CTES
    + f""", monthly_category_sales AS ({_MONTHLY_CATEGORY_SALES_SELECT}
), sales_by_state AS ({_SALES_BY_STATE_SELECT}
), payment_mix AS ({_PAYMENT_MIX_SELECT}
), kpi_table AS ({_KPI_SELECT}
)"""
)
