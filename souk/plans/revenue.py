"""Where revenue comes from and when it falls due."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.scalars import month_start, rounded_ratio
from souk.functions.sql import rounded_ratio_sql
from souk.operators.filters import is_live
from souk.operators.ranking import running_totals
from souk.plans.marts import FACT_SQL

# Products that lead up to this share of revenue (in percent) form each class; the rest are "C".
REVENUE_CLASSES = (("A", 80), ("B", 95))


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(38,2)")


def product_abc_classes(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Products ranked by live revenue and classed by the share that better-ranked ones hold."""
    sold = items.select("order_id", "product_id", "price").join(orders.where(is_live("status")).select("order_id"), "order_id")
    products = sold.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").cast("decimal(24,2)").alias("revenue")
    )
    ranked = running_totals(products, [F.col("revenue").desc(), F.col("product_id").asc()], "revenue")
    grade = F.when(F.col("_total") == 0, "C")
    for name, percent in REVENUE_CLASSES:
        grade = grade.when((F.col("_running") - F.col("revenue")) * 100 < F.col("_total") * percent, name)
    return ranked.select(
        "product_id",
        "units",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("_rank").alias("revenue_rank"),
        rounded_ratio(F.col("_running") * 100, "_total", 2, d_scale=2).cast("decimal(38,2)").alias("cumulative_pct"),
        grade.otherwise("C").alias("class"),
    )


def installments_due_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments of live orders spread over the months in which their instalments fall due.

    Payments are summed by purchase month and number of parts before they are
    spread, so the rows that multiply are few whatever the number of payments.
    """
    live = orders.where(is_live("status") & F.col("purchased_at").isNotNull())
    cents = (F.col("amount") * 100).cast("bigint")
    matches = (
        payments.where(F.col("amount").isNotNull())
        .join(live.select("order_id", month_start("purchased_at").alias("_from")), "order_id")
        .select("_from", F.greatest(F.coalesce("installments", F.lit(1)), F.lit(1)).alias("_parts"), cents.alias("_cents"))
        .withColumn("_part", F.expr("_cents div _parts"))
    )
    grouped = matches.groupBy("_from", "_parts").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_part").cast("decimal(20,0)")).alias("_later"),
        F.sum((F.col("_cents") - F.col("_part") * (F.col("_parts") - 1)).cast("decimal(20,0)")).alias("_first"),
    )
    due = grouped.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    cent = F.lit(Decimal("0.01"))
    return due.groupBy(F.add_months("_from", F.col("_k")).alias("month")).agg(
        F.sum("_n").alias("parts_due"),
        _money(F.sum(F.when(F.col("_k") == 0, F.col("_first")).otherwise(F.col("_later"))) * cent).alias("amount_due"),
        _money(F.sum(F.when(F.col("_k") > 0, F.col("_later"))) * cent).alias("carried_over"),
    )


def revenue_bridge(fact: DataFrame, items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Seven steps from revenue by state over the revenue KPI to revenue by category.

    Item prices are summed per product before they meet the catalogue, so a
    best seller is one row in that join.
    """
    live = is_live("status")
    by_order = fact.agg(
        F.sum(F.when(F.col("status") == "delivered", F.col("total_value"))).alias("state_revenue"),
        F.sum(F.when(live, F.col("total_value"))).alias("kpi_revenue"),
        F.sum(F.when(live, F.col("goods_value"))).alias("goods_only"),
    )
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    sold = (
        items.select("order_id", "product_id", "price")
        .join(orders.where(live).select("order_id", "customer_id").join(known, "customer_id", "left"), "order_id")
        .groupBy("product_id")
        .agg(F.sum("price").alias("_all"), F.sum(F.when(F.col("_known"), F.col("price"))).alias("_known"))
        .join(products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_entries")), "product_id", "left")
    )
    by_item = sold.agg(
        F.sum("_known").alias("repeated_customers_once"),
        F.sum("_all").alias("unknown_customers_added"),
        F.sum(F.when(F.col("_entries") > 0, F.col("_all"))).alias("unknown_products_removed"),
        F.sum(F.col("_all").cast("decimal(24,2)") * F.col("_entries").cast("decimal(13,0)")).alias("category_revenue"),
    )
    steps = [*by_order.columns, *by_item.columns]
    rows = [
        totals.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(steps.index(c) + 1).alias("step"), F.lit(c).alias("measure"), _money(F.col(c)).alias("amount"))
                        for c in totals.columns
                    ]
                )
            )
        )
        for totals in (by_order, by_item)
    ]
    change = F.col("amount") - F.lag("amount").over(Window.orderBy("step"))
    return reduce(lambda a, b: a.unionByName(b), rows).withColumn("change", change.cast("decimal(38,2)"))


# Reference SQL (DuckDB) over the raw tables.
_LIVE = "status NOT IN ('canceled', 'unavailable')"

PRODUCT_ABC_CLASSES_SQL = FACT_SQL + f""", sold AS (
    SELECT s.product_id, count(*) AS units, CAST(sum(s.price) AS DECIMAL(38,2)) AS revenue
    FROM stg_order_items s JOIN stg_orders o ON s.order_id = o.order_id WHERE o.{_LIVE} GROUP BY s.product_id
), ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS running, sum(revenue) OVER () AS total
    FROM sold WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, units, revenue, revenue_rank,
       {rounded_ratio_sql("100 * running", "total", 2, den_scale=2)} AS cumulative_pct,
       CASE WHEN total = 0 THEN 'C' WHEN 100 * (running - revenue) < 80 * total THEN 'A'
            WHEN 100 * (running - revenue) < 95 * total THEN 'B' ELSE 'C' END AS class
FROM ranked"""

INSTALLMENTS_DUE_BY_MONTH_SQL = FACT_SQL + f""", matches AS (
    SELECT date_trunc('month', o.purchased_at) AS start, greatest(coalesce(p.installments, 1), 1) AS n,
           CAST(p.amount * 100 AS BIGINT) AS cents
    FROM stg_payments p JOIN stg_orders o ON p.order_id = o.order_id
    WHERE p.amount IS NOT NULL AND o.purchased_at IS NOT NULL AND o.{_LIVE}
), parts AS (
    SELECT start, n, cents, sign(cents) * (abs(cents) // n) AS part, unnest(range(n)) AS k FROM matches
), due AS (
    SELECT CAST(start + to_months(CAST(k AS INTEGER)) AS DATE) AS month, k,
           CASE WHEN k = 0 THEN cents - part * (n - 1) ELSE part END AS cents
    FROM parts
)
SELECT month, count(*) AS parts_due, CAST(CAST(sum(cents) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS amount_due,
       CAST(CAST(coalesce(sum(cents) FILTER (WHERE k > 0), 0) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS carried_over
FROM due GROUP BY month"""

REVENUE_BRIDGE_SQL = FACT_SQL + f""", sold AS (
    SELECT s.price, s.product_id, o.customer_id
    FROM stg_order_items s JOIN stg_orders o ON s.order_id = o.order_id WHERE o.{_LIVE}
), steps AS (
    SELECT 1 AS step, 'state_revenue' AS measure, (SELECT sum(total_value) FROM order_fact WHERE status = 'delivered') AS amount
    UNION ALL SELECT 2, 'kpi_revenue', (SELECT sum(total_value) FROM order_fact WHERE {_LIVE})
    UNION ALL SELECT 3, 'goods_only', (SELECT sum(goods_value) FROM order_fact WHERE {_LIVE})
    UNION ALL SELECT 4, 'repeated_customers_once', (SELECT sum(price) FROM sold WHERE customer_id IN (SELECT customer_id FROM stg_customers))
    UNION ALL SELECT 5, 'unknown_customers_added', (SELECT sum(price) FROM sold)
    UNION ALL SELECT 6, 'unknown_products_removed', (SELECT sum(price) FROM sold WHERE product_id IN (SELECT product_id FROM stg_products))
    UNION ALL SELECT 7, 'category_revenue', (SELECT sum(price) FROM live_lines)
), filled AS (
    SELECT CAST(step AS INTEGER) AS step, measure, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount FROM steps
)
SELECT *, CAST(amount - lag(amount) OVER (ORDER BY step) AS DECIMAL(38,2)) AS change FROM filled"""
