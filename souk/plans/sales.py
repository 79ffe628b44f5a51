"""Sales, payment and category reports built on the marts' relations.

``lines`` below is the joined, filtered item relation of the monthly
category mart (items of live orders with both category names);
``fact`` is the order fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.aggregates import rounded_mean
from souk.functions.scalars import pct, rounded_ratio
from souk.functions.sql import pct_sql, rounded_mean_sql, rounded_ratio_sql
from souk.operators.filters import LOST_STATUSES, ORDER_STATUSES, is_live
from souk.operators.ranking import percent_rank_bucket, value_ranks
from souk.operators.windows import share_of_total
from souk.plans.marts import FACT_SQL
from souk.plans.staging import STAGING_SQL

# Payment types reported in their own column; the rest go to "other".
MAIN_PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")
# Credit-card payment value bands: name and lower bound, in order.
VALUE_BANDS = (
    ("0_50", 0),
    ("50_100", 50),
    ("100_200", 100),
    ("200_500", 200),
    ("500_1000", 500),
    ("1000_plus", 1000),
)
TOP_PRODUCTS_PER_CATEGORY = 10


def _money(c) -> F.Column:
    return c.cast("decimal(38,2)")


def freight_share_by_category(lines: DataFrame) -> DataFrame:
    """Share of what live-order customers pay that goes to freight, per English category."""
    grouped = lines.groupBy("category_en").agg(
        F.count(F.lit(1)).alias("units"),
        _money(F.sum("price")).alias("revenue"),
        _money(F.coalesce(F.sum("freight"), F.lit(0))).alias("freight_total"),
        rounded_mean("freight", 2).alias("avg_freight"),
    )
    share = rounded_ratio(
        F.col("freight_total") * 100, F.col("revenue") + F.col("freight_total"), 2, d_scale=2
    )
    return grouped.select(
        "category_en",
        "units",
        "revenue",
        "freight_total",
        _money(share).alias("freight_share_pct"),
        "avg_freight",
    )


def revenue_rollup_state_category(items: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Live item revenue by state and English category, with subtotals and a total."""
    joined = (
        items.select("order_id", "product_id", "price")
        .join(fact.where(is_live("status")).select("order_id", "state"), "order_id")
        .join(products.select("product_id", "category_en"), "product_id")
    )
    rolled = joined.rollup("state", "category_en").agg(
        F.count(F.lit(1)).alias("units"),
        _money(F.sum("price")).alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "state_category").when(F.col("_gid") == 1, "state").otherwise("all")
    )
    return rolled.select(level.alias("level"), "state", "category_en", "units", "revenue")


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders, live orders, mean value and mean score per number of items."""
    return fact.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_live("status")).alias("live_orders"),
        rounded_mean("total_value", 2).alias("avg_total_value"),
        rounded_mean("review_score", 2, scale=0).alias("avg_review_score"),
    )


def product_dimension_stats(products: DataFrame) -> DataFrame:
    """Catalogue size, weight, volume and photo statistics per category pair."""
    dims = ("weight_g", "length_cm", "height_cm", "width_cm")
    exact = "decimal(24,6)"
    volume = (
        F.col("length_cm").cast(exact) * F.col("height_cm").cast(exact) * F.col("width_cm").cast(exact)
    )
    return (
        products.withColumn("_volume", volume)
        .groupBy("category", "category_en")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.greatest(*[F.col(d).isNull() for d in dims])).alias("missing_measures"),
            rounded_mean("weight_g", 2, scale=6).alias("avg_weight_g"),
            rounded_mean("_volume", 2, scale=6).alias("avg_volume_cm3"),
            F.max("weight_g").alias("max_weight_g"),
            rounded_mean("photo_count", 2, scale=0).alias("avg_photos"),
        )
    )


def cancellation_rate_by_state(fact: DataFrame) -> DataFrame:
    """Orders lost to cancellation or unavailability per state."""
    status = F.col("status")
    lost = status.isin(*LOST_STATUSES)
    grouped = fact.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == "canceled").alias("canceled"),
        F.count_if(status == "unavailable").alias("unavailable"),
        F.count_if(status.isNull() | ~status.isin(*ORDER_STATUSES)).alias("unknown_status"),
        _money(F.coalesce(F.sum(F.when(lost, F.col("total_value"))), F.lit(0))).alias("lost_value"),
    )
    return grouped.select(
        "state",
        "orders",
        "canceled",
        "unavailable",
        "unknown_status",
        pct(F.col("canceled") + F.col("unavailable"), F.col("orders")).alias("lost_pct"),
        "lost_value",
    )


def payment_type_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid amount per purchase month, one column per main payment type."""
    joined = payments.select("order_id", "payment_type", "amount").join(
        orders.where(F.col("purchased_at").isNotNull()).select(
            "order_id", F.trunc(F.col("purchased_at").cast("date"), "month").alias("month")
        ),
        "order_id",
    )
    ptype = F.col("payment_type")

    def total(cond):
        return _money(F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)))

    return joined.groupBy("month").agg(
        *[total(ptype == t).alias(t) for t in MAIN_PAYMENT_TYPES],
        total(ptype.isNull() | ~ptype.isin(*MAIN_PAYMENT_TYPES)).alias("other"),
        total(F.lit(True)).alias("total"),
    )


def multi_payment_orders(payments: DataFrame) -> DataFrame:
    """Orders paid in two or more payments, with their types and voucher amount."""
    return (
        payments.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.array_sort(F.collect_set("payment_type")).alias("payment_types"),
            _money(F.sum("amount")).alias("total_amount"),
            _money(F.coalesce(F.sum(F.when(F.col("payment_type") == "voucher", F.col("amount"))), F.lit(0))).alias(
                "voucher_amount"
            ),
            F.max("payment_seq").alias("max_seq"),
        )
        .where(F.col("payments") >= 2)
    )


def order_value_deciles(fact: DataFrame) -> DataFrame:
    """Live orders in ten bands by rank of value, with each band's revenue share."""
    live = fact.where(is_live("status")).select("total_value")
    ranked = value_ranks(live, "total_value").withColumn(
        "decile", percent_rank_bucket("_before", "_total", 10)
    )
    grouped = ranked.groupBy("decile").agg(
        F.sum("_n").alias("orders"),
        F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"),
        _money(F.sum(F.col("_v") * F.col("_n").cast("decimal(15,0)"))).alias("revenue"),
    )
    return grouped.withColumn("revenue_share_pct", share_of_total(grouped, "revenue"))


def _previous_period_growth(df: DataFrame, partition, order: str, prev_key) -> DataFrame:
    """Add ``prev_revenue`` (the row whose ``order`` equals ``prev_key``) and growth."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_last())
    prev_order = F.lag(order).over(w)
    prev_revenue = F.when(prev_order == prev_key, F.lag("revenue").over(w))
    out = df.withColumn("prev_revenue", prev_revenue)
    growth = rounded_ratio(
        (F.col("revenue") - F.col("prev_revenue")) * 100, F.col("prev_revenue"), 2, d_scale=2
    )
    return out.withColumn("growth_pct", _money(growth))


def monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Live revenue per purchase month, change from the month before and running total.

    The window runs over the aggregated months only (one row per month).
    """
    monthly = (
        fact.where(is_live("status"))
        .groupBy(F.col("purchase_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), _money(F.sum("total_value")).alias("revenue"))
    )
    with_prev = _previous_period_growth(monthly, [], "month", F.add_months(F.col("month"), -1))
    running = F.sum("revenue").over(
        Window.orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_prev.select(
        "month", "orders", "revenue", "prev_revenue", "growth_pct", _money(running).alias("running_revenue")
    )


def category_yoy_growth(monthly_sales: DataFrame) -> DataFrame:
    """Yearly revenue per English category with growth over the year before."""
    yearly = monthly_sales.groupBy("category_en", F.year("month").alias("year")).agg(
        F.sum("units_sold").cast("bigint").alias("units"), _money(F.sum("revenue")).alias("revenue")
    )
    with_prev = _previous_period_growth(yearly, ["category_en"], "year", F.col("year") - 1)
    return with_prev.select("category_en", "year", "units", "revenue", "prev_revenue", "growth_pct")


def top_products_per_category(lines: DataFrame, top: int = TOP_PRODUCTS_PER_CATEGORY) -> DataFrame:
    """The best-selling products by revenue in each English category.

    ``row_number() <= top`` lets Spark keep a running top-k per task before
    the shuffle, so a large category costs ``top`` rows per task.
    """
    per_product = lines.groupBy("category_en", "product_id").agg(
        F.count(F.lit(1)).alias("units"), _money(F.sum("price")).alias("revenue")
    )
    w = Window.partitionBy("category_en").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("units").desc(), F.col("product_id").asc()
    )
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("category_en", "rank", "product_id", "units", "revenue")
    )


def installment_value_bands(payments: DataFrame) -> DataFrame:
    """Instalment behaviour of credit-card payments per payment value band."""
    amount = F.col("amount")
    band = F.when(amount < 0, "below_0")
    for (name, low), upper in zip(VALUE_BANDS, [b for _, b in VALUE_BANDS[1:]] + [None]):
        band = band.when(amount < upper, name) if upper is not None else band.otherwise(name)
    return (
        payments.where((F.col("payment_type") == "credit_card") & amount.isNotNull())
        .withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            rounded_mean("installments", 2, scale=0).alias("avg_installments"),
            F.max("installments").alias("max_installments"),
            pct(F.count_if(F.col("installments") <= 1), F.count("installments")).alias("single_pct"),
        )
    )


def payment_reconciliation(fact: DataFrame) -> DataFrame:
    """Orders whose payments are missing or differ from goods plus freight."""
    difference = (F.col("total_paid") - F.col("total_value")).cast("decimal(22,2)")
    kind = (
        F.when(F.col("total_paid").isNull(), "unpaid")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        fact.where(F.col("total_paid").isNull() | (F.col("total_paid") != F.col("total_value")))
        .select("order_id", "status", "total_value", "total_paid", difference.alias("difference"))
        .withColumn("kind", kind)
    )


def seller_performance(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Units, orders, revenue, lateness and review score per seller."""
    joined = items.select("order_id", "seller_id", "price", "freight").join(
        fact.select("order_id", "on_time", "review_score"), "order_id"
    )
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("order_id").alias("orders"),
        _money(F.sum("price")).alias("revenue"),
        _money(F.sum("freight")).alias("freight_total"),
        F.count_if(~F.col("on_time")).alias("late_units"),
        pct(F.count_if(F.col("on_time")), F.count("on_time")).alias("on_time_pct"),
        rounded_mean("review_score", 2, scale=0).alias("avg_review_score"),
    )


def untranslated_categories(products_raw: DataFrame, translation: DataFrame, items: DataFrame) -> DataFrame:
    """Raw category codes that get no English name, with products and units covered.

    Codes compare exactly as text; a NULL code matches nothing.  A code whose
    only translations are NULL or blank is reported as ``blank_translation``.
    """
    from souk.functions.scalars import to_id

    per_code = translation.groupBy(F.col("product_category_name").alias("_code")).agg(
        F.max(F.coalesce(F.trim("product_category_name_english") != "", F.lit(False))).alias("_named")
    )
    products = products_raw.where(F.col("product_id").isNotNull()).select(
        F.col("product_category_name").alias("raw_category"), to_id("product_id").alias("product_id")
    )
    classified = (
        products.join(per_code, F.col("raw_category") == F.col("_code"), "left")
        .where(~F.coalesce(F.col("_named"), F.lit(False)))
        .withColumn("reason", F.when(F.col("_code").isNull(), "no_match").otherwise("blank_translation"))
    )
    counts = classified.groupBy("raw_category", "reason").agg(F.count(F.lit(1)).alias("products"))
    ids = classified.select("raw_category", "product_id").distinct()
    units = (
        items.select("product_id")
        .join(ids, "product_id")
        .groupBy(F.col("raw_category").alias("_cat"))
        .agg(F.count(F.lit(1)).alias("units"))
    )
    return counts.join(units, counts["raw_category"].eqNullSafe(units["_cat"]), "left").select(
        "raw_category", "reason", "products", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")
    )


# Reference SQL (DuckDB) over the raw tables.
_LIVE = "status NOT IN ('canceled', 'unavailable')"

FREIGHT_SHARE_BY_CATEGORY_SQL = FACT_SQL + f""", grouped AS (
    SELECT category_en, count(*) AS units, CAST(sum(price) AS DECIMAL(38,2)) AS revenue,
           CAST(coalesce(sum(freight), 0) AS DECIMAL(38,2)) AS freight_total,
           {rounded_mean_sql("freight", 2)} AS avg_freight
    FROM live_lines GROUP BY category_en
)
SELECT category_en, units, revenue, freight_total,
       {rounded_ratio_sql("100 * freight_total", "revenue + freight_total", 2, den_scale=2)} AS freight_share_pct,
       avg_freight
FROM grouped"""

REVENUE_ROLLUP_STATE_CATEGORY_SQL = FACT_SQL + f"""
SELECT CASE grouping(f.state, p.category_en) WHEN 0 THEN 'state_category' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       f.state, p.category_en, count(*) AS units, CAST(sum(s.price) AS DECIMAL(38,2)) AS revenue
FROM stg_order_items s
JOIN order_fact f ON s.order_id = f.order_id
JOIN stg_products p ON s.product_id = p.product_id
WHERE f.{_LIVE}
GROUP BY ROLLUP (f.state, p.category_en)"""

BASKET_SIZE_DISTRIBUTION_SQL = FACT_SQL + f"""
SELECT item_count, count(*) AS orders, count(*) FILTER (WHERE {_LIVE}) AS live_orders,
       {rounded_mean_sql("total_value", 2)} AS avg_total_value,
       {rounded_mean_sql("review_score", 2, scale=0)} AS avg_review_score
FROM order_fact GROUP BY item_count"""

CANCELLATION_RATE_BY_STATE_SQL = FACT_SQL + f"""
SELECT state, count(*) AS orders, count(*) FILTER (WHERE status = 'canceled') AS canceled,
       count(*) FILTER (WHERE status = 'unavailable') AS unavailable,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN {ORDER_STATUSES}) AS unknown_status,
       {pct_sql("count(*) FILTER (WHERE status IN ('canceled', 'unavailable'))", "count(*)")} AS lost_pct,
       CAST(coalesce(sum(total_value) FILTER (WHERE status IN ('canceled', 'unavailable')), 0) AS DECIMAL(38,2)) AS lost_value
FROM order_fact GROUP BY state"""

PAYMENT_TYPE_BY_MONTH_SQL = FACT_SQL + """
SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS month,
""" + ",\n".join(
    f"       CAST(coalesce(sum(p.amount) FILTER (WHERE p.payment_type = '{t}'), 0) AS DECIMAL(38,2)) AS {t}"
    for t in MAIN_PAYMENT_TYPES
) + f""",
       CAST(coalesce(sum(p.amount) FILTER (WHERE p.payment_type NOT IN {MAIN_PAYMENT_TYPES}), 0) AS DECIMAL(38,2)) AS other,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38,2)) AS total
FROM stg_payments p JOIN stg_orders o ON p.order_id = o.order_id
WHERE o.purchased_at IS NOT NULL
GROUP BY 1"""

MULTI_PAYMENT_ORDERS_SQL = STAGING_SQL + """
SELECT order_id, count(*) AS payments, list_sort(list(DISTINCT payment_type)) AS payment_types,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_type = 'voucher'), 0) AS DECIMAL(38,2)) AS voucher_amount,
       max(payment_seq) AS max_seq
FROM stg_payments GROUP BY order_id HAVING count(*) >= 2"""

ORDER_VALUE_DECILES_SQL = FACT_SQL + f""", ranked AS (
    SELECT total_value, rank() OVER (ORDER BY total_value) AS rk, count(*) OVER () AS n
    FROM order_fact WHERE {_LIVE}
), banded AS (
    SELECT total_value,
           CAST(CASE WHEN n <= 1 THEN 1 ELSE least(10, 1 + (10 * (rk - 1)) // (n - 1)) END AS INTEGER) AS decile
    FROM ranked
), grouped AS (
    SELECT decile, count(*) AS orders, min(total_value) AS min_value, max(total_value) AS max_value,
           CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue
    FROM banded GROUP BY decile
)
SELECT *, {rounded_ratio_sql("100 * revenue", "sum(revenue) OVER ()", 2, den_scale=2)} AS revenue_share_pct
FROM grouped"""

MONTHLY_REVENUE_TREND_SQL = FACT_SQL + f""", monthly AS (
    SELECT purchase_month AS month, count(*) AS orders, CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue
    FROM order_fact WHERE {_LIVE} GROUP BY purchase_month
), with_prev AS (
    SELECT m.*, p.revenue AS prev_revenue
    FROM monthly m LEFT JOIN monthly p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT month, orders, revenue, prev_revenue,
       {rounded_ratio_sql("100 * (revenue - prev_revenue)", "prev_revenue", 2, den_scale=2)} AS growth_pct,
       CAST(sum(revenue) OVER (ORDER BY month NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM with_prev"""

CATEGORY_YOY_GROWTH_SQL = FACT_SQL + f""", yearly AS (
    SELECT category_en, CAST(year(month) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS units,
           CAST(sum(price) AS DECIMAL(38,2)) AS revenue
    FROM live_lines GROUP BY category_en, year(month)
)
SELECT y.category_en, y.year, y.units, y.revenue, p.revenue AS prev_revenue,
       {rounded_ratio_sql("100 * (y.revenue - p.revenue)", "p.revenue", 2, den_scale=2)} AS growth_pct
FROM yearly y LEFT JOIN yearly p ON p.category_en = y.category_en AND p.year = y.year - 1"""

TOP_PRODUCTS_PER_CATEGORY_SQL = FACT_SQL + f""", per_product AS (
    SELECT category_en, product_id, count(*) AS units, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
    FROM live_lines GROUP BY category_en, product_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_en ORDER BY revenue DESC, units DESC, product_id) AS rank
    FROM per_product
)
SELECT category_en, CAST(rank AS INTEGER) AS rank, product_id, units, revenue FROM ranked WHERE rank <= {TOP_PRODUCTS_PER_CATEGORY}"""

INSTALLMENT_VALUE_BANDS_SQL = STAGING_SQL + """
SELECT CASE WHEN amount < 0 THEN 'below_0' WHEN amount < 50 THEN '0_50' WHEN amount < 100 THEN '50_100'
            WHEN amount < 200 THEN '100_200' WHEN amount < 500 THEN '200_500' WHEN amount < 1000 THEN '500_1000'
            ELSE '1000_plus' END AS band,
       count(*) AS payments,
       """ + rounded_mean_sql("installments", 2, scale=0) + """ AS avg_installments,
       max(installments) AS max_installments,
       """ + pct_sql("count(*) FILTER (WHERE installments <= 1)", "count(installments)") + """ AS single_pct
FROM stg_payments WHERE payment_type = 'credit_card' AND amount IS NOT NULL GROUP BY 1"""

PAYMENT_RECONCILIATION_SQL = FACT_SQL + """
SELECT order_id, status, total_value, total_paid, CAST(total_paid - total_value AS DECIMAL(22,2)) AS difference,
       CASE WHEN total_paid IS NULL THEN 'unpaid' WHEN total_paid > total_value THEN 'overpaid' ELSE 'underpaid' END AS kind
FROM order_fact WHERE total_paid IS NULL OR total_paid <> total_value"""

SELLER_PERFORMANCE_SQL = FACT_SQL + f"""
SELECT s.seller_id, count(*) AS units, count(DISTINCT s.order_id) AS orders,
       CAST(sum(s.price) AS DECIMAL(38,2)) AS revenue, CAST(sum(s.freight) AS DECIMAL(38,2)) AS freight_total,
       count(*) FILTER (WHERE NOT f.on_time) AS late_units,
       {pct_sql("count(*) FILTER (WHERE f.on_time)", "count(f.on_time)")} AS on_time_pct,
       {rounded_mean_sql("f.review_score", 2, scale=0)} AS avg_review_score
FROM stg_order_items s JOIN order_fact f ON s.order_id = f.order_id
GROUP BY s.seller_id"""

UNTRANSLATED_CATEGORIES_SQL = FACT_SQL + """, per_code AS (
    SELECT product_category_name AS code,
           bool_or(coalesce(trim(product_category_name_english, ' ') <> '', FALSE)) AS named
    FROM category_translation GROUP BY product_category_name
), classified AS (
    SELECT p.product_category_name AS raw_category, left(p.product_id, 64) AS product_id,
           CASE WHEN c.code IS NULL THEN 'no_match' ELSE 'blank_translation' END AS reason
    FROM products p LEFT JOIN per_code c ON p.product_category_name = c.code
    WHERE p.product_id IS NOT NULL AND NOT coalesce(c.named, FALSE)
), counts AS (
    SELECT raw_category, reason, count(*) AS products FROM classified GROUP BY raw_category, reason
), units AS (
    SELECT i.raw_category, count(*) AS units
    FROM stg_order_items s JOIN (SELECT DISTINCT raw_category, product_id FROM classified) i ON s.product_id = i.product_id
    GROUP BY i.raw_category
)
SELECT c.raw_category, c.reason, c.products, CAST(coalesce(u.units, 0) AS BIGINT) AS units
FROM counts c LEFT JOIN units u ON c.raw_category IS NOT DISTINCT FROM u.raw_category"""
