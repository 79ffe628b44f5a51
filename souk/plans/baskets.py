"""Market-basket reports: product pairs, category rules, co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.graph import connected_components, copurchase_degree, weighted_pagerank
from souk.operators.pairs import pairs_within_groups
from souk.plans.marts import FACT_SQL
from souk.sources.catalog import computed_once

# Orders that must hold both products for a pair to be reported.
PAIR_MIN_ORDERS = 5
# Orders that must hold both categories for a rule to be reported.
RULE_MIN_ORDERS = 10


def _frequent_pairs(baskets: DataFrame, item: str, min_orders: int, ordered: bool) -> DataFrame:
    """Pairs of different items held together by at least ``min_orders`` orders.

    An item in fewer than ``min_orders`` orders cannot be in such a pair, so
    those items are dropped before pairing (the Apriori rule); pairing then
    splits large orders into blocks so no task pairs a whole huge order.
    """
    counts = baskets.groupBy(item).agg(F.count(F.lit(1)).alias("_orders"))
    frequent = baskets.join(counts.where(F.col("_orders") >= min_orders).select(item), item, "left_semi")
    return (
        pairs_within_groups(frequent, "order_id", item, ordered)
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def product_pair_counts(items: DataFrame, min_orders: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Unordered pairs of different products bought together in enough orders."""
    baskets = computed_once(items.select("order_id", "product_id").distinct())
    return _frequent_pairs(baskets, "product_id", min_orders, ordered=False).select(
        F.col("first").alias("product_a"), F.col("second").alias("product_b"), "orders"
    )


def category_association_rules(lines: DataFrame, min_orders: int = RULE_MIN_ORDERS) -> DataFrame:
    """Rules 'orders with category A also hold B' with support, confidence and lift."""
    baskets = computed_once(lines.select("order_id", "category_en").distinct())
    n_baskets = baskets.select("order_id").distinct().count()
    holding = baskets.groupBy("category_en").agg(F.count(F.lit(1)).alias("_holding"))
    pairs = _frequent_pairs(baskets, "category_en", min_orders, ordered=True)
    with_a = pairs.join(holding.select(F.col("category_en").alias("first"), F.col("_holding").alias("_a")), "first")
    with_b = with_a.join(holding.select(F.col("category_en").alias("second"), F.col("_holding").alias("_b")), "second")
    confidence = F.col("orders") / F.col("_a")
    return with_b.select(
        F.col("first").alias("antecedent"),
        F.col("second").alias("consequent"),
        F.col("orders").alias("support_orders"),
        confidence.alias("confidence"),
        (confidence / (F.col("_b") / F.lit(float(n_baskets)))).alias("lift"),
    )


def product_copurchase_components(items: DataFrame) -> DataFrame:
    """Connected groups of products linked by shared orders, with their sizes."""
    products = items.select("product_id").distinct()
    labels = connected_components(items, "product_id", "order_id")
    labelled = products.join(labels, "product_id", "left").withColumn(
        "component_id", F.coalesce("component", "product_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("product_id", "component_id", "component_size")


def product_copurchase_rank(items: DataFrame) -> DataFrame:
    """Damped random-walk rank and degree of each product in the co-purchase graph."""
    ranks = weighted_pagerank(items, "product_id", "order_id")
    degree = copurchase_degree(items, "product_id", "order_id").withColumnRenamed("node", "product_id")
    return ranks.join(degree, "product_id", "left").select(
        "product_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), "rank"
    )


# Reference SQL (DuckDB) over the raw tables.
PRODUCT_PAIR_COUNTS_SQL = FACT_SQL + f""", baskets AS (SELECT DISTINCT order_id, product_id FROM stg_order_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= {PAIR_MIN_ORDERS}"""

CATEGORY_ASSOCIATION_RULES_SQL = FACT_SQL + f""", baskets AS (SELECT DISTINCT order_id, category_en FROM live_lines),
holding AS (SELECT category_en, count(*) AS n FROM baskets GROUP BY category_en),
pairs AS (
    SELECT a.category_en AS antecedent, b.category_en AS consequent, count(*) AS support_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category_en <> b.category_en
    GROUP BY 1, 2 HAVING count(*) >= {RULE_MIN_ORDERS}
)
SELECT p.antecedent, p.consequent, p.support_orders,
       p.support_orders / ha.n AS confidence,
       (p.support_orders / ha.n) / (hb.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs p JOIN holding ha ON ha.category_en = p.antecedent JOIN holding hb ON hb.category_en = p.consequent"""
