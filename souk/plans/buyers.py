"""Who buys what: exact distinct counts that add up, and customers that categories share."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.scalars import month_start
from souk.operators.filters import is_live
from souk.operators.ranking import running_totals
from souk.plans.marts import FACT_SQL

DIMENSIONS = ("state", "month", "category_en")
# Theta sketches keep 2**16 hashes: a standard error of 0.4 % of the root of
# shared times either, so 2 % is five standard errors away.
SKETCH_BITS = 16


def buyers(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct ``person``, ``state``, ``month`` and ``category_en`` among units of live orders."""
    live = orders.where(is_live("status")).select("order_id", "customer_id", month_start("purchased_at").alias("month"))
    people = customers.where("customer_unique_id IS NOT NULL").select("customer_id", F.col("customer_unique_id").alias("person"), "state")
    bought = items.select("order_id", "product_id").join(live.join(people, "customer_id"), "order_id")
    return bought.join(products.select("product_id", "category_en"), "product_id").select("person", *DIMENSIONS).distinct()


def buyer_bitmaps(found: DataFrame) -> DataFrame:
    """The persons of each state, month and category as bitmaps, from :func:`buyers`.

    Persons are numbered by their first state and month, so those of one group
    lie close together and fill few bitmaps.  ``bucket`` tells which 32,768
    numbers a ``bitmap`` covers.
    """
    persons = found.groupBy("person").agg(F.min(F.struct("state", "month")).alias("home")).withColumn("none", F.lit(0).cast("decimal(1,0)"))
    numbered = running_totals(persons, [F.col("home.state"), F.col("home.month"), F.col("person")], "none").select("person", "_rank")
    return found.join(numbered, "person").groupBy(*DIMENSIONS, F.bitmap_bucket_number("_rank").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_rank")).alias("bitmap")
    )


def count_persons(bitmaps: DataFrame, *by: str) -> DataFrame:
    """Distinct ``customers`` per ``by``, over whatever rows of :func:`buyer_bitmaps` are given."""
    merged = bitmaps.groupBy(*by, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
    return merged.groupBy(*by).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("customers"))


def distinct_customer_cube(bitmaps: DataFrame) -> DataFrame:
    """Distinct customers for every combination of state, month and category, and all their totals."""
    levels = [c for k in range(len(DIMENSIONS), 0, -1) for c in combinations(DIMENSIONS, k)]
    types = {f.name: f.dataType for f in bitmaps.schema}
    level = F.explode(
        F.array(*[
            F.struct(F.lit("+".join(by)).alias("level"), *[(F.col(c) if c in by else F.lit(None).cast(types[c])).alias(c) for c in DIMENSIONS])
            for by in levels
        ])
    )
    cells = bitmaps.select(level.alias("at"), "bucket", "bitmap").select("at.*", "bucket", "bitmap")
    whole = count_persons(bitmaps).select(F.lit("all").alias("level"), *[F.lit(None).cast(types[c]).alias(c) for c in DIMENSIONS], "customers")
    return count_persons(cells, "level", *DIMENSIONS).unionByName(whole)


def category_shared_customers(found: DataFrame) -> DataFrame:
    """For every two categories, about how many persons bought from both and from either.

    Each category's persons are reduced to one sketch of bounded size; pairs of
    sketches, not persons, are then compared.
    """
    sketches = found.select("person", "category_en").groupBy("category_en").agg(F.theta_sketch_agg("person", SKETCH_BITS).alias("persons"))
    # One row per category here.
    others = F.collect_list("category_en").over(Window.partitionBy())
    names = sketches.select(F.col("category_en").alias("category_a"), others.alias("all"))
    pairs = names.select("category_a", F.explode(F.filter("all", lambda c: c > F.col("category_a"))).alias("category_b"))
    first, second = (sketches.select(F.col("category_en").alias(f"category_{x}"), F.col("persons").alias(x)) for x in "ab")
    return pairs.join(first, "category_a").join(second, "category_b").select(
        "category_a",
        "category_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_approx"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS)).alias("either_approx"),
    )


# Reference SQL (DuckDB) over the raw tables.
_BUYERS_SQL = FACT_SQL + """, buyers AS (
    SELECT DISTINCT c.customer_unique_id AS person, c.state, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month, p.category_en
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id JOIN stg_customers c ON o.customer_id = c.customer_id
    JOIN stg_products p ON i.product_id = p.product_id
    WHERE c.customer_unique_id IS NOT NULL AND o.status NOT IN ('canceled', 'unavailable')
)"""

DISTINCT_CUSTOMER_CUBE_SQL = _BUYERS_SQL + """
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                                 CASE WHEN grouping(category_en) = 0 THEN 'category_en' END), ''), 'all') AS level,
       state, month, category_en, count(DISTINCT person) AS customers
FROM buyers GROUP BY CUBE (state, month, category_en)"""

# The exact numbers that the estimates stand for.
CATEGORY_SHARED_CUSTOMERS_SQL = _BUYERS_SQL + """, sold AS (SELECT DISTINCT person, category_en FROM buyers),
sizes AS (SELECT category_en, count(*) AS n FROM sold GROUP BY category_en),
shared AS (
    SELECT a.category_en AS category_a, b.category_en AS category_b, count(*) AS n
    FROM sold a JOIN sold b ON a.person = b.person AND a.category_en < b.category_en GROUP BY 1, 2
)
SELECT a.category_en AS category_a, b.category_en AS category_b, coalesce(s.n, 0) AS shared, a.n + b.n - coalesce(s.n, 0) AS either
FROM sizes a JOIN sizes b ON a.category_en < b.category_en
LEFT JOIN shared s ON s.category_a = a.category_en AND s.category_b = b.category_en"""
