"""What a product sold for before: an as-of join of sales with earlier sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.filters import is_live
from souk.operators.sequences import scan_by_key
from souk.plans.marts import FACT_SQL


def item_previous_price(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each unit sold with the price of the product's last sale before.

    Sales at one moment count as one, with the highest price, and never precede
    each other.  These moments, not the units, are scanned in time order; a
    best-selling product is spread over many tasks.
    """
    live = orders.where(is_live("status") & F.col("purchased_at").isNotNull()).select("order_id", "purchased_at")
    sold = items.select("order_id", "item_seq", "product_id", "price").join(live, "order_id")
    moments = sold.groupBy("product_id", "purchased_at").agg(F.max("price").alias("price"))
    before = scan_by_key(moments, "product_id", [F.col("purchased_at")], lag_cols=["purchased_at", "price"]).select(
        "product_id", "purchased_at", F.col("prev_purchased_at").alias("previous_at"), F.col("prev_price").alias("previous_price")
    )
    return sold.join(before, ["product_id", "purchased_at"]).select(
        "order_id", "item_seq", "product_id", "purchased_at", "price", "previous_at", "previous_price",
        (F.col("price") - F.col("previous_price")).alias("price_change"),
    )


# Reference SQL (DuckDB) over the raw tables.
ITEM_PREVIOUS_PRICE_SQL = FACT_SQL + """, sold AS (
    SELECT i.order_id, i.item_seq, i.product_id, o.purchased_at, i.price
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    WHERE o.purchased_at IS NOT NULL AND o.status NOT IN ('canceled', 'unavailable')
), moments AS (
    SELECT product_id, purchased_at, max(price) AS price FROM sold GROUP BY product_id, purchased_at
), latest AS (
    SELECT a.product_id, a.purchased_at, max(b.purchased_at) AS previous_at
    FROM moments a JOIN moments b ON a.product_id = b.product_id AND b.purchased_at < a.purchased_at GROUP BY 1, 2
)
SELECT s.*, l.previous_at, m.price AS previous_price, CAST(s.price - m.price AS DECIMAL(11,2)) AS price_change
FROM sold s LEFT JOIN latest l ON s.product_id = l.product_id AND s.purchased_at = l.purchased_at
LEFT JOIN moments m ON m.product_id = l.product_id AND m.purchased_at = l.previous_at"""
