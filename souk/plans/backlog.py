"""Orders and hand-offs that wait: the daily backlog and lateness month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.scalars import month_start, pct
from souk.functions.sql import pct_sql
from souk.operators.filters import is_live
from souk.operators.sequences import scan_by_key
from souk.plans.incremental import ORDER_TIMESTAMPS, current_orders
from souk.plans.marts import FACT_SQL


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Orders awaiting the carrier, on their way and overdue at the end of each day.

    Each order adds 1 on the day it enters a state and takes it away on the day
    it leaves; the windows run over these daily sums, one row a day.
    """
    dates = {name: F.col(f"{name}_at").cast("date") for name in ("purchased", "carrier", "delivered", "estimated")}
    known = current_orders(orders).where(is_live("status") & F.col("purchased_at").isNotNull())
    open_orders = known.where((F.col("status") != "delivered") | F.col("delivered_at").isNotNull()).select(
        *[d.alias(name) for name, d in dates.items()]
    )

    def moves(state: str, start: Column, end: Column) -> list[Column]:
        """Enter ``state`` at ``start`` and leave it at ``end``, if that comes later or never."""
        real = start.isNotNull() & (end.isNull() | (start < end))
        return [F.struct(F.when(real, day).alias("day"), F.lit(state).alias("state"), F.lit(n).alias("n")) for day, n in ((start, 1), (end, -1))]

    bought, carried, arrived, expected = (F.col(c) for c in ("purchased", "carrier", "delivered", "estimated"))
    events = [
        F.struct(bought.alias("day"), F.lit("purchased").alias("state"), F.lit(1).alias("n")),
        F.struct(arrived.alias("day"), F.lit("delivered").alias("state"), F.lit(1).alias("n")),
        *moves("awaiting_carrier", bought, F.least(carried, arrived)),
        *moves("in_transit", F.when(carried.isNotNull(), F.greatest(bought, carried)), arrived),
        *moves("overdue", F.when(expected.isNotNull(), F.greatest(bought, expected)), arrived),
    ]
    states = ["purchased", "delivered", "awaiting_carrier", "in_transit", "overdue"]
    daily = (
        open_orders.select(F.inline(F.array(*events)))
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(*[F.sum(F.when(F.col("state") == s, F.col("n"))).alias(s) for s in states])
    )
    span = open_orders.agg(F.min("purchased").alias("_first"), F.max("purchased").alias("_last")).where("_first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("_first", "_last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(daily, "day", "left").select("day", *[F.coalesce(s, F.lit(0)).cast("bigint").alias(s) for s in states])
    return filled.select("day", *states[:2], *[F.sum(s).over(so_far).alias(s) for s in states[2:]])


def seller_monthly_lateness(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Late hand-offs per seller and purchase month, next to the seller's earlier months."""
    handed = (
        items.where(F.col("ship_by").isNotNull())
        .select("order_id", "seller_id", "ship_by")
        .join(
            orders.where(F.col("carrier_at").isNotNull()).select("order_id", "carrier_at", month_start("purchased_at").alias("month")),
            "order_id",
        )
    )
    monthly = handed.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("handed_units"), F.count_if(F.col("carrier_at") > F.col("ship_by")).alias("late_units")
    )
    earlier = (
        Window.partitionBy("seller_id").orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    )
    record = pct(F.sum("late_units").over(earlier), F.sum("handed_units").over(earlier))
    return monthly.select(
        "seller_id",
        "month",
        "handed_units",
        "late_units",
        pct("late_units", "handed_units").alias("late_pct"),
        F.when(F.col("month").isNotNull(), record).alias("earlier_late_pct"),
    )


def seller_peak_open_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The most orders each seller had waiting for hand-over at once, and when first.

    An order opens when it is bought and closes when the carrier has it.  Both
    are changes to a running sum over the seller's moments, which is scanned in
    slices, so a seller with a tenth of all orders spans many tasks.
    """
    known = current_orders(orders).where(is_live("status") & F.col("purchased_at").isNotNull())
    known = known.where(~F.col("status").isin("shipped", "delivered") | F.col("carrier_at").isNotNull())
    sold = items.select("order_id", "seller_id").distinct().join(known.select("order_id", "purchased_at", "carrier_at"), "order_id")
    waits = F.col("carrier_at").isNull() | (F.col("carrier_at") > F.col("purchased_at"))
    opened = F.struct(F.col("purchased_at").alias("at"), F.when(waits, 1).otherwise(0).alias("open"), F.lit(1).alias("orders"))
    closed = F.struct(F.when(waits, F.col("carrier_at")).alias("at"), F.lit(-1).alias("open"), F.lit(0).alias("orders"))
    moments = (
        sold.select("seller_id", F.inline(F.array(opened, closed)))
        .where("at IS NOT NULL")
        .groupBy("seller_id", "at")
        .agg(F.sum("open").alias("open"), F.sum("orders").alias("orders"))
    )
    running = scan_by_key(moments, "seller_id", [F.col("at")], sum_cols=["open"])
    # The smallest pair is the highest number at its earliest moment.
    peak = F.min(F.struct((-F.col("cum_open")).alias("n"), F.col("at").alias("at"))).alias("peak")
    return running.groupBy("seller_id").agg(F.sum("orders").alias("orders"), peak).select(
        "seller_id", "orders", (-F.col("peak.n")).alias("peak_open"), F.when(F.col("peak.n") < 0, F.col("peak.at")).alias("peak_at")
    )


# Reference SQL (DuckDB) over the raw tables.
_VERSIONS_SQL = FACT_SQL + f""", versions AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        {" + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in ORDER_TIMESTAMPS)} DESC,
        {", ".join(f"{c} DESC NULLS LAST" for c in (*ORDER_TIMESTAMPS, "status", "customer_id"))}) AS version
    FROM stg_orders
)"""

DAILY_ORDER_BACKLOG_SQL = _VERSIONS_SQL + """, kept AS (
    SELECT CAST(purchased_at AS DATE) AS p, CAST(carrier_at AS DATE) AS c, CAST(delivered_at AS DATE) AS d, CAST(estimated_at AS DATE) AS e
    FROM versions
    WHERE version = 1 AND purchased_at IS NOT NULL AND status NOT IN ('canceled', 'unavailable')
      AND NOT (status = 'delivered' AND delivered_at IS NULL)
), days AS (
    SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM kept
)
SELECT day, count(*) FILTER (WHERE p = day) AS purchased, count(*) FILTER (WHERE d = day) AS delivered,
       count(*) FILTER (WHERE p <= day AND coalesce(d > day, TRUE) AND coalesce(c > day, TRUE)) AS awaiting_carrier,
       count(*) FILTER (WHERE p <= day AND coalesce(d > day, TRUE) AND c <= day) AS in_transit,
       count(*) FILTER (WHERE p <= day AND coalesce(d > day, TRUE) AND e <= day) AS overdue
FROM days, kept GROUP BY day"""

SELLER_PEAK_OPEN_ORDERS_SQL = _VERSIONS_SQL + """, kept AS (
    SELECT DISTINCT i.seller_id, v.order_id, v.purchased_at, v.carrier_at
    FROM versions v JOIN stg_order_items i ON v.order_id = i.order_id
    WHERE version = 1 AND purchased_at IS NOT NULL AND status NOT IN ('canceled', 'unavailable')
      AND NOT (status IN ('shipped', 'delivered') AND carrier_at IS NULL)
), counted AS (
    SELECT a.seller_id, a.purchased_at AS moment, count(DISTINCT b.order_id) AS n
    FROM (SELECT DISTINCT seller_id, purchased_at FROM kept) a
    LEFT JOIN kept b ON a.seller_id IS NOT DISTINCT FROM b.seller_id AND b.purchased_at <= a.purchased_at
         AND coalesce(b.carrier_at > a.purchased_at, TRUE)
    GROUP BY 1, 2
), peaks AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, moment) AS place FROM counted
)
SELECT p.seller_id, (SELECT count(*) FROM kept k WHERE k.seller_id IS NOT DISTINCT FROM p.seller_id) AS orders,
       p.n AS peak_open, CASE WHEN p.n > 0 THEN p.moment END AS peak_at
FROM peaks p WHERE place = 1"""

SELLER_MONTHLY_LATENESS_SQL = FACT_SQL + f""", monthly AS (
    SELECT s.seller_id, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month, count(*) AS handed_units,
           count(*) FILTER (WHERE o.carrier_at > s.ship_by) AS late_units
    FROM stg_order_items s JOIN stg_orders o ON s.order_id = o.order_id
    WHERE o.carrier_at IS NOT NULL AND s.ship_by IS NOT NULL GROUP BY 1, 2
), earlier AS (
    SELECT a.seller_id, a.month, sum(b.handed_units) AS handed, sum(b.late_units) AS late
    FROM monthly a JOIN monthly b ON a.seller_id IS NOT DISTINCT FROM b.seller_id AND b.month < a.month GROUP BY 1, 2
)
SELECT m.seller_id, m.month, handed_units, late_units, {pct_sql("late_units", "handed_units")} AS late_pct,
       {pct_sql("e.late", "e.handed")} AS earlier_late_pct
FROM monthly m LEFT JOIN earlier e ON m.seller_id IS NOT DISTINCT FROM e.seller_id AND m.month = e.month"""
