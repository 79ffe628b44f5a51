"""Delivery, approval and review-timing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.aggregates import rounded_mean
from souk.functions.scalars import calendar_days, month_start, pct
from souk.functions.sql import pct_sql, rounded_mean_sql
from souk.operators.filters import is_live
from souk.plans.marts import FACT_SQL

# Nearest-rank percentiles reported by the percentile tables.
PERCENTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
# Rank error allowed for the approximate quantiles, as a fraction of rows.
QUANTILE_ACCURACY = 10_000


def delivery_promise_slack(fact: DataFrame, share: int = 95) -> DataFrame:
    """Days by which each state's promised dates can move so that ``share`` percent are kept.

    Deliveries are counted per state and whole days to spare first; the shares
    are running sums over these few rows.  Negative days mean later promises.
    """
    spare = F.floor(F.timestamp_diff("MICROSECOND", F.col("delivered_at"), F.col("estimated_at")) / 86_400_000_000).cast("int")
    known = fact.where("delivered_at IS NOT NULL AND estimated_at IS NOT NULL")
    days = known.groupBy("state", spare.alias("days")).agg(F.count(F.lit(1)).alias("n"))
    state = Window.partitionBy("state")
    days = days.withColumn("all", F.sum("n").over(state)).withColumn("kept", F.sum("n").over(state.orderBy(F.desc("days"))))
    # The largest number of days comes with the smallest share.
    enough = F.max(F.when(F.col("kept") * 100 >= F.col("all") * share, F.struct("days", "kept"))).alias("best")
    best = days.groupBy("state").agg(F.sum("n").alias("deliveries"), F.sum(F.when(F.col("days") >= 0, F.col("n")).otherwise(0)).alias("on_time"), enough)
    return best.select(
        "state", "deliveries", pct("on_time", "deliveries").alias("on_time_pct"), F.col("best.days").alias("slack_days"),
        pct("best.kept", "deliveries").alias("new_on_time_pct"),
    )


def timeline_anomalies() -> tuple:
    """Lifecycle checks over the cleaned orders: name and condition."""
    return (
        ("approved_before_purchase", F.col("approved_at") < F.col("purchased_at")),
        ("carrier_before_approval", F.col("carrier_at") < F.col("approved_at")),
        ("delivered_before_purchase", F.col("delivered_at") < F.col("purchased_at")),
        ("delivered_before_carrier", F.col("delivered_at") < F.col("carrier_at")),
        ("delivered_without_status", F.col("delivered_at").isNotNull() & (F.col("status") != "delivered")),
        ("delivered_status_without_time", (F.col("status") == "delivered") & F.col("delivered_at").isNull()),
        ("estimate_before_purchase", F.col("estimated_at") < F.col("purchased_at")),
    )


def nearest_rank(col: str, p: float) -> F.Column:
    """Smallest value ``v`` with at least ``p`` of the group's values ``<= v``."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


def seconds_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def delivery_performance_by_state_month(fact: DataFrame) -> DataFrame:
    """On-time share, lateness and delivery days per state and purchase month."""
    return (
        fact.where(F.col("delivered_at").isNotNull())
        .groupBy("state", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count_if(~F.col("on_time")).alias("late"),
            pct(F.count_if(F.col("on_time")), F.count(F.lit(1))).alias("on_time_pct"),
            rounded_mean("delivery_days", 1, scale=0).cast("decimal(38,1)").alias("avg_delivery_days"),
            F.max("delivery_days").alias("max_delivery_days"),
        )
    )


def late_delivery_review_impact(fact: DataFrame) -> DataFrame:
    """Review scores by how many days after the estimate the order arrived."""
    days_late = calendar_days("delivered_at", "estimated_at")
    bucket = (
        F.when(F.col("delivered_at").isNull(), "not_delivered")
        .when(F.col("estimated_at").isNull(), "no_estimate")
        .when(F.col("on_time"), "on_time")
        .when(days_late <= 0, "late_0")
        .when(days_late <= 3, "late_1_3")
        .when(days_late <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    return (
        fact.where(F.col("review_score").isNotNull())
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean("review_score", 2, scale=0).alias("avg_review_score"),
            pct(F.count_if(F.col("review_score") <= 2), F.count(F.lit(1))).alias("low_score_pct"),
        )
    )


def seller_handoff_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    """How often each seller hands units to the carrier after the shipping limit."""
    joined = (
        items.where(F.col("ship_by").isNotNull())
        .select("order_id", "seller_id", "ship_by")
        .join(orders.where(F.col("carrier_at").isNotNull()).select("order_id", "carrier_at"), "order_id")
    )
    late = F.col("carrier_at") > F.col("ship_by")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("handed_units"),
        F.count_if(late).alias("late_units"),
        pct(F.count_if(late), F.count(F.lit(1))).alias("late_pct"),
        F.max(F.when(late, F.timestamp_diff("HOUR", F.col("ship_by"), F.col("carrier_at")))).alias(
            "max_delay_hours"
        ),
    )


def approval_lag_percentiles(orders: DataFrame) -> DataFrame:
    """Exact percentiles of seconds from purchase to approval, per purchase month."""
    lags = orders.where(F.col("purchased_at").isNotNull() & F.col("approved_at").isNotNull()).select(
        month_start("purchased_at").alias("month"), seconds_between("purchased_at", "approved_at").alias("lag")
    )
    return lags.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        *[nearest_rank("lag", p).cast("bigint").alias(f"{name}_seconds") for name, p in PERCENTILES],
        F.max("lag").alias("max_seconds"),
    )


def delivery_days_percentiles_by_state(fact: DataFrame) -> DataFrame:
    """Exact delivery-day percentiles and mean per state."""
    return (
        fact.where(F.col("delivery_days").isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            *[nearest_rank("delivery_days", p).cast("int").alias(f"{name}_days") for name, p in PERCENTILES],
            rounded_mean("delivery_days", 2, scale=0).alias("mean_days"),
        )
    )


def approx_delivery_days_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Delivery-day quantiles per state from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and task, so a
    state holding a third of all rows costs no more memory than a small one;
    its rank error is at most ``1 / accuracy`` of the group's rows.
    """
    probs = F.array(*[F.lit(p) for _, p in PERCENTILES])
    return (
        fact.where(F.col("delivery_days").isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.percentile_approx("delivery_days", probs, accuracy).alias("_q"),
        )
        .select(
            "state",
            "deliveries",
            *[F.col("_q")[i].cast("int").alias(f"{name}_days") for i, (name, _) in enumerate(PERCENTILES)],
        )
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Answer delay in hours and unanswered count per review score."""
    hours = seconds_between("created_at", "answered_at").cast("double") / 3600.0
    return (
        reviews.withColumn("_hours", hours)
        .groupBy("score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("answered_at").isNull()).alias("unanswered"),
            F.avg("_hours").alias("avg_response_hours"),
            F.max("_hours").alias("max_response_hours"),
        )
    )


def purchase_weekday_hour_matrix(orders: DataFrame) -> DataFrame:
    """Order counts by weekday (1 Monday to 7 Sunday) and hour of purchase."""
    return (
        orders.where(F.col("purchased_at").isNotNull())
        .groupBy(
            (F.weekday("purchased_at") + 1).cast("int").alias("weekday"),
            F.hour("purchased_at").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_live("status")).alias("live_orders"))
    )


def order_timeline_anomalies(orders: DataFrame) -> DataFrame:
    """Rows of the cleaned orders showing each lifecycle anomaly (0 when none).

    A comparison with a NULL side (a missing time or status) does not count.
    """
    checks = timeline_anomalies()
    counts = orders.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks])
    pairs = [F.struct(F.lit(name).alias("anomaly"), F.col(name).alias("order_rows")) for name, _ in checks]
    return counts.select(F.explode(F.array(*pairs)).alias("a")).select("a.*")


# Reference SQL (DuckDB) over the raw tables.
def _nearest_rank_sql(col: str, pct: int) -> str:
    """Value at 1-based position ceil(pct% of n) of the sorted non-NULL values."""
    return f"list_sort(list({col}))[CAST((count({col}) * {pct} + 99) // 100 AS INTEGER)]"


def _seconds_sql(start: str, end: str) -> str:
    return f"(epoch({end}) - epoch({start}))"


DELIVERY_PERFORMANCE_BY_STATE_MONTH_SQL = FACT_SQL + f"""
SELECT state, purchase_month, count(*) AS delivered, count(*) FILTER (WHERE NOT on_time) AS late,
       {pct_sql("count(*) FILTER (WHERE on_time)", "count(*)")} AS on_time_pct,
       {rounded_mean_sql("delivery_days", 1, scale=0)} AS avg_delivery_days,
       max(delivery_days) AS max_delivery_days
FROM order_fact WHERE delivered_at IS NOT NULL GROUP BY state, purchase_month"""

LATE_DELIVERY_REVIEW_IMPACT_SQL = FACT_SQL + f""", bucketed AS (
    SELECT review_score,
           CASE WHEN delivered_at IS NULL THEN 'not_delivered'
                WHEN estimated_at IS NULL THEN 'no_estimate'
                WHEN on_time THEN 'on_time'
                WHEN date_diff('day', CAST(estimated_at AS DATE), CAST(delivered_at AS DATE)) <= 0 THEN 'late_0'
                WHEN date_diff('day', CAST(estimated_at AS DATE), CAST(delivered_at AS DATE)) <= 3 THEN 'late_1_3'
                WHEN date_diff('day', CAST(estimated_at AS DATE), CAST(delivered_at AS DATE)) <= 7 THEN 'late_4_7'
                ELSE 'late_8_plus' END AS bucket
    FROM order_fact WHERE review_score IS NOT NULL
)
SELECT bucket, count(*) AS orders, {rounded_mean_sql("review_score", 2, scale=0)} AS avg_review_score,
       {pct_sql("count(*) FILTER (WHERE review_score <= 2)", "count(*)")} AS low_score_pct
FROM bucketed GROUP BY bucket"""

SELLER_HANDOFF_DELAYS_SQL = FACT_SQL + f"""
SELECT s.seller_id, count(*) AS handed_units, count(*) FILTER (WHERE o.carrier_at > s.ship_by) AS late_units,
       {pct_sql("count(*) FILTER (WHERE o.carrier_at > s.ship_by)", "count(*)")} AS late_pct,
       CAST(max(CASE WHEN o.carrier_at > s.ship_by THEN floor({_seconds_sql("s.ship_by", "o.carrier_at")} / 3600) END) AS BIGINT) AS max_delay_hours
FROM stg_order_items s JOIN stg_orders o ON s.order_id = o.order_id
WHERE o.carrier_at IS NOT NULL AND s.ship_by IS NOT NULL
GROUP BY s.seller_id"""

APPROVAL_LAG_PERCENTILES_SQL = FACT_SQL + f""", lags AS (
    SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month,
           CAST({_seconds_sql("purchased_at", "approved_at")} AS BIGINT) AS lag
    FROM stg_orders WHERE purchased_at IS NOT NULL AND approved_at IS NOT NULL
)
SELECT month, count(*) AS orders,
       {_nearest_rank_sql("lag", 50)} AS p50_seconds, {_nearest_rank_sql("lag", 90)} AS p90_seconds,
       {_nearest_rank_sql("lag", 99)} AS p99_seconds, max(lag) AS max_seconds
FROM lags GROUP BY month"""

DELIVERY_DAYS_PERCENTILES_BY_STATE_SQL = FACT_SQL + f"""
SELECT state, count(*) AS deliveries,
       {_nearest_rank_sql("delivery_days", 50)} AS p50_days, {_nearest_rank_sql("delivery_days", 90)} AS p90_days,
       {_nearest_rank_sql("delivery_days", 99)} AS p99_days,
       {rounded_mean_sql("delivery_days", 2, scale=0)} AS mean_days
FROM order_fact WHERE delivery_days IS NOT NULL GROUP BY state"""

REVIEW_RESPONSE_TIMES_SQL = FACT_SQL + f"""
SELECT score, count(*) AS reviews, count(*) FILTER (WHERE answered_at IS NULL) AS unanswered,
       avg({_seconds_sql("created_at", "answered_at")} / 3600.0) AS avg_response_hours,
       max({_seconds_sql("created_at", "answered_at")} / 3600.0) AS max_response_hours
FROM stg_reviews GROUP BY score"""

PURCHASE_WEEKDAY_HOUR_MATRIX_SQL = FACT_SQL + """
SELECT CAST(isodow(purchased_at) AS INTEGER) AS weekday, CAST(hour(purchased_at) AS INTEGER) AS hour,
       count(*) AS orders, count(*) FILTER (WHERE status NOT IN ('canceled', 'unavailable')) AS live_orders
FROM stg_orders WHERE purchased_at IS NOT NULL GROUP BY 1, 2"""

ORDER_TIMELINE_ANOMALIES_SQL = FACT_SQL + """
SELECT anomaly, order_rows FROM (
    SELECT count(*) FILTER (WHERE approved_at < purchased_at) AS approved_before_purchase,
           count(*) FILTER (WHERE carrier_at < approved_at) AS carrier_before_approval,
           count(*) FILTER (WHERE delivered_at < purchased_at) AS delivered_before_purchase,
           count(*) FILTER (WHERE delivered_at < carrier_at) AS delivered_before_carrier,
           count(*) FILTER (WHERE delivered_at IS NOT NULL AND status <> 'delivered') AS delivered_without_status,
           count(*) FILTER (WHERE status = 'delivered' AND delivered_at IS NULL) AS delivered_status_without_time,
           count(*) FILTER (WHERE estimated_at < purchased_at) AS estimate_before_purchase
    FROM stg_orders
) UNPIVOT (order_rows FOR anomaly IN (approved_before_purchase, carrier_before_approval, delivered_before_purchase,
    delivered_before_carrier, delivered_without_status, delivered_status_without_time, estimate_before_purchase))"""

DELIVERY_PROMISE_SLACK_SQL = FACT_SQL + f""", spare AS (
    SELECT state, CAST(floor((epoch_us(estimated_at) - epoch_us(delivered_at)) / 86400000000) AS INTEGER) AS days
    FROM order_fact WHERE delivered_at IS NOT NULL AND estimated_at IS NOT NULL
), kept AS (
    SELECT a.state, a.days, count(*) FILTER (WHERE b.days >= a.days) AS kept, count(*) AS deliveries, count(*) FILTER (WHERE b.days >= 0) AS on_time
    FROM (SELECT DISTINCT state, days FROM spare) a JOIN spare b ON a.state IS NOT DISTINCT FROM b.state GROUP BY 1, 2
)
SELECT state, deliveries, {pct_sql("on_time", "deliveries")} AS on_time_pct, days AS slack_days, {pct_sql("kept", "deliveries")} AS new_on_time_pct
FROM kept k WHERE days = (SELECT max(days) FROM kept b WHERE k.state IS NOT DISTINCT FROM b.state AND 100 * b.kept >= 95 * b.deliveries)"""
