"""Person-level reports: cohorts, RFM, lifetime totals, sessions, addresses.

A person is a ``customer_unique_id``; one person owns many customer records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.aggregates import rounded_mean
from souk.functions.scalars import calendar_days, pct
from souk.functions.sql import pct_sql, rounded_mean_sql
from souk.operators.filters import is_live
from souk.operators.ranking import percent_rank_bucket, rows_before
from souk.operators.sequences import scan_by_key
from souk.plans.marts import FACT_SQL
from souk.plans.staging import STAGING_SQL
from souk.sources.catalog import computed_once

# Gap between two orders of one person that still belongs to one session.
SESSION_GAP = "30 minutes"
# Repeat-purchase gap buckets: name and largest gap in days (None: no limit).
GAP_BUCKETS = (
    ("same_day", 0),
    ("1_7", 7),
    ("8_30", 30),
    ("31_90", 90),
    ("91_365", 365),
    ("over_365", None),
)
RFM_BUCKETS = 5


def _persons(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_unique_id").isNotNull())


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Persons of each first-purchase month active in each later month.

    The fact is first reduced to distinct (person, month) pairs, a partial
    aggregate, so the per-person window only ever sees one row per month.
    """
    active = (
        _persons(fact)
        .where(F.col("purchase_month").isNotNull())
        .select("customer_unique_id", F.col("purchase_month").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id"))
    ).withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
    counts = with_cohort.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


# RFM measures: name, score column and whether a lower value is better.
RFM_MEASURES = (("recency_days", "r_score", True), ("frequency", "f_score", False), ("monetary", "m_score", False))


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Recency, frequency and money per person, each scored 1 to 5 by rank.

    Rank 1 is the best person (latest, most frequent, highest value), so a
    score of 1 marks the top fifth.  The three measures are unpivoted into
    one sort key (measure index, NULL last, value with best first) and
    ranked in a single range-partitioned pass: within a measure, rank - 1 is
    the rows before it minus the persons of earlier measures.  No window
    spans all persons.
    """
    live = _persons(fact).where(is_live("status"))
    per_person = computed_once(
        live.groupBy("customer_unique_id").agg(
            F.max(F.col("purchased_at").cast("date")).alias("_last"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("total_value").cast("decimal(38,2)").alias("monetary"),
        )
    )
    latest = per_person.agg(F.max("_last").alias("d")).first()["d"]
    measures = per_person.select(
        "customer_unique_id",
        F.datediff(F.lit(latest), F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    keys = []
    for i, (name, score, lower_better) in enumerate(RFM_MEASURES):
        value = (F.col(name) if lower_better else -F.col(name)).cast("decimal(38,2)")
        keys.append(
            F.struct(
                F.lit(score).alias("score"),
                F.struct(F.lit(i).alias("m"), value.isNull().alias("n"), value.alias("v")).alias("k"),
            )
        )
    keyed = measures.select("customer_unique_id", F.explode(F.array(*keys)).alias("e")).select(
        "customer_unique_id", "e.score", "e.k"
    )
    ranked = rows_before(keyed, "k").select(
        "customer_unique_id",
        "score",
        (F.col("_before") - F.col("k.m") * (F.col("_total") / len(RFM_MEASURES)).cast("bigint")).alias("_rank0"),
        (F.col("_total") / len(RFM_MEASURES)).cast("bigint").alias("_persons"),
    ).withColumn("bucket", percent_rank_bucket("_rank0", "_persons", RFM_BUCKETS))
    scores = ranked.groupBy("customer_unique_id").agg(
        *[F.max(F.when(F.col("score") == score, F.col("bucket"))).alias(score) for _, score, _ in RFM_MEASURES]
    )
    return measures.join(scores, "customer_unique_id").select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "rfm_code"
        ),
    )


def customer_lifetime_summary(fact: DataFrame) -> DataFrame:
    """Lifetime orders, dates, value, payments, states and score per person."""
    return _persons(fact).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("purchased_at").alias("first_purchase_at"),
        F.max("purchased_at").alias("last_purchase_at"),
        F.coalesce(F.sum(F.when(is_live("status"), F.col("total_value"))), F.lit(0))
        .cast("decimal(38,2)")
        .alias("live_value"),
        F.sum("total_paid").cast("decimal(38,2)").alias("total_paid"),
        F.count_distinct("state").alias("states"),
        rounded_mean("review_score", 2, scale=0).alias("avg_review_score"),
    )


def repeat_purchase_intervals(fact: DataFrame) -> DataFrame:
    """Days between a person's consecutive orders, in buckets.

    The previous order of each person comes from a range-partitioned scan,
    so a person with a huge share of all orders is split across tasks.
    """
    orders = _persons(fact).groupBy("customer_unique_id", "order_id").agg(
        F.min("purchased_at").alias("purchased_at")
    )
    order = [F.col("purchased_at").asc_nulls_last(), F.col("order_id").asc()]
    with_prev = scan_by_key(orders, "customer_unique_id", order, lag_cols=["purchased_at"])
    gaps = with_prev.withColumn("gap", calendar_days(F.col("purchased_at"), F.col("prev_purchased_at"))).where(
        F.col("gap").isNotNull()
    )
    bucket = None
    for name, limit in GAP_BUCKETS:
        cond = F.col("gap") <= limit if limit is not None else F.lit(True)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    return (
        gaps.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("gaps"), F.count_distinct("customer_unique_id").alias("persons"))
    )


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders with their person and address; every customer match counts."""
    return orders.join(
        customers.select("customer_id", "customer_unique_id", "zip_prefix", "city", "state"), "customer_id"
    ).where(F.col("customer_unique_id").isNotNull() & F.col("purchased_at").isNotNull())


def purchase_sessions(orders: DataFrame, customers: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Each person's orders grouped into sessions split by more than ``gap`` of quiet.

    A row more than ``gap`` after the previous one starts a new session; a
    gap of exactly ``gap`` joins.  Sessions are numbered by a running count
    of session starts per person; both the previous time and the running
    count come from range-partitioned scans, so no person is held by one
    task, and the sessions are then an ordinary aggregate.
    """
    rows = person_orders(orders, customers).select("customer_unique_id", "order_id", "purchased_at")
    order = [F.col("purchased_at").asc(), F.col("order_id").asc()]
    with_prev = scan_by_key(rows, "customer_unique_id", order, lag_cols=["purchased_at"])
    prev = F.col("prev_purchased_at")
    starts = with_prev.withColumn(
        "_start", F.when(prev.isNull() | (F.col("purchased_at") > prev + F.expr(f"INTERVAL {gap}")), 1).otherwise(0)
    )
    # Exact repeats tie; the one that opens the session must be counted first.
    numbered = scan_by_key(starts, "customer_unique_id", [*order, F.col("_start").desc()], sum_cols=["_start"])
    return (
        numbered.groupBy("customer_unique_id", F.col("cum__start").alias("_session"))
        .agg(
            F.min("purchased_at").alias("session_start"),
            F.max("purchased_at").alias("session_end"),
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("order_id").alias("distinct_orders"),
        )
        .drop("_session")
    )


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Versions of each person's address with validity intervals, from their orders.

    Change flags, version numbers and the next version's start all come
    from range-partitioned scans, so a person with a huge share of all
    orders is split across tasks.
    """
    rows = person_orders(orders, customers).select(
        "customer_unique_id", "order_id", "purchased_at", "zip_prefix", "city", "state"
    ).withColumn("_address", F.struct("zip_prefix", "city", "state"))
    order = [F.col(c).asc_nulls_first() for c in ("purchased_at", "order_id", "zip_prefix", "city", "state")]
    with_prev = scan_by_key(rows, "customer_unique_id", order, lag_cols=["_address"])
    changed = F.col("prev__address").isNull() | ~F.col("prev__address").eqNullSafe(F.col("_address"))
    flagged = with_prev.withColumn("_new", F.when(changed, 1).otherwise(0))
    versioned = scan_by_key(flagged, "customer_unique_id", order, sum_cols=["_new"])
    versions = versioned.where(F.col("_new") == 1).select(
        "customer_unique_id",
        F.col("cum__new").cast("int").alias("version"),
        "zip_prefix",
        "city",
        "state",
        F.col("purchased_at").alias("valid_from"),
    )
    with_next = scan_by_key(versions, "customer_unique_id", [F.col("version").desc()], lag_cols=["valid_from", "version"])
    return with_next.select(
        "customer_unique_id",
        "version",
        "zip_prefix",
        "city",
        "state",
        "valid_from",
        F.col("prev_valid_from").alias("valid_to"),
        F.col("prev_version").isNull().alias("is_current"),
    )


def customer_address_changes(customers: DataFrame) -> DataFrame:
    """Persons whose customer records carry more than one address."""
    return (
        customers.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct("zip_prefix", "state", "city")).alias("addresses"),
            F.count_distinct("state").alias("states"),
            F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        )
        .where(F.col("addresses") >= 2)
    )


def first_purchase_category(fact: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """New persons per English category of their first purchased item."""
    candidates = (
        _persons(fact)
        .select("order_id", "customer_unique_id", "purchased_at")
        .join(items.select("order_id", "item_seq", "product_id"), "order_id")
        .join(products.select("product_id", "category_en"), "product_id")
    )
    first = candidates.groupBy("customer_unique_id").agg(
        F.min(
            F.struct(
                F.col("purchased_at").isNull(),
                F.col("purchased_at"),
                F.col("item_seq").isNull(),
                F.col("item_seq"),
                F.col("order_id"),
                F.col("product_id"),
                F.col("category_en").alias("category_en"),
            )
        ).alias("_first")
    )
    return first.groupBy(F.col("_first.category_en").alias("category_en")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


# Reference SQL (DuckDB) over the raw tables.
_PERSONS = "customer_unique_id IS NOT NULL"


def _score_sql(rank: str) -> str:
    return f"CAST(CASE WHEN n <= 1 THEN 1 ELSE least({RFM_BUCKETS}, 1 + ({RFM_BUCKETS} * ({rank} - 1)) // (n - 1)) END AS INTEGER)"


COHORT_RETENTION_SQL = FACT_SQL + f""", pm AS (
    SELECT DISTINCT customer_unique_id, purchase_month AS month FROM order_fact
    WHERE {_PERSONS} AND purchase_month IS NOT NULL
), c AS (
    SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM pm
), g AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
           count(*) AS active_customers
    FROM c GROUP BY 1, 2
), s AS (
    SELECT *, max(CASE WHEN month_offset = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size FROM g
)
SELECT cohort_month, month_offset, cohort_size, active_customers,
       {pct_sql("active_customers", "cohort_size")} AS retention_pct
FROM s"""

RFM_SCORES_SQL = FACT_SQL + f""", live AS (
    SELECT * FROM order_fact WHERE status NOT IN ('canceled', 'unavailable') AND {_PERSONS}
), pp AS (
    SELECT customer_unique_id, max(CAST(purchased_at AS DATE)) AS last, count(DISTINCT order_id) AS frequency,
           CAST(sum(total_value) AS DECIMAL(38,2)) AS monetary
    FROM live GROUP BY customer_unique_id
), m AS (
    SELECT pp.*, CAST(date_diff('day', last, (SELECT max(CAST(purchased_at AS DATE)) FROM live)) AS INTEGER) AS recency_days
    FROM pp
), r AS (
    SELECT *, rank() OVER (ORDER BY recency_days ASC NULLS LAST) AS rr, rank() OVER (ORDER BY frequency DESC) AS fr,
           rank() OVER (ORDER BY monetary DESC) AS mr, count(*) OVER () AS n
    FROM m
), s AS (
    SELECT customer_unique_id, recency_days, frequency, monetary,
           {_score_sql("rr")} AS r_score, {_score_sql("fr")} AS f_score, {_score_sql("mr")} AS m_score
    FROM r
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s"""

CUSTOMER_LIFETIME_SUMMARY_SQL = FACT_SQL + f"""
SELECT customer_unique_id, count(DISTINCT order_id) AS orders, min(purchased_at) AS first_purchase_at,
       max(purchased_at) AS last_purchase_at,
       CAST(coalesce(sum(total_value) FILTER (WHERE status NOT IN ('canceled', 'unavailable')), 0) AS DECIMAL(38,2)) AS live_value,
       CAST(sum(total_paid) AS DECIMAL(38,2)) AS total_paid, count(DISTINCT state) AS states,
       {rounded_mean_sql("review_score", 2, scale=0)} AS avg_review_score
FROM order_fact WHERE {_PERSONS} GROUP BY customer_unique_id"""

REPEAT_PURCHASE_INTERVALS_SQL = FACT_SQL + f""", o AS (
    SELECT customer_unique_id, order_id, min(purchased_at) AS purchased_at FROM order_fact
    WHERE {_PERSONS} GROUP BY customer_unique_id, order_id
), gaps AS (
    SELECT customer_unique_id,
           date_diff('day', CAST(lag(purchased_at) OVER (PARTITION BY customer_unique_id ORDER BY purchased_at NULLS LAST, order_id) AS DATE),
                     CAST(purchased_at AS DATE)) AS gap
    FROM o
)
SELECT CASE WHEN gap <= 0 THEN 'same_day' WHEN gap <= 7 THEN '1_7' WHEN gap <= 30 THEN '8_30'
            WHEN gap <= 90 THEN '31_90' WHEN gap <= 365 THEN '91_365' ELSE 'over_365' END AS bucket,
       count(*) AS gaps, count(DISTINCT customer_unique_id) AS persons
FROM gaps WHERE gap IS NOT NULL GROUP BY 1"""

_PERSON_ORDERS_SQL = """, po AS (
    SELECT o.*, c.customer_unique_id, c.zip_prefix, c.city, c.state
    FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
    WHERE c.customer_unique_id IS NOT NULL AND o.purchased_at IS NOT NULL
)"""

PURCHASE_SESSIONS_SQL = STAGING_SQL + _PERSON_ORDERS_SQL + f""", flagged AS (
    SELECT *, CASE WHEN lag(purchased_at) OVER w IS NULL
                     OR purchased_at > lag(purchased_at) OVER w + INTERVAL {SESSION_GAP} THEN 1 ELSE 0 END AS new_session
    FROM po WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchased_at)
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY customer_unique_id ORDER BY purchased_at
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT customer_unique_id, min(purchased_at) AS session_start, max(purchased_at) AS session_end,
       count(*) AS orders, count(DISTINCT order_id) AS distinct_orders
FROM numbered GROUP BY customer_unique_id, session"""

CUSTOMER_ADDRESS_HISTORY_SQL = STAGING_SQL + _PERSON_ORDERS_SQL + """, flagged AS (
    SELECT *, CASE WHEN row_number() OVER w = 1
                     OR (zip_prefix, city, state) IS DISTINCT FROM lag((zip_prefix, city, state)) OVER w
                   THEN 1 ELSE 0 END AS new_version
    FROM po
    WINDOW w AS (PARTITION BY customer_unique_id
                 ORDER BY purchased_at NULLS FIRST, order_id NULLS FIRST, zip_prefix NULLS FIRST, city NULLS FIRST, state NULLS FIRST)
), versioned AS (
    SELECT *, CAST(sum(new_version) OVER (PARTITION BY customer_unique_id
              ORDER BY purchased_at NULLS FIRST, order_id NULLS FIRST, zip_prefix NULLS FIRST, city NULLS FIRST, state NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version
    FROM flagged
), starts AS (
    SELECT customer_unique_id, version, zip_prefix, city, state, purchased_at AS valid_from
    FROM versioned WHERE new_version = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY customer_unique_id ORDER BY version) IS NULL AS is_current
FROM starts"""

CUSTOMER_ADDRESS_CHANGES_SQL = STAGING_SQL + """
SELECT customer_unique_id, count(*) AS records,
       count(DISTINCT struct_pack(z := zip_prefix, s := state, c := city)) AS addresses,
       count(DISTINCT state) AS states, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM stg_customers WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
HAVING count(DISTINCT struct_pack(z := zip_prefix, s := state, c := city)) >= 2"""

FIRST_PURCHASE_CATEGORY_SQL = FACT_SQL + f""", candidates AS (
    SELECT f.customer_unique_id, p.category_en,
           row_number() OVER (PARTITION BY f.customer_unique_id
                              ORDER BY f.purchased_at NULLS LAST, s.item_seq NULLS LAST, f.order_id, s.product_id, p.category_en) AS rn
    FROM order_fact f
    JOIN stg_order_items s ON f.order_id = s.order_id
    JOIN stg_products p ON s.product_id = p.product_id
    WHERE f.{_PERSONS}
)
SELECT category_en, count(*) AS new_customers FROM candidates WHERE rn = 1 GROUP BY category_en"""
