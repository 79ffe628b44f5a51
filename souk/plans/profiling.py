"""Profiles of the raw tables and of the defects the cleaning steps handle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.scalars import NUMBER_TYPE, normalize_code
from souk.operators.filters import UNDEFINED_PAYMENT, in_range
from souk.plans import staging as S
from souk.plans.staging import STAGING_SQL
from souk.sources.raw import RAW_COLUMNS

# Join keys profiled for hot values: table and column.
JOIN_KEYS = (
    ("customers", "customer_id"),
    ("customers", "customer_unique_id"),
    ("order_headers", "order_id"),
    ("order_headers", "customer_id"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
    ("payments", "order_id"),
    ("reviews", "order_id"),
)
HOT_KEYS_PER_COLUMN = 5

# Columns whose values must agree across the versions of one order.
ORDER_VERSION_COLUMNS = (
    "customer_id",
    "status",
    "purchased_at",
    "approved_at",
    "carrier_at",
    "delivered_at",
    "estimated_at",
)


def _stack(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_text_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """NULLs, blanks, distinct values, lengths and padding of every raw column.

    Every table is unpivoted to (table, column, value) rows and counted per
    distinct value first: a partial aggregate, so a value repeated across a
    third of a table collapses before the shuffle.  All column statistics
    then follow from one row per distinct value, for all tables in one job.
    The column list (table schemas only) is joined in so that an empty table
    still reports its columns.
    """
    spark = next(iter(raw.values())).sparkSession
    long = _stack(
        [
            df.select(
                F.lit(table).alias("table_name"),
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("v")) for c in df.columns])
                ).alias("e"),
            ).select("table_name", "e.column_name", "e.v")
            for table, df in raw.items()
        ]
    )
    per_value = long.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("v"), F.col("n")
    stats = per_value.groupBy("table_name", "column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.trim(v) == "", n).otherwise(0)).alias("blanks"),
        F.count(v).alias("distinct_values"),
        F.min(F.length(v)).cast("int").alias("min_length"),
        F.max(F.length(v)).cast("int").alias("max_length"),
        F.sum(F.when(v.rlike(r"^[ \t]|[ \t]\z"), n).otherwise(0)).alias("padded"),
    )
    # One row per column of the schemas: bounded by the tables' width.
    columns = spark.createDataFrame(
        [(t, c) for t, df in raw.items() for c in df.columns], "table_name string, column_name string"
    )
    return F.broadcast(columns).join(stats, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")],
        "min_length",
        "max_length",
        F.coalesce(F.col("padded"), F.lit(0)).cast("bigint").alias("padded"),
    )


def duplicate_raw_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per raw table; NULL equals NULL.

    Grouping by every column is a partial aggregate, so even a row repeated
    across a third of the table collapses map-side before the shuffle.
    """
    parts = []
    for table, df in raw.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.sum("_n").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(F.col("_n") >= 2).alias("repeated_groups"),
            ).select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                "distinct_rows",
                "repeated_groups",
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("surplus_rows"),
            )
        )
    return _stack(parts)


def key_skew_profile(raw: dict[str, DataFrame], top: int = HOT_KEYS_PER_COLUMN) -> DataFrame:
    """The most frequent values of each join key, with their share of rows.

    ``row_number() <= top`` keeps a running top-k per task before the shuffle.
    """
    counts = _stack(
        [
            raw[t]
            .where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(f"{t}.{c}").alias("column_ref"), "value", "rows")
            for t, c in JOIN_KEYS
        ]
    )
    totals = _stack(
        [raw[t].agg(F.count(c).alias("_total")).select(F.lit(f"{t}.{c}").alias("column_ref"), "_total") for t, c in JOIN_KEYS]
    )
    w = Window.partitionBy("column_ref").orderBy(F.col("rows").desc(), F.col("value").asc())
    hot = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    # One row per profiled column: a table of fixed, tiny size.
    return hot.join(F.broadcast(totals), "column_ref").select(
        "column_ref",
        F.col("rank").cast("int").alias("rank"),
        "value",
        "rows",
        (F.col("rows") / F.col("_total")).alias("share"),
    )


def review_id_reuse(reviews_raw: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders."""
    return (
        reviews_raw.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("review_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.array_sort(F.collect_set("order_id")).alias("order_ids"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("orders") >= 2)
    )


def conflicting_order_versions(orders: DataFrame) -> DataFrame:
    """Order ids whose distinct rows still number two or more."""
    versions = orders.distinct()

    def differs(c: str):
        # Distinct values with NULL counted as one value of its own.
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))) > 1

    grouped = versions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        *[differs(c).alias(f"_d_{c}") for c in ORDER_VERSION_COLUMNS],
    )
    names = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in sorted(ORDER_VERSION_COLUMNS)])
    return grouped.where(F.col("versions") >= 2).select(
        "order_id", "versions", "statuses", F.filter(names, lambda x: x.isNotNull()).alias("differing_columns")
    )


# Reasons a cleaning step rejects a raw row, in the order they are tested.
REJECT_REASONS = (
    "null_key",
    "null_price",
    "negative_price",
    "null_payment_type",
    "undefined_payment_type",
    "invalid_score",
)


def reject_reason(table: str):
    """The first rule a raw row of ``table`` breaks, or NULL if it is kept."""
    keys = {
        "customers": S.CUSTOMER_KEYS,
        "order_headers": S.ORDER_KEYS,
        "order_items": S.ITEM_KEYS,
        "products": S.PRODUCT_KEYS,
        "payments": S.PAYMENT_KEYS,
        "reviews": S.REVIEW_KEYS,
    }[table]
    reason = F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]), "null_key")
    if table == "order_items":
        reason = reason.when(F.col("price").isNull(), "null_price").when(
            F.col("price").cast(NUMBER_TYPE) < 0, "negative_price"
        )
    if table == "payments":
        reason = reason.when(F.col("payment_type").isNull(), "null_payment_type").when(
            normalize_code("payment_type", "lower") == UNDEFINED_PAYMENT, "undefined_payment_type"
        )
    if table == "reviews":
        reason = reason.when(~in_range("review_score", *S.SCORE_RANGE), "invalid_score")
    return reason


QUARANTINED_TABLES = ("customers", "order_headers", "order_items", "products", "payments", "reviews")


def rejected_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row a cleaning step drops, unchanged, with its table and reason.

    Rows of different tables are kept side by side as JSON text of the raw
    row (NULL fields included), so nothing about them is altered.
    """
    parts = []
    for table in QUARANTINED_TABLES:
        df = raw[table]
        cols = [F.col(f"`{c}`") for c in df.columns]
        parts.append(
            df.select(
                F.lit(table).alias("source_table"),
                reject_reason(table).alias("reason"),
                F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("raw_row"),
            ).where(F.col("reason").isNotNull())
        )
    return _stack(parts)


def quarantine_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("source_table", "reason").agg(F.count(F.lit(1)).alias("rejected"))


# Reference SQL (DuckDB) over the raw tables.  Every column of each raw
# table, as the source files hold them.
ALL_RAW_COLUMNS = {
    **RAW_COLUMNS,
    "reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
}

RAW_TEXT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE trim({c}, ' ') = '') AS blanks,
       count(DISTINCT {c}) AS distinct_values, CAST(min(length({c})) AS INTEGER) AS min_length,
       CAST(max(length({c})) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE regexp_matches({c}, '^[ \\t]|[ \\t]$')) AS padded
FROM {t}"""
    for t, cols in ALL_RAW_COLUMNS.items()
    for c in cols
)

DUPLICATE_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n >= 2) AS repeated_groups, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows
FROM (SELECT {", ".join(cols)}, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t, cols in ALL_RAW_COLUMNS.items()
)

KEY_SKEW_PROFILE_SQL = "WITH counts AS (\n" + "\nUNION ALL\n".join(
    f"""    SELECT '{t}.{c}' AS column_ref, {c} AS value, count(*) AS rows,
           sum(count(*)) OVER () AS total
    FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"""
    for t, c in JOIN_KEYS
) + f"""
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_ref ORDER BY rows DESC, value) AS rank FROM counts
)
SELECT column_ref, CAST(rank AS INTEGER) AS rank, value, rows, rows / total AS share
FROM ranked WHERE rank <= {HOT_KEYS_PER_COLUMN}"""

REVIEW_ID_REUSE_SQL = """
SELECT review_id, count(DISTINCT order_id) AS orders, list_sort(list(DISTINCT order_id)) AS order_ids, count(*) AS rows
FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT order_id) >= 2"""

CONFLICTING_ORDER_VERSIONS_SQL = STAGING_SQL + """, versions AS (SELECT DISTINCT * FROM stg_orders)
SELECT order_id, count(*) AS versions,
       list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses,
       list_filter([""" + ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in sorted(ORDER_VERSION_COLUMNS)
) + """], lambda x: x IS NOT NULL) AS differing_columns
FROM versions GROUP BY order_id HAVING count(*) >= 2"""

QUARANTINE_REJECTED_ROWS_SQL = "\nUNION ALL\n".join(
    [
        "SELECT source_table, reason, count(*) AS rejected FROM ("
        + "\nUNION ALL\n".join(
            [
                "SELECT 'customers' AS source_table, CASE WHEN customer_id IS NULL THEN 'null_key' END AS reason FROM customers",
                "SELECT 'order_headers', CASE WHEN order_id IS NULL OR customer_id IS NULL THEN 'null_key' END FROM order_headers",
                "SELECT 'order_items', CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key' "
                "WHEN price IS NULL THEN 'null_price' WHEN CAST(price AS DECIMAL(38,18)) < 0 THEN 'negative_price' END FROM order_items",
                "SELECT 'products', CASE WHEN product_id IS NULL THEN 'null_key' END FROM products",
                "SELECT 'payments', CASE WHEN order_id IS NULL THEN 'null_key' WHEN payment_type IS NULL THEN 'null_payment_type' "
                f"WHEN lower(trim(payment_type, ' ')) = '{UNDEFINED_PAYMENT}' THEN 'undefined_payment_type' END FROM payments",
                "SELECT 'reviews', CASE WHEN review_id IS NULL OR order_id IS NULL THEN 'null_key' "
                "WHEN NOT coalesce(TRY_CAST(review_score AS DECIMAL(38,18)) IN (1, 2, 3, 4, 5), FALSE) THEN 'invalid_score' END FROM reviews",
            ]
        )
        + ") WHERE reason IS NOT NULL GROUP BY source_table, reason"
    ]
)
