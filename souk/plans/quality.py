"""The declared data-quality suite and its detail reports.

The suite holds 36 checks of four kinds over the cleaned relations and the
marts.  ``quality_report`` counts failures per check; the detail reports
list the offending values.  Checks never stop a build: they are run on the
published relations and the caller decides what a failure means.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.filters import ORDER_STATUSES
from souk.plans.marts import MARTS_SQL
from souk.plans.staging import STAGING_SQL
from souk.operators.quality import (
    check_accepted_values,
    check_relationship,
    check_unique,
)

NOT_NULL_CHECKS = (
    ("stg_customers", "customer_id"),
    ("stg_customers", "customer_unique_id"),
    ("stg_orders", "order_id"),
    ("stg_orders", "customer_id"),
    ("stg_order_items", "order_id"),
    ("stg_order_items", "product_id"),
    ("stg_order_items", "price"),
    ("stg_products", "product_id"),
    ("stg_products", "category"),
    ("stg_payments", "order_id"),
    ("stg_payments", "amount"),
    ("stg_reviews", "order_id"),
    ("stg_reviews", "score"),
    ("order_fact", "order_id"),
    ("order_fact", "customer_id"),
    ("order_fact", "total_value"),
    ("monthly_category_sales", "month"),
    ("monthly_category_sales", "category"),
    ("monthly_category_sales", "revenue"),
    ("sales_by_state", "state"),
    ("payment_mix", "payment_type"),
    ("kpi_table", "metric"),
    ("kpi_table", "value"),
)
UNIQUE_CHECKS = (
    ("stg_customers", "customer_id"),
    ("stg_orders", "order_id"),
    ("stg_products", "product_id"),
    ("stg_reviews", "order_id"),
    ("order_fact", "order_id"),
    ("sales_by_state", "state"),
    ("payment_mix", "payment_type"),
    ("kpi_table", "metric"),
)
# (child model, child column, parent model, parent column)
RELATIONSHIP_CHECKS = (
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
)
ACCEPTED_VALUE_CHECKS = (
    ("stg_orders", "status", ORDER_STATUSES),
    ("stg_reviews", "score", (1, 2, 3, 4, 5)),
)

REPORT_COLUMNS = ("model", "column_name", "check_name", "failures", "passed")


def checked_columns(model: str) -> list[str]:
    """The columns of a relation that some check reads."""
    read = [check[:2] for check in (*NOT_NULL_CHECKS, *UNIQUE_CHECKS, *ACCEPTED_VALUE_CHECKS, *RELATIONSHIP_CHECKS)]
    read += [check[2:] for check in RELATIONSHIP_CHECKS]
    return sorted({column for name, column in read if name == model})


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row(model: str, column: str, check: str, failures) -> list:
    return [
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        failures.cast("bigint").alias("failures"),
    ]


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per check: model, column, check, failures and whether it passed.

    The not-null checks of a relation share one aggregate; every other check
    is one aggregate over its violations.  All branches form a single plan,
    so shuffles of a relation that several checks read can be reused.
    """
    parts = []
    by_model: dict[str, list[str]] = {}
    for model, column in NOT_NULL_CHECKS:
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        counts = relations[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
        )
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[F.struct(*_row(model, c, "not_null", F.col(f"_n{i}"))) for i, c in enumerate(columns)]
                    )
                ).alias("r")
            ).select("r.*")
        )
    for model, column in UNIQUE_CHECKS:
        failures = check_unique(relations[model], column).agg(F.count(F.lit(1)).alias("n"))
        parts.append(failures.select(*_row(model, column, "unique", F.col("n"))))
    for child, column, parent, key in RELATIONSHIP_CHECKS:
        failures = check_relationship(relations[child], column, relations[parent], key)
        parts.append(failures.agg(F.count(F.lit(1)).alias("n")).select(*_row(child, column, "relationships", F.col("n"))))
    for model, column, values in ACCEPTED_VALUE_CHECKS:
        failures = check_accepted_values(relations[model], column, values).agg(F.count(F.lit(1)).alias("n"))
        parts.append(failures.select(*_row(model, column, "accepted_values", F.col("n"))))
    return _stack(parts).withColumn("passed", F.col("failures") == 0)


def duplicate_key_values(relations: dict[str, DataFrame]) -> DataFrame:
    """Each repeated non-NULL value behind the uniqueness checks, with its count."""
    return _stack(
        [
            check_unique(relations[model], column).select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
            for model, column in UNIQUE_CHECKS
        ]
    )


def referential_violations(relations: dict[str, DataFrame]) -> DataFrame:
    """Child keys that match no parent, with the number of child rows holding each."""
    return _stack(
        [
            check_relationship(relations[child], column, relations[parent], key)
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("child_rows"))
            .select(
                F.lit(child).alias("child_model"),
                F.lit(column).alias("child_column"),
                F.col(column).cast("string").alias("key_value"),
                "child_rows",
            )
            for child, column, parent, key in RELATIONSHIP_CHECKS
        ]
    )


def unaccepted_values(relations: dict[str, DataFrame]) -> DataFrame:
    """Values outside the accepted lists, after cleaning, with their counts."""
    return _stack(
        [
            check_accepted_values(relations[model], column, values).select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
            for model, column, values in ACCEPTED_VALUE_CHECKS
        ]
    )


# Reference SQL (DuckDB) for the detail reports on the cleaned relations.
REFERENTIAL_VIOLATIONS_SQL = STAGING_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_model, '{column}' AS child_column, c.{column} AS key_value, count(*) AS child_rows
FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})
GROUP BY c.{column}"""
    for child, column, parent, key in RELATIONSHIP_CHECKS
)

UNACCEPTED_VALUES_SQL = STAGING_SQL + f"""
SELECT 'stg_orders' AS model, 'status' AS column_name, status AS value, count(*) AS occurrences
FROM stg_orders WHERE status IS NOT NULL AND status NOT IN {ORDER_STATUSES} GROUP BY status
UNION ALL
SELECT 'stg_reviews', 'score', CAST(score AS VARCHAR), count(*)
FROM stg_reviews WHERE score IS NOT NULL AND score NOT IN (1, 2, 3, 4, 5) GROUP BY score"""


def _values_sql(values) -> str:
    return "(" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values) + ")"


def _check_sql(model: str, column: str, check: str, failures: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name, "
        f"CAST(({failures}) AS BIGINT) AS failures"
    )


QUALITY_REPORT_SQL = MARTS_SQL + "\nSELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    [_check_sql(m, c, "not_null", f"SELECT count(*) FROM {m} WHERE {c} IS NULL") for m, c in NOT_NULL_CHECKS]
    + [
        _check_sql(
            m, c, "unique", f"SELECT count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        )
        for m, c in UNIQUE_CHECKS
    ]
    + [
        _check_sql(
            child,
            c,
            "relationships",
            f"SELECT count(*) FROM {child} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{key} = x.{c})",
        )
        for child, c, parent, key in RELATIONSHIP_CHECKS
    ]
    + [
        _check_sql(
            m, c, "accepted_values", f"SELECT count(DISTINCT {c}) FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN {_values_sql(vs)}"
        )
        for m, c, vs in ACCEPTED_VALUE_CHECKS
    ]
) + "\n)"

DUPLICATE_KEY_VALUES_SQL = MARTS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE_CHECKS
)
