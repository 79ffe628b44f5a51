"""The seven raw tables: their columns and how to read them.

A raw table is the unchanged content of one source file: every column is
nullable text.  Cleaning happens later, in ``souk.plans.staging``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns each cleaning step reads from a raw table, in file order.  A source
# file may hold more columns (review comments, say); they are carried along.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_headers": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "category_translation": ("product_category_name", "product_category_name_english"),
    "payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_creation_date",
        "review_answer_timestamp",
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)


def text_schema(columns) -> T.StructType:
    """An all-text, all-nullable schema for the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """Raise if ``df`` lacks a column that cleaning reads from ``table``."""
    missing = [c for c in RAW_COLUMNS[table] if c not in df.columns]
    if missing:
        raise ValueError(f"raw table {table!r} lacks columns {missing}")
    return df


def raw_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_raw_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table stored as Parquet under ``source_dir``."""
    return check_columns(spark.read.parquet(raw_path(source_dir, table)), table)


def read_raw_tables(spark: SparkSession, source_dir: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """Read the raw tables stored as ``<source_dir>/<table>.parquet``.

    Reading is lazy: Catalyst prunes each scan to the columns a query uses
    and pushes its filters into the Parquet reader.
    """
    return {t: read_raw_table(spark, source_dir, t) for t in tables}


def raw_glob(source_dir: str, table: str) -> str:
    """A path pattern matching the raw table's file or folder, for file streams."""
    return os.path.join(source_dir, f"{table}.parquet*")
