"""Cleaning steps: raw text tables to typed staging relations.

Each function maps a raw DataFrame to a cleaned one with a fixed column
order.  Only ``stg_reviews`` removes repeats; the others keep every row that
passes their filter, so repeated raw rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.sql import title_case_sql
from souk.functions.scalars import (
    NUMBER_TYPE,
    default_if_blank,
    normalize_code,
    pad_zip,
    title_case,
    to_id,
    to_int,
    to_local_timestamp,
    to_money,
    to_number,
)
from souk.operators.filters import defined, in_range, keys_present, non_negative
from souk.operators.windows import desc_nulls_first, latest_per_key

# Category shown for a product without one (Portuguese for "unknown").
UNKNOWN_CATEGORY = "nepoznato"
# English category shown when no translation applies.
UNKNOWN_CATEGORY_EN = "unknown"

# Row filters of the cleaning steps, by raw table.  ``quarantine`` reports
# the rows each one rejects.
CUSTOMER_KEYS = ("customer_id",)
ORDER_KEYS = ("order_id", "customer_id")
ITEM_KEYS = ("order_id", "product_id")
PRODUCT_KEYS = ("product_id",)
PAYMENT_KEYS = ("order_id",)
REVIEW_KEYS = ("review_id", "order_id")
SCORE_RANGE = (1, 5)


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customer records with a non-NULL id; codes padded, city title-cased."""
    return customers.where(keys_present(CUSTOMER_KEYS)).select(
        to_id("customer_id").alias("customer_id"),
        to_id("customer_unique_id").alias("customer_unique_id"),
        pad_zip("customer_zip_code_prefix").alias("zip_prefix"),
        title_case("customer_city").alias("city"),
        normalize_code("customer_state", "upper").alias("state"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with both keys; status normalised, five timestamps parsed."""
    return orders.where(keys_present(ORDER_KEYS)).select(
        to_id("order_id").alias("order_id"),
        to_id("customer_id").alias("customer_id"),
        normalize_code("order_status", "lower").alias("status"),
        to_local_timestamp("order_purchase_timestamp").alias("purchased_at"),
        to_local_timestamp("order_approved_at").alias("approved_at"),
        to_local_timestamp("order_delivered_carrier_date").alias("carrier_at"),
        to_local_timestamp("order_delivered_customer_date").alias("delivered_at"),
        to_local_timestamp("order_estimated_delivery_date").alias("estimated_at"),
    )


def item_is_valid():
    return keys_present(ITEM_KEYS) & non_negative("price")


def stg_order_items(items: DataFrame) -> DataFrame:
    """Items of a known order and product with a price of at least zero.

    The price is tested at full precision before it is rounded to cents, so
    ``-0.004`` is dropped while ``0`` stays.  Freight is not validated.
    """
    return items.where(item_is_valid()).select(
        to_id("order_id").alias("order_id"),
        to_int("order_item_id").alias("item_seq"),
        to_id("product_id").alias("product_id"),
        to_id("seller_id").alias("seller_id"),
        to_local_timestamp("shipping_limit_date").alias("ship_by"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight"),
    )


def with_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the raw English name of their category as ``_english``.

    The lookup is on the raw, untrimmed, case-sensitive code; a code with
    two translations yields two rows for the product.
    """
    lookup = translation.select(
        F.col("product_category_name").alias("_code"),
        F.col("product_category_name_english").alias("_english"),
    )
    return products.join(
        lookup, F.col("product_category_name") == F.col("_code"), "left"
    ).drop("_code")


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their English category and typed measures.

    A padded or upper-case code keeps its trimmed text but gets ``unknown``.
    """
    matched = with_translation(products.where(keys_present(PRODUCT_KEYS)), translation)
    return matched.select(
        to_id("product_id").alias("product_id"),
        default_if_blank("product_category_name", UNKNOWN_CATEGORY).alias("category"),
        default_if_blank("_english", UNKNOWN_CATEGORY_EN).alias("category_en"),
        to_int("product_photos_qty").alias("photo_count"),
        to_number("product_weight_g").alias("weight_g"),
        to_number("product_length_cm").alias("length_cm"),
        to_number("product_height_cm").alias("height_cm"),
        to_number("product_width_cm").alias("width_cm"),
    )


def payment_is_valid():
    return keys_present(PAYMENT_KEYS) & defined("payment_type")


def payment_columns() -> dict[str, Column]:
    """The typed columns of a payment beside its order id."""
    return {
        "payment_seq": to_int("payment_sequential"),
        "payment_type": normalize_code("payment_type", "lower"),
        "installments": to_int("payment_installments"),
        "amount": to_money("payment_value"),
    }


def stg_payments(payments: DataFrame) -> DataFrame:
    """Payments of a known order with a defined type; zero amounts stay."""
    return payments.where(payment_is_valid()).select(
        to_id("order_id").alias("order_id"), *[c.alias(name) for name, c in payment_columns().items()]
    )


def review_is_valid():
    return keys_present(REVIEW_KEYS) & in_range("review_score", *SCORE_RANGE)


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with both ids and a score from 1 to 5, typed, before ranking."""
    return reviews.where(review_is_valid()).select(
        to_id("review_id").alias("review_id"),
        to_id("order_id").alias("order_id"),
        F.col("review_score").try_cast(NUMBER_TYPE).cast("int").alias("score"),
        F.col("review_creation_date").alias("_created_raw"),
        F.col("review_answer_timestamp").alias("_answered_raw"),
    )


def latest_review(valid: DataFrame) -> DataFrame:
    """One review per order from :func:`valid_reviews` rows.

    The winner has the greatest raw answer text, an unanswered review (NULL)
    beating any answered one; ties go to the greater review id, then score,
    then raw creation text (NULL first).  Text compares by code point.
    """
    ranked = latest_per_key(
        valid,
        "order_id",
        [
            *desc_nulls_first("_answered_raw"),
            F.col("review_id"),
            F.col("score"),
            *desc_nulls_first("_created_raw"),
        ],
        ["review_id", "score", "_created_raw", "_answered_raw"],
    )
    return ranked.select(
        "review_id",
        "order_id",
        "score",
        to_local_timestamp("_created_raw").alias("created_at"),
        to_local_timestamp("_answered_raw").alias("answered_at"),
    )


def stg_reviews(reviews: DataFrame) -> DataFrame:
    """The single surviving valid review of each order."""
    return latest_review(valid_reviews(reviews))


def staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six cleaned relations from the seven raw tables."""
    return {
        "stg_customers": stg_customers(raw["customers"]),
        "stg_orders": stg_orders(raw["order_headers"]),
        "stg_order_items": stg_order_items(raw["order_items"]),
        "stg_products": stg_products(raw["products"], raw["category_translation"]),
        "stg_payments": stg_payments(raw["payments"]),
        "stg_reviews": stg_reviews(raw["reviews"]),
    }


# Reference SQL (DuckDB) for the cleaning steps over the raw tables.  Other
# reports' reference SQL starts with this WITH clause and adds to it.
STAGING_SQL = rf"""
WITH stg_customers AS (
    SELECT left(customer_id, 64) AS customer_id,
           left(customer_unique_id, 64) AS customer_unique_id,
           lpad(customer_zip_code_prefix, 5, '0') AS zip_prefix,
           {title_case_sql("customer_city")} AS city,
           upper(trim(customer_state, ' ')) AS state
    FROM customers WHERE customer_id IS NOT NULL
), stg_orders AS (
    SELECT left(order_id, 64) AS order_id, left(customer_id, 64) AS customer_id,
           lower(trim(order_status, ' ')) AS status,
           CAST(order_purchase_timestamp AS TIMESTAMP) AS purchased_at,
           CAST(order_approved_at AS TIMESTAMP) AS approved_at,
           CAST(order_delivered_carrier_date AS TIMESTAMP) AS carrier_at,
           CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_at,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_at
    FROM order_headers WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
), stg_order_items AS (
    SELECT left(order_id, 64) AS order_id,
           CAST(round(CAST(order_item_id AS DECIMAL(38,18)), 0) AS INTEGER) AS item_seq,
           left(product_id, 64) AS product_id, left(seller_id, 64) AS seller_id,
           CAST(shipping_limit_date AS TIMESTAMP) AS ship_by,
           CAST(price AS DECIMAL(10,2)) AS price, CAST(freight_value AS DECIMAL(10,2)) AS freight
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND CAST(price AS DECIMAL(38,18)) >= 0
), stg_products AS (
    SELECT left(p.product_id, 64) AS product_id,
           coalesce(nullif(trim(p.product_category_name, ' '), ''), '{UNKNOWN_CATEGORY}') AS category,
           coalesce(nullif(trim(t.product_category_name_english, ' '), ''), '{UNKNOWN_CATEGORY_EN}') AS category_en,
           CAST(round(CAST(p.product_photos_qty AS DECIMAL(38,18)), 0) AS INTEGER) AS photo_count,
           CAST(p.product_weight_g AS DECIMAL(38,18)) AS weight_g,
           CAST(p.product_length_cm AS DECIMAL(38,18)) AS length_cm,
           CAST(p.product_height_cm AS DECIMAL(38,18)) AS height_cm,
           CAST(p.product_width_cm AS DECIMAL(38,18)) AS width_cm
    FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
    WHERE p.product_id IS NOT NULL
), stg_payments AS (
    SELECT left(order_id, 64) AS order_id,
           CAST(round(CAST(payment_sequential AS DECIMAL(38,18)), 0) AS INTEGER) AS payment_seq,
           lower(trim(payment_type, ' ')) AS payment_type,
           CAST(round(CAST(payment_installments AS DECIMAL(38,18)), 0) AS INTEGER) AS installments,
           CAST(payment_value AS DECIMAL(10,2)) AS amount
    FROM payments
    WHERE order_id IS NOT NULL AND lower(trim(payment_type, ' ')) <> 'not_defined'
), valid_reviews AS (
    SELECT left(review_id, 64) AS review_id, left(order_id, 64) AS order_id,
           CAST(TRY_CAST(review_score AS DECIMAL(38,18)) AS INTEGER) AS score,
           review_creation_date, review_answer_timestamp
    FROM reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
      AND TRY_CAST(review_score AS DECIMAL(38,18)) IN (1, 2, 3, 4, 5)
), stg_reviews AS (
    SELECT review_id, order_id, score,
           CAST(review_creation_date AS TIMESTAMP) AS created_at,
           CAST(review_answer_timestamp AS TIMESTAMP) AS answered_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id DESC, score DESC,
                     review_creation_date DESC NULLS FIRST) AS rn
        FROM valid_reviews
    ) WHERE rn = 1
)"""

STG_CUSTOMERS_SQL = STAGING_SQL + "\nSELECT * FROM stg_customers"
STG_ORDERS_SQL = STAGING_SQL + "\nSELECT * FROM stg_orders"
STG_ORDER_ITEMS_SQL = STAGING_SQL + "\nSELECT * FROM stg_order_items"
STG_PRODUCTS_SQL = STAGING_SQL + "\nSELECT * FROM stg_products"
STG_PAYMENTS_SQL = STAGING_SQL + "\nSELECT * FROM stg_payments"
STG_REVIEWS_SQL = STAGING_SQL + "\nSELECT * FROM stg_reviews"
