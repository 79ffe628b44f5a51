"""The six cleaned relations as lasting views over the stored raw tables.

A view that outlives its session is kept by the catalog as SQL text, so the
cleaning rules of ``souk.plans.staging`` are stated here once more in SQL.
The views hold no rows: after a raw table is replaced they show its new
content.
"""

from __future__ import annotations

from souk.functions.scalars import ID_LENGTH, MONEY_TYPE, NUMBER_TYPE
from souk.operators.filters import UNDEFINED_PAYMENT
from souk.plans.staging import SCORE_RANGE, UNKNOWN_CATEGORY, UNKNOWN_CATEGORY_EN


def _id(column: str) -> str:
    return f"substring({column}, 1, {ID_LENGTH})"


def _int(column: str) -> str:
    return f"CAST(round(CAST({column} AS {NUMBER_TYPE}), 0) AS INT)"


_SCORE = f"TRY_CAST(review_score AS {NUMBER_TYPE})"

CLEANING_VIEWS = {
    "stg_customers": rf"""
SELECT {_id("customer_id")} AS customer_id, {_id("customer_unique_id")} AS customer_unique_id,
       lpad(customer_zip_code_prefix, 5, '0') AS zip_prefix,
       CASE WHEN customer_city IS NOT NULL THEN array_join(transform(
           regexp_extract_all(trim(customer_city), r'([\p{{L}}\p{{Nd}}]+|[^\p{{L}}\p{{Nd}}]+)', 1),
           p -> CASE WHEN p RLIKE r'^[\p{{L}}\p{{Nd}}]' THEN concat(upper(left(p, 1)), lower(substring(p, 2))) ELSE p END
       ), '') END AS city,
       upper(trim(customer_state)) AS state
FROM raw.customers WHERE customer_id IS NOT NULL""",
    "stg_orders": f"""
SELECT {_id("order_id")} AS order_id, {_id("customer_id")} AS customer_id, lower(trim(order_status)) AS status,
       CAST(order_purchase_timestamp AS TIMESTAMP_NTZ) AS purchased_at,
       CAST(order_approved_at AS TIMESTAMP_NTZ) AS approved_at,
       CAST(order_delivered_carrier_date AS TIMESTAMP_NTZ) AS carrier_at,
       CAST(order_delivered_customer_date AS TIMESTAMP_NTZ) AS delivered_at,
       CAST(order_estimated_delivery_date AS TIMESTAMP_NTZ) AS estimated_at
FROM raw.order_headers WHERE order_id IS NOT NULL AND customer_id IS NOT NULL""",
    "stg_order_items": f"""
SELECT {_id("order_id")} AS order_id, {_int("order_item_id")} AS item_seq, {_id("product_id")} AS product_id,
       {_id("seller_id")} AS seller_id, CAST(shipping_limit_date AS TIMESTAMP_NTZ) AS ship_by,
       CAST(price AS {MONEY_TYPE}) AS price, CAST(freight_value AS {MONEY_TYPE}) AS freight
FROM raw.order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND CAST(price AS {NUMBER_TYPE}) >= 0""",
    "stg_products": f"""
SELECT {_id("p.product_id")} AS product_id,
       coalesce(nullif(trim(p.product_category_name), ''), '{UNKNOWN_CATEGORY}') AS category,
       coalesce(nullif(trim(t.product_category_name_english), ''), '{UNKNOWN_CATEGORY_EN}') AS category_en,
       {_int("p.product_photos_qty")} AS photo_count,
       CAST(p.product_weight_g AS {NUMBER_TYPE}) AS weight_g, CAST(p.product_length_cm AS {NUMBER_TYPE}) AS length_cm,
       CAST(p.product_height_cm AS {NUMBER_TYPE}) AS height_cm, CAST(p.product_width_cm AS {NUMBER_TYPE}) AS width_cm
FROM raw.products p LEFT JOIN raw.category_translation t ON p.product_category_name = t.product_category_name
WHERE p.product_id IS NOT NULL""",
    "stg_payments": f"""
SELECT {_id("order_id")} AS order_id, {_int("payment_sequential")} AS payment_seq,
       lower(trim(payment_type)) AS payment_type, {_int("payment_installments")} AS installments,
       CAST(payment_value AS {MONEY_TYPE}) AS amount
FROM raw.payments WHERE order_id IS NOT NULL AND lower(trim(payment_type)) <> '{UNDEFINED_PAYMENT}'""",
    "stg_reviews": f"""
SELECT latest.review_id, order_id, latest.score, CAST(latest.created AS TIMESTAMP_NTZ) AS created_at,
       CAST(latest.answered AS TIMESTAMP_NTZ) AS answered_at
FROM (
    SELECT {_id("order_id")} AS order_id, max(named_struct(
        'unanswered', review_answer_timestamp IS NULL, 'answered', review_answer_timestamp,
        'review_id', {_id("review_id")}, 'score', CAST({_SCORE} AS INT),
        'undated', review_creation_date IS NULL, 'created', review_creation_date)) AS latest
    FROM raw.reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
      AND {_SCORE} = round({_SCORE}, 0) AND {_SCORE} BETWEEN {SCORE_RANGE[0]} AND {SCORE_RANGE[1]}
    GROUP BY {_id("order_id")}
)""",
}
