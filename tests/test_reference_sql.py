"""Each report against its reference SQL run in DuckDB over the same raw tables."""

import os

import pytest

from souk import jobs
from souk.plans import backlog, baskets, buyers, customers, delivery, marts, places, prices, profiling, quality, refresh, revenue, sales, staging, text
from tests.oracle import assert_same

CASES = {
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    "stg_orders": (jobs.stg_orders, staging.STG_ORDERS_SQL),
    "stg_order_items": (jobs.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    "stg_products": (jobs.stg_products, staging.STG_PRODUCTS_SQL),
    "stg_payments": (jobs.stg_payments, staging.STG_PAYMENTS_SQL),
    "stg_reviews": (jobs.stg_reviews, staging.STG_REVIEWS_SQL),
    "order_fact": (jobs.order_fact, marts.ORDER_FACT_SQL),
    "monthly_category_sales": (jobs.monthly_category_sales, marts.MONTHLY_CATEGORY_SALES_SQL),
    "sales_by_state": (jobs.sales_by_state, marts.SALES_BY_STATE_SQL),
    "payment_mix": (jobs.payment_mix, marts.PAYMENT_MIX_SQL),
    "kpi_table": (jobs.kpi_table, marts.KPI_TABLE_SQL),
    "freight_share_by_category": (jobs.freight_share_by_category, sales.FREIGHT_SHARE_BY_CATEGORY_SQL),
    "revenue_rollup_state_category": (jobs.revenue_rollup_state_category, sales.REVENUE_ROLLUP_STATE_CATEGORY_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    "cancellation_rate_by_state": (jobs.cancellation_rate_by_state, sales.CANCELLATION_RATE_BY_STATE_SQL),
    "payment_type_by_month": (jobs.payment_type_by_month, sales.PAYMENT_TYPE_BY_MONTH_SQL),
    "multi_payment_orders": (jobs.multi_payment_orders, sales.MULTI_PAYMENT_ORDERS_SQL),
    "order_value_deciles": (jobs.order_value_deciles, sales.ORDER_VALUE_DECILES_SQL),
    "monthly_revenue_trend": (jobs.monthly_revenue_trend, sales.MONTHLY_REVENUE_TREND_SQL),
    "category_yoy_growth": (jobs.category_yoy_growth, sales.CATEGORY_YOY_GROWTH_SQL),
    "top_products_per_category": (jobs.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "installment_value_bands": (jobs.installment_value_bands, sales.INSTALLMENT_VALUE_BANDS_SQL),
    "payment_reconciliation": (jobs.payment_reconciliation, sales.PAYMENT_RECONCILIATION_SQL),
    "seller_performance": (jobs.seller_performance, sales.SELLER_PERFORMANCE_SQL),
    "untranslated_categories": (jobs.untranslated_categories, sales.UNTRANSLATED_CATEGORIES_SQL),
    "delivery_performance_by_state_month": (jobs.delivery_performance_by_state_month, delivery.DELIVERY_PERFORMANCE_BY_STATE_MONTH_SQL),
    "late_delivery_review_impact": (jobs.late_delivery_review_impact, delivery.LATE_DELIVERY_REVIEW_IMPACT_SQL),
    "seller_handoff_delays": (jobs.seller_handoff_delays, delivery.SELLER_HANDOFF_DELAYS_SQL),
    "approval_lag_percentiles": (jobs.approval_lag_percentiles, delivery.APPROVAL_LAG_PERCENTILES_SQL),
    "delivery_days_percentiles_by_state": (jobs.delivery_days_percentiles_by_state, delivery.DELIVERY_DAYS_PERCENTILES_BY_STATE_SQL),
    "review_response_times": (jobs.review_response_times, delivery.REVIEW_RESPONSE_TIMES_SQL),
    "purchase_weekday_hour_matrix": (jobs.purchase_weekday_hour_matrix, delivery.PURCHASE_WEEKDAY_HOUR_MATRIX_SQL),
    "order_timeline_anomalies": (jobs.order_timeline_anomalies, delivery.ORDER_TIMELINE_ANOMALIES_SQL),
    "cohort_retention": (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    "rfm_scores": (jobs.rfm_scores, customers.RFM_SCORES_SQL),
    "customer_lifetime_summary": (jobs.customer_lifetime_summary, customers.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "repeat_purchase_intervals": (jobs.repeat_purchase_intervals, customers.REPEAT_PURCHASE_INTERVALS_SQL),
    "purchase_sessions": (jobs.purchase_sessions, customers.PURCHASE_SESSIONS_SQL),
    "customer_address_history": (jobs.customer_address_history, customers.CUSTOMER_ADDRESS_HISTORY_SQL),
    "customer_address_changes": (jobs.customer_address_changes, customers.CUSTOMER_ADDRESS_CHANGES_SQL),
    "first_purchase_category": (jobs.first_purchase_category, customers.FIRST_PURCHASE_CATEGORY_SQL),
    "product_abc_classes": (jobs.product_abc_classes, revenue.PRODUCT_ABC_CLASSES_SQL),
    "installments_due_by_month": (jobs.installments_due_by_month, revenue.INSTALLMENTS_DUE_BY_MONTH_SQL),
    "revenue_bridge": (jobs.revenue_bridge, revenue.REVENUE_BRIDGE_SQL),
    "daily_order_backlog": (jobs.daily_order_backlog, backlog.DAILY_ORDER_BACKLOG_SQL),
    "seller_monthly_lateness": (jobs.seller_monthly_lateness, backlog.SELLER_MONTHLY_LATENESS_SQL),
    "seller_peak_open_orders": (jobs.seller_peak_open_orders, backlog.SELLER_PEAK_OPEN_ORDERS_SQL),
    "delivery_promise_slack": (jobs.delivery_promise_slack, delivery.DELIVERY_PROMISE_SLACK_SQL),
    "item_previous_price": (jobs.item_previous_price, prices.ITEM_PREVIOUS_PRICE_SQL),
    "distinct_customer_cube": (jobs.distinct_customer_cube, buyers.DISTINCT_CUSTOMER_CUBE_SQL),
    "city_name_mapping": (jobs.city_name_mapping, places.CITY_NAME_MAPPING_SQL),
    "raw_text_profile": (jobs.raw_text_profile, profiling.RAW_TEXT_PROFILE_SQL),
    "duplicate_raw_rows": (jobs.duplicate_raw_rows, profiling.DUPLICATE_RAW_ROWS_SQL),
    "key_skew_profile": (jobs.key_skew_profile, profiling.KEY_SKEW_PROFILE_SQL),
    "review_id_reuse": (jobs.review_id_reuse, profiling.REVIEW_ID_REUSE_SQL),
    "conflicting_order_versions": (jobs.conflicting_order_versions, profiling.CONFLICTING_ORDER_VERSIONS_SQL),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows, profiling.QUARANTINE_REJECTED_ROWS_SQL),
    "referential_violations": (jobs.referential_violations, quality.REFERENTIAL_VIOLATIONS_SQL),
    "unaccepted_values": (jobs.unaccepted_values, quality.UNACCEPTED_VALUES_SQL),
    "mart_preview": (jobs.mart_preview, refresh.MART_PREVIEW_SQL),
    "product_pair_counts": (jobs.product_pair_counts, baskets.PRODUCT_PAIR_COUNTS_SQL),
    "category_association_rules": (jobs.category_association_rules, baskets.CATEGORY_ASSOCIATION_RULES_SQL),
    "review_word_counts": (jobs.review_word_counts, text.REVIEW_WORD_COUNTS_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "duplicate_key_values": (jobs.duplicate_key_values, quality.DUPLICATE_KEY_VALUES_SQL),
}

SAMPLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    source = os.path.join(data_dir, sample)
    if not os.path.isdir(source):
        pytest.skip(f"no {sample} tables")
    job, sql = CASES[name]
    assert_same(job(spark, source), source, sql)
