"""Each query with a DuckDB statement must return the same rows and columns as it.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and keys).
Queries whose row order is part of the result are compared in order.
"""

from __future__ import annotations

import pytest

from depotline.plans import analytics, audits, history, layers, marts, profile, reports, sequences, timelines
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

CASES = [
    (layers.quality_gate_report, layers.QUALITY_GATE_REPORT_SQL, False),
    (layers.sensitive_column_scrub, layers.SENSITIVE_COLUMN_SCRUB_SQL, False),
    (marts.delivery_performance, marts.DELIVERY_PERFORMANCE_SQL, True),
    (marts.supplier_performance, marts.SUPPLIER_PERFORMANCE_SQL, True),
    (marts.shipping_analysis, marts.SHIPPING_ANALYSIS_SQL, True),
    (reports.delivery_report, reports.DELIVERY_REPORT_SQL, True),
    (reports.supplier_report, reports.SUPPLIER_REPORT_SQL, True),
    (reports.shipping_report, reports.SHIPPING_REPORT_SQL, True),
    (reports.delivery_summary, reports.DELIVERY_SUMMARY_SQL, True),
    (reports.top_categories, reports.TOP_CATEGORIES_SQL, True),
    (reports.shipping_mode_summary, reports.SHIPPING_MODE_SUMMARY_SQL, True),
    (reports.overview_kpis, reports.OVERVIEW_KPIS_SQL, False),
    (reports.best_shipping_mode, reports.BEST_SHIPPING_MODE_SQL, False),
    (reports.shipping_mode_measures_long, reports.SHIPPING_MODE_MEASURES_LONG_SQL, False),
    (analytics.monthly_delivery_trend, analytics.MONTHLY_DELIVERY_TREND_SQL, False),
    (analytics.order_summary, analytics.ORDER_SUMMARY_SQL, False),
    (analytics.customer_summary, analytics.CUSTOMER_SUMMARY_SQL, False),
    (analytics.segment_market_performance, analytics.SEGMENT_MARKET_PERFORMANCE_SQL, False),
    (analytics.top_products_per_market, analytics.TOP_PRODUCTS_PER_MARKET_SQL, False),
    (analytics.delay_histogram, analytics.DELAY_HISTOGRAM_SQL, False),
    (analytics.order_status_breakdown, analytics.ORDER_STATUS_BREAKDOWN_SQL, False),
    (analytics.late_flag_agreement, analytics.LATE_FLAG_AGREEMENT_SQL, False),
    (analytics.discount_rate_profit, analytics.DISCOUNT_RATE_PROFIT_SQL, False),
    (analytics.product_daily_sales, analytics.PRODUCT_DAILY_SALES_SQL, False),
    (analytics.category_revenue_share, analytics.CATEGORY_REVENUE_SHARE_SQL, False),
    (analytics.country_shipping_delay, analytics.COUNTRY_SHIPPING_DELAY_SQL, False),
    (analytics.mixed_status_orders, analytics.MIXED_STATUS_ORDERS_SQL, False),
    (analytics.repeat_customer_rate, analytics.REPEAT_CUSTOMER_RATE_SQL, False),
    (analytics.running_revenue_by_day, analytics.RUNNING_REVENUE_BY_DAY_SQL, False),
    (analytics.weekly_late_rate_change, analytics.WEEKLY_LATE_RATE_CHANGE_SQL, False),
    (analytics.top_customers_by_revenue, analytics.TOP_CUSTOMERS_BY_REVENUE_SQL, False),
    (analytics.customer_cohort_retention, analytics.CUSTOMER_COHORT_RETENTION_SQL, False),
    (analytics.product_pair_baskets, analytics.PRODUCT_PAIR_BASKETS_SQL, False),
    (analytics.customer_rfm_scores, analytics.CUSTOMER_RFM_SCORES_SQL, False),
    (analytics.view_to_order_conversion, analytics.VIEW_TO_ORDER_CONVERSION_SQL, False),
    (analytics.shipping_lead_time, analytics.SHIPPING_LEAD_TIME_SQL, False),
    (analytics.market_profitability, analytics.MARKET_PROFITABILITY_SQL, False),
    (audits.raw_line_quarantine, audits.RAW_LINE_QUARANTINE_SQL, False),
    (audits.landing_manifest_reconcile, audits.LANDING_MANIFEST_RECONCILE_SQL, False),
    (audits.label_variant_audit, audits.LABEL_VARIANT_AUDIT_SQL, False),
    (audits.scheduled_days_check, audits.SCHEDULED_DAYS_CHECK_SQL, False),
    (audits.money_consistency_check, audits.MONEY_CONSISTENCY_CHECK_SQL, False),
    (audits.repeated_line_report, audits.REPEATED_LINE_REPORT_SQL, False),
    (audits.late_arrival_report, audits.LATE_ARRIVAL_REPORT_SQL, False),
    (audits.status_feed_compaction, audits.STATUS_FEED_COMPACTION_SQL, False),
    (audits.product_dimension, audits.PRODUCT_DIMENSION_SQL, False),
    (sequences.visitor_sessions, sequences.VISITOR_SESSIONS_SQL, False),
    (sequences.customer_address_history, sequences.CUSTOMER_ADDRESS_HISTORY_SQL, False),
    (timelines.customer_history_features, timelines.CUSTOMER_HISTORY_FEATURES_SQL, False),
    (timelines.lines_in_transit, timelines.LINES_IN_TRANSIT_SQL, False),
    (timelines.delivery_time_curve, timelines.DELIVERY_TIME_CURVE_SQL, False),
    (profile.landed_column_profile, profile.LANDED_COLUMN_PROFILE_SQL, False),
    (history.delivery_mart_history, history.DELIVERY_MART_HISTORY_SQL, False),
    (history.order_status_transitions, history.ORDER_STATUS_TRANSITIONS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql, ordered):
    df = query(spark, data_dir(folder))
    expected = duck(folder).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(rows_of(df.collect()), rows_of(expected.fetchall()), ordered)
