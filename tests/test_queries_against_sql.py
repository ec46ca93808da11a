"""Compare each SQL-expressible query with DuckDB on the sample, edge-case and empty datasets."""

from __future__ import annotations

import pytest

from tallyhouse.queries import (
    common,
    customers,
    etl,
    loading,
    products,
    quality,
    reports,
    streams,
    trends,
)
from tests.compare import assert_same_rows, run_sql, started

REFERENCE_SQL = {
    etl.scheduled_daily_runs: etl.RUN_REPORTS_SQL,
    etl.enrich_transactions: etl.ENRICHED_SALES_SQL,
    etl.daily_metrics: common.DAILY_METRICS_SQL,
    etl.net_daily_revenue: etl.NET_REVENUE_SQL,
    etl.etl_daily_metrics: common.DAILY_METRICS_SQL,
    etl.etl_row_reduction: etl.ROW_REDUCTION_SQL,
    etl.valid_sale_count: etl.VALID_SALE_COUNT_SQL,
    etl.table_size_estimate: etl.SIZE_ESTIMATE_SQL,
    etl.local_day_metrics: etl.LOCAL_DAY_METRICS_SQL,
    etl.order_lines_etl: etl.ORDER_LINE_METRICS_SQL,
    reports.daily_report: reports.LATEST_DAYS_SQL,
    reports.product_report: reports.EXTRACT_TOP_PRODUCTS_SQL,
    reports.top_products: reports.TOP_PRODUCTS_SQL,
    reports.days_above_revenue: reports.DAYS_ABOVE_MEDIAN_SQL,
    reports.answer_daily_requests: reports.DAILY_RESPONSES_SQL,
    reports.answer_product_requests: reports.PRODUCT_RESPONSES_SQL,
    loading.publish_dated_snapshots: loading.METRICS_PER_RUN_SQL,
    loading.snapshot_restatements: loading.RESTATEMENTS_SQL,
    loading.refresh_changed_days: common.CURRENT_DAILY_METRICS_SQL,
    loading.upsert_transactions: common.CURRENT_VERSIONS_SQL,
    loading.load_day_folders: loading.DAY_PARTITION_TOTALS_SQL,
    loading.refresh_named_days: loading.PARTLY_REFRESHED_METRICS_SQL,
    loading.transactions_as_of_run: loading.EARLIER_VERSIONS_SQL,
    loading.erase_customers: loading.ERASED_TRANSACTIONS_SQL,
    quality.quarantine_invalid_rows: quality.REJECTED_ROWS_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    quality.daily_quality_report: quality.DAILY_QUALITY_SQL,
    quality.deduplicate_transactions: quality.DEDUPLICATED_SQL,
    quality.duplicate_overstatement: quality.OVERSTATEMENT_SQL,
    quality.reconcile_rollups: quality.RECONCILIATION_SQL,
    quality.transaction_id_gaps: quality.ID_GAPS_SQL,
    quality.batch_lateness: quality.BATCH_LATENESS_SQL,
    quality.batch_revenue_drift: quality.REVENUE_DRIFT_SQL,
    trends.period_metrics: trends.PERIOD_METRICS_SQL,
    trends.trailing_week_metrics: trends.TRAILING_WEEK_SQL,
    trends.daily_revenue_trend: trends.REVENUE_TREND_SQL,
    trends.daily_revenue_anomalies: trends.REVENUE_ANOMALIES_SQL,
    products.product_metrics: common.PRODUCT_METRICS_SQL,
    products.product_daily_metrics: products.PRODUCT_DAILY_METRICS_SQL,
    products.top_products_per_day: products.TOP_PRODUCTS_PER_DAY_SQL,
    products.product_revenue_share: products.REVENUE_SHARE_SQL,
    products.loss_making_products: products.LOSS_MAKING_PRODUCTS_SQL,
    products.product_margin_percentiles: products.MARGIN_PERCENTILES_SQL,
    products.unusual_transactions: products.UNUSUAL_SALES_SQL,
    products.products_bought_together: products.BOUGHT_TOGETHER_SQL,
    products.product_groups: products.PRODUCT_GROUPS_SQL,
    customers.customer_metrics: customers.CUSTOMER_METRICS_SQL,
    customers.new_and_returning_customers: customers.NEW_AND_RETURNING_SQL,
    customers.cohort_retention: customers.COHORT_RETENTION_SQL,
    customers.customer_rfm_scores: customers.RFM_SCORES_SQL,
    customers.customer_purchase_history: customers.PURCHASE_HISTORY_SQL,
    customers.customer_sessions: customers.SESSIONS_SQL,
    streams.stream_enrich_transactions: streams.ENRICHED_CHANGES_SQL,
    streams.stream_daily_metrics: common.DAILY_METRICS_SQL,
    streams.stream_top_products: reports.TOP_PRODUCTS_SQL,
    streams.stream_hourly_revenue: streams.HOURLY_REVENUE_SQL,
    streams.stream_corrected_daily_totals: streams.CORRECTED_TOTALS_SQL,
    streams.stream_customer_sessions: customers.SESSIONS_SQL,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def running_queries(request, spark, spread, tables, odd_shop, empty_shop):
    session, data_dir = {
        "sample": (spark, tables("sf0.01")),
        "odd": (spread, odd_shop),
        "empty": (spark, empty_shop),
    }[request.param]
    with started(REFERENCE_SQL, session, data_dir) as get_result:
        yield data_dir, get_result


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(running_queries, query):
    data_dir, get_result = running_queries
    assert_same_rows(get_result(query), run_sql(REFERENCE_SQL[query], data_dir))
