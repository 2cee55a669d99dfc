"""Compare each built-in query with its reference SQL on sample, edge-case, tie-heavy and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from smeltery.catalog import Query, discover_queries
from smeltery.plans.admissions import fact_merge, feed, star, stay_model, stays
from smeltery.plans.admissions import sql as admissions_sql
from smeltery.plans.clickstream import (
    attribution,
    journeys,
    propensity,
    sessions,
    silver,
    traffic,
)
from smeltery.plans.clickstream import sql as clickstream_sql
from smeltery.plans.customers import (
    dimension_runs,
    erasure,
    hashes,
    history,
    identity,
    inferred_members,
    key_map,
    order_facts,
    snapshots,
    staging,
    upkeep,
)
from smeltery.plans.customers import sql as customers_sql
from smeltery.plans.sales import (
    affinity,
    anomalies,
    audits,
    city_refresh,
    clustering,
    cohorts,
    forecast,
    header_loads,
    ingest,
    layers,
    named_layers,
    quality,
    reports,
    schema_drift,
)
from smeltery.plans.sales import sql as sales_sql
from smeltery.plans.topic import monitoring, publish
from smeltery.plans.topic import sql as topic_sql
from smeltery.streaming import customers as streaming_customers
from smeltery.streaming import dedup as streaming_dedup
from smeltery.streaming import ingest as streaming_ingest
from smeltery.streaming import sales as streaming_sales
from smeltery.streaming import sessions as streaming_sessions
from smeltery.streaming import sql as streaming_sql
from smeltery.streaming import totals as streaming_totals
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    audits.orders_one_per_id: sales_sql.ORDERS_ONE_PER_ID,
    audits.order_id_conflicts: sales_sql.ORDER_ID_CONFLICTS,
    audits.orders_without_dimension: sales_sql.ORDERS_WITHOUT_DIMENSION,
    audits.sales_layer_reconciliation: sales_sql.SALES_LAYER_RECONCILIATION,
    forecast.daily_revenue_forecast: sales_sql.DAILY_REVENUE_FORECAST,
    ingest.sales_layers_from_csv: sales_sql.SALES_LAYERS_FROM_CSV,
    ingest.bronze_orders_csv: sales_sql.BRONZE_ORDERS_CSV,
    ingest.daily_sales_incremental_refresh: sales_sql.DAILY_SALES_INCREMENTAL_REFRESH,
    layers.silver_sales_flat: sales_sql.SILVER_SALES_FLAT,
    layers.gold_daily_sales: sales_sql.GOLD_DAILY_SALES,
    quality.sales_quality_layers: sales_sql.SALES_QUALITY_LAYERS,
    quality.fraud_orders_quarantine: sales_sql.FRAUD_ORDERS_QUARANTINE,
    quality.gold_fail_gate: sales_sql.GOLD_FAIL_GATE,
    quality.expectation_metrics: sales_sql.EXPECTATION_METRICS,
    quality.silver_rejected_rows: sales_sql.SILVER_REJECTED_ROWS,
    quality.silver_sales_validate_first: sales_sql.SILVER_SALES_VALIDATE_FIRST,
    reports.sales_rollup: sales_sql.SALES_ROLLUP,
    reports.top_products_per_month: sales_sql.TOP_PRODUCTS_PER_MONTH,
    reports.suspicious_customers: sales_sql.SUSPICIOUS_CUSTOMERS,
    schema_drift.csv_schema_inference: sales_sql.CSV_SCHEMA_INFERENCE,
    named_layers.sales_catalog_refresh: sales_sql.SALES_CATALOG_REFRESH,
    header_loads.bronze_schema_evolution: sales_sql.BRONZE_SCHEMA_EVOLUTION,
    header_loads.bronze_csv_inferred_load: sales_sql.BRONZE_CSV_INFERRED_LOAD,
    city_refresh.sales_refresh_from_change_feed: sales_sql.SALES_REFRESH_FROM_CHANGE_FEED,
    quality.unique_order_rule: sales_sql.UNIQUE_ORDER_RULE,
    cohorts.customer_cohort_retention: sales_sql.CUSTOMER_COHORT_RETENTION,
    affinity.products_bought_together: sales_sql.PRODUCTS_BOUGHT_TOGETHER,
    dimension_runs.dim_customer_single_merge: customers_sql.DIM_CUSTOMER_SINGLE_MERGE,
    dimension_runs.dim_customer_close_insert: customers_sql.DIM_CUSTOMER_CLOSE_INSERT,
    dimension_runs.dim_customer_snapshot_merge: customers_sql.DIM_CUSTOMER_SNAPSHOT_MERGE,
    dimension_runs.dim_customer_birthdate_overwrite: customers_sql.DIM_CUSTOMER_BIRTHDATE_OVERWRITE,
    dimension_runs.dim_customer_first_write_runs: customers_sql.DIM_CUSTOMER_FIRST_WRITE_RUNS,
    dimension_runs.dim_customer_surrogate_runs: customers_sql.DIM_CUSTOMER_SURROGATE_RUNS,
    dimension_runs.dim_customer_late_guard: customers_sql.DIM_CUSTOMER_LATE_GUARD,
    dimension_runs.customer_change_detection: customers_sql.CUSTOMER_CHANGE_DETECTION,
    hashes.row_hash_collisions: customers_sql.ROW_HASH_COLLISIONS,
    hashes.row_hash_unambiguous: customers_sql.ROW_HASH_UNAMBIGUOUS,
    history.customer_history_backfill: customers_sql.CUSTOMER_HISTORY_BACKFILL,
    history.dim_customer_as_of: customers_sql.DIM_CUSTOMER_AS_OF,
    history.orders_customer_as_of: customers_sql.ORDERS_CUSTOMER_AS_OF,
    order_facts.fact_order_customer_keys: customers_sql.FACT_ORDER_CUSTOMER_KEYS,
    identity.customer_identity_clusters: customers_sql.CUSTOMER_IDENTITY_CLUSTERS,
    key_map.surrogate_key_assignment: customers_sql.SURROGATE_KEY_ASSIGNMENT,
    snapshots.customer_change_feed: customers_sql.CUSTOMER_CHANGE_FEED,
    snapshots.customer_feed_replica: customers_sql.CUSTOMER_FEED_REPLICA,
    snapshots.customer_history_from_snapshots: customers_sql.CUSTOMER_HISTORY_FROM_SNAPSHOTS,
    snapshots.customer_type1_upsert: customers_sql.CUSTOMER_TYPE1_UPSERT,
    staging.customer_staging_latest: customers_sql.CUSTOMER_STAGING_LATEST,
    upkeep.dim_customer_integrity_audit: customers_sql.DIM_CUSTOMER_INTEGRITY_AUDIT,
    upkeep.dim_customer_history_repair: customers_sql.DIM_CUSTOMER_HISTORY_REPAIR,
    erasure.customer_erasure: customers_sql.CUSTOMER_ERASURE,
    inferred_members.dim_customer_inferred_members: customers_sql.DIM_CUSTOMER_INFERRED_MEMBERS,
    fact_merge.fact_admission_merge: admissions_sql.FACT_ADMISSION_MERGE,
    feed.patient_feed_latest_changes: admissions_sql.PATIENT_FEED_LATEST_CHANGES,
    feed.patient_table_at_version: admissions_sql.PATIENT_TABLE_AT_VERSION,
    feed.patient_feed_commit_summary: admissions_sql.PATIENT_FEED_COMMIT_SUMMARY,
    feed.patient_feed_column_changes: admissions_sql.PATIENT_FEED_COLUMN_CHANGES,
    star.admission_star_load: admissions_sql.ADMISSION_STAR_LOAD,
    star.admission_star_resume: admissions_sql.ADMISSION_STAR_RESUME,
    star.dim_patient_scd2_runs: admissions_sql.DIM_PATIENT_SCD2_RUNS,
    star.dim_department_upsert: admissions_sql.DIM_DEPARTMENT_UPSERT,
    stays.department_stay_report: admissions_sql.DEPARTMENT_STAY_REPORT,
    stays.department_midnight_census: admissions_sql.DEPARTMENT_MIDNIGHT_CENSUS,
    stays.patient_overlapping_stays: admissions_sql.PATIENT_OVERLAPPING_STAYS,
    stays.patient_readmissions: admissions_sql.PATIENT_READMISSIONS,
    monitoring.topic_dead_letters: topic_sql.TOPIC_DEAD_LETTERS,
    monitoring.topic_rule_metrics: topic_sql.TOPIC_RULE_METRICS,
    monitoring.topic_partition_load: topic_sql.TOPIC_PARTITION_LOAD,
    monitoring.topic_redelivery_gaps: topic_sql.TOPIC_REDELIVERY_GAPS,
    monitoring.topic_late_events: topic_sql.TOPIC_LATE_EVENTS,
    monitoring.topic_funnel_checks: topic_sql.TOPIC_FUNNEL_CHECKS,
    journeys.event_transitions: clickstream_sql.EVENT_TRANSITIONS,
    journeys.top_session_paths: clickstream_sql.TOP_SESSION_PATHS,
    sessions.session_funnel: clickstream_sql.SESSION_FUNNEL,
    sessions.session_outcomes: clickstream_sql.SESSION_OUTCOMES,
    sessions.session_step_violations: clickstream_sql.SESSION_STEP_VIOLATIONS,
    sessions.conversion_by_entry: clickstream_sql.CONVERSION_BY_ENTRY,
    sessions.abandoned_cart_recovery: clickstream_sql.ABANDONED_CART_RECOVERY,
    silver.clickstream_rule_violations: clickstream_sql.CLICKSTREAM_RULE_VIOLATIONS,
    silver.clickstream_silver_clean: clickstream_sql.CLICKSTREAM_SILVER_CLEAN,
    traffic.unified_daily_steps: clickstream_sql.UNIFIED_DAILY_STEPS,
    attribution.purchase_attribution: clickstream_sql.PURCHASE_ATTRIBUTION,
    streaming_customers.stream_customer_history: streaming_sql.STREAM_CUSTOMER_HISTORY,
    streaming_dedup.stream_event_dedup: streaming_sql.STREAM_EVENT_DEDUP,
    streaming_ingest.topic_ingest_stream: streaming_sql.TOPIC_INGEST_STREAM,
    streaming_ingest.clickstream_log_ingest: streaming_sql.CLICKSTREAM_LOG_INGEST,
    streaming_ingest.bronze_customers_csv_stream: streaming_sql.BRONZE_CUSTOMERS_CSV_STREAM,
    streaming_sales.stream_sales_expectations: streaming_sql.STREAM_SALES_EXPECTATIONS,
    streaming_sessions.stream_cart_timeouts: streaming_sql.STREAM_CART_TIMEOUTS,
    streaming_sessions.stream_checkout_payment_match: streaming_sql.STREAM_CHECKOUT_PAYMENT_MATCH,
    streaming_sessions.stream_session_visits: streaming_sql.STREAM_SESSION_VISITS,
    streaming_totals.stream_payment_windows: streaming_sql.STREAM_PAYMENT_WINDOWS,
    streaming_totals.stream_category_trend: streaming_sql.STREAM_CATEGORY_TREND,
    streaming_totals.stream_department_totals: streaming_sql.STREAM_DEPARTMENT_TOTALS,
}

# Approximations, models, data layouts and encodings are covered by brute-force, round-trip or accuracy tests elsewhere.
QUERIES_WITHOUT_SQL = (
    anomalies.order_anomaly_scores,
    audits.approx_hot_keys,
    audits.bronze_column_profile,
    clustering.orders_cluster_by_customer,
    clustering.orders_cluster_by_product_and_date,
    reports.approx_order_value_quantiles,
    upkeep.dim_customer_cluster,
    stay_model.stay_length_model,
    publish.topic_publish_by_session,
    journeys.purchase_reach_probability,
    propensity.purchase_propensity_model,
    silver.clickstream_jsonl_export,
    traffic.approx_distinct_visitors,
)

SETUPS = {
    "sample": ("spark", "sample_dir"),
    "odd": ("large", "odd_dir"),
    "tied": ("spark", "tied_dir"),
    "empty": ("large", "empty_dir"),
}
CASES = [(setup, query) for setup in SETUPS for query in SQL_BY_QUERY] + [
    ("empty", query) for query in QUERIES_WITHOUT_SQL
]


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, Query], Future]]:
    """Yield a future for each selected case. Cases run concurrently because small jobs spend most time waiting."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:

        def submit_query(setup: str, query: Query) -> Future:
            spark, data_dir = map(request.getfixturevalue, SETUPS[setup])
            return pool.submit(lambda: query(spark, data_dir).toArrow())

        yield {
            (case["setup"], case["query"]): submit_query(**case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("setup", "query"), CASES)
def test_query_returns_expected_result(request, results, setup, query):
    actual = results.pop((setup, query)).result()
    if query in SQL_BY_QUERY:
        assert_same_table(
            actual,
            run_sql(request.getfixturevalue(SETUPS[setup][1]), SQL_BY_QUERY[query]),
        )
        assert actual.num_rows or setup != "sample"
    else:
        assert actual.num_rows == 0


def test_all_queries_have_test_cases():
    assert set(discover_queries().values()) == {*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL}
