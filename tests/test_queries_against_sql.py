"""Test every deterministic query against its reference SQL."""

import pyarrow as pa
import pytest

from cartcast.queries import (
    carts,
    carts_sql,
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    events,
    events_sql,
    features,
    features_sql,
    streams,
    traffic,
    traffic_sql,
)
from cartcast.session import in_parallel
from tests.support import assert_same_table, run_sql

REFERENCE_SQL = {
    events.ingest_event_csv: events_sql.INGESTED_EVENTS,
    events.event_csv_quarantine: events_sql.QUARANTINED_LINES,
    events.table_profile: events_sql.TABLE_PROFILE,
    events.narrow_numeric_types: events_sql.INTEGER_RANGES,
    events.distinct_events: events_sql.DISTINCT_EVENTS,
    events.dedup_cart_purchase_events: events_sql.FIRST_CARTS_AND_PURCHASES,
    events.merge_event_feed: events_sql.MERGED_EVENTS,
    traffic.event_overview_report: traffic_sql.EVENT_OVERVIEW,
    traffic.complete_rows_report: traffic_sql.COMPLETE_ROWS_REPORT,
    traffic.event_type_share: traffic_sql.EVENT_TYPE_SHARE,
    traffic.top_categories: traffic_sql.TOP_CATEGORIES,
    traffic.top_brands: traffic_sql.TOP_BRANDS,
    traffic.top_purchased_brands: traffic_sql.TOP_PURCHASED_BRANDS,
    traffic.daily_visitors: traffic_sql.DAILY_VISITORS,
    traffic.conversion_funnel: traffic_sql.CONVERSION_FUNNEL,
    traffic.category_funnel: traffic_sql.CATEGORY_FUNNEL,
    traffic.brand_column_counts: traffic_sql.BRAND_COLUMN_COUNTS,
    traffic.brand_share: traffic_sql.BRAND_SHARE,
    traffic.brand_purchases: traffic_sql.BRAND_PURCHASES,
    traffic.brand_leader_ratios: traffic_sql.BRAND_LEADER_RATIOS,
    carts.cart_labels: carts_sql.CART_LABELS,
    carts.brand_cart_abandonment: carts_sql.BRAND_ABANDONMENT,
    carts.cart_purchase_delay: carts_sql.PURCHASE_DELAY_CURVE,
    carts.engaged_user_events: carts_sql.ENGAGED_USER_EVENTS,
    carts.session_activity: carts_sql.SESSION_ACTIVITY,
    carts.cart_features: carts_sql.CART_FEATURES,
    carts.point_in_time_cart_features: carts_sql.POINT_IN_TIME_FEATURES,
    carts.feature_drift_report: carts_sql.FEATURE_DRIFT,
    carts.null_policy_comparison: carts_sql.NULL_POLICY_DIFFERENCES,
    carts.cart_labels_prior_rfm: carts_sql.CARTS_WITH_PRIOR_SEGMENT,
    carts.export_training_table: carts_sql.TRAINING_TABLE,
    carts.export_encoded_training_table: carts_sql.ENCODED_TRAINING_TABLE,
    carts.export_complete_carts: carts_sql.COMPLETE_CARTS,
    carts.refresh_cart_labels: carts_sql.REFRESHED_CART_LABELS,
    customers.session_orders: customers_sql.SESSION_ORDERS,
    customers.rfm_metrics: customers_sql.RFM_METRICS,
    customers.rfm_quartiles: customers_sql.RFM_QUARTILES,
    customers.rfm_segments: customers_sql.RFM_SEGMENTS,
    customers.rfm_segment_summary: customers_sql.SEGMENT_SUMMARY,
    customers.rfm_segment_migration: customers_sql.SEGMENT_MIGRATION,
    customers.buyer_cohort_retention: customers_sql.BUYER_COHORTS,
    customers.segment_top_brands: customers_sql.SEGMENT_TOP_BRANDS,
    customers.orders_rfm_segments: customers_sql.ORDER_SEGMENTS,
    customers.refresh_rfm_segments: customers_sql.REFRESHED_SEGMENTS,
    features.load_feature_table: features_sql.FEATURE_PROFILE,
    features.cart_conversion_by_feature: features_sql.CONVERSION_BY_LEVEL,
    features.label_dictionaries: features_sql.LABEL_DICTIONARIES,
    features.label_encode: features_sql.ENCODED_CARTS,
    features.assemble_features: features_sql.DESIGN_MATRIX,
    evaluation.confusion_report: evaluation_sql.CONFUSION_TABLE,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.confusion_matrix_normalized: evaluation_sql.CONFUSION_SHARES,
    evaluation.confusion_statistics: evaluation_sql.CONFUSION_STATISTICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.model_performance: evaluation_sql.MODEL_PERFORMANCE,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.rfm_lift_report: evaluation_sql.PAIRED_LIFT,
    evaluation.max_f1_threshold: evaluation_sql.MAX_F1_THRESHOLD,
    evaluation.cross_validation_summary: evaluation_sql.CROSS_VALIDATION_SUMMARY,
    evaluation.tuned_threshold_predictions: evaluation_sql.TUNED_PREDICTIONS,
    evaluation.score_calibration: evaluation_sql.CALIBRATION_BANDS,
    evaluation.narrow_score_types: evaluation_sql.FLOAT_RANGES,
    streams.stream_csv_ingest: events_sql.FILE_SUMMARY,
    streams.stream_feed_upsert: events_sql.LATEST_DELIVERIES,
    streams.stream_daily_visitors: traffic_sql.DAILY_VISITORS,
    streams.stream_daily_funnel: traffic_sql.DAILY_FUNNEL,
    streams.stream_cart_labels: carts_sql.CART_LABELS_BY_PAIR,
    streams.stream_rfm_metrics: customers_sql.RFM_METRICS_WITH_LAST_PURCHASE,
    streams.stream_confusion_matrix: evaluation_sql.CONFUSION_SHARES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, subtests, query
):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    results = in_parallel(
        spark,
        [
            lambda data_dir=data_dir: query(spark, data_dir).toArrow()
            for data_dir in data_dirs.values()
        ],
    )
    for (name, data_dir), result in zip(data_dirs.items(), results):
        with subtests.test(tables=name):
            assert_same_table(result, run_sql(REFERENCE_SQL[query], data_dir))


@pytest.mark.parametrize(
    "other",
    [
        {"name": ["a", ""], "share": [0.5, 0.25]},
        {"name": ["a", None], "share": [0.5, 0.2500001]},
        {"name": ["a", None, None], "share": [0.5, 0.25, 0.25]},
        {"name": ["a", None], "share": pa.array([0.5, 0.25], pa.float32())},
    ],
)
def test_assert_same_table_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table({"name": ["a", None], "share": [0.5, 0.25]}), pa.table(other)
        )
