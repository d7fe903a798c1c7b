"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal

import pytest

from cartcast.operators import (
    brands,
    carts,
    comparison,
    drift,
    encoding,
    profiling,
    rfm,
)
from cartcast.schemas import MODEL_SCORES_SCHEMA
from tests.support import make_event, create_events_df, create_df

FOLDS_SCHEMA = "fold int, gbm double, is_purchased int"


def day(day_of_month):
    return datetime(2019, 10, day_of_month)


@pytest.fixture(scope="module")
def purchases(spark):
    """Purchase events for user 1 on the 1st and 10th, user 2 on the 2nd, and user 3 on the 20th, 21st and 30th."""
    purchase_data = [
        (1, 1, "acme"),
        (1, 10, "bolt"),
        (2, 2, "acme"),
        (3, 20, "core"),
        (3, 21, "core"),
        (3, 30, "acme"),
    ]
    rows = [
        make_event(
            day_num,
            "purchase",
            user_id=user_id,
            user_session=f"s{day_num}",
            event_time=day(day_num),
            brand=brand,
        )
        for user_id, day_num, brand in purchase_data
    ]
    return create_events_df(spark, *rows)


def test_brand_leader_ratios(purchases):
    assert brands.brand_leader_ratios(purchases).collect() == [
        ("acme", 3, "core", 2, "bolt", 1, 150, 300)
    ]


def test_brand_abandonment(spark):
    cart_events = [
        make_event(product, "cart", product_id=product, price=Decimal(product))
        for product in (1, 2, 3, 4)
    ]
    events_df = create_events_df(
        spark,
        *cart_events,
        make_event(5, "cart", price=Decimal(99)),
        make_event(6, "purchase", product_id=2),
    )
    assert carts.brand_abandonment(events_df).collect() == [("acme", 4, 3, 75, 8)]


def test_segment_migration(purchases):
    # Mid-month, user 1 ranks best on all three RFM metrics and user 2 worst. At month end, user 1 is the median: 2 + 3 + 3.
    assert sorted(
        rfm.compute_segment_migration(purchases, day(16), day(31)).collect()
    ) == [
        ("Champions", "Can’t Lose Them", 1, 1),
        ("Lost", "Lost", 1, 1),
        ("New", "Champions", 1, 1),
    ]


def test_top_brands_by_segment(purchases):
    actual = rfm.get_top_brands_by_segment(
        purchases, rfm.rfm_segments(purchases, day(31)), limit=1
    ).collect()
    assert sorted(actual) == [
        ("Can’t Lose Them", 1, "acme", 1),
        ("Champions", 1, "core", 2),
        ("Lost", 1, "acme", 1),
    ]


def test_segments_from_orders(spark):
    rows = [(1, day(9), 5.0), (1, day(3), 7.0), (2, day(1), None)]
    orders_df = create_df(
        spark, rows, "user_id long, date_order timestamp_ntz, money_spent double"
    )
    assert sorted(
        rfm.segment_buyers(rfm.compute_rfm_metrics_from_orders(orders_df)).collect()
    ) == [
        (1, 1, 2, 12, 1, 1, 1, "111", 3, "Champions"),
        (2, 9, 1, 0, 4, 4, 4, "444", 12, "Lost"),
    ]


def test_paired_lift(spark):
    scores_by_feature_set = {
        "with": [0.9, 0.8, 0.1, 0.6],
        "without": [0.9, 0.2, 0.3, 0.1],
    }
    rows = [
        (cart_id, feature_set, "gbm", score, int(cart_id < 2), int(score > 0.5))
        for feature_set, scores in scores_by_feature_set.items()
        for cart_id, score in enumerate(scores)
    ]
    predictions_df = create_df(
        spark, [*rows, (9, "with", "gbm", 0.0, 1, 0)], MODEL_SCORES_SCHEMA
    )
    assert comparison.paired_lift(predictions_df, "with", "without").collect() == [
        ("gbm", 4, 2, 1, 1, 0, 1, 0.75, 0.25)
    ]


def test_cross_validation_summary(spark):
    folds_df = create_df(
        spark,
        [(0, 0.9, 1), (0, 0.1, 0), (1, 0.5, 1), (1, 0.5, 0), (2, 0.2, 1), (2, 0.7, 0)],
        FOLDS_SCHEMA,
    )
    expected = [("gbm", fold, 2, auc, 0.5, 0.5) for fold, auc in enumerate([1, 0.5, 0])]
    assert (
        sorted(comparison.cross_validation_summary(folds_df, ["gbm"]).collect())
        == expected
    )


def test_tuned_threshold_predictions(spark):
    # In descending threshold order, F1 is 2/3, 2/4, 4/5 and 4/6.
    folds_df = create_df(
        spark, [(0, 0.9, 1), (0, 0.6, 0), (1, 0.3, 1), (1, 0.1, 0)], FOLDS_SCHEMA
    )
    scores_df = create_df(
        spark,
        [(1, "", "gbm", 0.3, 0, 0), (2, "", "gbm", 0.29, 1, 1)],
        MODEL_SCORES_SCHEMA,
    )
    actual = comparison.classify_at_tuned_thresholds(
        scores_df, folds_df, ["gbm"]
    ).collect()
    assert sorted(actual) == [(1, "gbm", 0.3, 0.3, 0, 1), (2, "gbm", 0.3, 0.29, 1, 0)]


def test_design_matrix(spark):
    df = create_df(
        spark, [(1, 2.5, None), (2, 4.0, "acme")], "id long, price double, brand string"
    )
    actual = encoding.build_design_matrix(df, "id", ["price"], ["brand"]).collect()
    assert sorted(actual) == [
        (1, "brand", 2, 1),
        (1, "price", 0, 2.5),
        (2, "brand", 1, 1),
        (2, "price", 0, 4),
    ]


def test_calibration_bins(spark):
    rows = [(0.3, 1), (0.3, 0), (0.3, 0), (1.0, 1), (1.5, 1), (0.2, None)]
    scores_df = create_df(spark, rows, "score double, is_purchased int")
    actual = sorted(comparison.calibration_bins(scores_df, []).collect())
    assert actual == [
        pytest.approx((3, 3, 1, 0.3, 1 / 3, 0.025)),
        pytest.approx((9, 1, 1, 1, 1, 0.025)),
    ]


def test_point_in_time_features_count_only_prior_activity(spark):
    events_df = create_events_df(
        spark,
        make_event(1, "view", event_time=day(3)),
        make_event(2, "view", event_time=day(2), user_id=None),
        make_event(3, "cart", event_time=day(2)),
        make_event(4, "purchase", event_time=day(2)),
        make_event(5, "view", event_time=day(1)),
        make_event(6, None, event_time=day(1)),
        make_event(7, "view", event_time=None),
    )
    features_df = carts.point_in_time_features(
        carts.actions_with_prior_activity(events_df)
    )
    assert features_df.select(
        "event_seq", "is_purchased", "activity_count"
    ).collect() == [(3, 1, 2)]


def test_feature_drift(spark):
    reference_df = create_df(
        spark, [(2, "a"), (3, "a"), (4, "b"), (5, None)], "price int, brand string"
    )
    current_df = create_df(spark, [(5, None), (9, "null")], "price int, brand string")
    actual = drift.compute_feature_drift(
        reference_df, current_df, ["price"], ["brand"]
    ).collect()
    assert sorted(actual) == [("brand", 4, 2, 0.75, 1), ("price", 4, 2, 0.75, 1)]


def test_float_ranges(spark):
    rows = [
        (1.0, 1e39, 0.1),
        (1 + 2**-30, 0.1, 0.1),
        (-0.0, None, 0.1),
        (0.0, None, 0.1),
        (float("nan"), None, 0.1),
    ]
    actual = profiling.float_ranges(
        create_df(spark, rows, "score double, huge double, price double")
    ).collect()
    assert actual == [
        ("score", 0, 1 + 2**-30, "float", 1, 2**-30, 3, 2),
        ("huge", 0.1, 1e39, "double", 0, 0, 2, 2),
    ]
