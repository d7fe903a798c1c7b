"""Tests on 14 synthetic events with manually calculated labels, activity counts and RFM segments."""

from datetime import datetime, timedelta, timezone

import pytest

from cartcast.operators import brands, carts, rfm, traffic
from cartcast.operators.cleaning import complete_events
from cartcast.plans.ingest import ingest_events
from cartcast.schemas import EVENTS_SCHEMA
from tests.support import collect_by_key

EVENT_LOG_CSV = """\
event_time,event_type,product_id,category_code,brand,price,user_id,user_session
2019-10-01 10:00:00 UTC,view,1,electronics.smartphone,acme,100.00,1,s1
2019-10-01 10:01:00 UTC,cart,1,electronics.smartphone,acme,100.00,1,s1
2019-10-01 10:02:00 UTC,cart,1,electronics.smartphone,acme,90.00,1,s1
2019-10-01 12:00:00 UTC,purchase,1,electronics.smartphone,acme,90.00,1,s1
2019-10-01 12:00:00 UTC,purchase,1,electronics.smartphone,acme,90.00,1,s1
2019-10-06 09:00:00 UTC,cart,2,appliances.kitchen.oven,,50.00,2,s2
2019-10-06 09:05:00 UTC,cart,3,toys,bolt,20.00,2,s2
2019-10-12 00:00:00 UTC,purchase,4,apparel.shoes.boots,core,40.00,3,s3
2019-10-12 00:10:00 UTC,cart,4,apparel.shoes.boots,core,40.00,3,s3
2019-10-12 00:20:00 UTC,view,5,,core,10.00,3,s3
2019-10-21 08:00:00 UTC,cart,1,electronics.smartphone,acme,100.00,4,s4
2019-10-22 00:00:00 UTC,purchase,1,electronics.smartphone,acme,100.00,4,s5
2019-10-27 00:00:00 UTC,purchase,6,electronics.audio,bolt,200.00,5,s6
2019-10-31 18:00:00 UTC,purchase,6,electronics.audio,bolt,300.00,4,s7
"""


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    (landing_dir / "october.csv").write_text(EVENT_LOG_CSV)
    return ingest_events(
        spark, str(landing_dir), str(tmp_path_factory.mktemp("loaded"))
    ).select(*EVENTS_SCHEMA.names)


def features(events_df):
    rows = collect_by_key(carts.cart_features(events_df), "event_seq")
    return {
        seq: (row.price, row.event_weekday, row.is_purchased, row.activity_count)
        for seq, row in rows.items()
    }


def test_first_cart_is_labelled_by_matching_purchase_in_same_session(events):
    labels = dict(
        carts.cart_labels(events).select("event_seq", "is_purchased").collect()
    )
    assert labels == {2: 1, 6: 0, 7: 0, 9: 1, 11: 0}


def test_activity_count_is_zero_when_first_cart_is_incomplete(events):
    assert features(events) == {
        2: (100, 1, 1, 5),
        7: (20, 6, 0, 0),
        9: (40, 5, 1, 3),
        11: (100, 0, 0, 1),
    }


def test_dropping_incomplete_events_first_changes_activity_counts(events):
    expected = {
        2: (100, 1, 1, 5),
        7: (20, 6, 0, 1),
        9: (40, 5, 1, 2),
        11: (100, 0, 0, 1),
    }
    assert features(complete_events(events)) == expected
    assert set(
        collect_by_key(carts.null_policy_differences(events), "late_event_seq")
    ) == {7, 9}


@pytest.mark.parametrize(
    "as_of", [None, datetime(2019, 11, 1, 2, tzinfo=timezone(timedelta(hours=2)))]
)
def test_rfm_segments_as_of_midnight_after_last_event(events, as_of):
    segments_df = rfm.rfm_segments(events, as_of).drop(
        "r_quartile", "f_quartile", "m_quartile"
    )
    assert sorted(segments_df.collect()) == [
        (1, 30.5, 1, 180, "443", 11, "Lost"),
        (3, 20.0, 1, 40, "344", 11, "Lost"),
        (4, 0.25, 2, 400, "111", 3, "Champions"),
        (5, 5.0, 1, 200, "242", 8, "Can’t Lose Them"),
    ]


def test_training_table_uses_prior_period_segments(events):
    segments_df = rfm.segments_before(events, datetime(2019, 10, 16))
    labels = dict(
        carts.training_table(events, segments=segments_df)
        .select("event_seq", "rfm_label")
        .collect()
    )
    assert labels == {2: "Hibernating", 7: None, 9: "Hibernating", 11: None}


def test_funnel_matches_event_types_by_name_not_frequency(events):
    assert traffic.conversion_funnel(events).collect() == [(2, 6, 6, 300, 300, 100)]


def test_duplicate_purchase_is_counted_once(events):
    assert sorted(brands.brand_purchases(events).collect()) == [
        ("acme", 2, 1),
        ("bolt", 2, 2),
        ("core", 1, 3),
    ]
