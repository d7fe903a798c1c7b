"""Test purchase delays and buyer cohorts on small synthetic datasets against hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cartcast.operators import retention
from tests.support import make_event, create_events_df


def test_purchase_delay_curve_right_censors_recent_carts(spark):
    # These times fall on one afternoon and span a daylight saving transition in the Spark session's time zone.
    actions_by_user = {
        1: [("cart", "14:00"), ("purchase", "14:00")],
        2: [
            ("purchase", "13:00"),
            ("cart", "14:00"),
            ("cart", "16:10"),
            ("purchase", "16:59"),
            ("purchase", "17:30"),
        ],
        3: [("cart", "14:00"), ("purchase", "18:00")],
        4: [("cart", "16:30"), ("purchase", "17:45")],
        5: [("cart", "17:30"), ("purchase", "17:31")],
        None: [("cart", "14:00"), ("purchase", "14:01")],
    }
    actions = [
        (user_id, *action)
        for user_id, user_actions in actions_by_user.items()
        for action in user_actions
    ]
    rows = [
        make_event(
            seq,
            event_type,
            user_id=user_id,
            user_session=f"s{seq}",
            event_time=datetime.fromisoformat(f"2019-10-05 {time}"),
        )
        for seq, (user_id, event_type, time) in enumerate(actions)
    ]
    curve_df = retention.compute_purchase_delay_curve(
        create_events_df(spark, *rows), as_of=datetime(2019, 10, 5, 18)
    )
    assert sorted(curve_df.collect()) == [
        (0, 4, 1, 1 / 4, 1 / 4),
        (2, 2, 1, 1 / 2, 5 / 8),
    ]


def test_purchase_delay_curve_rejects_zero_horizon(spark):
    with pytest.raises(ValueError, match="horizon_hours"):
        retention.compute_purchase_delay_curve(
            create_events_df(spark), datetime(2019, 11, 1), horizon_hours=0
        )


def test_buyer_cohorts_are_assigned_by_first_purchase_week(spark):
    purchase_data = [
        (1, 1, 10),
        (1, 6, 20),
        (2, 6, 30),
        (2, 14, 40),
        (3, 7, None),
        (3, 20, 5),
        (None, 1, 99),
    ]
    rows = [
        make_event(
            seq,
            "purchase",
            user_id=user_id,
            event_time=datetime(2019, 10, day, 23),
            price=price and Decimal(price),
        )
        for seq, (user_id, day, price) in enumerate(purchase_data)
    ]
    assert sorted(
        retention.compute_buyer_cohorts(
            create_events_df(spark, *rows, make_event(9, "cart", user_id=3))
        ).collect()
    ) == [
        (date(2019, 9, 30), 0, 2, 2, 100, 60, 30),
        (date(2019, 9, 30), 2, 2, 1, 50, 40, 50),
        (date(2019, 10, 7), 0, 1, 1, 100, 0, 0),
        (date(2019, 10, 7), 1, 1, 1, 100, 5, 5),
    ]
