"""Build labelled carts from events: one row per session and carted product, with a purchase label."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, min_by, struct, when

from cartcast.functions.events import (
    CART,
    PURCHASE,
    category_levels,
    event_weekday,
    has_event_type,
    is_complete,
)
from cartcast.functions.numbers import percent
from cartcast.functions.times import utc_time
from cartcast.operators.cleaning import complete_events
from cartcast.operators.joins import can_broadcast, lookup_join, salted_join
from cartcast.operators.ranking import with_position
from cartcast.operators.rfm import (
    midnight_after,
    rfm_segments,
    segments_before,
    with_segment,
)
from cartcast.schemas import LABEL, TRAINING_TABLE_SCHEMA
from cartcast.session import in_parallel
from cartcast.storage import stage_to_parquet

CART_KEY = ("user_session", "product_id")


def cart_labels(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the first cart event per session and product, labelled with ``is_purchased``. Supports streaming.

    The label is 1 if the product was purchased in that session, even before the cart event or by another user.
    A single aggregation computes both the cart and the label, with a map-side combine. Pass ``columns`` to
    select a subset of the cart's columns; the rest are pruned from both the scan and the shuffle.
    """
    columns = columns or events.columns
    value_cols = [name for name in columns if name not in CART_KEY]
    return (
        events.filter(has_event_type(CART, PURCHASE))
        .filter("user_session IS NOT NULL AND product_id IS NOT NULL")
        .groupBy(*CART_KEY)
        .agg(
            min_by(
                struct(*value_cols), when(has_event_type(CART), col("event_seq"))
            ).alias("cart"),
            F.max(has_event_type(PURCHASE)).cast("int").alias(LABEL),
        )
        .filter("cart IS NOT NULL")
        .select(
            *[name if name in CART_KEY else f"cart.{name}" for name in columns], LABEL
        )
    )


def engaged_users(events: DataFrame) -> DataFrame:
    """Return the users whose first cart or purchase event is complete, regardless of later events."""
    return (
        events.filter(has_event_type(CART, PURCHASE))
        .groupBy("user_id")
        .agg(min_by(is_complete(), "event_seq").alias("engaged"))
        .filter("engaged")
        .select("user_id")
    )


def engaged_user_events(events: DataFrame) -> DataFrame:
    """Return all events from engaged users."""
    users = stage_to_parquet(engaged_users(events), "engaged-users")
    return lookup_join(events, users, ["user_id"], "left_semi", spread_by="event_seq")


def session_activity(events: DataFrame) -> DataFrame:
    """Count engaged users' events with a non-null type in each of their sessions, as ``activity_count``."""
    return _count_session_activity(events, events)


def with_cart_attributes(carts: DataFrame) -> DataFrame:
    """Add the predictors derived from the cart event alone: weekday and category levels."""
    return carts.withColumns({"event_weekday": event_weekday(), **category_levels()})


def cart_features(events: DataFrame) -> DataFrame:
    """Return the complete labelled carts with weekday, category levels and session activity.

    Incomplete events still count towards labels and activity. To exclude them entirely, pass
    ``complete_events(events)``. The log is scanned twice: once for carts and purchases, and once to count activity.
    """
    return _build_cart_features(events, _stage_actions(events))


def actions_with_prior_activity(events: DataFrame) -> DataFrame:
    """Return cart and purchase events, with each cart's number of prior session events as ``activity_count``.

    Only events with a non-null time and type are counted, ordered by time and then ``event_seq``. The sort is
    distributed across tasks, however large a session is. Truncating the log later does not change earlier counts.
    """
    valid_events = events.filter(
        "user_session IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL"
    )
    sort_cols = ["event_time", "event_seq"]
    valid_events = valid_events.select(
        "user_session", *sort_cols, has_event_type(CART).alias("is_cart")
    )
    cart_positions = with_position(
        valid_events, "position", sort_cols, ["user_session"]
    ).filter("is_cart")
    activity = cart_positions.selectExpr("event_seq", "position - 1 AS activity_count")
    return events.filter(has_event_type(CART, PURCHASE)).join(
        activity, "event_seq", "left"
    )


def point_in_time_features(actions: DataFrame) -> DataFrame:
    """Build ``cart_features`` from ``actions_with_prior_activity``, so that activity does not leak the label."""
    carts = with_cart_attributes(complete_events(cart_labels(actions)))
    return carts.selectExpr("* EXCEPT (activity_count)", "activity_count")


def training_table(
    events: DataFrame, as_of: datetime | None = None, segments: DataFrame | None = None
) -> DataFrame:
    """Build the training table with each cart's predictors, user segment and label.

    By default the segments come from the same events, and so leak the label: a user without a segment
    made no purchases. Pass ``segments`` from an earlier period to avoid that. The activity count includes the
    purchase either way.
    """
    actions = _stage_actions(events)
    if segments is None:
        reference_time = as_of or midnight_after(events, "event_time")
        tasks = [
            partial(_build_cart_features, events, actions),
            partial(rfm_segments, actions, reference_time),
        ]
        carts, segments = in_parallel(events.sparkSession, tasks)
    else:
        carts = _build_cart_features(events, actions)
    labelled = with_segment(
        carts,
        segments,
        spread_by="event_seq",
        key_source=actions.filter(has_event_type(CART)),
    )
    return labelled.withColumn("price", col("price").cast("double")).select(
        *TRAINING_TABLE_SCHEMA.names
    )


def carts_with_prior_segment(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return labelled carts at or after ``cutoff``, with each user's segment from before the cutoff."""
    carts = cart_labels(events, ["event_seq", "event_time", "user_id"])
    carts = carts.filter(col("event_time") >= utc_time(cutoff))
    segments = segments_before(events, cutoff)
    labelled = with_segment(
        carts,
        segments,
        spread_by="event_seq",
        key_source=events.filter(has_event_type(CART)),
    )
    return labelled.select("event_seq", "user_id", "rfm_label", LABEL)


def null_policy_differences(events: DataFrame) -> DataFrame:
    """Return the carts whose ``cart_features`` differ between dropping incomplete events ``late`` and ``early``.

    Both policies are computed in the same aggregations, for about the cost of one.
    """
    complete = is_complete()
    actions = _stage_actions(events)
    # The users and carts retained by the late policy are a subset of those retained by the early policy.
    users = (
        actions.groupBy("user_id")
        .agg(
            min_by(complete, "event_seq").alias("engaged_late"),
            F.max(complete).alias("engaged_early"),
        )
        .filter("engaged_early")
    )
    activity = (
        _user_session_counts(
            users, events, {"typed": isnotnull("event_type"), "complete": complete}
        )
        .groupBy("user_session")
        .agg(
            expr("sum(if(engaged_late, typed, 0)) AS late_activity"),
            expr("sum(complete) AS early_activity"),
        )
    )
    agg_exprs = []
    for policy, included in (("late", lit(True)), ("early", complete)):
        agg_exprs.append(
            F.min(when(included & has_event_type(CART), col("event_seq"))).alias(
                f"{policy}_event_seq"
            )
        )
        agg_exprs.append(
            F.max(included & has_event_type(PURCHASE))
            .cast("int")
            .alias(f"{policy}_label")
        )
    carts = (
        actions.groupBy(*CART_KEY).agg(*agg_exprs).filter("early_event_seq IS NOT NULL")
    )

    # The late policy keeps a cart only if the first cart event is also the first complete one.
    compare_cols = ("event_seq", "label", "activity")
    late_exprs = [
        f"if(late_event_seq = early_event_seq, late_{name}, NULL) AS late_{name}"
        for name in compare_cols
    ]
    return (
        _join_sessions(carts, activity, actions)
        .filter(" OR ".join(f"late_{name} != early_{name}" for name in compare_cols))
        .selectExpr(*CART_KEY, *late_exprs, *[f"early_{name}" for name in compare_cols])
    )


def brand_abandonment(events: DataFrame) -> DataFrame:
    """Compute the count, percentage and total value of abandoned carts per brand."""
    return (
        cart_labels(events, ["brand", "price"])
        .filter("brand IS NOT NULL")
        .groupBy("brand")
        .agg(
            expr("count(*) AS carts"),
            expr(f"count_if({LABEL} = 0) AS abandoned_carts"),
            expr(
                f"coalesce(sum(price) FILTER (WHERE {LABEL} = 0), 0) AS abandoned_value"
            ),
        )
        .select(
            "brand",
            "carts",
            "abandoned_carts",
            percent("abandoned_carts", "carts").alias("abandoned_percent"),
            "abandoned_value",
        )
    )


def _stage_actions(events: DataFrame) -> DataFrame:
    """Stage cart and purchase events to Parquet, since this small subset of the log is read several times."""
    return stage_to_parquet(events.filter(has_event_type(CART, PURCHASE)), "actions")


def _build_cart_features(events: DataFrame, actions: DataFrame) -> DataFrame:
    carts = with_cart_attributes(complete_events(cart_labels(actions)))
    return _join_sessions(
        carts, _count_session_activity(events, actions), actions
    ).fillna({"activity_count": 0})


def _count_session_activity(events: DataFrame, actions: DataFrame) -> DataFrame:
    visits = _user_session_counts(
        engaged_users(actions), events, {"typed": isnotnull("event_type")}
    )
    return visits.groupBy("user_session").agg(F.sum("typed").alias("activity_count"))


def _user_session_counts(
    users: DataFrame, events: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Join ``users`` to their sessions, with a partial count per condition. Sum it to count the matching events."""
    users = stage_to_parquet(users, "engaged-users")
    use_broadcast = can_broadcast(users)
    visits = events.filter("user_session IS NOT NULL").select(
        "user_session",
        "user_id",
        *[
            condition.cast("bigint").alias(name)
            for name, condition in conditions.items()
        ],
    )
    if not use_broadcast:
        # Pre-aggregate the events to reduce the data shuffled by the join.
        visits = visits.groupBy("user_session", "user_id").agg(
            *[F.sum(name).alias(name) for name in conditions]
        )
        visits = stage_to_parquet(visits, "visits")
    return lookup_join(
        visits,
        users,
        ["user_id"],
        "inner",
        spread_by="user_session",
        small=use_broadcast,
    )


def _join_sessions(
    carts: DataFrame, sessions: DataFrame, actions: DataFrame
) -> DataFrame:
    cart_events = actions.filter(has_event_type(CART))
    return salted_join(
        carts,
        sessions,
        ["user_session"],
        "left",
        spread_by="product_id",
        key_source=cart_events,
    )
