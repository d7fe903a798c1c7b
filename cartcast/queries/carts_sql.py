"""DuckDB reference SQL for the cart queries, run against views named after the tables."""

from cartcast.queries.customers_sql import MID_MONTH_SEGMENTS, RFM_SEGMENTS
from cartcast.queries.events_sql import COMPLETE_EVENTS, IS_COMPLETE, MERGED_EVENTS


def _labels_sql(events: str) -> str:
    return f"""
    SELECT cart.*, (EXISTS (
        SELECT 1 FROM {events} bought WHERE bought.event_type = 'purchase'
        AND bought.user_session = cart.user_session AND bought.product_id = cart.product_id
    ))::INT AS is_purchased
    FROM {events} cart WHERE event_type = 'cart' AND user_session IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_session, product_id ORDER BY event_seq) = 1"""


def _engaged_events_sql(events: str) -> str:
    return f"""
    SELECT * FROM {events} WHERE user_id IN (
        SELECT user_id FROM {events} WHERE event_type IN ('cart', 'purchase')
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_seq) = 1 AND {IS_COMPLETE})"""


def _session_activity_sql(events: str) -> str:
    return f"""
    SELECT user_session, count(event_type) AS activity_count FROM ({_engaged_events_sql(events)})
    WHERE user_session IS NOT NULL GROUP BY user_session"""


def _features_sql(events: str) -> str:
    return f"""
    SELECT labelled.*, (isodow(event_time) - 1)::INT AS event_weekday,
        string_split(category_code, '.')[1] AS category_code_level1,
        string_split(category_code, '.')[2] AS category_code_level2,
        coalesce(activity_count, 0) AS activity_count
    FROM (SELECT * FROM ({_labels_sql(events)}) WHERE {IS_COMPLETE}) labelled
    LEFT JOIN ({_session_activity_sql(events)}) USING (user_session)"""


def label_encode_sql(table: str) -> str:
    """Return SQL that label-encodes the categorical columns of a feature table."""
    categorical_cols = (
        "brand",
        "event_weekday",
        "category_code_level1",
        "category_code_level2",
        "rfm_label",
    )
    encoding_exprs = ", ".join(
        f"(dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}"
        for name in categorical_cols
    )
    return f"SELECT * REPLACE ({encoding_exprs}) FROM {table}"


CART_LABELS = _labels_sql("shop_events")

CART_LABELS_BY_PAIR = f"""
SELECT user_session, product_id, event_seq, user_id, price, is_purchased FROM ({CART_LABELS})
"""

ENGAGED_USER_EVENTS = _engaged_events_sql("shop_events")

SESSION_ACTIVITY = _session_activity_sql("shop_events")

CART_FEATURES = _features_sql("shop_events")

BRAND_ABANDONMENT = f"""
SELECT brand, count(*) AS carts, count(*) FILTER (is_purchased = 0) AS abandoned_carts,
    100 * abandoned_carts / carts AS abandoned_percent,
    coalesce(sum(price) FILTER (is_purchased = 0), 0)::DECIMAL(28,2) AS abandoned_value
FROM ({CART_LABELS}) WHERE brand IS NOT NULL GROUP BY brand
"""

NULL_POLICY_DIFFERENCES = f"""
SELECT user_session, product_id,
    late.event_seq AS late_event_seq, late.is_purchased AS late_label, late.activity_count AS late_activity,
    early.event_seq AS early_event_seq, early.is_purchased AS early_label,
    early.activity_count AS early_activity
FROM ({CART_FEATURES}) late FULL JOIN ({_features_sql(COMPLETE_EVENTS)}) early USING (user_session, product_id)
WHERE NOT coalesce(
    late_event_seq = early_event_seq AND late_label = early_label AND late_activity = early_activity, false)
"""

CARTS_WITH_PRIOR_SEGMENT = f"""
SELECT event_seq, user_id, rfm_label, is_purchased
FROM ({CART_LABELS}) LEFT JOIN ({MID_MONTH_SEGMENTS}) USING (user_id) WHERE event_time >= '2019-10-16'
"""

TRAINING_TABLE = f"""
SELECT event_seq, brand, price::DOUBLE AS price, event_weekday, category_code_level1, category_code_level2,
    activity_count, rfm_label, is_purchased
FROM ({CART_FEATURES}) LEFT JOIN ({RFM_SEGMENTS}) USING (user_id)
"""

ENCODED_TRAINING_TABLE = label_encode_sql(f"({TRAINING_TABLE})")

COMPLETE_CARTS = f"""
SELECT event_seq, event_time, event_type, product_id, category_code, brand, price, user_id, user_session,
    event_time::DATE AS event_date, is_purchased, event_weekday, category_code_level1, category_code_level2,
    activity_count
FROM ({_features_sql(COMPLETE_EVENTS)})
"""

REFRESHED_CART_LABELS = f"""
SELECT user_session, product_id, fresh.event_seq, fresh.price, fresh.is_purchased,
    stale.is_purchased AS previous_is_purchased
FROM ({_labels_sql(f"({MERGED_EVENTS})")}) fresh LEFT JOIN ({CART_LABELS}) stale USING (user_session, product_id)
"""

POINT_IN_TIME_FEATURES = f"""
SELECT cart.* REPLACE (earlier AS activity_count) FROM ({CART_FEATURES}) cart JOIN (
    SELECT event_seq, row_number() OVER (PARTITION BY user_session ORDER BY event_time, event_seq) - 1 AS earlier
    FROM shop_events WHERE event_time IS NOT NULL AND event_type IS NOT NULL
) USING (event_seq)
"""


def _drift_sql(name: str) -> str:
    counts = f"SELECT {name} AS value, sum(past) AS p, sum(1 - past) AS c FROM carts GROUP BY {name}"
    if name not in ("price", "activity_count"):
        return f"""
        SELECT '{name}', sum(abs(p / past_rows - c / current_rows)) / 2, sum(if(p = 0, c, 0)) FROM ({counts}), sizes"""
    return f"""
    SELECT '{name}', max(abs(gap)), sum(if(value < low OR value > high, c, 0)) FROM (
        SELECT *, sum(p) OVER below / past_rows - sum(c) OVER below / current_rows AS gap
        FROM ({counts}), sizes, (SELECT min({name}) AS low, max({name}) AS high FROM past_carts)
        WINDOW below AS (ORDER BY value))"""


_DRIFT_FEATURES = "brand price event_weekday category_code_level1 category_code_level2 activity_count rfm_label is_purchased"

FEATURE_DRIFT = f"""
WITH carts AS MATERIALIZED (
    SELECT *, 1 AS past FROM past_carts UNION ALL BY NAME SELECT *, 0 AS past FROM ({TRAINING_TABLE})
), sizes AS (
    SELECT count(*) FILTER (past = 1) AS past_rows, count(*) FILTER (past = 0) AS current_rows FROM carts
), drift(feature, distance, unseen_rows) AS ({" UNION ALL ".join(map(_drift_sql, _DRIFT_FEATURES.split()))})
SELECT feature, past_rows, current_rows, if(past_rows * current_rows > 0, distance, NULL) AS distance,
    if(past_rows * current_rows > 0, unseen_rows, NULL)::BIGINT AS unseen_rows
FROM drift, sizes
"""

PURCHASE_DELAY_CURVE = """
    WITH known AS (SELECT * FROM shop_events WHERE event_time < TIMESTAMP '2019-11-01'),
    carts AS (
        SELECT user_id, product_id, min(event_time) AS carted FROM known
        WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
    outcomes AS (
        SELECT carted, (
            SELECT min(event_time) FROM known WHERE event_type = 'purchase' AND event_time >= carted
            AND known.user_id = carts.user_id AND known.product_id = carts.product_id) AS bought
        FROM carts),
    hourly AS (
        SELECT nth, count(*) AS open_carts, count(*) FILTER (bought < carted + to_hours(nth + 1)) AS purchases
        FROM outcomes JOIN range(672) hours(nth) ON carted + to_hours(nth + 1) <= TIMESTAMP '2019-11-01'
        WHERE bought IS NULL OR bought >= carted + to_hours(nth) GROUP BY nth)
    SELECT nth AS hour, open_carts, purchases, purchases / open_carts AS hazard,
        1 - product(1 - purchases / open_carts) OVER (ORDER BY nth) AS bought_share
    FROM hourly WHERE purchases > 0"""
