"""DuckDB reference SQL for the customer queries, run against views named after the tables."""

from cartcast.queries.events_sql import MERGED_EVENTS

_IS_PURCHASE = (
    "event_type = 'purchase' AND user_id IS NOT NULL AND user_session IS NOT NULL"
)


def _rfm_metrics_sql(events: str, as_of: str) -> str:
    return f"""
    SELECT user_id, (epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(event_time))) / 86400e6 AS recency,
        count(DISTINCT user_session) AS frequency, coalesce(sum(price), 0)::DOUBLE AS monetary
    FROM {events} WHERE {_IS_PURCHASE} GROUP BY user_id"""


def _segments_sql(metrics: str) -> str:
    return f"""
    WITH metrics AS ({metrics}), cuts AS (
        SELECT *, quantile_cont(recency, [0.25, 0.5, 0.75]) OVER () AS r,
            quantile_cont(frequency, [0.25, 0.5, 0.75]) OVER () AS f,
            quantile_cont(monetary, [0.25, 0.5, 0.75]) OVER () AS m
        FROM metrics
    ), scored AS (
        SELECT user_id, recency, frequency, monetary,
            CASE WHEN recency <= r[1] THEN 1 WHEN recency <= r[2] THEN 2 WHEN recency <= r[3] THEN 3
                 ELSE 4 END AS r_quartile,
            CASE WHEN frequency <= f[1] THEN 4 WHEN frequency <= f[2] THEN 3 WHEN frequency <= f[3] THEN 2
                 ELSE 1 END AS f_quartile,
            CASE WHEN monetary <= m[1] THEN 4 WHEN monetary <= m[2] THEN 3 WHEN monetary <= m[3] THEN 2
                 ELSE 1 END AS m_quartile
        FROM cuts
    )
    SELECT *, concat(r_quartile, f_quartile, m_quartile) AS rfm_segmentation,
        r_quartile + f_quartile + m_quartile AS rfm_score,
        coalesce(['Champions', 'Loyal Customers', 'Potential Loyalist', 'Promising', 'About To Sleep',
                  'Can’t Lose Them', 'Hibernating'][rfm_score - 2], 'Lost') AS rfm_label
    FROM scored"""


def _segments_before_sql(cutoff: str) -> str:
    return _segments_sql(
        _rfm_metrics_sql(
            f"(SELECT * FROM shop_events WHERE event_time < '{cutoff}')", cutoff
        )
    )


SESSION_ORDERS = f"""
SELECT user_session, user_id, max(event_time) AS date_order, count(*) AS quantity,
    coalesce(sum(price), 0)::DECIMAL(28,2) AS money_spent
FROM shop_events WHERE {_IS_PURCHASE} GROUP BY user_session, user_id
"""

RFM_METRICS = _rfm_metrics_sql("shop_events", "2019-11-01")

RFM_METRICS_WITH_LAST_PURCHASE = f"""
SELECT user_id, last_purchase, recency, frequency, monetary FROM ({RFM_METRICS})
JOIN (SELECT user_id, max(date_order) AS last_purchase FROM ({SESSION_ORDERS}) GROUP BY 1) USING (user_id)
"""

RFM_QUARTILES = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count({measure}) AS users, quantile_cont({measure}, 0.25) AS q25,
        quantile_cont({measure}, 0.5) AS q50, quantile_cont({measure}, 0.75) AS q75
    FROM ({RFM_METRICS})"""
    for measure in ("recency", "frequency", "monetary")
)

RFM_SEGMENTS = _segments_sql(RFM_METRICS)

MID_MONTH_SEGMENTS = _segments_before_sql("2019-10-16")


def _rounded_mean_sql(measure: str, scale_factor: int) -> str:
    """Return SQL for the mean rounded half to even at one decimal place, using integer arithmetic."""
    divisor = f"(2 * nullif(count({measure}), 0)::HUGEINT * {scale_factor})"
    total = f"sum(round({measure} * {scale_factor})::HUGEINT)"
    dividend = f"(20 * abs({total}) + {divisor} // 2)"
    tenths = f"{dividend} // {divisor} - if({dividend} % {divisor} = 0, ({dividend} // {divisor}) % 2, 0)"
    return f"sign({total}) * ({tenths})::DOUBLE / 10 AS {measure}_mean"


SEGMENT_SUMMARY = f"""
SELECT rfm_label, count(*) AS users, {_rounded_mean_sql("recency", 86_400_000_000)},
    {_rounded_mean_sql("frequency", 1)}, {_rounded_mean_sql("monetary", 100)}
FROM ({RFM_SEGMENTS}) GROUP BY rfm_label
"""

SEGMENT_MIGRATION = f"""
WITH moves AS (
    SELECT coalesce(earlier.rfm_label, 'New') AS from_label, later.rfm_label AS to_label, count(*) AS users
    FROM ({_segments_before_sql("2019-11-01")}) later LEFT JOIN ({MID_MONTH_SEGMENTS}) earlier USING (user_id)
    GROUP BY 1, 2
)
SELECT *, users / sum(users) OVER (PARTITION BY from_label) AS share FROM moves
"""

SEGMENT_TOP_BRANDS = f"""
SELECT rfm_label, (row_number() OVER (PARTITION BY rfm_label ORDER BY count(*) DESC, brand))::INT AS rank,
    brand, count(*) AS purchases
FROM shop_events JOIN ({RFM_SEGMENTS}) USING (user_id)
WHERE {_IS_PURCHASE} AND brand IS NOT NULL GROUP BY rfm_label, brand QUALIFY rank <= 10
"""

ORDER_SEGMENTS = _segments_sql("""
SELECT o_custkey AS user_id,
    ((SELECT epoch_us(max(o_orderdate)::DATE + INTERVAL 1 DAY) FROM orders) - epoch_us(max(o_orderdate)))
        / 86400e6 AS recency,
    count(*) AS frequency,
    coalesce(sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(18,2))), 0)::DOUBLE AS monetary
FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
""")

REFRESHED_SEGMENTS = f"""
SELECT user_id, recency, frequency, monetary, rfm_label
FROM ({_segments_sql(_rfm_metrics_sql(f"({MERGED_EVENTS})", "2019-11-04"))})
"""

BUYER_COHORTS = """
    WITH bought AS (
        SELECT user_id, coalesce(price, 0) AS price, date_trunc('week', event_time)::DATE AS monday,
            min(date_trunc('week', event_time)::DATE) OVER (PARTITION BY user_id) AS cohort_week
        FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL),
    sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_buyers FROM bought GROUP BY ALL),
    cells AS (
        SELECT cohort_week, (monday - cohort_week) // 7 AS weeks_later, count(DISTINCT user_id) AS buyers,
            sum(price) AS spent
        FROM bought GROUP BY ALL)
    SELECT cohort_week, weeks_later, cohort_buyers, buyers, 100 * buyers / cohort_buyers AS retained_pct,
        spent::DOUBLE AS revenue,
        (sum(spent) OVER (PARTITION BY cohort_week ORDER BY weeks_later))::DOUBLE / cohort_buyers AS value_per_buyer
    FROM cells JOIN sizes USING (cohort_week)"""
