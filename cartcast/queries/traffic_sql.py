"""DuckDB reference SQL for the traffic queries. Expects views named after the input tables."""

from cartcast.queries.events_sql import COMPLETE_EVENTS

_DISTINCT_PURCHASES = f"(SELECT DISTINCT * EXCLUDE (event_seq) FROM {COMPLETE_EVENTS} WHERE event_type = 'purchase')"


def _section_sql(
    section: str, source: str, column: str, limit: int | None = None
) -> str:
    return f"""(
    SELECT '{section}' AS section, (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS rank,
        {column} AS name, count(*) AS events, 100 * count(*) / sum(count(*)) OVER () AS percent
    FROM {source} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 2 LIMIT {limit or "ALL"})"""


EVENT_OVERVIEW = " UNION ALL ".join(
    [
        _section_sql("event_type", "shop_events", "event_type"),
        _section_sql("category", "shop_events", "category_code", 10),
        _section_sql("brand", "shop_events", "brand", 10),
    ]
)

COMPLETE_ROWS_REPORT = " UNION ALL ".join(
    [
        _section_sql("event_type", COMPLETE_EVENTS, "event_type"),
        _section_sql("category", COMPLETE_EVENTS, "category_code", 30),
        _section_sql("brand", COMPLETE_EVENTS, "brand", 50),
        _section_sql("purchased_brand", _DISTINCT_PURCHASES, "brand", 70),
    ]
)

EVENT_TYPE_SHARE = f"""
SELECT name AS event_type, events, percent, rank FROM ({EVENT_OVERVIEW}) WHERE section = 'event_type'
"""

TOP_CATEGORIES = f"SELECT name AS category_code, events, rank FROM ({EVENT_OVERVIEW}) WHERE section = 'category'"

TOP_BRANDS = f"SELECT name AS brand, events, rank FROM ({EVENT_OVERVIEW}) WHERE section = 'brand'"

TOP_PURCHASED_BRANDS = f"""
SELECT name AS brand, events AS purchases, rank FROM ({COMPLETE_ROWS_REPORT}) WHERE section = 'purchased_brand'
"""

DAILY_VISITORS = f"""
SELECT event_time::DATE AS event_date, count(DISTINCT user_id) AS visitors FROM {COMPLETE_EVENTS} GROUP BY 1
"""

_FUNNEL = f"""
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    100 * carts / nullif(views, 0) AS view_to_cart,
    100 * purchases / nullif(views, 0) AS view_to_purchase,
    100 * purchases / nullif(carts, 0) AS cart_to_purchase
FROM {COMPLETE_EVENTS} WHERE event_type IN ('view', 'cart', 'purchase')
"""

CONVERSION_FUNNEL = f"SELECT {_FUNNEL}"

DAILY_FUNNEL = f"SELECT event_time::DATE AS event_date, {_FUNNEL} GROUP BY 1"

CATEGORY_FUNNEL = f"""
SELECT string_split(category_code, '.')[1] AS category_code_level1,
    string_split(category_code, '.')[2] AS category_code_level2, {_FUNNEL} GROUP BY 1, 2
"""

BRAND_COLUMN_COUNTS = """
SELECT brand, count(*) AS events, count(event_time) AS n_event_time, count(event_type) AS n_event_type,
    count(product_id) AS n_product_id, count(category_code) AS n_category_code, count(price) AS n_price,
    count(user_id) AS n_user_id, count(user_session) AS n_user_session
FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
"""

BRAND_SHARE = f"""
SELECT brand, count(*) AS events, 100 * count(*) / sum(count(*)) OVER () AS percent,
    (row_number() OVER (ORDER BY count(*), brand))::INT AS position
FROM {COMPLETE_EVENTS} GROUP BY brand
"""

BRAND_PURCHASES = f"""
SELECT brand, count(*) AS purchases, (row_number() OVER (ORDER BY count(*) DESC, brand))::INT AS rank
FROM {_DISTINCT_PURCHASES} GROUP BY brand
"""

BRAND_LEADER_RATIOS = f"""
WITH counts AS (SELECT brand, count(*) AS events FROM {COMPLETE_EVENTS} GROUP BY brand),
ordered AS (
    SELECT list(brand ORDER BY events DESC, brand) AS brands, list(events ORDER BY events DESC) AS sizes
    FROM counts HAVING count(*) > 0
)
SELECT brands[1] AS top_brand, sizes[1] AS top_events, brands[2] AS second_brand, sizes[2] AS second_events,
    brands[-1] AS last_brand, sizes[-1] AS last_events,
    100 * sizes[1] / sizes[2] AS top_to_second, 100 * sizes[1] / sizes[-1] AS top_to_last
FROM ordered
"""

# Exact counterparts of the two approximate visitor count queries.
EXACT_PERIOD_VISITORS = f"""
WITH visits AS (SELECT event_time::DATE AS day, user_id FROM {COMPLETE_EVENTS})
SELECT 'day' AS grain, day AS period_start, count(*) AS events, count(DISTINCT user_id) AS visitors
FROM visits GROUP BY 2
UNION ALL
SELECT 'week', date_trunc('week', day)::DATE, count(*), count(DISTINCT user_id) FROM visits GROUP BY 2
UNION ALL
SELECT 'all', min(day), count(*), count(DISTINCT user_id) FROM visits HAVING count(*) > 0
"""

EXACT_BRAND_VISITORS = f"""
SELECT brand, (row_number() OVER (ORDER BY count(*) DESC, brand))::INT AS rank, count(*) AS events,
    count(DISTINCT user_id) AS visitors
FROM {COMPLETE_EVENTS} GROUP BY brand ORDER BY 2 LIMIT 50
"""
