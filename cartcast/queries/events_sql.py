"""DuckDB reference SQL for the event log queries. Expects views named after the input tables."""

_FIELDS = "event_time, event_type, product_id, category_code, brand, price, user_id, user_session"
_FIELD_NAMES = _FIELDS.split(", ")

IS_COMPLETE = "(" + " AND ".join(f"{name} IS NOT NULL" for name in _FIELD_NAMES) + ")"
COMPLETE_EVENTS = f"(SELECT * FROM shop_events WHERE {IS_COMPLETE})"

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_CSV_LINE = ",".join([_CSV_FIELD] * len(_FIELD_NAMES))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(CASE WHEN starts_with(raw.{name}, '"') THEN replace(raw.{name}[2:-2], '""', '"')
        ELSE raw.{name} END, '') AS {name}"""
    for name in _FIELD_NAMES
)

_VALIDATED_LINES = f"""
WITH matched AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
        regexp_full_match(line_text, '{_CSV_LINE}') AS well_shaped,
        regexp_extract(line_text, '^{_CSV_LINE}$', {_FIELD_NAMES}) AS raw
    FROM event_csv_lines
), texts AS (
    SELECT * EXCLUDE (raw), {_UNQUOTED_FIELDS} FROM matched
), pieces AS (
    SELECT *, try_strptime(event_time[1:19], '%Y-%m-%d %H:%M:%S') AS local_time,
        CASE WHEN event_time[20:] = ' UTC' THEN 0
             WHEN regexp_full_match(event_time[20:], ' [+-][0-9][0-9]:[0-5][0-9]')
             THEN if(event_time[21] = '-', -1, 1)
                  * (try_cast(event_time[22:23] AS INT) * 60 + try_cast(event_time[25:26] AS INT))
        END AS offset_minutes
    FROM texts
), judged AS (
    SELECT *, local_time - to_minutes(offset_minutes) AS utc_time,
        CASE WHEN line_text IN ('', '{",".join(_FIELD_NAMES)}') THEN 'skipped'
             WHEN NOT well_shaped THEN 'shape'
             WHEN event_time IS NOT NULL AND NOT coalesce(
                 strftime(local_time, '%Y-%m-%d %H:%M:%S') = event_time[1:19]
                 AND year(local_time) >= 1 AND abs(offset_minutes) <= 18 * 60, false) THEN 'time'
             WHEN NOT regexp_full_match(price, '-?[0-9]{{1,16}}([.][0-9]{{1,2}})?')
                 OR NOT regexp_full_match(product_id, '-?[0-9]+') OR NOT regexp_full_match(user_id, '-?[0-9]+')
                 OR (product_id IS NOT NULL AND try_cast(product_id AS BIGINT) IS NULL)
                 OR (user_id IS NOT NULL AND try_cast(user_id AS BIGINT) IS NULL) THEN 'number'
             ELSE 'accepted' END AS status
    FROM pieces
)"""

INGESTED_EVENTS = f"""{_VALIDATED_LINES}
SELECT row_number() OVER (ORDER BY file_name, line_id) AS event_seq, utc_time AS event_time, event_type,
    try_cast(product_id AS BIGINT) AS product_id, category_code, brand,
    try_cast(price AS DECIMAL(18,2)) AS price, try_cast(user_id AS BIGINT) AS user_id, user_session,
    utc_time::DATE AS event_date
FROM judged WHERE status = 'accepted'
"""

QUARANTINED_LINES = f"""{_VALIDATED_LINES}
SELECT file_name, line_no, status AS reason, line_text FROM judged WHERE status NOT IN ('accepted', 'skipped')
"""

FILE_SUMMARY = f"""{_VALIDATED_LINES}
SELECT file_name, count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status NOT IN ('accepted', 'skipped')) AS rejected,
    min(utc_time) FILTER (status = 'accepted') AS first_event,
    max(utc_time) FILTER (status = 'accepted') AS last_event
FROM judged GROUP BY file_name
"""

_STORED_TYPES = {
    "event_seq": "bigint",
    "event_time": "timestamp_ntz",
    "event_type": "string",
    "product_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "decimal(18,2)",
    "user_id": "bigint",
    "user_session": "string",
}
TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
        count({name}) AS non_null_rows, count(*) AS total_rows, count(*) FILTER ({IS_COMPLETE}) AS complete_rows
    FROM shop_events"""
    for position, (name, data_type) in enumerate(_STORED_TYPES.items(), start=1)
)

_INTEGER_COLUMNS = {
    "shop_events": ("event_seq", "product_id", "user_id"),
    "past_carts": ("cart_id", "event_weekday", "activity_count", "is_purchased"),
}
INTEGER_RANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
        min({name})::BIGINT AS min_value, max({name})::BIGINT AS max_value,
        CASE WHEN min({name}) > -128 AND max({name}) < 127 THEN 'tinyint'
             WHEN min({name}) > -32768 AND max({name}) < 32767 THEN 'smallint'
             WHEN min({name}) > -2147483648 AND max({name}) < 2147483647 THEN 'int'
             ELSE 'bigint' END AS narrow_type
    FROM {table}"""
    for table, column_names in _INTEGER_COLUMNS.items()
    for name in column_names
)

DISTINCT_EVENTS = f"""
SELECT min(event_seq) AS event_seq, {_FIELDS}, count(*) AS copies FROM shop_events GROUP BY {_FIELDS}
"""

FIRST_CARTS_AND_PURCHASES = """
SELECT * FROM shop_events WHERE event_type IN ('cart', 'purchase')
QUALIFY event_seq = min(event_seq) OVER (PARTITION BY event_type, product_id, price, user_id, user_session)
"""

LATEST_DELIVERIES = f"""
SELECT event_seq, {_FIELDS}, delivery_id AS last_delivery_id,
    count(*) OVER (PARTITION BY event_seq) AS deliveries
FROM event_feed QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY event_seq)
"""

MERGED_EVENTS = f"""
SELECT event_seq, {_FIELDS}, event_time::DATE AS event_date, delivery_id AS last_delivery_id
FROM (SELECT * FROM shop_events UNION ALL BY NAME SELECT * FROM event_feed)
QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY delivery_id DESC NULLS LAST) = 1
"""
