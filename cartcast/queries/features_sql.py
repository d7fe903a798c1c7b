"""DuckDB reference SQL for the feature table queries. Expects views named after the input tables."""

from cartcast.queries.carts_sql import label_encode_sql

_CATEGORICAL_COLUMNS = (
    "brand",
    "category_code_level1",
    "category_code_level2",
    "rfm_label",
)
_NUMERIC_COLUMNS = ("price", "event_weekday", "activity_count")
_COLUMNS_BY_KIND = {
    "categorical": _CATEGORICAL_COLUMNS,
    "numeric": _NUMERIC_COLUMNS,
    "target": ("is_purchased",),
}

FEATURE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{kind}' AS kind, count(*) AS total_rows,
        count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values
    FROM past_carts"""
    for kind, column_names in _COLUMNS_BY_KIND.items()
    for name in column_names
)

CONVERSION_BY_LEVEL = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, {level_expr}::VARCHAR AS level,
        count(*) FILTER (is_purchased = 1) AS purchased, count(*) FILTER (is_purchased = 0) AS not_purchased,
        avg(is_purchased) AS purchase_rate
    FROM past_carts GROUP BY 2"""
    for feature, level_expr in [
        ("all", "'all'"),
        *[(name, name) for name in (*_CATEGORICAL_COLUMNS, "event_weekday")],
    ]
)

LABEL_DICTIONARIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, (row_number() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS code,
        {name}::VARCHAR AS level
    FROM past_carts GROUP BY {name}"""
    for name in (*_CATEGORICAL_COLUMNS, "event_weekday", "is_purchased")
)

ENCODED_CARTS = label_encode_sql("past_carts")

_NUMERIC_ENTRIES = " UNION ALL ".join(
    f"SELECT cart_id, '{name}' AS feature, {slot} AS slot, {name}::DOUBLE AS value FROM past_carts"
    for slot, name in enumerate(_NUMERIC_COLUMNS)
)
_CATEGORICAL_ENTRIES = " UNION ALL ".join(
    f"SELECT cart_id, '{name}' AS feature, {block} AS block, {name} AS level FROM past_carts"
    for block, name in enumerate(_CATEGORICAL_COLUMNS)
)
DESIGN_MATRIX = f"""
{_NUMERIC_ENTRIES} UNION ALL
SELECT cart_id, feature, (2 + dense_rank() OVER (ORDER BY block, level NULLS LAST))::INT, 1
FROM ({_CATEGORICAL_ENTRIES})
"""
