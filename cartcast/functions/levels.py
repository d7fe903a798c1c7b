"""Null-safe encoding of categorical levels as unique, non-null string tokens.

Joins and MLlib's indexers drop nulls, and a plain sentinel such as ``'null'`` could collide with a real brand.
Non-null values are prefixed with ``=``, and null is encoded as ``null``. Tokens preserve string order, nulls last.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def token_sql(column: str) -> str:
    """Return a SQL expression that encodes a column's value as a token."""
    return f"coalesce(concat('=', CAST(`{column}` AS STRING)), 'null')"


def decode_level_token(token_col: str) -> Column:
    """Decode a token column back to its string value or null."""
    return expr(
        f"CASE WHEN startswith(`{token_col}`, '=') THEN substring(`{token_col}`, 2) END"
    )
