"""Strict CSV field parsers. Each returns null for malformed input instead of raising.

Spark's CSV reader and casts are too permissive to decide which records to quarantine: they trim whitespace,
round values and tolerate unescaped quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMEZONE_PATTERN = r"(?:UTC|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_INTEGER_PATTERN = r"-?[0-9]+"
_PRICE_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    # A line never contains a newline, so newlines can safely replace the commas that delimit fields.
    newline_delimited = regexp_replace(
        concat(lit(","), line), f",{_FIELD_PATTERN}", "\n$1$2"
    )
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(~line.contains('"'), split(line, ",")).when(
        _is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        split(unquoted, "\n"),
    )


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` plus a time zone (``UTC``, ``+HH:MM`` or ``-HH:MM``) into a UTC timestamp."""
    local_ts = substring_index(text, " ", 2).try_cast("timestamp_ntz")
    offset = substring_index(text, " ", -1).try_cast("interval hour to minute")
    utc_ts = when(text.endswith("UTC"), local_ts).otherwise(local_ts - offset)
    return when(
        _is_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN} {_TIMEZONE_PATTERN}"),
        utc_ts,
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional minus sign."""
    return when(_is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """Parse a price with up to 16 integer digits, up to two decimal places and an optional minus sign."""
    return when(_is_full_match(text, _PRICE_PATTERN), text.try_cast("decimal(18,2)"))


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
