"""Table schemas and input validation.

Timestamps are stored in UTC as ``timestamp_ntz``, so results do not depend on the session time zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
PRICE = DecimalType(18, 2)
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

LABEL = "is_purchased"


class InvalidInput(ValueError):
    """Raised when an input table has a missing column, a type mismatch or an invalid value."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw event fields, in the column order of the source CSV files.
EVENT_RECORD_SCHEMA = build_schema(
    event_time=TIMESTAMP_NTZ,
    event_type=STRING,
    product_id=BIGINT,
    category_code=STRING,
    brand=STRING,
    price=PRICE,
    user_id=BIGINT,
    user_session=STRING,
)
EVENT_FIELDS = tuple(EVENT_RECORD_SCHEMA.names)

# ``event_seq`` is an event's unique sequence number in the log. It determines which event counts as "first".
EVENTS_SCHEMA = build_schema(build_schema(event_seq=BIGINT), EVENT_RECORD_SCHEMA)
DATED_EVENTS_SCHEMA = build_schema(EVENTS_SCHEMA, event_date=DATE)

# Incremental event feed. For each event, the row with the highest ``delivery_id`` is the latest version.
FEED_SCHEMA = build_schema(
    build_schema(delivery_id=BIGINT, received_at=TIMESTAMP_NTZ), EVENTS_SCHEMA
)

# An archive of raw CSV files, one row per line. ``line_id`` orders the lines within a file.
CSV_LINES_SCHEMA = build_schema(line_id=BIGINT, file_name=STRING, line_text=STRING)

CART_FEATURES_SCHEMA = build_schema(
    brand=STRING,
    price=DOUBLE,
    event_weekday=INT,
    category_code_level1=STRING,
    category_code_level2=STRING,
    activity_count=BIGINT,
    rfm_label=STRING,
    is_purchased=INT,
)
TRAINING_TABLE_SCHEMA = build_schema(
    build_schema(event_seq=BIGINT), CART_FEATURES_SCHEMA
)
FEATURE_TABLE_SCHEMA = build_schema(build_schema(cart_id=BIGINT), CART_FEATURES_SCHEMA)

MODEL_SCORES_SCHEMA = build_schema(
    cart_id=BIGINT,
    feature_set=STRING,
    model=STRING,
    score=DOUBLE,
    is_purchased=INT,
    predict=INT,
)
FOLD_SCORES_SCHEMA = build_schema(
    cart_id=BIGINT,
    fold=INT,
    gbm=DOUBLE,
    random_forest=DOUBLE,
    logistic=DOUBLE,
    is_purchased=INT,
)
ORDERS_SCHEMA = build_schema(
    o_custkey=BIGINT, o_totalprice=DOUBLE, o_orderdate=TIMESTAMP_NTZ
)


def require_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the columns in ``schema``, or raise ``InvalidInput`` listing all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise InvalidInput(f"{source_name}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(*schema.names)


def require_binary_label(df: DataFrame, source_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InvalidInput`` if any label is null or not 0 or 1."""
    invalid_count = df.filter(f"{LABEL} IS NULL OR {LABEL} NOT IN (0, 1)").count()
    if invalid_count:
        raise InvalidInput(
            f"{source_name}: {LABEL} must be 0 or 1, but is something else in {invalid_count} row(s)"
        )
    return df
