"""Test helpers for building small inputs and comparing results."""

import itertools
import math
import re
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast.models import learners
from cartcast.schemas import EVENTS_SCHEMA
from cartcast.sources.tables import CATALOG


def create_arrow_table(rows, schema):
    """Create an Arrow table from dicts or from tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from rows. The schema may be a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_event(event_seq, event_type, **overrides):
    """Build a complete event record, using defaults for unspecified fields."""
    defaults = {
        "event_time": datetime(2019, 10, 1, 12),
        "product_id": 1,
        "category_code": "garden.tools",
        "brand": "acme",
        "price": Decimal(10),
        "user_id": 1,
        "user_session": "s1",
    }
    return {"event_seq": event_seq, "event_type": event_type, **defaults, **overrides}


def create_events_df(spark, *events):
    """Create a DataFrame from event records."""
    return create_df(spark, events, EVENTS_SCHEMA)


def create_synthetic_carts_df(spark, start, stop):
    """Generate carts labelled as purchased for short sessions or every fourth brand, with 5% of labels flipped."""
    return (
        spark.range(start, stop, 1, 2)
        .selectExpr(
            "id AS cart_id",
            "pmod(hash('brand', id), 40) AS brand_number",
            "concat('brand ', brand_number) AS brand",
            "pmod(hash('price', id), 20000) / 100 AS price",
            "pmod(hash('day', id), 7) AS event_weekday",
            "array('toys', 'tools', '')[pmod(hash('first', id), 3)] AS category_code_level1",
            "array('large', 'small', NULL)[pmod(hash('second', id), 3)] AS category_code_level2",
            "bigint(pmod(hash('activity', id), 12)) AS activity_count",
            "array('Lost', 'Champions', NULL)[pmod(hash('segment', id), 3)] AS rfm_label",
            "int((activity_count < 3 OR brand_number % 4 = 0) != (pmod(hash('flip', id), 20) = 0)) AS is_purchased",
        )
        .drop("brand_number")
    )


def make_small_learners():
    """Build base learners just large enough to fit the data from ``create_synthetic_carts_df``."""
    base_learners = [
        learners.boosted_trees(trees=2, depth=2),
        learners.random_forest(6, 3),
        learners.logistic_regression(),
    ]
    return dict(zip(learners.BASE_MODELS, base_learners))


def collect_by_key(df, *key_cols):
    """Collect a DataFrame into a dict of rows indexed by key, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def run_sql(sql, data_dir, tables=CATALOG):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(conn.sql(sql))


def assert_same_table(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = _get_sorted_rows(actual)
    expected_rows = _get_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def compute_pairwise_auc(labels_and_scores):
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    pairs = list(labels_and_scores)
    positives, negatives = (
        [score for label, score in pairs if label == target_label]
        for target_label in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with descriptions of the physical plan nodes executed in the block."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    spark.range(1).collect()
    plan_nodes = []
    baseline_execution_id = iter_executions().next().executionId()
    yield plan_nodes
    recent_executions = iter_executions()
    while (execution := recent_executions.next()).executionId() > baseline_execution_id:
        plan_nodes += _parse_executed_steps(execution.physicalPlanDescription())


def get_shuffle_bytes_written(spark):
    """Return the total shuffle bytes written by the local session so far."""
    scala_context = spark.sparkContext._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    return scala_context.statusStore().executorSummary("driver").totalShuffleWrite()


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure_at_call(monkeypatch, target, name, call_number, after=False):
    """Patch a function to raise ``Stopped`` on its nth call, running the original first if ``after`` is set."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, name, wrapper)


def _parse_executed_steps(formatted_plan):
    """Return the numbered nodes of a formatted plan, excluding those that AQE replaced before they ran."""
    blocks = [block.strip() for block in formatted_plan.split("\n\n")]
    plan_trees = "".join(
        block.partition("== Initial Plan ==")[0]
        for block in blocks
        if not block.startswith("(")
    )
    executed_node_ids = tuple(re.findall(r"\(\d+\)", plan_trees))
    return [f"{block}\n" for block in blocks if block.startswith(executed_node_ids)]


def _get_sorted_rows(table):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-13)
    return found == wanted
