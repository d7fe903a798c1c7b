"""Test ranks, running totals, quartiles and rounding against pure Python reference implementations."""

import itertools
import random
from bisect import bisect_right
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cartcast.operators import ranking, rfm
from tests.support import collect_by_key, create_df, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_ranks_are_consecutive_across_slices(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["big"] * 8 + ["", "small"]), rng.randrange(5), f"n{index}")
        for index in range(900)
    ]
    df = create_df(spark, rows, "team string, points int, name string")
    order_by = [desc("points"), "name"]
    with settings(spark, NO_COALESCE_CONF):
        assert (
            ranking.with_range_slice(df, order_by).select("slice").distinct().count()
            == 8
        )
        ranked_rows = ranking.with_rank(df, "rank", order_by, ["team"]).collect()

    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    teams = itertools.groupby(sorted_rows, key=lambda row: row[0])
    assert sorted(ranked_rows) == sorted(
        (*row, rank) for _, team in teams for rank, row in enumerate(team, start=1)
    )


def test_large_range_is_split_into_multiple_slices(spark):
    df = spark.range(100_000)
    slice_sizes_df = ranking.with_range_slice(df, [desc("id")]).groupBy("slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 10_000
    ranked_df = ranking.with_rank(df, "rank", [desc("id")])
    assert ranked_df.filter("rank = 100000 - id").count() == 100_000


def test_running_totals_over_value_slices(spark):
    df = spark.range(5000).selectExpr(
        "id", "pow(id - 2000, 3) AS value", "id % 7 - 2 AS amount"
    )
    sliced_df = ranking.with_value_slice(df, "value", source=df)
    assert sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 500

    totals_df = ranking.with_running_totals(
        sliced_df, {"sum": col("amount")}, slice_by=["slice"], order_by=["value"]
    )
    expected = list(itertools.accumulate(index % 7 - 2 for index in range(5000)))
    assert totals_df.orderBy("id").select("sum", "sum_total").collect() == [
        (value, expected[-1]) for value in expected
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9])
def test_binary_search(spark, size):
    boundaries = [2.0 * index for index in range(size)]
    df = create_df(
        spark,
        [(boundaries, float(value)) for value in range(-1, 19)],
        "cuts array<double>, value double",
    )
    actual = ranking.with_count_at_most(df, "found", "cuts", "value", size).collect()
    assert all(row.found == bisect_right(boundaries, row.value) for row in actual)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_with_small_and_large_limits(spark, limit):
    top_df = ranking.get_top_n_per_group(spark.range(2000), limit, [desc("id")])
    assert sorted(top_df.collect()) == [
        (2000 - rank, rank) for rank in range(limit, 0, -1)
    ]


def test_segment_means_round_half_to_even(spark):
    spend_by_segment = {
        "a": [0.05],
        "b": [0.15],
        "c": [0.2, 0.3],
        "d": [-0.35],
        "e": [0.25, 0.25, 0.26],
        "f": [1.1, 1.2],
    }
    rows = [
        (label, None, 1, spend)
        for label, values in spend_by_segment.items()
        for spend in values
    ]
    segments_df = create_df(
        spark,
        rows,
        "rfm_label string, recency double, frequency bigint, monetary double",
    )
    for label, row in collect_by_key(
        rfm.summarize_segments(segments_df), "rfm_label"
    ).items():
        mean = sum(Fraction(str(spend)) for spend in spend_by_segment[label]) / len(
            spend_by_segment[label]
        )
        assert (row.recency_mean, row.monetary_mean) == (None, float(round(mean, 1)))
