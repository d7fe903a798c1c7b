"""Tests for source mixing: hand-computed and iteratively computed targets, and systematic sampling guarantees."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from cartcast.llm import mixing
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import assert_same_table, create_df


def create_sized_documents_df(spark, sources_and_sizes):
    rows = [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(sources_and_sizes)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def collect_targets(plan_df):
    return dict(plan_df.select("source", "target").distinct().collect())


def compute_capped_targets(sizes, weights):
    """Cap each target at three times its source size, redistributing the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = rng.choices(
        [None, "", "B", "a", "~", "é", "\uffff", "\U0001f600"],
        [9, 60, 1, 2, 20, 4, 7, 30],
        k=4000,
    )
    return create_sized_documents_df(
        spark, [(source, int(rng.paretovariate(1.5) * 9) - 9) for source in sources]
    )


def test_targets_match_hand_computed_values(spark):
    # Weights 1, 2, 3 give initial targets of 100, 200, 300. The third source is capped at 30, then the second at 300.
    plan_df = mixing.plan_mix(
        create_sized_documents_df(spark, [("a", 490), ("b", 100), (None, 10)]),
        [1, 2, 3],
    )
    assert collect_targets(plan_df) == pytest.approx({"a": 270, "b": 300, None: 30})


def test_targets_with_named_weights_and_reduced_budget(spark):
    plan_df = mixing.plan_mix(
        create_sized_documents_df(spark, [("a", 100), ("b", 100), (None, 200)]),
        {"a": 3, None: 1},
        budget=0.5,
    )
    assert collect_targets(plan_df) == pytest.approx({"a": 150, "b": 0, None: 50})


def test_each_source_is_sampled_within_one_document_of_target(skewed):
    rows = mixing.plan_mix(skewed, [1, 2, 3]).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    expected = compute_capped_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    for source, target in expected.items():
        source_rows, sampling_rate = [
            row for row in rows if row.source == source
        ], target / sizes[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )


def test_sampling_depends_on_seed_not_partitioning(skewed):
    baseline_df = mixing.plan_mix(skewed, [1, 2, 3])
    assert_same_table(
        baseline_df, mixing.plan_mix(skewed.repartition(7, "text"), [1, 2, 3])
    )
    assert not baseline_df.exceptAll(
        mixing.plan_mix(skewed, [1, 2, 3], seed=1)
    ).isEmpty()


def test_mix_produces_planned_copies_of_edge_case_rows_without_python_udfs(odd_docs):
    plan_df = mixing.plan_mix(odd_docs, [1, 2, 3])
    mixed_df = mixing.mix_sources(odd_docs, [1, 2, 3])
    assert plan_df.count() == odd_docs.count() and mixed_df.columns == odd_docs.columns
    assert_same_table(
        mixed_df.filter("size = 'mine'")
        .groupBy("doc_id")
        .agg(count_distinct("copy").alias("copies")),
        plan_df.filter("copies > 0")
        .groupBy("doc_id")
        .agg(F.sum("copies").alias("copies")),
    )
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "Arrow" not in physical_plan


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_invalid_weights(skewed, weights):
    with pytest.raises(ValueError):
        mixing.plan_mix(skewed, weights)
