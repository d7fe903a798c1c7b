"""Tests that samples have exact sizes, are unbiased, and do not depend on partitioning or row order."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import desc

from cartcast.operators import sampling
from cartcast.queries import features
from cartcast.schemas import FEATURE_TABLE_SCHEMA, InvalidInput
from cartcast.sources.tables import load_table
from tests.support import assert_same_table


def create_sequential_carts_df(spark, num_rows, purchased_expr="id % 3 = 0"):
    return spark.range(num_rows).selectExpr(
        "id - 5 AS cart_id", f"int({purchased_expr}) AS is_purchased"
    )


def assert_unbiased(carts, selected, fraction):
    """Assert the sampling rate is within five standard errors of `fraction` overall, per class and per ID half."""
    lower_half = carts.cart_id < carts.cart_id.median()
    for mask in (
        carts.cart_id.notna(),
        carts.is_purchased == 0,
        carts.is_purchased == 1,
        lower_half,
        ~lower_half,
    ):
        if mask.any():
            assert abs(selected[mask].mean() - fraction) <= 5 * math.sqrt(
                fraction * (1 - fraction) / mask.sum()
            )


@pytest.mark.parametrize(
    ("count", "share", "expected"),
    [
        (0, 0.75, 0),
        (1, 0.75, 0),
        (7, 0.75, 5),
        (100, 0.29, 29),
        (9, 1.0, 9),
        (300_001, 0.75, 225_000),
    ],
)
def test_split_has_exact_size(spark, count, share, expected):
    split_df = sampling.train_test_split(
        create_sequential_carts_df(spark, count), "cart_id", share
    )
    assert split_df.selectExpr(
        "count_if(split = 'train')", "count_if(split = 'test')"
    ).first() == (
        expected,
        count - expected,
    )


@pytest.mark.parametrize(
    ("purchased", "cap", "expected"),
    [("id < 30", None, 30), ("id > 9", 4, 4), ("true", None, 0)],
)
def test_balanced_sample_has_equal_class_counts(spark, purchased, cap, expected):
    sample_df = sampling.balanced_sample(
        create_sequential_carts_df(spark, 100, purchased), "cart_id", cap
    )
    assert {row.rows_after for row in sampling.class_balance(sample_df).collect()} == {
        expected
    }


@pytest.mark.parametrize(
    "sample",
    [
        sampling.train_test_split,
        sampling.balanced_sample,
        sampling.assign_folds,
        sampling.shuffle_rows,
    ],
)
def test_sampling_depends_on_seed_not_partitioning(spark, sample):
    carts_df = create_sequential_carts_df(spark, 500)
    sample_df = sample(carts_df, "cart_id")
    assert_same_table(
        sample(
            carts_df.repartition(13).sortWithinPartitions(desc("cart_id")), "cart_id"
        ),
        sample_df,
    )
    assert sorted(sample(carts_df, "cart_id", seed=99).collect()) != sorted(
        sample_df.collect()
    )


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(InvalidInput, match="share a key"):
        sampling.train_test_split(spark.range(8).selectExpr("1L AS cart_id"), "cart_id")


def test_split_is_unbiased_and_writes_all_rows(spark, sample_dir, tmp_path):
    carts = features.train_test_split(spark, sample_dir, str(tmp_path)).toPandas()
    assert_unbiased(carts, carts.split == "train", 0.75)

    train_df, test_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("train", "test")
    )
    assert {row.cart_id for row in train_df.collect()} == set(
        carts.cart_id[carts.split == "train"]
    )
    assert_same_table(
        train_df.union(test_df), load_table(spark, sample_dir, "past_carts")
    )


def test_balanced_sample_is_unbiased_and_written_with_class_balance(
    spark, sample_dir, tmp_path
):
    carts = features.balanced_downsample(spark, sample_dir, str(tmp_path)).toPandas()
    class_counts = carts.is_purchased.value_counts()
    majority_class = carts[carts.is_purchased == class_counts.idxmax()]
    assert_unbiased(
        majority_class, majority_class.drawn, class_counts.min() / class_counts.max()
    )

    written_df = spark.read.parquet(str(tmp_path / "balanced_sample"))
    assert written_df.columns == FEATURE_TABLE_SCHEMA.names
    assert sorted(row.cart_id for row in written_df.collect()) == sorted(
        carts.cart_id[carts.drawn]
    )
    class_balance = spark.read.parquet(str(tmp_path / "class_balance")).collect()
    assert sorted(class_balance) == [
        (label, class_counts[label], class_counts.min()) for label in (0, 1)
    ]


def test_folds_are_evenly_distributed(spark, sample_dir):
    carts = features.assign_folds(spark, sample_dir).toPandas()
    assert set(carts.fold) == set(range(5))
    for fold in range(5):
        assert_unbiased(carts, carts.fold == fold, 0.2)


def test_shuffle_is_permutation_uncorrelated_with_id_and_label(spark, sample_dir):
    shuffled_df = features.shuffle_rows(spark, sample_dir)
    assert_same_table(
        shuffled_df.drop("position"), load_table(spark, sample_dir, "past_carts")
    )
    carts = shuffled_df.toPandas()
    assert sorted(carts.position) == list(range(1, len(carts) + 1))
    for series in (carts.cart_id.rank(), carts.is_purchased):
        assert abs(np.corrcoef(carts.position, series)[0, 1]) <= 5 / math.sqrt(
            len(carts)
        )
