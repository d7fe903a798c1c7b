"""Tests that concurrent model fits are limited by the memory budget for cached training data."""

import threading
import time
from functools import partial

import pytest
from pyspark.sql.functions import avg, udf

from cartcast.models import learners
from cartcast.models.features import ClassCounts, TrainingSplit
from cartcast.session import in_parallel
from tests.support import make_small_learners


def make_samples(spark, n_carts, n_splits):
    return [
        TrainingSplit(
            spark.range(k, k + n_carts), ClassCounts(n_carts, 1), spark.range(0)
        )
        for k in range(n_splits)
    ]


@pytest.mark.parametrize("room_for_fits", [1, 6, 12])
def test_concurrent_ensembles_share_cache_budget(spark, monkeypatch, room_for_fits):
    active_fits = []
    observed_concurrency = []
    barrier = threading.Barrier(room_for_fits, timeout=60)

    def fake_fit(learner, split, seed):
        active_fits.append(learner)
        barrier.wait()
        time.sleep(0.1)
        observed_concurrency.append(len(active_fits))
        active_fits.pop()
        return 0.5

    monkeypatch.setattr(learners, "_fit", fake_fit)
    monkeypatch.setattr(learners, "CACHED_CARTS_PER_CORE", 10 * room_for_fits)
    splits = make_samples(spark, 10 * spark.sparkContext.defaultParallelism, 4)
    in_parallel(
        spark,
        [
            partial(learners.fit_each, make_small_learners(), ensemble_splits, 5)
            for ensemble_splits in (splits[:2], splits[2:])
        ],
    )
    assert (len(observed_concurrency), max(observed_concurrency)) == (12, room_for_fits)


def test_training_data_is_computed_once_for_all_learners_then_unpersisted(
    spark, monkeypatch
):
    rows_computed = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda key: rows_computed.add(1) or key, "long")
    split = TrainingSplit(
        spark.range(20).select(counting_udf("id").alias("id")),
        ClassCounts(20, 1),
        spark.range(0),
    )
    monkeypatch.setattr(
        learners,
        "_fit",
        lambda learner, learner_split, seed: learner_split.carts.agg(avg("id")).first()[
            0
        ],
    )
    assert learners.fit_each(make_small_learners(), [split], 5) == [
        dict.fromkeys(learners.BASE_MODELS, 9.5)
    ]
    assert rows_computed.value == 20 and not split.carts.storageLevel.useMemory
