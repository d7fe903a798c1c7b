"""Exact, deterministic sampling: train/test splits, balanced samples, folds and random ordering.

Each row's unique key is hashed with the seed, and a sample of size k is the k lowest hashes (bottom-k sampling).
The result is independent of row order and partitioning, and once the k-th hash is known, membership is a simple
comparison that needs no shuffle. ``randomSplit`` and ``sampleBy`` offer neither property.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, shiftright, when

from cartcast.functions.numbers import seeded_hash
from cartcast.operators.ranking import get_random_slice, with_running_totals
from cartcast.schemas import LABEL, InvalidInput
from cartcast.session import in_parallel

TRAIN = "train"
TEST = "test"

_BITS_PER_PASS = 12


def train_test_split(
    rows: DataFrame, key: str, train_share: float = 0.75, seed: int = 5
) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``floor(train_share * n)`` random rows, ``test`` for the rest."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie from 0 to 1, not {train_share}")
    train_fraction = Fraction(str(train_share))
    is_train = _build_bottom_k_filter(
        rows, seeded_hash(key, "split", seed), lambda n: math.floor(train_fraction * n)
    )
    return rows.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def balanced_sample(
    rows: DataFrame, key: str, max_per_class: int | None = None, seed: int = 27
) -> DataFrame:
    """Add a ``drawn`` flag that marks an equal number of random rows from class 0 and class 1.

    The sample size per class is the minority class count, capped at ``max_per_class`` if given.
    """
    class_filters = [col(LABEL) == label for label in (0, 1)]
    sample_size = min(rows.select(*map(count_if, class_filters)).first())
    if max_per_class is not None:
        sample_size = min(sample_size, max_per_class)
    key_hash = seeded_hash(key, "balance", seed)
    keep_negative, keep_positive = in_parallel(
        rows.sparkSession,
        [
            partial(
                _build_bottom_k_filter,
                rows.filter(condition),
                key_hash,
                lambda _: sample_size,
            )
            for condition in class_filters
        ],
    )
    return rows.withColumn(
        "drawn",
        when(class_filters[0], keep_negative)
        .when(class_filters[1], keep_positive)
        .otherwise(False),
    )


def class_balance(sample: DataFrame) -> DataFrame:
    """Count the rows in each class before and after ``balanced_sample``."""
    return sample.groupBy(LABEL).agg(
        F.count("*").alias("rows_before"), count_if("drawn").alias("rows_after")
    )


def assign_folds(rows: DataFrame, key: str, folds: int = 5, seed: int = 5) -> DataFrame:
    """Add a 0-based ``fold`` index, assigned uniformly at random."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    return rows.withColumn(
        "fold", pmod(seeded_hash(key, "fold", seed), folds).cast("int")
    )


def shuffle_rows(rows: DataFrame, key: str, seed: int = 5) -> DataFrame:
    """Add ``position``: each row's 1-based index in a random permutation."""
    key_hash = seeded_hash(key, "shuffle", seed)
    sliced = rows.withColumn("slice", get_random_slice(rows.sparkSession, key_hash))
    numbered = with_running_totals(
        sliced, {"position": lit(1)}, slice_by=["slice"], order_by=[key_hash, key]
    )
    return numbered.select(
        key, "position", *[name for name in rows.columns if name != key]
    )


def _build_bottom_k_filter(
    rows: DataFrame, draw: Column, size_of: Callable[[int], int]
) -> Column:
    """Build a predicate that selects exactly the ``size_of(n)`` lowest ``draw`` hashes among the n rows.

    Uses radix selection: each pass builds a histogram of the next 12 bits within the cutoff's known prefix.
    A pass reads only the key column and returns at most 4,096 counts; a trillion rows take four passes.
    """
    candidates = rows.select(draw.alias("draw"))
    remaining = None
    for shift in [*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0]:
        prefix = shiftright("draw", shift)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if remaining is None:
            remaining = size_of(sum(count for _, count in histogram))
        if remaining == 0:
            return lit(False)
        for bucket, count in histogram:
            if count == remaining:
                return shiftright(draw, shift) <= bucket
            if count > remaining:
                candidates = candidates.filter(prefix == bucket)
                break
            remaining -= count
    raise InvalidInput(
        "cannot draw a sample of the exact size, because rows share a key"
    )
