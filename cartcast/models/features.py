"""Feature encoding: one vector per cart, without dropping categorical levels or binning numeric values.

Each categorical level is target encoded (log-odds of purchase) and frequency encoded. The encodings are stored in a
lookup table and joined to the carts, so there is no limit on a column's cardinality.

To prevent target leakage, the training carts are split into encoding folds (the ``part`` column), and each is target
encoded using only the other encoding folds. Cross-validation splits also exclude their validation fold's labels.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, element_at, inline, lit, pmod, xxhash64

from cartcast.functions.events import CATEGORY_LEVELS
from cartcast.functions.numbers import seeded_hash
from cartcast.operators.joins import (
    can_broadcast,
    get_hot_key_threshold,
    lookup_join,
    salted_join,
)
from cartcast.operators.sampling import assign_folds
from cartcast.schemas import BIGINT, DOUBLE, LABEL, InvalidInput, build_schema
from cartcast.sources.tables import read_table, write_table
from cartcast.storage import checkpoint, read_note, stage_to_parquet, write_note

FEATURES = "features"

_LEVELS_SCHEMA = build_schema(level=BIGINT, share=DOUBLE, log_odds=DOUBLE)
_ENCODING_FOLDS = 5
# Weight of the prior, in carts, when smoothing a level's purchase rate towards the overall rate.
_SMOOTHING_CARTS = 20
# Sentinel level assigned to every cart, so its counts are the overall totals.
_GLOBAL_LEVEL = 0
_TASK_BYTES = 16 << 20


@dataclass(frozen=True)
class Predictors:
    """A model's input columns. Null is treated as a separate level in categorical columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The numeric columns followed by the categorical columns."""
        return self.numeric + self.categorical

    @property
    def slots(self) -> tuple[str, ...]:
        """The source column of each vector slot: numeric values, frequency encodings, then target encodings."""
        return self.columns + self.categorical

    def without(self, *columns: str) -> "Predictors":
        """Return a copy that excludes the given columns."""
        return Predictors(
            numeric=tuple(name for name in self.numeric if name not in columns),
            categorical=tuple(name for name in self.categorical if name not in columns),
        )


WITH_RFM = Predictors(
    ("price", "activity_count"),
    ("brand", "event_weekday", *CATEGORY_LEVELS, "rfm_label"),
)
WITHOUT_RFM = WITH_RFM.without("rfm_label")
CART_EVENT_ONLY = WITHOUT_RFM.without("activity_count")
WEEKDAY_AS_NUMBER = Predictors(
    ("price", "event_weekday", "activity_count"),
    ("brand", *CATEGORY_LEVELS, "rfm_label"),
)


@dataclass(frozen=True)
class ClassCounts:
    """Total and purchased cart counts."""

    carts: int
    purchases: int

    @property
    def has_both_classes(self) -> bool:
        """Whether both purchased and abandoned carts are present."""
        return 0 < self.purchases < self.carts

    @property
    def rate(self) -> float:
        """The Laplace-smoothed purchase rate, which is never 0 or 1."""
        return (self.purchases + 1) / (self.carts + 2)


@dataclass(frozen=True)
class Encoder:
    """Fitted ``share`` and ``log_odds`` encodings per level. Unseen levels fall back to ``overall_log_odds``."""

    predictors: Predictors
    levels: DataFrame
    overall_log_odds: float

    def transform(self, carts: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Identical predictor values produce identical vectors. Supports streaming."""
        names = self.predictors.categorical
        log_odds = [
            f"coalesce({name}_level.log_odds, {self.overall_log_odds!r}D)"
            for name in names
        ]
        vector = array_to_vector(
            F.expr(_array_sql([*_label_free_features_sql(self.predictors), *log_odds]))
        )
        return _join_level_encodings(carts, self.levels, names).select(
            *carts.columns, vector.alias(FEATURES)
        )

    def save(self, path: str) -> None:
        """Save the encoder, overwriting any existing one at ``path``."""
        write_table(self.levels, f"{path}/levels")
        metadata = json.dumps([asdict(self.predictors), self.overall_log_odds])
        write_note(self.levels.sparkSession, f"{path}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by ``save``."""
        columns, overall_log_odds = json.loads(read_note(spark, f"{path}/encoder.json"))
        predictors = Predictors(
            tuple(columns["numeric"]), tuple(columns["categorical"])
        )
        return cls(
            predictors,
            read_table(spark, f"{path}/levels", _LEVELS_SCHEMA),
            overall_log_odds,
        )


@dataclass(frozen=True)
class TrainingSplit:
    """Training carts, their class ``counts`` and the held-out carts, with ``features`` encoded for this split."""

    carts: DataFrame
    counts: ClassCounts
    left_out: DataFrame


@dataclass(frozen=True)
class TrainingSet:
    """The full training split, its fitted ``encoder``, and one cross-validation split per fold."""

    encoder: Encoder
    whole: TrainingSplit
    without_fold: list[TrainingSplit]


def build_training_set(
    carts: DataFrame, key: str, predictors: Predictors, folds: int = 0, seed: int = 5
) -> TrainingSet:
    """Encode labelled carts with a unique ``key`` in two passes, regardless of the number of ``folds``.

    Raises ``InvalidInput`` if a label is not 0 or 1.
    """
    df = carts.select(
        key,
        LABEL,
        *predictors.columns,
        pmod(seeded_hash(key, "part", seed), _ENCODING_FOLDS).alias("part"),
    )
    df = assign_folds(df, key, folds, seed) if folds else df.withColumn("fold", lit(-1))
    level_counts = stage_to_parquet(
        _count_levels(df, predictors.categorical), "level-counts"
    )
    totals = (
        level_counts.filter(col("level") == _GLOBAL_LEVEL)
        .select(inline("cells"))
        .collect()
    )
    if invalid_count := sum(row.carts - row.labelled for row in totals):
        raise InvalidInput(
            f"training carts: {LABEL} must be 0 or 1, but is something else in {invalid_count} row(s)"
        )

    # Split k holds out fold k. The last split ID matches no fold, so that split trains on all carts.
    split_ids = range(folds + 1)
    split_totals = [
        [row for row in totals if row.fold != split_id] for split_id in split_ids
    ]
    counts = [
        ClassCounts(sum(row.carts for row in rows), sum(row.purchases for row in rows))
        for rows in split_totals
    ]
    levels = _level_log_odds(level_counts, counts)

    def build_log_odds_sql(split_id: int) -> str:
        index = f"int({split_id * (_ENCODING_FOLDS + 1)} + if(fold = {split_id}, {_ENCODING_FOLDS}, part))"
        return (
            _array_sql(
                [f"{name}_level.log_odds[{index}]" for name in predictors.categorical]
            )
            + f" AS odds_{split_id}"
        )

    encoded = _join_level_encodings(df, levels, predictors.categorical).selectExpr(
        key,
        LABEL,
        "fold",
        f"{_array_sql(_label_free_features_sql(predictors))} AS label_free",
        *map(build_log_odds_sql, split_ids),
    )
    # Hash partitioning and sorting make the row order, and so MLlib's random sampling, independent of input order.
    num_partitions = num_fit_tasks(counts[-1].carts, len(predictors.slots))
    encoded = checkpoint(
        encoded.repartition(num_partitions, key).sortWithinPartitions(key)
    )

    def build_split(split_id: int) -> TrainingSplit:
        vector = array_to_vector(concat("label_free", f"odds_{split_id}"))
        features_col = vector.alias(
            FEATURES, metadata={"ml_attr": {"num_attrs": len(predictors.slots)}}
        )
        vectors = encoded.select(key, LABEL, "fold", features_col)
        training = vectors.filter(col("fold") != split_id).withMetadata(
            LABEL, nominal_metadata(2)
        )
        return TrainingSplit(
            training, counts[split_id], vectors.filter(col("fold") == split_id)
        )

    overall_log_odds = math.log(counts[-1].rate / (1 - counts[-1].rate))
    encoder = Encoder(
        predictors,
        levels.withColumn("log_odds", element_at("log_odds", -1)),
        overall_log_odds,
    )
    return TrainingSet(
        encoder, build_split(folds), [build_split(fold) for fold in range(folds)]
    )


def num_fit_tasks(num_rows: int, num_features: int) -> int:
    """Return the task count per training pass. It depends only on data size, so models reproduce on any cluster."""
    return max(2, math.ceil(num_rows * 8 * (num_features + 4) / _TASK_BYTES))


def nominal_metadata(num_values: int) -> dict:
    """Return column metadata declaring the number of categories, which saves MLlib a pass over the data."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def _count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count carts per ``level``, with a breakdown by validation fold and encoding fold in ``cells``."""
    levels = ", ".join([f"{_GLOBAL_LEVEL}L", *map(_level_sql, columns)])
    return (
        df.selectExpr("fold", "part", LABEL, f"explode(array({levels})) AS level")
        .groupBy("level", "fold", "part")
        .agg(
            F.expr("count(*) AS carts"),
            F.expr(f"count_if({LABEL} = 1) AS purchases"),
            F.expr(f"count_if({LABEL} IN (0, 1)) AS labelled"),
        )
        .groupBy("level")
        .agg(
            F.expr("sum(carts) AS carts"),
            F.expr("array_agg(struct(fold, part, carts, purchases, labelled)) cells"),
        )
    )


def _level_log_odds(
    level_counts: DataFrame, split_counts: Sequence[ClassCounts]
) -> DataFrame:
    """Compute each level's ``share`` and its array of smoothed ``log_odds``.

    For each split, the array has one entry per excluded encoding fold, followed by one using all encoding folds.
    """
    split_id = f"int(place DIV {_ENCODING_FOLDS + 1})"
    encoding_fold = f"place % {_ENCODING_FOLDS + 1}"
    prior = (
        f"{_array_sql([f'{counts.rate!r}D' for counts in split_counts])}[{split_id}]"
    )

    def smooth_count(count: str, rate: str) -> str:
        out_of_fold_count = (
            f"if(cell.fold = {split_id} OR cell.part = {encoding_fold}, 0, {count})"
        )
        return f"aggregate(cells, {_SMOOTHING_CARTS} * {rate}, (total, cell) -> total + {out_of_fold_count})"

    odds = f"{smooth_count('cell.purchases', prior)} / {smooth_count('cell.carts - cell.purchases', f'(1 - {prior})')}"
    return level_counts.selectExpr(
        "level",
        f"try_divide(carts, {split_counts[-1].carts}) AS share",
        f"transform(sequence(0, {len(split_counts) * (_ENCODING_FOLDS + 1) - 1}), place -> ln({odds})) AS log_odds",
    )


def _join_level_encodings(
    carts: DataFrame, levels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each column's encodings from ``levels`` as ``<column>_level``, using ``share`` to detect hot keys."""
    use_broadcast = can_broadcast(levels)
    hot_levels = levels.filter(
        col("share") >= get_hot_key_threshold(levels.sparkSession)
    )
    hot_keys = (
        {}
        if use_broadcast
        else dict(hot_levels.select(xxhash64("level"), "share").collect())
    )
    encodings = levels.selectExpr(
        "level AS _level", "struct(share, log_odds) AS _entry"
    )
    for name in columns:
        keyed = carts.selectExpr("*", f"{_level_sql(name)} AS _level")
        if use_broadcast:
            joined = lookup_join(
                keyed, encodings, ["_level"], "left", spread_by="*", small=True
            )
        else:
            joined = salted_join(
                keyed, encodings, ["_level"], "left", spread_by="*", hot=hot_keys
            )
        carts = joined.selectExpr(
            "* EXCEPT (_level, _entry)", f"_entry AS {name}_level"
        )
    return carts


def _level_sql(column: str) -> str:
    return f"xxhash64('{column}', string(`{column}`))"


def _label_free_features_sql(predictors: Predictors) -> list[str]:
    """Build SQL expressions for the scaled numeric features and the frequency encodings.

    The signed log transform preserves order, which is all trees use, and compresses heavy tails for linear models.
    """
    numeric_exprs = [
        f"nanvl(coalesce(double(`{name}`), 0), 0)" for name in predictors.numeric
    ]
    scaled = [
        f"signum({expr}) * log1p(least(abs({expr}), 1e308))" for expr in numeric_exprs
    ]
    return [
        *scaled,
        *[f"coalesce({name}_level.share, 0)" for name in predictors.categorical],
    ]


def _array_sql(values: Sequence[str]) -> str:
    return f"CAST(array({', '.join(values)}) AS ARRAY<DOUBLE>)"
