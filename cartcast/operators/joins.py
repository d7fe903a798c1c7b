"""Many-to-one joins that handle key skew, such as a shared account that holds a third of the rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from cartcast.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20

_KEY_SAMPLE_FRACTION = 0.02
_FIRST_PASS_KEY_LIMIT = 256
# Salt buckets for each average task that a hot key would fill. The total is rounded up to a power of two.
_SALTS_PER_TASK = 16
# A key is hot if it fills this fraction of an average task and has enough samples to rule out sampling noise.
_HOT_TASK_SHARE = 0.1
_MIN_HOT_KEY_SAMPLES = 5


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    key_source: DataFrame | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Broadcast ``dimension`` to avoid shuffling ``facts``, or fall back to ``salted_join`` if it is too large.

    The size check scans ``dimension``, so it should be stored or checkpointed. To join several subsets of
    one table, call ``can_broadcast`` on it once and pass the result as ``small``.
    """
    if small is None:
        small = can_broadcast(dimension)
    if small:
        return _select_fact_columns_first(
            facts.join(broadcast(dimension), list(join_keys), how), facts
        )
    return salted_join(
        facts, dimension, join_keys, how, spread_by=spread_by, key_source=key_source
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    key_source: DataFrame | None = None,
    hot: Mapping[int, float] | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` shuffle join, salting hot keys by their frequency.

    Fact rows with a hot key are salted by hashing ``spread_by``, which should vary within a key. Only dimension
    rows with a hot key are replicated across salts. All hot keys combined use at most 32 salts per task.
    Hot keys are detected in ``key_source`` if given; set it to the upstream table when ``facts`` is expensive
    to compute. To skip detection, pass ``hot`` in the format returned by ``find_hot_key_hashes``, in which case
    ``facts`` may be a streaming DataFrame.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join cannot be salted: it would keep the copied dimension rows"
        )
    if hot is None:
        hot = find_hot_key_hashes(
            facts if key_source is None else key_source, join_keys
        )
    if not hot:
        return _select_fact_columns_first(
            facts.join(dimension, list(join_keys), how), facts
        )

    num_salts = salt_count(
        dict(facts.select(*join_keys).dtypes),
        hot,
        get_shuffle_partitions(facts.sparkSession),
    )
    salted_facts = facts.withColumn(
        "salt", when(num_salts > 1, pmod(F.hash(spread_by), num_salts)).otherwise(0)
    )
    replicated_dim = dimension.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _select_fact_columns_first(
        salted_facts.join(replicated_dim, [*join_keys, "salt"], how).drop("salt"), facts
    )


def get_hot_key_threshold(spark: SparkSession) -> float:
    """Return the fraction of all rows at which a key is considered hot. At most ten keys per task can reach it."""
    return _HOT_TASK_SHARE / get_shuffle_partitions(spark)


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Detect hot keys in a sample and map each key's ``xxhash64`` to its fraction of the rows.

    The first pass gets the total count and the most frequent keys. A second pass runs only if all of those are hot.
    Hot keys missed by the sample still join correctly, but are not salted.
    """
    sample = (
        df.select(*keys)
        .sample(_KEY_SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*keys).alias("key"))
    )
    counts = sample.rollup("key").count().orderBy(desc("count"), asc_nulls_first("key"))
    top_key_counts = dict(counts.take(_FIRST_PASS_KEY_LIMIT + 1))
    sample_size = top_key_counts.pop(None, 0)
    min_count = max(
        _MIN_HOT_KEY_SAMPLES, get_hot_key_threshold(df.sparkSession) * sample_size
    )
    if (
        len(top_key_counts) == _FIRST_PASS_KEY_LIMIT
        and min(top_key_counts.values()) >= min_count
    ):
        top_key_counts = dict(
            sample.groupBy("key").count().filter(col("count") >= min_count).collect()
        )
    return {
        key: count / sample_size
        for key, count in top_key_counts.items()
        if count >= min_count
    }


def salt_count(
    key_types: Mapping[str, str], hot: Mapping[int, float], num_partitions: int
) -> Column:
    """Return the number of salt buckets for each row's key. Keys with the same count share one hash set lookup.

    Equal ``int`` and ``bigint`` values hash differently, so both sides of a join are cast to ``key_types`` first.
    """
    tiers = defaultdict(list)
    for key_hash, share in hot.items():
        tiers[2 ** max(1, ceil(log2(_SALTS_PER_TASK * num_partitions * share)))].append(
            f"{key_hash}L"
        )
    hash_sql = (
        "xxhash64("
        + ", ".join(
            f"try_cast(`{name}` AS {dtype})" for name, dtype in key_types.items()
        )
        + ")"
    )
    cases = " ".join(
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {num_salts}"
        for num_salts, hashes in tiers.items()
    )
    return expr(f"CASE {cases} ELSE 1 END") if tiers else lit(1)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the total size from ``estimate_row_bytes`` is at most ``MAX_BROADCAST_BYTES``."""
    return (
        df.select(F.sum(estimate_row_bytes(df))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes. Supports numeric, string and numeric array columns."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(8L * array_size(`{field.name}`), 0)")
    return expr(" + ".join(size_exprs))


def _select_fact_columns_first(joined: DataFrame, facts: DataFrame) -> DataFrame:
    return joined.select(
        *facts.columns, *[name for name in joined.columns if name not in facts.columns]
    )
