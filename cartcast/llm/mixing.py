"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

A document's expected number of copies is its source's target divided by its source's size, e.g. 0.4 or 2.3. The
expected copies are cumulatively summed per source, one random offset is added, and a document is sampled once for
each integer the sum crosses at its row. Documents are sorted by size, so all sizes are represented proportionally,
and a source's sampled word count differs from its target by less than the length of its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cartcast import storage
from cartcast.llm.tasks import pack_rows, unpack_rows
from cartcast.llm.text import WORD_PATTERN
from cartcast.operators.joins import lookup_join
from cartcast.operators.ranking import (
    get_top_n_per_group,
    with_range_slice,
    with_rank,
    with_running_totals,
)

# Decimal sums are exact, so the sample does not depend on how rows are partitioned.
_DECIMAL_TYPE = "decimal(24, 15)"


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``source`` and ``text``. Sizes are word counts.

    ``weights`` maps sources to weights; unlisted sources get 0. A list is assigned round-robin to the sources in
    code point order, nulls last. A total of ``budget`` times the corpus size is allocated to sources by weight. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``,
    ``taken`` (size times copies) and a ``row_key`` that hashes the three input columns. Null is treated as its own
    source. A text that is null or has no words has size 0 and no copies. Duplicate rows are sampled individually.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget < 0 or max_repeats < 1:
        raise ValueError(
            "weights and budget must be given and not negative, and max_repeats at least 1"
        )
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes_df = docs.select(
        "doc_id",
        "source",
        _source_key().alias("source_key"),
        size.alias("size"),
        _row_key(),
    )
    doc_sizes_df = storage.stage_to_parquet(doc_sizes_df, "document-sizes")
    sources_df = doc_sizes_df.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = storage.stage_to_parquet(
        _with_targets(_with_weights(sources_df, weights), budget, max_repeats),
        "source-targets",
    )

    expected_copies = least(col("target") / col("source_size"), lit(max_repeats))
    joined_df = lookup_join(
        doc_sizes_df, targets_df, ["source_key"], "inner", spread_by="row_key"
    )
    joined_df = joined_df.withColumn(
        "due", when(col("size") > 0, expected_copies).otherwise(0).cast(_DECIMAL_TYPE)
    )
    sort_keys = ["size", xxhash64("row_key", lit(seed)), "doc_id"]
    cumulative_df = with_running_totals(
        with_range_slice(joined_df, ["source_key", *sort_keys]),
        {"due_so_far": col("due")},
        slice_by=["slice"],
        order_by=sort_keys,
        group_by=["source_key"],
    )
    offset = (pmod(xxhash64("source_key", lit(seed)), 10**15) / 10**15).cast(
        _DECIMAL_TYPE
    )
    shifted_total = col("due_so_far") + offset
    copies = (floor(shifted_total) - floor(shifted_total - col("due"))).cast("long")
    return cumulative_df.withColumn("copies", copies).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        expr("size * copies AS taken"),
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, replicating each row according to ``plan_mix`` and adding a 1-based ``copy`` number."""
    plan_df = plan_mix(docs, weights, budget, max_repeats, seed).filter(
        col("copies") > 0
    )
    join_key = struct("doc_id", "row_key").alias("key")
    copies_df = plan_df.groupBy(join_key).agg(F.sum("copies").alias("copies"))
    # Rows with the same ID, source and text share a join key, so deduplicate to one row per key. Spark drops the
    # duplicates before the shuffle, and the join reuses that shuffle.
    packed_df = pack_rows(docs, "doc_id", _row_key()).select("row", join_key)
    deduped_df = get_top_n_per_group(
        packed_df, 1, [xxhash64(col("row").cast("string"))], ["key"]
    )
    return unpack_rows(
        deduped_df.join(copies_df, "key"), copy=explode(sequence(lit(1), "copies"))
    )


def _row_key() -> Column:
    return xxhash64("doc_id", _source_key(), "text").alias("row_key")


def _source_key() -> Column:
    """Return a non-null string key for ``source`` that sorts null sources last."""
    return coalesce(concat(lit("+"), "source"), lit("~"))


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = ["~" if source is None else f"+{source}" for source in weights]
        weight_map = map_from_arrays(
            lit(keys), lit([float(weight) for weight in weights.values()])
        )
        return sources_df.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source_key"), lit(0.0))
        )
    round_robin_weight = get(
        lit([float(weight) for weight in weights]), (col("rank") - 1) % len(weights)
    )
    return (
        with_rank(sources_df, "rank", ["source_key"])
        .withColumn("weight", round_robin_weight)
        .drop("rank")
    )


def _with_targets(sources_df: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Compute targets by water-filling: every source gets the same words per unit of weight, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. For each source, a candidate fill level assumes that
    only the preceding sources are capped. No candidate exceeds the true level and one equals it, so the true level
    is their maximum.
    """
    cap = when(col("weight") > 0, max_repeats * col("source_size")).otherwise(0)
    sources_df = sources_df.withColumns(
        {"cap": cap, "weight": col("weight").cast(_DECIMAL_TYPE)}
    )
    sort_keys = [try_divide("cap", col("weight").cast("double")), "source_key"]
    sum_cols = {
        "caps": col("cap"),
        "weights": col("weight"),
        "sizes": col("source_size"),
    }
    cumulative_df = with_running_totals(
        with_range_slice(sources_df, sort_keys),
        sum_cols,
        slice_by=["slice"],
        order_by=sort_keys,
    )
    remaining_words = budget * col("sizes_total") - (col("caps") - col("cap"))
    remaining_weight = (col("weights_total") - col("weights") + col("weight")).cast(
        "double"
    )
    fill_level = (
        cumulative_df.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = least(col("cap").cast("double"), fill_level * col("weight").cast("double"))
    return sources_df.select("source_key", "source_size", target.alias("target"))
