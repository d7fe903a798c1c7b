"""Near-duplicate clustering: LSH on SetSketch bands, likelihood-based filtering, then exact Jaccard verification.

Candidate pairs are never materialized as rows. Candidate documents are grouped into cells of bounded size, and
each task returns only the edges needed to connect the components in its cell:

1. Deduplicate documents with identical shingle sets. The rest share an LSH bucket when a band of registers matches.
2. Group documents by ``home``, the smallest ID they share a bucket with, so near-duplicates are compared once
   rather than once per band. Large groups are split into blocks, and each block is a cell. The first document of
   each member's largest bucket (``guest``) is replicated into the block, which connects the blocks of a very large
   cluster in linear time.
3. A bucket is resolved if all its members are in one component or one block. In the remaining buckets, compare each
   member outside the largest component with all members of other blocks, using one cell per block pair. Bucket
   sizes are therefore never capped, and no candidate edge between distinct texts is discarded.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from cartcast import storage
from cartcast.llm.components import connected_components
from cartcast.llm.shingles import SimilarityConfig, link_cells, list_shingles, summarise
from cartcast.llm.tasks import annotate, pack_rows, text_bytes, unpack_rows
from cartcast.operators.joins import lookup_join, salted_join

BLOCK_SHINGLES = 500_000

# Per-document overhead added to the shingle count when sizing blocks; roughly the size of a sketch.
_SKETCH_WEIGHT = 300
# An unresolved bucket is pruned by shingle frequency first if the documents outside its largest component
# would fill more than this many blocks.
_HOT_BUCKET_BLOCKS = 4


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are connected if their word shingle sets (ASCII-lowercased) have a Jaccard similarity of at least
    ``threshold``. A text shorter than ``shingle_words`` forms a single shingle. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and that document is kept. The false negative rate for a pair exactly at
    the threshold is about one in a million, and there are no false positives.

    Null texts and texts without words match nothing. Rows sharing a ``doc_id`` are treated as one document with the
    edges of all its texts. Rows with a null ``doc_id`` match nothing and are kept. Other columns are ignored.
    ``block_shingles`` limits memory per task and does not affect the result.
    """
    config = SimilarityConfig(shingle_words, threshold)
    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    sketches_df = annotate(
        texts_df,
        partial(summarise, config),
        "n_shingles long, digest binary, bands array<long>",
    )
    sketches_df = storage.stage_to_parquet(sketches_df.drop("text"), "sketches")
    valid_df = sketches_df.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    distinct_sets_df = valid_df.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("rows"),
        first("bands").alias("bands"),
    )
    distinct_sets_df = storage.stage_to_parquet(distinct_sets_df, "distinct-sets")

    members_df = _bucket_members(distinct_sets_df)
    blocks_df = _place(members_df, block_shingles)
    cells_df = blocks_df.select(
        col("block").alias("cell"), explode(array("doc_id", "guest")).alias("doc_id")
    )
    cells_df = cells_df.withColumns({"component": col("doc_id"), "side": col("doc_id")})
    edges_df = connected_components(_find_edges_in_cells(cells_df, texts_df, config))

    unresolved_df = _unresolved_members(
        members_df, _with_component(blocks_df.drop("guest"), edges_df)
    )
    if not unresolved_df.isEmpty():
        unresolved_df = _prune_hot_buckets(
            unresolved_df, texts_df, config, _HOT_BUCKET_BLOCKS * block_shingles
        )
        edges_df = edges_df.unionByName(
            _find_edges_in_cells(_assign_block_pairs(unresolved_df), texts_df, config)
        )

    duplicate_sets_df = distinct_sets_df.filter(col("rows") > 1).select(
        "digest", col("doc_id").alias("root")
    )
    exact_edges_df = salted_join(
        valid_df.select("digest", "doc_id"),
        duplicate_sets_df,
        ["digest"],
        "inner",
        spread_by="doc_id",
    )
    exact_edges_df = exact_edges_df.filter(col("doc_id") != col("root")).select(
        col("doc_id").alias("node"), "root"
    )
    clustered_df = _with_component(
        sketches_df.select("doc_id", "n_shingles"),
        connected_components(edges_df.unionByName(exact_edges_df)),
    )
    is_canonical = col("doc_id").eqNullSafe(col("component"))
    return clustered_df.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one unmodified row per ``find_near_duplicates`` cluster, plus all rows with a null ``doc_id``.

    If several rows share the kept ``doc_id``, keep the one whose text sorts first.
    """
    clustered_df = find_near_duplicates(docs_df, shingle_words, threshold).filter(
        col("doc_id").isNotNull()
    )
    duplicate_ids_df = (
        clustered_df.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    duplicate_ids_df = storage.stage_to_parquet(
        duplicate_ids_df.select("doc_id", "kept"), "duplicates"
    )
    packed_df = pack_rows(docs_df, "doc_id", "text")
    unaffected_df = lookup_join(
        packed_df.drop("text"),
        duplicate_ids_df.drop("kept"),
        ["doc_id"],
        "left_anti",
        spread_by="row.text",
    )
    repeated_df = packed_df.join(duplicate_ids_df.filter("kept"), "doc_id", "left_semi")
    deduplicated_df = repeated_df.groupBy("doc_id").agg(
        min_by("row", struct("text")).alias("row")
    )
    return unpack_rows(unaffected_df.unionByName(deduplicated_df))


def _bucket_members(distinct_sets_df: DataFrame) -> DataFrame:
    """Return the members of each multi-document bucket, with its ``size`` and smallest ``doc_id`` (``first``)."""
    entries_df = distinct_sets_df.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    buckets_df = entries_df.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    shared_buckets_df = buckets_df.filter(col("size") > 1)
    return storage.stage_to_parquet(
        salted_join(
            entries_df, shared_buckets_df, ["bucket"], "inner", spread_by="doc_id"
        ),
        "bucket-members",
    )


def _place(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document a ``block`` and a ``guest``, the document to replicate into that block with it."""
    anchors_df = members_df.groupBy("doc_id").agg(
        F.min("first").alias("home"),
        max_by("first", col("size") + pmod("bucket", 1024) / 1024).alias("guest"),
        F.max(_weight()).alias("weight"),
    )
    block_counts_df = anchors_df.groupBy("home").agg(
        ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    )
    joined_df = salted_join(
        anchors_df,
        block_counts_df.filter(col("n_blocks") > 1),
        ["home"],
        "left",
        spread_by="doc_id",
    )
    block_id = xxhash64("home", pmod(xxhash64("doc_id"), coalesce("n_blocks", lit(1))))
    return storage.stage_to_parquet(
        joined_df.select("doc_id", "guest", block_id.alias("block")), "blocks"
    )


def _unresolved_members(members_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple blocks and components.

    The ``stray`` column flags members outside their bucket's largest component.
    """
    assigned_df = members_df.select("bucket", "doc_id", "n_shingles").join(
        blocks_df, "doc_id"
    )
    component_stats_df = assigned_df.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets_df = component_stats_df.groupBy("bucket").agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("unsettled"),
    )
    unresolved_buckets_df = buckets_df.filter("unsettled").drop("unsettled")
    unresolved_df = salted_join(
        assigned_df,
        unresolved_buckets_df,
        ["bucket"],
        "inner",
        spread_by="doc_id",
        key_source=members_df,
    )
    return storage.stage_to_parquet(
        unresolved_df.withColumn("stray", col("component") != col("largest")),
        "unsettled",
    )


def _prune_hot_buckets(
    unresolved_df: DataFrame,
    texts_df: DataFrame,
    config: SimilarityConfig,
    max_weight: int,
) -> DataFrame:
    """Remove documents from hot buckets when they cannot reach the similarity threshold with any other member.

    Boilerplate can hash arbitrarily many dissimilar documents to one bucket. Counting shingles across all hot buckets
    takes linear time, and a document whose fraction of shared shingles is below the threshold cannot have a match.
    """
    weights_df = (
        unresolved_df.filter("stray")
        .groupBy("bucket")
        .agg(F.sum(_weight()).alias("weight"))
    )
    hot_buckets_df = weights_df.filter(col("weight") > max_weight).select(
        "bucket", lit(True).alias("crowded")
    )
    if hot_buckets_df.isEmpty():
        return unresolved_df
    flagged_df = storage.stage_to_parquet(
        salted_join(
            unresolved_df, hot_buckets_df, ["bucket"], "left", spread_by="doc_id"
        ),
        "crowded",
    )
    hot_texts_df = texts_df.join(flagged_df.filter("crowded"), "doc_id", "left_semi")
    shingles_df = annotate(
        hot_texts_df, partial(list_shingles, config), "shingles array<long>"
    )
    shingles_df = shingles_df.select("doc_id", explode("shingles").alias("shingle"))
    doc_freq_df = shingles_df.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts_df = (
        doc_freq_df.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    # Unique shingles are counted per doc_id, so the bound does not hold for IDs shared by multiple rows.
    unique_counts_df = unique_counts_df.join(
        hot_texts_df.groupBy("doc_id").count().filter(col("count") == 1),
        "doc_id",
        "left_semi",
    )
    numerator, denominator = config.fraction.as_integer_ratio()
    is_prunable = col("crowded") & (
        (col("n_shingles") - col("own")) * denominator < numerator * col("n_shingles")
    )
    remaining_df = flagged_df.join(unique_counts_df, "doc_id", "left").filter(
        ~coalesce(is_prunable, lit(False))
    )
    return storage.stage_to_parquet(
        remaining_df.select(*unresolved_df.columns), "unsettled"
    )


def _assign_block_pairs(unresolved_df: DataFrame) -> DataFrame:
    """Assign unresolved members to comparison cells, one cell per block pair.

    Members flagged ``stray`` are paired with every other block in their bucket. The rest are paired only with
    other blocks that contain a flagged member.
    """
    blocks_df = unresolved_df.groupBy("bucket", col("block").alias("other")).agg(
        F.max("stray").alias("has_stray")
    )
    join_flags = when(col("has_stray"), lit([True, False])).otherwise(lit([True]))
    blocks_df = blocks_df.select("bucket", "other", explode(join_flags).alias("stray"))
    pairs_df = salted_join(
        unresolved_df, blocks_df, ["bucket", "stray"], "inner", spread_by="doc_id"
    )
    cell_id = xxhash64(least("block", "other"), greatest("block", "other"))
    pairs_df = pairs_df.filter(col("block") != col("other"))
    return pairs_df.select(
        cell_id.alias("cell"), "doc_id", "component", col("block").alias("side")
    )


def _find_edges_in_cells(
    assignments_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Join the deduplicated cell assignments to their texts and find the similarity edges within each cell."""
    assignments_df = storage.stage_to_parquet(assignments_df.distinct(), "seats")
    joined_df = lookup_join(
        texts_df.select("doc_id", text_bytes()),
        assignments_df,
        ["doc_id"],
        "inner",
        spread_by="text",
    )
    cells_df = joined_df.repartition("cell").sortWithinPartitions("cell", "doc_id")
    return cells_df.mapInArrow(partial(link_cells, config), "node long, root long")


def _with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.select(*df.columns, coalesce("root", "doc_id").alias("component"))


def _weight() -> Column:
    return col("n_shingles") + _SKETCH_WEIGHT
