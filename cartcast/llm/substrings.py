"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

If the earlier document is split into blocks of ``(w + 1) // 2`` words, any duplicate of ``w`` words contains a
complete block. Only these non-overlapping blocks therefore need to be indexed:

1. Probe the index with every block-sized rolling window.
2. Extend each hit to every ``w``-word window that contains it. An extension that also occurs in an earlier
   document is a duplicate.
3. Merge overlapping duplicates into maximal spans and remove them.

Documents are shuffled once, into shards of a few megabytes. After that, only hashes are exchanged between shards
and hash buckets (see ``parcels``). Occurrences are grouped by hash and pre-aggregated instead of joined pairwise,
so even a passage shared by a third of all documents costs one entry per shard and a bounded number per task.
Extensions are bucketed by one hash and compared within the bucket by a separate 64-bit hash.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast import storage
from cartcast.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    window_coverage_mask,
    rolling_hashes,
    run_offsets,
    segment_sums,
)
from cartcast.llm.parcels import (
    MESSAGE_SCHEMA,
    BucketTree,
    ShardQuery,
    read_messages,
    empty_messages,
)
from cartcast.llm.tasks import (
    group_records_by_text,
    iter_text_batches,
    ship_library,
    text_bytes,
)
from cartcast.llm.text import TextBatch, remaining_word_counts
from cartcast.operators.joins import find_hot_key_hashes
from cartcast.session import get_shuffle_partitions

# Target amount of input text per shard and per hash bucket.
SHARD_BYTES = 6 << 20
BUCKET_BYTES = 12 << 20
# A shard's ~1M windows still yield well-sized messages at this fan-out. Two tree levels cover 200 TB of text.
MAX_FAN_OUT = 4096

_OUTPUT_SCHEMA = """
    text string, n_words long, n_removed long, removed_spans array<struct<start long, end long, first_doc_id long>>
"""
# A probe packs a bucket, a 32-bit hash and two flags. A hash collision only costs an extra extension lookup.
_PROBE_BITS = 32
_ANCHOR, _REPEATED = 1, 2
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _ShardLayout:
    min_words: int
    tree: BucketTree

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are compared verbatim against the original input, ignoring the whitespace between them. Duplicates within
    a single document are kept. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``. Each span
    records the first document containing its leading words. Whitespace in the remaining text is preserved.

    Every row is returned, even if its text ends up empty. Null text stays null. Rows with the same ``doc_id`` are
    not deduplicated against each other, and a null ``doc_id`` sorts last. ``max_fan_out`` limits the number of
    messages a shard sends and does not affect the result.
    """
    if min_words < 1 or max_fan_out < 2:
        raise ValueError("min_words must be at least 1, and max_fan_out at least 2")
    spark = docs.sparkSession
    ship_library(spark)
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 0
    )
    n_shards = max(total_bytes // SHARD_BYTES, get_shuffle_partitions(spark))
    tree = BucketTree.spanning(
        max(total_bytes // BUCKET_BYTES, get_shuffle_partitions(spark)), max_fan_out
    )
    layout = _ShardLayout(min_words, tree)

    output_schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in output_schema.names
    ]
    sharded_df = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_shards)).alias("shard"),
        coalesce(col("doc_id").cast("long"), lit(int(_NO_ID))).alias("id"),
        text_bytes(),
        struct(*[col(f"`{name}`") for name in passthrough_cols]).alias("row"),
    )

    def build_probes(shard: pa.Table) -> pa.Table:
        return _build_anchor_requests(layout, shard)

    # All three passes read the same columns, so Spark shuffles the documents once and reuses the exchange.
    shards = _salt_hot_ids(sharded_df, n_shards).groupBy("shard")
    hits = tree.answer(
        _AnchorQuery(), shards.applyInArrow(build_probes, MESSAGE_SCHEMA)
    )
    extensions = shards.cogroup(hits.groupBy("receiver")).applyInArrow(
        partial(_build_extension_requests, layout), MESSAGE_SCHEMA
    )
    duplicates = tree.answer(_FirstOccurrenceQuery(), extensions)
    schema = StructType([sharded_df.schema["row"], *output_schema]).toNullable()
    cogrouped = shards.cogroup(duplicates.groupBy("receiver"))
    deduped_df = cogrouped.applyInArrow(
        partial(_remove_duplicate_spans, min_words, to_arrow_schema(schema)), schema
    )
    columns = {name: col("row")[name] for name in passthrough_cols} | {
        "text": col("text")
    }
    return deduped_df.select(
        *[columns[name].alias(name) for name in docs.columns if name in columns],
        *output_schema.names[1:],
    )


def _salt_hot_ids(df: DataFrame, n_shards: int) -> DataFrame:
    """Salt rows with a hot ``id`` across all shards, since hash partitioning cannot separate identical rows.

    The salted rows are checkpointed so that every pass and task retry sees the same shard assignment.
    """
    hot_hashes = find_hot_key_hashes(df, ["id"])
    if not hot_hashes:
        return df
    is_hot = xxhash64("id").isin(*hot_hashes)
    salted_df = df.where(is_hot).withColumn(
        "shard", pmod(xxhash64(monotonically_increasing_id()), n_shards)
    )
    return df.where(~is_hot).unionByName(storage.checkpoint(salted_df))


class _AnchorQuery(ShardQuery):
    """Finds windows that match an anchor block and occur more than once. Each entry is a probe with two flag bits."""

    def keys(self, entries: np.ndarray) -> np.ndarray:
        return entries[0] >> 2

    def buckets(self, entries: np.ndarray) -> np.ndarray:
        return entries[0] >> (_PROBE_BITS + 2)

    def merge(self, entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.bitwise_or.reduceat(entries[0], offsets[:-1])[None] | (
            np.diff(offsets) > 1
        ) * np.uint64(_REPEATED)

    def decide(self, merged: np.ndarray) -> np.ndarray:
        required_flags = _ANCHOR | _REPEATED
        return merged[:, merged[0] & required_flags == required_flags] >> 2

    def needs(self, entries: np.ndarray, answers: np.ndarray) -> np.ndarray:
        return np.ones(entries.shape[1], bool)


class _FirstOccurrenceQuery(ShardQuery):
    """Finds the first document containing each extension. Each entry is (hash, first id, later-id flag, bucket)."""

    def keys(self, entries: np.ndarray) -> np.ndarray:
        return entries[0]

    def buckets(self, entries: np.ndarray) -> np.ndarray:
        return entries[3]

    def merge(self, entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        (hashes, doc_ids, has_later_doc, buckets), starts = entries, offsets[:-1]
        first_id, last_id = (
            ufunc.reduceat(doc_ids.view(np.int64), starts)
            for ufunc in (np.minimum, np.maximum)
        )
        has_later_doc = np.maximum.reduceat(has_later_doc, starts) | (
            last_id > first_id
        )
        return np.stack(
            [hashes[starts], first_id.view(np.uint64), has_later_doc, buckets[starts]]
        )

    def decide(self, merged: np.ndarray) -> np.ndarray:
        return merged[:2, merged[2] > 0]

    def needs(self, entries: np.ndarray, answers: np.ndarray) -> np.ndarray:
        _, local_first_id, has_later_doc, _ = entries
        return (local_first_id != answers[1]) | (has_later_doc > 0)


class _Shard:
    """The word hashes of one shard's documents, and the probe key for each block-sized rolling window."""

    def __init__(self, docs: pa.Table, layout: _ShardLayout):
        hashes, counts = zip(
            *(
                (words.hashes, words.counts)
                for words in map(TextBatch.words, iter_text_batches(docs["text"]))
            )
        )
        self.number = docs["shard"][0].as_py()
        self.hashes = np.concatenate(hashes)
        self.counts = np.concatenate(counts)
        self.bounds = lengths_to_offsets(self.counts)
        self.window_starts = np.flatnonzero(
            remaining_word_counts(self.bounds) >= layout.block_words
        )
        self.probes = rolling_hashes(self.hashes, layout.block_words)[
            self.window_starts
        ]
        self.probes %= layout.tree.n_buckets << _PROBE_BITS


def _build_anchor_requests(layout: _ShardLayout, docs: pa.Table) -> pa.Table:
    """Build lookup requests for every window, flagging those that are anchor blocks in this shard."""
    shard = _Shard(docs, layout)
    positions_in_doc = (
        shard.window_starts
        - np.repeat(shard.bounds[:-1], shard.counts)[shard.window_starts]
    )
    entries = shard.probes << 2 | (
        positions_in_doc % layout.block_words == 0
    ) * np.uint64(_ANCHOR)
    return layout.tree.ask(_AnchorQuery(), shard.number, entries[None])


def _build_extension_requests(
    layout: _ShardLayout, docs: pa.Table, hits: pa.Table
) -> pa.Table:
    """Build lookup requests for every ``min_words``-word window that contains an anchor hit."""
    if not hits.num_rows:
        return empty_messages()
    shard = _Shard(docs, layout)
    hit_windows, _ = HashIndex(read_messages(hits)[0]).find(shard.probes)
    is_hit = np.zeros(len(shard.hashes), bool)
    is_hit[shard.window_starts[hit_windows]] = True
    contains_hit = window_coverage_mask(
        is_hit[::-1], layout.min_words - layout.block_words + 1
    )[::-1]
    starts = np.flatnonzero(
        contains_hit & (remaining_word_counts(shard.bounds) >= layout.min_words)
    )

    hashes, bucket_hashes = (
        rolling_hashes(shard.hashes, layout.min_words, lane)[starts] for lane in (0, 1)
    )
    doc_ids = np.repeat(docs["id"].to_numpy(), shard.counts)[starts].view(np.uint64)
    entries = np.stack(
        [hashes, doc_ids, np.zeros_like(doc_ids), bucket_hashes % layout.tree.n_buckets]
    )
    return layout.tree.ask(_FirstOccurrenceQuery(), shard.number, entries)


def _remove_duplicate_spans(
    min_words: int, schema: pa.Schema, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    keys, first_id = (
        read_messages(answers) if answers.num_rows else np.zeros((2, 0), np.uint64)
    )
    duplicate_index = HashIndex(keys)
    first_id = first_id.view(np.int64)
    doc_ids = docs["id"].to_numpy()
    results = []
    row_offset = 0
    for texts in iter_text_batches(docs["text"]):
        words = texts.words()
        starts, hashes = words.windows(min_words)
        first_doc_ids = np.full(len(words), _NO_ID)
        first_doc_ids[starts] = duplicate_index.get(hashes, first_id, _NO_ID)
        is_duplicate = window_coverage_mask(
            first_doc_ids < doc_ids[row_offset + words.text_of], min_words
        )

        offsets = run_offsets(words.text_of, is_duplicate)
        first_word = offsets[:-1][is_duplicate[offsets[:-1]]]
        last_word = offsets[1:][is_duplicate[offsets[:-1]]] - 1
        start, end = words.offsets(first_word, last_word)
        spans = group_records_by_text(
            words.text_of[first_word],
            len(texts),
            start=start,
            end=end,
            first_doc_id=first_doc_ids[first_word],
        )
        deduped_texts = [
            _remove_spans(text, text_spans)
            for text, text_spans in zip(texts.each, spans.to_pylist())
        ]
        rows = docs["row"][row_offset : row_offset + len(texts)]
        results.append(
            pa.table(
                [
                    rows,
                    deduped_texts,
                    words.counts,
                    segment_sums(is_duplicate, words.bounds),
                    spans,
                ],
                schema=schema,
            )
        )
        row_offset += len(texts)
    result = pa.concat_tables(results)
    return result.set_column(
        1, "text", pc.if_else(docs["text"].is_valid(), result["text"], None)
    )


def _remove_spans(text: str, spans: list[dict]) -> str:
    """Remove the spans from the text, keeping the whitespace before each span and dropping the whitespace after it."""
    if not spans:
        return text
    segments = [
        text[span["end"] : next_span["start"]]
        for span, next_span in zip(spans, [*spans[1:], {"start": None}])
    ]
    return text[: spans[0]["start"]] + "".join(
        segment.lstrip(" \t\n\v\f\r") for segment in segments
    )
