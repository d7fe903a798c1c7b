"""Term and context counts over a labeled corpus, used for model training."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from cartcast.llm.arrays import (
    lengths_to_offsets,
    distinct,
    factorize_hashes,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from cartcast.llm.tasks import iter_text_batches, ship_library, text_bytes, to_uint64
from cartcast.llm.text import TextBatch, Words, remaining_word_counts

_MAX_PENDING_TERMS = 1 << 21
_SKETCH_HASHES = 1 << 10
# Larger tasks pre-aggregate more, so fewer tasks shuffle the same term. A task flushes early if its buffer fills.
_TASK_BYTES = 1 << 27
_MAX_HELD_TERMS = 1 << 20
# Buckets are hash-partitioned, so using several per task balances the load.
_BUCKETS_PER_TASK = 8
_MAX_BUCKET_BITS = 12

# Extracts the terms to count from a batch's words, returning their hashes and the word index of each.
TermExtractor = Callable[[Words], tuple[np.ndarray, np.ndarray]]


def whole_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and index of each word, without stemming."""
    return words.hashes, np.arange(len(words))


def term_counts(labeled_df: DataFrame, n_bytes: int) -> DataFrame:
    """Return the ``count`` per ``label`` (cast to string) and hashed ``term``, along with the term's ``bucket``.

    Map-side aggregation keeps frequent terms and labels from becoming hot keys. Partial counts are shuffled as arrays,
    one row per label and bucket. Grouping the result by ``bucket`` and ``term`` needs no further shuffle. ``n_bytes``,
    the total text size, affects only partitioning, never the counts. Rows with a null label are skipped.
    """
    n_tasks = max(
        labeled_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / _TASK_BYTES),
    )
    bucket_bits = min((_BUCKETS_PER_TASK * n_tasks).bit_length(), _MAX_BUCKET_BITS)
    schema = "label string, bucket long, term array<long>, count array<long>"
    partial_counts = (
        _labelled_texts(labeled_df)
        .coalesce(n_tasks)
        .mapInArrow(partial(_count_terms, bucket_bits), schema)
    )
    counts = partial_counts.repartition("bucket").select(
        "bucket", "label", inline(arrays_zip("term", "count"))
    )
    return counts.groupBy("bucket", "label", "term").agg(F.sum("count").alias("count"))


def context_counts(
    labeled_df: DataFrame, forms: TermExtractor = whole_words
) -> DataFrame:
    """Count the distinct (previous word, next word) pairs per ``label`` (cast to string) and hashed ``term``.

    ``contexts`` is estimated with a k-minimum values (KMV) sketch (Bar-Yossef et al., 2002), which does not saturate.
    It is exact below 1,024 pairs, barring rare hash collisions, and has a standard error of about 3% at any higher
    cardinality. It depends only on the set of pairs, so duplicates and partitioning do not affect it. Sketches are
    built map-side, so frequent terms and labels do not become hot keys. Rows with a null label are skipped.
    """
    texts_df = _labelled_texts(labeled_df)
    sketches = texts_df.mapInArrow(
        partial(_sketch_contexts, forms), "label string, term long, sketch array<float>"
    )
    sorted_sketches = sketches.repartition("term").sortWithinPartitions("term", "label")
    return sorted_sketches.mapInArrow(
        _count_contexts, "label string, term long, contexts long"
    )


def _labelled_texts(labeled_df: DataFrame) -> DataFrame:
    ship_library(labeled_df.sparkSession)
    return labeled_df.filter(col("label").isNotNull()).select(
        col("label").cast("string"), text_bytes()
    )


def _batch_by_label(
    extract: Callable[[TextBatch], tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Apply ``extract`` to each label's texts, yielding the label and the concatenated arrays in bounded chunks."""
    for batch in batches:
        for label in pc.unique(batch["label"]):
            pending = []
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                if sum(len(terms) for terms, _ in pending) > _MAX_PENDING_TERMS:
                    yield label, *map(np.concatenate, zip(*pending))
                    pending = []
                pending.append(extract(texts))
            yield label, *map(np.concatenate, zip(*pending))


def _count_terms(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = {}
    for label, *chunk in _batch_by_label(
        lambda texts: np.unique(texts.terms().hashes, return_counts=True), batches
    ):
        chunk = _sum_counts_by_term(*chunk)
        buffer[label] = (
            _sum_counts_by_term(*map(np.concatenate, zip(buffer[label], chunk)))
            if label in buffer
            else chunk
        )
        if sum(len(terms) for terms, _ in buffer.values()) > _MAX_HELD_TERMS:
            yield from _bucket_term_counts(buffer, bucket_bits)
            buffer = {}
    yield from _bucket_term_counts(buffer, bucket_bits)


def _sum_counts_by_term(
    terms: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms in ascending order, and the total count of each."""
    order = np.argsort(terms)
    starts = run_offsets(terms[order])[:-1]
    return terms[order[starts]], np.add.reduceat(counts[order], starts)


def _bucket_term_counts(
    counts_by_label: dict[pa.Scalar, tuple], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Split each label's sorted terms and counts into one row per bucket, using the high bits of the term hash."""
    for label, (terms, counts) in counts_by_label.items():
        terms = terms.view(np.int64)
        buckets = terms >> (64 - bucket_bits)
        offsets = run_offsets(buckets).astype(np.int32)
        arrays = {
            "term": pa.ListArray.from_arrays(offsets, terms),
            "count": pa.ListArray.from_arrays(offsets, counts),
        }
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(offsets) - 1),
                "bucket": buckets[offsets[:-1]],
                **arrays,
            }
        )


def _hash_term_contexts(
    forms: TermExtractor, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    terms = texts.terms()
    has_next = remaining_word_counts(terms.bounds) > 1
    prev_hashes = np.roll(terms.hashes * has_next, 1)
    next_hashes = np.roll(terms.hashes, -1) * has_next
    hashes, word_indices = forms(terms)
    # Seed each context hash with its term so that estimation errors are independent across terms.
    contexts = mix64(mix64(prev_hashes * 3 + next_hashes)[word_indices] + hashes)
    # Floats in [0, 1] take only four bytes and keep the smallest hashes distinct at any cardinality.
    return hashes.view(np.int64), (contexts / 2.0**64).astype(np.float32)


def _build_sketches(group_ids: np.ndarray, hashes: np.ndarray) -> pa.ListArray:
    """Return each group's smallest distinct hashes in ascending order. Group IDs must be contiguous from 0."""
    keys = distinct(group_ids << 32 | hashes.view(np.uint32))
    offsets = run_offsets(keys >> 32)
    sizes = np.minimum(np.diff(offsets), _SKETCH_HASHES)
    min_hashes = (
        keys[concat_ranges(offsets[:-1], sizes)].astype(np.uint32).view(np.float32)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sizes).astype(np.int32), min_hashes
    )


def _sketch_contexts(
    forms: TermExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for label, terms, contexts in _batch_by_label(
        partial(_hash_term_contexts, forms), batches
    ):
        indices, group_ids = factorize_hashes(terms)
        sketches = _build_sketches(group_ids, contexts)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(indices)),
                "term": terms[indices],
                "sketch": sketches,
            }
        )


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sketches sorted by term and label, and estimate counts. A batch's last key may continue in the next."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        offsets = run_offsets(
            to_uint64(rows["term"]),
            rows["label"].dictionary_encode().indices.to_numpy(),
        )
        group_ids = np.repeat(
            parent_indices(offsets), rows["sketch"].value_lengths().to_numpy()
        )
        keys = rows.select(["label", "term"]).take(offsets[:-1])
        sketches = _build_sketches(group_ids, rows["sketch"].flatten().to_numpy()).cast(
            rows["sketch"].type
        )
        merged = pa.record_batch([*keys.columns, sketches], schema=rows.schema)
        carryover = [merged[-1:]]
        yield _estimate_distinct_counts(merged[:-1])
    yield from map(_estimate_distinct_counts, carryover)


def _estimate_distinct_counts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Estimate cardinality as (k - 1) / (k-th smallest hash) for a full sketch, or as the sketch size otherwise."""
    sizes = rows["sketch"].value_lengths().to_numpy()
    is_full = sizes == _SKETCH_HASHES
    theta = np.where(
        is_full,
        rows["sketch"].flatten().to_numpy()[lengths_to_offsets(sizes)[1:] - 1],
        1,
    )
    estimates = np.rint((sizes - is_full) / theta).astype(np.int64)
    return pa.record_batch(
        {"label": rows["label"], "term": rows["term"], "contexts": estimates}
    )
