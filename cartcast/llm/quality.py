"""Quality filtering based on fixed length and repetition thresholds and on each text's share of content.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate using its surface features,
its position and the labels of adjacent lines. Viterbi decoding finds the best label sequence for the whole text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from cartcast import storage
from cartcast.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    window_coverage_mask,
    distinct,
    factorize_hashes,
    mix64,
    parent_indices,
    run_offsets,
    segment_sums,
)
from cartcast.llm.crf import Crf, SequenceBatch, Features, fit_crf
from cartcast.llm.tasks import annotate, group_records_by_text
from cartcast.llm.text import (
    WORD_PATTERN,
    TextBatch,
    Words,
    in_categories,
    remaining_word_counts,
)
from cartcast.operators.joins import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

CONTENT, BOILERPLATE = 0, 1

_OUTPUT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, content_share double, boilerplate_spans array<struct<start long, end long>>
"""
_SENTENCE_ENDS = ".!?\"'”。！？"
# Each line metric is discretized into at most this many bins and one-hot encoded.
_BINS = 64
_N_LINE_FEATURES = 12
_RATIO_BIN_EDGES = (0.001, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
_LINES_PER_SEQUENCE = 32
_SEQUENCES_PER_STEP = 64
_MIN_STEPS = 300
# Fingerprints are 256 bits. Texts sharing 70% of their word bigrams have a Hamming distance of about 64.
_FINGERPRINT_LANES = 4
_NEAR_DUPLICATE_BITS = 64


@dataclass(frozen=True)
class _Lines:
    """Metrics for non-blank lines. ``word_bounds`` groups words into lines, and ``bounds`` groups lines into texts."""

    word_bounds: np.ndarray
    bounds: np.ndarray
    n_symbols: np.ndarray
    repeated: np.ndarray
    features: np.ndarray


def fit_line_model(examples_df: DataFrame, max_lines: int = 200_000) -> Crf:
    """Train the line CRF on ``text`` and ``boilerplate``, an array with one flag per non-blank line.

    Texts are split into sequences of up to 32 lines, which are sampled by hash up to a total of ``max_lines`` lines.
    Rows whose flag count differs from their line count are skipped. With no examples, the model labels every line
    as content.
    """
    features_df = annotate(
        examples_df.select("text", "boilerplate"),
        _extract_line_features,
        "features array<array<int>>",
    )
    valid_df = features_df.filter(
        (size("features") == size(array_compact("boilerplate")))
        & (size("features") > 0)
    )
    sequence_start = explode(
        sequence(lit(1), size("features"), lit(_LINES_PER_SEQUENCE))
    )
    sequences_df = valid_df.select(
        "features", "boilerplate", sequence_start.alias("first")
    ).select(
        *[
            F.slice(name, "first", _LINES_PER_SEQUENCE).alias(name)
            for name in ("features", "boilerplate")
        ]
    )
    sample_df = (
        sequences_df.distinct()
        .orderBy(xxhash64("features", "boilerplate"))
        .limit(max_lines // _LINES_PER_SEQUENCE)
    )
    batches = list(_iter_training_batches(sample_df.toArrow()))
    return fit_crf(
        batches,
        2,
        _N_LINE_FEATURES * _BINS,
        epochs=max(3, _MIN_STEPS // max(1, len(batches))),
        rate=0.2,
    )


def weak_line_labels(
    docs_df: DataFrame, ratings_df: DataFrame, max_docs: int = 5_000, min_texts: int = 5
) -> DataFrame:
    """Derive weak line labels for ``fit_line_model`` from document ratings (``doc_id`` and ``quality`` of 0 or 1).

    Every line of a low-quality document is labelled boilerplate. In a high-quality document, a line of any length is
    boilerplate if it occurs in at least ``min_texts`` distinct texts across ``docs_df``. Near-duplicates count as one
    text, so the paragraphs of a widely copied article remain content. At most ``max_docs`` rated documents are
    sampled by hash.
    """
    rated_df = (
        ratings_df.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    rated_df = rated_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    sample_df = docs_df.select("doc_id", "text").join(broadcast(rated_df), "doc_id")
    sample_df = storage.stage_to_parquet(
        sample_df.groupBy("text").agg(F.min("quality").alias("quality")), "rated-texts"
    )

    nonblank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    line_hash = explode(
        array_distinct(transform(nonblank_lines, lambda line: xxhash64(line)))
    ).alias("line")
    sample_lines_df = (
        sample_df.filter(col("quality") == 1)
        .withColumn("text_key", xxhash64("text"))
        .select("text_key", line_hash)
    )
    distinct_lines_df = storage.stage_to_parquet(
        sample_lines_df.select("line").distinct(), "rated-lines"
    )
    occurrences_df = annotate(
        docs_df.select("text"), _compute_fingerprints, "fingerprint array<long>"
    )
    occurrences_df = occurrences_df.withColumn("text_key", xxhash64("text")).select(
        "text_key", "fingerprint", line_hash
    )
    occurrences_df = lookup_join(
        occurrences_df, distinct_lines_df, ["line"], "left_semi", spread_by="text_key"
    )
    common_lines_df = _find_common_lines(
        occurrences_df.select("line", "fingerprint").distinct(), min_texts
    )
    matched_df = lookup_join(
        sample_lines_df, common_lines_df, ["line"], "inner", spread_by="text_key"
    )
    common_by_text_df = matched_df.groupBy("text_key").agg(
        collect_list("line").alias("common")
    )
    joined_df = sample_df.withColumn("text_key", xxhash64("text")).join(
        common_by_text_df, "text_key", "left"
    )
    is_low_quality = col("quality") == 0
    common_hashes = coalesce("common", array())
    flags = transform(
        nonblank_lines,
        lambda line: is_low_quality | array_contains(common_hashes, xxhash64(line)),
    )
    return joined_df.select("text", flags.alias("boilerplate"))


def assess_quality(
    docs_df: DataFrame, model: Crf, min_content_share: float = 0.5
) -> DataFrame:
    """Add document-level quality metrics and a ``kept`` flag.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    * ``base_failed``: fewer than 10 words, or more than 20% of them repeated.
    * ``content_share``: the fraction of words in content lines; ``boilerplate_spans`` covers the other lines.
    * ``kept``: not ``base_failed``, and the content share is at least ``min_content_share``.

    Null or empty texts get zero for every metric and are not kept.
    """
    return annotate(
        docs_df, partial(_assess_batch, model, min_content_share), _OUTPUT_SCHEMA
    )


def _compute_fingerprints(texts: TextBatch) -> dict:
    """Compute the SimHash of each text's distinct word bigrams. The last word is hashed as a unigram."""
    words = texts.words(lower_ascii=True)
    bigram_hashes = mix64(
        words.hashes * 3
        + np.roll(words.hashes, -1) * (remaining_word_counts(words.bounds) > 1)
    )
    unique_idx, _ = factorize_hashes(
        bigram_hashes + mix64(words.text_of.astype(np.uint64))
    )
    lanes = mix64(
        bigram_hashes[unique_idx, None] + np.arange(_FINGERPRINT_LANES, dtype=np.uint64)
    )
    # Accumulate bit votes one byte at a time: multiply the histogram of byte values by each value's +1/-1 bit signs.
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    bin_offsets = words.text_of[unique_idx] * 256
    n_bins = len(texts) * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=n_bins).reshape(-1, 256) @ signs
        for byte in lanes.view(np.uint8).T
    ]
    return {
        "fingerprint": list(np.packbits(np.hstack(votes) > 0, axis=1).view(np.int64))
    }


def _find_common_lines(occurrences_df: DataFrame, min_texts: int) -> DataFrame:
    """Return each ``line`` that occurs in at least ``min_texts`` texts, counting near-duplicates as one.

    Each of the ``min_texts - 1`` iterations removes one text per line, along with its near-duplicates.
    """
    lane_diffs = (
        col("fingerprint")[lane].bitwiseXOR(col("first")[lane])
        for lane in range(_FINGERPRINT_LANES)
    )
    is_dissimilar = sum(map(bit_count, lane_diffs)) > _NEAR_DUPLICATE_BITS
    for _ in range(min_texts - 1):
        occurrences_df = storage.stage_to_parquet(occurrences_df, "line-holders")
        min_fingerprints_df = occurrences_df.groupBy("line").agg(
            F.min("fingerprint").alias("first")
        )
        occurrences_df = lookup_join(
            occurrences_df,
            min_fingerprints_df,
            ["line"],
            "inner",
            spread_by="fingerprint",
        )
        occurrences_df = occurrences_df.filter(is_dissimilar).drop("first")
    return storage.stage_to_parquet(
        occurrences_df.select("line").distinct(), "common-lines"
    )


def _assess_batch(model: Crf, min_content_share: float, texts: TextBatch) -> dict:
    words = texts.words()
    lines = _compute_line_metrics(words)
    labels = model.best_labels(model.scores(_as_features(lines.features)), lines.bounds)
    n_content_words = segment_sums(
        np.diff(lines.word_bounds) * (labels == CONTENT), lines.bounds
    )
    content_share = n_content_words / np.maximum(words.counts, 1)
    n_repeat_words = _count_repeat_words(words)
    base_failed = (words.counts < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    )

    label_runs = run_offsets(parent_indices(lines.bounds), labels)
    is_boilerplate = labels[label_runs[:-1]] == BOILERPLATE
    first_words = lines.word_bounds[label_runs[:-1][is_boilerplate]]
    last_words = lines.word_bounds[label_runs[1:][is_boilerplate]] - 1
    start, end = words.offsets(first_words, last_words)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.bounds),
        "n_symbols": segment_sums(lines.n_symbols, lines.bounds),
        "n_dup_lines": segment_sums(lines.repeated, lines.bounds),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_spans": group_records_by_text(
            words.text_of[first_words], len(texts), start=start, end=end
        ),
    }


def _count_repeat_words(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    keys = (
        hashes
        + mix64(np.arange(len(words.texts), dtype=np.uint64))[
            words.text_of[window_starts]
        ]
    )
    sorted_keys = np.sort(keys)
    repeat_idx, _ = HashIndex(
        distinct(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).find(keys)
    is_repeat_start = np.zeros(len(words), bool)
    is_repeat_start[window_starts[repeat_idx]] = True
    return segment_sums(
        window_coverage_mask(is_repeat_start, REPEAT_WINDOW), words.bounds
    )


def _compute_line_metrics(words: Words) -> _Lines:
    texts, codes = words.texts, words.texts.codes
    line_offsets = np.append(0, np.flatnonzero(codes == ord("\n")) + 1)
    first_words = np.searchsorted(words.starts, line_offsets)
    nonblank_idx = np.flatnonzero(np.diff(first_words))
    starts = line_offsets[nonblank_idx]
    ends = line_offsets[nonblank_idx + 1]
    word_bounds = np.append(first_words[nonblank_idx], len(words))
    bounds = np.searchsorted(starts, texts.bounds)
    text_idx = parent_indices(bounds)

    first_seen = {}
    line_strings = (
        texts.joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    indexed_lines = enumerate(zip(text_idx.tolist(), line_strings))
    is_duplicate = np.array(
        [first_seen.setdefault(line_key, i) < i for i, line_key in indexed_lines], bool
    )

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int64)

    def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.digitize(numerator / denominator, _RATIO_BIN_EDGES)

    n_words = np.diff(word_bounds)
    n_chars = segment_sums(words.lengths, word_bounds)
    n_symbols = count_per_line(np.isin(codes, list(map(ord, SYMBOLS))))
    is_upper = in_categories("Lu").take(codes)
    repeats_previous_word = np.append(False, words.hashes[1:] == words.hashes[:-1])[
        : len(words)
    ]
    repeats_previous_word[word_bounds[:-1]] = False
    length_bin = np.minimum(np.log2(n_words).astype(np.int64), 6)
    line_idx = np.arange(len(starts))
    from_top = np.minimum(line_idx - bounds[text_idx], 2)
    from_bottom = np.minimum(bounds[text_idx + 1] - 1 - line_idx, 2)
    ends_sentence = np.isin(
        codes[words.ends[word_bounds[1:] - 1] - 1], list(map(ord, _SENTENCE_ENDS))
    )
    feature_bins = [
        length_bin,
        length_bin * 9 + from_top * 3 + from_bottom,
        np.minimum(n_chars // n_words, 20),
        bin_ratio(n_words, words.counts[text_idx]),
        bin_ratio(n_symbols, n_chars),
        bin_ratio(count_per_line(is_upper), n_chars),
        bin_ratio(count_per_line(codes - ord("0") < 10), n_chars),
        bin_ratio(
            n_chars - count_per_line(in_categories("L", "M").take(codes)), n_chars
        ),
        bin_ratio(segment_sums(repeats_previous_word, word_bounds), n_words),
        bin_ratio(segment_sums(words.lengths <= 3, word_bounds), n_words),
        2 * is_upper[words.starts[word_bounds[:-1]]] + ends_sentence,
        is_duplicate,
    ]
    return _Lines(
        word_bounds,
        bounds,
        n_symbols,
        is_duplicate,
        np.stack(feature_bins, 1) + _BINS * np.arange(_N_LINE_FEATURES),
    )


def _as_features(line_features: np.ndarray) -> Features:
    return Features(
        np.repeat(np.arange(len(line_features)), _N_LINE_FEATURES),
        line_features.ravel(),
        len(line_features),
    )


def _extract_line_features(texts: TextBatch) -> dict:
    lines = _compute_line_metrics(texts.words())
    return {
        "features": [
            text_features.tolist()
            for text_features in np.split(lines.features, lines.bounds[1:-1])
        ]
    }


def _iter_training_batches(sequences: pa.Table) -> Iterator[SequenceBatch]:
    for batch in sequences.combine_chunks().to_batches(_SEQUENCES_PER_STEP):
        features = (
            batch["features"]
            .flatten()
            .flatten()
            .to_numpy()
            .reshape(-1, _N_LINE_FEATURES)
        )
        labels = batch["boilerplate"].flatten().cast(pa.int64()).to_numpy()
        yield SequenceBatch(
            _as_features(features),
            lengths_to_offsets(batch["features"].value_lengths().to_numpy()),
            labels,
        )
