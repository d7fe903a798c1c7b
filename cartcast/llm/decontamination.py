"""Benchmark decontamination: detect exact and near-duplicate benchmark items in documents.

A document window matches an item of the same length if the weighted Jaccard similarity of their word shingles
reaches a threshold. A matching window contains at least that fraction of the item's weight, so an inverted index of
item shingles finds every candidate region. Every window in those regions is then scored exactly, so there are no
false negatives. Items of only a few words require an exact match. Case and punctuation are ignored.

Each index covers a size-limited partition of the benchmark and is serialized with the tasks, so the scan does not
shuffle documents. A larger benchmark takes one scan per partition; partitioning does not affect the result.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from math import ceil, log1p

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from cartcast import storage
from cartcast.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    rolling_hashes,
    run_offsets,
)
from cartcast.llm.phrases import PhraseIndex
from cartcast.llm.tasks import annotate, pack_rows, text_bytes, unpack_rows
from cartcast.llm.text import TextBatch, Words
from cartcast.operators.joins import salted_join

# A benchmark partition of this many words produces an index of about 50 MB.
PARTITION_WORDS = 200_000

_LEAKS_TYPE = "array<struct<start long, end long, item_id long, similarity double>>"
# Weights are fixed-point integers, so running sums are exact and unaffected by earlier values.
_WEIGHT_SCALE = 1 << 32
_ROUND_DIGITS = 6
# A single token can be a whole clause, so the byte length of short items also counts toward partition size.
_WORD_BYTES = 8


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document window to a benchmark item.

    ``threshold`` is the minimum weighted similarity of ``shingle_words``-word shingles. Windows have the item's
    length, truncated at text boundaries. Items under ``min_words`` words have too few shingles for fuzzy matching and
    must match exactly. Those also under ``min_chars`` letters and digits could occur in clean text by chance, so they
    must match the entire text. A Chinese or Japanese character counts as two characters.
    """

    shingle_words: int = 3
    threshold: float = 0.6
    min_words: int = 8
    min_chars: int = 20

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.shingle_words <= self.min_words):
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words 1 to min_words"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    part_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Scan each full text and add a ``contaminated`` flag and a ``leaks`` array of span, item ID and similarity.

    ``benchmark`` must have ``item_id`` and ``text`` columns. When overlapping windows match the same item, the most
    similar is reported, with ties going to the first. Null or empty texts are not contaminated. An empty benchmark
    and items that are null or have no words match nothing. Benchmark items are deduplicated. ``part_words`` limits
    the size of each index and does not affect the result.
    """
    staged = _StagedBenchmark(benchmark, matching, part_words)
    packed_df = pack_rows(docs, "text")
    scans = (
        annotate(
            packed_df,
            partial(_find_leaks_in_batch, staged.index(partition_id)),
            f"leaks {_LEAKS_TYPE}",
        )
        for partition_id in range(staged.n_parts)
    )
    if staged.n_parts == 1:
        annotated_df = next(scans)
    else:
        digest = sha2("text", 256).alias("digest")
        leak = explode("leaks").alias("leak")
        leak_dfs = [
            storage.stage_to_parquet(scan_df.select(digest, leak).distinct(), "leaks")
            for scan_df in scans
        ]
        text_leaks_df = (
            reduce(DataFrame.union, leak_dfs)
            .groupBy("digest")
            .agg(collect_list("leak").alias("leaks"))
        )
        annotated_df = salted_join(
            packed_df.select("row", digest),
            text_leaks_df,
            ["digest"],
            "left",
            spread_by="row",
        )
    leaks = array_sort(array_distinct(coalesce("leaks", array()))).cast(_LEAKS_TYPE)
    return unpack_rows(annotated_df, contaminated=F.size(leaks) > 0, leaks=leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated and return the rest unchanged."""
    return unpack_rows(
        find_leaks(pack_rows(docs, "text"), benchmark, matching).filter(
            ~col("contaminated")
        )
    )


@dataclass(frozen=True)
class _BenchmarkItem:
    """An item's shingle hashes. ``holders`` maps each shingle shared with other items to its document frequency."""

    item_id: int | None
    shingles: np.ndarray
    holders: dict[int, int]


@dataclass(frozen=True)
class _ShingleIndex:
    """Inverted index from shingles to items and weights. ``needs`` is each item's minimum hit weight for a match."""

    index: HashIndex
    items: np.ndarray
    weights: np.ndarray
    needs: np.ndarray


@dataclass(frozen=True)
class _ItemIndex:
    """Index of the long and short items in one benchmark partition.

    ``n_items`` is the number of long items in the full benchmark. Lookup tables are built lazily on first use.
    """

    matching: MatchConfig
    items: list[_BenchmarkItem]
    n_items: int
    short_items: list[tuple[int | None, str]]

    @cached_property
    def phrases(self) -> PhraseIndex:
        """Exact-match index of the short items."""
        return PhraseIndex(
            (text for _, text in self.short_items), self.matching.min_chars
        )

    def leaks(self, terms: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield (first word, last word, item index, similarity) for each verified match in a batch."""
        shingles = _hash_shingles(terms.hashes, self.matching)
        best = None
        for item_idx, *region in self._candidates(terms):
            for first, last, similarity in self._similarities(
                self.items[item_idx], shingles, *region
            ):
                if best and (item_idx != best[2] or first > best[1]):
                    yield best
                    best = None
                if similarity >= self.matching.threshold and (
                    not best or similarity > best[3]
                ):
                    best = (first, last, item_idx, similarity)
        if best:
            yield best

    def _candidates(self, terms: Words) -> list[list[int]]:
        """Return candidate regions, sorted by item and position.

        Each has the item index, the first and last window start, and the start and stop of the text's shingles.
        """
        probes = self._probes
        width = self.matching.shingle_words
        positions, shingles = terms.windows(width)
        hits, entries = probes.index.find(shingles)
        order = np.argsort(probes.items[entries], kind="stable")
        positions = positions[hits[order]]
        entries = entries[order]
        items = probes.items[entries]
        cum_weights = lengths_to_offsets(probes.weights[entries])
        # A matching window must reach the required weight within one item length of its first hit.
        window_ends = np.minimum(
            positions + self._lengths[items], terms.bounds[terms.text_of[positions] + 1]
        )
        window_weights = (
            cum_weights[
                np.searchsorted(
                    items * len(terms) + positions, items * len(terms) + window_ends
                )
            ]
            - cum_weights[:-1]
        )
        is_candidate = window_weights >= probes.needs[items]
        items = items[is_candidate]
        positions = positions[is_candidate]
        text_indices = terms.text_of[positions]
        lengths = self._lengths[items]
        runs = run_offsets(
            items, text_indices, np.cumsum(np.diff(positions, prepend=0) > lengths)
        )
        start = terms.bounds[text_indices]
        stop = terms.bounds[text_indices + 1] - width + 1
        regions = np.stack([items, positions - lengths + 1, positions, start, stop])
        regions[2, runs[:-1]] = positions[runs[1:] - 1]
        return regions.T[runs[:-1]].tolist()

    def _similarities(
        self,
        item: _BenchmarkItem,
        shingles: np.ndarray,
        min_start: int,
        max_start: int,
        text_start: int,
        text_stop: int,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (first word, last word, weighted Jaccard similarity to the item) for each window.

        The window slides by one shingle at a time, so the cost is linear even for a long item.
        """
        length = len(item.shingles)
        unmatched = Counter(item.shingles.tolist())
        weights = self._weights(item)
        default_weight = self._weight(1)
        intersection = 0
        union = sum(weights[shingle] * count for shingle, count in unmatched.items())
        offset = left = right = max(min_start, text_start)
        region = shingles[offset : min(max_start + length, text_stop)].tolist()
        for window_start in range(min_start, max_start + 1):
            while right < min(window_start + length, text_stop):
                shingle, right = region[right - offset], right + 1
                unmatched[shingle] -= 1
                if unmatched[shingle] >= 0:
                    intersection += weights[shingle]
                else:
                    union += weights.get(shingle, default_weight)
            if left < window_start:
                shingle, left = region[left - offset], left + 1
                if unmatched[shingle] >= 0:
                    intersection -= weights[shingle]
                else:
                    union -= weights.get(shingle, default_weight)
                unmatched[shingle] += 1
            yield left, right + self.matching.shingle_words - 2, round(
                intersection / union, _ROUND_DIGITS
            )

    def _weight(self, doc_freq: int) -> int:
        """Return a shingle's IDF weight, which downweights boilerplate shared across items."""
        return round(_WEIGHT_SCALE * log1p(self.n_items / doc_freq))

    def _weights(self, item: _BenchmarkItem) -> dict[int, int]:
        return {
            shingle: self._weight(item.holders.get(shingle, 1))
            for shingle in item.shingles.tolist()
        }

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array([len(item.shingles) for item in self.items], np.int64)

    @cached_property
    def _probes(self) -> _ShingleIndex:
        """Inverted index of shingles, with each item's most common shingles pruned.

        Pruned shingles total at most half the weight required for a match and are assumed to be present. This loses
        no matches and keeps shared boilerplate from producing a hit for every item that contains it.
        """
        entries, min_hit_weights = [], []
        for item_idx, item in enumerate(self.items):
            weights, counts = self._weights(item), Counter(item.shingles.tolist())
            total_weight = sum(
                weights[shingle] * count for shingle, count in counts.items()
            )
            required_weight = int(
                (self.matching.threshold - 10**-_ROUND_DIGITS) * total_weight
            )
            pruned_weight = 0
            for shingle in sorted(
                weights, key=lambda shingle: (weights[shingle], shingle)
            ):
                if (
                    2 * (pruned_weight + weights[shingle] * counts[shingle])
                    <= required_weight
                ):
                    pruned_weight += weights[shingle] * counts[shingle]
                else:
                    entries.append((shingle, item_idx, weights[shingle]))
            min_hit_weights.append(required_weight - pruned_weight)
        shingles, items, weights = np.array(entries, np.int64).reshape(-1, 3).T
        order = np.argsort(shingles.view(np.uint64))
        return _ShingleIndex(
            HashIndex(shingles[order].view(np.uint64)),
            items[order],
            weights[order],
            np.array(min_hit_weights),
        )


class _StagedBenchmark:
    """A benchmark staged to shared storage, with the global counts needed to index each partition."""

    def __init__(self, benchmark: DataFrame, matching: MatchConfig, part_words: int):
        items_df = benchmark.select(col("item_id").cast("long"), "text").distinct()
        items_df = annotate(
            items_df,
            partial(_hash_items, matching),
            "n_words long, shingles array<long>",
        )
        is_long = col("n_words") >= matching.min_words
        items_df = items_df.filter(col("n_words") > 0).select(
            xxhash64("item_id", "text").alias("key"),
            "item_id",
            "n_words",
            when(is_long, col("shingles")).alias("shingles"),
            when(~is_long, text_bytes()).alias("text"),
        )
        self._matching = matching
        self._items = storage.stage_to_parquet(items_df, "benchmark-items")
        size = greatest("n_words", F.ceil(F.length("text") / _WORD_BYTES))
        self._n_items, n_words = self._items.agg(
            F.count("shingles"), F.sum(size)
        ).first()
        self.n_parts = ceil((n_words or 1) / part_words)

    def index(self, partition_id: int) -> _ItemIndex:
        """Build the index for one of ``n_parts`` roughly equal hash partitions."""
        in_partition = pmod("key", self.n_parts) == partition_id
        shingles_df = self._items.select(
            "key", explode(array_distinct("shingles")).alias("shingle")
        )
        shared_df = (
            shingles_df.groupBy("shingle")
            .count()
            .filter(col("count") > 1)
            .join(shingles_df.filter(in_partition), "shingle")
        )
        doc_freqs_df = shared_df.groupBy("key").agg(
            collect_list(struct("shingle", "count")).alias("holders")
        )
        rows = (
            self._items.filter(in_partition).join(doc_freqs_df, "key", "left").collect()
        )
        long_items = [
            _BenchmarkItem(row.item_id, np.array(row.shingles), dict(row.holders or ()))
            for row in rows
            if row.shingles
        ]
        short_items = [
            (row.item_id, row.text.decode(errors="replace")) for row in rows if row.text
        ]
        return _ItemIndex(self._matching, long_items, self._n_items, short_items)


def _hash_shingles(word_hashes: np.ndarray, matching: MatchConfig) -> np.ndarray:
    width = matching.shingle_words
    return rolling_hashes(word_hashes, width)[
        : max(0, len(word_hashes) - width + 1)
    ].view(np.int64)


def _hash_items(matching: MatchConfig, texts: TextBatch) -> dict:
    terms = texts.terms()
    hashes_by_item = np.split(terms.hashes, terms.bounds[1:-1])
    return {
        "n_words": terms.counts,
        "shingles": [_hash_shingles(hashes, matching) for hashes in hashes_by_item],
    }


def _find_leaks_in_batch(index: _ItemIndex, texts: TextBatch) -> dict:
    terms = texts.terms()
    leaks = [[] for _ in range(len(texts))]
    for first, last, item_idx, similarity in index.leaks(terms):
        leaks[terms.text_of[first]].append(
            (*terms.offsets(first, last), index.items[item_idx].item_id, similarity)
        )
    if index.short_items:
        for text_idx, start, end, item_idx in index.phrases.find(terms):
            leaks[text_idx].append((start, end, index.short_items[item_idx][0], 1.0))
    return {"leaks": leaks}
