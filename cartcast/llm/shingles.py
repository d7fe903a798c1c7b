"""Word shingling and near-duplicate detection for a bounded group of documents within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartcast.llm import set_sketch
from cartcast.llm.arrays import (
    lengths_to_offsets,
    distinct,
    mix64,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    segment_sums,
)
from cartcast.llm.tasks import iter_text_batches
from cartcast.llm.text import TextBatch

# Probability of missing a pair exactly at the threshold. Applies separately to LSH banding and the sketch estimate.
FALSE_NEGATIVE_RATE = 1e-6

_MAX_BANDS = 48
_CELL_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``."""

    shingle_words: int
    threshold: float

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and width, using the widest bands that meet ``FALSE_NEGATIVE_RATE`` within ``_MAX_BANDS``."""
        for band_width in range(8, 0, -1):
            n_bands = ceil(
                log(FALSE_NEGATIVE_RATE)
                / log(max(1 - self.threshold**band_width, FALSE_NEGATIVE_RATE))
            )
            if n_bands <= _MAX_BANDS:
                break
        return n_bands, band_width


class ShingleSets:
    """The distinct shingle hashes, sketch and LSH band keys for each text in a collection.

    ASCII letters are lowercased. A text shorter than the shingle size produces one shingle of all its words.
    """

    def __init__(self, batches: Iterator[TextBatch], similarity: SimilarityConfig):
        n_bands, band_width = similarity.banding
        sets, registers = [], []
        for texts in batches:
            batch_sets = _build_shingle_sets(texts, similarity.shingle_words)
            sets += batch_sets
            # Sketching allocates a row of minima per set, so chunk batches of very short texts to limit memory use.
            for start in range(0, len(batch_sets), 512):
                chunk = batch_sets[start : start + 512]
                offsets = lengths_to_offsets([len(shingles) for shingles in chunk])
                registers.append(
                    set_sketch.sketch_sets(
                        np.concatenate(chunk), offsets, n_bands * band_width
                    )
                )
        self.shingles = np.concatenate(sets)
        self.bounds = lengths_to_offsets([len(shingles) for shingles in sets])
        self.sizes = np.diff(self.bounds)
        self.registers = np.concatenate(registers)
        self.bands = set_sketch.band_keys(self.registers, n_bands)


def summarise(similarity: SimilarityConfig, texts: TextBatch) -> dict:
    """Return the size, 128-bit digest and LSH band keys of each text's shingle set."""
    sets = ShingleSets([texts], similarity)
    digest_halves = [
        segment_sums(hashes.view(np.int64), sets.bounds)
        for hashes in (sets.shingles, mix64(sets.shingles))
    ]
    return {
        "n_shingles": sets.sizes,
        "digest": [digest.tobytes() for digest in np.stack(digest_halves, 1)],
        "bands": list(sets.bands),
    }


def list_shingles(similarity: SimilarityConfig, texts: TextBatch) -> dict:
    """Return the distinct shingle hashes of each text."""
    return {
        "shingles": [
            shingles.view(np.int64)
            for shingles in _build_shingle_sets(texts, similarity.shingle_words)
        ]
    }


def link_cells(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between the ``component`` labels of near-duplicate rows. Input must be sorted by ``cell``.

    Rows within a cell are compared only if their ``side`` differs. Each cell emits fewer edges than it has rows.
    """
    for table in _rebatch_by_cell(batches):
        sets = ShingleSets(iter_text_batches(table["text"]), similarity)
        components, sides = table["component"].to_numpy(), table["side"].to_numpy()
        offsets = run_offsets(table["cell"].to_numpy())
        roots = np.concatenate(
            [
                _merge_similar_sets(
                    sets, slice(a, b), components[a:b], sides[a:b], similarity
                )
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        changed = roots != components
        yield pa.record_batch({"node": components[changed], "root": roots[changed]})


def _build_shingle_sets(texts: TextBatch, shingle_words: int) -> list[np.ndarray]:
    words = texts.words(lower_ascii=True)
    window_hashes = rolling_hashes(words.hashes, shingle_words)
    sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= shingle_words:
            sets.append(distinct(window_hashes[start : end - shingle_words + 1]))
        else:
            sets.append(
                rolling_hashes(words.hashes[start:end], max(1, end - start))[:1]
            )
    return sets


def _merge_similar_sets(
    sets: ShingleSets,
    cell: slice,
    labels: np.ndarray,
    sides: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the labels of similar sets. Pairs are filtered by LSH bands, then estimated Jaccard, then exact Jaccard."""
    sizes = sets.sizes[cell]
    registers = sets.registers[cell]
    bands = sets.bands[cell]
    offsets = lengths_to_offsets(sizes)
    shingles = sets.shingles[sets.bounds[cell.start] : sets.bounds[cell.stop]]
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    n_shared = segment_sums(doc_freq[shingle_ids] > 1, offsets)
    in_row = np.zeros(len(doc_freq), bool)
    numerator, denominator = similarity.fraction.as_integer_ratio()

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap * denominator >= numerator * (
            sizes[row] + sizes[candidates] - overlap
        )

    labels = labels.copy()
    eligible_rows = np.flatnonzero(n_shared * denominator >= numerator * sizes)
    for next_idx, row in enumerate(eligible_rows[:-1], 1):
        candidates = eligible_rows[next_idx:]
        candidates = candidates[
            (labels[candidates] != labels[row]) & (sides[candidates] != sides[row])
        ]
        candidates = candidates[
            meets_threshold(
                np.minimum(n_shared[row], n_shared[candidates]), row, candidates
            )
        ]
        candidates = candidates[(bands[candidates] == bands[row]).any(1)]
        if not len(candidates):
            continue
        estimate = set_sketch.JointEstimate(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimate.may_reach(similarity.threshold, FALSE_NEGATIVE_RATE)
        ]
        row_shingle_ids = shingle_ids[offsets[row] : offsets[row + 1]]
        in_row[row_shingle_ids] = True
        overlap = segment_sums(
            in_row[shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_row[row_shingle_ids] = False
        matched_labels = labels[
            np.append(candidates[meets_threshold(overlap, row, candidates)], row)
        ]
        if len(matched_labels) > 1:
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``cell`` without splitting a cell. Each table holds about 1 MB plus its last cell."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        cell_starts = run_offsets(table["cell"].to_numpy())[:-1]
        byte_offsets = lengths_to_offsets(
            pc.binary_length(table["text"]).fill_null(0).to_numpy() + 256
        )[cell_starts]
        split_points = cell_starts[run_offsets(byte_offsets // _CELL_BATCH_BYTES)[:-1]]
        for start, end in zip(split_points, split_points[1:]):
            yield table[start:end]
        pending = table[split_points[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
