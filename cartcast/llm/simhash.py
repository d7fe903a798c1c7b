"""SimHash fingerprints of rolling windows, and multi-index hashing for exact Hamming radius search.

Two 64-bit fingerprints within a given radius differ by at most a quarter of that radius in at least one of their
four 16-bit blocks, so per-block lookups find every match (Norouzi et al., 2012).
"""

from collections.abc import Sequence

import numpy as np

from cartcast.llm.arrays import lengths_to_offsets, concat_ranges

_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_TILE_WORDS = 1 << 12


def window_fingerprints(
    hashes: np.ndarray, ignore_mask: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Compute the SimHash of every rolling window of word hashes for each size, using prefix sums of the bit votes."""
    max_size = max(window_sizes, default=1)
    # Each word adds 0 or 2 per bit, or a neutral 1 if ignored. Several counters are packed into one machine word:
    # carries between them cancel when prefix sums are subtracted, provided one window's total fits in a counter.
    counter_dtype = np.min_scalar_type(2 * max_size)
    results = [
        np.empty(max(0, len(hashes) - size + 1), np.uint64) for size in window_sizes
    ]
    tile_size = max(_TILE_WORDS, max_size)
    for start in range(0, len(hashes), tile_size):
        tile = slice(start, start + tile_size + max_size - 1)
        votes = np.multiply(
            np.unpackbits(hashes[tile].view(np.uint8)).reshape(-1, 64),
            2,
            dtype=counter_dtype,
        )
        votes[ignore_mask[tile]] = 1
        prefix_sums = np.zeros((len(votes) + 1, 64), counter_dtype).view(np.uint64)
        np.cumsum(votes.view(np.uint64), axis=0, out=prefix_sums[1:])
        for size, result in zip(window_sizes, results):
            n_windows = len(result[start : start + tile_size])
            window_votes = (
                prefix_sums[size : size + n_windows] - prefix_sums[:n_windows]
            ).view(counter_dtype)
            result[start : start + n_windows] = np.packbits(window_votes > size).view(
                np.uint64
            )
    return results


class HammingIndex:
    """An index of fingerprints keyed by each block's value and by all values within that block's Hamming radius."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        self._tables = []
        for block_idx, block in enumerate(_split_blocks(fingerprints)):
            # The sum of (block radius + 1) over all blocks exceeds the search radius, so no match is missed.
            flip_masks = values[
                np.bitwise_count(values).astype(np.int64)
                <= (radius - block_idx) // _N_BLOCKS
            ]
            neighbours = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            postings = np.argsort(neighbours, kind="stable") // max(1, len(flip_masks))
            self._tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    postings.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. A pair may appear up to 4 times."""
        matches = [np.zeros((2, 0), np.int64)]
        batch_size = max(1, (1 << 28) // max(1, len(self.fingerprints)))
        for start in range(0, len(queries), batch_size):
            for block, (present, offsets, postings) in zip(
                _split_blocks(queries[start : start + batch_size]), self._tables
            ):
                query_idx = np.flatnonzero(present.take(block))
                values = block[query_idx].astype(np.int64)
                posting_starts = offsets.take(values)
                counts = offsets.take(values + 1) - posting_starts
                query_idx = np.repeat(query_idx + start, counts)
                candidate_idx = postings.take(concat_ranges(posting_starts, counts))
                within_radius = (
                    np.bitwise_count(
                        queries.take(query_idx) ^ self.fingerprints.take(candidate_idx)
                    )
                    <= self.radius
                )
                matches.append(
                    np.stack([query_idx[within_radius], candidate_idx[within_radius]])
                )
        return tuple(np.concatenate(matches, 1))


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T
