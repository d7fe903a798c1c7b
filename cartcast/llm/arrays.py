"""Array helpers for work inside tasks.

Lists of lists are kept flat, with ``bounds``: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# Odd multipliers for two independent polynomial hashes.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def lengths_to_offsets(lengths) -> np.ndarray:
    """The bounds of lists of these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list of integers or flags."""
    return np.diff(lengths_to_offsets(values)[bounds])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of neighbours that are equal in every column."""
    is_bound = np.zeros(len(columns[0]) + 1, bool)
    is_bound[[0, -1]] = True
    for column in columns:
        is_bound[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_bound)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    ascending = np.sort(values)
    return ascending[run_offsets(ascending)[:-1]]


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Integers that are not negative, in the smallest type that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct hashes. Returns a position for each number, and the number at each position."""
    encoded = pa.array(hashes).dictionary_encode()
    kind_of = encoded.indices.to_numpy().astype(np.int64)
    examples = np.zeros(len(encoded.dictionary), np.int64)
    examples[kind_of] = np.arange(len(hashes))
    return examples, kind_of


def window_coverage_mask(starts: np.ndarray, width: int) -> np.ndarray:
    """Flag every position that lies in a window of ``width`` beginning at a flagged position."""
    begun = np.cumsum(starts)
    inside = begun > 0
    inside[width:] = begun[width:] > begun[:-width]
    return inside


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int, lane: int = 0) -> np.ndarray:
    """For each position, a hash of the ``width`` hashes that begin there. The last ``width - 1`` are meaningless.

    Windows double in width from pass to pass, so the cost grows with the logarithm of the width.
    """
    multiplier = _HASH_MULTIPLIERS[lane]
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    windows, span = padded, 1
    for bit in f"{width:b}"[1:]:
        windows = windows[:-span] * pow(multiplier, span, 1 << 64) + windows[span:]
        span *= 2
        if bit == "1":
            windows = windows[:-1] * multiplier + padded[span:]
            span += 1
    return mix64(windows)


class CuckooHashTable:
    """A fixed dictionary of non-negative integers, read many keys at once. It is a cuckoo table: two probes a key."""

    def __init__(self, entries: dict[int, int], default: int):
        self._default = default
        self._shift = 62 - len(entries).bit_length()
        while (placed := self._place(entries)) is None:
            self._shift -= 1
        self._keys, self._values = np.full((2, 1 << (64 - self._shift)), -1)
        self._keys[list(placed)] = list(placed.values())
        self._values[list(placed)] = [entries[key] for key in placed.values()]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Each key's value, or the default."""
        first, second = self._slots(keys)
        slots = np.where(self._keys.take(first) == keys, first, second)
        return np.where(
            self._keys.take(slots) == keys, self._values.take(slots), self._default
        )

    def _slots(self, keys: np.ndarray) -> list[np.ndarray]:
        return [
            (keys.view(np.uint64) * multiplier >> self._shift).view(np.int64)
            for multiplier in _HASH_MULTIPLIERS
        ]

    def _place(self, keys: dict[int, int]) -> dict[int, int] | None:
        """The key of each used slot, or None if keys keep pushing each other out."""
        choices = dict(
            zip(keys, np.stack(self._slots(np.array(list(keys), np.int64)), 1).tolist())
        )
        placed = {}
        for key in keys:
            slot = choices[key][0]
            for _ in range(100):
                placed[slot], key = key, placed.get(slot)
                if key is None:
                    break
                slot = sum(choices[key]) - slot
            else:
                return None
        return placed


class HashIndex:
    """Ascending hashes, which may repeat, searched by many hashes at once. A flag table turns most misses away."""

    def __init__(self, ascending: np.ndarray):
        self.keys = ascending
        self._shift = 64 - min(24, max(12, len(ascending).bit_length() + 5))
        self._present = np.zeros(1 << (64 - self._shift), bool)
        self._present[ascending >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All matches, as positions in ``hashes`` (ascending) and positions in the index."""
        maybe = np.flatnonzero(
            self._present.take((hashes >> self._shift).view(np.int64))
        )
        wanted = hashes[maybe]
        first = np.searchsorted(self.keys, wanted)
        counts = np.searchsorted(self.keys, wanted, "right") - first
        return np.repeat(maybe, counts), concat_ranges(first, counts)

    def get(self, hashes: np.ndarray, values: np.ndarray, default) -> np.ndarray:
        """Each hash's entry of ``values``, which runs parallel to the index, or ``default``."""
        found = np.full(len(hashes), default, values.dtype)
        where, entries = self.find(hashes)
        found[where] = values[entries]
        return found
