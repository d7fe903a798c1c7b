"""SetSketch (Ertl, 2021): MinHash minima quantized to 16-bit registers on a logarithmic scale.

Register ``i`` of a set is ``floor(1 - log_b(x))``, where ``x`` is the minimum of its elements' exponentially
distributed hash values for ``i``. The sketch of a union is the element-wise maximum of the sketches. The register
collision probability of two sets is at least their Jaccard similarity, so bands of registers can be used as
locality-sensitive hashing (LSH) keys.
"""

import numpy as np

from cartcast.llm.arrays import mix64, parent_indices

BASE = 1.001
RATE = 20.0

_MAX_REGISTER = (1 << 16) - 1
_MAX_DRAWS_PER_BATCH = 128


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute the registers for each set of hashed elements. An empty set has all-zero registers.

    Each element's values are drawn in ascending order using exponential spacings and assigned to random registers.
    Sampling stops early once an element's values exceed all of its set's minima, so most elements of a large set
    need only one or two draws instead of one per register.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = parent_indices(offsets)
    last_values = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        batch_size = min(max(1, n_drawn // 2), _MAX_DRAWS_PER_BATCH)
        bits = mix64(
            elements
            + mix64(np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64))[
                :, None
            ]
        )
        values = np.log(((bits >> 32) + 0.5) * 2.0**-32)
        values[0] -= last_values
        for draw in range(1, batch_size):
            values[draw] += values[draw - 1]
        register_idx = ((bits & 0xFFFFFFFF) * n_registers >> 32).view(
            np.int64
        ) + set_ids * n_registers
        np.minimum.at(minima.ravel(), register_idx.ravel(), -values.ravel())
        active = np.flatnonzero(-values[-1] < minima.max(1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = -values[-1][active]
        n_drawn = n_drawn + batch_size
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return levels.clip(0, _MAX_REGISTER).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def band_keys(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each sketch into one LSH key per band of consecutive registers. Different bands never share a key."""
    n_sets, n_registers = registers.shape
    register_hashes = mix64(
        registers + (np.arange(1, n_registers + 1, dtype=np.uint64) << 16)
    )
    return (
        register_hashes.reshape(n_sets, n_bands, n_registers // n_bands)
        .sum(2)
        .view(np.int64)
    )


class JointEstimate:
    """Jaccard similarity estimates between one set and several others, from their registers and exact cardinalities.

    In addition to counting equal registers, this uses which side is greater where they differ. That makes it more
    accurate than MinHash's match rate when the cardinalities differ.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(registers > other_registers, axis=1)
        self._less = np.count_nonzero(registers < other_registers, axis=1)
        self._equal = len(registers) - self._greater - self._less
        self._u = size / (size + other_sizes)
        self._v = 1 - self._u

    def jaccard(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate, using the closed form for a base near 1."""
        u = self._u
        v = self._v
        n_registers = self._equal + self._greater + self._less
        left = u * u * (self._equal + self._less)
        right = v * v * (self._equal + self._greater)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._less * self._greater * (u * v) ** 2
        )
        return (left + right - root) / (2 * n_registers * u * v)

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rejects the threshold, with error below ``false_negative_rate``."""
        estimate = self.jaccard()
        log_ratio = self._log_likelihood(threshold) - self._log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio > np.log(false_negative_rate))

    def _log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        p_greater, p_less = (
            -np.log1p(
                -np.maximum(rel_size - other_rel_size * jaccard, 1e-12)
                * (BASE - 1)
                / BASE
            )
            / np.log(BASE)
            for rel_size, other_rel_size in ((self._u, self._v), (self._v, self._u))
        )
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + self._equal * np.log(1 - p_greater - p_less)
        )
