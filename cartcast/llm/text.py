"""Vectorized word tokenization and hashing for batches of text, without creating a Python object per word."""

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache, cached_property

import numpy as np

from cartcast.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    rolling_hashes,
)

# Regex equivalent of TextBatch.words: a word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Unicode has no letters or digits beyond its first four planes.
_LETTER_PLANES_END = 0x40000


class TextBatch:
    """A batch of texts concatenated into a code point array, each followed by a newline. Nulls are treated as empty."""

    def __init__(self, texts: Iterable[str | None]):
        self.each = [text or "" for text in texts]
        self.joined = "\n".join([*self.each, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in self.each])

    def __len__(self) -> int:
        return len(self.each)

    def words(self, lower_ascii: bool = False) -> "Words":
        """Tokenize on ASCII whitespace, optionally lowercasing A-Z."""
        code_points = self.codes
        symbols = code_points + 1
        if lower_ascii:
            symbols += (code_points - ord("A") < 26) * np.uint32(32)
        symbols *= (code_points != 0x20) & (code_points - 0x09 > 4)
        return Words(self, symbols)

    def terms(self) -> "Words":
        """Tokenize into lowercased runs of Unicode letters, marks and digits. Punctuation acts as a delimiter."""
        return Words(self, _term_symbols().take(self.codes))


class Words:
    """The words of a text batch. ``symbols`` holds the value to hash for each code point, or 0 for a delimiter.

    Pass explicit start and end offsets as ``spans`` when words can be adjacent with no delimiter.
    """

    def __init__(
        self,
        texts: TextBatch,
        symbols: np.ndarray,
        spans: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self.texts = texts
        self.symbols = symbols
        self.starts, self.ends = (
            spans
            or np.flatnonzero(np.diff(symbols != 0, prepend=False)).reshape(-1, 2).T
        )
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in code points."""
        return self.ends - self.starts

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, based on the sum of its symbols weighted by a random multiplier per position."""
        if not len(self):
            return np.zeros(0, np.uint64)
        first_start = self.starts[0]
        n_symbols = len(self.symbols)
        positions = np.arange(first_start, n_symbols) - np.repeat(
            self.starts, np.diff(self.starts, append=n_symbols)
        )
        products = (
            mix64(np.arange(1, self.lengths.max() + 1, dtype=np.uint64)) | 1
        ).take(positions, mode="clip")
        products *= self.symbols[first_start:]
        return mix64(np.add.reduceat(products, self.starts - first_start))

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every rolling window of ``window_size`` words within a single text."""
        window_starts = np.flatnonzero(
            remaining_word_counts(self.bounds) >= window_size
        )
        return window_starts, rolling_hashes(self.hashes, window_size)[window_starts]

    def offsets(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges to start and end character offsets within their texts."""
        text_starts = self.texts.bounds[self.text_of[first_word]]
        return self.starts[first_word] - text_starts, self.ends[last_word] - text_starts

    def spell(self, word_idx: np.ndarray) -> list[str]:
        """Return the original text of the words at the given indices."""
        joined = self.texts.joined
        return [
            joined[start:end]
            for start, end in zip(
                self.starts[word_idx].tolist(), self.ends[word_idx].tolist()
            )
        ]


def remaining_word_counts(offsets: np.ndarray) -> np.ndarray:
    """Return the number of words from each word (inclusive) to the end of its text."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


@cache
def in_categories(*prefixes: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with any of ``prefixes``, e.g. ``L`` or ``Lu``."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    categories = map(unicodedata.category, map(chr, range(_LETTER_PLANES_END)))
    mask[:_LETTER_PLANES_END] = [
        category.startswith(prefixes) for category in categories
    ]
    return mask


@cache
def _term_symbols() -> np.ndarray:
    code_points = np.flatnonzero(in_categories("L", "M", "N"))
    symbols = np.zeros(sys.maxunicode + 1, np.uint32)
    symbols[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return symbols
