"""Exact matching of short phrases, ignoring case and punctuation."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from cartcast.llm.arrays import HashIndex, rolling_hashes
from cartcast.llm.text import TextBatch, Words

# Kana and Chinese characters, each of which carries about as much information as two letters.
_CJK_PATTERN = re.compile(
    "[\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
# These scripts, plus Thai, Lao, Burmese and Khmer, have no word spacing, so a match may start or end mid-term.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    f"{_CJK_PATTERN.pattern}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]"
)


class PhraseIndex:
    """Index that matches phrases by their full term sequence.

    Phrases with fewer than ``min_chars`` letters and digits, such as "Yes", occur in ordinary text by chance, so
    they only match texts that contain no other terms. A Chinese or Japanese character counts as two.
    """

    def __init__(self, phrases: Iterable[str], min_chars: int):
        self._anywhere = defaultdict(list)
        self._alone = defaultdict(list)
        normalized = _JoinedTerms(TextBatch(phrases).terms())
        starts, lengths = [], []
        for phrase_idx, (start, phrase) in enumerate(normalized.each()):
            if len(phrase) - phrase.count(" ") + len(
                _CJK_PATTERN.findall(phrase)
            ) >= max(1, min_chars):
                self._anywhere[phrase].append(phrase_idx)
                starts.append(start)
                lengths.append(len(phrase))
            elif phrase:
                self._alone[phrase].append(phrase_idx)
        # Find candidates by a rolling hash of their prefix. Phrases sharing a prefix cost one lookup per length.
        self._width = min(lengths, default=1)
        prefixes = sorted(
            set(zip(normalized.hashes(self._width)[starts].tolist(), lengths))
        )
        self._openings = HashIndex(
            np.array([prefix_hash for prefix_hash, _ in prefixes], np.uint64)
        )
        self._lengths = np.array([length for _, length in prefixes], np.int64)

    def find(self, terms: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start offset, end offset, phrase index) for each match in the batch."""
        normalized = _JoinedTerms(terms)
        for start, text in normalized.each():
            for phrase_idx in self._alone.get(text, ()):
                yield *normalized.span(start, start + len(text)), phrase_idx
        starts, prefix_idx = self._openings.find(normalized.hashes(self._width))
        last_match_end = {}
        for start, end in zip(
            starts.tolist(), (starts + self._lengths[prefix_idx]).tolist()
        ):
            phrase = normalized.joined[start:end]
            if (
                phrase in self._anywhere
                and start >= last_match_end.get(phrase, 0)
                and normalized.is_whole(start, end)
            ):
                last_match_end[phrase] = end
                for phrase_idx in self._anywhere[phrase]:
                    yield *normalized.span(start, end), phrase_idx


class _JoinedTerms:
    """A batch's terms joined into one string, with a space between terms and a newline after each text's last term."""

    def __init__(self, terms: Words):
        keep_mask = terms.symbols != 0
        symbols = np.where(keep_mask, terms.symbols, np.uint32(ord(" ")))
        symbols[terms.ends[terms.bounds[1:][terms.counts > 0] - 1]] = ord("\n")
        keep_mask[terms.ends] = True
        self._origins = terms.texts.bounds
        self._places = np.flatnonzero(keep_mask)
        self._symbols = symbols[keep_mask]
        self.joined = self._symbols.tobytes().decode("utf-32-le")

    def each(self) -> Iterator[tuple[int, str]]:
        """Yield the start offset and joined terms of each text."""
        offsets = np.searchsorted(self._places, self._origins).tolist()
        return (
            (start, self.joined[start:end].rstrip("\n"))
            for start, end in zip(offsets, offsets[1:])
        )

    def hashes(self, width: int) -> np.ndarray:
        """Return the rolling hash of the ``width`` characters starting at each position."""
        return rolling_hashes(self._symbols.astype(np.uint64), width)

    def is_whole(self, start: int, end: int) -> bool:
        """Return whether the span starts and ends on word boundaries."""
        boundary_pairs = (
            self.joined[pos - 1] + self.joined[pos] for pos in (start, end)
        )
        return all(
            " " in pair or "\n" in pair or _UNSPACED_SCRIPT_PATTERN.search(pair)
            for pair in boundary_pairs
        )

    def span(self, start: int, end: int) -> tuple[int, int, int]:
        """Map a span of the joined string to its text index and its start and end offsets in the original text."""
        text_idx = int(np.searchsorted(self._origins, self._places[start], "right")) - 1
        first, last = (
            self._places[[start, end - 1]] - self._origins[text_idx]
        ).tolist()
        return text_idx, first, last + 1
