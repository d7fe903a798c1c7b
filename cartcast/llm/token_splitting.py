"""Pre-tokenization for each supported tokenizer family, and its effect on prefix token counts.

A character's step is the token count delta from appending it to the preceding prefix. Character classes and case
mappings come from the ``tokenizers`` library, so they follow its Unicode version rather than Python's.
"""

import json
import re
import sys
import unicodedata
from abc import ABC, abstractmethod
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from cartcast.llm.arrays import (
    lengths_to_offsets,
    distinct,
    factorize_hashes,
    concat_ranges,
)
from cartcast.llm.bpe import PrefixBpe
from cartcast.llm.text import TextBatch, Words

# Contractions shared by both families, and the word-end normalizers and split pattern, as in the tokenizer JSON.
_CONTRACTION_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD_END_NORMALISERS = ["NFC", "Replace", "Lowercase"]
_WORD_END_PATTERN = _CONTRACTION_PATTERN + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_UNSEEN, _TEXT_END, _SPACE, _LETTER, _DIGIT, _OTHER = range(6)
# The only character that lowercases to more than one code point.
_DOTTED_CAPITAL_I = "İ"


class Splitter(ABC):
    """Base class that pairs a tokenizer family's pre-tokenization rules with its BPE merges."""

    def __init__(self, bpe: PrefixBpe):
        self._bpe = bpe
        self._known_classes = np.zeros(sys.maxunicode + 1, np.uint8)

    @staticmethod
    @abstractmethod
    def describes(config: dict) -> bool:
        """Return whether the tokenizer config belongs to this family."""

    @abstractmethod
    def steps(self, texts: TextBatch) -> np.ndarray:
        """The step of each code point of a batch without special strings."""

    @abstractmethod
    def _learn(self, code_point: int) -> int:
        """Classify an unseen character by probing how the library splits it from adjacent characters."""

    def _classes(self, texts: TextBatch) -> np.ndarray:
        for code_point in distinct(
            texts.codes[self._known_classes.take(texts.codes) == _UNSEEN]
        ).tolist():
            self._known_classes[code_point] = self._learn(code_point)
        return self._known_classes.take(texts.codes)

    def _piece_steps(self, pieces: Words) -> np.ndarray:
        """Return each character's step within its pre-token, or 0 outside one. Duplicates are encoded only once."""
        unique_indices, inverse = factorize_hashes(pieces.hashes)
        offsets = lengths_to_offsets(pieces.lengths[unique_indices])
        code_points = (
            pieces.symbols[
                concat_ranges(
                    pieces.starts[unique_indices], pieces.lengths[unique_indices]
                )
            ]
            - 1
        )
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
        )
        counts = self._bpe.prefix_counts(utf8_bytes, byte_offsets[offsets])[
            byte_offsets[1:] - 1
        ]
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        steps = np.zeros(len(pieces.symbols), np.int32)
        steps[pieces.symbols != 0] = deltas.astype(np.int32)[
            concat_ranges(offsets[inverse], pieces.lengths)
        ]
        return steps


class WordEndSplitter(Splitter):
    """Lowercases, drops whitespace, and splits into contractions, letter runs, single digits and other runs."""

    def __init__(self, bpe: PrefixBpe):
        super().__init__(bpe)
        self._normalise = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        self._normal_length = lru_cache(1 << 16)(
            lambda grapheme: len(self._normalise(grapheme))
        )
        self._split = pre_tokenizers.Split(
            Regex(_WORD_END_PATTERN), "removed", invert=True
        ).pre_tokenize_str
        self._lower = np.zeros(sys.maxunicode + 1, np.uint32)

    @staticmethod
    def describes(config: dict) -> bool:
        """Return whether the config has an end-of-word suffix and this family's normalizers and split pattern."""
        normalizer_types = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        has_split_pattern = json.dumps(_WORD_END_PATTERN) in json.dumps(
            config["pre_tokenizer"]
        )
        has_suffix = bool(config["model"].get("end_of_word_suffix"))
        return (
            has_suffix
            and has_split_pattern
            and normalizer_types == _WORD_END_NORMALISERS
        )

    def steps(self, texts: TextBatch) -> np.ndarray:
        """Compute steps on the normalized texts and map them back to the original characters."""
        composed = [self._composed(text) for text in texts.each]
        if all(ends is None for _, ends in composed):
            return self._piece_steps(self._pieces(texts))
        normalized = TextBatch(text for text, _ in composed)
        ends = [
            np.arange(1, len(text) + 2) if ends is None else ends
            for text, ends in composed
        ]
        ends = np.concatenate(ends) + np.repeat(
            normalized.bounds[:-1], np.diff(texts.bounds)
        )
        return np.diff(
            lengths_to_offsets(self._piece_steps(self._pieces(normalized)))[ends],
            prepend=0,
        )

    def _composed(self, text: str) -> tuple[str, np.ndarray | None]:
        """Return text that lowercases one-to-one, and each input character's end offset in it (None if unchanged)."""
        if _DOTTED_CAPITAL_I not in text and unicodedata.is_normalized("NFC", text):
            return text, None
        norm_text = self._normalise(text)
        graphemes = regex.findall(r" |\X", text)
        ends = np.append(
            np.cumsum([*map(self._normal_length, graphemes[:-1])], dtype=np.int64),
            len(norm_text),
        )
        return norm_text, np.append(
            np.repeat(ends.clip(0, len(norm_text)), [*map(len, graphemes)]),
            len(norm_text) + 1,
        )

    def _pieces(self, texts: TextBatch) -> Words:
        classes = self._classes(texts)
        lowercased = self._lower.take(texts.codes)
        is_boundary = (np.diff(classes, prepend=np.uint8(_SPACE)) != 0) | (
            classes == _DIGIT
        )
        _split_contractions(lowercased.tobytes().decode("utf-32-le"), is_boundary)
        return _split_at_boundaries(texts, lowercased, is_boundary, classes != _SPACE)

    def _learn(self, code_point: int) -> int:
        lowercased = self._normalise(chr(code_point))
        self._lower[code_point] = ord(lowercased)
        n_pieces = tuple(
            len(self._split(prefix + lowercased)) for prefix in ("", "a", "!")
        )
        return {
            (0, 1, 1): _SPACE,
            (1, 1, 2): _LETTER,
            (1, 2, 1): _OTHER,
            (1, 2, 2): _DIGIT,
        }[n_pieces]


class LeadingSpaceSplitter(Splitter):
    """Keeps all characters, and splits into contractions and runs of letters, digits, whitespace or other characters.

    A non-trailing whitespace run has its last character split off. If that is a space, it starts the next pre-token.
    """

    def __init__(self, bpe: PrefixBpe):
        super().__init__(bpe)
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    @staticmethod
    def describes(config: dict) -> bool:
        """Return whether the config uses the library's byte-level split pattern and leaves the text unmodified."""
        pre_tok = config["pre_tokenizer"] or {}
        has_split_pattern = pre_tok.get("type") == "ByteLevel" and pre_tok.get(
            "use_regex", True
        )
        modifies = (
            config["normalizer"]
            or pre_tok.get("add_prefix_space")
            or config["model"].get("end_of_word_suffix")
        )
        return has_split_pattern and not modifies

    def steps(self, texts: TextBatch) -> np.ndarray:
        """Compute steps per pre-token, correcting the two cases where a prefix splits differently from its text."""
        classes = self._classes(texts)
        classes[texts.bounds[1:] - 1] = _TEXT_END
        is_boundary = np.diff(classes, prepend=np.uint8(_UNSEEN)) != 0
        whitespace_steps = self._piece_steps(
            _split_at_boundaries(texts, texts.codes, is_boundary, classes == _SPACE)
        )

        last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] > _SPACE))
        is_boundary[last_spaces] = True
        is_boundary[last_spaces + 1] = texts.codes[last_spaces] != ord(" ")
        midpoints = [
            start + 1
            for start, end in _split_contractions(texts.joined, is_boundary)
            if end - start == 3
        ]
        steps = self._piece_steps(
            _split_at_boundaries(texts, texts.codes, is_boundary, classes != _TEXT_END)
        )

        # A prefix's trailing whitespace is not split, and a partial contraction is an apostrophe plus a letter.
        # Both corrections are reversed at the next character.
        corrections = np.zeros_like(steps)
        corrections[last_spaces] = whitespace_steps[last_spaces] - steps[last_spaces]
        corrections[midpoints] = 1 - steps[midpoints]
        return steps + corrections - np.roll(corrections, 1)

    def _learn(self, code_point: int) -> int:
        probes = {"a": _LETTER, "1": _DIGIT, "!": _OTHER}
        return next(
            (
                kind
                for probe, kind in probes.items()
                if len(self._split(probe + chr(code_point))) == 1
            ),
            _SPACE,
        )


def _split_contractions(text: str, is_boundary: np.ndarray) -> list[tuple[int, int]]:
    """Mark contractions that start at a boundary as pre-tokens, in place, and return their spans."""
    spans = [
        match.span()
        for match in re.finditer(_CONTRACTION_PATTERN, text)
        if is_boundary[match.start()]
    ]
    for start, end in spans:
        is_boundary[start + 1], is_boundary[end] = False, True
    return spans


def _split_at_boundaries(
    texts: TextBatch, code_points: np.ndarray, is_boundary: np.ndarray, mask: np.ndarray
) -> Words:
    """Return the pre-tokens between consecutive boundaries, keeping only the characters selected by ``mask``."""
    boundaries = np.flatnonzero(is_boundary)
    is_piece = mask[boundaries[:-1]]
    return Words(
        texts,
        (code_points + 1) * mask,
        (boundaries[:-1][is_piece], boundaries[1:][is_piece]),
    )
