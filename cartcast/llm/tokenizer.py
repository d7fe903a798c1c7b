"""Token counts for every character prefix, for byte-level BPE tokenizers defined in ``tokenizers`` JSON files."""

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import pre_tokenizers

from cartcast.llm.arrays import lengths_to_offsets
from cartcast.llm.bpe import WORD_END, PrefixBpe
from cartcast.llm.text import TextBatch
from cartcast.llm.token_splitting import LeadingSpaceSplitter, Splitter, WordEndSplitter

# Model and special token options that are unsupported because they would change the counts.
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_SPECIAL_OPTIONS = ("single_word", "lstrip", "rstrip")


class PrefixTokenizer:
    """Prefix token counter built from a tokenizer JSON string. Raises ``ValueError`` if counts would be inexact.

    Supports two families: one lowercases and adds an end-of-word suffix, and the other keeps a word's leading space.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        splitter_cls = _select_splitter(config)
        model = config["model"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = ([_symbols(token, suffix) for token in pair] for pair in pairs)
        self._splitter = splitter_cls(PrefixBpe(merges, marks_word_ends=bool(suffix)))
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def prefix_counts(self, texts: TextBatch) -> np.ndarray:
        """Return token counts for each text's prefixes of length 0, 1, 2 ..., delimited by ``texts.bounds``."""
        # A special token counts as ordinary text until its last character, which collapses it to a single token.
        special_spans = [
            match.span() for match in self._specials.finditer(texts.joined)
        ]
        steps = self._splitter.steps(
            _split_texts_at(texts, [end - 1 for _, end in special_spans])
        )
        for start, end in special_spans:
            steps[end - 1] += 1 - steps[start:end].sum()
        counts = lengths_to_offsets(steps)[:-1]
        return counts - np.repeat(counts[texts.bounds[:-1]], np.diff(texts.bounds))


def _select_splitter(config: dict) -> type[Splitter]:
    model = config["model"]
    special_options = (
        [*_SPECIAL_OPTIONS, "normalized"] if config["normalizer"] else _SPECIAL_OPTIONS
    )
    unsupported = [name for name in _MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in special_options
        if any(token.get(name) for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"prefix counts need a tokenizer without {', '.join(unsupported)}"
        )
    for splitter_cls in (WordEndSplitter, LeadingSpaceSplitter):
        if model.get("type", "BPE") == "BPE" and splitter_cls.describes(config):
            return splitter_cls
    raise ValueError(
        "prefix counts need a byte-level BPE tokenizer that marks word ends or keeps leading spaces"
    )


def _split_texts_at(texts: TextBatch, positions: list[int]) -> TextBatch:
    """Replace the characters at ``positions`` with text terminators, preserving all other offsets."""
    if not positions:
        return texts
    ends = sorted([*(texts.bounds[1:] - 1).tolist(), *positions])
    return TextBatch(
        texts.joined[prev_end + 1 : end] for prev_end, end in zip([-1, *ends], ends)
    )


def _symbols(token: str, suffix: str) -> tuple[int, ...]:
    stripped = token.removesuffix(suffix)
    *head, last = map(_build_byte_decoder().get, stripped)
    return (*head, last + WORD_END * (stripped != token))


@lru_cache(1)
def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes encode as themselves, the rest in order from U+0100."""
    printable = {
        char: ord(char)
        for char in pre_tokenizers.ByteLevel.alphabet()
        if ord(char) < 256
    }
    non_printable = [byte for byte in range(256) if chr(byte) not in printable]
    return printable | {chr(256 + i): byte for i, byte in enumerate(non_printable)}
