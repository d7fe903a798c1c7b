"""Exact token counts for texts and all of their prefixes, allowing truncation without re-tokenizing."""

import zlib
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    get,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
)

from cartcast.llm.tasks import annotate
from cartcast.llm.text import TextBatch
from cartcast.llm.tokenizer import PrefixTokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_chars`` (length of the longest prefix within ``limit``).

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver and must define a byte-level BPE supported by
    ``PrefixTokenizer``. Counts match the ``tokenizers`` library, excluding BOS and EOS tokens; a special token in
    the text counts as one token. Null text is treated as empty, so all its counts are zero.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    output_schema = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long"
    return annotate(
        docs,
        partial(_count_tokens_batch, _read_tokenizer_definition(tokenizer_file), limit),
        output_schema,
    )


def index_prefixes(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``n`` (0-based) is the token count of the text's first ``n`` characters.

    Persist it to query any token budget later with ``tokens_in_prefix`` and ``chars_within``. A prefix that ends
    inside a combining sequence is counted as including the whole sequence. Null or empty text yields ``[0]``.
    """
    return annotate(
        docs,
        partial(_index_prefixes_batch, _read_tokenizer_definition(tokenizer_file)),
        "prefix_tokens array<int>",
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters, using ``prefix_tokens``."""
    return get(
        "prefix_tokens", least(lit(n_chars), size("prefix_tokens") - 1).cast("int")
    )


def chars_within(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, using ``prefix_tokens``."""
    within_budget = transform(reverse("prefix_tokens"), lambda count: count <= budget)
    return size("prefix_tokens") - nullif(array_position(within_budget, True), lit(0))


def _read_tokenizer_definition(tokenizer_file: str) -> bytes:
    """Read and compress the tokenizer file to ship with tasks. Load it here to fail fast if it is unsupported."""
    definition = zlib.compress(Path(tokenizer_file).read_bytes(), 1)
    _load_tokenizer(definition)
    return definition


@lru_cache(1)
def _load_tokenizer(definition: bytes) -> PrefixTokenizer:
    return PrefixTokenizer(zlib.decompress(definition).decode())


def _count_tokens_batch(definition: bytes, limit: int, texts: TextBatch) -> dict:
    prefix_counts = _load_tokenizer(definition).prefix_counts(texts)
    n_tokens = prefix_counts[texts.bounds[1:] - 1]
    within_limit_idx = np.flatnonzero(prefix_counts <= limit)
    return {
        "n_bytes": [len(text.encode()) for text in texts.each],
        "n_tokens": n_tokens,
        "over_limit": n_tokens > limit,
        "fit_chars": within_limit_idx[
            np.searchsorted(within_limit_idx, texts.bounds[1:]) - 1
        ]
        - texts.bounds[:-1],
    }


def _index_prefixes_batch(definition: bytes, texts: TextBatch) -> dict:
    prefix_counts = _load_tokenizer(definition).prefix_counts(texts).astype(np.int32)
    return {
        "prefix_tokens": pa.ListArray.from_arrays(
            texts.bounds.astype(np.int32), prefix_counts
        )
    }
