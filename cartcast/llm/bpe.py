"""Count byte-pair encoding (BPE) tokens for every prefix of a text segment using dynamic programming.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of that pair's text
(Berglund and van der Merwe, 2023). Exactly one token can therefore both end a prefix and be compatible with the last
token of the preceding text, and the prefix has one more token than that shorter prefix.

Prefixes are deduplicated within a batch, and those of equal length are processed in one vectorized step. The tails
of very long segments, where few prefixes share a length, use the same recurrence in a scalar loop.
"""

from collections.abc import Iterable

import numpy as np

from cartcast.llm.arrays import (
    CuckooHashTable,
    factorize_hashes,
    mix64,
    parent_indices,
    run_offsets,
)

# A symbol is a byte value, plus this offset if it ends a word. Merged token IDs follow the symbols, in merge order.
WORD_END = 256

_N_SYMBOLS = 2 * WORD_END
_NO_MERGE = np.iinfo(np.int32).max
_MIN_ARRAY_STEP = 128


class PrefixBpe:
    """Prefix token counter built from a list of BPE merges, each a pair of symbol sequences."""

    def __init__(
        self,
        merges: Iterable[tuple[tuple[int, ...], tuple[int, ...]]],
        marks_word_ends: bool,
    ):
        self._marks_word_ends = marks_word_ends
        vocab = {(symbol,): symbol for symbol in range(_N_SYMBOLS)}
        self._parts = [(symbol, symbol) for symbol in range(_N_SYMBOLS)]
        self._merged = {}
        for left, right in merges:
            pair = vocab.get(left), vocab.get(right)
            if None not in pair and self._pair_stays_apart(*pair):
                vocab[left + right] = self._merged[pair] = len(self._parts)
                self._parts.append(pair)
        self._left, self._right = np.array(self._parts).T.copy()
        packed_merges = {
            left << 32 | right: token for (left, right), token in self._merged.items()
        }
        self._merge_table = CuckooHashTable(packed_merges, _NO_MERGE)
        self._length = np.array([len(symbols) for symbols in vocab])
        # Link each token to its longest proper suffix in the vocabulary. The chain lists all tokens ending at a byte.
        suffixes = (
            (symbols[start:] for start in range(1, len(symbols))) for symbols in vocab
        )
        self._shorter = np.array(
            [
                next((vocab[part] for part in parts if part in vocab), -1)
                for parts in suffixes
            ]
        )

        # Build a trie of reversed tokens. The first nodes correspond to the symbols.
        edges, tokens = {}, list(range(_N_SYMBOLS))
        for symbols, token in vocab.items():
            node = symbols[-1]
            for symbol in symbols[-2::-1]:
                node = edges.setdefault(node << 8 | symbol, len(tokens))
                if node == len(tokens):
                    tokens.append(-1)
            tokens[node] = token
        self._trie = CuckooHashTable(edges, -1)
        self._token_at = np.array(tokens)

    def prefix_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of the segment prefix ending at each byte."""
        starts = offsets[parent_indices(offsets)]
        depths = np.arange(len(data)) - starts + 1
        cumulative_hashes = np.append(
            np.uint64(0), np.cumsum(mix64((depths << 8 | data).view(np.uint64)))
        )
        ends, prefix_ids = factorize_hashes(
            cumulative_hashes[1:] - cumulative_hashes[starts]
        )
        depths = depths[ends]

        last_tokens = self._longest_tokens(data, ends, depths, 0)
        token_counts = np.zeros(len(ends), np.int64)
        depth_order = np.argsort(depths, kind="stable")
        level_offsets = run_offsets(depths[depth_order])
        n_vectorized_levels = (
            np.flatnonzero(np.diff(level_offsets) >= _MIN_ARRAY_STEP).max(initial=-1)
            + 1
        )

        def resolve_tokens(
            prefixes: np.ndarray, tokens: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Find each prefix's last token and token count, starting from its longest candidate token."""
            counts = np.ones(len(prefixes), np.int64)
            pending = np.arange(len(prefixes))
            while len(pending):
                pending = pending[
                    self._length[tokens[pending]] < depths[prefixes[pending]]
                ]
                prev_prefixes = prefix_ids[
                    ends[prefixes[pending]] - self._length[tokens[pending]]
                ]
                counts[pending] = token_counts[prev_prefixes] + 1
                pending = pending[
                    ~self._stay_apart(last_tokens[prev_prefixes], tokens[pending])
                ]
                tokens[pending] = self._shorter[tokens[pending]]
            return tokens, counts

        for start, end in zip(level_offsets[:n_vectorized_levels], level_offsets[1:]):
            level = depth_order[start:end]
            last_tokens[level], token_counts[level] = resolve_tokens(
                level, last_tokens[level]
            )
        for prefix in depth_order[level_offsets[n_vectorized_levels] :].tolist():
            token, token_counts[prefix] = last_tokens.item(prefix), 1
            while self._length.item(token) < depths.item(prefix):
                prev_prefix = prefix_ids.item(
                    ends.item(prefix) - self._length.item(token)
                )
                if self._pair_stays_apart(last_tokens.item(prev_prefix), token):
                    last_tokens[prefix], token_counts[prefix] = (
                        token,
                        token_counts.item(prev_prefix) + 1,
                    )
                    break
                token = self._shorter.item(token)
        if not self._marks_word_ends:
            return token_counts[prefix_ids]
        return resolve_tokens(
            np.arange(len(ends)), self._longest_tokens(data, ends, depths, WORD_END)
        )[1][prefix_ids]

    def _longest_tokens(
        self, data: np.ndarray, ends: np.ndarray, depths: np.ndarray, end_marker: int
    ) -> np.ndarray:
        """Return the longest token that ends each prefix, with ``end_marker`` added to its last byte."""
        longest = data[ends].astype(np.int64) + end_marker
        active = np.arange(len(ends))
        nodes = longest.copy()
        match_length = 1
        while len(active):
            nodes = self._trie.get(nodes << 8 | data[ends[active] - match_length])
            matched = np.flatnonzero((nodes >= 0) & (depths[active] > match_length))
            active = active[matched]
            nodes = nodes[matched]
            match_length = match_length + 1
            tokens = self._token_at[nodes]
            longest[active] = np.where(tokens >= 0, tokens, longest[active])
        return longest

    def _pair_stays_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible, meaning their concatenated text encodes to the same pair.

        Merges are undone in reverse rank order. The pair is incompatible if, at any step, the two boundary tokens
        have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = _NO_MERGE
        while self._merged.get((left, right), _NO_MERGE) >= rank_limit:
            if max(left, right) < _N_SYMBOLS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of ``_pair_stays_apart``."""
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = _NO_MERGE
        while len(active):
            still_compatible = self._merge_table.get(left << 32 | right) >= rank_limit
            is_compatible[active] = still_compatible
            pending = np.flatnonzero(
                still_compatible & (np.maximum(left, right) >= _N_SYMBOLS)
            )
            active = active[pending]
            left = left[pending]
            right = right[pending]
            split_left = left > right
            rank_limit = np.maximum(left, right + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return is_compatible
