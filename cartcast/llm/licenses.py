"""License detection: find candidate templates with winnowed fingerprints, then score each by banded alignment.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum of every four consecutive word trigram hashes, so
any six consecutive words of a template contain one of its fingerprints. Every trigram of a document is looked up
in an inverted index of these fingerprints. The hits give a template's approximate position, so the alignment only
computes a narrow band around those diagonals. Case and punctuation are ignored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cartcast.llm.arrays import HashIndex, distinct, rolling_hashes, run_offsets
from cartcast.llm.license_templates import LicenseTemplate, default_templates
from cartcast.llm.tasks import annotate
from cartcast.llm.text import TextBatch, Words

NGRAM_SIZE = 3
WINNOW_WINDOW = 4
MATCH, MISMATCH, GAP = 2, -1, -1

_OUTPUT_SCHEMA = """
    licenses array<string>, license_matches array<struct<license string, start long, end long, coverage double>>
"""
# Padding added to the alignment band on each side of the hit diagonals.
_BAND_MARGIN = 8
# Templates with at most this many n-grams skip winnowing, since one changed word would invalidate most of them.
_SHORT_TEMPLATE_NGRAMS = 8


@dataclass(frozen=True)
class Alignment:
    """A local alignment: its score, matched template positions, and first and last matched document positions."""

    score: int
    matched: list[int]
    first: int
    last: int


class _TemplateIndex:
    """Word hashes for each template, plus an inverted index from fingerprints to templates and offsets."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        texts = TextBatch(template.text for template in templates)
        terms = texts.terms()
        if (terms.counts < NGRAM_SIZE).any():
            raise ValueError(f"a license template needs at least {NGRAM_SIZE} words")
        in_braces = (
            np.cumsum(
                (texts.codes == ord("{")).astype(int) - (texts.codes == ord("}"))
            )[terms.starts]
            > 0
        )
        template_spans = list(map(slice, terms.bounds, terms.bounds[1:]))
        self.licenses = [template.license for template in templates]
        self.words = [terms.hashes[span] for span in template_spans]
        self.required = [
            set(np.flatnonzero(in_braces[span]).tolist()) for span in template_spans
        ]

        entries = []
        for template_id, words in enumerate(self.words):
            ngrams = rolling_hashes(words, NGRAM_SIZE)[: len(words) - NGRAM_SIZE + 1]
            window = 1 if len(ngrams) <= _SHORT_TEMPLATE_NGRAMS else WINNOW_WINDOW
            entries += [
                (ngrams[offset], template_id, offset)
                for offset in winnow(ngrams, window)
            ]
        fingerprints, template_ids, offsets = (
            np.array(sorted(entries), np.uint64).reshape(-1, 3).T
        )
        self.fingerprints = HashIndex(fingerprints.copy())
        self.numbers = template_ids.astype(np.int64)
        self.offsets = offsets.astype(np.int64)
        self.n_fingerprints = np.bincount(self.numbers)

    def candidates(self, terms: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, template ID, min diagonal, max diagonal) for each cluster with enough hits."""
        starts, ngrams = terms.windows(NGRAM_SIZE)
        hits, entries = self.fingerprints.find(ngrams)
        text_indices = terms.text_of[starts[hits]]
        template_ids = self.numbers[entries]
        diagonals = starts[hits] - terms.bounds[text_indices] - self.offsets[entries]
        order = np.lexsort((diagonals, template_ids, text_indices))
        text_indices = text_indices[order]
        template_ids = template_ids[order]
        diagonals = diagonals[order]
        runs = run_offsets(text_indices, template_ids).tolist()
        for start, end in zip(runs, runs[1:]):
            text_idx = int(text_indices[start])
            template_id = int(template_ids[start])
            # Occurrences of a template start at least its length apart, so half that length separates their clusters.
            max_distance = len(self.words[template_id]) // 2
            while start < end:
                stop = start + np.searchsorted(
                    diagonals[start:end], diagonals[start] + max_distance, "right"
                )
                if 8 * (stop - start) >= self.n_fingerprints[template_id]:
                    yield text_idx, template_id, int(diagonals[start]), int(
                        diagonals[stop - 1]
                    )
                start = stop


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Scan each full text and add its sorted, distinct ``licenses`` and its ``license_matches`` ordered by position.

    Each match has a span and a ``coverage``, the fraction of template words aligned, which must be at least
    ``min_coverage``. Overlapping matches are resolved by alignment score, then coverage, then template order.
    Null or empty texts have no matches. ``templates`` defaults to ``default_templates()``.
    """
    index = _TemplateIndex(default_templates() if templates is None else templates)
    return annotate(docs, partial(_scan_batch, index, min_coverage), _OUTPUT_SCHEMA)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return distinct(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(1)
    )


def align(
    template: np.ndarray, document: np.ndarray, min_diag: int, max_diag: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment between diagonals ``min_diag`` and ``max_diag``.

    A diagonal is the document position minus the template position. Each row of the score matrix is indexed by
    diagonal, so a match extends the cell directly above. Gaps within a row are computed with one cumulative maximum.
    """
    width = max_diag - min_diag + 1
    positions = np.arange(len(template))[:, None] + np.arange(min_diag, max_diag + 1)
    is_match = (
        (document.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(document))
    )
    pair_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(width)
    matrix = np.zeros((len(template) + 1, width + 1), np.int64)
    for row, prev_scores in enumerate(matrix[:-1]):
        row_scores = np.maximum(
            prev_scores[:-1] + pair_scores[row], prev_scores[1:] + GAP
        ).clip(0)
        matrix[row + 1, :-1] = (
            np.maximum.accumulate(row_scores - gap_penalties) + gap_penalties
        )

    row, column = divmod(int(matrix.argmax()), width + 1)
    score, path = int(matrix[row, column]), []
    while matrix[row, column] > 0:
        if (
            matrix[row, column]
            == matrix[row - 1, column] + pair_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                path.append((row, row + min_diag + column))
        elif matrix[row, column] == matrix[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(
        score,
        [row for row, _ in reversed(path)],
        *((path[-1][1], path[0][1]) if path else (0, -1)),
    )


def _scan_batch(index: _TemplateIndex, min_coverage: float, texts: TextBatch) -> dict:
    terms = texts.terms()
    scored_matches = []
    for text_idx, template_id, min_diag, max_diag in index.candidates(terms):
        offset = terms.bounds[text_idx]
        template = index.words[template_id]
        document = terms.hashes[offset : terms.bounds[text_idx + 1]]
        margin = min(_BAND_MARGIN, (len(template) - 1) // 2)
        band_words = set(
            document[
                max(0, min_diag - margin) : max_diag + margin + len(template)
            ].tolist()
        )
        if not band_words.issuperset(
            template[list(index.required[template_id])].tolist()
        ):
            continue
        best = align(template, document, min_diag - margin, max_diag + margin)
        coverage = len(best.matched) / len(template)
        if coverage >= min_coverage and index.required[template_id].issubset(
            best.matched
        ):
            scored_matches.append(
                (
                    -best.score,
                    -coverage,
                    template_id,
                    offset + best.first,
                    offset + best.last,
                )
            )

    is_covered = np.zeros(len(terms), bool)
    matches = [[] for _ in range(len(texts))]
    for _, neg_coverage, template_id, first, last in sorted(scored_matches):
        if not is_covered[first : last + 1].any():
            is_covered[first : last + 1] = True
            start, end = terms.offsets(first, last)
            match = {
                "license": index.licenses[template_id],
                "start": start,
                "end": end,
                "coverage": -neg_coverage,
            }
            matches[terms.text_of[first]].append(match)
    return {
        "licenses": [
            sorted({match["license"] for match in text_matches})
            for text_matches in matches
        ],
        "license_matches": [
            sorted(text_matches, key=lambda match: match["start"])
            for text_matches in matches
        ],
    }
