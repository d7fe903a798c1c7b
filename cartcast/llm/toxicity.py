"""Toxicity scoring by maximal scoring segment search.

Each word is scored with its toxic-versus-clean log-odds under a Dirichlet prior. Its stem's log-odds are used
instead if higher, which covers unseen inflections. Most words score slightly below zero, so the candidate
spans are the maximal scoring segments, which are found in one linear scan (Ruzzo and Tompa, 1999).

In ``n`` words of clean text, about ``K * n * exp(-score)`` segments reach a score by chance (Karlin and Altschul,
1990; with natural log-odds, lambda is 1). This extreme value distribution gives each segment's significance and
normalizes for text length. Logistic regression maps the summed evidence to a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    sha2,
    size,
    struct,
    transform,
    when,
)

from cartcast import storage
from cartcast.llm.arrays import HashIndex, distinct, mix64, run_offsets
from cartcast.llm.tasks import annotate, pack_rows, unpack_rows, to_uint64
from cartcast.llm.text import TextBatch, Words
from cartcast.llm.vocabulary import context_counts
from cartcast.operators.joins import lookup_join, salted_join

_SEGMENTS_SCHEMA = (
    "n_terms long, segments array<struct<start long, end long, log_odds double>>"
)
# Upper bound on the background log-odds, so the cumulative score of clean text always has negative drift.
_MAX_BACKGROUND = -0.005
# A term is a word or its first five to seven letters. The hash's low bits hold that length, or 0 for a whole word.
_MIN_STEM = 5
_LENGTH_MASK = 7


@dataclass(frozen=True)
class TermScores:
    """The ``log_odds`` of each ``term`` associated with toxicity, and the ``background`` log-odds of all others.

    A small ``table`` is held in memory and serialized with the tasks. A large one is joined from shared storage.
    """

    table: pa.Table | DataFrame
    background: float


@dataclass(frozen=True)
class ToxicityModel:
    """Term scores, the Karlin-Altschul constant K (``chance_rate``), and the logistic calibration coefficients."""

    scores: TermScores
    chance_rate: float
    intercept: float
    slope: float


def fit_toxicity_model(
    labeled_df: DataFrame,
    prior: float = 2.0,
    min_evidence: float = 5.0,
    max_shipped_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of every row whose ``toxic`` label is 0 or 1.

    A term is counted once per distinct pair of adjacent words, so duplicates of a toxic text do not inflate the scores
    of its benign words. The Dirichlet prior adds ``prior`` pseudocounts per term, split by overall class proportions.
    A term gets its own score if its log-likelihood ratio for toxicity reaches ``min_evidence``. All such terms are
    kept: ``max_shipped_terms`` controls whether they are serialized with the tasks or joined, and does not affect
    scores. Calibration uses leave-one-out counts, which exclude each text's own occurrence of a term. If either
    class has no examples, every text gets the same score.
    """
    if prior <= 0:
        raise ValueError("prior must be positive")
    rows = pack_rows(
        labeled_df.filter(col("toxic").isin(0, 1)),
        col("toxic").cast("int").alias("label"),
        "text",
    )
    class_sums = [
        F.sum(when(col("label") == label, col("contexts")).otherwise(0))
        for label in "01"
    ]
    counts = (
        context_counts(rows, _hash_words_and_stems)
        .groupBy("term")
        .agg(class_sums[0].alias("clean"), class_sums[1].alias("toxic"))
    )
    counts = storage.stage_to_parquet(counts, "term-counts")
    is_word = col("term").bitwiseAND(_LENGTH_MASK) == 0
    word_sums = [
        coalesce(F.sum(when(is_word, col(name))), lit(0)) for name in ("clean", "toxic")
    ]
    n_clean, n_toxic = (1 + total for total in counts.agg(*word_sums).first())
    base_rate = n_toxic / (n_clean + n_toxic)

    selected_df = counts.filter(_log_likelihood_ratio(base_rate) >= min_evidence)
    n_selected, selected_clean, selected_toxic = selected_df.agg(
        F.count("*"), *word_sums
    ).first()
    background = min(
        float(
            np.log1p(-selected_toxic / n_toxic) - np.log1p(-selected_clean / n_clean)
        ),
        _MAX_BACKGROUND,
    )

    def build_scores(held_out_clean: int = 0, held_out_toxic: int = 0) -> TermScores:
        clean = greatest(col("clean") - held_out_clean, lit(0)) / (1 - base_rate)
        toxic = greatest(col("toxic") - held_out_toxic, lit(0)) / base_rate
        table = selected_df.select(
            "term", (log(toxic + prior) - log(clean + prior)).alias("log_odds")
        )
        return TermScores(
            table.toArrow() if n_selected <= max_shipped_terms else table, background
        )

    clean_df = _with_segments(
        rows.filter(col("label") == 0), build_scores(held_out_clean=1)
    )
    toxic_df = _with_segments(
        rows.filter(col("label") == 1), build_scores(held_out_toxic=1)
    )
    segments_df = clean_df.unionByName(toxic_df).select("label", "n_terms", "segments")
    return _calibrate_model(
        build_scores(), storage.stage_to_parquet(segments_df, "segments")
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, ``predicted`` (1 if the score is at least 0.5) and ``toxic_spans``.

    The spans are the maximal segments whose p-value, relative to clean text of the same length, is at most
    ``max_p_value``. A null or empty text has no spans and gets the minimum score.
    """
    segments_df = _with_segments(pack_rows(docs, "text"), model.scores)
    score = 1 / (
        1 + exp(-model.intercept - model.slope * _evidence_score(model.chance_rate))
    )

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", -expm1(-exp(-_surprisal(segment, model.chance_rate)))
        )

    spans = F.filter(
        transform("segments", with_p_value), lambda span: span.p_value <= max_p_value
    )
    return unpack_rows(
        segments_df,
        score=score,
        predicted=(score >= 0.5).cast("int"),
        toxic_spans=spans,
    )


def maximal_segments(
    positive_scores: Iterable[tuple[int, float, float]],
) -> Iterator[tuple[int, int, float]]:
    """Find all maximal scoring segments in linear time, as (first position, last position, score) tuples.

    ``positive_scores`` lists the positions with a positive score, each with the cumulative score before and after it.
    """
    stack = []
    for position, low, high in positive_scores:
        first = position
        while True:
            # Each entry links to the nearest earlier one with a lower starting total, so no entry is scanned twice.
            predecessor = len(stack) - 1
            while predecessor >= 0 and stack[predecessor][2] >= low:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= high:
                break
            first, _, low, _, _ = stack[predecessor]
            del stack[predecessor:]
        stack.append((first, position, low, high, predecessor))
    return ((first, last, high - low) for first, last, low, high, _ in stack)


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the binomial log-likelihood ratio of a term's toxic rate against a null of twice the corpus odds."""
    null_rate = 2 * base_rate / (1 + base_rate)
    clean, toxic = col("clean"), col("toxic")
    rate = toxic / (clean + toxic)
    ratio = toxic * log(rate / null_rate) + coalesce(
        clean * log((1 - rate) / (1 - null_rate)), lit(0)
    )
    return when(rate > null_rate, ratio)


def _hash_words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and the word index of each hash."""
    chunks = [(words.hashes & ~np.uint64(_LENGTH_MASK), np.arange(len(words)))]
    stem_hashes = np.zeros(len(words), np.uint64)
    word_indices = np.arange(len(words))
    for length in range(1, _LENGTH_MASK + 1):
        long_enough = words.lengths[word_indices] >= length
        word_indices = word_indices[long_enough]
        stem_hashes = mix64(
            stem_hashes[long_enough]
            + words.symbols[words.starts[word_indices] + length - 1]
        )
        if length >= _MIN_STEM:
            chunks.append(
                (stem_hashes & ~np.uint64(_LENGTH_MASK) | length, word_indices)
            )
    return tuple(map(np.concatenate, zip(*chunks)))


def _with_segments(df: DataFrame, scores: TermScores) -> DataFrame:
    """Add ``n_terms`` and ``segments`` to packed rows. Scores stored in a DataFrame are first joined to each text."""
    if isinstance(scores.table, pa.Table):
        return annotate(
            df,
            partial(
                _find_segments, *_build_term_index(scores.table), scores.background
            ),
            _SEGMENTS_SCHEMA,
        )
    df = df.withColumn("digest", sha2("text", 256))
    terms = annotate(
        df.select("digest", "text").distinct(), _list_terms, "terms array<long>"
    )
    terms = terms.select("digest", explode("terms").alias("term"))
    matched_df = storage.stage_to_parquet(
        lookup_join(terms, scores.table, ["term"], "inner", spread_by="digest"),
        "known-terms",
    )
    scores_by_text = matched_df.groupBy("digest").agg(
        collect_list(struct("term", "log_odds")).alias("known")
    )
    joined_df = salted_join(df, scores_by_text, ["digest"], "left", spread_by="row")
    return annotate(
        joined_df,
        partial(_find_segments_with_joined_scores, scores.background),
        _SEGMENTS_SCHEMA,
        "known",
    )


def _build_term_index(table: pa.Table) -> tuple[HashIndex, np.ndarray]:
    terms, first_indices = np.unique(to_uint64(table["term"]), return_index=True)
    return HashIndex(terms), table["log_odds"].to_numpy()[first_indices]


def _list_terms(texts: TextBatch) -> dict:
    words = texts.terms()
    terms, word_indices = _hash_words_and_stems(words)
    order = np.argsort(word_indices, kind="stable")
    terms_by_text = np.split(
        terms[order].view(np.int64),
        np.searchsorted(word_indices[order], words.bounds[1:-1]),
    )
    return {"terms": [distinct(text_terms) for text_terms in terms_by_text]}


def _find_segments_with_joined_scores(
    background: float, texts: TextBatch, known: pa.ListArray
) -> dict:
    return _find_segments(
        *_build_term_index(pa.Table.from_struct_array(known.flatten())),
        background,
        texts,
    )


def _find_segments(
    index: HashIndex, term_log_odds: np.ndarray, background: float, texts: TextBatch
) -> dict:
    words = texts.terms()
    terms, word_indices = _hash_words_and_stems(words)
    matched, entries = index.find(terms)
    log_odds = np.full(len(words), background)
    np.maximum.at(log_odds, word_indices[matched], term_log_odds[entries])
    positive_indices = np.flatnonzero(log_odds > 0)
    offsets = run_offsets(words.text_of[positive_indices])
    segments = [[] for _ in range(len(texts))]
    for indices in np.split(positive_indices, offsets[1:])[:-1]:
        # Sum within each text so that scores are bit-identical regardless of what else is in the batch.
        cumulative = np.cumsum(log_odds[indices[0] : indices[-1] + 1])[
            indices - indices[0]
        ]
        positive_scores = zip(
            indices.tolist(),
            (cumulative - log_odds[indices]).tolist(),
            cumulative.tolist(),
        )
        for first, last, score in maximal_segments(positive_scores):
            segments[words.text_of[first]].append((*words.offsets(first, last), score))
    return {"n_terms": words.counts, "segments": segments}


def _surprisal(segment: Column, chance_rate: float) -> Column:
    """Return the negative log of the expected number of segments scoring this high in clean text of this length."""
    return segment.log_odds - log(chance_rate * col("n_terms"))


def _evidence_score(chance_rate: float) -> Column:
    """Return log1p of the sum of the positive segment surprisals, each capped at the segment's log-odds."""
    surprisals = transform(
        "segments",
        lambda segment: least(_surprisal(segment, chance_rate), segment.log_odds),
    )
    return log1p(
        aggregate(surprisals, lit(0.0), lambda acc, x: acc + greatest(x, lit(0.0)))
    )


def _calibrate_model(scores: TermScores, segments_df: DataFrame) -> ToxicityModel:
    """Estimate K from the segments of clean texts, then fit a logistic regression on a histogram of the evidence."""
    min_log_odds = 2.0
    exceedances = size(
        F.filter("segments", lambda segment: segment.log_odds >= min_log_odds)
    )
    n_exceedances, n_terms = (
        segments_df.filter(col("label") == 0)
        .agg(F.sum(exceedances), F.sum("n_terms"))
        .first()
    )
    chance_rate = float(
        (1 + (n_exceedances or 0)) * np.exp(min_log_odds) / (1 + (n_terms or 0))
    )

    histogram = (
        segments_df.groupBy(F.round(_evidence_score(chance_rate), 2), "label")
        .count()
        .collect()
    )
    evidence, label, count = np.array(sorted(histogram), float).reshape(-1, 3).T
    design = np.stack([np.ones_like(evidence), evidence], 1)
    weights, ridge = np.zeros(2), 0.1
    for _ in range(100):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (
            count * probability * (1 - probability)
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian,
            design.T @ (count * (label - probability)) - ridge * (weights - (-3, 0)),
        )
        weights += step / max(1, np.abs(step).max())
    return ToxicityModel(
        scores, chance_rate, float(weights[0]), max(0.0, float(weights[1]))
    )
