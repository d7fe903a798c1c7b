"""Tests for toxicity scoring on synthetic text, and for segment search against a brute-force reference."""

import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartcast.llm import queries, toxicity, vocabulary
from tests.llm.corpus import create_documents_df, collect_by_doc_id, generate_text
from tests.support import create_df, compute_pairwise_auc

# Nonsense words that stand in for insults.
INSULTS = ["grox", "vlurg", "snarg", "blegh"]


def brute_force_segments(scores, start, end):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides of it."""
    spans = itertools.combinations(range(start, end + 1), 2)
    lo, hi = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[lo:hi]) <= 0:
        return []
    best_segment = (lo, hi - 1, sum(scores[lo:hi]))
    return [
        *brute_force_segments(scores, start, lo),
        best_segment,
        *brute_force_segments(scores, hi, end),
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [(generate_text(100, seed), 0) for seed in range(300)]
    rows += [
        (
            f"{generate_text(50, -k)} {' '.join(rng.choices(INSULTS, k=3))} {generate_text(50, k / 2)}",
            1,
        )
        for k in range(1, 80)
    ]
    return create_df(
        spark, [*rows, (None, 0), ("grox", None)], "text string, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit_toxicity_model(labelled)


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *itertools.accumulate(scores)]
    positive_steps = [
        (index, prefix_sums[index], prefix_sums[index + 1])
        for index, score in enumerate(scores)
        if score > 0
    ]
    assert list(toxicity.maximal_segments(positive_steps)) == brute_force_segments(
        scores, 0, len(scores)
    )


def test_detects_all_toxic_spans_without_flagging_long_clean_text(spark, model):
    passages = ["Grox, vlurg SNARG blegh", "snarg snarg and grox vlurg"]
    texts = [
        f"{generate_text(5000, 'a')} {passages[0]}! {generate_text(5000, 'b')} {passages[1]}",
        generate_text(20_000, "c"),
    ]
    toxic_row, clean_row = (
        toxicity.score_toxicity(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        texts[0][span.start : span.end] for span in toxic_row.toxic_spans
    ] == passages
    assert (toxic_row.predicted, clean_row.predicted, clean_row.toxic_spans) == (
        1,
        0,
        [],
    )


def test_large_vocabulary_join_fallback_matches_broadcast_scores(
    spark, labelled, model
):
    texts = [
        None,
        "",
        "grox",
        "grox",
        generate_text(120_000, "long"),
        *(f"{generate_text(40, insult)} {insult} snarg" for insult in INSULTS),
    ]
    models = model, toxicity.fit_toxicity_model(labelled, max_shipped_terms=1)
    scored_dfs = (
        toxicity.score_toxicity(create_documents_df(spark, texts), fitted_model)
        for fitted_model in models
    )
    broadcast_rows, joined_rows = (
        collect_by_doc_id(df, "predicted", "score", "toxic_spans") for df in scored_dfs
    )
    assert joined_rows == broadcast_rows and [
        predicted for predicted, _, _ in joined_rows[-5:]
    ] == [0, 1, 1, 1, 1]


def test_duplicate_toxic_texts_do_not_bias_term_scores(spark):
    def generate_clean_text(seed):
        return " the ".join(generate_text(40, seed).split())

    rows = [(generate_clean_text(seed), 0) for seed in range(300)]
    rows += [
        (
            f"{generate_clean_text(-k)} grox {generate_text(1, k)} vlurg {generate_text(1, k / 2)}",
            1,
        )
        for k in range(1, 40)
    ]
    corpus_dfs = (
        create_df(spark, rows + rows[-1:] * n_duplicates, "text string, toxic int")
        for n_duplicates in (0, 3000)
    )
    baseline, with_duplicates = (
        toxicity.fit_toxicity_model(corpus_df.repartition(3)).scores
        for corpus_df in corpus_dfs
    )
    assert len(baseline.table) > 0 and with_duplicates.table.sort_by(
        "term"
    ) == baseline.table.sort_by("term")
    assert with_duplicates.background == baseline.background


def test_context_counts_are_accurate_across_cardinalities(spark):
    sizes = (3, 300, 1000, 60_000)
    rows = [(size, " the ".join(f"w{k}" for k in range(size + 1))) for size in sizes]
    counts_df = vocabulary.context_counts(
        create_df(spark, rows * 3, "label int, text string").repartition(5)
    )
    actual = (
        counts_df.groupBy(col("label").cast("int"))
        .agg(F.max("contexts"), count("*"))
        .collect()
    )
    expected = [
        (size, size if size <= 1000 else pytest.approx(size, rel=0.1), size + 2)
        for size in sizes
    ]
    assert sorted(map(tuple, actual)) == expected


def test_predicts_held_out_sample_labels(spark, sample_dir):
    labels_df = queries.load_corpus_table(spark, sample_dir, "labels")
    held_out_rows = (
        queries.document_toxicity(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert compute_pairwise_auc((row.toxic, row.score) for row in held_out_rows) > 0.9
    assert sum(row.predicted == row.toxic for row in held_out_rows) > 0.95 * len(
        held_out_rows
    )


def test_edge_case_rows_get_minimum_score(odd_docs, model):
    actual = collect_by_doc_id(
        toxicity.score_toxicity(odd_docs, model),
        "score",
        "predicted",
        "toxic_spans",
        "segments",
    )
    assert (
        0 < actual[0][0] < 0.1
        and actual == [(actual[0][0], 0, [], "mine")] * odd_docs.count()
    )


@pytest.mark.parametrize("label", [None, 0, 1])
def test_score_is_constant_when_training_data_lacks_a_class(odd_docs, label):
    model = toxicity.fit_toxicity_model(
        odd_docs.withColumn("toxic", lit(label).cast("int"))
    )
    ((score, predicted),) = set(
        collect_by_doc_id(
            toxicity.score_toxicity(odd_docs, model), "score", "predicted"
        )
    )
    assert 0 < score < 1 and predicted == (label or 0)
