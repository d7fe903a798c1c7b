"""Tests for language identification: held-out accuracy, code switching and edge cases."""

import pytest
from pyspark.sql.functions import count, expr

from cartcast import storage
from cartcast.llm import language, queries
from cartcast.schemas import InvalidInput
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
)
from tests.support import assert_same_table, create_df, plans_run


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(60, seed, lang), lang, None)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit_language_model(labelled)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    ground_truth_df = queries.load_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    n_docs, accuracy = held_out_df.agg(
        count("*"), expr("avg(int(lang = lang_pred))")
    ).first()
    assert n_docs > 100 and accuracy > 0.97


def test_detects_code_switching_at_exact_word_boundary(spark, model):
    segments = [
        generate_text(12, "x", "aa"),
        generate_text(6, "x", "bb"),
        generate_text(2, "x", "cc"),
    ]
    text = " ".join(segments)
    row = language.identify_languages(create_documents_df(spark, [text]), model).first()
    assert [
        (text[span.start : span.end], span.lang) for span in row.lang_spans
    ] == list(zip(segments, SYLLABLES))
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.6, abs=0.02))


def test_prediction_uses_full_text_not_only_prefix(spark, model):
    text = f"{generate_text(3_000, 'x', 'aa')} {generate_text(4_000, 'x', 'bb')}"
    assert (
        language.identify_languages(create_documents_df(spark, [text]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_lexicon_size_scales_with_corpus(spark):
    texts = {lang: " ".join(f"{lang}{i}" for i in range(9_000)) for lang in SYLLABLES}
    labelled_df = create_df(spark, list(texts.items()) * 2, "lang string, text string")
    assert len(language.fit_language_model(labelled_df).lexicon.entries) == 27_000


def test_lexicon_over_broadcast_limit_matches_in_memory_results(
    labelled, odd_docs, model
):
    sharded_model = language.fit_language_model(labelled, max_shipped_words=1)
    assert (
        not isinstance(sharded_model.lexicon, language.Lexicon)
        and (sharded_model.crf.weights == model.crf.weights).all()
    )
    assert_same_table(
        language.identify_languages(odd_docs, sharded_model),
        language.identify_languages(odd_docs, model),
    )


def test_filter_with_large_lexicon_does_not_shuffle_text(spark, labelled, model):
    sharded_model = language.fit_language_model(labelled, max_shipped_words=1)
    docs_df = storage.stage_to_parquet(labelled, "documents")
    with plans_run(spark) as plan_nodes:
        filtered = language.filter_by_language(
            docs_df, sharded_model, languages=["bb"]
        ).toArrow()
    assert plan_nodes and not any("Exchange" in node for node in plan_nodes)
    assert len(filtered) == 30
    assert_same_table(
        language.filter_by_language(docs_df, model, languages=["bb"]), filtered
    )


def test_handles_edge_case_rows(odd_docs, model):
    rows = language.identify_languages(odd_docs, model).collect()
    undetermined = {
        row.doc_id: (row.score, row.lang_spans)
        for row in rows
        if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([3, 4, 5, 9, None], (0, []))
    assert [row.lang_pred for row in rows if row.doc_id in (6, 7, 10)] == [
        "bb",
        "bb",
        "aa",
        "aa",
    ]
    assert all(
        0 <= row.score <= 1 and row.label == row["odd.name"] == "mine" for row in rows
    )


def test_filter_returns_rows_unchanged(odd_docs, model):
    docs_df = odd_docs.filter("doc_id != 8")
    assert_same_table(
        language.filter_by_language(docs_df, model, languages=["bb"]),
        docs_df.filter("doc_id IN (6, 7)"),
    )


def test_model_is_independent_of_partitioning_and_unlabelled_rows(
    spark, labelled, model
):
    unlabelled_df = create_df(
        spark,
        [(1, generate_text(50, 1), None, None), (2, generate_text(50, 2), "und", None)],
        DOCUMENTS_SCHEMA,
    )
    refit_model = language.fit_language_model(
        labelled.union(unlabelled_df).repartition(5)
    )
    assert (
        refit_model.languages == model.languages
        and (refit_model.crf.weights == model.crf.weights).all()
    )


def test_predicts_undetermined_without_training_labels(odd_docs):
    model = language.fit_language_model(odd_docs.filter("lang IS NULL"))
    assert set(
        collect_by_doc_id(
            language.identify_languages(odd_docs, model), "lang_pred", "score"
        )
    ) == {("und", 0)}


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(InvalidInput):
        language.fit_language_model(
            spark.range(1000).selectExpr("'word' AS text", "string(id) AS lang")
        )
