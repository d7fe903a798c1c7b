"""Tests for quality filtering: hand-computed metrics, line labelling on synthetic pages, and held-out accuracy."""

import pytest
from pyspark.sql.functions import avg, col

from cartcast.llm import quality, queries
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    collect_by_doc_id,
    generate_text,
)
from tests.support import create_df

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EXAMPLES_SCHEMA = "text string, boilerplate array<boolean>"


def generate_menu(seed):
    return " | ".join(generate_text(3, seed).upper().split())


def generate_paragraph(seed):
    return generate_text(20 + seed % 30, seed).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        f"{generate_menu(k)}\n\n{generate_paragraph(k)}\n{generate_paragraph(k + 500)}\n{generate_menu(k + 500)}"
        for k in range(60)
    ]
    invalid_rows = [
        (None, None),
        ("one line", [True, False]),
        ("one line", [None]),
        ("", []),
    ]
    labelled_rows = [(page, [True, False, False, True]) for page in pages]
    return quality.fit_line_model(
        create_df(spark, labelled_rows + invalid_rows, EXAMPLES_SCHEMA)
    )


def test_metrics_match_hand_computed_values(spark, model):
    texts = [
        "a b c d e\na b c d e\n \n \na b c d e \n#<é>",
        "x x x x x x",
        "a\u00a0b\rc\n\U0001f600",
        generate_text(10, 1),
    ]
    actual = collect_by_doc_id(
        quality.assess_quality(create_documents_df(spark, texts), model),
        *METRIC_COLUMNS,
    )
    assert actual[:3] == [
        (16, 19, 3, 1, 15, True),
        (6, 6, 0, 0, 6, True),
        (3, 5, 0, 0, 0, True),
    ]
    assert actual[3][-1] is False


def test_allows_up_to_20_percent_repeated_words(spark, model):
    texts = [
        f"{generate_text(5, 1)} {generate_text(n_filler, 2)} {generate_text(5, 1)}"
        for n_filler in (40, 39)
    ]
    actual = collect_by_doc_id(
        quality.assess_quality(create_documents_df(spark, texts), model),
        "n_repeat_words",
        "base_failed",
    )
    assert actual == [(10, False), (10, True)]


def test_rejects_documents_with_low_content_share(spark, model):
    menus = "\n".join(generate_menu(900 + k) for k in range(8))
    texts = [
        f"{generate_menu(900)}\n{generate_paragraph(930)}",
        f"{menus}\n{generate_paragraph(930)}",
    ]
    content_doc, boilerplate_doc = (
        quality.assess_quality(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (content_doc.kept, content_doc.content_share) == (True, 20 / 25)
    assert (
        boilerplate_doc.base_failed,
        boilerplate_doc.kept,
        boilerplate_doc.content_share,
    ) == (False, False, 20 / 60)
    assert boilerplate_doc.boilerplate_spans == [(0, len(menus))]


def test_weak_labels_flag_low_quality_documents_and_lines_shared_by_distinct_texts(
    spark,
):
    texts = [f"Home\n\n{generate_paragraph(k)}" for k in range(5)] + [
        "Copied line\nonly"
    ] * 9
    ratings_df = create_df(
        spark,
        [(0, 1), (1, 0), (5, 1), (2, None), (None, 1)],
        "doc_id long, quality int",
    )
    actual = dict(
        quality.weak_line_labels(
            create_documents_df(spark, texts), ratings_df
        ).collect()
    )
    assert actual == {
        texts[0]: [True, False],
        texts[1]: [True, True],
        texts[5]: [False, False],
    }


def test_weak_labels_flag_long_footer_but_not_near_duplicate_content(spark):
    footer = generate_text(60, "footer")
    notice = generate_text(30, "notice")
    pages = [
        f"{generate_text(150, k)}\n{footer}\n{notice if k < 4 else ''}"
        for k in range(5)
    ]
    article = f"Title\n{generate_text(100, 'opening')}"
    near_duplicates = [
        f"{article}\n{replace_words(generate_text(300, 'body'), {k, k // 2})}\n{footer}"
        for k in range(300)
    ]
    ratings_df = create_df(spark, [(0, 1), (5, 1)], "doc_id long, quality int")
    actual = dict(
        quality.weak_line_labels(
            create_documents_df(spark, pages + near_duplicates), ratings_df
        ).collect()
    )
    assert actual == {
        pages[0]: [False, True, False],
        near_duplicates[0]: [False, False, False, True],
    }


def test_predictions_match_held_out_ratings_on_sample_data(spark, sample_dir):
    ratings_df = queries.load_corpus_table(spark, sample_dir, "labels").filter(
        queries.held_out()
    )
    scored_df = queries.document_quality(spark, sample_dir).join(ratings_df, "doc_id")
    pass_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.9 and pass_rates[0] < 0.2


def test_handles_edge_case_rows(odd_docs, model):
    result_df = quality.assess_quality(odd_docs, model)
    assert set(
        collect_by_doc_id(
            result_df.filter("doc_id IN (3, 4, 5)"), *METRIC_COLUMNS, "kept"
        )
    ) == {(0, 0, 0, 0, 0, True, False)}
    assert collect_by_doc_id(
        result_df.filter("doc_id IN (7, 10)"), "n_words", "size"
    ) == [(40_000, "mine"), *[(60, "mine")] * 2]


def test_classifies_all_lines_as_content_without_training_examples(spark):
    model = quality.fit_line_model(create_df(spark, [], EXAMPLES_SCHEMA))
    assert (
        quality.assess_quality(
            create_documents_df(spark, [f"{generate_menu(1)}\n{generate_menu(2)}"]),
            model,
        )
        .first()
        .content_share
        == 1
    )
