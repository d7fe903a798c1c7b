"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size, split

import corpus_pipeline
from cartcast import storage
from tests.llm.conftest import write_corpus
from tests.llm.corpus import replace_words, generate_text

PASSAGE = generate_text(60, "passage")
ITEM = generate_text(25, "item")
CLEAN_TEXTS = {doc_id: generate_text(120, doc_id) for doc_id in range(40)}
DIRTY_TEXTS = {
    100: "12 34 ###",
    101: CLEAN_TEXTS[1],
    102: replace_words(CLEAN_TEXTS[2], {60}),
    103: f"{generate_text(80, 'a')} {PASSAGE}",
    104: f"{generate_text(80, 'b')}\n{PASSAGE} {generate_text(9, 'c')}",
    105: PASSAGE,
    106: f"{generate_text(80, 'd')} {ITEM}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rows = [
        (doc_id, text, "aa", f"source {doc_id % 2}")
        for doc_id, text in (CLEAN_TEXTS | DIRTY_TEXTS).items()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=rows, benchmark=[(1, ITEM)]
    )


def run_stages(spark, docs_df, data_dir):
    stage_dfs = []
    for name, apply_stage in corpus_pipeline.STAGES:
        docs_df = storage.stage_to_parquet(apply_stage(spark, docs_df, data_dir), name)
        stage_dfs.append(docs_df)
    return stage_dfs


def test_each_stage_removes_only_expected_content(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumn(
        "n_chars", length("text").cast("long")
    )
    *filtered_dfs, mixed_df = run_stages(spark, docs_df, corpus_dir)
    expected = CLEAN_TEXTS | DIRTY_TEXTS
    for stage_df, removed_ids in zip(
        filtered_dfs, [{100}, {101, 102}, {105}, {106}], strict=True
    ):
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        if 105 in removed_ids:
            expected[104] = f"{generate_text(80, 'b')}\n{generate_text(9, 'c')}"
        assert stage_df.dtypes == docs_df.dtypes
        assert (
            dict(
                stage_df.filter("n_chars = length(text)")
                .select("doc_id", "text")
                .collect()
            )
            == expected
        )

    words_by_source = dict(
        mixed_df.groupBy("source").agg(F.sum(size(split("text", r"\s+")))).collect()
    )
    total_words = sum(len(text.split()) for text in expected.values())
    assert words_by_source == pytest.approx(
        {"source 0": total_words / 3, "source 1": 2 * total_words / 3}, abs=140
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_docs, corpus_dir
):
    *filtered_dfs, mixed_df = run_stages(spark, odd_docs, corpus_dir)
    assert all(stage_df.dtypes == odd_docs.dtypes for stage_df in filtered_dfs)
    assert {row.doc_id for row in filtered_dfs[-1].collect()} >= {1, 6, 7, 10, None}
    assert mixed_df.select("row", "n_words", "score", "leaks").distinct().collect() == [
        ("mine",) * 4
    ]


def test_empty_corpus_returns_empty_mix(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
