"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from cartcast.llm.parcels import BucketTree
from cartcast.llm.substrings import (
    BUCKET_BYTES,
    MAX_FAN_OUT,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    create_documents_df,
    collect_by_doc_id,
    generate_text,
    words_of,
)


def brute_force_deduplicate_substrings(texts, width):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + k
            for start, window in enumerate(windows)
            if window in seen
            for k in range(width)
        }
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed]
        )
        seen.update(windows)
    return deduplicated


@pytest.mark.parametrize("width", [1, 2, 8, 13])
def test_matches_brute_force_on_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(["a", "A"], k=rng.randint(0, 40))) for _ in range(150)
    ]
    actual = collect_by_doc_id(
        remove_duplicate_substrings(create_documents_df(spark, texts), width),
        "text",
        "n_words",
        "n_removed",
    )
    for (text, n_words, n_removed), expected_words in zip(
        actual, brute_force_deduplicate_substrings(texts, width), strict=True
    ):
        assert words_of(text) == expected_words and n_words - n_removed == len(
            expected_words
        )


def test_removes_only_full_width_duplicates_at_every_offset(spark):
    texts = []
    for offset in range(14):
        for length in (12, 13):
            passage = generate_text(length, (offset, length))
            texts += [
                f"{generate_text(offset, len(texts))} {passage}",
                f"start{len(texts)} {passage} end",
            ]
    assert (
        collect_by_doc_id(
            remove_duplicate_substrings(create_documents_df(spark, texts), 13),
            "n_removed",
        )
        == [0, 0, 0, 13] * 14
    )


def test_removes_maximal_spans_and_preserves_whitespace(spark):
    texts = ["a b c d", "c d e f", "x\ty\n\na  b\nc d e f  z ", "p q r p q r"]
    actual = collect_by_doc_id(
        remove_duplicate_substrings(create_documents_df(spark, texts), 3),
        "text",
        "removed_spans",
    )
    assert actual == [
        (texts[0], []),
        (texts[1], []),
        ("x\ty\n\nz ", [(5, 17, 0)]),
        (texts[3], []),
    ]


def test_keeps_only_first_occurrence_of_passage_shared_by_all_documents(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('a', id, ' {generate_text(60, 1)} z', id) AS text"
    )
    assert dict(
        remove_duplicate_substrings(docs_df)
        .groupBy("n_removed")
        .min("doc_id")
        .collect()
    ) == {0: 0, 60: 1}


@pytest.mark.parametrize("max_fan_out", [2, 3])
def test_multi_level_shuffle_removes_same_spans(spark, max_fan_out):
    rng = random.Random(max_fan_out)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(150)]
    docs_df = create_documents_df(spark, texts)
    multi_level_rows = collect_by_doc_id(
        remove_duplicate_substrings(docs_df, 11, max_fan_out), "text", "removed_spans"
    )
    assert [
        words_of(text) for text, _ in multi_level_rows
    ] == brute_force_deduplicate_substrings(texts, 11)
    assert multi_level_rows == collect_by_doc_id(
        remove_duplicate_substrings(docs_df, 11), "text", "removed_spans"
    )


def test_bucket_tree_adds_levels_to_bound_fan_out():
    trees = [
        BucketTree.spanning(size // BUCKET_BYTES, MAX_FAN_OUT)
        for size in (30 << 30, 100 << 40, 1 << 50)
    ]
    assert [(tree.fan_out, tree.levels) for tree in trees] == [
        (2560, 1),
        (2957, 2),
        (448, 3),
    ]


def test_duplicate_rows_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(6000).selectExpr(
        "if(id < 3, id, NULL) AS doc_id", f"'{generate_text(20, 1)}' AS text"
    )
    rows = (
        remove_duplicate_substrings(docs_df, 13)
        .selectExpr("n_removed", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter(row.n_removed for row in rows) == {0: 1, 20: 5999}
    assert max(Counter(row.task for row in rows).values()) < 3000


def test_handles_edge_case_rows(odd_docs):
    result_df = remove_duplicate_substrings(odd_docs, 13)
    assert collect_by_doc_id(
        result_df.filter("n_removed > 0"), "doc_id", "text", "n_removed", "shard"
    ) == [(2, "", 80, "mine")]
    unchanged_df = result_df.filter("n_removed = 0").select(
        "doc_id", "text", "source", "`odd.name`"
    )
    assert unchanged_df.exceptAll(
        odd_docs.select(*map("`{}`".format, unchanged_df.columns))
    ).isEmpty()
    assert unchanged_df.count() == odd_docs.count() - 1
