"""Tests for near-duplicate detection: sketch properties, and duplicate groups against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from cartcast.llm import set_sketch
from cartcast.llm.arrays import lengths_to_offsets
from cartcast.llm.components import connected_components
from cartcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    collect_by_doc_id,
    generate_text,
    words_of,
)
from tests.support import assert_same_table, create_df


def compute_sketches(*sets):
    return set_sketch.sketch_sets(
        np.concatenate(sets), lengths_to_offsets([*map(len, sets)]), 1024
    )


def find_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        merged_labels = {labels[src], labels[dst]}
        labels = [
            min(merged_labels) if label in merged_labels else label for label in labels
        ]
    return labels


def brute_force_duplicate_groups(texts, shingle_size):
    word_lists = map(words_of, texts)
    shingles = [
        {
            tuple(words[k : k + shingle_size])
            for k in range(max(1, len(words) - shingle_size + 1))
        }
        for words in word_lists
    ]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if texts[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return find_connected_components(len(texts), edges)


def test_sketches_merge_and_estimate_similarity():
    elements = np.random.default_rng(0).integers(2**64, size=1000, dtype=np.uint64)
    left, right, union, singleton, empty = compute_sketches(
        elements[:900], elements[300:], elements, elements[:1], elements[:0]
    )
    assert (
        (set_sketch.merge(left, right) == union).all()
        and singleton.all()
        and not empty.any()
    )
    estimate = set_sketch.JointEstimate(
        left, 900, np.stack([right, union, left]), np.array([700, 1000, 900])
    )
    assert estimate.jaccard() == pytest.approx([0.6, 0.9, 1], abs=0.04)
    assert estimate.may_reach(0.8, 1e-6).tolist() == [False, True, True]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(rng.sample(range(100), 100)),
        *[(node, 399) for node in range(300, 399)],
    ]
    edges += [rng.sample(range(100, 300), 2) for _ in range(120)]
    components_df = connected_components(
        create_df(
            spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
        )
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_connected_components(400, edges))
        if node != root
    ]
    assert sorted(components_df.collect()) == expected


def test_threshold_is_exact_and_short_texts_are_one_shingle(spark):
    words = [f"w{k}" for k in range(1000)]
    texts = [
        " ".join(subset)
        for subset in (words[:10], words[2:10], words, words[:799], words[200:])
    ]
    assert collect_by_doc_id(
        find_near_duplicates(create_documents_df(spark, texts), 1), "component_id"
    ) == [0, 0, 2, 3, 2]
    result_df = find_near_duplicates(
        create_documents_df(spark, ["a B", "A\n b", "b a", "a b a", "É", "é", "", ""])
    )
    assert collect_by_doc_id(result_df, "n_shingles", "component_id") == [
        *zip([1] * 6 + [0] * 2, [0, 0, 2, 3, 4, 5, 6, 7])
    ]


@pytest.mark.parametrize("block_shingles", [500_000, 2_000])
def test_groups_match_brute_force_for_chained_edits_and_boilerplate(
    spark, block_shingles
):
    rng = random.Random(block_shingles)
    texts = [generate_text(rng.randint(30, 120), seed) for seed in range(6)]
    while len(texts) < 250:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"new{len(texts)}"
        texts.append(" ".join(words))
    texts += [
        f"{generate_text(70, 'boilerplate')} {generate_text(rng.randint(7, 16), seed)}"
        for seed in range(100, 250)
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), 4, block_shingles=block_shingles
    )
    assert collect_by_doc_id(result_df, "component_id") == brute_force_duplicate_groups(
        texts, 4
    )


def test_handles_large_groups_of_exact_and_near_duplicates(spark):
    text_expr = f"CASE id % 3 WHEN 0 THEN '{generate_text(60, 1)}' WHEN 1 THEN concat('{generate_text(60, 2)} ', id) ELSE string(id) END"
    result_df = find_near_duplicates(
        spark.range(15_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    assert (
        result_df.filter(
            "component_id = if(doc_id % 3 = 2, doc_id, doc_id % 3)"
        ).count()
        == 15_000
    )


def test_handles_edge_case_rows(odd_docs):
    result_df = find_near_duplicates(odd_docs)
    assert result_df.count() == odd_docs.count()
    assert collect_by_doc_id(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(2, 1)]
    assert_same_table(
        drop_near_duplicates(odd_docs),
        odd_docs.filter("doc_id IS DISTINCT FROM 2").distinct(),
    )


def test_deduplication_keeps_first_document_per_group(spark):
    texts = [
        generate_text(200, 1),
        generate_text(200, 2),
        replace_words(generate_text(200, 1), {50}),
        replace_words(generate_text(200, 2), range(0, 200, 10)),
    ]
    assert collect_by_doc_id(
        drop_near_duplicates(create_documents_df(spark, texts)), "doc_id"
    ) == [0, 1, 3]
