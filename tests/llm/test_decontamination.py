"""Tests for benchmark decontamination: SimHash fingerprints and index against brute force, and synthetic leaks."""

import random
from collections import Counter
from math import log1p

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartcast.llm import decontamination, queries
from cartcast.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    collect_by_doc_id,
    generate_text,
)
from tests.support import assert_same_table, create_df

BENCHMARK_ITEMS = [
    generate_text(n_words, f"item {n_words}") for n_words in (*range(8, 70), 200)
]


def create_benchmark_df(spark, items):
    return create_df(spark, enumerate(items), "item_id long, text string")


def count_shingles(words):
    return Counter(zip(words, words[1:], words[2:]))


def brute_force_max_similarities(texts, items):
    """Yield each text's maximum IDF-weighted Jaccard similarity to the item at the same index, over all windows."""
    doc_freq = Counter(
        shingle for item in items for shingle in count_shingles(item.split())
    )

    def weighted_jaccard(window_shingles, item_shingles):
        intersection_weight, union_weight = (
            sum(
                count * log1p(len(items) / (doc_freq[s] if s in item_shingles else 1))
                for s, count in shingles.items()
            )
            for shingles in (
                window_shingles & item_shingles,
                window_shingles | item_shingles,
            )
        )
        return round(intersection_weight / union_weight, 6)

    for words, item in zip(map(str.split, texts), map(str.split, items)):
        windows = (
            words[max(0, start) : start + len(item)]
            for start in range(1 - len(item), len(words))
        )
        yield max(
            weighted_jaccard(count_shingles(window), count_shingles(item))
            for window in windows
        )


def generate_near_threshold_passages():
    """Return texts with an edited or truncated copy of each item, and the items (some with a template or repeated phrase)."""
    rng, texts, items = random.Random(0), [], []
    for seed, size in enumerate([17, 20, 24, 28, 33, 38, 44, 51, 59] * 60):
        prefix = rng.choice(
            ["", "", generate_text(7, "template"), f"{generate_text(4, -seed)} " * 3]
        )
        words = f"{prefix} {generate_text(size, f'near {seed}')}".split()[:size]
        n_changed = max(1, size // 4 - rng.randint(1, 4))
        start = rng.randrange(size - n_changed)
        replaced = replace_words(
            " ".join(words), range(start, start + n_changed)
        ).split()
        variant = rng.choice(
            [
                replaced,
                replaced,
                words[: size * 4 // 5],
                words[:start] + words[start + n_changed :],
            ]
        )
        texts.append(
            f"{generate_text(rng.choice([0, 2, 20]), 'a')} {' '.join(variant)} {generate_text(rng.choice([0, 20]), 'b')}"
        )
        items.append(" ".join(words))
    return texts, items


@pytest.mark.parametrize("sizes", [[1, 7], [200]])
def test_rolling_fingerprints_match_per_window_majority_vote(sizes):
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=5000, dtype=np.uint64)
    skip_mask = rng.random(5000) < 0.3
    votes = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    ) * ~skip_mask[:, None]
    for size, fingerprints in zip(sizes, window_fingerprints(hashes, skip_mask, sizes)):
        majority_bits = [
            votes[start : start + size].sum(0) > 0 for start in range(5001 - size)
        ]
        assert (fingerprints == np.packbits(majority_bits).view(np.uint64)).all()


@pytest.mark.parametrize("radius", [0, 2, 4, 9, 11, 15])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=50, dtype=np.uint64)
    probes = rng.choice(indexed, 4000) ^ np.packbits(
        rng.random((4000, 64)) < (radius + 1) / 64
    ).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert len(expected[0]) > 1000 and set(
        zip(*HammingIndex(indexed, radius).search(probes))
    ) == set(zip(*expected))


def test_detects_items_of_any_length_ignoring_case_and_punctuation(spark):
    reformatted = [item.upper().replace(" ", ",\n") for item in BENCHMARK_ITEMS]
    texts = [
        f"{generate_text(k % 3 * 50, k)} {item} {generate_text(k % 2 * 50, -k)}"
        for k, item in enumerate(reformatted)
    ]
    actual = collect_by_doc_id(
        decontamination.find_leaks(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, BENCHMARK_ITEMS),
        ),
        "leaks",
    )
    for item_id, (text, (leak,)) in enumerate(zip(texts, actual)):
        assert (leak.item_id, text[leak.start : leak.end], leak.similarity) == (
            item_id,
            reformatted[item_id],
            1,
        )


def test_detects_edited_items_but_not_reordered_words(spark):
    items = [generate_text(50, seed) for seed in range(60)]
    texts = [
        f"{generate_text(30, 'before')} {replace_words(item, {17})} {generate_text(30, 'after')}"
        for item in items
    ]
    texts += [" ".join(sorted(item.split())) for item in items]
    actual = collect_by_doc_id(
        decontamination.find_leaks(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        ),
        "leaks",
    )
    assert [[leak.similarity for leak in leaks] for leaks in actual] == [
        [round(45 / 51, 6)]
    ] * 60 + [[]] * 60


def test_detects_all_passages_at_or_above_threshold(spark):
    texts, items = generate_near_threshold_passages()
    expected = [
        score if score >= 0.6 else None
        for score in brute_force_max_similarities(texts, items)
    ]
    actual = collect_by_doc_id(
        decontamination.find_leaks(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        ),
        "leaks",
    )
    paired_scores = [
        [leak.similarity for leak in leaks if leak.item_id == doc_id]
        for doc_id, leaks in enumerate(actual)
    ]
    assert None in expected and sum(score < 0.7 for score in expected if score) > 200
    assert [max(scores, default=None) for scores in paired_scores] == expected


def test_detects_short_items_verbatim_without_false_positives(spark):
    # The questions and texts are synthetic test data.
    items = [
        "Who painted the violet lighthouse?",
        "紫色灯塔是谁画的，他住在哪里？",
        "Yes",
        "?!",
    ]
    expected = {
        "Quiz: WHO painted\nthe violet -- lighthouse, and when?": [
            (0, "WHO painted\nthe violet -- lighthouse")
        ],
        "请问紫色灯塔是谁画的,他住在哪里呢": [(1, "紫色灯塔是谁画的,他住在哪里")],
        " yes!": [(2, "yes")],
        "Yes, who painted the violet lighthouses?": [],
        "Who painted the": [],
        "violet lighthouse": [],
        "?!": [],
    }
    for partition_words in (decontamination.PARTITION_WORDS, 6):
        result_df = decontamination.find_leaks(
            create_documents_df(spark, expected),
            create_benchmark_df(spark, items),
            part_words=partition_words,
        )
        for text, leaks in collect_by_doc_id(result_df, "text", "leaks"):
            assert [
                (leak.item_id, text[leak.start : leak.end]) for leak in leaks
            ] == expected[text]


def test_shared_template_is_not_flagged_as_leak(spark):
    items = [
        f"{generate_text(40, 'template')} {generate_text(8, seed)}"
        for seed in range(100)
    ]
    docs_df = create_documents_df(
        spark, [items[7], f"{generate_text(40, 'template')} {generate_text(8, 'new')}"]
    )
    assert collect_by_doc_id(
        decontamination.find_leaks(docs_df, create_benchmark_df(spark, items)),
        "leaks.item_id",
    ) == [[7], []]


def test_partitioned_benchmark_matches_unpartitioned(spark):
    docs_df = create_documents_df(
        spark,
        [
            None,
            generate_text(50, 1),
            *[" ".join(BENCHMARK_ITEMS[::7])] * 2,
            replace_words(BENCHMARK_ITEMS[-1], {3, 90}),
        ],
    )
    benchmark_df = create_benchmark_df(spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[7]])
    expected_df = decontamination.find_leaks(docs_df, benchmark_df)
    assert collect_by_doc_id(expected_df, "contaminated") == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert_same_table(
        decontamination.find_leaks(docs_df, benchmark_df, part_words=1000), expected_df
    )


def test_detects_verbatim_items_in_sample_data(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in items)
    }
    flagged_ids = set(
        collect_by_doc_id(
            queries.benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(docs)
    )


def test_handles_edge_case_rows_and_items(spark, odd_docs):
    suffix = " ".join(odd_docs.filter("doc_id = 7").first().text.split()[-30:])
    benchmark_df = create_benchmark_df(
        spark,
        [None, "", generate_text(7, "ordinary"), suffix, generate_text(20, "twice")],
    )
    clean_df = decontamination.drop_contaminated(
        odd_docs, benchmark_df.union(benchmark_df)
    )
    assert_same_table(
        clean_df, odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 7, 10)")
    )
    assert_same_table(
        decontamination.drop_contaminated(odd_docs, create_benchmark_df(spark, [])),
        odd_docs,
    )
