"""Tests for the lexicon: exact term counts, low shuffle volume, and parity between sharded and in-memory lookups."""

import os
import random
from collections import Counter
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartcast import storage
from cartcast.llm import language, lexicon, queries, vocabulary
from cartcast.llm.text import TextBatch
from cartcast.sources.tables import get_table_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, generate_text
from tests.support import (
    assert_same_table,
    get_shuffle_bytes_written,
    create_df,
    plans_run,
    settings,
)


def test_sharded_lexicon_matches_in_memory_without_shuffle(
    spark, tmp_path, monkeypatch
):
    rows = [
        (k, generate_text(40, k, lang), lang, None)
        for k, lang in enumerate(list(SYLLABLES) * 20)
    ]
    create_df(spark, [*rows, (60, None, None, None)], DOCUMENTS_SCHEMA).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    expected_df = queries.document_languages(spark, str(tmp_path))

    monkeypatch.setattr(lexicon, "SHARD_WORDS", 20)
    monkeypatch.setattr(
        language,
        "fit_language_model",
        partial(language.fit_language_model, max_shipped_words=1),
    )
    result_df = queries.document_languages(spark, str(tmp_path))
    with plans_run(spark) as plan_nodes:
        actual = result_df.toArrow()
    assert plan_nodes and not any("Exchange" in node for node in plan_nodes)
    assert_same_table(expected_df, actual)


@pytest.mark.parametrize(
    "n_kinds, most_per_byte",
    [(26**8, 1.5), (500, 0.25)],
    ids=["rare words", "common words"],
)
def test_fit_shuffle_bytes_are_bounded_relative_to_input_size(
    spark, n_kinds, most_per_byte
):
    # Synthetic words: random integers encoded as eight base-26 letters.
    rng = random.Random(0)
    n_files = 16 * spark.sparkContext.defaultParallelism
    word_ids = [rng.choices(range(n_kinds), k=250) for _ in range(4 * n_files)]
    texts = [
        " ".join(
            "".join(ascii_lowercase[n // 26**k % 26] for k in range(8)) for n in ids
        )
        for ids in word_ids
    ]
    labelled_df = create_df(
        spark, [("aa", text) for text in texts], "lang string, text string"
    )
    labelled_df = storage.stage_to_parquet(
        labelled_df.repartition(n_files), "documents"
    )

    bytes_before = get_shuffle_bytes_written(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        language.fit_language_model(labelled_df, max_phrases=8)
    assert (
        0
        < get_shuffle_bytes_written(spark) - bytes_before
        < most_per_byte * sum(map(len, texts))
    )


def test_term_counts_are_exact_across_batches_and_tasks(spark):
    rows = [
        (label, generate_text(50, k)) for k, label in enumerate(["aa", "bb", None] * 40)
    ] + [("cc", None), ("cc", "?!")]
    hashes = [
        (label, TextBatch([text]).terms().hashes.view(np.int64).tolist())
        for label, text in rows
        if label
    ]
    expected = Counter((label, term) for label, terms in hashes for term in terms)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = vocabulary.term_counts(
            create_df(spark, rows, "label string, text string"), 0
        ).collect()
    assert sorted(((row.label, row.term), row["count"]) for row in actual) == sorted(
        expected.items()
    )


def test_full_term_buffer_flushes_without_losing_counts(monkeypatch):
    monkeypatch.setattr(vocabulary, "_MAX_HELD_TERMS", 60)
    texts = [generate_text(50, k) for k in range(5)]
    input_batches = (
        pa.record_batch({"label": ["aa"], "text": [text.encode()]}) for text in texts
    )
    output_batches = list(vocabulary._count_terms(3, input_batches))
    counts = Counter()
    for row in pa.Table.from_batches(output_batches).to_pylist():
        counts.update(dict(zip(row["term"], row["count"])))
    assert len(output_batches) == 3 and counts == Counter(
        TextBatch(texts).terms().hashes.view(np.int64).tolist()
    )


def test_concurrent_workers_share_one_unpacked_shard_file(tmp_path, monkeypatch):
    entries = pa.table({"term": range(1000), "entry": range(1000)})
    shard_path = str(tmp_path / "shard.parquet")
    pq.write_table(entries, shard_path)
    memory_maps = []

    def open_after_concurrent_unpack(path):
        monkeypatch.undo()
        memory_maps.append(pa.memory_map(lexicon._unpack_shard(path)))
        return pq.ParquetFile(path)

    monkeypatch.setattr(pq, "ParquetFile", open_after_concurrent_unpack)
    unpacked_path = lexicon._unpack_shard(shard_path)
    assert os.path.samestat(os.stat(unpacked_path), os.fstat(memory_maps[0].fileno()))
    assert pa.ipc.open_file(memory_maps[0]).read_all() == entries
