"""Tests that driver memory usage stays low regardless of how many corpus jobs have run."""

import pickle
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

import corpus_pipeline
from cartcast import session, storage
from cartcast.llm import language
from cartcast.llm.components import connected_components
from cartcast.llm.lexicon import Lexicon
from tests.llm.conftest import write_corpus
from tests.llm.corpus import SYLLABLES, generate_text
from tests.support import create_df, settings


def test_fit_on_full_phrase_sample_has_bounded_peak_memory(spark):
    rows = [
        (lang, generate_text(1_000, seed, lang))
        for lang in SYLLABLES
        for seed in range(70)
    ]
    labelled_df = create_df(spark, rows, "lang string, text string")
    tracemalloc.start()
    try:
        language.fit_language_model(labelled_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 << 20


def test_pickled_lexicon_uses_ten_bytes_per_word():
    terms = np.random.default_rng(0).integers(1 << 64, size=101_000, dtype=np.uint64)
    entries = (1 + np.arange(100_000) % 99).astype(np.int16)
    pickled = pickle.dumps(
        Lexicon.of(pa.table({"term": terms[:100_000].view(np.int64), "entry": entries}))
    )
    assert pickle.loads(pickled).entries_of(terms).tolist() == [*entries, *[0] * 1_000]
    assert len(pickled) < 10.1 * len(entries)


def test_freed_off_heap_memory_is_returned_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100 << 10
    smaps_path = Path(
        f"/proc/{spark._jvm.java.io.File('/proc/self').getCanonicalFile().getName()}/smaps"
    )

    def get_rss_bytes(addresses):
        """Return the total resident set size, in bytes, of the memory mappings that contain these addresses."""
        mappings = re.findall(
            r"(?ms)^([0-9a-f]+)-([0-9a-f]+) .*?^Rss: +(\d+)", smaps_path.read_text()
        )
        regions = [
            (int(start, 16), int(end, 16), int(kb) << 10) for start, end, kb in mappings
        ]
        return sum(
            rss
            for start, end, rss in regions
            if any(start <= address < end for address in addresses)
        )

    blocks = [platform.allocateMemory(block_size) for _ in range(1_000)]
    for block in blocks:
        platform.setMemory(block, 1, block_size)
    # Keep every 20th block allocated so fragmentation stops the allocator from releasing the rest on its own.
    live_blocks = blocks[19::20]
    for block in set(blocks) - set(live_blocks):
        platform.freeMemory(block)
    rss_before = get_rss_bytes(live_blocks)
    session.release_memory(spark)
    rss_after = get_rss_bytes(live_blocks)
    for block in live_blocks:
        platform.freeMemory(block)
    assert rss_before - rss_after > block_size * len(blocks) / 2


def test_connected_components_releases_finished_jobs_between_iterations(
    spark, monkeypatch
):
    release_calls = []
    monkeypatch.setattr(session, "release_finished_jobs", release_calls.append)
    components_df = connected_components(
        spark.range(1, 9).selectExpr("id AS node", "id - 1 AS root")
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 9), 0)
    assert len(release_calls) > 1


def test_every_stage_releases_finished_jobs_and_supports_viewfs(
    spark, tmp_path, monkeypatch
):
    rows = [(doc_id, generate_text(60, doc_id), "aa", "web") for doc_id in range(10)]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, rows[0][1])])
    release_calls = []
    monkeypatch.setattr(session, "release_finished_jobs", release_calls.append)
    with settings(
        spark, {"fs.viewfs.mounttable.corpora.link./web": Path(data_dir).as_uri()}
    ):
        docs_df = spark.read.parquet("viewfs://corpora/web/documents.parquet")
        for name, apply_stage in corpus_pipeline.STAGES:
            release_calls.clear()
            docs_df = storage.stage_to_parquet(
                apply_stage(spark, docs_df, "viewfs://corpora/web"), name
            )
            assert release_calls, name
    assert sorted(row.doc_id for row in docs_df.collect()) == list(range(1, 10))
