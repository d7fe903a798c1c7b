"""Tests for running vectorized code on executors."""

from functools import partial
from weakref import WeakSet

from pyspark import SparkContext

from cartcast.llm import tasks
from cartcast.session import in_parallel


def test_concurrent_threads_ship_library_once(spark, monkeypatch):
    added_paths = []
    monkeypatch.setattr(tasks, "_supplied_contexts", WeakSet())
    monkeypatch.setattr(
        SparkContext, "addPyFile", lambda _, path: added_paths.append(path)
    )
    in_parallel(spark, [partial(tasks.ship_library, spark)] * 8)
    assert len(added_paths) == 1


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # This text is corrupted on purpose: 0xFF never occurs in UTF-8.
    docs_df = spark.range(1).selectExpr("CAST(X'61FF62' AS STRING) AS text")
    annotated_df = tasks.annotate(
        docs_df, lambda batch: {"seen": batch.each}, "seen string"
    )
    assert annotated_df.select("seen").collect() == [("a\ufffdb",)]
