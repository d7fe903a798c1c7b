"""Tests for the predefined corpus queries on sample, edge-case and empty tables."""

import pyarrow.parquet as pq
import pytest

from cartcast.llm import queries, queries_sql
from cartcast.session import in_parallel
from tests.support import assert_same_table, run_sql

# Maps each query to the reference SQL, if any, for its full result or its leading columns.
REFERENCE_SQL = {
    queries.document_languages: None,
    queries.document_licenses: None,
    queries.document_quality: queries_sql.QUALITY_MEASURES,
    queries.page_verdicts: queries_sql.PAGE_VERDICTS,
    queries.source_mix: None,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.document_tokens: None,
    queries.benchmark_leaks: None,
    queries.document_toxicity: None,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_preserves_keys_and_matches_reference_sql(
    spark, sample_dir, odd_corpus_dir, empty_corpus_dir, subtests, query
):
    data_dirs = {"sample": sample_dir, "odd": odd_corpus_dir, "empty": empty_corpus_dir}
    table, key = (
        ("pages", "page_id")
        if query is queries.page_verdicts
        else ("documents", "doc_id")
    )
    results = in_parallel(
        spark,
        [
            lambda data_dir=data_dir: query(spark, data_dir).toArrow()
            for data_dir in data_dirs.values()
        ],
    )
    for (name, data_dir), result in zip(data_dirs.items(), results):
        with subtests.test(tables=name):
            assert_same_table(
                result.select([key]),
                pq.read_table(f"{data_dir}/{table}.parquet", columns=[key]),
            )
            if REFERENCE_SQL[query]:
                expected = run_sql(REFERENCE_SQL[query], data_dir, queries.CATALOG)
                assert_same_table(result.select(range(expected.num_columns)), expected)
