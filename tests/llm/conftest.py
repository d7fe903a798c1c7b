"""Shared pytest fixtures for the corpus tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}


def write_corpus(output_dir, **tables):
    """Write every corpus table to Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), StructType.fromDDL(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """DataFrame of edge-case documents, with extra columns to test for name conflicts."""
    return with_conflicting_columns(
        create_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    """Directory of corpus tables with edge-case values and unique IDs."""
    urls = [
        None,
        "",
        *"example.com/en/ :// a://WWW.Example.com/en/?x a://net/es a://b.net/es/#c://d a://com?/".split(),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (doc_id, *row[1:]) for doc_id, row in enumerate(make_edge_case_rows(), -3)
        ],
        labels=[(1, 1, 0), (2, None, 1), (3, 0, None), (4, 7, 7), (999, 1, 1)],
        benchmark=[(1, None), (2, ""), (None, generate_text(20, "twice"))],
        pages=list(enumerate(urls)),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    """Directory of empty corpus tables."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
