"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the tables in ``CATALOG``. See ``queries_sql`` for the DuckDB reference queries.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, regexp_extract_all, sha2

from cartcast.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    substrings,
    token_counts,
    toxicity,
    url_filter,
)
from cartcast.llm.text import WORD_PATTERN
from cartcast.operators.joins import lookup_join
from cartcast.schemas import InvalidInput
from cartcast.sources.tables import get_table_path

# Corpus tables in a data directory and their required columns.
CATALOG = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
}

# Each rule is (host, path, action).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a catalog table, raising ``InvalidInput`` if a required column is missing."""
    df = spark.read.parquet(get_table_path(data_dir, table_name))
    missing = [column for column in CATALOG[table_name] if column not in df.columns]
    if missing:
        raise InvalidInput(f"{table_name}: missing column(s) {', '.join(missing)}")
    return df


def held_out() -> Column:
    """Return a boolean column marking the 20% of documents held out from training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model fitted on the training split."""
    docs_df = load_corpus_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs_df.filter(~held_out()))
    return language.identify_languages(docs_df, model).select(
        "doc_id", held_out(), "lang_pred", "score", "lang_spans"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with match positions and coverage."""
    docs_df = load_corpus_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs_df).select(
        "doc_id", "licenses", "license_matches"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using a line model fitted on training split ratings."""
    docs_df = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ratings_df = load_corpus_table(spark, data_dir, "labels").filter(~held_out())
    model = quality.fit_line_model(quality.weak_line_labels(docs_df, ratings_df))
    return quality.assess_quality(docs_df, model).drop("text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict (allow by default)."""
    rules_df = spark.createDataFrame(
        pa.table([*zip(*URL_RULES)], names=["host", "path", "action"])
    )
    return url_filter.filter_urls(
        load_corpus_table(spark, data_dir, "pages"), rules_df
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    plan_df = mixing.plan_mix(
        load_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents and return word counts and a SHA-256 of the remaining words."""
    docs_df = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    remaining_words = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    deduplicated_df = substrings.remove_duplicate_substrings(docs_df, min_words=13)
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and how much of it fits in the context window.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs_df = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs_df, tokenizer_file, CONTEXT_TOKENS).drop(
        "text"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matched items with their positions."""
    docs_df, benchmark_df = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "leaks"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans with a model fitted on the training split."""
    docs_df = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels_df = (
        load_corpus_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", "toxic")
    )
    model = toxicity.fit_toxicity_model(
        lookup_join(docs_df, labels_df, ["doc_id"], "inner", spread_by="text")
    )
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id", held_out(), "score", "predicted", "toxic_spans"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    docs_df = load_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs_df, shingle_words=4, threshold=0.8)
