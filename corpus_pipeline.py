"""Build a training mix from raw documents: language ID, near-dedup, substring dedup, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``run`` writes every
stage's output to shared storage, so losing an executor recomputes at most part of one stage. Together the stages
run hundreds of Spark jobs in one session, so each begins by releasing memory retained by earlier jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from cartcast import storage
from cartcast.llm import decontamination, language, mixing, near_duplicates, substrings
from cartcast.llm.queries import SOURCE_WEIGHTS, load_corpus_table
from cartcast.llm.tasks import pack_rows, unpack_rows
from cartcast.session import release_memory


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which one of the corpus's labelled languages accounts for at least half of the words."""
    release_memory(spark)
    return language.filter_by_language(
        docs, language.fit_language_model(docs), min_score=0.5
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    release_memory(spark)
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 or more words found in an earlier document. Drop documents that lose all their words."""
    release_memory(spark)
    packed_docs = pack_rows(docs, "doc_id", "text").withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduped_docs = substrings.remove_duplicate_substrings(packed_docs, min_words=50)
    is_modified = col("n_removed") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_modified, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        deduped_docs.filter(~is_modified | (col("n_removed") < col("n_words"))),
        **updated_columns
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    release_memory(spark)
    return decontamination.drop_contaminated(
        docs, load_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word count, with source weights cycling through 1, 2, 3. Return one row per ``copy``."""
    release_memory(spark)
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the mixed corpus."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = storage.stage_to_parquet(apply_stage(spark, docs, sf_dir), name)
    return docs
