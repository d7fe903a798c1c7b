"""Queries that profile, encode and sample the feature table."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.models.features import WEEKDAY_AS_NUMBER, WITH_RFM
from cartcast.operators import encoding, sampling
from cartcast.operators.profiling import profile_features
from cartcast.plans import exports
from cartcast.schemas import LABEL
from cartcast.sources.csv_export import read_feature_csv, write_csv
from cartcast.sources.tables import load_table
from cartcast.storage import checkpoint, make_unique_path

_BALANCED_CLASS_SIZE = 270_000


def load_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feature table to CSV, read it back for modelling, and profile the result."""
    path = f"{output_dir or make_unique_path(spark, 'hand-over')}/features"
    write_csv(load_table(spark, data_dir, "past_carts"), path)
    return profile_features(read_feature_csv(spark, path, line_end="\n"))


def cart_conversion_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase rate overall and for each level of each categorical feature."""
    return encoding.compute_conversion_by_level(
        load_table(spark, data_dir, "past_carts"), WITH_RFM.categorical
    )


def label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label encoding dictionaries for the categorical features and the target column."""
    carts = load_table(spark, data_dir, "past_carts")
    return encoding.build_label_dictionaries(carts, [*WITH_RFM.categorical, LABEL])


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical features of the historical carts."""
    carts = load_table(spark, data_dir, "past_carts")
    dictionaries = checkpoint(
        encoding.build_label_dictionaries(carts, WITH_RFM.categorical)
    )
    return encoding.apply_label_encoding(
        carts, dictionaries, WITH_RFM.categorical, "cart_id"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse design matrix for a linear model."""
    carts = load_table(spark, data_dir, "past_carts")
    return encoding.build_design_matrix(
        carts, "cart_id", WEEKDAY_AS_NUMBER.numeric, WEEKDAY_AS_NUMBER.categorical
    )


def balanced_downsample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample to equal numbers of purchased and unpurchased carts, up to 270,000 per class."""
    carts = load_table(spark, data_dir, "past_carts")
    output_dir = output_dir or make_unique_path(spark, "balanced")
    sample_df = exports.write_balanced_sample(
        carts, "cart_id", output_dir, _BALANCED_CLASS_SIZE
    )
    return sample_df.select("cart_id", LABEL, "drawn")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the carts into a reproducible random order."""
    return sampling.shuffle_rows(load_table(spark, data_dir, "past_carts"), "cart_id")


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the carts into training and test sets with an exact 75/25 ratio."""
    carts = load_table(spark, data_dir, "past_carts")
    split_df = exports.write_split(
        carts, "cart_id", output_dir or make_unique_path(spark, "split")
    )
    return split_df.select("cart_id", LABEL, "split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cart to one of five cross-validation folds."""
    carts = load_table(spark, data_dir, "past_carts")
    return sampling.assign_folds(carts, "cart_id").select("cart_id", LABEL, "fold")
