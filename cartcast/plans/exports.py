"""Jobs that build, sample and export model training tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from cartcast.functions.events import event_date
from cartcast.models.features import WITH_RFM
from cartcast.operators import sampling
from cartcast.operators.carts import cart_features, training_table
from cartcast.operators.cleaning import complete_events
from cartcast.operators.encoding import apply_label_encoding, build_label_dictionaries
from cartcast.schemas import DATED_EVENTS_SCHEMA, EVENTS_SCHEMA, require_schema
from cartcast.sources.csv_export import write_csv
from cartcast.sources.tables import write_table, write_tables
from cartcast.storage import stage_to_parquet


def export_training_table(
    events: DataFrame, output_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Export ``training_table`` as CSV: labelled carts with session activity and user segment."""
    events = require_schema(events, EVENTS_SCHEMA, "events")
    return write_csv(training_table(events, as_of), f"{output_dir}/training_table")


def export_encoded_training_table(
    events: DataFrame, output_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Export ``encoded_training_table`` as CSV with label-encoded categoricals, and write their ``dictionaries``."""
    events = require_schema(events, EVENTS_SCHEMA, "events")
    carts = stage_to_parquet(training_table(events, as_of), "training-table")
    dictionaries = write_table(
        build_label_dictionaries(carts, WITH_RFM.categorical),
        f"{output_dir}/dictionaries",
    )
    encoded = apply_label_encoding(
        carts, dictionaries, WITH_RFM.categorical, "event_seq"
    )
    return write_csv(encoded, f"{output_dir}/encoded_training_table")


def export_complete_carts(events: DataFrame, output_dir: str) -> DataFrame:
    """Export ``complete_carts`` as CSV: labelled carts and their features, built from complete events only."""
    events = require_schema(events, EVENTS_SCHEMA, "events")
    carts = cart_features(complete_events(events))
    feature_cols = [name for name in carts.columns if name not in EVENTS_SCHEMA.names]
    dated_carts = carts.withColumn("event_date", event_date()).select(
        *DATED_EVENTS_SCHEMA.names, *feature_cols
    )
    return write_csv(dated_carts, f"{output_dir}/complete_carts")


def write_split(
    carts: DataFrame,
    key: str,
    output_dir: str,
    train_share: float = 0.75,
    seed: int = 5,
) -> DataFrame:
    """Write the ``train`` and ``test`` tables, and return all carts with their ``split``."""
    split = sampling.train_test_split(carts, key, train_share, seed)
    tables = {
        name: split.filter(split["split"] == name).drop("split")
        for name in (sampling.TRAIN, sampling.TEST)
    }
    write_tables(tables, output_dir)
    return split


def write_balanced_sample(
    carts: DataFrame,
    key: str,
    output_dir: str,
    max_per_class: int | None = None,
    seed: int = 27,
) -> DataFrame:
    """Write the ``balanced_sample`` and ``class_balance`` tables, and return all carts with the ``drawn`` flag."""
    flagged = sampling.balanced_sample(carts, key, max_per_class, seed)
    sampled = flagged.filter("drawn").drop("drawn")
    write_tables(
        {"balanced_sample": sampled, "class_balance": sampling.class_balance(flagged)},
        output_dir,
    )
    return flagged
