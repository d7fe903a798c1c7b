"""Monthly pipeline that turns a directory of raw event CSV files into the ensemble's confusion report."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from cartcast import storage
from cartcast.models.learners import BASE_MODELS, ModelSizes, base_learners
from cartcast.models.stacking import STACKED
from cartcast.operators.carts import training_table
from cartcast.operators.confusion import (
    CONFUSION_CELLS,
    compute_confusion_counts,
    build_confusion_table,
)
from cartcast.plans.ensemble import PREDICTIONS, stacked_purchase_model
from cartcast.plans.ingest import ingest_events
from cartcast.schemas import EVENTS_SCHEMA, TRAINING_TABLE_SCHEMA, require_schema
from cartcast.sources.csv_export import read_csv
from cartcast.sources.event_csv import HEADER
from cartcast.sources.tables import empty_table, write_table


@dataclass(frozen=True)
class MonthlyRun:
    """Configuration for a monthly run, with readers for its intermediate tables."""

    spark: SparkSession
    input_dir: str
    output_dir: str
    as_of: datetime
    seed: int
    header: str = HEADER
    sizes: ModelSizes = ModelSizes()
    folds: int = 5

    def events(self) -> DataFrame:
        """Read the events table and validate it against its schema."""
        path = f"{self.output_dir}/events"
        # An empty partitioned table has no files to infer a schema from.
        if not storage.has_glob_match(self.spark, path, "event_date=*"):
            return empty_table(self.spark, EVENTS_SCHEMA)
        return require_schema(self.spark.read.parquet(path), EVENTS_SCHEMA, path)

    def carts(self) -> DataFrame:
        """Read the training table and validate it against its schema."""
        path = f"{self.output_dir}/training_table"
        return require_schema(
            self.spark.read.parquet(path), TRAINING_TABLE_SCHEMA, path
        )


def monthly_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    seed: int = 5,
    header: str = HEADER,
    sizes: ModelSizes = ModelSizes(),
    folds: int = 5,
) -> DataFrame:
    """Ingest events, build the training table, train the ensemble, and return the stored ``confusion_report``.

    Each stage reads the previous stage's stored output. Calling this again after an interruption resumes the run.
    """
    run_unfinished_stages(
        MonthlyRun(spark, input_dir, output_dir, as_of, seed, header, sizes, folds)
    )
    return spark.read.parquet(f"{output_dir}/confusion_report")


def run_unfinished_stages(run: MonthlyRun) -> None:
    """Run the first incomplete stage and all downstream stages.

    A stage is complete only once its marker file in ``_stages`` is written, after all of its output. The marker
    records the input fingerprint and the settings of that stage and those upstream, so new files or a different
    seed rerun only the affected stages.
    """
    spark = run.spark
    stages = {
        "ingest": (
            _ingest,
            {"input": storage.fingerprint(spark, run.input_dir), "header": run.header},
        ),
        "features": (_build_features, {"as_of": run.as_of.isoformat()}),
        "ensemble": (
            _train,
            {"seed": run.seed, "folds": run.folds, **asdict(run.sizes)},
        ),
        "report": (_report, {}),
    }
    marker_paths = [f"{run.output_dir}/_stages/{name}.json" for name in stages]
    settings = {}
    for index, (run_stage, stage_settings) in enumerate(stages.values()):
        settings |= stage_settings
        settings_json = json.dumps(settings)
        if (
            storage.exists(spark, marker_paths[index])
            and storage.read_note(spark, marker_paths[index]) == settings_json
        ):
            continue
        # Invalidate the markers for this stage and all downstream stages before overwriting any output.
        for marker_path in reversed(marker_paths[index:]):
            if storage.exists(spark, marker_path):
                storage.write_note(spark, marker_path, "")
        run_stage(run)
        storage.write_note(spark, marker_paths[index], settings_json)


def _ingest(run: MonthlyRun) -> None:
    ingest_events(run.spark, run.input_dir, run.output_dir, run.header)


def _build_features(run: MonthlyRun) -> None:
    write_table(
        training_table(run.events(), run.as_of), f"{run.output_dir}/training_table"
    )


def _train(run: MonthlyRun) -> None:
    carts = run.carts().withColumnRenamed("event_seq", "cart_id")
    stacked_purchase_model(
        carts,
        run.output_dir,
        learners=base_learners(run.sizes),
        folds=run.folds,
        seed=run.seed,
    )


def _report(run: MonthlyRun) -> None:
    predictions = read_csv(
        run.spark, f"{run.output_dir}/predictions", PREDICTIONS, ["model"]
    )
    # Join from the full model list so each model gets all four confusion cells, even in a month with no test carts.
    models = run.spark.range(0, 1, 1, 1).select(
        explode(lit([*BASE_MODELS, STACKED])).alias("model")
    )
    confusion_counts = models.join(
        compute_confusion_counts(predictions, ["model"]), "model", "left"
    ).fillna(0)
    count_cols = {
        "events": lit(run.events().count()).cast("bigint"),
        "carts": lit(run.carts().count()).cast("bigint"),
        "test_rows": expr(" + ".join(CONFUSION_CELLS)),
    }
    report = build_confusion_table(confusion_counts.withColumns(count_cols))
    write_table(
        report.select(*report.drop(*count_cols).columns, *count_cols),
        f"{run.output_dir}/confusion_report",
    )
