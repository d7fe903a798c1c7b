"""Test that the monthly run resumes after a failure and reruns exactly the stages whose inputs changed."""

from collections import Counter
from datetime import datetime

import pytest

from cartcast.models.learners import FULL_SIZES
from cartcast.plans import monthly
from cartcast.queries import MONTH_END, events_sql, training
from tests.support import Stopped, assert_same_table, run_sql, inject_failure_at_call

STAGES = ["_ingest", "_build_features", "_train", "_report"]


@pytest.fixture
def stages_run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline with stubbed stages and returns the names of those executed."""
    executed_stages = []
    for name in STAGES:
        monkeypatch.setattr(
            monthly, name, lambda run, name=name: executed_stages.append(name)
        )
    (tmp_path / "in").mkdir()

    def run_pipeline(as_of=MONTH_END, seed=5, **model_kwargs):
        executed_stages.clear()
        io_dirs = str(tmp_path / "in"), str(tmp_path / "out")
        monthly.run_unfinished_stages(
            monthly.MonthlyRun(spark, *io_dirs, as_of, seed, **model_kwargs)
        )
        return executed_stages

    return run_pipeline


def test_resumed_run_matches_uninterrupted_run(
    spark, sample_dir, tmp_path, monkeypatch
):
    expected_df = training.monthly_run(spark, sample_dir)
    report_rows = expected_df.collect()
    num_carts = report_rows[0].carts
    num_ingested_events = run_sql(events_sql.INGESTED_EVENTS, sample_dir).num_rows
    assert len(report_rows) == 16
    assert {row[4:] for row in report_rows} == {
        (num_ingested_events, num_carts, num_carts - num_carts * 3 // 4)
    }
    totals_by_model = sum(
        (Counter({row.model: row.freq}) for row in report_rows), Counter()
    )
    assert set(totals_by_model.values()) == {report_rows[0].test_rows}

    inject_failure_at_call(monkeypatch, monthly, "_build_features", 1, after=True)
    with pytest.raises(Stopped):
        training.monthly_run(spark, sample_dir, str(tmp_path))
    ingested_files, uncommitted_files = (
        set(tmp_path.glob(f"{name}/**/*.parquet"))
        for name in ("events", "training_table")
    )
    assert_same_table(
        training.monthly_run(spark, sample_dir, str(tmp_path)), expected_df
    )
    assert all(path.exists() for path in ingested_files) and not any(
        path.exists() for path in uncommitted_files
    )


def test_month_without_events_reports_zero_counts(spark, empty_dir):
    assert [row[3:] for row in training.monthly_run(spark, empty_dir).collect()] == [
        (0, 0, 0, 0)
    ] * 16


def test_reruns_only_affected_stages(stages_run, tmp_path):
    assert stages_run() == STAGES
    assert stages_run() == []
    assert stages_run(sizes=FULL_SIZES) == STAGES[2:]
    assert stages_run(sizes=FULL_SIZES, folds=3) == STAGES[2:]
    assert stages_run(seed=6) == STAGES[2:]
    assert stages_run(datetime(2019, 11, 2), seed=6) == STAGES[1:]
    (tmp_path / "in" / "late.csv").write_text("\n")
    assert stages_run(datetime(2019, 11, 2), seed=6) == STAGES


def test_reruns_stage_after_interrupted_overwrite(stages_run, monkeypatch):
    stages_run()
    inject_failure_at_call(monkeypatch, monthly, "_train", 1)
    with pytest.raises(Stopped):
        stages_run(seed=6)
    assert stages_run() == STAGES[2:]
