"""Tests for the CLI, checkpoint and output directory handling, and parallel job submission."""

from unittest.mock import Mock

import pytest

from cartcast import cli, storage
from cartcast.models.learners import ModelSizes
from cartcast.session import in_parallel
from cartcast.sources.csv_export import write_csv
from cartcast.sources.event_csv import HEADER
from cartcast.sources.tables import write_table


def make_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.make_unique_path(session, "report").startswith(
        "hdfs:///shared/cartcast/report-"
    )
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_cluster_session({}))


def test_writers_do_not_overwrite_unmanaged_directory(spark, tmp_path):
    unmanaged_dir = str(tmp_path / "theirs")
    spark.range(3).write.parquet(unmanaged_dir)
    for write in (write_table, write_csv):
        with pytest.raises(FileExistsError, match="did not write"):
            write(spark.range(1), unmanaged_dir)
    assert spark.read.parquet(unmanaged_dir).count() == 3


def test_parallel_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "growth")
    try:
        assert in_parallel(
            spark, [spark.range(3).count, lambda: sc.getLocalProperty("team")]
        ) == [3, "growth"]
    finally:
        sc.setLocalProperty("team", None)


def test_list_command_prints_one_line_per_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.available_queries()
    )


@pytest.mark.parametrize("name", ["conversion_funnel", "event_overview_report"])
def test_query_command_writes_result(spark, sample_dir, tmp_path, name):
    cli.main(["query", name, "--data", sample_dir, "--output", str(tmp_path)])
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


@pytest.mark.parametrize("command", ["ingest", "watch"])
def test_csv_files_are_loaded(spark, tmp_path, command):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.csv").write_text(
        f"{HEADER}\n2019-10-01 10:00:00 UTC,cart,1,toys,acme,5,7,s1\n"
    )
    cli.main(
        [command, "--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out" / "events")).select(
        "brand"
    ).collect() == [("acme",)]


def test_invalid_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="cartcast: the header must name"):
        cli.main(
            [
                "ingest",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
                "--header",
                "brand,price",
            ]
        )


def test_monthly_command_forwards_model_sizes_and_folds(spark, monkeypatch):
    monkeypatch.setattr(cli, "monthly_run", mock_run := Mock())
    cli.main(
        "monthly --input a --output b --as-of 2019-11-01 --full-size --forest-depth 9 --folds 3".split()
    )
    assert mock_run.call_args.args[-2:] == (ModelSizes(50, 5, 0.1, 50, 9), 3)
