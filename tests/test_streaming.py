"""Tests that streaming queries recover from mid-batch failures without data loss or duplicates."""

import pytest
from pyspark.errors import StreamingQueryException

from cartcast.models.learners import PurchaseModel
from cartcast.operators.carts import CART_KEY, cart_labels
from cartcast.queries import (
    carts_sql,
    customers_sql,
    evaluation_sql,
    events_sql,
    streams,
    traffic_sql,
)
from cartcast.schemas import EVENTS_SCHEMA
from cartcast.sources.event_csv import HEADER
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.tables import load_table
from cartcast.streaming import ingest
from cartcast.streaming.sinks import start_upsert_stream
from cartcast.streaming.sources import replay_table, stream_folder
from tests.support import (
    assert_same_table,
    make_event,
    create_events_df,
    run_sql,
    inject_failure_at_call,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_feed_upsert, events_sql.LATEST_DELIVERIES),
        (streams.stream_daily_visitors, traffic_sql.DAILY_VISITORS),
        (streams.stream_daily_funnel, traffic_sql.DAILY_FUNNEL),
        (streams.stream_cart_labels, carts_sql.CART_LABELS_BY_PAIR),
        (streams.stream_rfm_metrics, customers_sql.RFM_METRICS_WITH_LAST_PURCHASE),
        (streams.stream_confusion_matrix, evaluation_sql.CONFUSION_SHARES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_recovers_from_failure_between_batch_write_and_commit(
    spark, awkward_dir, tmp_path, monkeypatch, query, sql
):
    inject_failure_at_call(monkeypatch, KeyedTable, "merge", 2, after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        query(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        query(spark, awkward_dir, str(tmp_path)), run_sql(sql, awkward_dir)
    )
    assert len(list(tmp_path.glob("*/_checkpoint/commits/[0-9]"))) == 3


def test_ingest_outputs_match_reference_sql_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inject_failure_at_call(monkeypatch, ingest, "in_parallel", 2, after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        streams.stream_csv_ingest(spark, awkward_dir, str(tmp_path))
    summary_df = streams.stream_csv_ingest(spark, awkward_dir, str(tmp_path))

    assert_same_table(summary_df, run_sql(events_sql.FILE_SUMMARY, awkward_dir))
    expected_events = run_sql(events_sql.INGESTED_EVENTS, awkward_dir).drop_columns(
        "event_seq"
    )
    expected_quarantine = run_sql(
        events_sql.QUARANTINED_LINES, awkward_dir
    ).drop_columns("line_no")
    for name, expected in (
        ("events", expected_events),
        ("quarantine", expected_quarantine),
    ):
        assert_same_table(
            spark.read.parquet(str(tmp_path / name)).select(expected.column_names),
            expected,
        )


def test_running_ingest_processes_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = ingest.start_ingest(
        spark, str(landing_dir), str(tmp_path), every="100 milliseconds"
    )
    try:
        for name in ("first.csv", "second one.csv"):
            (tmp_path / name).write_text(f"{HEADER}\n,view,,,,,,\ntoo,short\n")
            (tmp_path / name).rename(landing_dir / name)
            stream.processAllAvailable()
    finally:
        stream.stop()
    summary_df = ingest.read_file_summary(spark, str(tmp_path))
    assert sorted(row[:4] for row in summary_df.collect()) == [
        ("first.csv", 1, 1, 1),
        ("second one.csv", 1, 1, 1),
    ]


def test_late_arriving_purchase_and_first_cart_update_label(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    arrivals = [
        (make_event(5, "cart"), (5, 0)),
        (make_event(9, "purchase"), (5, 1)),
        (make_event(2, "cart"), (2, 1)),
    ]
    for event, expected in arrivals:
        create_events_df(spark, event).write.parquet(landing_dir, mode="append")
        labels_df = cart_labels(
            stream_folder(spark, landing_dir, EVENTS_SCHEMA, files_per_batch=10)
        )
        table = KeyedTable(spark, str(tmp_path / "labels"), labels_df.schema, CART_KEY)
        start_upsert_stream(labels_df, table, state_partitions=2).awaitTermination()
        assert table.read().select("event_seq", "is_purchased").collect() == [expected]

    assert len(list(tmp_path.glob("labels/_checkpoint/state/0/*/1.changelog"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_replay_skips_copy_when_table_has_enough_files(spark, awkward_dir, tmp_path):
    df = load_table(spark, awkward_dir, "shop_events")
    src_dir = str(tmp_path / "stored")
    copy_dir = tmp_path / "copy"
    df.selectExpr("*", "date(event_time) AS event_date").write.partitionBy(
        "event_date"
    ).parquet(src_dir)
    labels_df = cart_labels(
        replay_table(spark, src_dir, EVENTS_SCHEMA, str(copy_dir), batches=3)
    )
    table = KeyedTable(spark, str(tmp_path / "labels"), labels_df.schema, CART_KEY)
    start_upsert_stream(labels_df, table).awaitTermination()
    assert not copy_dir.exists()
    assert_same_table(table.read(), cart_labels(df))


def test_carts_are_scored_exactly_once_with_saved_model(spark, sample_dir, tmp_path):
    initial_scores = streams.stream_score_carts(
        spark, sample_dir, str(tmp_path)
    ).toArrow()
    # Delete the last commit to simulate a failure just after the batch's output files were written.
    for commit_file in tmp_path.glob("_checkpoint/commits/*2*"):
        commit_file.unlink()
    resumed_df = streams.stream_score_carts(spark, sample_dir, str(tmp_path))
    assert_same_table(resumed_df, initial_scores)

    cart_events_sql = f"""
        SELECT event_seq, brand, price::DOUBLE AS price, (isodow(event_time) - 1)::INT AS event_weekday,
            string_split(category_code, '.')[1] AS category_code_level1,
            string_split(category_code, '.')[2] AS category_code_level2
        FROM {events_sql.COMPLETE_EVENTS} WHERE event_type = 'cart'"""
    carts_df = resumed_df.drop("score", "predict")
    assert_same_table(carts_df, run_sql(cart_events_sql, sample_dir))
    assert_same_table(
        resumed_df,
        PurchaseModel.load(spark, str(tmp_path / "model")).transform(carts_df),
    )
