"""Tests for ingesting both raw event file layouts and for CSV import and export. Malformed lines are synthetic."""

import gzip
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from cartcast.plans.ingest import clean_event_export, ingest_events
from cartcast.queries import events, events_sql
from cartcast.schemas import CART_FEATURES_SCHEMA, InvalidInput
from cartcast.sources.csv_export import read_feature_csv, write_csv
from cartcast.sources.event_csv import HEADER, restore_files
from cartcast.streaming.ingest import start_ingest
from tests.support import (
    assert_same_table,
    make_event,
    create_events_df,
    create_df,
    plans_run,
    run_sql,
    settings,
)

FEATURE_HEADER = ",".join(CART_FEATURES_SCHEMA.names)


def view_of(product_id):
    return f"2019-10-0{1 + product_id % 2} 10:00:00 UTC,view,{product_id},toys,acme,5.00,7,s1"


def test_ingest_preserves_line_order_across_input_splits(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [
        HEADER,
        *map(view_of, range(3, 903)),
        "cut sh",
        "",
        *map(view_of, range(903, 1001)),
    ]
    (landing_dir / "b 1+1.csv").write_text("\r\n".join(lines), newline="")
    (landing_dir / "a.csv.gz").write_bytes(
        gzip.compress(f"\ufeff{HEADER}\n{view_of(1)}\n{view_of(2)}\n".encode())
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        ingested_df = ingest_events(spark, str(landing_dir), str(tmp_path))
    assert sorted(ingested_df.select("event_seq", "product_id").collect()) == [
        (seq, seq) for seq in range(1, 1001)
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine")).collect() == [
        ("b 1+1.csv", 902, "cut sh", "shape")
    ]
    date_partitions = sorted(path.name for path in tmp_path.glob("events/event_date=*"))
    assert date_partitions == ["event_date=2019-10-01", "event_date=2019-10-02"]


def test_ingest_accepts_reordered_and_extra_columns(spark, tmp_path):
    header = "user_session,user_id,price,brand,category_code,shelf,product_id,event_type,event_time"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [
        header,
        "s1,1,10,acme,garden.tools,top,1,cart,2019-10-01 12:00:00 UTC",
        view_of(1),
    ]
    (landing_dir / "day.csv").write_text("\n".join(lines))

    ingested_df = ingest_events(spark, str(landing_dir), str(tmp_path), header)
    assert_same_table(
        ingested_df.drop("event_date"),
        create_events_df(spark, make_event(1, "cart")).selectExpr(
            "*", "'top' AS shelf"
        ),
    )
    with pytest.raises(InvalidInput, match="header must name"):
        ingest_events(
            spark, str(landing_dir), str(tmp_path), header.replace("brand", "maker")
        )


def test_null_filtering_and_deduplication_include_extra_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    shelves = ["007", "", '""'] * 2
    lines = [
        f"{seq},{shelf},2019-10-01 10:00:00,view,1,toys,NA,5,7,s1"
        for seq, shelf in enumerate(shelves)
    ]
    (tmp_path / "in" / "day.csv").write_text(
        "\n".join([f"event_seq,shelf.no,{HEADER}", *lines])
    )
    cleaned_df = clean_event_export(spark, str(tmp_path / "in"), str(tmp_path))
    assert sorted(cleaned_df.select("event_seq", "`shelf.no`", "copies").collect()) == [
        (0, "007", 2),
        (2, "", 2),
    ]
    assert spark.read.parquet(str(tmp_path / "row_counts")).collect() == [(6, 4, 2)]
    assert (
        spark.read.parquet(str(tmp_path / "brand_column_counts")).first()["n_shelf.no"]
        == 4
    )

    (tmp_path / "in" / "day.csv").write_text(HEADER)
    with pytest.raises(InvalidInput, match="lacks event_seq"):
        clean_event_export(spark, str(tmp_path / "in"), str(tmp_path))


def test_events_are_shuffled_only_by_event_date(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.csv").write_text("\n".join(map(view_of, range(100))))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), plans_run(
        spark
    ) as plan_nodes:
        ingest_events(spark, str(tmp_path / "in"), str(tmp_path))
    shuffle_keys = re.findall(
        r"\) Exchange\nInput.*user_session.*\nArguments: \w+\((\w+)",
        "".join(plan_nodes),
    )
    assert set(shuffle_keys) == {"event_date"}


def test_batch_and_streaming_ingest_reject_each_others_output_dir(spark, tmp_path):
    landing_dir, batch_dir, stream_dir = (
        str(tmp_path / name) for name in ("in", "batch", "stream")
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.csv").write_text(view_of(1))
    ingest_events(spark, landing_dir, batch_dir)
    start_ingest(spark, landing_dir, stream_dir).awaitTermination()
    for ingest, output_dir in ((start_ingest, batch_dir), (ingest_events, stream_dir)):
        with pytest.raises(FileExistsError, match="belongs to a"):
            ingest(spark, landing_dir, output_dir)
        assert spark.read.parquet(f"{output_dir}/events").count() == 1


def test_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    events.ingest_event_csv(spark, awkward_dir, str(tmp_path))
    ingested_df = events.ingest_event_csv(spark, awkward_dir, str(tmp_path))
    assert_same_table(ingested_df, run_sql(events_sql.INGESTED_EVENTS, awkward_dir))
    expected_quarantine = run_sql(events_sql.QUARANTINED_LINES, awkward_dir)
    assert_same_table(
        spark.read.parquet(str(tmp_path / "quarantine")).select(
            expected_quarantine.column_names
        ),
        expected_quarantine,
    )


def test_files_restored_from_another_archive_are_not_reused(
    spark, empty_dir, awkward_dir, tmp_path
):
    events.ingest_event_csv(spark, empty_dir, str(tmp_path))
    with pytest.raises(FileExistsError, match="made from other data"):
        events.ingest_event_csv(spark, awkward_dir, str(tmp_path))


def test_large_file_is_restored_by_multiple_tasks(spark, tmp_path):
    lines_df = spark.range(4000).selectExpr(
        "-id AS line_id",
        "'big.csv' AS file_name",
        "concat(',,', id, ',,,,,') AS line_text",
    )
    lines_df.write.parquet(str(tmp_path / "archive"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        landing_dir = restore_files(
            spark, str(tmp_path / "archive"), str(tmp_path / "landing")
        )
    assert len(list(tmp_path.glob("landing/file_name=big.csv/part-*"))) == 8
    ingested_df = ingest_events(spark, landing_dir, str(tmp_path)).select(
        "event_seq", "product_id"
    )
    assert sorted(ingested_df.collect()) == [
        (seq, 4000 - seq) for seq in range(1, 4001)
    ]


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text('",\\\n\r\t #a\0', max_size=6) | st.text(max_size=6),
        min_size=60,
        max_size=60,
    )
)
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    df = create_df(
        spark,
        zip(range(60), texts, reversed(texts)),
        "id bigint, first string, last string",
    )
    assert_same_table(write_csv(df, str(tmp_path_factory.mktemp("export"))), df)


def test_export_overwrites_previous_output(spark, tmp_path):
    for model in ("old", "new"):
        exported_df = write_csv(
            create_df(spark, [(1, model)], "cart_id bigint, model string"),
            str(tmp_path),
            ["model"],
        )
    assert exported_df.collect() == [(1, "new")]
    assert [path.read_text() for path in tmp_path.glob("model=*/*.csv")] == [
        "cart_id\n1\n"
    ]


def test_drops_index_column_from_external_feature_csv(spark, tmp_path):
    (tmp_path / "features.csv").write_text(
        f',{FEATURE_HEADER}\r\n0,0417,9.5,6,toys,,3,"",1\r\n', newline=""
    )
    assert read_feature_csv(spark, str(tmp_path)).collect() == [
        ("0417", 9.5, 6, "toys", None, 3, "", 1)
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f"{FEATURE_HEADER}\nacme,9.5,6,toys,,3,,2\n", "must be 0 or 1"),
        (f"{FEATURE_HEADER}\nacme,9.5,6,toys,,3,,\n", "must be 0 or 1"),
        (f"{FEATURE_HEADER.replace('price,', '')}\nacme,6,toys,,3,,1\n", "lacks price"),
    ],
)
def test_rejects_invalid_feature_csv(spark, tmp_path, text, complaint):
    (tmp_path / "features.csv").write_text(text)
    with pytest.raises(InvalidInput, match=complaint):
        read_feature_csv(spark, str(tmp_path))
