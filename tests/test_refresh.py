"""Test keyed tables and the jobs that incrementally refresh them from the event feed."""

from functools import partial
from pathlib import Path

import pytest

from cartcast import storage
from cartcast.operators import joins
from cartcast.plans.refresh import (
    merge_event_feed,
    refresh_cart_labels,
    refresh_rfm_segments,
)
from cartcast.queries import FEED_END, carts_sql, customers_sql, events_sql
from cartcast.schemas import BIGINT, FEED_SCHEMA, STRING, InvalidInput, build_schema
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.tables import load_table, get_table_path
from tests.support import (
    Stopped,
    assert_same_table,
    make_event,
    create_events_df,
    create_df,
    plans_run,
    run_sql,
    settings,
    inject_failure_at_call,
)

NAMES_SCHEMA = build_schema(id=BIGINT, name=STRING)

REFRESH_CASES = {
    "labels": (refresh_cart_labels, carts_sql.REFRESHED_CART_LABELS),
    "segments": (
        partial(refresh_rfm_segments, as_of=FEED_END),
        customers_sql.REFRESHED_SEGMENTS,
    ),
}


def list_data_files(directory):
    return set(directory.glob("**/[0-9]*/**/*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "names"), NAMES_SCHEMA, ["id"], max_pending=3
    )


def test_merge_inserts_updates_and_deletes(spark, table):
    assert not table.exists() and table.read().isEmpty()
    table.replace(create_df(spark, [(1, "a"), (2, "b"), (3, "c")], NAMES_SCHEMA))
    snapshot_df = table.read()
    table.merge(
        create_df(spark, [(2, None), (3, "gone"), (4, "d")], NAMES_SCHEMA),
        delete_where="name = 'gone'",
    )
    assert sorted(table.read().collect()) == [(1, "a"), (2, None), (4, "d")]
    table.merge(
        create_df(spark, [(3, "back"), (4, "gone")], NAMES_SCHEMA),
        delete_where="name = 'gone'",
    )
    assert sorted(table.read().collect()) == [(1, "a"), (2, None), (3, "back")]
    assert sorted(snapshot_df.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_pending_merges_are_compacted_into_snapshot(spark, table):
    for i in range(1, 6):
        table.merge(create_df(spark, [(0, str(i)), (i, "new")], NAMES_SCHEMA))
    assert [folder.split("-")[-2] for folder in table.live_folders()] == [
        "snapshot",
        "changes",
    ]
    assert sorted(table.read().collect()) == [
        (0, "5"),
        *[(i, "new") for i in range(1, 6)],
    ]


def test_uncommitted_write_is_not_visible(spark, table, monkeypatch):
    table.replace(create_df(spark, [(1, "a")], NAMES_SCHEMA))
    inject_failure_at_call(monkeypatch, storage, "write_note", 1)
    with pytest.raises(Stopped):
        table.merge(create_df(spark, [(1, "half")], NAMES_SCHEMA))
    table.merge(create_df(spark, [(2, "b")], NAMES_SCHEMA))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_truncated_manifest_is_ignored(spark, table):
    for name in ("whole", "half"):
        table.merge(create_df(spark, [(1, name)], NAMES_SCHEMA))
    storage.write_note(spark, f"{table.path}/_live-0.json", '{"version": 2, "snap')
    assert table.read().collect() == [(1, "whole")]


def test_file_operations_per_merge_do_not_grow_with_table_history(
    spark, table, monkeypatch
):
    original_locate = storage._locate
    accessed_paths = []
    operation_counts = []
    monkeypatch.setattr(
        storage,
        "_locate",
        lambda spark, location: accessed_paths.append(location)
        or original_locate(spark, location),
    )
    for i in range(10):
        accessed_paths.clear()
        table.merge(create_df(spark, [(i, "new")], NAMES_SCHEMA))
        operation_counts.append(len(accessed_paths))
        assert not any("*" in location for location in accessed_paths)
    assert operation_counts[9] == operation_counts[2]


def test_retire_deletes_only_superseded_folders_written_by_same_instance(spark, table):
    KeyedTable(spark, table.path, NAMES_SCHEMA, ["id"]).replace(
        create_df(spark, [(1, "a")], NAMES_SCHEMA)
    )
    (previous_run_dir,) = table.live_folders()
    table.merge(create_df(spark, [(2, "b")], NAMES_SCHEMA))
    table.compact()
    table.retire()
    assert set(map(str, Path(table.path).glob("[0-9]*"))) == {
        previous_run_dir,
        *table.live_folders(),
    }
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_compaction_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NAMES_SCHEMA, ["id"], partition_by="name")
    table.replace(
        create_df(
            spark, [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None)], NAMES_SCHEMA
        )
    )
    table.merge(create_df(spark, [(2, "b")], NAMES_SCHEMA))
    files_before = list_data_files(tmp_path)
    table.compact()
    assert {path.parent.name for path in list_data_files(tmp_path) - files_before} == {
        "name=a",
        "name=b",
    }
    assert sorted(table.read().collect()) == [
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
        (5, None),
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 2, 100])
def test_compaction_shuffles_only_keys_to_find_replaced_rows(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 16 * broadcast_keys)
    schema = build_schema(NAMES_SCHEMA, payload=STRING)
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], partition_by="name")
    table.replace(
        create_df(
            spark,
            [
                (k, name, "old")
                for k, name in enumerate(["a", "a", "b", "c", None, None])
            ],
            schema,
        )
    )
    upserts = [(0, "b", "moved"), (2, "b", "new"), (4, "d", "moved"), (6, None, "new")]
    table.merge(
        create_df(spark, [*upserts, (3, "c", None)], schema),
        delete_where="payload IS NULL",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), plans_run(
        spark
    ) as plans:
        table.compact()
    assert sorted(table.read().collect()) == sorted(
        [*upserts, (1, "a", "old"), (5, None, "old")]
    )
    shuffles_by_key = [plan for plan in plans if "hashpartitioning(id#" in plan]
    assert any("payload#" in plan for plan in shuffles_by_key) == (broadcast_keys == 0)


def test_feed_merge_handles_out_of_order_duplicate_and_interrupted_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    log_path = get_table_path(awkward_dir, "shop_events")
    feed_df = load_table(spark, awkward_dir, "event_feed")
    newer_df = feed_df.filter("delivery_id >= 500")
    older_df = feed_df.filter("delivery_id < 500")
    inject_failure_at_call(monkeypatch, KeyedTable, "_commit", 3)
    with pytest.raises(Stopped):
        merge_event_feed(spark, log_path, [newer_df, older_df], str(tmp_path))
    merged_df = merge_event_feed(
        spark, log_path, [newer_df, older_df, older_df], str(tmp_path), compact=False
    )
    assert_same_table(merged_df, run_sql(events_sql.MERGED_EVENTS, awkward_dir))


def test_corrected_event_changes_partition_and_replay_writes_nothing(spark, tmp_path):
    create_events_df(spark, make_event(1, "view")).write.parquet(
        log_path := str(tmp_path / "log")
    )
    correction_df = create_df(
        spark, [make_event(1, "view", delivery_id=9, event_time=None)], FEED_SCHEMA
    )
    merged_df = merge_event_feed(spark, log_path, [correction_df], str(tmp_path))
    assert merged_df.select(
        "event_seq", "event_date", "last_delivery_id"
    ).collect() == [(1, None, 9)]
    assert not any("event_date=2019" in path for path in merged_df.inputFiles())
    files_before = list_data_files(tmp_path)
    merge_event_feed(spark, log_path, [correction_df], str(tmp_path))
    assert files_before and list_data_files(tmp_path) == files_before


def test_rejects_batch_with_mismatched_schema(spark, empty_dir, tmp_path):
    batch_df = (
        create_df(spark, [], FEED_SCHEMA)
        .drop("brand")
        .selectExpr("* EXCEPT (price)", "double(price) AS price")
    )
    with pytest.raises(
        InvalidInput,
        match="feed batch 1: column brand is missing; column price is double",
    ):
        merge_event_feed(
            spark, get_table_path(empty_dir, "shop_events"), [batch_df], str(tmp_path)
        )


@pytest.mark.parametrize("name", REFRESH_CASES)
def test_refresh_handles_out_of_order_batches_without_rescanning_event_log(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch, name
):
    refresh, expected_sql = REFRESH_CASES[name]
    log_path = get_table_path(awkward_dir, "shop_events")
    feed_df = load_table(spark, awkward_dir, "event_feed")
    refresh(spark, log_path, feed_df.filter("delivery_id % 2 = 0"), str(tmp_path))
    inject_failure_at_call(monkeypatch, KeyedTable, "merge", 2)
    with pytest.raises(Stopped):
        refresh(spark, log_path, feed_df.filter("delivery_id % 2 != 0"), str(tmp_path))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}), plans_run(
        spark
    ) as plans:
        refreshed_df = refresh(
            spark, log_path, feed_df.filter("delivery_id % 2 != 0"), str(tmp_path)
        )
        assert_same_table(refreshed_df, run_sql(expected_sql, awkward_dir))
    parquet_scans = "".join(plan for plan in plans if "Scan parquet" in plan)
    assert "event_feed" in parquet_scans and "shop_events" not in parquet_scans

    files_before = list_data_files(tmp_path)
    assert_same_table(
        refresh(spark, log_path, feed_df, str(tmp_path)),
        run_sql(expected_sql, awkward_dir),
    )
    with pytest.raises(FileExistsError, match="made from other data"):
        refresh(spark, get_table_path(empty_dir, "shop_events"), feed_df, str(tmp_path))
    assert list_data_files(tmp_path) == files_before
