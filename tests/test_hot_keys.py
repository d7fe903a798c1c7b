"""Test data skew: when one key holds a third of the rows, results stay correct and the key is split across tasks."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from cartcast.operators import encoding, joins, roc
from cartcast.operators.ranking import with_position
from cartcast.queries import (
    carts,
    carts_sql,
    customers,
    customers_sql,
    evaluation,
    features,
    features_sql,
    traffic,
)
from cartcast.storage import checkpoint
from tests.support import assert_same_table, plans_run, run_sql, settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing so small tables exercise the large-table code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, LARGE_DATA_CONF):
        yield


def get_max_partition_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, nothing_is_small, how
):
    facts_df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS user_id"
    )
    users_df = spark.range(0, 60_000, 2).selectExpr("id AS user_id", "-id AS score")
    joined_df = joins.lookup_join(facts_df, users_df, ["user_id"], how, spread_by="id")
    assert_same_table(
        joined_df, facts_df.join(users_df, "user_id", how).select(*joined_df.columns)
    )
    assert get_max_partition_share(joined_df) < 0.25


def test_salt_count_scales_with_key_frequency_on_large_cluster(spark):
    num_partitions = 2000
    facts_df = spark.range(0, 1_500_000, 1, 2).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS user_id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        hot_key_hashes = joins.find_hot_key_hashes(facts_df, ["user_id"])
    users_df = spark.range(-1, 600).selectExpr("id AS user_id")
    salt_counts = dict(
        users_df.select(
            "user_id",
            joins.salt_count({"user_id": "bigint"}, hot_key_hashes, num_partitions),
        ).collect()
    )
    assert salt_counts[-1] >= num_partitions
    assert all(16 <= salt_counts[user_id] <= 128 for user_id in range(500))
    assert all(salt_counts[user_id] == 1 for user_id in range(500, 600))
    assert sum(salt_counts.values()) <= 32 * num_partitions


def test_salted_join_matches_plain_join_with_varying_salt_counts(
    spark, nothing_is_small
):
    facts_df = spark.range(1, 30_000).selectExpr(
        "id", "floor(log2(id)) AS user_id", "string(id % 2) AS `odd name`"
    )
    users_df = spark.range(40).selectExpr(
        "id DIV 3 + 2 AS user_id", "string(id % 2) AS `odd name`", "-id AS score"
    )
    join_keys = ["user_id", "odd name"]
    joined_df = joins.salted_join(facts_df, users_df, join_keys, "left", spread_by="id")
    assert_same_table(
        joined_df, facts_df.join(users_df, join_keys, "left").select(*joined_df.columns)
    )


def test_salted_join_handles_narrower_dimension_key_type(spark, nothing_is_small):
    facts_df = spark.range(9000).selectExpr("id", "id % 3 AS user_id")
    users_df = spark.range(3).selectExpr("int(id) AS user_id")
    assert (
        joins.salted_join(
            facts_df, users_df, ["user_id"], "inner", spread_by="id"
        ).count()
        == 9000
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        joins.salted_join(
            spark.range(1), spark.range(1), ["id"], "full", spread_by="id"
        )


def test_can_broadcast_uses_measured_size_in_bytes(spark):
    assert joins.can_broadcast(spark.range(40).selectExpr("repeat('x', 1000) AS name"))
    assert not joins.can_broadcast(
        spark.range(40).selectExpr("repeat('x', 1000000) AS name")
    )
    assert not joins.can_broadcast(spark.range(10_000_000))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (carts.engaged_user_events, carts_sql.ENGAGED_USER_EVENTS),
        (carts.export_encoded_training_table, carts_sql.ENCODED_TRAINING_TABLE),
        (carts.null_policy_comparison, carts_sql.NULL_POLICY_DIFFERENCES),
        (carts.cart_labels_prior_rfm, carts_sql.CARTS_WITH_PRIOR_SEGMENT),
        (carts.refresh_cart_labels, carts_sql.REFRESHED_CART_LABELS),
        (customers.refresh_rfm_segments, customers_sql.REFRESHED_SEGMENTS),
        (customers.segment_top_brands, customers_sql.SEGMENT_TOP_BRANDS),
        (features.assemble_features, features_sql.DESIGN_MATRIX),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_without_broadcast(
    spark, sample_dir, nothing_is_small, query, sql
):
    assert_same_table(query(spark, sample_dir), run_sql(sql, sample_dir))


@pytest.mark.parametrize("broadcasts", [True, False])
def test_training_table_export_scans_event_log_twice(
    spark, sample_dir, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_is_small")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}), plans_run(
        spark
    ) as plans:
        carts.export_training_table(spark, sample_dir)
    assert len(re.findall(r"Location: .*shop_events", "".join(plans))) == 2


def test_skewed_session_with_tied_timestamps_is_numbered_across_partitions(
    spark, nothing_is_small
):
    events_df = spark.range(200_000).selectExpr(
        "'only' AS user_session", "id DIV 150000 AS event_time", "id"
    )
    numbered_df = with_position(
        events_df, "position", ["event_time", "id"], ["user_session"]
    )
    assert (
        numbered_df.filter("position != id + 1").isEmpty()
        and get_max_partition_share(numbered_df) < 0.33
    )


def test_label_encoding_shuffles_only_for_large_dictionaries(
    spark, nothing_is_small, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    df = spark.range(500).selectExpr("id", "id AS brand", "id % 7 AS weekday")
    dictionaries_df = checkpoint(
        encoding.build_label_dictionaries(df, ["brand", "weekday"])
    )
    encoded_df = encoding.apply_label_encoding(
        df, dictionaries_df, ["brand", "weekday"], "id"
    )
    assert sorted(re.findall(r"\w+Join", get_final_plan(encoded_df, capsys))) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]
    assert sorted(encoded_df.collect()) == df.collect()


def test_approx_roc_curve_is_unchanged_without_broadcast(spark, sample_dir, request):
    broadcast_result = evaluation.approx_roc_curve(spark, sample_dir).toArrow()
    request.getfixturevalue("nothing_is_small")
    assert_same_table(evaluation.approx_roc_curve(spark, sample_dir), broadcast_result)


def test_roc_curve_sorts_skewed_scores_across_partitions(spark, nothing_is_small):
    scores_df = spark.range(60_000).selectExpr(
        "'only' AS model",
        "if(id % 3 = 0, 0.5, 0.5 + id * 1e-15) AS score",
        "int(id % 2) AS is_purchased",
    )
    assert get_max_partition_share(roc.compute_roc_curve(scores_df, ["model"])) < 0.3


@pytest.mark.parametrize(
    "query",
    [evaluation.roc_curve, evaluation.model_performance, evaluation.max_f1_threshold],
)
def test_scores_are_scanned_once_without_single_partition_shuffle(
    spark, sample_dir, capsys, query
):
    plan = get_final_plan(query(spark, sample_dir), capsys)
    assert plan.count("FileScan") == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query", [carts.cart_labels, customers.session_orders, traffic.category_funnel]
)
def test_event_queries_use_filter_pushdown_partial_aggregation_and_one_shuffle(
    spark, sample_dir, capsys, query
):
    plan = get_final_plan(query(spark, sample_dir), capsys)
    assert plan.count("Exchange") == 1
    assert "partial_" in plan
    assert re.search(r"PushedFilters: \[\w", plan)
