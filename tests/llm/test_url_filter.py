"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cartcast.llm import url_filter
from cartcast.llm.queries import URL_RULES
from cartcast.schemas import InvalidInput
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, settings

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, action string"


def run_url_filter(spark, urls, rules, **options):
    result_df = url_filter.filter_urls(
        create_df(spark, enumerate(urls), PAGES_SCHEMA),
        create_df(spark, rules, RULES_SCHEMA),
        **options,
    )
    return [
        tuple(row)
        for row in result_df.orderBy("page_id")
        .select("host", "path", "rule", "verdict")
        .collect()
    ]


def test_nested_rules_give_expected_verdicts(spark):
    expected = {
        "https://WWW.Example.com/en/A?x=/y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "https://blog.example.com/en/1#top": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://www.example.com/EN/": ("www.example.com", "/EN/", "com/", "allow"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "x://planet/es/ a://net/es/": ("planet", "/es/ a://net/es/", None, "allow"),
        "://É.NET/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, expected, URL_RULES) == list(expected.values())


def test_random_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é", "x" * 300], k=rng.randint(1, 4))
        )
        return host, "/" + "".join(rng.choices("a/ \x00é", k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    pages = [generate_host_and_path() for _ in range(3000)]
    expected = []
    for host, path in pages:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                *(
                    (best_match[0] + best_match[1], best_match[2])
                    if best_match
                    else (None, "block")
                ),
            )
        )
    assert (
        run_url_filter(
            spark,
            [f"http://{host}{path}" for host, path in pages],
            rules,
            default="block",
        )
        == expected
    )


def test_handles_edge_case_rows_and_rules(spark):
    long_url = "http://a.org/" + "p" * 200_000
    pages_df = create_df(
        spark,
        [(1, "http://a.org"), (1, "http://a.org"), (None, long_url), (None, None)],
        PAGES_SCHEMA,
    )
    rules_df = create_df(
        spark,
        [("A.org", None, "block"), (None, "/", "block"), ("", "", "block")],
        RULES_SCHEMA,
    )
    result_df = url_filter.filter_urls(
        with_conflicting_columns(pages_df).withColumn("host", lit(1)), rules_df
    )
    assert sorted(
        result_df.select("page_id", "rule", "verdict").collect(), key=str
    ) == [
        *[(1, "a.org", "block")] * 2,
        (None, "a.org", "block"),
        (None, None, "allow"),
    ]


def test_uses_default_without_rules_and_rejects_unknown_action(spark):
    assert run_url_filter(spark, ["http://a/b"], []) == [("a", "/b", None, "allow")]
    with pytest.raises(InvalidInput):
        run_url_filter(spark, [], [("a", "/", "maybe")])


def test_hot_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr("id", "'com.example.' AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = url_filter.prefix_join(
            skewed_df, create_df(spark, [("com.", "outer")], "key string, value string")
        )
        partition_counts = (
            joined_df.filter(col("values") == lit(["outer"]))
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(count for _, count in partition_counts) == 20_000
        and max(count for _, count in partition_counts) < 7_000
    )
