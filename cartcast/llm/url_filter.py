"""URL filtering with host and path allow/block rules, using a sort-merge range join.

A reversed host such as ``com.example.`` is a prefix of all its subdomains, and keys that share a prefix form a
contiguous interval in sort order. URLs and rules are co-partitioned by key range and sorted together, then scanned
with a stack of the open nested intervals. One pass over hosts finds the rule hosts that match a URL, and one over
paths finds the longest matching rule for each. Nothing is broadcast, so the blocklist can be as large as the crawl.
"""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substring,
    translate,
    try_element_at,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from cartcast import storage
from cartcast.llm.tasks import ship_library
from cartcast.operators.ranking import with_count_at_most
from cartcast.schemas import InvalidInput
from cartcast.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_RANGES_PER_TASK = 4
_MAX_RANGES = 1 << 14
_SAMPLES_PER_RANGE = 16
_MAX_BOUNDARY_BYTES = 256


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Apply the rules to each ``url``. Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from
    there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and ``action``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. A null path matches every path, and a rule without a host matches nothing. The longest rule
    takes precedence, then the longer host, then ``block``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Duplicate rows are preserved, and other columns are ignored.
    """
    rules = _validate_rules(rules, default)
    by_host = pages.select("page_id", "url", _host_key(_url_host()).alias("key"))
    hosts_df = prefix_join(
        by_host,
        rules.select(_host_key(col("host")).alias("key"), col("host").alias("value")),
    )
    hosts_df = storage.stage_to_parquet(
        hosts_df.select(
            "page_id", "url", posexplode_outer("values").alias("nth", "above")
        ),
        "urls",
    )

    by_path = hosts_df.select(
        "page_id",
        "url",
        "nth",
        "above",
        _path_key(col("above"), _url_path()).alias("key"),
    )
    action_and_path = concat_ws(" ", "action", "path")
    path_rules = rules.select(
        _path_key(col("host"), col("path")).alias("key"), action_and_path.alias("value")
    )
    longest_match = split(try_element_at("values", lit(-1)), " ", 2)
    rule = concat("above", longest_match[1])
    candidate = struct(
        length(rule),
        length("above"),
        rule.alias("rule"),
        longest_match[0].alias("action"),
    )
    best_matches = (
        prefix_join(by_path, path_rules)
        .groupBy("page_id", "url")
        .agg(
            F.max(candidate).alias("fit"),
            count_if(coalesce("nth", lit(0)) == 0).alias("rows"),
        )
    )
    return best_matches.withColumn("row", explode(sequence(lit(1), "rows"))).select(
        "page_id",
        "url",
        _url_host().alias("host"),
        _url_path().alias("path"),
        "fit.rule",
        coalesce("fit.action", lit(default)).alias("verdict"),
    )


def prefix_join(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each row's ``key`` with ``values``: the ``value`` of every matching prefix ``key``, shortest first.

    Keys must not be null. Duplicate prefixes keep the maximum value. Each prefix is replicated to every key range
    that its interval overlaps, and rows that share a key are salted across ranges with a hash of their other columns.
    """
    ship_library(df.sparkSession)
    key = col("key").cast("binary")
    payload_cols = [name for name in df.columns if name != "key"]
    probes = df.select(key, struct(*payload_cols).alias("row"))
    truncated_key = substring("key", 1, _MAX_BOUNDARY_BYTES)
    probes = probes.withColumn(
        "position", concat(truncated_key, lit(b"\x00"), unhex(F.hex(xxhash64("row"))))
    )
    intervals = prefixes.groupBy(key.alias("key")).agg(
        F.max("value").cast("binary").alias("value")
    )
    intervals = intervals.withColumns(
        {"low": truncated_key, "high": concat(truncated_key, lit(b"\xff"))}
    )

    boundaries = _range_boundaries(probes)
    probes = _with_range(probes, "range", "position", boundaries).select(
        "range", "key", "row"
    )
    intervals = _with_range(
        _with_range(intervals, "first", "low", boundaries), "last", "high", boundaries
    )
    intervals = intervals.select(
        explode(sequence("first", "last")).alias("range"), "key", "value"
    )
    combined_df = probes.unionByName(intervals, allowMissingColumns=True)
    sorted_df = combined_df.repartition("range").sortWithinPartitions(
        "range", "key", col("row").isNotNull()
    )
    schema = StructType(
        [sorted_df.schema["row"], StructField("values", ArrayType(BinaryType()))]
    )
    return sorted_df.mapInArrow(_match_sorted_prefixes, schema).select(
        "row.*", col("values").cast("array<string>")
    )


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match rows to prefixes in one sorted partition. The stack holds the prefixes whose interval is still open."""
    stack, current_range = [], None
    for batch in batches:
        probe_mask = batch["row"].is_valid()
        matches = []
        columns = (batch["range"], batch["key"], batch["value"], probe_mask)
        for key_range, key, value, is_probe in zip(
            *(column.to_pylist() for column in columns)
        ):
            if key_range != current_range:
                stack, current_range = [], key_range
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_probe:
                matches.append([value for _, value in stack])
            else:
                stack.append((key, value))
        yield pa.record_batch(
            {
                "row": batch["row"].filter(probe_mask),
                "values": pa.array(matches, pa.list_(pa.binary())),
            }
        )


def _range_boundaries(probes: DataFrame) -> list[bytes]:
    """Pick balanced range boundaries from a bounded sample. They affect only partitioning, never the result."""
    n_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(probes.sparkSession), _MAX_RANGES
    )
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(1, probes.count()))
    samples = sorted(
        bytes(position)
        for (position,) in probes.select("position").sample(fraction, seed=0).collect()
    )
    return sorted(set(samples[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _with_range(
    df: DataFrame, output_col: str, key_col: str, boundaries: list[bytes]
) -> DataFrame:
    literal = expr(
        f"CAST(array({', '.join(f'X{boundary.hex()!r}' for boundary in boundaries)}) AS array<binary>)"
    )
    return with_count_at_most(
        df.withColumn("boundaries", literal),
        output_col,
        "boundaries",
        key_col,
        len(boundaries),
    )


def _validate_rules(rules: DataFrame, default: str) -> DataFrame:
    invalid_rules = rules.filter(
        ~coalesce(col("action").isin(ALLOW, BLOCK), lit(False))
    )
    if default not in (ALLOW, BLOCK) or not invalid_rules.isEmpty():
        raise InvalidInput(
            f"URL rules: every action, and the default, must be {ALLOW} or {BLOCK}"
        )
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    return rules.filter(host != "").select(
        host.alias("host"), path.alias("path"), "action"
    )


def _url_host() -> Column:
    return _lower_ascii(coalesce(regexp_extract("url", _URL_PATTERN, 1), lit("")))


def _url_path() -> Column:
    return coalesce(regexp_extract("url", _URL_PATTERN, 2), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Reverse the host's labels. The trailing dot prevents ``example.com`` from matching ``example-shop.com``."""
    return concat(array_join(reverse(split(host, "[.]")), "."), lit("."))


def _path_key(rule_host: Column, path: Column) -> Column:
    """Build a join key from host and path. Hosts never contain the ``#`` separator, so keys cannot match across hosts."""
    return concat(_host_key(coalesce(rule_host, lit(""))), lit("#"), path)
