"""Ratios, exact rounding, array literals and seeded hashing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, lit, pmod, split, when, xxhash64


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return expr(f"try_divide(100D * {numerator}, {denominator})")


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two integer-valued decimals and round to the nearest integer, with ties to even.

    Rounding is based on the remainder, because an already rounded quotient can falsely appear to be
    a tie. The denominator must be positive or null.
    """
    remainder = pmod(numerator, denominator)
    floor_quotient = (numerator - remainder) / denominator
    midpoint_diff = remainder * 2 - denominator
    return floor_quotient + when(midpoint_diff > 0, 1).when(
        midpoint_diff < 0, 0
    ).otherwise(pmod(floor_quotient, 2))


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from a single string to avoid one JVM call per element."""
    serialized = ",".join(map(repr, values))
    return (split(lit(serialized), ",") if serialized else array()).cast(
        "array<double>"
    )


def seeded_hash(key_col: str, namespace: str, seed: int) -> Column:
    """Return a uniform 64-bit hash of the row key that is stable across repartitioning and task retries.

    Different namespaces give independent values, even with the same seed. The hash is a bijection on
    64-bit integers, so distinct integer keys never collide.
    """
    return xxhash64(lit(f"{namespace}:{seed}"), key_col)
