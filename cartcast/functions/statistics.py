"""Exact binomial tests and confidence intervals, using the Commons Math special functions bundled with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    java_method,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"

# Enough bisections of [0, 1] to reach full double precision for bounds as small as 1e-14.
_BISECTION_ITERATIONS = 100


def binomial_tail(successes: Column, trials: Column, probability: Column) -> Column:
    """Return ``P(X >= successes)`` for ``X ~ Binomial(trials, probability)``."""
    return (
        when(successes <= 0, 1.0)
        .when(successes > trials, 0.0)
        .otherwise(
            _call_special_function(
                "Beta",
                "regularizedBeta",
                probability,
                successes,
                trials - successes + 1,
            )
        )
    )


def clopper_pearson(
    successes: Column, trials: Column, confidence: float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the exact two-sided confidence interval for a binomial proportion."""
    tail_prob = (1 - confidence) / 2
    lower = when(successes == 0, 0.0).otherwise(
        _invert_binomial_tail(successes, trials, tail_prob)
    )
    upper = when(successes == trials, 1.0).otherwise(
        _invert_binomial_tail(successes + 1, trials, 1 - tail_prob)
    )
    return lower, upper


def mcnemar_p_value(errors_a: Column, errors_b: Column) -> Column:
    """Return the continuity-corrected McNemar p-value for the hypothesis that two error types are equally likely.

    The result is 1 if the counts are equal, or null if both are zero.
    """
    corrected_diff = greatest(F.abs(errors_a - errors_b) - 1, lit(0))
    chi_squared = try_divide(F.pow(corrected_diff, 2), errors_a + errors_b)
    return when(
        chi_squared.isNotNull(),
        _call_special_function("Erf", "erfc", sqrt(chi_squared / 2)),
    )


def _invert_binomial_tail(
    successes: Column, trials: Column, tail_prob: float
) -> Column:
    """Invert ``binomial_tail`` by bisection, since it increases monotonically with the success probability."""

    def bisect_step(low: Column, iteration: Column) -> Column:
        midpoint = low + F.pow(0.5, iteration)
        return when(
            binomial_tail(successes, trials, midpoint) <= tail_prob, midpoint
        ).otherwise(low)

    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(0.0), bisect_step
    )


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return java_method(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *double_args
    ).cast("double")
