"""Confusion matrix metrics for binary classifiers.

``compute_confusion_counts`` aggregates predictions into four counts per model. Every report in this module is
derived from those counts and preserves their grouping columns. Ratios with a zero denominator are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from cartcast.functions.statistics import (
    binomial_tail,
    clopper_pearson,
    mcnemar_p_value,
)
from cartcast.schemas import LABEL

# Confusion matrix cells as (predicted class, actual class), with class 1 as the positive class.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}

_TOTAL_SQL = "(tp + fp + fn + tn)"
_MAJORITY_CLASS_SHARE = f"greatest(tp + fn, fp + tn) / {_TOTAL_SQL}"
_MIN_P_VALUE = 1e-300


def is_valid_prediction() -> Column:
    """Check that the actual and predicted classes are both 0 or 1. Filters treat a null result as false."""
    return expr(f"{LABEL} IN (0, 1) AND predict IN (0, 1)")


def compute_confusion_counts(
    predictions: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for each group with valid predictions. Supports streaming input."""
    cell_counts = [
        expr(f"count_if(predict = {predicted} AND {LABEL} = {actual}) AS {cell}")
        for cell, (predicted, actual) in CONFUSION_CELLS.items()
    ]
    return (
        predictions.filter(is_valid_prediction())
        .groupBy(*group_by)
        .agg(*cell_counts)
        .filter(f"{_TOTAL_SQL} > 0")
    )


def compute_classification_metrics(counts: DataFrame, beta: float = 0.5) -> DataFrame:
    """Add accuracy, precision, recall and the support-weighted F-beta score."""
    beta_squared = float(beta) ** 2

    def weighted_fbeta_sql(tp: str, fn: str, fp: str) -> str:
        numerator = f"{1 + beta_squared}D * {tp}"
        return f"({tp} + {fn}) * coalesce(try_divide({numerator}, {numerator} + {beta_squared}D * {fn} + {fp}), 0)"

    return counts.selectExpr(
        "*",
        f"(tp + tn) / {_TOTAL_SQL} AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        f"({weighted_fbeta_sql('tp', 'fn', 'fp')} + {weighted_fbeta_sql('tn', 'fp', 'fn')}) / {_TOTAL_SQL} AS weighted_fbeta",
    )


def build_confusion_table(counts: DataFrame) -> DataFrame:
    """Return one row per cell with its count, a ``good`` or ``bad`` label, and its share of the actual class."""
    return _unpivot_cells(counts).selectExpr(
        *_get_group_columns(counts),
        "predicted AS prediction",
        "actual AS reference",
        "freq",
        "if(predicted = actual, 'good', 'bad') AS goodbad",
        "try_divide(freq, if(actual = 1, tp + fn, fp + tn)) AS prop",
    )


def compute_confusion_shares(counts: DataFrame) -> DataFrame:
    """Return one row per cell with its count and its share of the group's predictions."""
    return _unpivot_cells(counts).selectExpr(
        *_get_group_columns(counts),
        "actual",
        "predicted",
        "freq",
        f"freq / {_TOTAL_SQL} AS share",
    )


def compute_confusion_statistics(
    counts: DataFrame, positive_class: int = 0
) -> DataFrame:
    """Compute Cohen's kappa, sensitivity, specificity, predictive values and detection rates.

    The positive class defaults to 0 (abandoned cart).
    """
    if positive_class not in (0, 1):
        raise ValueError(f"the positive class must be 0 or 1, not {positive_class}")
    group_columns = _get_group_columns(counts)
    if positive_class == 0:
        counts = counts.selectExpr(
            *group_columns, "tn AS tp", "fn AS fp", "fp AS fn", "tp AS tn"
        )
    sensitivity = "try_divide(tp, tp + fn)"
    specificity = "try_divide(tn, tn + fp)"
    # Both terms are proportions scaled by n squared, which keeps kappa accurate under extreme class imbalance.
    agreement_above_chance = "2 * (double(tp) * tn - double(fp) * fn)"
    chance_disagreement = "double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn)"
    return counts.selectExpr(
        *group_columns,
        f"{_TOTAL_SQL} AS n",
        f"(tp + tn) / {_TOTAL_SQL} AS accuracy",
        f"{_MAJORITY_CLASS_SHARE} AS no_information_rate",
        f"try_divide({agreement_above_chance}, {chance_disagreement}) AS kappa",
        f"{sensitivity} AS sensitivity",
        f"{specificity} AS specificity",
        "try_divide(tp, tp + fp) AS ppv",
        "try_divide(tn, tn + fn) AS npv",
        f"(tp + fn) / {_TOTAL_SQL} AS prevalence",
        f"tp / {_TOTAL_SQL} AS detection_rate",
        f"(tp + fp) / {_TOTAL_SQL} AS detection_prevalence",
        f"({sensitivity} + {specificity}) / 2 AS balanced_accuracy",
    )


def compute_accuracy_significance(
    counts: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute the exact accuracy interval, a binomial test against the majority-class baseline, and McNemar's test."""
    n, correct = expr(_TOTAL_SQL), expr("tp + tn")
    lower, upper = clopper_pearson(correct, n, confidence)

    def flush_to_zero(p_value: Column) -> Column:
        return when(p_value < _MIN_P_VALUE, 0.0).otherwise(p_value)

    return counts.select(
        *_get_group_columns(counts),
        n.alias("n"),
        correct.alias("correct"),
        lower.alias("accuracy_lower"),
        upper.alias("accuracy_upper"),
        flush_to_zero(binomial_tail(correct, n, expr(_MAJORITY_CLASS_SHARE))).alias(
            "accuracy_p_value"
        ),
        flush_to_zero(mcnemar_p_value(col("fp"), col("fn"))).alias("mcnemar_p_value"),
    )


def _get_group_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in CONFUSION_CELLS]


def _unpivot_cells(counts: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{predicted}, {actual}, {cell}"
        for cell, (predicted, actual) in CONFUSION_CELLS.items()
    )
    return counts.selectExpr(
        "*", f"stack({len(CONFUSION_CELLS)}, {stack_args}) AS (predicted, actual, freq)"
    )
