"""Classification metric formulas over confusion-matrix counts.

All ratios are 0 when their denominator is 0, as is usual for precision,
recall and F1 of a class that is never predicted or never present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def predicted_class(prob_attack: Column, prob_normal: Column) -> Column:
    """1 when the attack probability is strictly larger, else 0 (ties give 0)."""
    return F.when(prob_attack.isNull(), F.lit(None)).otherwise(
        F.when(prob_attack > prob_normal, F.lit(1)).otherwise(F.lit(0))
    ).cast("tinyint")


def precision(tp: Column, fp: Column) -> Column:
    return safe_ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return safe_ratio(tp, tp + fn)


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_ratio(2 * tp, 2 * tp + fp + fn)


def accuracy(tp: Column, tn: Column, total: Column) -> Column:
    return safe_ratio(tp + tn, total)


def confusion_counts(label: Column, prediction: Column, positive: int = 1) -> list[Column]:
    """Aggregate expressions tn, fp, fn, tp for a binary label and prediction."""
    pos = label == F.lit(positive)
    pred = prediction == F.lit(positive)
    return [
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    ]
