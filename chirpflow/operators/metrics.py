"""Loss, accuracy and error counts of scored records, as aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = 1e-7


def clipped_log_loss(prob, label):
    """Binary cross-entropy with the probability clipped to [1e-7, 1 - 1e-7]."""
    q = F.least(F.greatest(prob, F.lit(EPSILON)), F.lit(1 - EPSILON))
    return -(label * F.log(q) + (F.lit(1.0) - label) * F.log(F.lit(1.0) - q))


def predicted(prob):
    """1.0 at or above 0.5, else 0.0; NaN counts as 0."""
    return F.when(~F.isnan(prob) & (prob >= 0.5), F.lit(1.0)).otherwise(F.lit(0.0))


def log_loss_and_accuracy(df: DataFrame, prob: str = "probability", label: str = "label") -> DataFrame:
    """``rows``, ``eval_loss`` and ``eval_accuracy``; null metrics when empty."""
    p, y = F.col(prob), F.col(label)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(clipped_log_loss(p, y)).alias("eval_loss"),
        F.avg((predicted(p) == y).cast("double")).alias("eval_accuracy"),
    )


def is_wrong(prob, label):
    """Thresholded score disagrees with ``label != 0`` (so 0.5 is positive)."""
    return (~F.isnan(prob) & (prob >= 0.5)) != (label != 0)


def misclassified(df: DataFrame, prob: str = "probability", label: str = "label") -> DataFrame:
    return df.where(is_wrong(F.col(prob), F.col(label)))


def error_summary(df: DataFrame, prob: str = "probability", label: str = "label") -> DataFrame:
    """Wrong, total and their ratio as a fraction; null ratio when empty."""
    wrong = F.count_if(is_wrong(F.col(prob), F.col(label)))
    total = F.count(F.lit(1))
    return df.agg(wrong.alias("wrong"), total.alias("total")).select(
        "wrong", "total", F.when(F.col("total") > 0, F.col("wrong") / F.col("total")).alias("error_rate")
    )
