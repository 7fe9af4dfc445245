"""Binary classification metrics, with rain as the positive class.

``confusion_counts`` aggregates rows into the columns ``tp``, ``fp``, ``fn`` and ``tn``. The ratio
metrics read those columns, so counts can be rolled up before any ratio is computed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from petrichor.columns import LABEL

# Confusion matrix cell -> (actual class, predicted class).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Lower bound on the probability of the actual class, to keep log loss finite.
MIN_LIKELIHOOD = 1e-15


def confusion_counts(
    label_col: str = LABEL, prediction_col: str = "predicted"
) -> list[Column]:
    """Aggregate two 0/1 columns into the four confusion counts, ignoring rows with a null."""
    return [
        F.count_if(
            (F.col(label_col) == actual) & (F.col(prediction_col) == predicted)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def accuracy_agg() -> Column:
    """Aggregate row-level predictions into accuracy; null for empty input."""
    return F.avg((F.col("predicted") == F.col(LABEL)).cast("int"))


def sum_confusion_counts() -> list[Column]:
    """Sum each of the four pre-aggregated confusion counts."""
    return [F.coalesce(F.sum(cell), F.lit(0)).alias(cell) for cell in CONFUSION_CELLS]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total_count() -> Column:
    """Return the total row count of the confusion matrix."""
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def actual_positive_count() -> Column:
    """Return the number of rows with a positive (rain) label."""
    return F.col("tp") + F.col("fn")


def accuracy() -> Column:
    """Compute accuracy from the confusion counts; null if the total count is 0."""
    return F.try_divide(F.col("tp") + F.col("tn"), total_count())


def precision(tp_col: str = "tp", fp_col: str = "fp") -> Column:
    """Compute precision for one class; 0 if the class was never predicted."""
    return ratio_or_zero(F.col(tp_col), F.col(tp_col) + F.col(fp_col))


def recall(tp_col: str = "tp", fn_col: str = "fn") -> Column:
    """Compute recall for one class; 0 if the class never occurred."""
    return ratio_or_zero(F.col(tp_col), F.col(tp_col) + F.col(fn_col))


def f1(tp_col: str = "tp") -> Column:
    """Compute F1 for one class (rain by default); 0 if it neither occurred nor was predicted."""
    return ratio_or_zero(
        2 * F.col(tp_col), 2 * F.col(tp_col) + F.col("fp") + F.col("fn")
    )


def population_stddev(x: Column) -> Column:
    """Compute the population stddev; exactly 0 for a constant, where Spark can return 1e-17."""
    return F.when(F.min(x) == F.max(x), 0.0).otherwise(F.stddev_pop(x))


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson correlation as an aggregate; null for a constant, where ``corr`` fails."""
    return F.try_divide(F.covar_pop(x, y), population_stddev(x) * population_stddev(y))


def likelihood(probability: Column, label_col: str = LABEL) -> Column:
    """Return the probability assigned to the actual class."""
    return F.when(F.col(label_col) == 1, probability).otherwise(1 - probability)


def log_loss(probability: Column, label_col: str = LABEL) -> Column:
    """Compute the per-row log loss using the natural logarithm."""
    return -F.ln(F.greatest(likelihood(probability, label_col), F.lit(MIN_LIKELIHOOD)))


def squared_error(probability: Column, label_col: str = LABEL) -> Column:
    """Compute the per-row squared error, whose mean is the Brier score."""
    error = probability - F.col(label_col)
    return error * error
