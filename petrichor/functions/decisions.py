"""Derive the ensemble prediction and the published rain decision from member probabilities."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from petrichor.columns import MEMBER_PROBABILITIES


def mean_probability(member_cols: Sequence[str] = MEMBER_PROBABILITIES) -> Column:
    """Return the unweighted mean of member probabilities, or null unless all are in [0, 1]."""
    probabilities = [F.col(name) for name in member_cols]
    all_valid = reduce(
        operator.and_, (probability.between(0, 1) for probability in probabilities)
    )
    return F.when(all_valid, reduce(operator.add, probabilities) / len(probabilities))


def predicted_class(probability: Column) -> Column:
    """Return the predicted class used in evaluation; exactly 0.5 maps to class 0."""
    return (probability > 0.5).cast("int")


def is_rain_forecast(probability: Column) -> Column:
    """Return the published rain decision; exactly 0.5 counts as rain."""
    return probability >= 0.5


def to_percentage(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded half to even to one decimal place."""
    return F.bround(probability * 100, 1)
