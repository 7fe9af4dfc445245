"""Fit a calibration curve and voting weights for each model version from logged scores.

Both are small convex problems solved with Newton's method. Each iteration runs one aggregation that
computes the loss, gradient and Hessian for all versions; only these are collected to the driver.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.columns import LABEL, MEMBERS
from petrichor.functions import metrics
from petrichor.sources.workspace import materialize, create_local_df

# Probabilities are clipped to [margin, 1 - margin] before conversion to log-odds.
CALIBRATION_MARGIN = 0.001

_MAX_VERSIONS = 100_000
_MAX_ITERATIONS = 200
_LOSS_TOLERANCE = 1e-12
_MIN_STEP = 1e-6
_MIN_GAP = 1e-9

_POINT_SCHEMA = "model_version int, point array<double>"

StepFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray | None]


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit a logistic calibration curve to each model version's log-odds by minimising log loss.

    The fitted values are null if the classes are separable or one is missing, as no optimum exists.
    """
    low = F.lit(CALIBRATION_MARGIN)
    high = F.lit(1 - CALIBRATION_MARGIN)
    clipped = F.least(F.greatest("probability", low), high)
    log_odds = F.ln(clipped / (1 - clipped))
    df = materialize(scores.select("model_version", LABEL, log_odds.alias("x")))
    x, is_rain = F.col("x"), F.col(LABEL) == 1
    rain_x = F.when(is_rain, x)
    dry_x = F.when(~is_rain, x)
    summary = df.groupBy("model_version").agg(
        F.count("*").alias("n_rows"),
        F.avg(_logistic_loss(x)).alias("log_loss_before"),
        ((F.min(rain_x) < F.max(dry_x)) & (F.min(dry_x) < F.max(rain_x))).alias(
            "overlaps"
        ),
    )

    margin = F.col("point")[0] * x + F.col("point")[1]
    calibrated = 1 / (1 + F.exp(-margin))
    solutions = _minimise(
        df,
        summary.filter("overlaps"),
        start=(1.0, 0.0),
        loss=_logistic_loss(margin),
        directions=[x, F.lit(1.0)],
        slope=calibrated - F.col(LABEL),
        curvature=calibrated * (1 - calibrated),
        step=_unconstrained_step,
    )
    return summary.join(solutions, "model_version", "left").select(
        "model_version",
        "n_rows",
        F.col("point")[0].alias("slope"),
        F.col("point")[1].alias("intercept"),
        "log_loss_before",
        F.col("loss").alias("log_loss_after"),
    )


def fit_vote_weights(scores: DataFrame) -> DataFrame:
    """Fit non-negative member weights that sum to 1 and minimise log loss, per model version."""
    df = materialize(
        scores.select(
            "model_version",
            metrics.log_loss(F.col("probability")).alias("equal_loss"),
            *(metrics.likelihood(F.col(f"p_{name}")).alias(name) for name in MEMBERS),
        )
    )
    summary = df.groupBy("model_version").agg(
        F.count("*").alias("n_rows"), F.avg("equal_loss").alias("log_loss_equal")
    )
    likelihood = sum(
        F.col("point")[index] * F.col(name) for index, name in enumerate(MEMBERS)
    )
    inverse_likelihood = F.when(
        likelihood > metrics.MIN_LIKELIHOOD, 1 / likelihood
    ).otherwise(0.0)
    solutions = _minimise(
        df,
        summary,
        start=[1 / len(MEMBERS)] * len(MEMBERS),
        loss=-F.ln(F.greatest(likelihood, F.lit(metrics.MIN_LIKELIHOOD))),
        directions=[F.col(name) for name in MEMBERS],
        slope=-inverse_likelihood,
        curvature=inverse_likelihood * inverse_likelihood,
        step=_simplex_step,
    )
    return summary.join(solutions, "model_version").select(
        "model_version",
        "n_rows",
        *(
            F.col("point")[index].alias(f"w_{name}")
            for index, name in enumerate(MEMBERS)
        ),
        "log_loss_equal",
        F.col("loss").alias("log_loss_fitted"),
    )


def _logistic_loss(margin: Column) -> Column:
    wrong_class_margin = F.when(F.col(LABEL) == 1, -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def _minimise(
    df: DataFrame,
    versions: DataFrame,
    start: Sequence[float],
    loss: Column,
    directions: list[Column],
    slope: Column,
    curvature: Column,
    step: StepFunction,
) -> DataFrame:
    """Return the optimal parameters (``point``) and mean ``loss`` for each model version.

    A row's loss is a function of the dot product of ``point`` and ``directions``; ``slope`` and
    ``curvature`` are its first and second derivatives with respect to that product. ``step``
    returns the next point, or None on convergence. A step that increases the loss is halved.
    """
    spark = df.sparkSession
    terms = {"_loss": loss, "_slope": slope, "_curvature": curvature}
    agg_exprs = [
        F.avg("_loss"),
        F.array(*(F.avg(F.col("_slope") * a) for a in directions)),
        F.array(
            *(
                F.avg(F.col("_curvature") * a * b)
                for a in directions
                for b in directions
            )
        ),
    ]
    version_rows = versions.select("model_version").take(_MAX_VERSIONS + 1)
    if len(version_rows) > _MAX_VERSIONS:
        raise ValueError(
            f"More than {_MAX_VERSIONS:,} model versions cannot be fitted in one call"
        )
    pending = {version: np.array(start) for (version,) in version_rows}
    best: dict[int, tuple[np.ndarray, float]] = {}
    for _ in range(_MAX_ITERATIONS):
        if not pending:
            results = [(version, *solution) for version, solution in best.items()]
            return create_local_df(spark, results, f"{_POINT_SCHEMA}, loss double")
        joined = df.join(
            create_local_df(spark, pending.items(), _POINT_SCHEMA), "model_version"
        )
        evaluated = joined.withColumns(terms).groupBy("model_version").agg(*agg_exprs)
        for version, mean_loss, gradient, hessian in evaluated.collect():
            point = pending.pop(version)
            if version in best and mean_loss > best[version][1] + _LOSS_TOLERANCE:
                pending[version] = (point + best[version][0]) / 2
                continue
            best[version] = point, mean_loss
            next_point = step(
                point, np.array(gradient), np.reshape(hessian, (len(point), -1))
            )
            if next_point is not None:
                pending[version] = next_point
    raise ArithmeticError(
        f"The fit did not converge for the model versions {sorted(pending)}"
    )


def _unconstrained_step(
    point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray | None:
    newton_step = np.linalg.lstsq(hessian, -gradient)[0]
    step_norm = np.abs(newton_step).max()
    if step_norm < _MIN_STEP:
        return None
    # Damp the step: curvature is near zero far from the optimum, so a full step would overshoot.
    return point + newton_step * min(1, (1 + np.abs(point).max()) / step_norm)


def _simplex_step(
    point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray | None:
    """Step towards the quadratic model's minimum on the simplex, found by enumerating faces."""
    # By convexity, the Frank-Wolfe gap is an upper bound on any further reduction in loss.
    if gradient @ point - gradient.min() < _MIN_GAP:
        return None
    linear_term = gradient - hessian @ point
    candidates = []
    for face_size in range(1, len(point) + 1):
        for face in map(list, combinations(range(len(point)), face_size)):
            kkt_matrix = np.pad(hessian[np.ix_(face, face)], (0, 1), constant_values=1)
            kkt_matrix[-1, -1] = 0
            target = np.zeros_like(point)
            target[face] = np.linalg.lstsq(kkt_matrix, [*-linear_term[face], 1])[0][:-1]
            if target.min() >= 0 and target.sum() > 0:
                candidates.append(target / target.sum())
    target = min(
        candidates, key=lambda weights: weights @ (linear_term + hessian @ weights / 2)
    )
    # Stop short of the boundary to keep all weights positive, where the clipped loss is smooth.
    return target if target.min() > 0 else 0.999 * target + 0.001 * point
