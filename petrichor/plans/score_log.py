"""Evaluation reports on the logged predictions of each model version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import LABEL, MEMBER_PROBABILITIES, MEMBERS, SCORE_KEY
from petrichor.functions import metrics
from petrichor.functions.decisions import (
    is_rain_forecast,
    mean_probability,
    to_percentage,
    predicted_class,
)
from petrichor.models.recalibration import fit_calibration, fit_vote_weights
from petrichor.operators import reports
from petrichor.operators.reshape import stack_rows
from petrichor.operators.versions import deduplicate_latest
from petrichor.sources.tables import read_table

_BY_VERSION = ("model_version",)


def with_vote(scores_df: DataFrame) -> DataFrame:
    """Add the ensemble's ``probability`` and ``predicted`` class to logged member probabilities."""
    return scores_df.withColumn("probability", mean_probability()).withColumn(
        "predicted", predicted_class(F.col("probability"))
    )


def filter_verifiable(scores_df: DataFrame) -> DataFrame:
    """Return the scores that have a valid ensemble probability and a known label."""
    return with_vote(scores_df).filter(
        F.col("probability").isNotNull() & F.col(LABEL).isin(0, 1)
    )


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction's mean probability, class and published decision."""
    probability = F.col("probability")
    return with_vote(_read_latest_scores(spark, data_dir)).select(
        *SCORE_KEY,
        "probability",
        "predicted",
        is_rain_forecast(probability).alias("rain_tomorrow"),
        to_percentage(probability).alias("rain_probability_pct"),
    )


def station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and rain-class F1 per model version and station."""
    keys = (*_BY_VERSION, "station_id")
    return (
        _read_verifiable_scores(spark, data_dir)
        .groupBy(*keys)
        .agg(*metrics.confusion_counts())
        .select(
            *keys,
            metrics.total_count().alias("n_rows"),
            metrics.actual_positive_count().alias("n_rain"),
            metrics.accuracy().alias("accuracy"),
            metrics.f1().alias("f1"),
        )
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model version and class, with averages."""
    return reports.class_report(_read_verifiable_scores(spark, data_dir), _BY_VERSION)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual versus predicted classes per model version, including zero-count cells."""
    return reports.confusion_cells(
        _read_verifiable_scores(spark, data_dir), _BY_VERSION
    ).drop("outcome")


def monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model version and calendar month of the base date."""
    return reports.accuracy_by_month(
        _read_verifiable_scores(spark, data_dir), "base_date", _BY_VERSION
    )


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version at every rain decision threshold from 1% to 99%."""
    return reports.threshold_sweep(
        _read_verifiable_scores(spark, data_dir), _BY_VERSION
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's predicted probabilities with the observed rain frequency."""
    return reports.reliability(_read_verifiable_scores(spark, data_dir), _BY_VERSION)


def member_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ensemble with its members on accuracy, F1, Brier score, log loss and ROC AUC."""
    scorers = dict(zip(MEMBERS, MEMBER_PROBABILITIES), vote="probability")
    cols_by_scorer = {
        name: {"probability": F.col(column)} for name, column in scorers.items()
    }
    keys = [*_BY_VERSION, "scorer"]
    probability = F.col("probability")
    predictions_df = (
        _read_verifiable_scores(spark, data_dir)
        .select(*_BY_VERSION, LABEL, stack_rows("scorer", cols_by_scorer))
        .withColumn("predicted", predicted_class(probability))
    )
    metrics_df = predictions_df.groupBy(*keys).agg(
        *metrics.confusion_counts(),
        F.avg(metrics.squared_error(probability)).alias("brier"),
        F.avg(metrics.log_loss(probability)).alias("log_loss"),
    )
    return metrics_df.join(reports.roc_area(predictions_df, keys), keys).select(
        *keys,
        metrics.total_count().alias("n_rows"),
        metrics.accuracy().alias("accuracy"),
        metrics.f1().alias("f1"),
        "brier",
        "log_loss",
        "roc_auc",
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration per model version to correct the bias towards rain from class weighting."""
    return fit_calibration(_read_verifiable_scores(spark, data_dir))


def vote_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ensemble member weights that perform best on each model version's logged scores."""
    return fit_vote_weights(_read_verifiable_scores(spark, data_dir))


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest score per prediction, which supersedes earlier ones even if it is invalid."""
    return deduplicate_latest(
        read_table(spark, data_dir, "member_scores"), SCORE_KEY, ("scored_at",)
    )


def _read_verifiable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_verifiable(_read_latest_scores(spark, data_dir))
