"""Feature engineering for training and serving, plus train/test splits and folds.

A day is wet if rainfall exceeds ``threshold`` mm. Rows from ``holdout_start`` on form the test set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import DAY_KEY, LABEL, MODEL_INPUTS
from petrichor.defaults import HOLDOUT_START, RAIN_THRESHOLD_MM
from petrichor.operators.features import labelled_features, unlabelled_features
from petrichor.operators.folds import (
    expanding_folds,
    in_holdout,
    split_balance,
    split_name,
    yearly_folds,
)
from petrichor.plans.collection import (
    build_raw_for_features_since,
    build_raw_from_caches,
    build_recent_windows,
)
from petrichor.sources.payloads import decode
from petrichor.sources.stages import Stages
from petrichor.sources.tables import read_table
from petrichor.sources.workspace import output_folder


def features_from_caches(
    spark: SparkSession, data_dir: str, threshold: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Lazily build labelled features from the daily and hourly caches without writing output."""
    return labelled_features(
        build_raw_from_caches(spark, data_dir), threshold=threshold
    )


def holdout_features(
    spark: SparkSession,
    data_dir: str,
    threshold: float = RAIN_THRESHOLD_MM,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Return the test rows of ``features_from_caches`` without scanning older hourly history."""
    raw = build_raw_for_features_since(spark, data_dir, holdout_start)
    return labelled_features(raw, threshold=threshold).filter(in_holdout(holdout_start))


def training_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = RAIN_THRESHOLD_MM,
) -> DataFrame:
    """Build the labelled table of 38 model inputs and overwrite ``features`` with it."""
    stages = Stages(spark, output_folder(spark, output_dir, "training-features"))
    features = features_from_caches(spark, data_dir, threshold)
    return stages.write_table("features", features, float(threshold))


def serving_features(
    spark: SparkSession, data_dir: str, threshold: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Compute the 38 model inputs over the recent window of each forecast run."""
    decoded = decode(read_table(spark, data_dir, "forecast_payloads"))
    return unlabelled_features(build_recent_windows(decoded), threshold=threshold)


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    threshold: float = RAIN_THRESHOLD_MM,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Build the design matrix with the split, a feature array in model order, and the label."""
    split = split_name(holdout_start)
    feature_array = F.array(*MODEL_INPUTS)
    return features_from_caches(spark, data_dir, threshold).select(
        *DAY_KEY, split.alias("split"), feature_array.alias("features"), LABEL
    )


def class_balance(
    spark: SparkSession,
    data_dir: str,
    threshold: float = RAIN_THRESHOLD_MM,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Compute the row count and rain percentage per split, and the class weights for training."""
    return split_balance(
        features_from_caches(spark, data_dir, threshold), holdout_start
    )


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    threshold: float = RAIN_THRESHOLD_MM,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Return the yearly backtest folds with their sizes and class weights."""
    features = features_from_caches(spark, data_dir, threshold)
    return yearly_folds(features.filter(~in_holdout(holdout_start)))


def time_series_cv_folds(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the date ranges and sizes of the three cross-validation folds used for tuning."""
    return expanding_folds(
        features_from_caches(spark, data_dir).filter(~in_holdout(holdout_start))
    )
