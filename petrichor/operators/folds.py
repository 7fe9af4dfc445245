"""Chronological train/test splits of a feature table, and class weights for the training sets.

Rows are first aggregated to counts per year or date. The unpartitioned windows below run only on
those aggregates, so their size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrichor.columns import LABEL
from petrichor.defaults import HOLDOUT_START
from petrichor.operators.reshape import complete_groups
from petrichor.operators.series import before, unbounded_window

# The backtest trains on at least this many years, and skips test years with fewer rows than this.
MIN_TRAINING_YEARS = 5
MIN_TEST_ROWS = 30

TUNING_FOLDS = 3


def in_holdout(holdout_start: date = HOLDOUT_START) -> Column:
    """Check whether a feature row belongs to the holdout set."""
    return F.col("obs_date") >= F.lit(holdout_start)


def split_name(holdout_start: date = HOLDOUT_START) -> Column:
    """Return 'test' for holdout rows and 'train' otherwise."""
    return F.when(in_holdout(holdout_start), "test").otherwise("train")


def class_counts() -> list[Column]:
    """Return the ``n_rows`` and ``n_rain`` aggregates used to compute class weights."""
    return [F.count("*").alias("n_rows"), F.count_if(F.col(LABEL) == 1).alias("n_rain")]


def positive_weight(n_rows: Column, n_rain: Column) -> Column:
    """Return the positive class weight that balances rain rows against dry rows of weight 1."""
    return (n_rows - n_rain) / F.greatest(n_rain, F.lit(1))


def class_weight(rain_weight: float, dry_weight: float = 1.0) -> Column:
    """Return each row's sample weight based on its label."""
    return F.when(F.col(LABEL) == 1, rain_weight).otherwise(dry_weight)


def split_balance(
    features_df: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return each split's size and rain percentage, plus class weights for the training split."""
    counts_df = features_df.groupBy(split_name(holdout_start).alias("split")).agg(
        *class_counts()
    )
    n_rows, n_rain = F.col("n_rows"), F.col("n_rain")
    weights = {
        "positive_weight": positive_weight(n_rows, n_rain),
        "balanced_weight_dry": F.try_divide(n_rows, 2 * (n_rows - n_rain)),
        "balanced_weight_rain": F.try_divide(n_rows, 2 * n_rain),
    }
    is_train = F.col("split") == "train"
    return (
        complete_groups(counts_df, [], "split", ("train", "test"))
        .fillna(0)
        .withColumn("rain_pct", F.try_divide(100 * n_rain, n_rows))
        .withColumns(
            {name: F.when(is_train, weight) for name, weight in weights.items()}
        )
    )


def yearly_folds(train_df: DataFrame) -> DataFrame:
    """Build backtest folds that test each year in the later half and train on all prior years."""
    window = Window.orderBy("test_year")
    midpoint = F.floor(F.count("*").over(unbounded_window(window)) / 2)
    initial_train_years = F.greatest(F.lit(MIN_TRAINING_YEARS), midpoint)
    n_train = F.sum("n_rows").over(before(window))
    return (
        train_df.groupBy(F.year("obs_date").alias("test_year"))
        .agg(*class_counts())
        .select(
            "test_year",
            n_train.alias("n_train"),
            F.col("n_rows").alias("n_test"),
            positive_weight(n_train, F.sum("n_rain").over(before(window))).alias(
                "positive_weight"
            ),
            (F.row_number().over(window) > initial_train_years).alias("_late_enough"),
        )
        .filter(F.col("_late_enough") & (F.col("n_test") >= MIN_TEST_ROWS))
        .drop("_late_enough")
    )


def expanding_folds(train_df: DataFrame, n_folds: int = TUNING_FOLDS) -> DataFrame:
    """Build expanding-window folds for tuning.

    The test sets split the most recent dates equally, and each fold trains on all earlier dates.
    """
    window = Window.orderBy("obs_date")
    fold_size = F.col("width")
    # Count dates from the end so that the division remainder goes to the first training set.
    dates_after_fold = (n_folds - 1 - F.col("fold")) * fold_size
    is_train = F.col("dates_after") >= dates_after_fold + fold_size
    is_test = (F.col("dates_after") >= dates_after_fold) & ~is_train
    obs_date = F.col("obs_date")
    return (
        train_df.groupBy("obs_date")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("n_dates", F.count("*").over(unbounded_window(window)))
        .withColumn("dates_after", F.col("n_dates") - F.row_number().over(window))
        .withColumn("width", F.floor(F.col("n_dates") / (n_folds + 1)))
        .filter(fold_size > 0)
        .withColumn("fold", F.explode(F.lit(list(range(n_folds)))))
        .groupBy("fold")
        .agg(
            F.min(F.when(is_train, obs_date)).alias("train_start"),
            F.max(F.when(is_train, obs_date)).alias("train_end"),
            F.min(F.when(is_test, obs_date)).alias("test_start"),
            F.max(F.when(is_test, obs_date)).alias("test_end"),
            F.sum(F.when(is_train, F.col("n_rows"))).alias("n_train"),
            F.sum(F.when(is_test, F.col("n_rows"))).alias("n_test"),
        )
    )
