"""Feature drift between training data, the holdout set and live forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import DAILY_MEASURES, DAY_KEY, LABEL, MODEL_INPUTS, RUN_KEY
from petrichor.defaults import RECENT_DAYS_AFTER
from petrichor.functions.metrics import correlation, population_stddev
from petrichor.functions.weather import wrap_angle_difference
from petrichor.operators.folds import in_holdout
from petrichor.operators.reshape import complete_groups, stack_rows
from petrichor.plans.features import features_from_caches, serving_features
from petrichor.sources.payloads import (
    DAILY,
    get_latest_entries,
    decode,
    filter_by_resolution,
)
from petrichor.sources.tables import read_current_daily, read_table


def provider_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider's forecast error against later observations, by lead day and measure."""
    responses = filter_by_resolution(
        read_table(spark, data_dir, "forecast_payloads"), DAILY
    )
    forecasts = (
        get_latest_entries(decode(responses), DAILY, RUN_KEY)
        .withColumn("lead_days", F.datediff("obs_date", "issue_date"))
        .filter(F.col("lead_days").between(0, RECENT_DAYS_AFTER))
    )
    observations = read_current_daily(spark, data_dir)
    errors = {
        name: F.expr(f"forecast.{name} - observed.{name}") for name in DAILY_MEASURES
    }
    errors["wind_direction_10m_dominant"] = wrap_angle_difference(
        errors["wind_direction_10m_dominant"]
    )
    error = F.col("error")
    return (
        forecasts.alias("forecast")
        .join(observations.alias("observed"), list(DAY_KEY))
        .select(
            "lead_days",
            stack_rows("measure", {name: {"error": e} for name, e in errors.items()}),
        )
        .filter(error.isNotNull())
        .groupBy("lead_days", "measure")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature skew (serving minus training) over past days present in both datasets."""
    serving_df = serving_features(spark, data_dir).filter(
        F.col("obs_date") < F.col("issue_date")
    )
    training_df = features_from_caches(spark, data_dir)
    skew_stats = (
        serving_df.alias("served")
        .join(training_df.alias("trained"), list(DAY_KEY))
        .selectExpr(
            *(f"served.{name} - trained.{name} AS {name}" for name in MODEL_INPUTS)
        )
        .unpivot([], list(MODEL_INPUTS), "feature", "difference")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("difference").alias("mean_difference"),
            F.avg(F.abs("difference")).alias("mean_abs_difference"),
            F.max(F.abs("difference")).alias("max_abs_difference"),
        )
    )
    return complete_groups(skew_stats, [], "feature", MODEL_INPUTS).fillna(
        {"n_pairs": 0}
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's distribution, label correlation and train-to-holdout drift."""
    is_test, value = F.col("is_test"), F.col("value")
    x_train = F.when(~is_test, value)
    x_test = F.when(is_test, value)
    y_train = F.when(~is_test, F.col(LABEL))
    feature_stats = (
        features_from_caches(spark, data_dir)
        .withColumn("is_test", in_holdout())
        .unpivot(["is_test", LABEL], list(MODEL_INPUTS), "feature", "value")
        .groupBy("feature")
        .agg(
            F.avg(x_train).alias("train_mean"),
            population_stddev(x_train).alias("train_std"),
            F.avg(x_test).alias("test_mean"),
            population_stddev(x_test).alias("test_std"),
            F.try_divide(
                F.avg(x_test) - F.avg(x_train), population_stddev(x_train)
            ).alias("mean_shift"),
            correlation(x_train, y_train).alias("label_correlation"),
        )
    )
    return complete_groups(feature_stats, [], "feature", MODEL_INPUTS)
