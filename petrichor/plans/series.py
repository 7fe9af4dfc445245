"""Individual steps of the feature job, run on unfilled observations for inspection and reuse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import (
    DAILY_MEASURES,
    DAY_KEY,
    HOURLY_MEASURES,
    LABEL,
    STATION_KEY,
)
from petrichor.functions.weather import is_wet
from petrichor.operators.features import (
    lag_and_trend_inputs,
    next_row_rain_label,
    rolling_inputs,
    single_row_inputs,
)
from petrichor.operators.interpolation import fill_gaps, fill_gaps_by_day
from petrichor.operators.series import (
    forward_fill,
    series_window,
    running_count,
    streak_length,
)
from petrichor.sources.tables import read_current_daily, read_current_hourly


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in the daily measures and count the filled values per row."""
    daily_df = read_current_daily(spark, data_dir).drop("fetched_at")
    return fill_gaps(daily_df, STATION_KEY, "obs_date", DAILY_MEASURES)


def interpolate_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in the hourly measures, including gaps that span midnight."""
    hourly_df = read_current_hourly(spark, data_dir).drop("fetched_at")
    return fill_gaps_by_day(hourly_df, STATION_KEY, "obs_time", HOURLY_MEASURES)


def lag_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precipitation and temperature lags, and wind and pressure trends."""
    feature_cols = lag_and_trend_inputs(series_window())
    return (
        read_current_daily(spark, data_dir)
        .withColumns(feature_cols)
        .select(*DAY_KEY, *feature_cols)
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precipitation sums and temperature and humidity means over trailing windows."""
    feature_cols = rolling_inputs(series_window())
    return (
        read_current_daily(spark, data_dir)
        .withColumns(feature_cols)
        .select(*DAY_KEY, *feature_cols)
    )


def season_and_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar, seasonality and dew point features."""
    feature_cols = single_row_inputs()
    return (
        read_current_daily(spark, data_dir)
        .withColumns(feature_cols)
        .select(*DAY_KEY, *feature_cols)
    )


def rain_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streak of consecutive wet days as of the previous day.

    The result also includes the wet flag, its running count, and that count at the last dry day.
    """
    window = series_window()
    is_wet_day = is_wet(F.col("precipitation_sum"))
    count_at_last_dry = forward_fill(F.col("wet_days_so_far"), ~is_wet_day, window)
    count_cols = {
        "row_no": F.row_number().over(window),
        "wet_days_so_far": running_count(is_wet_day, window).cast("int"),
    }
    counts_df = read_current_daily(spark, data_dir).withColumns(count_cols)
    return counts_df.select(
        *DAY_KEY,
        is_wet_day.cast("int").alias("wet"),
        "wet_days_so_far",
        F.coalesce(count_at_last_dry, F.lit(0)).alias("wet_days_at_last_dry"),
        streak_length(is_wet_day, "row_no", window).alias("rain_streak"),
    )


def next_day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's label, its horizon in days and its source: observed, filled or missing."""
    window = series_window()
    precipitation_df = read_current_daily(spark, data_dir).select(
        *DAY_KEY, "precipitation_sum"
    )
    value_source = (
        F.when(F.col("precipitation_sum").isNull(), "missing")
        .when(F.col("n_filled") > 0, "filled")
        .otherwise("observed")
    )
    return (
        fill_gaps(precipitation_df, STATION_KEY, "obs_date", ["precipitation_sum"])
        .select(
            *DAY_KEY,
            next_row_rain_label(window).alias(LABEL),
            F.datediff(F.lead("obs_date").over(window), "obs_date").alias("days_ahead"),
            F.lead(value_source).over(window).alias("label_source"),
        )
        .filter(F.col("days_ahead").isNotNull())
    )
