"""Rainfall statistics from each station's historical observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.defaults import DAMP_THRESHOLD_MM
from petrichor.functions.weather import is_wet
from petrichor.operators.series import series_window, is_last_row, running_count
from petrichor.sources.tables import read_current_daily


def wet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs of consecutive wet rows. A null reading ends a run; a date gap does not."""
    window = series_window()
    is_wet_day = is_wet(F.col("precipitation_sum"))
    return (
        read_current_daily(spark, data_dir)
        .withColumns(
            {
                "spell": running_count(~is_wet_day, window),
                "is_last": is_last_row(window),
            }
        )
        .filter(is_wet_day)
        .groupBy("station_id", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.sum("precipitation_sum").alias("total_mm"),
            F.max("precipitation_sum").alias("peak_mm"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .drop("spell")
    )


def monthly_rain_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain frequency by station and calendar month, overall and after wet or dry days."""

    def fraction_true(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    window = series_window()
    rain_mm = F.col("precipitation_sum")
    next_row_is_tomorrow = F.lead("obs_date").over(window) == F.date_add("obs_date", 1)
    wet_tomorrow = F.when(next_row_is_tomorrow, is_wet(F.lead(rain_mm).over(window)))
    return (
        read_current_daily(spark, data_dir)
        .filter(rain_mm.isNotNull())
        .withColumn("wet_tomorrow", wet_tomorrow)
        .groupBy("station_id", F.month("obs_date").alias("month"))
        .agg(
            F.count("*").alias("n_days"),
            F.avg(rain_mm).alias("mean_mm"),
            fraction_true(is_wet(rain_mm)).alias("wet_share"),
            fraction_true(is_wet(rain_mm, DAMP_THRESHOLD_MM)).alias("damp_share"),
            fraction_true(F.when(is_wet(rain_mm), F.col("wet_tomorrow"))).alias(
                "wet_after_wet"
            ),
            fraction_true(F.when(~is_wet(rain_mm), F.col("wet_tomorrow"))).alias(
                "wet_after_dry"
            ),
        )
    )
