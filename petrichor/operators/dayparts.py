"""Aggregate hourly readings into daily morning and afternoon measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.columns import DAYPART_MEASURES, RAW_MEASURES, STATION_KEY
from petrichor.defaults import AFTERNOON_HOURS, MORNING_HOURS


def with_local_date(hourly_df: DataFrame) -> DataFrame:
    """Add ``obs_date``, the date in the station's local time."""
    return hourly_df.withColumn("obs_date", F.to_date("obs_time"))


def in_hour_range(hours: tuple[int, int]) -> Column:
    """Check whether a reading's local hour is within the inclusive range."""
    return F.hour("obs_time").between(*hours)


def filter_daypart_readings(hourly_df: DataFrame) -> DataFrame:
    """Filter to morning and afternoon readings and add ``obs_date``."""
    return with_local_date(
        hourly_df.filter(in_hour_range(MORNING_HOURS) | in_hour_range(AFTERNOON_HOURS))
    )


def daypart_aggregates() -> list[Column]:
    """Return the four daypart aggregate expressions. A positive drop means falling pressure."""

    def avg_over_hours(measure: str, hours: tuple[int, int]) -> Column:
        return F.avg(F.when(in_hour_range(hours), F.col(measure)))

    morning_pressure = avg_over_hours("pressure_msl", MORNING_HOURS)
    return [
        morning_pressure.alias("hourly_morning_pressure"),
        avg_over_hours("relative_humidity_2m", MORNING_HOURS).alias(
            "hourly_morning_humidity"
        ),
        avg_over_hours("relative_humidity_2m", AFTERNOON_HOURS).alias(
            "hourly_afternoon_humidity"
        ),
        (morning_pressure - avg_over_hours("pressure_msl", AFTERNOON_HOURS)).alias(
            "hourly_pressure_drop"
        ),
    ]


def aggregate_dayparts(
    hourly_df: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Aggregate to one row per series and local date that has a reading in either daypart."""
    return (
        filter_daypart_readings(hourly_df)
        .groupBy(*keys, "obs_date")
        .agg(
            *daypart_aggregates(),
            F.count_if(in_hour_range(MORNING_HOURS)).alias("n_morning"),
            F.count_if(in_hour_range(AFTERNOON_HOURS)).alias("n_afternoon"),
        )
    )


def join_dayparts(
    daily_df: DataFrame, hourly_df: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Build the raw table by left-joining daypart measures (null if absent) onto the daily rows."""
    join_keys = [*keys, "obs_date"]
    dayparts_df = aggregate_dayparts(hourly_df, keys).select(
        *join_keys, *DAYPART_MEASURES
    )
    return daily_df.join(dayparts_df, join_keys, "left").select(
        *join_keys, *RAW_MEASURES
    )
