"""Collection jobs that build the 15-measure raw table from landed responses and caches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrichor.columns import (
    DAILY_SCHEMA,
    DAY_KEY,
    HOURLY_SCHEMA,
    READING_KEY,
    RUN_KEY,
    STATION_KEY,
)
from petrichor.defaults import MAX_FILLED_ROWS, RECENT_DAYS_AFTER, RECENT_DAYS_BEFORE
from petrichor.operators.dayparts import (
    filter_daypart_readings,
    join_dayparts,
    aggregate_dayparts,
)
from petrichor.operators.partitioning import estimate_partition_count
from petrichor.operators.versions import deduplicate_latest
from petrichor.sources.payloads import (
    DAILY,
    ENTRY_VERSION,
    HOURLY,
    Resolution,
    get_latest_entries,
    decode_with_quarantine,
    filter_by_resolution,
)
from petrichor.sources.stages import Stages
from petrichor.sources.tables import read_current_daily, read_current_hourly, read_table
from petrichor.sources.workspace import materialize, output_folder

# Number of values held per raw row when sorting for gap filling and the feature windows.
FEATURE_WINDOW_WIDTH = 200


def daypart_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's morning pressure, morning and afternoon humidity, and pressure drop."""
    return aggregate_dayparts(read_current_hourly(spark, data_dir))


def build_raw_from_caches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest version of each daily row with the daypart measures for its date."""
    return join_dayparts(
        read_current_daily(spark, data_dir), read_current_hourly(spark, data_dir)
    )


def build_raw_for_features_since(
    spark: SparkSession, data_dir: str, start: date
) -> DataFrame:
    """Build the raw table with only the daypart measures needed for features from ``start`` on.

    Unlike ``build_raw_from_caches``, this avoids scanning older hourly readings. Daypart measures
    are never lagged, so before ``start`` they are only needed on each station's last few rows,
    regardless of age, for gap filling. All daily rows are kept because a wet streak can have any
    length. The result is repartitioned for the feature windows, which widen the rows far beyond
    Spark's size estimate.
    """
    daily_keys = read_table(spark, data_dir, "daily_obs").select(*DAY_KEY)
    is_before_start = F.col("obs_date") < F.lit(start)
    recency_rank = F.dense_rank().over(
        Window.partitionBy("station_id").orderBy(F.desc("obs_date"))
    )
    lookback_days = materialize(
        daily_keys.filter(is_before_start)
        .distinct()
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= MAX_FILLED_ROWS)
        .join(
            daily_keys.filter(~is_before_start).select("station_id").distinct(),
            "station_id",
        )
    )
    lookback_start = lookback_days.agg(F.min("obs_date")).first()[0] or start

    def observed_since(day: date) -> Column:
        return F.col("obs_time") >= F.lit(day).cast("timestamp_ntz")

    readings = filter_daypart_readings(read_table(spark, data_dir, "hourly_obs"))
    lookback_readings = readings.filter(
        observed_since(lookback_start) & ~observed_since(start)
    )
    hourly = readings.filter(observed_since(start)).unionByName(
        lookback_readings.join(lookback_days, list(DAY_KEY), "left_semi")
    )
    raw = join_dayparts(
        read_current_daily(spark, data_dir), deduplicate_latest(hourly, READING_KEY)
    )
    return raw.repartition(
        estimate_partition_count(daily_keys, FEATURE_WINDOW_WIDTH), *STATION_KEY
    )


def raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the raw table from the daily and hourly caches and overwrite ``raw`` with it."""
    stages = Stages(spark, output_folder(spark, output_dir, "raw-table"))
    return stages.write_table("raw", build_raw_from_caches(spark, data_dir))


def read_landed_history(
    spark: SparkSession, data_dir: str, output_dir: str, resolution: Resolution
) -> DataFrame:
    """Return the latest archive entry per station and time, quarantining invalid responses."""
    payloads = filter_by_resolution(
        read_table(spark, data_dir, "archive_payloads"), resolution
    )
    decoded = decode_with_quarantine(
        payloads, f"{output_dir}/quarantine/{resolution.name}"
    )
    return get_latest_entries(decoded, resolution, STATION_KEY)


def collect_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_caches: bool = True,
) -> DataFrame:
    """Build ``daily_cache``, ``hourly_cache`` and ``raw`` from landed archive responses.

    The cheaper daily cache is completed before the hourly one starts. A restarted job reuses
    completed caches; the raw table is always rebuilt and returned. ``reuse_caches=False`` first
    invalidates the caches and every other stage in the output directory.
    """
    output_dir = output_folder(spark, output_dir, "collect-history")
    stages = Stages(spark, output_dir)

    def get_or_build_cache(resolution: Resolution, schema: str) -> DataFrame:
        def read_entries() -> DataFrame:
            return read_landed_history(spark, data_dir, output_dir, resolution).drop(
                *ENTRY_VERSION
            )

        return stages.table(f"{resolution.name}_cache", schema, read_entries)

    if not reuse_caches:
        stages.start_rebuild()
    daily = get_or_build_cache(DAILY, DAILY_SCHEMA)
    hourly = get_or_build_cache(HOURLY, HOURLY_SCHEMA)
    return stages.write_table("raw", join_dayparts(daily, hourly))


def build_recent_windows(
    decoded: DataFrame,
    days_before: int = RECENT_DAYS_BEFORE,
    days_after: int = RECENT_DAYS_AFTER,
) -> DataFrame:
    """Build the raw table for each forecast run, filtered to a window around its issue date."""

    def in_window(time_col: str) -> Column:
        return F.datediff(F.to_date(time_col), "issue_date").between(
            -days_before, days_after
        )

    daily = get_latest_entries(decoded, DAILY, RUN_KEY).filter(in_window("obs_date"))
    hourly = get_latest_entries(decoded, HOURLY, RUN_KEY).filter(in_window("obs_time"))
    return join_dayparts(daily, hourly, RUN_KEY)


def collect_recent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 46-day raw table for each landed forecast run, quarantining invalid responses."""
    output_dir = output_folder(spark, output_dir, "collect-recent")
    payloads = read_table(spark, data_dir, "forecast_payloads")
    return build_recent_windows(
        decode_with_quarantine(payloads, f"{output_dir}/quarantine/forecast")
    )
