"""Data quality reports on missing or inconsistent cache data and its impact on the feature job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import (
    DAILY_MEASURES,
    DAY_KEY,
    MODEL_INPUTS,
    RAW_MEASURES,
    READING_KEY,
)
from petrichor.defaults import HISTORY_START, HOURLY_CHUNK_YEARS, MAX_FILLED_ROWS
from petrichor.functions.weather import any_null
from petrichor.operators.dayparts import with_local_date
from petrichor.operators.features import WARM_UP_ROWS, derive_inputs
from petrichor.operators.reshape import stack_rows
from petrichor.operators.series import (
    before,
    series_window,
    is_last_row,
    cumulative_window,
    unbounded_window,
)
from petrichor.plans.collection import build_raw_from_caches
from petrichor.sources.tables import read_current_daily, read_current_hourly, read_table

# Daily extremes are measured separately, so hourly temperatures may fall this far outside them.
TEMPERATURE_TOLERANCE_C = 0.25


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, missing dates and daily/hourly mismatches per configured station."""
    versions_df = read_table(spark, data_dir, "daily_obs")
    hourly_keys_df = (
        read_table(spark, data_dir, "hourly_obs").select(*READING_KEY).distinct()
    )
    daily_df = versions_df.groupBy(*DAY_KEY).agg(F.count("*").alias("n_daily"))
    hourly_df = (
        with_local_date(hourly_keys_df)
        .groupBy(*DAY_KEY)
        .agg(F.count("*").alias("n_hourly"))
    )
    in_daily = F.col("n_daily").isNotNull()
    in_hourly = F.col("n_hourly").isNotNull()
    daily_date = F.when(in_daily, F.col("obs_date"))
    gap_days = (
        F.datediff(daily_date, F.max(daily_date).over(before(series_window()))) - 1
    )
    coverage_df = (
        daily_df.join(hourly_df, list(DAY_KEY), "full")
        .withColumn("absent_before", gap_days.cast("long"))
        .groupBy("station_id")
        .agg(
            F.sum("n_daily").alias("n_daily_rows"),
            F.count_if(in_daily).alias("n_dates"),
            F.min(daily_date).alias("first_date"),
            F.max(daily_date).alias("last_date"),
            F.sum("absent_before").alias("n_absent_dates"),
            F.max("absent_before").alias("longest_absence"),
            F.sum("n_hourly").alias("n_hourly_times"),
            F.count_if(~in_hourly).alias("n_daily_only"),
            F.count_if(~in_daily).alias("n_hourly_only"),
        )
    )
    stations_df = read_table(spark, data_dir, "stations").select("station_id")
    return stations_df.join(coverage_df, "station_id", "left").fillna(0)


def hourly_backfill_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hourly download chunks in which a station has daily dates with no hourly reading."""
    dates_df = read_table(spark, data_dir, "daily_obs").select(*DAY_KEY).distinct()
    readings_df = with_local_date(read_table(spark, data_dir, "hourly_obs"))
    covered_df = (
        readings_df.select(*DAY_KEY).distinct().withColumn("covered", F.lit(True))
    )
    year = F.year("obs_date")
    first_year = year - F.pmod(year - HISTORY_START.year, HOURLY_CHUNK_YEARS)
    last_year = first_year + (HOURLY_CHUNK_YEARS - 1)
    uncovered_date = F.when(F.col("covered").isNull(), F.col("obs_date"))
    return (
        dates_df.join(covered_df, list(DAY_KEY), "left")
        .groupBy(
            "station_id",
            F.make_date(first_year, F.lit(1), F.lit(1)).alias("chunk_start"),
            F.make_date(last_year, F.lit(12), F.lit(31)).alias("chunk_end"),
        )
        .agg(
            F.count("*").alias("n_dates"),
            F.count(uncovered_date).alias("n_uncovered"),
            F.min(uncovered_date).alias("first_uncovered"),
            F.max(uncovered_date).alias("last_uncovered"),
        )
        .filter(F.col("n_uncovered") > 0)
    )


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run of consecutive nulls in a daily measure and how many rows get filled."""
    window = series_window()
    # The running non-null count is constant within a gap, so it serves as the gap's group key.
    count_cols = {
        **{
            f"{name}_seen": F.count(name).over(cumulative_window(window))
            for name in DAILY_MEASURES
        },
        **{
            f"{name}_total": F.count(name).over(unbounded_window(window))
            for name in DAILY_MEASURES
        },
    }
    cols_by_measure = {
        name: {
            "value": F.col(name),
            "seen": F.col(f"{name}_seen"),
            "total": F.col(f"{name}_total"),
        }
        for name in DAILY_MEASURES
    }
    running_count = F.col("seen")
    total_count = F.col("total")
    gap_kind = (
        F.when(total_count == 0, "whole")
        .when(running_count == 0, "leading")
        .when(running_count == total_count, "trailing")
        .otherwise("interior")
    )
    n_filled = F.when(
        running_count > 0, F.least("n_rows", F.lit(MAX_FILLED_ROWS))
    ).otherwise(0)
    return (
        read_current_daily(spark, data_dir)
        .withColumns(count_cols)
        .filter(any_null(DAILY_MEASURES))
        .select(*DAY_KEY, stack_rows("measure", cols_by_measure))
        .filter(F.col("value").isNull())
        .groupBy("station_id", "measure", "seen", "total")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("n_rows"),
        )
        .withColumns({"kind": gap_kind, "n_filled": n_filled})
        .drop("seen", "total")
    )


def implausible_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per daily observation and violated plausibility rule. Nulls violate none."""

    def is_out_of_range(measure: str, lower: float, upper: float) -> Column:
        return ~F.col(measure).between(lower, upper)

    t_min, t_mean, t_max = (
        F.col(f"temperature_2m_{name}") for name in ("min", "mean", "max")
    )
    rules = {
        "temperature_order": (t_min > t_mean) | (t_min > t_max) | (t_mean > t_max),
        "humidity_order": F.col("relative_humidity_2m_min")
        > F.col("relative_humidity_2m_max"),
        "percent_range": (
            is_out_of_range("relative_humidity_2m_min", 0, 100)
            | is_out_of_range("relative_humidity_2m_max", 0, 100)
            | is_out_of_range("cloud_cover_mean", 0, 100)
        ),
        "precipitation_range": (
            (F.col("precipitation_sum") < 0)
            | is_out_of_range("precipitation_hours", 0, 24)
        ),
        "wind_range": (
            (F.col("wind_speed_10m_max") < 0)
            | is_out_of_range("wind_direction_10m_dominant", 0, 360)
        ),
        "hourly_temperature": (
            (F.col("warmest") > t_max + TEMPERATURE_TOLERANCE_C)
            | (F.col("coldest") < t_min - TEMPERATURE_TOLERANCE_C)
        ),
    }
    hourly_extremes_df = (
        with_local_date(read_current_hourly(spark, data_dir))
        .groupBy(*DAY_KEY)
        .agg(
            F.max("temperature_2m").alias("warmest"),
            F.min("temperature_2m").alias("coldest"),
        )
    )
    return (
        read_current_daily(spark, data_dir)
        .join(hourly_extremes_df, list(DAY_KEY), "left")
        .select(
            *DAY_KEY,
            stack_rows(
                "rule", {name: {"broken": cond} for name, cond in rules.items()}
            ),
        )
        .filter("broken")
        .drop("broken")
    )


def feature_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per station, the raw rows the feature job keeps and those it drops, by reason."""
    conditions = {
        "warm_up": F.col("row_no") <= WARM_UP_ROWS,
        "last": is_last_row(series_window()),
        "own_missing": any_null(RAW_MEASURES),
        "history_missing": any_null(MODEL_INPUTS),
        "kept": F.lit(True),
    }
    row_outcome = F.coalesce(
        *(F.when(cond, outcome) for outcome, cond in conditions.items())
    )
    return (
        derive_inputs(build_raw_from_caches(spark, data_dir))
        .select("station_id", row_outcome.alias("fate"))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_raw"),
            *(
                F.count_if(F.col("fate") == outcome).alias(f"n_{outcome}")
                for outcome in conditions
            ),
        )
    )


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and last fetched values of refetched dates, per station and measure."""
    first_last_aggs = [
        agg_func(name, "fetched_at").alias(f"{prefix}_{name}")
        for name in DAILY_MEASURES
        for prefix, agg_func in (("first", F.min_by), ("last", F.max_by))
    ]
    cols_by_measure = {
        name: {"first": F.col(f"first_{name}"), "last": F.col(f"last_{name}")}
        for name in DAILY_MEASURES
    }
    first_value = F.col("first")
    last_value = F.col("last")
    abs_change = F.when(first_value != last_value, F.abs(last_value - first_value))
    return (
        read_table(spark, data_dir, "daily_obs")
        .groupBy(*DAY_KEY)
        .agg(
            (F.min("fetched_at") < F.max("fetched_at")).alias("refetched"),
            *first_last_aggs,
        )
        .filter("refetched")
        .select("station_id", stack_rows("measure", cols_by_measure))
        .groupBy("station_id", "measure")
        .agg(
            F.count("*").alias("n_refetched"),
            F.count_if(first_value.isNull() & last_value.isNotNull()).alias("n_gained"),
            F.count_if(first_value.isNotNull() & last_value.isNull()).alias("n_lost"),
            F.count(abs_change).alias("n_changed"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )
