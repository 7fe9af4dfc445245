"""Ingestion and export jobs for landed responses, CSV caches and regional extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import DAY_KEY, STATION_KEY
from petrichor.defaults import HISTORY_END, HISTORY_START
from petrichor.operators.versions import (
    repartition_by_station_month,
    deduplicate_within_partitions,
)
from petrichor.sources.files import write_csv, write_json
from petrichor.sources.payloads import (
    DAILY,
    HOURLY,
    decode,
    explode_entries,
    filter_by_resolution,
    filter_rejected,
)
from petrichor.sources.station_csv import parse_with_quarantine
from petrichor.sources.tables import read_current_daily, read_table
from petrichor.sources.workspace import materialize, output_folder


def validate_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every archive and forecast response, and quarantine the rejected ones."""
    output_dir = output_folder(spark, output_dir, "validate-payloads")
    n_entries = F.coalesce(
        F.array_size("daily.obs_date"), F.array_size("hourly.obs_time")
    )

    def validate_feed(feed: str) -> DataFrame:
        return decode(read_table(spark, data_dir, f"{feed}_payloads")).select(
            F.lit(feed).alias("feed"),
            "payload_id",
            "station_id",
            "resolution",
            "verdict",
            n_entries.alias("n_entries"),
            "http_status",
            "response_body",
        )

    results = materialize(
        validate_feed("archive").unionByName(validate_feed("forecast"))
    )
    filter_rejected(results).drop("n_entries").write.parquet(
        f"{output_dir}/quarantine", mode="overwrite"
    )
    return results.drop("http_status", "response_body")


def scan_daily_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily archive responses as JSON files, then decode those files into typed rows."""
    output_dir = output_folder(spark, output_dir, "scan-daily-payloads")
    responses = filter_by_resolution(
        read_table(spark, data_dir, "archive_payloads"), DAILY
    )
    landed = write_json(responses, f"{output_dir}/landed")
    return explode_entries(decode(landed), DAILY, STATION_KEY).drop("fetched_at")


def scan_hourly_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all valid hourly responses into one series, preserving their wall-clock times."""
    responses = read_table(spark, data_dir, "archive_payloads")
    return explode_entries(
        decode(filter_by_resolution(responses, HOURLY)), HOURLY, STATION_KEY
    ).drop("fetched_at")


def scan_daily_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the per-station CSV cache files, writing malformed lines to ``quarantine``."""
    output_dir = output_folder(spark, output_dir, "scan-daily-csv")
    files = read_table(spark, data_dir, "daily_csv_files")
    return parse_with_quarantine(files, f"{output_dir}/quarantine").drop(
        "written_at", "line_no"
    )


def hourly_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deduplicated hourly readings to ``hourly_cache`` as CSV and read them back."""
    output_dir = output_folder(spark, output_dir, "hourly-csv")
    partitioned = repartition_by_station_month(
        read_table(spark, data_dir, "hourly_obs"), "obs_time"
    )
    readings = deduplicate_within_partitions(
        partitioned, ("station_id", "_month", "obs_time")
    )
    return write_csv(
        readings.drop("_month", "fetched_at"), f"{output_dir}/hourly_cache"
    )


def select_observations(
    spark: SparkSession,
    data_dir: str,
    latitudes: tuple[float, float] = (30.0, 60.0),
    longitudes: tuple[float, float] = (-130.0, 30.0),
    dates: tuple[date, date] = (HISTORY_START, HISTORY_END),
    variables: Sequence[str] = (
        "temperature_2m_max",
        "temperature_2m_min",
        "precipitation_sum",
    ),
) -> DataFrame:
    """Select daily variables within a bounding box and date range. All bounds are inclusive."""
    stations = (
        read_table(spark, data_dir, "stations")
        .filter(
            F.col("latitude").between(*latitudes)
            & F.col("longitude").between(*longitudes)
        )
        .select("station_id", "station_name", "latitude", "longitude")
    )
    return (
        read_current_daily(spark, data_dir)
        .filter(F.col("obs_date").between(*dates))
        .join(stations, "station_id")
        .select(*DAY_KEY, "station_name", "latitude", "longitude", *variables)
    )
