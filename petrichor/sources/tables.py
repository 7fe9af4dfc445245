"""Read the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from petrichor.columns import (
    DAILY_MEASURES,
    DAILY_SCHEMA,
    DAY_KEY,
    HOURLY_MEASURES,
    HOURLY_SCHEMA,
    LABEL,
    MEMBER_PROBABILITIES,
    NODE_SCHEMA,
    READING_KEY,
    format_ddl_columns,
)
from petrichor.functions.weather import nan_to_null
from petrichor.operators.versions import deduplicate_latest
from petrichor.sources.workspace import exists

_REQUEST_FIELDS = "payload_id bigint, station_id bigint, resolution string"
_RESPONSE_FIELDS = "fetched_at timestamp_ntz, http_status int, response_body string"

SCHEMAS = {
    "stations": (
        "station_id bigint, station_name string, latitude double, longitude double, "
        "elevation_m double, tz_name string"
    ),
    "daily_obs": f"{DAILY_SCHEMA}, fetched_at timestamp_ntz",
    "hourly_obs": f"{HOURLY_SCHEMA}, fetched_at timestamp_ntz",
    "archive_payloads": f"{_REQUEST_FIELDS}, start_date date, end_date date, {_RESPONSE_FIELDS}",
    "forecast_payloads": f"{_REQUEST_FIELDS}, issue_date date, {_RESPONSE_FIELDS}",
    "daily_csv_files": (
        "file_id bigint, station_id bigint, written_at timestamp_ntz, csv_text string"
    ),
    "member_scores": (
        f"station_id bigint, base_date date, model_version int, {format_ddl_columns(MEMBER_PROBABILITIES)}, "
        f"{LABEL} int, scored_at timestamp_ntz"
    ),
    "ensemble_nodes": NODE_SCHEMA,
}

_MEASURES = {"daily_obs": DAILY_MEASURES, "hourly_obs": HOURLY_MEASURES}

_STREAM_OPTIONS = {
    # Process a backlog of input files in micro-batches of about this size.
    "maxBytesPerTrigger": 64 * 2**30,
    # By default, Spark ignores a file moved in with a modification time more than a week old.
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of an input table, replacing NaN with null in its weather measures."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return _replace_nan_with_null(df, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream; the streaming equivalent of ``read_table``."""
    if not exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} holds no {name} table")
    reader = spark.readStream.schema(SCHEMAS[name]).options(**_STREAM_OPTIONS)
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return _replace_nan_with_null(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), name
    )


def read_current_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched daily observation for each station and date."""
    return deduplicate_latest(read_table(spark, data_dir, "daily_obs"), DAY_KEY)


def read_current_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched hourly observation for each station and timestamp."""
    return deduplicate_latest(read_table(spark, data_dir, "hourly_obs"), READING_KEY)


def _replace_nan_with_null(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {measure: nan_to_null(measure) for measure in _MEASURES.get(name, ())}
    )
