"""Read and write directories of CSV (with headers) and JSON Lines. Values round-trip exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's default format would truncate timestamp_ntz values to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with a header, failing if the header or a value does not match the schema."""
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV with a header, and read it back."""
    timestamps = {
        name: _format_compact_timestamp(name)
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamps).write.csv(path, mode="overwrite", header=True)
    return read_csv(df.sparkSession, path, df.schema)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines, failing if a record does not match the schema."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as JSON Lines with explicit nulls, and read it back."""
    df.write.options(**_TIMESTAMP_OPTIONS).json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return read_json(df.sparkSession, path, df.schema)


def _format_compact_timestamp(column_name: str) -> Column:
    """Format a timestamp_ntz column as ISO 8601, with seconds and fractions only where needed."""
    iso_text = F.replace(F.col(column_name).cast("string"), F.lit(" "), F.lit("T"))
    return F.regexp_replace(iso_text, ":00$", "")
