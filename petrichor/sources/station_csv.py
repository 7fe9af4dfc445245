"""Parse the daily CSV cache files from single-station installations line by line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrichor.columns import DAILY_MEASURES, format_ddl_columns
from petrichor.functions.weather import nan_to_null
from petrichor.sources.payloads import ISO_DATE
from petrichor.sources.workspace import materialize

_LINE_SCHEMA = f"obs_date string, {format_ddl_columns(DAILY_MEASURES)}"
_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Spark's CSV reader also accepts quotes, padding and values like '1.5d', which are invalid here.
_VALID_LINE_PATTERN = rf"\A{ISO_DATE}(?:,(?:{_NUMBER}|NaN)?){{{len(DAILY_MEASURES)}}}\z"


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``csv_text`` into one row per line, skipping empty and header lines.

    A valid line has a valid date and eleven finite, empty or 'NaN' measures. For a malformed line,
    ``broken_line`` holds the raw text and the parsed values should be ignored.
    """
    line = F.col("line")
    fields = F.from_csv(F.when(line.rlike(_VALID_LINE_PATTERN), line), _LINE_SCHEMA)
    has_overflow = F.greatest(*(F.abs(measure) for measure in DAILY_MEASURES)) == float(
        "inf"
    )
    return (
        files_df.select(
            "*", F.posexplode(F.split("csv_text", r"\r?\n")).alias("line_no", "line")
        )
        .drop("csv_text")
        .withColumn("line_no", F.col("line_no") + 1)
        .filter((line != "") & (F.substring_index(line, ",", 1) != "date"))
        .select("*", F.inline(F.array(fields)))
        .withColumn("obs_date", F.col("obs_date").try_cast("date"))
        .withColumns({measure: nan_to_null(measure) for measure in DAILY_MEASURES})
        .withColumn(
            "broken_line", F.when(F.col("obs_date").isNull() | has_overflow, line)
        )
        .drop("line")
    )


def parse_with_quarantine(files_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Return valid lines; overwrite the quarantine with the rest, keyed by file and line number."""
    lines_df = materialize(parse_lines(files_df))
    malformed_line = F.col("broken_line")
    quarantine_df = lines_df.select(
        "file_id", "station_id", "line_no", malformed_line.alias("line")
    )
    quarantine_df.dropna(subset="line").write.parquet(quarantine_path, mode="overwrite")
    return lines_df.filter(malformed_line.isNull()).drop("broken_line")
