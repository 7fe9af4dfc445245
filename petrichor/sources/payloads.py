"""Validate and decode raw responses from the weather API.

A valid body is a JSON object whose ``daily`` or ``hourly`` field holds parallel arrays: ``time``
and one per measure. Each response's ``verdict`` is the first of these that applies:

``http_error``       the status is missing or not 200
``bad_json``         the body is not exactly one complete JSON object
``no_series``        there is no series with an array named ``time``
``unequal_lengths``  a measure's array is longer or shorter than ``time``
``bad_value``        a time is invalid, or a measure is not an array of finite numbers and nulls
``ok``               otherwise; missing measures and empty series are allowed
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.columns import DAILY_MEASURES, HOURLY_MEASURES, format_ddl_columns
from petrichor.operators.versions import deduplicate_latest
from petrichor.sources.workspace import materialize

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Ordering columns for deduplicating entries with the same time; the highest version is kept.
ENTRY_VERSION = ("fetched_at", "payload_id", "position")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


@dataclass(frozen=True)
class Resolution:
    """Schema and time format of a daily or hourly series."""

    name: str
    measures: tuple[str, ...]
    time_column: str
    time_type: str
    time_pattern: str

    def parse_time(self, text: Column) -> Column:
        """Parse a date or timestamp without time zone conversion; null if malformed or invalid."""
        return F.when(
            text.rlike(rf"\A{self.time_pattern}\z"), text.try_cast(self.time_type)
        )


DAILY = Resolution("daily", DAILY_MEASURES, "obs_date", "date", ISO_DATE)
HOURLY = Resolution(
    "hourly",
    HOURLY_MEASURES,
    "obs_time",
    "timestamp_ntz",
    ISO_DATE + "T[0-9]{2}:[0-9]{2}",
)
_RESOLUTIONS = (DAILY, HOURLY)

# DDL for the two series columns returned by ``decode``.
SERIES_SCHEMA = ", ".join(
    f"{resolution.name} struct<{resolution.time_column} array<{resolution.time_type}>, "
    f"{format_ddl_columns(resolution.measures, 'array<double>')}>"
    for resolution in _RESOLUTIONS
)


def decode(payloads_df: DataFrame) -> DataFrame:
    """Deduplicate and parse responses, adding a ``verdict`` and the typed series.

    The series is in the struct column ``daily`` or ``hourly``, and is null unless the verdict is
    ``ok``. Only rejected responses keep their ``response_body``.
    """
    parsed_columns = [
        F.when(
            _has_resolution(resolution),
            _parse_body(_series_field_ddl(resolution, "double")),
        ).alias(f"_{resolution.name}_parse")
        for resolution in _RESOLUTIONS
    ]
    verdicts = [
        F.when(_has_resolution(resolution), _classify_response(resolution))
        for resolution in _RESOLUTIONS
    ]
    is_ok = F.col("verdict") == "ok"
    return (
        payloads_df.dropDuplicates(["payload_id"])
        .withColumn("_seal", F.sha2("response_body", 256))
        # The generator stops the optimizer from repeating the JSON parsing in downstream filters.
        .select("*", F.inline(F.array(F.struct(*parsed_columns))))
        .withColumns(
            {resolution.name: _typed_series(resolution) for resolution in _RESOLUTIONS}
        )
        .withColumn("verdict", F.coalesce(*verdicts, F.lit("no_series")))
        .withColumn("response_body", F.when(~is_ok, F.col("response_body")))
        .select(
            *payloads_df.columns,
            "verdict",
            *(
                F.when(is_ok, F.col(resolution.name)).alias(resolution.name)
                for resolution in _RESOLUTIONS
            ),
        )
    )


def decode_with_quarantine(payloads_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Decode and materialize all responses, and overwrite the quarantine with the rejected ones."""
    decoded_df = materialize(decode(payloads_df))
    filter_rejected(decoded_df).write.parquet(quarantine_path, mode="overwrite")
    return decoded_df


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected responses with their raw columns and verdict."""
    return decoded_df.filter(F.col("verdict") != "ok").drop(DAILY.name, HOURLY.name)


def filter_by_resolution(responses_df: DataFrame, resolution: Resolution) -> DataFrame:
    """Return the responses with the given resolution."""
    return responses_df.filter(_has_resolution(resolution))


def explode_entries(
    decoded_df: DataFrame, resolution: Resolution, keys: tuple[str, ...]
) -> DataFrame:
    """Explode valid responses into one row per array position, keeping duplicate times."""
    # arrays_zip pads an empty array with nulls, whereas a null array would make the result null.
    arrays = [
        F.expr(f"coalesce({resolution.name}.{field}, array()) AS {field}")
        for field in (resolution.time_column, *resolution.measures)
    ]
    exploded = F.posexplode(F.arrays_zip(*arrays)).alias("position", "_entry")
    return (
        filter_by_resolution(decoded_df, resolution)
        .select(*keys, "fetched_at", "payload_id", exploded)
        .select("payload_id", "position", *keys, "_entry.*", "fetched_at")
    )


def get_latest_entries(
    decoded_df: DataFrame, resolution: Resolution, keys: tuple[str, ...]
) -> DataFrame:
    """Return the latest entry for each series key and time."""
    return deduplicate_latest(
        explode_entries(decoded_df, resolution, keys),
        (*keys, resolution.time_column),
        ENTRY_VERSION,
    )


def _has_resolution(resolution: Resolution) -> Column:
    return F.col("resolution") == resolution.name


def _series_field_ddl(resolution: Resolution, value_type: str) -> str:
    return f"{resolution.name} struct<time array<string>, {format_ddl_columns(resolution.measures, f'array<{value_type}>')}>"


def _parse_body(*field_ddls: str) -> Column:
    """Parse the response body into ``items[1]``, setting ``misfit`` on a syntax or type error.

    Spark stops reading after the first JSON value, so the body is wrapped in an array between two
    sentinels, which end up at indexes 0 and 2 only if it is exactly one value. The sentinel
    (``seal``) is the body's own SHA-256 hash, so the body cannot contain it.
    """
    sentinel = F.concat(F.lit('{"seal":"'), "_seal", F.lit('"}'))
    items = F.concat(sentinel, F.lit(","), "response_body", F.lit(","), sentinel)
    wrapped_json = F.concat(F.lit('{"items":['), items, F.lit("]}"))
    fields = ", ".join([*field_ddls, "seal string"])
    return F.from_json(
        wrapped_json,
        f"items array<struct<{fields}>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_body(parsed: Column) -> Column:
    return F.get(parsed["items"], 1)


def _matches_schema(parsed: Column) -> Column:
    has_start_sentinel, has_end_sentinel = (
        F.get(parsed["items"], index)["seal"].eqNullSafe(F.col("_seal"))
        for index in (0, 2)
    )
    return (
        parsed["misfit"].isNull()
        & _extract_body(parsed).isNotNull()
        & has_start_sentinel
        & has_end_sentinel
    )


def _typed_series(resolution: Resolution) -> Column:
    series = _extract_body(F.col(f"_{resolution.name}_parse"))[resolution.name]
    return F.struct(
        F.transform(series["time"], resolution.parse_time).alias(
            resolution.time_column
        ),
        *(series[measure].alias(measure) for measure in resolution.measures),
    )


def _shape_error(series: Column, resolution: Resolution) -> Column:
    lengths = [F.array_size(series[name]) for name in ("time", *resolution.measures)]
    return F.when(series["time"].isNull(), "no_series").when(
        F.least(*lengths) != F.greatest(*lengths), "unequal_lengths"
    )


def _classify_response(resolution: Resolution) -> Column:
    """Derive the verdict from the typed parse, reparsing only failed bodies to find the cause."""
    parsed = F.col(f"_{resolution.name}_parse")
    typed_series = F.col(resolution.name)
    infinities = F.lit([-math.inf, math.inf])
    overflow_checks = (
        F.arrays_overlap(typed_series[measure], infinities)
        for measure in resolution.measures
    )
    has_bad_value = F.greatest(
        F.exists(typed_series[resolution.time_column], F.isnull), *overflow_checks
    )
    typed_verdict = F.coalesce(
        _shape_error(_extract_body(parsed)[resolution.name], resolution),
        F.when(has_bad_value, "bad_value"),
        F.lit("ok"),
    )
    # A one-element array binds the parsed JSON to a lambda variable, so it is evaluated only once.
    is_object = F.exists(F.array(_parse_body()), _matches_schema)
    string_series = F.array(
        _extract_body(_parse_body(_series_field_ddl(resolution, "string")))[
            resolution.name
        ]
    )
    shape_error = F.transform(
        string_series, lambda series: _shape_error(series, resolution)
    )[0]
    return (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(_matches_schema(parsed), typed_verdict)
        .when(is_object, F.coalesce(shape_error, F.lit("bad_value")))
        .otherwise("bad_json")
    )
