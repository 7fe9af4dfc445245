"""DuckDB SQL equivalents of the plans in ``collection``, plus shared SQL fragments."""

from collections.abc import Iterable

from petrichor.columns import DAILY_MEASURES, DAYPART_MEASURES, HOURLY_MEASURES


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def _latest_records_sql(table: str, time_col: str, measures: Iterable[str]) -> str:
    return f"""
    SELECT station_id, {time_col},
           {expand_template("CASE WHEN NOT isnan(#) THEN # END AS #", measures)}, fetched_at
    FROM {table}
    QUALIFY row_number() OVER (PARTITION BY station_id, {time_col} ORDER BY fetched_at DESC) = 1
    """


CURRENT_DAILY = _latest_records_sql("daily_obs", "obs_date", DAILY_MEASURES)
CURRENT_HOURLY = _latest_records_sql("hourly_obs", "obs_time", HOURLY_MEASURES)

# Resolution -> (measures, time column, SQL time type, time format).
_LAYOUTS = {
    "daily": (DAILY_MEASURES, "obs_date", "DATE", "%Y-%m-%d"),
    "hourly": (HOURLY_MEASURES, "obs_time", "TIMESTAMP", "%Y-%m-%dT%H:%M"),
}


def verdicts_sql(table: str, resolution: str) -> str:
    """Build SQL adding ``series`` and ``verdict`` to the distinct responses of one resolution."""
    measures, _, _, time_format = _LAYOUTS[resolution]
    has_length_mismatch = expand_template(
        "(json_type(series, '$.#') = 'ARRAY'"
        " AND json_array_length(series, '$.#') <> json_array_length(series, '$.time'))",
        measures,
        " OR ",
    )
    has_invalid_measures = expand_template(
        "json_type(series, '$.#') NOT IN ('ARRAY', 'NULL') OR list_has_any("
        "json_type(series, '$.#[*]'), ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) OR list_bool_or("
        "[isinf(try_cast(x AS DOUBLE)) FOR x IN json_extract_string(series, '$.#[*]')])",
        measures,
        " OR ",
    )
    return f"""
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(series, '$.time') IS DISTINCT FROM 'ARRAY' THEN 'no_series'
        WHEN {has_length_mismatch} THEN 'unequal_lengths'
        WHEN {has_invalid_measures} OR len([
            t FOR t IN json_extract_string(series, '$.time[*]')
            IF NOT coalesce(strftime(try_strptime(t, '{time_format}'), '{time_format}') = t, false)
        ]) > 0 THEN 'bad_value'
        ELSE 'ok' END AS verdict
    FROM (
        SELECT *, json_extract(body, '$.{resolution}') AS series
        FROM (
            SELECT DISTINCT *, CASE WHEN json_valid(response_body) THEN response_body END AS body
            FROM {table} WHERE resolution = '{resolution}'))
    """


def entries_sql(table: str, resolution: str, keys: str = "station_id") -> str:
    """Build SQL that explodes valid responses into one row per array position."""
    measures, time_col, time_type, time_format = _LAYOUTS[resolution]
    return f"""
    SELECT payload_id, position::INT AS position, {keys},
           strptime(time_text, '{time_format}')::{time_type} AS {time_col},
           {expand_template("#::DOUBLE AS #", measures)}, fetched_at
    FROM (
        SELECT payload_id, {keys}, fetched_at,
               unnest(range(json_array_length(series, '$.time')::BIGINT)) AS position,
               unnest(json_extract_string(series, '$.time[*]')) AS time_text,
               {expand_template("unnest(json_extract_string(series, '$.#[*]')) AS #", measures)}
        FROM ({verdicts_sql(table, resolution)}) WHERE verdict = 'ok')
    """


def latest_entries_sql(table: str, resolution: str, keys: str = "station_id") -> str:
    """Build SQL that selects the latest entry per series and time."""
    return f"""
    SELECT * FROM ({entries_sql(table, resolution, keys)})
    QUALIFY row_number() OVER (
        PARTITION BY {keys}, {_LAYOUTS[resolution][1]}
        ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1
    """


_MORNING = "hour(obs_time) BETWEEN 6 AND 9"
_AFTERNOON = "hour(obs_time) BETWEEN 15 AND 18"

DAYPART_MEANS = f"""
    avg(pressure_msl) FILTER ({_MORNING}) AS hourly_morning_pressure,
    avg(relative_humidity_2m) FILTER ({_MORNING}) AS hourly_morning_humidity,
    avg(relative_humidity_2m) FILTER ({_AFTERNOON}) AS hourly_afternoon_humidity,
    avg(pressure_msl) FILTER ({_MORNING})
        - avg(pressure_msl) FILTER ({_AFTERNOON}) AS hourly_pressure_drop
"""


def _dayparts_sql(hourly_sql: str, keys: str) -> str:
    return f"""
    SELECT {keys}, obs_time::DATE AS obs_date, {DAYPART_MEANS},
           count(*) FILTER ({_MORNING}) AS n_morning, count(*) FILTER ({_AFTERNOON}) AS n_afternoon
    FROM ({hourly_sql}) GROUP BY ALL HAVING n_morning + n_afternoon > 0
    """


def raw_table_sql(daily_sql: str, hourly_sql: str, keys: str = "station_id") -> str:
    """Build SQL that left joins daily rows with the daypart measures for their date."""
    return f"""
    SELECT {keys}, obs_date, {expand_template("#", DAILY_MEASURES)}, {expand_template("#", DAYPART_MEASURES)}
    FROM ({daily_sql}) LEFT JOIN ({_dayparts_sql(hourly_sql, keys)}) USING ({keys}, obs_date)
    """


DAYPART_MEASURES_BY_DAY = _dayparts_sql(CURRENT_HOURLY, "station_id")

RAW_TABLE = raw_table_sql(CURRENT_DAILY, CURRENT_HOURLY)

COLLECTED_HISTORY = raw_table_sql(
    latest_entries_sql("archive_payloads", "daily"),
    latest_entries_sql("archive_payloads", "hourly"),
)

RUN_KEY_COLUMNS = "station_id, issue_date"
_FORECAST_DAILY_ENTRIES = latest_entries_sql(
    "forecast_payloads", "daily", RUN_KEY_COLUMNS
)
_FORECAST_HOURLY_ENTRIES = latest_entries_sql(
    "forecast_payloads", "hourly", RUN_KEY_COLUMNS
)

RECENT_WINDOWS = f"""
SELECT * FROM ({raw_table_sql(_FORECAST_DAILY_ENTRIES, _FORECAST_HOURLY_ENTRIES, RUN_KEY_COLUMNS)})
WHERE obs_date BETWEEN issue_date - 40 AND issue_date + 5
"""
