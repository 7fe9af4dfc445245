"""DuckDB SQL equivalents of the plans in ``ingest``."""

from petrichor.columns import DAILY_MEASURES
from petrichor.plans.collection_sql import (
    CURRENT_DAILY,
    CURRENT_HOURLY,
    entries_sql,
    verdicts_sql,
)

PAYLOAD_VERDICTS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, payload_id, station_id, resolution, verdict,
           CASE WHEN verdict = 'ok' THEN json_array_length(series, '$.time')::INT END AS n_entries
    FROM ({verdicts_sql(f"{feed}_payloads", resolution)})
    """ for feed in ("archive", "forecast") for resolution in ("daily", "hourly"))

DAILY_ENTRIES = (
    f"SELECT * EXCLUDE (fetched_at) FROM ({entries_sql('archive_payloads', 'daily')})"
)

HOURLY_ENTRIES = (
    f"SELECT * EXCLUDE (fetched_at) FROM ({entries_sql('archive_payloads', 'hourly')})"
)

HOURLY_READINGS = f"SELECT * EXCLUDE (fetched_at) FROM ({CURRENT_HOURLY})"

_CSV_MEASURES = ", ".join(
    f"try_cast(nullif(fields[{field_index}], 'NaN') AS DOUBLE) AS {name}"
    for field_index, name in enumerate(DAILY_MEASURES, start=2)
)

NUMBERED_CSV_LINES = rf"""
SELECT * EXCLUDE (fields), try_cast(fields[1] AS DATE) AS obs_date, {_CSV_MEASURES}
FROM (
    SELECT file_id, station_id, written_at, generate_subscripts(lines, 1) AS line_no,
           string_split(unnest(lines), ',') AS fields
    FROM (SELECT *, string_split_regex(csv_text, '\r?\n') AS lines FROM daily_csv_files))
WHERE len(fields) = 12
  AND strftime(try_strptime(fields[1], '%Y-%m-%d'), '%Y-%m-%d') = fields[1]
  AND len([
      f FOR f IN fields[2:]
      IF f IN ('', 'NaN') OR (
          regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(f AS DOUBLE)))
  ]) = 11
"""

GOOD_CSV_LINES = f"SELECT * EXCLUDE (written_at, line_no) FROM ({NUMBERED_CSV_LINES})"

SELECTED_OBSERVATIONS = f"""
SELECT station_id, obs_date, station_name, latitude, longitude,
       temperature_2m_max, temperature_2m_min, precipitation_sum
FROM ({CURRENT_DAILY}) JOIN stations USING (station_id)
WHERE latitude BETWEEN 30 AND 60 AND longitude BETWEEN -130 AND 30
  AND obs_date BETWEEN DATE '1980-01-01' AND DATE '2025-12-31'
"""
