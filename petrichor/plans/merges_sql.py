"""DuckDB SQL equivalents of the queries in ``merges``."""

from petrichor.plans.collection_sql import (
    CURRENT_DAILY,
    CURRENT_HOURLY,
    DAYPART_MEANS,
    latest_entries_sql,
)
from petrichor.plans.ingest_sql import NUMBERED_CSV_LINES


def _upsert_sql(stored_sql: str, incoming_sql: str, time_col: str) -> str:
    return f"""
    SELECT * EXCLUDE (is_stored),
           CASE WHEN is_stored THEN 'kept'
                WHEN count(*) OVER same_key = 1 THEN 'inserted' ELSE 'updated' END AS action
    FROM (
        SELECT *, true AS is_stored FROM ({stored_sql})
        UNION ALL BY NAME
        SELECT *, false AS is_stored FROM ({incoming_sql}))
    WINDOW same_key AS (PARTITION BY station_id, {time_col})
    QUALIFY row_number() OVER (same_key ORDER BY fetched_at DESC, is_stored DESC) = 1
    """


def _landed_entries_sql(resolution: str) -> str:
    entries_sql = latest_entries_sql("archive_payloads", resolution)
    return f"SELECT * EXCLUDE (payload_id, position) FROM ({entries_sql})"


_CURRENT_CSV_LINES = f"""
SELECT * EXCLUDE (file_id, line_no, written_at), written_at AS fetched_at
FROM ({NUMBERED_CSV_LINES})
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date ORDER BY written_at DESC, file_id DESC, line_no DESC) = 1
"""

MERGED_DAILY = _upsert_sql(CURRENT_DAILY, _landed_entries_sql("daily"), "obs_date")

MERGED_DAILY_CSV = _upsert_sql(CURRENT_DAILY, _CURRENT_CSV_LINES, "obs_date")

MERGED_HOURLY = _upsert_sql(CURRENT_HOURLY, _landed_entries_sql("hourly"), "obs_time")

CHANGED_HOURLY_DAYS = f"""
SELECT station_id, obs_time::DATE AS obs_date,
       count(*) FILTER (action = 'inserted') AS n_inserted,
       count(*) FILTER (action = 'updated') AS n_updated,
       count(*) AS n_readings, {DAYPART_MEANS}
FROM ({MERGED_HOURLY}) GROUP BY ALL HAVING n_inserted + n_updated > 0
"""
