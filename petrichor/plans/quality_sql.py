"""DuckDB SQL equivalents of the queries in ``quality``."""

from petrichor.columns import DAILY_MEASURES, RAW_MEASURES
from petrichor.plans.collection_sql import (
    CURRENT_DAILY,
    CURRENT_HOURLY,
    RAW_TABLE,
    expand_template,
)
from petrichor.plans.features_sql import HAS_ALL_INPUTS, derived_inputs_sql

_DISTINCT_DAYS_CTES = """
    daily_days AS (SELECT DISTINCT station_id, obs_date FROM daily_obs),
    hourly_days AS (SELECT DISTINCT station_id, obs_time::DATE AS obs_date FROM hourly_obs)
"""

STATION_COVERAGE = f"""
WITH {_DISTINCT_DAYS_CTES}, absences AS (
    SELECT station_id,
           obs_date - lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS days
    FROM daily_days
), daily_only AS (FROM daily_days EXCEPT FROM hourly_days),
   hourly_only AS (FROM hourly_days EXCEPT FROM daily_days)
SELECT s.station_id,
       (SELECT count(*) FROM daily_obs WHERE station_id = s.station_id) AS n_daily_rows,
       (SELECT count(*) FROM daily_days WHERE station_id = s.station_id) AS n_dates,
       (SELECT min(obs_date) FROM daily_days WHERE station_id = s.station_id) AS first_date,
       (SELECT max(obs_date) FROM daily_days WHERE station_id = s.station_id) AS last_date,
       (SELECT coalesce(sum(days), 0)::BIGINT FROM absences WHERE station_id = s.station_id)
           AS n_absent_dates,
       (SELECT coalesce(max(days), 0) FROM absences WHERE station_id = s.station_id)
           AS longest_absence,
       (SELECT count(DISTINCT obs_time) FROM hourly_obs WHERE station_id = s.station_id)
           AS n_hourly_times,
       (SELECT count(*) FROM daily_only WHERE station_id = s.station_id) AS n_daily_only,
       (SELECT count(*) FROM hourly_only WHERE station_id = s.station_id) AS n_hourly_only
FROM stations s
"""

BACKFILL_CHUNKS = f"""
WITH {_DISTINCT_DAYS_CTES}
SELECT d.station_id, make_date(year(d.obs_date) // 2 * 2, 1, 1) AS chunk_start,
       make_date(year(d.obs_date) // 2 * 2 + 1, 12, 31) AS chunk_end, count(*) AS n_dates,
       count(*) FILTER (h.obs_date IS NULL) AS n_uncovered,
       min(d.obs_date) FILTER (h.obs_date IS NULL) AS first_uncovered,
       max(d.obs_date) FILTER (h.obs_date IS NULL) AS last_uncovered
FROM daily_days d LEFT JOIN hourly_days h ON h.station_id = d.station_id AND h.obs_date = d.obs_date
GROUP BY ALL HAVING n_uncovered > 0
"""

_UNPIVOT_MEASURES = f"UNPIVOT INCLUDE NULLS (value FOR measure IN ({expand_template('#', DAILY_MEASURES)}))"

GAP_REPORT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (s ORDER BY obs_date) AS row_no, count(*) OVER s AS n_all
    FROM ({CURRENT_DAILY}) {_UNPIVOT_MEASURES}
    WINDOW s AS (PARTITION BY station_id, measure)
), missing AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY station_id, measure ORDER BY obs_date) AS gap
    FROM numbered WHERE value IS NULL
)
SELECT station_id, measure, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(*) AS n_rows,
       CASE WHEN count(*) = n_all THEN 'whole' WHEN min(row_no) = 1 THEN 'leading'
            WHEN max(row_no) = n_all THEN 'trailing' ELSE 'interior' END AS kind,
       CASE WHEN min(row_no) = 1 THEN 0 ELSE least(count(*), 3) END AS n_filled
FROM missing GROUP BY station_id, measure, gap, n_all
"""

IMPLAUSIBLE_OBSERVATIONS = f"""
WITH d AS MATERIALIZED ({CURRENT_DAILY})
SELECT station_id, obs_date, 'temperature_order' AS rule FROM d
WHERE temperature_2m_min > temperature_2m_mean OR temperature_2m_min > temperature_2m_max
   OR temperature_2m_mean > temperature_2m_max
UNION SELECT station_id, obs_date, 'humidity_order' FROM d
WHERE relative_humidity_2m_min > relative_humidity_2m_max
UNION SELECT station_id, obs_date, 'percent_range' FROM d
WHERE least(relative_humidity_2m_min, relative_humidity_2m_max, cloud_cover_mean) < 0
   OR greatest(relative_humidity_2m_min, relative_humidity_2m_max, cloud_cover_mean) > 100
UNION SELECT station_id, obs_date, 'precipitation_range' FROM d
WHERE precipitation_sum < 0 OR precipitation_hours < 0 OR precipitation_hours > 24
UNION SELECT station_id, obs_date, 'wind_range' FROM d
WHERE wind_speed_10m_max < 0 OR wind_direction_10m_dominant NOT BETWEEN 0 AND 360
UNION SELECT d.station_id, obs_date, 'hourly_temperature'
FROM d JOIN ({CURRENT_HOURLY}) h ON h.station_id = d.station_id AND obs_time::DATE = obs_date
WHERE temperature_2m - temperature_2m_max > 0.25 OR temperature_2m_min - temperature_2m > 0.25
"""

_ROW_OUTCOMES = ("warm_up", "last", "own_missing", "history_missing", "kept")

FEATURE_ROW_LOSS = f"""
SELECT station_id, count(*) AS n_raw, {expand_template("count(*) FILTER (fate = '#') AS n_#", _ROW_OUTCOMES)}
FROM (
    SELECT station_id, CASE
        WHEN row_no <= 30 THEN 'warm_up'
        WHEN is_last THEN 'last'
        WHEN {expand_template("# IS NULL", RAW_MEASURES, " OR ")} THEN 'own_missing'
        WHEN {HAS_ALL_INPUTS} THEN 'kept'
        ELSE 'history_missing' END AS fate
    FROM ({derived_inputs_sql(RAW_TABLE)}))
GROUP BY station_id
"""

REVISION_REPORT = f"""
WITH ends AS (
    SELECT station_id, obs_date, measure,
           first(nullif(value, 'NaN'::DOUBLE) ORDER BY fetched_at) AS earliest,
           last(nullif(value, 'NaN'::DOUBLE) ORDER BY fetched_at) AS newest
    FROM daily_obs {_UNPIVOT_MEASURES}
    GROUP BY ALL HAVING count(DISTINCT fetched_at) > 1
)
SELECT station_id, measure, count(*) AS n_refetched,
       count(*) FILTER (earliest IS NULL AND newest IS NOT NULL) AS n_gained,
       count(*) FILTER (earliest IS NOT NULL AND newest IS NULL) AS n_lost,
       count(*) FILTER (earliest <> newest) AS n_changed,
       avg(abs(newest - earliest)) FILTER (earliest <> newest) AS mean_abs_change,
       max(abs(newest - earliest)) FILTER (earliest <> newest) AS max_abs_change
FROM ends GROUP BY ALL
"""
