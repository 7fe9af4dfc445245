"""DuckDB SQL equivalents of the plans in ``climate``."""

from petrichor.plans.collection_sql import CURRENT_DAILY
from petrichor.plans.series_sql import wet_runs_sql

WET_SPELLS = f"""
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_days,
       sum(precipitation_sum) AS total_mm, max(precipitation_sum) AS peak_mm,
       max(obs_date) = last_date AS ongoing
FROM (
    SELECT *, max(obs_date) OVER (PARTITION BY station_id) AS last_date
    FROM ({wet_runs_sql(CURRENT_DAILY)}))
WHERE wet = 1 GROUP BY station_id, spell, last_date
"""

MONTHLY_RAIN_CLIMATOLOGY = f"""
WITH days AS (
    SELECT station_id, obs_date, precipitation_sum AS mm FROM ({CURRENT_DAILY}) WHERE mm IS NOT NULL
)
SELECT d.station_id, month(d.obs_date)::INT AS month, count(*) AS n_days, avg(d.mm) AS mean_mm,
       avg((d.mm > 1)::INT) AS wet_share, avg((d.mm > 0.1::DOUBLE)::INT) AS damp_share,
       avg((n.mm > 1)::INT) FILTER (d.mm > 1) AS wet_after_wet,
       avg((n.mm > 1)::INT) FILTER (d.mm <= 1) AS wet_after_dry
FROM days d LEFT JOIN days n ON n.station_id = d.station_id AND n.obs_date = d.obs_date + 1
GROUP BY ALL
"""
