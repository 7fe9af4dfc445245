"""DuckDB SQL equivalents of the final tables produced by ``monitors``."""

from petrichor.plans.collection_sql import CURRENT_DAILY, expand_template
from petrichor.plans.score_log_sql import (
    ACCURACY_AND_F1,
    CONFUSION_COUNTS,
    VERIFIABLE_SCORES,
)
from petrichor.plans.series_sql import wet_runs_sql

_TRAILING_TOTAL_TEMPLATE = """
    CASE count(precipitation_sum) FILTER (age <= #) WHEN #
         THEN sum(precipitation_sum) FILTER (age <= #) END AS precip_last_#"""

STATION_STATE = f"""
SELECT station_id, count(*) AS n_dates, max(obs_date) AS last_date,
       arg_max(wet_run, obs_date) AS wet_run, {expand_template(_TRAILING_TOTAL_TEMPLATE, ["7", "30"])}
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC) AS age
    FROM ({wet_runs_sql(CURRENT_DAILY)}))
GROUP BY station_id
"""

MONTHLY_OUTCOMES = f"""
SELECT model_version, date_trunc('month', base_date)::DATE AS month_start, {CONFUSION_COUNTS},
       {ACCURACY_AND_F1}, accuracy < 0.5 AS below_baseline
FROM ({VERIFIABLE_SCORES}) GROUP BY model_version, month_start
"""
