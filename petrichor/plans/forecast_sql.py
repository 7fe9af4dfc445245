"""DuckDB SQL equivalents of the plans in ``forecast``."""

from petrichor.models.ensemble import DEFAULT_NAME
from petrichor.plans.collection_sql import (
    CURRENT_DAILY,
    RECENT_WINDOWS,
    RUN_KEY_COLUMNS,
    verdicts_sql,
)
from petrichor.plans.evaluation_sql import scores_sql
from petrichor.plans.features_sql import SERVING_FEATURES
from petrichor.plans.score_log_sql import ACCURACY_AND_F1, CONFUSION_COUNTS

_IN_HORIZON = "obs_date BETWEEN issue_date AND issue_date + 3"
_LATEST_RUNS = (
    "SELECT station_id, max(issue_date) AS issue_date FROM forecast_payloads GROUP BY 1"
)

_REPLAYED_FORECASTS = f"""
SELECT {RUN_KEY_COLUMNS}, obs_date + 1 AS prediction_date, (obs_date - issue_date + 1)::INT AS lead_days,
       probability, probability >= 0.5 AS rain_tomorrow
FROM ({scores_sql(f"SELECT * FROM ({SERVING_FEATURES}) WHERE {_IN_HORIZON}")})
"""


def _temperature_columns_sql(measure: str, name: str) -> str:
    celsius_tenths = f"round_even(({measure}::DECIMAL(18, 9) * 10)::DOUBLE, 0)"
    return f"""
    round_even({celsius_tenths} / 10, 0)::INT AS temp_{name}_c,
    round_even(({celsius_tenths} * 9 + 1600) / 50, 0)::INT AS temp_{name}_f
    """


RAIN_FORECAST = f"""
SELECT station_id, prediction_date, rain_tomorrow,
       round_even(1000 * probability, 0) / 10 AS rain_probability_pct,
       {_temperature_columns_sql("temperature_2m_max", "high")}, {_temperature_columns_sql("temperature_2m_min", "low")},
       '{DEFAULT_NAME}' AS model, prediction_date - 1 AS based_on_data_up_to
FROM ({_REPLAYED_FORECASTS}) JOIN ({_LATEST_RUNS}) USING ({RUN_KEY_COLUMNS})
LEFT JOIN (SELECT *, obs_date AS prediction_date FROM ({RECENT_WINDOWS}))
USING ({RUN_KEY_COLUMNS}, prediction_date)
"""

FORECAST_LABELS = f"""
SELECT station_id, prediction_date, station_name,
       strftime(prediction_date, '%b %d, %Y') AS date_text,
       CASE WHEN rain_tomorrow THEN 'YES' ELSE 'NO' END AS rain_text,
       rain_probability_pct::DECIMAL(4, 1) || '%' AS confidence_text,
       coalesce(temp_high_c || ' C / ' || temp_high_f || ' F', 'N/A') AS high_text,
       coalesce(temp_low_c || ' C / ' || temp_low_f || ' F', 'N/A') AS low_text
FROM ({RAIN_FORECAST}) LEFT JOIN stations USING (station_id)
"""

FORECAST_READINESS = f"""
SELECT *, CASE WHEN n_forecast_days = 4 THEN 'complete' WHEN n_forecast_days > 0 THEN 'partial'
               WHEN n_daily_responses = 0 THEN 'no_daily_response'
               WHEN n_hourly_responses = 0 THEN 'no_hourly_response'
               ELSE 'too_little_data' END AS status
FROM (
    SELECT {RUN_KEY_COLUMNS},
           count(DISTINCT payload_id) FILTER (verdict = 'ok' AND resolution = 'daily')
               AS n_daily_responses,
           count(DISTINCT payload_id) FILTER (verdict = 'ok' AND resolution = 'hourly')
               AS n_hourly_responses,
           count(DISTINCT payload_id) FILTER (verdict <> 'ok') AS n_rejected,
           count(DISTINCT obs_date) AS n_feature_rows,
           count(DISTINCT obs_date) FILTER ({_IN_HORIZON}) AS n_forecast_days
    FROM ({verdicts_sql("forecast_payloads", "daily")}
          UNION ALL {verdicts_sql("forecast_payloads", "hourly")})
    JOIN ({_LATEST_RUNS}) USING ({RUN_KEY_COLUMNS}) LEFT JOIN ({SERVING_FEATURES}) USING ({RUN_KEY_COLUMNS})
    GROUP BY ALL)
"""

FORECAST_HISTORY = f"""
WITH replayed AS MATERIALIZED ({_REPLAYED_FORECASTS})
SELECT r.*, p.issue_date AS previous_issue_date,
       r.probability - p.probability AS probability_change,
       r.rain_tomorrow <> p.rain_tomorrow AS flipped
FROM replayed r ASOF LEFT JOIN replayed p
ON p.station_id = r.station_id AND p.prediction_date = r.prediction_date
   AND r.issue_date > p.issue_date
"""

FORECAST_VERIFICATION = f"""
SELECT lead_days, count(*) AS n_forecasts, count(actual) AS n_verified, {CONFUSION_COUNTS},
       {ACCURACY_AND_F1}, avg((probability - actual) ** 2) AS brier
FROM (SELECT *, rain_tomorrow::INT AS predicted FROM ({_REPLAYED_FORECASTS})) LEFT JOIN (
    SELECT station_id, obs_date AS prediction_date, (precipitation_sum > 1)::INT AS actual
    FROM ({CURRENT_DAILY})
) USING (station_id, prediction_date)
GROUP BY lead_days
"""

SERVING_SCORES = f"""
SELECT {RUN_KEY_COLUMNS}, obs_date, p_weighted, p_histogram, p_forest, probability
FROM ({scores_sql(SERVING_FEATURES)})
"""
