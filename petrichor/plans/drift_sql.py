"""DuckDB SQL equivalents of the plans in ``drift``."""

from collections.abc import Sequence

from petrichor.columns import DAILY_MEASURES, MODEL_INPUTS
from petrichor.plans.collection_sql import (
    CURRENT_DAILY,
    RECENT_WINDOWS,
    expand_template,
)
from petrichor.plans.features_sql import IS_TEST, SERVING_FEATURES, TRAINING_FEATURES

INPUT_NAMES = f"SELECT unnest({list(MODEL_INPUTS)}) AS feature"


def _unpivot_sql(source_sql: str, name_col: str, columns: Sequence[str]) -> str:
    return f"SELECT * FROM ({source_sql}) UNPIVOT (value FOR {name_col} IN ({expand_template('#', columns)}))"


PROVIDER_FORECAST_ERROR = f"""
SELECT lead_days, measure, count(*) AS n_pairs,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT (obs_date - issue_date)::INT AS lead_days, measure,
           CASE measure WHEN 'wind_direction_10m_dominant'
                THEN ((f.value - o.value + 180) % 360 + 360) % 360 - 180
                ELSE f.value - o.value END AS miss
    FROM ({_unpivot_sql(RECENT_WINDOWS, "measure", DAILY_MEASURES)}) f
    JOIN ({_unpivot_sql(CURRENT_DAILY, "measure", DAILY_MEASURES)}) o USING (station_id, obs_date, measure)
    WHERE obs_date >= issue_date)
GROUP BY ALL
"""

SERVING_SKEW = f"""
SELECT feature, count(difference) AS n_pairs, avg(difference) AS mean_difference,
       avg(abs(difference)) AS mean_abs_difference, max(abs(difference)) AS max_abs_difference
FROM ({INPUT_NAMES}) LEFT JOIN (
    SELECT feature, s.value - t.value AS difference
    FROM ({_unpivot_sql(SERVING_FEATURES, "feature", MODEL_INPUTS)}) s
    JOIN ({_unpivot_sql(TRAINING_FEATURES, "feature", MODEL_INPUTS)}) t
    USING (station_id, obs_date, feature)
    WHERE obs_date < issue_date
) USING (feature)
GROUP BY feature
"""

FEATURE_PROFILE = f"""
SELECT feature, train_mean, train_std, test_mean, test_std,
       CASE WHEN n_values > 1 THEN (test_mean - train_mean) / train_std END AS mean_shift,
       CASE WHEN n_values > 1 AND n_labels > 1 THEN correlation END AS label_correlation
FROM ({INPUT_NAMES}) LEFT JOIN (
    SELECT feature,
           avg(value) FILTER (NOT {IS_TEST}) AS train_mean,
           stddev_pop(value) FILTER (NOT {IS_TEST}) AS train_std,
           avg(value) FILTER ({IS_TEST}) AS test_mean,
           stddev_pop(value) FILTER ({IS_TEST}) AS test_std,
           corr(value, next_day_rain) FILTER (NOT {IS_TEST}) AS correlation,
           count(DISTINCT value) FILTER (NOT {IS_TEST}) AS n_values,
           count(DISTINCT next_day_rain) FILTER (NOT {IS_TEST}) AS n_labels
    FROM ({_unpivot_sql(TRAINING_FEATURES, "feature", MODEL_INPUTS)}) GROUP BY feature
) USING (feature)
"""
