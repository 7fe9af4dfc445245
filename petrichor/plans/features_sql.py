"""DuckDB SQL equivalents of the plans in ``features``."""

from petrichor.columns import MODEL_INPUTS, RAW_MEASURES
from petrichor.plans.collection_sql import (
    RAW_TABLE,
    RECENT_WINDOWS,
    RUN_KEY_COLUMNS,
    expand_template,
)
from petrichor.plans.series_sql import (
    LAGS_AND_TRENDS,
    ROLLING_INPUTS,
    SINGLE_ROW_INPUTS,
    fill_gaps_sql,
    wet_runs_sql,
)


def derived_inputs_sql(raw_sql: str, keys: str = "station_id") -> str:
    """Build SQL that adds the features, label, ``row_no`` and ``is_last`` to each raw row."""
    return f"""
    SELECT *, {SINGLE_ROW_INPUTS}, {LAGS_AND_TRENDS}, {ROLLING_INPUTS}, lag(wet_run) OVER w AS rain_streak,
           lead(wet) OVER w AS next_day_rain,
           row_number() OVER w AS row_no, lead(obs_date) OVER w IS NULL AS is_last
    FROM ({wet_runs_sql(fill_gaps_sql(raw_sql, keys, "obs_date", RAW_MEASURES), keys)})
    WINDOW w AS (PARTITION BY {keys} ORDER BY obs_date)
    """


INPUT_COLUMNS = expand_template("#", MODEL_INPUTS)
HAS_ALL_INPUTS = expand_template("# IS NOT NULL", MODEL_INPUTS, " AND ")
IS_TEST = "obs_date >= DATE '2024-01-01'"


def labelled_features_sql(raw_sql: str) -> str:
    """Build SQL that derives labelled training rows from a raw table."""
    return f"""
    SELECT station_id, obs_date, {INPUT_COLUMNS}, day_of_year, next_day_rain
    FROM ({derived_inputs_sql(raw_sql)}) WHERE NOT is_last AND {HAS_ALL_INPUTS}
    """


TRAINING_FEATURES = labelled_features_sql(RAW_TABLE)

SERVING_FEATURES = f"""
SELECT {RUN_KEY_COLUMNS}, obs_date, {INPUT_COLUMNS}, day_of_year
FROM ({derived_inputs_sql(RECENT_WINDOWS, RUN_KEY_COLUMNS)}) WHERE {HAS_ALL_INPUTS}
"""

FEATURE_MATRIX = f"""
SELECT station_id, obs_date, CASE WHEN {IS_TEST} THEN 'test' ELSE 'train' END AS split,
       [{INPUT_COLUMNS}]::DOUBLE[] AS features, next_day_rain
FROM ({TRAINING_FEATURES})
"""

CLASS_BALANCE = f"""
SELECT *, 100 * n_rain / nullif(n_rows, 0) AS rain_pct,
       CASE split WHEN 'train' THEN (n_rows - n_rain) / greatest(n_rain, 1) END AS positive_weight,
       CASE split WHEN 'train' THEN n_rows / nullif(2 * (n_rows - n_rain), 0) END
           AS balanced_weight_dry,
       CASE split WHEN 'train' THEN n_rows / nullif(2 * n_rain, 0) END AS balanced_weight_rain
FROM (
    SELECT split, count(next_day_rain) AS n_rows, count(*) FILTER (next_day_rain = 1) AS n_rain
    FROM (VALUES ('train'), ('test')) AS splits(split) LEFT JOIN ({FEATURE_MATRIX}) USING (split)
    GROUP BY split)
"""

WALK_FORWARD_FOLDS = f"""
WITH training AS MATERIALIZED (
    SELECT year(obs_date) AS y, next_day_rain FROM ({TRAINING_FEATURES}) WHERE NOT {IS_TEST}
), years AS (
    SELECT y AS test_year, count(*) AS n_test FROM training GROUP BY y
)
SELECT test_year::INT AS test_year, count(*) AS n_train, n_test,
       count(*) FILTER (next_day_rain = 0) / greatest(sum(next_day_rain), 1) AS positive_weight
FROM years JOIN training ON y < test_year
WHERE n_test >= 30
GROUP BY test_year, n_test
HAVING count(DISTINCT y) >= greatest(5, (SELECT count(*) // 2 FROM years))
"""

TUNING_FOLDS = f"""
WITH training AS MATERIALIZED (
    SELECT obs_date, dense_rank() OVER (ORDER BY obs_date) - 1 AS position
    FROM ({TRAINING_FEATURES}) WHERE NOT {IS_TEST}
), folds AS (
    SELECT fold, n - (3 - fold) * (n // 4) AS first_test, n - (2 - fold) * (n // 4) AS after_test
    FROM (SELECT unnest([0, 1, 2]) AS fold, count(DISTINCT obs_date) AS n FROM training)
    WHERE n >= 4
)
SELECT fold,
       min(obs_date) AS train_start, max(obs_date) FILTER (position < first_test) AS train_end,
       min(obs_date) FILTER (position >= first_test) AS test_start, max(obs_date) AS test_end,
       count(*) FILTER (position < first_test) AS n_train,
       count(*) FILTER (position >= first_test) AS n_test
FROM folds JOIN training ON position < after_test GROUP BY fold
"""
