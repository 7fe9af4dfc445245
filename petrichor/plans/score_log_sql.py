"""DuckDB SQL equivalents of the queries in ``score_log``."""

# isnan is needed: DuckDB may evaluate a range predicate from Parquet statistics, which exclude NaN.
_VOTES = """
SELECT *, CASE WHEN p_weighted BETWEEN 0 AND 1 AND p_histogram BETWEEN 0 AND 1
                AND p_forest BETWEEN 0 AND 1 AND NOT isnan(p_weighted + p_histogram + p_forest)
               THEN (p_weighted + p_histogram + p_forest) / 3 END AS p
FROM member_scores
QUALIFY row_number() OVER (
    PARTITION BY model_version, station_id, base_date ORDER BY scored_at DESC) = 1
"""

VERIFIABLE_SCORES = f"""
SELECT *, next_day_rain AS actual, (p > 0.5)::INT AS predicted
FROM ({_VOTES}) WHERE p IS NOT NULL AND next_day_rain IN (0, 1)
"""

CONFUSION_COUNTS = """
    count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
    count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
    count(*) FILTER (actual = 0 AND predicted = 0) AS tn
"""
ACCURACY_AND_F1 = """
    avg((actual = predicted)::INT) AS accuracy,
    coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1
"""


def _version_spine_sql(column: str, values_sql: str) -> str:
    return f"""
    SELECT model_version, unnest({values_sql})::INT AS {column}
    FROM (SELECT DISTINCT model_version FROM ({VERIFIABLE_SCORES}))
    """


SOFT_VOTE = f"""
SELECT model_version, station_id, base_date, p AS probability, (p > 0.5)::INT AS predicted,
       p >= 0.5 AS rain_tomorrow, round_even(1000 * p, 0) / 10 AS rain_probability_pct
FROM ({_VOTES})
"""

STATION_METRICS = f"""
SELECT model_version, station_id, count(*) AS n_rows, sum(actual)::BIGINT AS n_rain,
       {ACCURACY_AND_F1}
FROM ({VERIFIABLE_SCORES}) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_version, CASE class WHEN 1 THEN 'Rain' ELSE 'No Rain' END AS class_name,
           coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({VERIFIABLE_SCORES})) GROUP BY model_version, class
)
FROM classes
UNION ALL SELECT model_version, 'macro avg', avg("precision"), avg(recall), avg(f1),
                 sum(support)::BIGINT
FROM classes GROUP BY model_version
UNION ALL SELECT model_version, 'weighted avg', weighted_avg("precision", support),
                 weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_version
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, avg((actual = predicted)::INT), count(*)
FROM ({VERIFIABLE_SCORES}) GROUP BY model_version
"""

CONFUSION_MATRIX = f"""
SELECT model_version, actual, predicted, count(p) AS n
FROM (SELECT *, unnest([0, 1]) AS predicted FROM ({_version_spine_sql("actual", "[0, 1]")}))
LEFT JOIN ({VERIFIABLE_SCORES}) USING (model_version, actual, predicted)
GROUP BY ALL
"""

MONTHLY_ACCURACY = f"""
SELECT model_version, month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       count(p) AS n_rows, coalesce(avg((actual = predicted)::INT), 0) AS accuracy
FROM ({_version_spine_sql("month", "range(1, 13)")})
LEFT JOIN (SELECT *, month(base_date)::INT AS month FROM ({VERIFIABLE_SCORES}))
USING (model_version, month)
GROUP BY ALL
"""

MEMBER_COMPARISON = f"""
SELECT model_version, scorer, count(*) AS n_rows, {ACCURACY_AND_F1},
       avg((score - actual) ** 2) AS brier,
       avg(-ln(greatest(CASE actual WHEN 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss,
       (sum(actual * mid_rank) - sum(actual) * (sum(actual) + 1) / 2)
           / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc
FROM (
    SELECT *, (score > 0.5)::INT AS predicted,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM (
        SELECT model_version, actual,
               unnest(['weighted', 'histogram', 'forest', 'vote']) AS scorer,
               unnest([p_weighted, p_histogram, p_forest, p]) AS score
        FROM ({VERIFIABLE_SCORES}))
    WINDOW by_score AS (PARTITION BY model_version, scorer ORDER BY score))
GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
SELECT * EXCLUDE (accuracy),
       row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (
    SELECT model_version, threshold_pct, {CONFUSION_COUNTS},
           coalesce(avg(actual) FILTER (predicted = 1), 0) AS "precision",
           coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall, {ACCURACY_AND_F1}
    FROM (
        SELECT model_version, threshold_pct, actual, (p >= threshold_pct / 100)::INT AS predicted
        FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM ({VERIFIABLE_SCORES})))
    GROUP BY ALL)
"""

RELIABILITY_TABLE = f"""
SELECT model_version, bucket, count(p) AS n_rows, avg(p) AS mean_probability,
       avg(actual) AS rain_share
FROM ({_version_spine_sql("bucket", "range(10)")})
LEFT JOIN (SELECT *, least(floor(10 * p), 9)::INT AS bucket FROM ({VERIFIABLE_SCORES}))
USING (model_version, bucket)
GROUP BY ALL
"""
