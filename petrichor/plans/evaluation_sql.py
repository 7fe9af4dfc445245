"""DuckDB SQL equivalents of the plans in ``evaluation``."""

from petrichor.columns import MODEL_INPUTS
from petrichor.plans.drift_sql import INPUT_NAMES
from petrichor.plans.features_sql import INPUT_COLUMNS, IS_TEST, TRAINING_FEATURES
from petrichor.plans.score_log_sql import ACCURACY_AND_F1, CONFUSION_COUNTS


def _tree_traversal_ctes(source_sql: str) -> str:
    """Build CTEs for the indexed rows (``numbered``) and each row's leaf per tree (``leaves``)."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, [{INPUT_COLUMNS}]::DOUBLE[] AS inputs, row_number() OVER () AS row_id FROM ({source_sql})
    ), nodes AS MATERIALIZED (
        SELECT *, list_position({list(MODEL_INPUTS)}, split_feature) AS input_no,
               dense_rank() OVER (ORDER BY member_name, tree_no) AS tree
        FROM ensemble_nodes
    ), cells AS MATERIALIZED (
        SELECT row_id, generate_subscripts(inputs, 1) AS input_no, unnest(inputs) AS value
        FROM numbered
    ), walk AS (
        SELECT row_id, unnest((SELECT list(tree) FROM nodes WHERE node_no = 0)) AS tree,
               0::BIGINT AS node_no
        FROM numbered
        UNION ALL
        SELECT row_id, tree, CASE WHEN value <= split_at THEN left_no ELSE right_no END
        FROM walk JOIN nodes USING (tree, node_no) LEFT JOIN cells USING (row_id, input_no)
        WHERE split_feature <> 'leaf'
    ), leaves AS (
        SELECT row_id, member_name, tree_no, leaf_value
        FROM walk JOIN nodes USING (tree, node_no) WHERE split_feature = 'leaf'
    )
    """


def scores_sql(source_sql: str) -> str:
    """Build SQL that adds probabilities from the ensemble in ``ensemble_nodes`` to each row."""
    return f"""
    {_tree_traversal_ctes(source_sql)}
    SELECT *, (p_weighted + p_histogram + p_forest) / 3 AS probability
    FROM numbered JOIN (
        SELECT row_id,
               1 / (1 + exp(-sum(leaf_value) FILTER (member_name = 'weighted'))) AS p_weighted,
               1 / (1 + exp(-sum(leaf_value) FILTER (member_name = 'histogram'))) AS p_histogram,
               avg(leaf_value) FILTER (member_name = 'forest') AS p_forest
        FROM leaves GROUP BY row_id
    ) USING (row_id)
    """


_HOLDOUT = f"SELECT * FROM ({TRAINING_FEATURES}) WHERE {IS_TEST}"

BATCH_SCORES = f"""
SELECT station_id, obs_date, next_day_rain, p_weighted, p_histogram, p_forest, probability,
       (probability > 0.5)::INT AS predicted
FROM ({scores_sql(TRAINING_FEATURES)})
"""

FEATURE_IMPORTANCE = f"""
SELECT *, row_number() OVER (ORDER BY importance DESC, feature)::INT AS position
FROM (
    SELECT feature, count(gain) AS n_splits,
           coalesce(avg(gain) / nullif(sum(avg(gain)) OVER (), 0), 0) AS importance,
           coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (), 0), 0) AS total_gain_share
    FROM ({INPUT_NAMES})
    LEFT JOIN ensemble_nodes ON member_name = 'weighted' AND split_feature = feature
    GROUP BY feature)
"""

LEARNING_CURVES = f"""
{_tree_traversal_ctes(_HOLDOUT)}
SELECT member_name, n_trees, count(*) AS n_rows,
       avg(ln(1 + exp(CASE next_day_rain WHEN 1 THEN -margin ELSE margin END))) AS log_loss,
       avg(((margin > 0)::INT = next_day_rain)::INT) AS accuracy
FROM (
    SELECT row_id, member_name, (count(*) OVER w)::INT AS n_trees, sum(leaf_value) OVER w AS margin
    FROM leaves WHERE member_name <> 'forest'
    WINDOW w AS (PARTITION BY row_id, member_name ORDER BY tree_no)
) JOIN numbered USING (row_id)
GROUP BY ALL
"""

BASELINE_SKILL = f"""
WITH training AS MATERIALIZED (SELECT * FROM ({TRAINING_FEATURES}) WHERE NOT {IS_TEST}),
guesses AS (
    SELECT next_day_rain AS actual, (probability > 0.5)::INT AS ensemble, 0 AS never_rain,
           (precipitation_sum > 1)::INT AS persistence,
           (coalesce(
               (SELECT avg(t.next_day_rain) FROM training t
                WHERE t.month = s.month AND t.station_id = s.station_id),
               (SELECT avg(t.next_day_rain) FROM training t WHERE t.month = s.month),
               0) > 0.5)::INT AS seasonal
    FROM ({scores_sql(_HOLDOUT)}) s
)
SELECT predictor, count(actual) AS n_rows, {CONFUSION_COUNTS}, {ACCURACY_AND_F1}
FROM (SELECT unnest(['ensemble', 'never_rain', 'persistence', 'seasonal']) AS predictor)
LEFT JOIN (
    FROM guesses UNPIVOT (predicted FOR predictor IN (ensemble, never_rain, persistence, seasonal))
) USING (predictor)
GROUP BY predictor
"""
