"""DuckDB SQL equivalent of the query in ``refresh``, computed with a full rebuild."""

from petrichor.columns import MODEL_INPUTS
from petrichor.plans.collection_sql import expand_template, raw_table_sql
from petrichor.plans.features_sql import TRAINING_FEATURES, labelled_features_sql
from petrichor.plans.merges_sql import MERGED_DAILY, MERGED_HOURLY

FEATURE_CHANGES = f"""
SELECT station_id, obs_date,
       CASE WHEN old_label IS NULL THEN 'inserted' WHEN new_label IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       n_changed_inputs, old_label, new_label
FROM (
    SELECT station_id, obs_date, o.next_day_rain AS old_label, n.next_day_rain AS new_label,
           {expand_template("(abs(o.# - n.#) > 1e-9)::INT", MODEL_INPUTS, " + ")} AS n_changed_inputs
    FROM ({TRAINING_FEATURES}) o
    FULL JOIN ({labelled_features_sql(raw_table_sql(MERGED_DAILY, MERGED_HOURLY))}) n USING (station_id, obs_date))
WHERE old_label IS DISTINCT FROM new_label OR n_changed_inputs > 0
"""
