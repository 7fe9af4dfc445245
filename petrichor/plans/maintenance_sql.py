"""DuckDB SQL equivalents of the queries in ``maintenance``."""

from collections.abc import Sequence

from petrichor.columns import DAILY_MEASURES, HOURLY_MEASURES
from petrichor.plans.collection_sql import expand_template


def _compaction_summary_sql(
    cache_name: str, time_col: str, measures: Sequence[str]
) -> str:
    n_values = expand_template("coalesce(NOT isnan(#), false)::INT", measures, " + ")
    return f"""
    SELECT '{cache_name}' AS cache, station_id, date_trunc('month', {time_col})::DATE AS month_start,
           count(*) AS n_before,
           count(*) FILTER (kept) AS n_kept,
           count(*) FILTER (copy_no = 1 AND NOT kept) AS n_archived,
           count(*) FILTER (copy_no > 1) AS n_dropped,
           (sum({n_values}) FILTER (kept))::BIGINT AS n_values,
           min(fetched_at) FILTER (kept) AS oldest_fetched_at,
           max(fetched_at) FILTER (kept) AS newest_fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, {time_col}, fetched_at) AS copy_no,
               copy_no = 1 AND fetched_at = max(fetched_at) OVER (PARTITION BY station_id, {time_col})
                   AS kept
        FROM {cache_name}_obs)
    GROUP BY ALL
    """


COMPACTION_SUMMARY = f"""
{_compaction_summary_sql("daily", "obs_date", DAILY_MEASURES)}
UNION ALL
{_compaction_summary_sql("hourly", "obs_time", HOURLY_MEASURES)}
"""
