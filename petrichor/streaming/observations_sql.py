"""DuckDB SQL equivalent of the final daily table produced by ``observations``."""

from petrichor.plans.collection_sql import latest_entries_sql

INGESTED_DAILY = f"""
SELECT * EXCLUDE (payload_id, position, fetched_at), payload_id, fetched_at
FROM ({latest_entries_sql("archive_payloads", "daily")})
"""
