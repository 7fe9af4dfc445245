"""Deduplicate append-only tables of fetched data to the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrichor.operators.partitioning import estimate_partition_count


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the entire row with the highest version for each key, including its nulls.

    Rows with the same key and version must be exact duplicates. This uses an aggregate rather than
    a ranking window, so heavily duplicated keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    grouped = df.groupBy(*keys)
    if len(version_cols) == 1:
        # Separate scalar aggregates run as a hash aggregate, and unused ones are pruned.
        aggs = [
            f"max_by(`{c}`, `{version_cols[0]}`) AS `{c}`"
            for c in (*version_cols, *value_cols)
        ]
        latest_df = grouped.agg(*map(F.expr, aggs))
    else:
        latest_record = F.max(F.struct(*version_cols, *value_cols)).alias("_newest")
        latest_df = grouped.agg(latest_record).select(*keys, "_newest.*")
    return latest_df.select(*df.columns)


def repartition_by_station_month(df: DataFrame, time_col: str) -> DataFrame:
    """Repartition by station and month into partitions of bounded size, and add ``_month``.

    This co-locates rows that were fetched together, which compresses far better than a shuffle
    by key.
    """
    month = F.trunc(F.to_date(time_col), "month")
    return df.repartition(estimate_partition_count(df), "station_id", month).withColumn(
        "_month", month
    )


def deduplicate_within_partitions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the latest row per key for data already partitioned by a subset of the keys.

    Equivalent to ``deduplicate_latest``, but needs only one sort and no shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    )
    return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def merge_versions(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    version_col: str = "fetched_at",
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, replacing only strictly older rows.

    Both inputs must have unique keys. The result has the target's columns and an ``action``:
    'inserted', 'updated' or 'kept'.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    action = F.when(old.isNull(), "inserted").when(
        new[version_col] > old[version_col], "updated"
    )
    return (
        target_df.select(*keys, F.struct(*value_cols).alias("_old"))
        .join(
            source_df.select(*keys, F.struct(*value_cols).alias("_new")),
            list(keys),
            "full",
        )
        .withColumn("action", action.otherwise("kept"))
        .withColumn("_merged", F.when(F.col("action") == "kept", old).otherwise(new))
        .select(*keys, "_merged.*", "action")
    )
