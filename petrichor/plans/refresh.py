"""Incrementally refresh the stored feature table.

Raw rows are rebuilt only for the days a response covers, and features only for the range of each
series that the changed rows can affect. Only rows that differ from the stored ones are written,
and the raw rows are written last. An interrupted refresh therefore detects the same changes on
retry, and rerunning a completed refresh writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import (
    DAY_KEY,
    FEATURE_SCHEMA,
    LABEL,
    MODEL_INPUTS,
    RAW_MEASURES,
    RAW_SCHEMA,
    STATION_KEY,
)
from petrichor.operators.dayparts import filter_daypart_readings, join_dayparts
from petrichor.operators.features import (
    select_recompute_rows,
    get_changed_date_ranges,
    count_changed_inputs,
    labelled_features,
    prune_recompute_rows,
    with_recompute_bounds,
)
from petrichor.operators.partitioning import bloom_prefilter
from petrichor.operators.versions import deduplicate_latest, merge_versions
from petrichor.plans.collection import read_landed_history, build_raw_from_caches
from petrichor.session import run_concurrently
from petrichor.sources.keyed_table import KeyedTable
from petrichor.sources.payloads import DAILY, HOURLY
from petrichor.sources.tables import read_table
from petrichor.sources.workspace import PersistentCounter, materialize, output_folder

# Differences within this tolerance are floating-point error caused by summation order.
MEASURE_TOLERANCE = 1e-11

# Months of stored rows to read on each side of a change. The range is widened only where needed.
INITIAL_CONTEXT_MONTHS = 3

_EXTENT_SCHEMA = "station_id bigint, first_date date, last_date date, revision bigint"


def open_feature_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the feature table that ``refresh_features`` maintains."""
    return _open_versioned_table(spark, f"{output_dir}/feature_store", FEATURE_SCHEMA)


def refresh_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the landed history responses to the stored features and return the changed rows.

    The first run initializes the raw and feature tables from the daily and hourly caches.
    """
    output_dir = output_folder(spark, output_dir, "refresh-features")
    raw_table = _open_versioned_table(spark, f"{output_dir}/raw_store", RAW_SCHEMA)
    feature_table = open_feature_table(spark, output_dir)
    extent_table = KeyedTable(
        spark, f"{output_dir}/extents", _EXTENT_SCHEMA, STATION_KEY, ("revision",)
    )

    def initialize_tables() -> None:
        if not extent_table.has_begun():
            raw_df = materialize(build_raw_from_caches(spark, data_dir))
            run_concurrently(
                spark,
                lambda: raw_table.upsert(_with_revision(raw_df, 0)),
                lambda: feature_table.upsert(
                    _with_revision(labelled_features(raw_df), 0)
                ),
            )
            extent_table.upsert(
                _with_revision(get_changed_date_ranges(raw_df), 0).toDF(
                    *extent_table.columns
                )
            )

    _, incoming_df = run_concurrently(
        spark,
        initialize_tables,
        lambda: _merge_landed_days(spark, data_dir, output_dir),
    )
    stored_df = raw_table.read(matching=incoming_df.select(*DAY_KEY), sparse=True)
    changed_df = materialize(_find_changed_days(stored_df, incoming_df))
    extents_df = extent_table.read(matching=changed_df.select(*STATION_KEY))
    ranges_df = materialize(
        get_changed_date_ranges(changed_df)
        .join(extents_df, "station_id", "left")
        .withColumn("first_date", F.least("first_date", "first_change"))
        .withColumn("last_date", F.greatest("last_date", "last_change"))
    )
    recompute_df = select_recompute_rows(
        _load_context_rows(raw_table, changed_df, ranges_df), changed_df
    )
    recompute_df = materialize(prune_recompute_rows(recompute_df, changed_df))
    affected_df = recompute_df.filter("affected").select(*DAY_KEY)
    rebuilt_df = labelled_features(recompute_df, keep=["affected"]).filter("affected")
    diff_df = materialize(
        diff_features(feature_table.read(matching=affected_df, sparse=True), rebuilt_df)
    )
    if not changed_df.isEmpty():
        revision = PersistentCounter(spark, f"{output_dir}/_revisions").increment()
        updates_df = _with_revision(
            diff_df.withColumnRenamed("new_label", LABEL), revision
        )
        feature_table.upsert(updates_df, deleted=F.col("change") == "deleted")
        extent_table.upsert(_with_revision(ranges_df, revision))
        raw_table.upsert(_with_revision(changed_df, revision))
    return diff_df.select(
        *DAY_KEY, "change", "n_changed_inputs", "old_label", "new_label"
    )


def diff_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserted, updated and deleted feature rows, with their new input values."""
    previous_df = old_df.select(
        *DAY_KEY, F.struct(*MODEL_INPUTS).alias("old"), F.col(LABEL).alias("old_label")
    )
    old_label = F.col("old_label")
    new_label = F.col("new_label")
    change_type = (
        F.when(old_label.isNull(), "inserted")
        .when(new_label.isNull(), "deleted")
        .when((F.col("n_changed_inputs") > 0) | (old_label != new_label), "updated")
    )
    return (
        new_df.withColumnRenamed(LABEL, "new_label")
        .join(previous_df, list(DAY_KEY), "full")
        .withColumn("n_changed_inputs", count_changed_inputs("old"))
        .withColumn("change", change_type)
        .filter(F.col("change").isNotNull())
        .drop("old")
    )


def _find_changed_days(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming raw rows that are new or differ from the stored ones."""
    old_df = stored_df.select(*DAY_KEY, F.struct(*RAW_MEASURES).alias("old"))
    is_unchanged = " AND ".join(
        f"coalesce(abs({name} - old.{name}) <= {MEASURE_TOLERANCE}, {name} <=> old.{name})"
        for name in RAW_MEASURES
    )
    return (
        incoming_df.join(old_df, list(DAY_KEY), "left")
        .filter(f"old IS NULL OR NOT ({is_unchanged})")
        .drop("old")
    )


def _load_context_rows(
    raw_table: KeyedTable, changed_df: DataFrame, ranges_df: DataFrame
) -> DataFrame:
    """Return the changed rows plus the surrounding stored rows needed to recompute features.

    Each station's date range is widened until it has enough context.
    """
    result_df = changed_df.limit(0)
    context_months = INITIAL_CONTEXT_MONTHS
    while not ranges_df.isEmpty():
        start = F.trunc(
            F.greatest(F.add_months("first_change", -context_months), "first_date"),
            "month",
        )
        end = F.last_day(
            F.least(F.add_months("last_change", context_months), "last_date")
        )
        keys_df = ranges_df.select(
            "station_id", F.explode(F.sequence(start, end)).alias("obs_date")
        )
        unchanged_df = raw_table.read(matching=keys_df).join(
            changed_df, list(DAY_KEY), "left_anti"
        )
        pending_changes_df = changed_df.join(ranges_df, "station_id", "left_semi")
        context_df = materialize(
            unchanged_df.drop("revision").unionByName(pending_changes_df)
        )
        is_truncated = (F.isnull("needed_from") & (start > F.col("first_date"))) | (
            F.isnull("needed_until") & (end < F.col("last_date"))
        )
        ranges_df = materialize(
            with_recompute_bounds(context_df, ranges_df)
            .filter(is_truncated)
            .select(ranges_df.columns)
        )
        result_df = result_df.unionByName(
            context_df.join(ranges_df, "station_id", "left_anti")
        )
        context_months = 4 * context_months
    return result_df


def _merge_landed_days(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge the landed responses with the caches and return raw rows for the days they cover."""
    daily_df = read_landed_history(spark, data_dir, output_dir, DAILY)
    hourly_df = filter_daypart_readings(
        read_landed_history(spark, data_dir, output_dir, HOURLY)
    )
    days_df = materialize(
        daily_df.select(*DAY_KEY).union(hourly_df.select(*DAY_KEY)).distinct()
    )
    first_day, last_day = days_df.agg(F.min("obs_date"), F.max("obs_date")).first()

    def merge_with_cache(
        cache_df: DataFrame, incoming_df: DataFrame, keys: tuple[str, ...]
    ) -> DataFrame:
        in_range_df = cache_df.filter(
            F.col("obs_date").between(F.lit(first_day), F.lit(last_day))
        )
        candidates_df = bloom_prefilter(in_range_df, days_df)
        # The rebalance hint lets Spark split a join partition skewed by many duplicates of a row.
        versions_df = candidates_df.join(days_df, list(DAY_KEY), "left_semi").hint(
            "rebalance"
        )
        return merge_versions(deduplicate_latest(versions_df, keys), incoming_df, keys)

    hourly_cache_df = filter_daypart_readings(read_table(spark, data_dir, "hourly_obs"))
    merged_daily_df = merge_with_cache(
        read_table(spark, data_dir, "daily_obs"), daily_df, DAY_KEY
    )
    merged_hourly_df = merge_with_cache(
        hourly_cache_df, hourly_df, (*DAY_KEY, "obs_time")
    )
    return materialize(join_dayparts(merged_daily_df, merged_hourly_df))


def _open_versioned_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    versioned_schema = f"{schema}, revision bigint"
    return KeyedTable(spark, path, versioned_schema, DAY_KEY, ("revision",), "obs_date")


def _with_revision(df: DataFrame, revision: int) -> DataFrame:
    return df.withColumn("revision", F.lit(revision).cast("long"))
