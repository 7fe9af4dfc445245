"""Streaming aggregates: recent rainfall per station and monthly accuracy per model version."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import SCORE_KEY, STATION_KEY, format_ddl_columns
from petrichor.functions import metrics
from petrichor.functions.weather import is_wet
from petrichor.plans.score_log import filter_verifiable
from petrichor.sources.tables import SCHEMAS, stream_table
from petrichor.sources.workspace import output_folder
from petrichor.streaming.job import StreamJob, stamped

# Output column name and window size in rows for each trailing precipitation total.
TRAILING_TOTAL_WINDOWS = {"precip_last_7": 7, "precip_last_30": 30}

# Accuracy of random guessing.
BASELINE_ACCURACY = 0.5

_STATION_MONTH = ("station_id", "year_start", "month_start")
_STATION_YEAR = ("station_id", "year_start")
_VERSION_MONTH = ("model_version", "month_start")


class StationState(StreamJob):
    """Maintains each station's wet-day streak and trailing precipitation totals.

    A late-arriving row can merge two streaks of any length, so the full history must be retained.
    It is pre-aggregated by month and year, so a micro-batch rereads only the daily rows of affected
    months, the monthly aggregates of affected years, and the yearly aggregates of affected stations.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        year_key_ddl = "station_id bigint, year_start date"
        month_key_ddl = f"{year_key_ddl}, month_start date"
        daily_schema = f"{month_key_ddl}, obs_date date, precipitation_sum double, fetched_at timestamp_ntz"
        summary_ddl = "n_dates bigint, last_date date, wet_run int"
        span_ddl = f"{summary_ddl}, recent array<double>"
        state_schema = f"station_id bigint, {summary_ddl}, {format_ddl_columns(TRAILING_TOTAL_WINDOWS)}"
        self.days = self.table(
            "days", daily_schema, (*_STATION_MONTH, "obs_date"), dated_by="month_start"
        )
        self.months = self.derived_table(
            "months",
            f"{month_key_ddl}, {span_ddl}",
            _STATION_MONTH,
            dated_by="year_start",
        )
        self.years = self.derived_table(
            "years", f"{year_key_ddl}, {span_ddl}", _STATION_YEAR
        )
        self.state = self.derived_table("state", state_schema, STATION_KEY)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        period_columns = {
            f"{unit}_start": F.trunc("obs_date", unit) for unit in ("year", "month")
        }
        updates_df = batch_df.withColumns(period_columns)
        self.days.upsert_latest(updates_df)
        precipitation = F.col("precipitation_sum")
        daily_df = self.days.read(
            matching=updates_df.select(*_STATION_MONTH)
        ).withColumns(
            {
                "n_dates": F.lit(1).cast("long"),
                "last_date": F.col("obs_date"),
                "wet_run": is_wet(precipitation).cast("int"),
                "recent": F.array(precipitation),
            }
        )
        self.months.upsert(stamped(_merge_spans(daily_df, _STATION_MONTH), batch_no))
        monthly_df = self.months.read(matching=updates_df.select(*_STATION_YEAR))
        self.years.upsert(stamped(_merge_spans(monthly_df, _STATION_YEAR), batch_no))
        stations_df = _merge_spans(
            self.years.read(matching=updates_df.select(*STATION_KEY)), STATION_KEY
        )
        totals = {
            name: _trailing_total(size) for name, size in TRAILING_TOTAL_WINDOWS.items()
        }
        self.state.upsert(stamped(stations_df.withColumns(totals), batch_no))

    def result(self) -> DataFrame:
        return self.state.read().drop("batch_no")


class AccuracyMonitor(StreamJob):
    """Maintains confusion matrix counts per model version and month.

    Counts are stored per partition of the scores table, and each micro-batch recomputes the affected
    partitions. A rescored row thus replaces the earlier one without an explicit retraction.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        confusion_ddl = format_ddl_columns(metrics.CONFUSION_CELLS, "bigint")
        self.scores = self.table(
            "scores",
            SCHEMAS["member_scores"],
            SCORE_KEY,
            ("scored_at",),
            dated_by="base_date",
        )
        self.counts = self.derived_table(
            "monitor",
            f"model_version int, month_start date, bucket bigint, {confusion_ddl}",
            (*_VERSION_MONTH, "bucket"),
            bucketed_by=None,
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.scores.upsert_latest(batch_df)
        group_keys = ["model_version", *self.scores.partition()]
        verifiable_df = filter_verifiable(self.scores.read_partitions(batch_df))
        counts_df = verifiable_df.groupBy(*group_keys).agg(*metrics.confusion_counts())
        updates_df = (
            batch_df.select(*group_keys)
            .distinct()
            .join(counts_df, list(self.counts.keys), "left")
        )
        self.counts.upsert(stamped(updates_df.fillna(0), batch_no))

    def result(self) -> DataFrame:
        return (
            self.counts.read()
            .groupBy(*_VERSION_MONTH)
            .agg(*metrics.sum_confusion_counts())
            .filter(metrics.total_count() > 0)
            .select(
                *_VERSION_MONTH,
                *metrics.CONFUSION_CELLS,
                metrics.accuracy().alias("accuracy"),
                metrics.f1().alias("f1"),
                (metrics.accuracy() < BASELINE_ACCURACY).alias("below_baseline"),
            )
        )


def stream_station_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new daily observations and return each station's wet-day streak and rain totals."""
    job = StationState(spark, output_folder(spark, output_dir, "stream-station-state"))
    return job.catch_up(stream_table(spark, data_dir, "daily_obs"))


def stream_accuracy_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new scores and return monthly accuracy, flagging months below the random baseline."""
    job = AccuracyMonitor(
        spark, output_folder(spark, output_dir, "stream-accuracy-monitor")
    )
    return job.catch_up(stream_table(spark, data_dir, "member_scores"))


def _merge_spans(spans_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Roll up consecutive spans per key, such as days into a month or months into a year.

    A span covers ``n_dates`` rows up to ``last_date``. ``wet_run`` is the length of its trailing
    wet-day streak, and ``recent`` holds its latest precipitation values, newest first.
    """
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("last_date", "n_dates", "wet_run", "recent"))
    )
    wet_run = F.aggregate(
        "parts",
        F.lit(0),
        lambda acc, span: span.wet_run
        + F.when(span.wet_run == span.n_dates, acc).otherwise(0),
    )
    recent = F.slice(
        F.flatten(F.reverse("parts.recent")), 1, max(TRAILING_TOTAL_WINDOWS.values())
    )
    return (
        spans_df.groupBy(*keys)
        .agg(
            F.sum("n_dates").alias("n_dates"),
            F.max("last_date").alias("last_date"),
            sorted_spans.alias("parts"),
        )
        .withColumns({"wet_run": wet_run, "recent": recent})
    )


def _trailing_total(window_size: int) -> Column:
    total = F.aggregate(
        F.slice("recent", 1, window_size), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.when(F.col("n_dates") >= window_size, total)
