"""Compact the append-only observation caches and archive superseded row versions."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrichor.columns import DAILY_MEASURES, DAY_KEY, HOURLY_MEASURES, READING_KEY
from petrichor.functions.weather import nan_to_null
from petrichor.operators.versions import repartition_by_station_month
from petrichor.session import run_concurrently
from petrichor.sources.tables import SCHEMAS
from petrichor.sources.workspace import (
    list_generations,
    materialize,
    output_folder,
    create_local_df,
    temporary,
)

_LAYOUTS = {
    "daily": (DAY_KEY, DAILY_MEASURES),
    "hourly": (READING_KEY, HOURLY_MEASURES),
}


@dataclass(frozen=True)
class StoredCache:
    """A persisted 'daily' or 'hourly' cache and its archive.

    The current cache is the latest committed ``generation=N``. Compaction first writes superseded
    rows to the next archive generation, then writes the next cache generation. Committing the
    latter switches readers to both atomically, so an interrupted run leaves the previous state
    intact. Older cache generations are never read again.
    """

    spark: SparkSession
    folder: str
    name: str

    def begin_with(self, data_dir: str) -> None:
        """Initialize the cache with a copy of the input table, unless it already exists."""
        if not list_generations(self.spark, self._cache):
            source_df = self._read(f"{data_dir}/{self.name}_obs.parquet")
            source_df.write.parquet(f"{self._cache}/generation=0", mode="overwrite")

    def location(self) -> str:
        """Return the current generation's path, which fetches append to between compactions."""
        return f"{self._cache}/generation={self._generation()}"

    def rows(self) -> DataFrame:
        """Read all rows in the current cache generation."""
        return self._read(self.location())

    def archive(self) -> DataFrame:
        """Read the archive, which holds one row per superseded version."""
        generations = range(1, self._generation() + 1)
        return self._read(
            *(f"{self._archive}/generation={number}" for number in generations)
        )

    def compact(self) -> DataFrame:
        """Keep the latest fetch per key and return compaction counts per station and month.

        Nothing is rewritten if the cache has no superseded versions, duplicates or NaN values.
        """
        next_generation = self._generation() + 1
        columns = self.rows().columns
        with temporary(self._fates()) as classified_df:
            if not classified_df.filter("fate <> 'kept' OR had_nan").isEmpty():
                for outcome, folder in (
                    ("archived", self._archive),
                    ("kept", self._cache),
                ):
                    df = classified_df.filter(F.col("fate") == outcome).select(columns)
                    df.write.parquet(
                        f"{folder}/generation={next_generation}", mode="overwrite"
                    )
            return materialize(self._summary(classified_df))

    @property
    def _cache(self) -> str:
        return f"{self.folder}/{self.name}_obs"

    @property
    def _archive(self) -> str:
        return f"{self.folder}/archive/{self.name}_obs"

    def _generation(self) -> int:
        return list_generations(self.spark, self._cache)[-1]

    def _read(self, *paths: str) -> DataFrame:
        schema = SCHEMAS[f"{self.name}_obs"]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _fates(self) -> DataFrame:
        """Classify each cached row as 'kept', 'archived' or 'dropped' in the ``fate`` column.

        Duplicates are marked 'dropped', including duplicates of an already archived version.
        """
        (_, time_col), measures = _LAYOUTS[self.name]
        cached_df = self.rows().withColumn("is_cached", F.lit(True))
        versions_df = cached_df.union(
            self.archive().withColumn("is_cached", F.lit(False))
        )
        key_window = Window.partitionBy("station_id", "_month", time_col)
        previous = F.lag("fetched_at").over(
            key_window.orderBy(F.desc("fetched_at"), "is_cached")
        )
        outcome = F.when(previous.isNull(), "kept").when(
            previous > F.col("fetched_at"), "archived"
        )
        return (
            repartition_by_station_month(versions_df, time_col)
            .withColumn("fate", outcome.otherwise("dropped"))
            .filter("is_cached")
            .withColumn("had_nan", F.isnan(F.greatest(*measures)))
            .withColumns({name: nan_to_null(name) for name in measures})
            .drop("_month", "is_cached")
        )

    def _summary(self, classified_df: DataFrame) -> DataFrame:
        (_, time_col), measures = _LAYOUTS[self.name]
        group_cols = [
            "station_id",
            F.trunc(F.to_date(time_col), "month").alias("month_start"),
        ]
        before_df = classified_df.groupBy(group_cols).agg(
            F.count("*").alias("n_before"),
            F.count_if(F.col("fate") == "archived").alias("n_archived"),
        )
        compacted_by_month = self.rows().groupBy(group_cols)
        after_df = compacted_by_month.agg(
            F.count("*").alias("n_kept"),
            sum(map(F.count, measures)).alias("n_values"),
            F.min("fetched_at").alias("oldest_fetched_at"),
            F.max("fetched_at").alias("newest_fetched_at"),
        )
        return before_df.join(after_df, ["station_id", "month_start"]).select(
            F.lit(self.name).alias("cache"),
            "station_id",
            "month_start",
            "n_before",
            "n_kept",
            "n_archived",
            F.expr("n_before - n_kept - n_archived AS n_dropped"),
            "n_values",
            "oldest_fetched_at",
            "newest_fetched_at",
        )


def compact_caches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact both stored caches and return compaction counts per cache, station and month.

    The first run initializes the caches with copies of the two input tables.
    """
    output_dir = output_folder(spark, output_dir, "compact-caches")

    def compact_cache(name: str) -> DataFrame:
        cache = StoredCache(spark, output_dir, name)
        cache.begin_with(data_dir)
        return cache.compact()

    summaries = run_concurrently(
        spark, *(partial(compact_cache, name) for name in _LAYOUTS)
    )
    return reduce(DataFrame.union, summaries)
