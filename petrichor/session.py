"""SparkSession configuration and a helper for running jobs concurrently in one session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark renders the plan for its listeners after every stage, in full detail by default.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature plan compiles dozens of classes; the default of 100 evicts them between jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Response bodies reach 700 KB, so the default batch of 4,096 rows could take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A small upsert can touch hundreds of table partitions, which one task would write serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("petrichor").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run independent steps on ``max_workers`` threads (default: one each) to keep executors busy.

    Waits for all steps and returns their results in order. Steps inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
