"""Tests that boosters share Spark jobs and train the same trees regardless of partitioning."""

import pickle
import uuid
from contextlib import closing, contextmanager
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from petrichor.columns import LABEL, MODEL_INPUTS
from petrichor.sources.workspace import RollingCache, exists, materialize


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic features for three stations from 2012 to 2024."""
    noise = {name: f"double(pmod(hash(id, '{name}'), 30))" for name in MODEL_INPUTS}
    keys = {
        "station_id": "id % 3",
        "obs_date": "date_add(DATE '2012-01-01', int(id DIV 3))",
    }
    df = spark.range(14_000).withColumns(
        {k: F.expr(v) for k, v in (noise | keys).items()}
    )
    label = F.expr("int(dew_point + month + pmod(hash(id), 30) > 47)")
    return materialize(df.withColumn(LABEL, label))


@contextmanager
def assert_fewer_jobs_than(spark, limit):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group_id)) < limit


def test_rolling_cache_retains_only_latest_rdd_and_checkpoint(spark):
    with closing(RollingCache(spark, checkpoint_every=2)) as cache:
        cache.keep(spark.sparkContext.range(4, numSlices=2))
        first_rdd = cache.rows
        for _ in range(2):
            cache.keep(cache.rows.map(lambda x: x + 1))
        assert cache.rows.collect() == [2, 3, 4, 5]
        assert exists(spark, cache.rows.getCheckpointFile())
        assert not first_rdd.is_cached and not exists(
            spark, first_rdd.getCheckpointFile()
        )
    assert not cache.rows.is_cached and not exists(
        spark, cache.rows.getCheckpointFile()
    )


def record_partition_metrics(monkeypatch, metric_fn):
    """Return a list that records `metric_fn` summed over the partitions of each cached RDD."""
    totals, original_keep = [], RollingCache.keep

    def keep_and_record(cache, rdd):
        original_keep(cache, rdd)
        totals.append(cache.rows.glom().map(metric_fn).sum())

    monkeypatch.setattr(RollingCache, "keep", keep_and_record)
    return totals
