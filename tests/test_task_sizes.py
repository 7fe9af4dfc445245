"""Tests that stages buffering rows in memory scale task count, not task size, with their input."""

import pytest
from pyspark.sql import functions as F

from petrichor.defaults import HOLDOUT_START
from petrichor.operators.lookahead import with_past_only_inputs
from petrichor.plans.collection import (
    FEATURE_WINDOW_WIDTH,
    build_raw_for_features_since,
)
from tests.builders import daily_row, append_history

VALUES_PER_TASK = "petrichor.operators.partitioning.VALUES_PER_TASK"


@pytest.fixture
def history(data_dir):
    append_history(
        data_dir, [daily_row(n, station) for n in range(40) for station in range(100)]
    )
    return data_dir


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_audit_window_partition_count_scales_with_input_size(
    spark, history, monkeypatch
):
    monkeypatch.setattr(VALUES_PER_TASK, 200 * FEATURE_WINDOW_WIDTH)
    df = with_past_only_inputs(
        build_raw_for_features_since(spark, history, HOLDOUT_START)
    )
    assert df.select("station_id").rdd.getNumPartitions() >= 4000 / 200
