"""Tests that streaming matches batch results despite out-of-order data, duplicates and restarts."""

import numpy as np
import pyarrow.compute as pc
import pytest
from petrichor.streaming import monitors
from tests.builders import (
    daily_row,
    day,
    make_df,
    append_to_table,
    score,
)
from tests.support import collect_column


def test_late_correction_merges_rain_streaks_across_years(spark, data_dir, output_dir):
    rows = [
        daily_row(n, precipitation_sum=0 if n in (0, 400) else 2) for n in range(740)
    ]
    append_to_table(
        data_dir,
        "daily_obs",
        [*rows, daily_row(0, station_id=2, precipitation_sum=None)],
    )
    state_df = monitors.stream_station_state(spark, data_dir, output_dir)
    assert sorted(state_df.collect()) == [
        (1, 740, day(739), 339, 14, 60),
        (2, 1, day(0), 0, None, None),
    ]

    append_to_table(data_dir, "daily_obs", [daily_row(400, fetched=1)])
    state_df = monitors.stream_station_state(spark, data_dir, output_dir)
    assert collect_column(state_df, "wet_run", "station_id") == [739, 0]


def test_month_is_dropped_when_all_scores_are_retracted(spark, data_dir, output_dir):
    append_to_table(data_dir, "member_scores", [score(0, 0.9, 1), score(40, 0.9, 0)])
    monthly_df = monitors.stream_accuracy_monitor(spark, data_dir, output_dir)
    assert collect_column(monthly_df, "below_baseline", "month_start") == [False, True]

    append_to_table(
        data_dir,
        "member_scores",
        [score(0, 0.9, None, scored=1), score(40, 0.1, 0, scored=-1)],
    )
    monthly_df = monitors.stream_accuracy_monitor(spark, data_dir, output_dir)
    assert monthly_df.collect() == [(1, day(31), 0, 1, 0, 0, 0, 0, True)]


def test_rescoring_is_idempotent_after_interruption_and_compaction(spark, output_dir):
    monitor = monitors.AccuracyMonitor(spark, output_dir)
    monitor.process(make_df(spark, "member_scores", [score(0, 0.9, 1)]), 0)
    rescored_df = make_df(spark, "member_scores", [score(0, 0.1, 1, scored=1)])
    monitor.scores.upsert_latest(rescored_df)
    for _ in range(2):
        monitor.scores.compact()
        monitor.counts.compact()
        monitor.process(rescored_df, 1)
        assert monitor.result().select("tp", "fn").collect() == [(0, 1)]
