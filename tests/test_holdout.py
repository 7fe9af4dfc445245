"""Tests for holdout input pruning and lookahead leakage from gap filling."""

import random

import pytest
from pyspark.sql import functions as F

from petrichor.columns import (
    DAY_KEY,
    DAYPART_MEASURES,
    MODEL_INPUTS,
    RAW_MEASURES,
    RAW_SCHEMA,
)
from petrichor.operators.features import labelled_features, unlabelled_features
from petrichor.operators.folds import in_holdout
from petrichor.operators.lookahead import with_past_only_inputs
from petrichor.plans.audit import lookahead_audit
from petrichor.plans.features import features_from_caches, holdout_features
from petrichor.sources.workspace import materialize
from tests.builders import (
    daily_row,
    day,
    ensemble_nodes,
    make_df,
    append_to_table,
    append_history,
    hourly_row,
)
from tests.support import assert_same_rows, collect_column


def test_pruned_holdout_matches_full_computation(spark, sample, features):
    assert_same_rows(holdout_features(spark, sample), features.filter(in_holdout()))


def test_interpolation_and_rain_streak_span_long_gap_before_holdout(spark, data_dir):
    days = [*range(-500, -400), *range(5)]
    days_with_readings = [offset for offset in days if offset not in (-402, -401, 0)]
    append_to_table(
        data_dir, "daily_obs", [*map(daily_row, days), daily_row(-401, fetched=1)]
    )
    readings = [
        hourly_row(24 * n + hour, pressure_msl=n)
        for n in days_with_readings
        for hour in (7, 16)
    ]
    append_to_table(data_dir, "hourly_obs", readings)
    holdout_df = materialize(holdout_features(spark, data_dir))
    assert collect_column(holdout_df, "hourly_morning_pressure") == pytest.approx(
        [0, 1, 2, 3]
    )
    assert collect_column(holdout_df, "rain_streak") == [100, 101, 102, 103]
    assert_same_rows(
        holdout_df, features_from_caches(spark, data_dir).filter(in_holdout())
    )


def test_past_only_inputs_match_point_in_time_features(spark):
    rng, rows = random.Random(0), []
    for station in range(30):
        station_rows = [
            daily_row(n, station) for n in sorted(rng.sample(range(70), 60))
        ]
        for measure in RAW_MEASURES:
            for row in station_rows:
                row[measure] = rng.uniform(0.5, 2)
            for _ in range(1 if measure in DAYPART_MEASURES else 3):
                for row in station_rows[rng.randrange(1, 60) :][: rng.randint(1, 3)]:
                    row[measure] = None
        rows += station_rows
    raw_df = make_df(spark, RAW_SCHEMA, rows)
    cutoffs_df = labelled_features(raw_df).select(
        "station_id", F.col("obs_date").alias("issue_date")
    )
    replayed_df = unlabelled_features(
        raw_df.join(cutoffs_df, "station_id").filter("obs_date <= issue_date")
    )
    expected = (
        replayed_df.filter("obs_date = issue_date")
        .select(*DAY_KEY, *MODEL_INPUTS)
        .toArrow()
    )
    assert expected.num_rows > 500
    assert_same_rows(with_past_only_inputs(raw_df).select(*DAY_KEY, "past.*"), expected)


def test_audit_flags_prediction_affected_by_lookahead_leakage(
    spark, data_dir, output_dir
):
    rain = {1: None, 2: 8}
    append_history(
        data_dir,
        [daily_row(n, precipitation_sum=rain.get(n, 0)) for n in range(-30, 4)],
    )
    persistence_tree = ("precipitation_sum", 1.0, (0.2, 1), (0.8, 1))
    append_to_table(data_dir, "ensemble_nodes", ensemble_nodes(forest=persistence_tree))
    assert sorted(lookahead_audit(spark, data_dir, output_dir).collect()) == [
        pytest.approx((1, day(0), 1, 0, 0.4, 0.4, False)),
        pytest.approx((1, day(1), 1, 1, 0.6, 0.4, True)),
        pytest.approx((1, day(2), 0, 0, 0.6, 0.6, False)),
    ]
    report_df = spark.read.csv(f"{output_dir}/lookahead", header=True, inferSchema=True)
    assert sorted(report_df.collect()) == [
        ("past_only", 3, 0, 0),
        ("usual", 3, 1 / 3, 0.5),
    ]
