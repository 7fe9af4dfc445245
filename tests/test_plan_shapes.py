"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from petrichor.plans import collection, features, ingest, score_log, series


@pytest.fixture
def plan(spark, small_sample, capsys):
    """Return a function that explains a job with auto-broadcast off, simulating large tables."""

    def get_physical_plan(job):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set("spark.sql.maxMetadataStringLength", 1000)
        job(session, small_sample).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


@pytest.mark.parametrize(
    "job", [features.features_from_caches, features.serving_features]
)
def test_feature_plans_avoid_python_udfs_and_single_partition(plan, job):
    assert not re.search(
        "Python|InArrow|SinglePartition|Cartesian|Broadcast", plan(job)
    )


def test_all_feature_windows_share_one_shuffle(plan):
    keys = get_shuffle_keys(plan(features.features_from_caches))
    assert len(keys) == 4 and keys.count("station_id") == 1


def test_daypart_measures_prunes_unused_column(plan):
    assert "temperature_2m" not in plan(collection.daypart_measures)


def test_select_observations_pushes_down_filters_and_prunes_columns(plan):
    plan_text = plan(ingest.select_observations)
    assert "LessThanOrEqual(obs_date,2025-12-31)" in plan_text
    assert "GreaterThanOrEqual(latitude,30.0)" in plan_text
    assert "cloud_cover_mean" not in plan_text


def test_readings_are_aggregated_by_day_before_station_shuffle(plan):
    lines = plan(series.interpolate_hourly_gaps).splitlines()
    (shuffle_index,) = (
        n for n, line in enumerate(lines) if get_shuffle_keys(line) == ["station_id"]
    )
    assert "Aggregate(keys=[station_id, _day]" in lines[shuffle_index + 1]


def test_score_ranking_partitions_each_model_version_by_score_range(plan):
    keys = get_shuffle_keys(plan(score_log.member_comparison))
    assert "model_version, scorer, range" in keys
