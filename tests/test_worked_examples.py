"""Tests for reports on small synthetic tables, with hand-computed expected values."""

from datetime import date
from math import log, nan, sqrt

import pytest
from petrichor.plans import climate, drift, ingest, quality, score_log
from tests.builders import (
    daily_row,
    day,
    ensemble_nodes,
    forecast_run,
    append_to_table,
    append_history,
    hourly_row,
    score,
    tree_nodes,
)

_ = None

# After 30 warm-up days, days -4 to -1 are the training set and days 0 to 3 the test set. Exactly
# 1 mm counts as dry, so the training labels are 1, 0, 1, 0 and the test labels are 1, 1, 0, 1.
RAIN = {-3: 4, -1: 4, 0: 1, 1: 5, 2: 5, 4: 2}


@pytest.fixture(scope="module")
def station(tmp_path_factory):
    """Write the RAIN history, two forecast runs and a model scoring 0.6 on dry days, else 0.4."""
    station_dir = str(tmp_path_factory.mktemp("station"))
    append_history(
        station_dir,
        [daily_row(n, precipitation_sum=RAIN.get(n, 0)) for n in range(-34, 5)],
    )
    for first_id, issued, mm, wind in ((1, 1, 0, 190), (3, 3, 3, 350)):
        values = {
            "precipitation_sum": [mm] * 46,
            "wind_direction_10m_dominant": [wind] * 46,
        }
        payloads = forecast_run(
            first_id, issued, range(issued - 40, issued + 6), **values
        )
        append_to_table(station_dir, "forecast_payloads", payloads)
    nodes = ensemble_nodes(
        weighted=("precipitation_sum", 1.0, (log(3), 1), (-log(3), 1)),
        forest=("precipitation_sum", 1.0, (0.4, 1), (0.2, 1)),
    )
    append_to_table(
        station_dir, "ensemble_nodes", nodes + tree_nodes((log(3), 1), tree_no=1)
    )
    return station_dir


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


def test_feature_profile_handles_varying_and_constant_features(spark, station):
    profile_df = drift.feature_profile(spark, station)
    assert_rows(
        profile_df.filter("feature IN ('precipitation_sum', 'month')"),
        ("month", 12, 0, 1, 0, _, _),
        ("precipitation_sum", 2, 2, 2.75, sqrt(51 / 4 - 2.75**2), 0.375, -1),
    )


def test_provider_error_wraps_180_degrees_to_negative(spark, station):
    errors_df = drift.provider_forecast_error(spark, station)
    assert_rows(
        errors_df.filter("mae > 0 AND lead_days IN (0, 3, 4)"),
        (0, "precipitation_sum", 2, -1, 4, sqrt(17)),
        (0, "wind_direction_10m_dominant", 2, -100, 100, sqrt((180**2 + 20**2) / 2)),
        (3, "precipitation_sum", 1, -2, 2, 2),
        (3, "wind_direction_10m_dominant", 1, -180, 180, 180),
    )


def test_serving_skew_compares_each_day_once_per_later_forecast_run(spark, station):
    # Differences are 0, -4, 0, -4, -1 for the first run and 3, -1, 3, -1, 2, -2, -2 for the second.
    skew_df = drift.serving_skew(spark, station).filter("feature = 'precipitation_sum'")
    assert_rows(skew_df, ("precipitation_sum", 12, -7 / 12, 23 / 12, 4))


def test_reliability_table_assigns_probability_one_to_last_bucket(spark, data_dir):
    predictions = [
        (1.0, 1),
        (0.9375, 0),
        (0.5, 1),
        (0.0, 0),
        (0.25, _),
        ((0.25, nan, 0.25), 1),
    ]
    append_to_table(
        data_dir,
        "member_scores",
        [score(n, *pred) for n, pred in enumerate(predictions)],
    )
    bucket_stats = {0: (1, 0, 0), 5: (1, 0.5, 1), 9: (2, 0.96875, 0.5)}
    expected = (
        (1, bucket, *bucket_stats.get(bucket, (0, _, _))) for bucket in range(10)
    )
    assert_rows(score_log.reliability_table(spark, data_dir), *expected)


def test_select_observations_bounds_are_inclusive(spark, data_dir):
    coords = [(60, -130), (30, 30), (60.01, 0), (nan, 0), (45, _)]
    stations = [
        {"station_id": n, "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(coords)
    ]
    append_to_table(data_dir, "stations", stations)
    rows = [daily_row(offset, station) for station in range(6) for offset in (730, 731)]
    append_to_table(
        data_dir,
        "daily_obs",
        [*rows, daily_row(730, 1, fetched=1, precipitation_sum=nan)],
    )
    assert_rows(
        ingest.select_observations(spark, data_dir),
        (0, date(2025, 12, 31), _, 60, -130, 10, 10, 10),
        (1, date(2025, 12, 31), _, 30, 30, 10, 10, _),
    )


def test_station_coverage_and_backfill_chunks(spark, data_dir):
    append_to_table(data_dir, "stations", [{"station_id": 1}, {"station_id": 2}])
    append_to_table(
        data_dir, "daily_obs", [daily_row(offset) for offset in (-1, 0, 0, 2, 6)]
    )
    append_to_table(
        data_dir,
        "hourly_obs",
        [hourly_row(hours) for hours in (0, 0, 23.99, 24)] + [hourly_row(0, 3)],
    )
    assert_rows(
        quality.station_coverage(spark, data_dir),
        (1, 5, 4, day(-1), day(6), 4, 3, 3, 3, 1),
        (2, 0, 0, _, _, 0, 0, 0, 0, 0),
    )
    assert_rows(
        quality.hourly_backfill_chunks(spark, data_dir),
        (1, date(2022, 1, 1), date(2023, 12, 31), 1, 1, day(-1), day(-1)),
        (1, date(2024, 1, 1), date(2025, 12, 31), 3, 2, day(2), day(6)),
    )


def test_plausibility_checks_accept_boundary_values_and_skip_only_null_comparisons(
    spark, data_dir
):
    boundary_values = {
        "cloud_cover_mean": 100,
        "precipitation_hours": 24,
        "wind_speed_10m_max": 0,
    }
    rows = [
        daily_row(0, **boundary_values),
        daily_row(1, temperature_2m_mean=_, temperature_2m_min=11),
        daily_row(2, relative_humidity_2m_min=101),
        daily_row(3, precipitation_sum=-1, wind_direction_10m_dominant=nan),
        daily_row(4, wind_direction_10m_dominant=361),
    ]
    append_to_table(data_dir, "daily_obs", rows)
    readings = [hourly_row(1, temperature_2m=10.25), hourly_row(97, temperature_2m=9.5)]
    append_to_table(data_dir, "hourly_obs", readings)
    assert_rows(
        quality.implausible_observations(spark, data_dir).drop("station_id"),
        (day(1), "temperature_order"),
        (day(2), "humidity_order"),
        (day(2), "percent_range"),
        (day(3), "precipitation_range"),
        (day(4), "hourly_temperature"),
        (day(4), "wind_range"),
    )


def test_row_loss_counts_each_row_under_first_drop_reason(spark, data_dir):
    # Day 35 stays null after gap filling, and the wind trend for day 38 uses it as a lagged input.
    rows = [
        daily_row(n, wind_speed_10m_max=_ if 32 <= n <= 35 else 1) for n in range(45)
    ]
    append_history(data_dir, [*rows, daily_row(0, station_id=2)])
    assert_rows(
        quality.feature_row_loss(spark, data_dir),
        (1, 45, 30, 1, 1, 1, 12),
        (2, 1, 1, 0, 0, 0, 0),
    )


def test_revision_report_compares_first_and_last_fetch(spark, data_dir):
    fetches = [(1, 99, 2), (5, 2), (nan, 1), (1, _), (7, 7), (7,)]
    rows = [
        daily_row(offset, fetched=fetched, precipitation_sum=mm)
        for offset, values in enumerate(fetches)
        for fetched, mm in enumerate(values)
    ]
    append_to_table(data_dir, "daily_obs", rows * 2)
    report_df = quality.revision_report(spark, data_dir)
    assert_rows(
        report_df.filter("measure IN ('precipitation_sum', 'cloud_cover_mean')"),
        (1, "cloud_cover_mean", 5, 0, 0, 0, _, _),
        (1, "precipitation_sum", 5, 1, 1, 2, 2, 3),
    )


def test_climatology_transitions_cross_month_boundaries_but_not_gaps(spark, data_dir):
    rain = {0: 0.1, 1: 1, 2: 2.9, 3: nan, 30: 4, 31: 2, 33: 0}
    append_to_table(
        data_dir,
        "daily_obs",
        [daily_row(n, precipitation_sum=mm) for n, mm in rain.items()],
    )
    assert_rows(
        climate.monthly_rain_climatology(spark, data_dir),
        (1, 1, 4, 2, 0.5, 0.75, 1, 0.5),
        (1, 2, 2, 1, 0.5, 0.5, _, _),
    )
