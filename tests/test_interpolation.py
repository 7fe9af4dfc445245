from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from petrichor.operators.interpolation import fill_gaps, fill_gaps_by_day
from petrichor.sources.workspace import create_local_df
from tests.builders import day
from tests.support import collect_column

_ = None


def fill_daily_series(spark, values, offsets=None, **options):
    rows = [
        (1, day(offset), value)
        for offset, value in zip(offsets or range(len(values)), values)
    ]
    df = create_local_df(spark, rows[::-1], "station_id int, obs_date date, x double")
    return fill_gaps(df, ["station_id"], "obs_date", ["x"], **options)


def test_fills_only_first_three_rows_of_gap(spark):
    filled_df = fill_daily_series(spark, [_, 10, _, _, _, _, _, 22, _, 26, _, _, _, _])
    assert collect_column(filled_df, "x") == [
        _,
        10,
        12,
        14,
        16,
        _,
        _,
        22,
        24,
        26,
        26,
        26,
        26,
        _,
    ]
    assert collect_column(filled_df, "n_filled") == [
        0,
        0,
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        0,
        1,
        1,
        1,
        0,
    ]


def test_interpolation_is_time_weighted_and_limit_counts_rows(spark):
    assert collect_column(
        fill_daily_series(spark, [0, _, 10], offsets=[0, 8, 10]), "x"
    ) == [0, 8, 10]
    assert collect_column(fill_daily_series(spark, [0, _, _, 3], limit=1), "x") == [
        0,
        1,
        _,
        3,
    ]


def test_interpolation_ignores_dst_transition(spark):
    rows = [
        (1, datetime(2024, 3, 10, hour), x)
        for hour, x in [(1, 0), (2, _), (3, _), (5, 4)]
    ]
    df = create_local_df(spark, rows, "station_id int, t timestamp_ntz, x double")
    assert collect_column(
        fill_gaps_by_day(df, ["station_id"], "t", ["x"]), "x", "t"
    ) == [0, 1, 2, 4]


values = st.none() | st.none() | st.floats(-50, 50)
gap_seconds_strategy = st.sampled_from([0.25, 1, 3600, 6 * 3600, 86_400, 5 * 86_400])
series_strategy = st.lists(
    st.tuples(gap_seconds_strategy, values, values), min_size=1, max_size=25
)


@pytest.mark.parametrize("operator", [fill_gaps, fill_gaps_by_day])
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(network=st.lists(series_strategy, min_size=12, max_size=12))
def test_interpolation_matches_pandas_per_station(spark, operator, network):
    rows = [
        (station, datetime(2024, 3, 8) + timedelta(seconds=elapsed), x, y)
        for station, steps in enumerate(network)
        for elapsed, (_, x, y) in zip(accumulate(step[0] for step in steps), steps)
    ]
    df = create_local_df(
        spark, rows, "station_id int, t timestamp_ntz, x double, y double"
    )
    result = (
        operator(df.repartition(3), ["station_id"], "t", ["x", "y"])
        .toArrow()
        .to_pandas()
    )

    by_station = (
        pd.DataFrame(rows, columns=df.columns).set_index("t").groupby("station_id")
    )
    expected = pd.concat(
        series[["x", "y"]].astype(float).interpolate("time", limit=3)
        for _, series in by_station
    )
    actual = result.sort_values(["station_id", "t"])[["x", "y"]]
    # pandas interpolates on floating-point epoch nanoseconds, losing precision on sub-second steps.
    np.testing.assert_allclose(actual, expected, atol=1e-4)
