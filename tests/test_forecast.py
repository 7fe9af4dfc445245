import json
from pathlib import Path

import pytest

from petrichor.plans import features
from tests.builders import forecast_run, append_to_table
from tests.support import collect_column

WINDOW = range(46)


def test_serving_window_is_applied_before_computing_rain_streak(spark, data_dir):
    append_to_table(data_dir, "forecast_payloads", forecast_run(1, 40, range(-20, 60)))
    assert collect_column(
        features.serving_features(spark, data_dir), "rain_streak"
    ) == list(range(30, 46))
