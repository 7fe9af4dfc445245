import re

import pytest

from petrichor.plans.features import features_from_caches
from petrichor.session import build_session
from petrichor.sources.workspace import materialize
from tests.support import sample_dir


@pytest.fixture(scope="session", autouse=True)
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # A time zone with daylight saving exposes code that treats timestamp_ntz as an instant.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def features(spark, sample):
    return materialize(features_from_caches(spark, sample))


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
