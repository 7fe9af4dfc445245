"""Tests for the shuffle volume of bulk upserts and their lookups."""

import pytest
from pyspark.sql import functions as F

from petrichor.operators import partitioning
from petrichor.sources.workspace import create_local_df
from tests.builders import daily_row, day, make_df


@pytest.mark.parametrize(
    ("n_words", "most"), [(1, 1500), (partitioning.FILTER_WORDS, 50)]
)
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, n_words, most):
    monkeypatch.setattr(partitioning, "FILTER_WORDS", n_words)
    df = make_df(
        spark, "daily_obs", [daily_row(31 * (n % 20), n // 20) for n in range(2000)]
    )
    keys_df = create_local_df(
        spark, [(n, day(31)) for n in range(50)], "station_id int, obs_date date"
    )
    filtered_df = partitioning.bloom_prefilter(df, keys_df)
    assert filtered_df.columns == df.columns and filtered_df.count() <= most
    assert (
        filtered_df.filter(
            (F.col("station_id") < 50) & (F.col("obs_date") == day(31))
        ).count()
        == 50
    )
