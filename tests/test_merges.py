import re
from pathlib import Path

import pytest

from petrichor.plans import refresh
from petrichor.plans.features import features_from_caches
from tests.builders import (
    daily_row,
    daily_series,
    append_to_table,
    hourly_row,
    payload_row,
)
from tests.support import assert_same_rows, get_file_mtimes

SCHEMA = "obs_date date, revision int, x double"


def test_incremental_feature_refresh_matches_full_rebuild(
    spark, data_dir, output_dir, tmp_path
):
    daily_rows = [
        daily_row(offset, station) for offset in range(45) for station in (1, 2)
    ]
    hourly_rows = [
        hourly_row(24 * n + h, station)
        for n in range(50)
        for h in (7, 16)
        for station in (1, 2)
    ]
    append_to_table(data_dir, "daily_obs", daily_rows)
    append_to_table(data_dir, "hourly_obs", hourly_rows)
    # A dry day resets a long rain streak, four nulls exceed the fill limit, and two days are new.
    offsets = [3, 36, 37, 38, 39, 45, 46]
    rain = [0, *[10] * 6]
    cloud_cover = [10, None, None, None, None, 10, 10]
    revised_series = daily_series(
        offsets, precipitation_sum=rain, cloud_cover_mean=cloud_cover
    )
    append_to_table(
        data_dir,
        "archive_payloads",
        [payload_row(1, "daily", revised_series, fetched=1)],
    )

    changes_df = refresh.refresh_features(spark, data_dir, output_dir)
    counts = dict(changes_df.groupBy("change").count().collect())
    assert counts == {"updated": 13, "deleted": 1, "inserted": 2}
    store_paths = [
        f"{output_dir}/{name}" for name in ("raw_store", "feature_store", "extents")
    ]
    mtimes = list(map(get_file_mtimes, store_paths))
    assert refresh.refresh_features(spark, data_dir, output_dir).count() == 0
    assert list(map(get_file_mtimes, store_paths)) == mtimes

    merged_dir = str(tmp_path / "merged")
    refetched_rows = [
        daily_row(offset, fetched=1, precipitation_sum=mm, cloud_cover_mean=cover)
        for offset, mm, cover in zip(offsets, rain, cloud_cover)
    ]
    append_to_table(merged_dir, "daily_obs", daily_rows + refetched_rows)
    append_to_table(merged_dir, "hourly_obs", hourly_rows)
    refreshed_df = refresh.open_feature_table(spark, output_dir).read().drop("revision")
    assert_same_rows(refreshed_df, features_from_caches(spark, merged_dir))
