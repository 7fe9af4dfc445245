from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from petrichor.plans import collection, ingest
from petrichor.sources.workspace import materialize, shared_root
from tests.builders import (
    daily_series,
    day,
    hourly_series,
    append_to_table,
    timestamp_at,
    hourly_row,
    payload_row,
)
from tests.support import (
    assert_same_rows,
    simulate_interrupted_write,
    collect_column,
    get_file_mtimes,
)


def make_csv_line(date="2024-01-01", first="1", rest=10):
    return ",".join([date, first, *["2"] * rest])


def test_quarantines_malformed_csv_lines_and_keeps_valid_rows(
    spark, data_dir, output_dir
):
    valid = [
        make_csv_line(first=text)
        for text in ("1.5", "-2e1", "+.5", "3.", "", "NaN", "1.5")
    ]
    # Intentionally malformed lines.
    malformed = [
        *(
            make_csv_line(first=text)
            for text in ("x", " 1", '"1"', "nan", "Inf", "1e999", "1d", "0x1")
        ),
        *(make_csv_line(date=text) for text in ("2023-02-29", "2024-1-1", "", "Date")),
        make_csv_line(rest=9),
        make_csv_line(rest=11),
        " ",
    ]
    text = (
        "\r\n".join(["date,a,b", *valid[:3], "", *malformed])
        + "\ndate\n"
        + "\n".join(valid[3:])
    )
    empty_file = {"file_id": 1, "station_id": 1, "written_at": timestamp_at(0)}
    append_to_table(
        data_dir,
        "daily_csv_files",
        [empty_file, empty_file | {"file_id": 2, "csv_text": text}],
    )

    parsed_df = ingest.scan_daily_csv(spark, data_dir, output_dir)
    max_temperatures = collect_column(
        parsed_df, "temperature_2m_max", "temperature_2m_max"
    )
    assert max_temperatures == [-20, 0.5, 1.5, 1.5, 3, None, None]
    assert (
        collect_column(
            spark.read.parquet(f"{output_dir}/quarantine"), "line", "line_no"
        )
        == malformed
    )


def test_csv_roundtrip_is_lossless(spark, data_dir, output_dir):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 1, 123456)
    rows = [
        hourly_row(0, temperature_2m=0.1 + 0.2, pressure_msl=1e-300),
        hourly_row(
            1, temperature_2m=None, relative_humidity_2m=None, pressure_msl=None
        ),
        hourly_row(0, obs_time=dst_gap_time),
    ]
    append_to_table(data_dir, "hourly_obs", rows)
    source_df = spark.read.parquet(f"{data_dir}/hourly_obs.parquet").drop("fetched_at")
    for _ in range(2):
        assert_same_rows(
            ingest.hourly_csv_roundtrip(spark, data_dir, output_dir), source_df, 0
        )
    csv_text = "".join(path.read_text() for path in Path(output_dir).rglob("*.csv"))
    assert csv_text.startswith("station_id,obs_time,temperature_2m,")
    assert ",,,\n" in csv_text


def test_collection_reuses_complete_cache_and_rebuilds_incomplete_cache(
    spark, data_dir, output_dir
):
    append_to_table(
        data_dir, "archive_payloads", [payload_row(1, "daily", daily_series([0]))]
    )
    initial_df = collection.collect_history(spark, data_dir, output_dir)
    assert collect_column(initial_df, "hourly_morning_pressure") == [None]

    new_payloads = [
        payload_row(2, "daily", daily_series([1])),
        payload_row(3, "hourly", hourly_series([7])),
    ]
    append_to_table(data_dir, "archive_payloads", new_payloads)
    daily_cache_mtimes = get_file_mtimes(f"{output_dir}/daily_cache")
    simulate_interrupted_write(f"{output_dir}/hourly_cache")
    resumed_df = collection.collect_history(spark, data_dir, output_dir)
    assert collect_column(resumed_df, "hourly_morning_pressure") == [10]
    assert get_file_mtimes(f"{output_dir}/daily_cache") == daily_cache_mtimes

    rebuilt_df = collection.collect_history(
        spark, data_dir, output_dir, reuse_caches=False
    )
    assert collect_column(rebuilt_df, "obs_date") == [day(0), day(1)]


def test_materialize_writes_under_shared_root(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert shared_root(spark).removeprefix("file:") in file


def test_shared_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_csv_timestamps_use_shortest_lossless_format(spark, data_dir, output_dir):
    iso_strings = [
        "2024-03-10T00:00",
        "2024-03-10T02:00:00.5",
        "2024-03-10T02:00:10",
        "2024-03-10T02:30",
    ]
    timestamps = list(map(datetime.fromisoformat, iso_strings))
    append_to_table(
        data_dir, "hourly_obs", [hourly_row(0, obs_time=ts) for ts in timestamps]
    )
    exported_df = ingest.hourly_csv_roundtrip(spark, data_dir, output_dir)
    assert collect_column(exported_df, "obs_time", "obs_time") == timestamps
    raw_csv_df = spark.read.csv(f"{output_dir}/hourly_cache", header=True)
    assert collect_column(raw_csv_df, "obs_time", "obs_time") == iso_strings
