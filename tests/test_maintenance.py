from math import nan

from petrichor.plans.maintenance import StoredCache
from petrichor.sources.workspace import temporary
from tests.builders import (
    daily_row,
    day,
    make_df,
    append_to_table,
    timestamp_at,
    hourly_row,
)
from tests.support import simulate_interrupted_write, get_file_mtimes


def collect_record_versions(df):
    return sorted(df.select("obs_date", "fetched_at", "precipitation_sum").collect())


def test_compaction_recovers_from_interruption_and_archives_versions_once(
    spark, data_dir, output_dir
):
    old_row = daily_row(0)
    new_row = daily_row(0, fetched=1, precipitation_sum=nan)
    append_to_table(
        data_dir, "daily_obs", [old_row, old_row, new_row, new_row, daily_row(1)]
    )
    cache = StoredCache(spark, output_dir, "daily")
    cache.begin_with(data_dir)
    cache.compact()
    simulate_interrupted_write(cache.location())
    assert (cache.rows().count(), cache.archive().count()) == (5, 0)

    assert cache.compact().collect() == [
        ("daily", 1, day(0), 5, 2, 1, 2, 21, timestamp_at(0), timestamp_at(1))
    ]
    assert collect_record_versions(cache.rows()) == [
        (day(0), timestamp_at(1), None),
        (day(1), timestamp_at(0), 10),
    ]
    assert collect_record_versions(cache.archive()) == [(day(0), timestamp_at(0), 10)]

    mtimes = get_file_mtimes(output_dir)
    assert (
        cache.compact().first()[3:7] == (2, 2, 0, 0)
        and get_file_mtimes(output_dir) == mtimes
    )

    refetched_df = make_df(spark, "daily_obs", [old_row, daily_row(1, fetched=2)])
    refetched_df.write.parquet(cache.location(), mode="append")
    assert cache.compact().first()[3:7] == (4, 2, 1, 1)
    assert collect_record_versions(cache.archive()) == [
        (day(0), timestamp_at(0), 10),
        (day(1), timestamp_at(0), 10),
    ]


def test_compaction_materializes_one_table_with_one_shuffle(
    spark, data_dir, output_dir, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return temporary(df)

    append_to_table(
        data_dir,
        "hourly_obs",
        [hourly_row(0), hourly_row(0), hourly_row(0, fetched=1), hourly_row(1)],
    )
    cache = StoredCache(spark, output_dir, "hourly")
    cache.begin_with(data_dir)
    monkeypatch.setattr(
        "petrichor.plans.maintenance.temporary", explain_and_materialize
    )
    assert cache.compact().first()[3:7] == (4, 2, 1, 1)
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == plans.count("Exchange") == 1
