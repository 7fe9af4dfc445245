import numpy as np

from petrichor.columns import HOURLY_MEASURES, MODEL_INPUTS
from petrichor.operators.folds import in_holdout
from petrichor.plans import sketches
from petrichor.plans.collection_sql import CURRENT_HOURLY
from tests.builders import append_to_table, read_sample_table
from tests.support import assert_same_rows, run_sql


def assert_near_quantiles(estimates, quantiles, values, rank_error):
    values = np.sort(values)
    estimates = np.asarray(estimates)
    lower_ranks = np.searchsorted(values, estimates - 1e-9)
    upper_ranks = np.searchsorted(values, estimates + 1e-9)
    assert (upper_ranks > lower_ranks).all() and (np.diff(estimates) >= 0).all()
    assert (lower_ranks <= (quantiles + rank_error) * len(values) + 1).all()
    assert (upper_ranks >= (quantiles - rank_error) * len(values) - 1).all()


def test_feature_bins_have_equal_frequency(spark, sample, features):
    training = features.where(~in_holdout()).toPandas()
    bins = sketches.approx_feature_bins(spark, sample).toPandas().sort_values("edge_no")
    assert set(bins["feature"]) == set(MODEL_INPUTS)
    assert set(bins["n_rows"]) == {len(training)}
    for name, edges in bins.groupby("feature"):
        assert list(edges["edge_no"]) == list(range(1, 255))
        assert_near_quantiles(
            edges["edge"], np.arange(1, 255) / 255, training[name], 0.001
        )


def test_hourly_quantiles_are_within_rank_error(spark, sample):
    readings = run_sql(CURRENT_HOURLY, sample).to_pandas()
    readings["month"] = readings["obs_time"].dt.month
    unpivoted = readings.melt(
        ["station_id", "month"], list(HOURLY_MEASURES), "measure"
    ).dropna()
    groups = dict(list(unpivoted.groupby(["station_id", "month", "measure"])["value"]))
    estimates = sketches.approx_hourly_quantiles(spark, sample).collect()
    assert {row[:3]: row.n_values for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        assert_near_quantiles(
            row[4:], np.array([0.01, 0.5, 0.99]), groups[row[:3]], 0.002
        )


def test_distinct_counts_are_within_five_percent(spark, sample):
    readings = (
        read_sample_table(sample, "hourly_obs")
        .select(["station_id", "obs_time"])
        .to_pandas()
    )
    readings["day"] = readings["obs_time"].dt.normalize()
    by_period = {"all": readings}
    for freq in ("Y", "M"):
        by_period |= {
            str(key): group
            for key, group in readings.groupby(readings["day"].dt.to_period(freq))
        }
    estimates = sketches.approx_network_coverage(spark, sample).collect()
    assert {row.period: row.n_rows for row in estimates} == {
        k: len(v) for k, v in by_period.items()
    }
    for row in estimates:
        for estimate, time_cols in zip(row[2:], ([], ["day"], ["obs_time"])):
            exact = len(
                by_period[row.period].drop_duplicates(["station_id", *time_cols])
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_counts_are_unaffected_by_duplicates_and_partitioning(
    spark, sample, data_dir
):
    readings = read_sample_table(sample, "hourly_obs")
    for batch in (readings[50_000:], readings, readings[::10], readings[:50_000]):
        append_to_table(data_dir, "hourly_obs", batch)
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.shuffle.partitions", 3)
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    actual_df = sketches.approx_network_coverage(small_partition_session, data_dir)
    expected_df = sketches.approx_network_coverage(spark, sample)
    assert_same_rows(actual_df.drop("n_rows"), expected_df.drop("n_rows"))
