"""Approximate aggregations that use mergeable sketches to avoid a full sort of any group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import HOURLY_MEASURES, MODEL_INPUTS
from petrichor.operators.folds import in_holdout
from petrichor.operators.reshape import stack_rows
from petrichor.plans.features import features_from_caches
from petrichor.sources.tables import read_current_hourly, read_table


def approx_feature_bins(
    spark: SparkSession, data_dir: str, n_bins: int = 255, accuracy: int = 4000
) -> DataFrame:
    """Compute quantile bin edges per feature on the training set, with rank error 1/accuracy."""
    edges = F.percentile_approx(
        "value", [edge / n_bins for edge in range(1, n_bins)], accuracy
    )
    return (
        features_from_caches(spark, data_dir)
        .filter(~in_holdout())
        .unpivot([], list(MODEL_INPUTS), "feature", "value")
        .groupBy("feature")
        .agg(edges.alias("edges"), F.count("*").alias("n_rows"))
        .select("feature", F.posexplode("edges").alias("index", "edge"), "n_rows")
        .select("feature", (F.col("index") + 1).alias("edge_no"), "edge", "n_rows")
    )


def approx_hourly_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per station, calendar month and hourly measure."""
    quantiles = {"q01": 0.01, "q50": 0.5, "q99": 0.99}
    aggregations = [
        F.struct(
            F.count(name).alias("n_values"),
            F.percentile_approx(name, list(quantiles.values()), accuracy).alias(
                "quantiles"
            ),
        ).alias(name)
        for name in HOURLY_MEASURES
    ]
    columns_by_measure = {
        name: {
            "n_values": F.col(f"{name}.n_values"),
            **{
                label: F.col(f"{name}.quantiles")[index]
                for index, label in enumerate(quantiles)
            },
        }
        for name in HOURLY_MEASURES
    }
    return (
        read_current_hourly(spark, data_dir)
        .groupBy("station_id", F.month("obs_time").alias("month"))
        .agg(*aggregations)
        .select("station_id", "month", stack_rows("measure", columns_by_measure))
        .filter(F.col("n_values") > 0)
    )


def approx_network_coverage(
    spark: SparkSession, data_dir: str, standard_error: float = 0.01
) -> DataFrame:
    """Estimate distinct stations, station-days and hourly readings by month, by year and overall.

    The estimates depend only on HyperLogLog registers, each a maximum over hashed values, so
    they are unaffected by duplicates, row order and file layout.
    """
    distinct_keys = {
        "approx_stations": F.col("station_id"),
        "approx_station_days": F.xxhash64("station_id", F.to_date("obs_time")),
        "approx_readings": F.xxhash64("station_id", "obs_time"),
    }
    period = (
        F.when(F.isnull("year"), "all")
        .when(F.isnull("month"), F.format_string("%04d", "year"))
        .otherwise(F.format_string("%04d-%02d", "year", "month"))
    )
    return (
        read_table(spark, data_dir, "hourly_obs")
        .withColumns(
            {"year": F.year("obs_time"), "month": F.month("obs_time"), **distinct_keys}
        )
        .rollup("year", "month")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.approx_count_distinct(name, standard_error).alias(name)
                for name in distinct_keys
            ),
        )
        .select(period.alias("period"), "n_rows", *distinct_keys)
    )
