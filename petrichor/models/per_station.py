"""Train and apply one class-weighted booster per station."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrichor.columns import DAY_KEY, LABEL, MODEL_INPUTS, NODE_SCHEMA
from petrichor.models.settings import Fit
from petrichor.models.station_trees import fit_booster
from petrichor.models.trees import Trees, sigmoid
from petrichor.operators.partitioning import estimate_partition_count

_MODEL_SCHEMA = f"{NODE_SCHEMA}, station_id bigint"


def fit_station_boosters(
    features: DataFrame, stations: DataFrame, config: Fit, path: str
) -> DataFrame:
    """Fit one booster per (station_id, positive_weight) row, then save and return the node table.

    A station has at most one feature row per date, so each is fitted in a single task and stations
    run in parallel across the cluster. MLlib would run a Spark job per station, tree and level.
    """
    settings = config.settings
    inputs = list(config.inputs)

    def fit_station(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        station_id, positive_weight = key
        pdf = pdf.sort_values("obs_date")
        nodes = fit_booster(
            pdf[inputs], pdf[LABEL].to_numpy() == 1, positive_weight, settings
        )
        return nodes.assign(member_name="weighted", station_id=station_id)

    df = features.where(F.col("obs_date") < F.lit(config.before)).select(
        *DAY_KEY, *inputs, LABEL
    )
    df = df.repartition(estimate_partition_count(df), "station_id")
    if settings.max_rows is not None:
        n_rows = F.count("*").over(Window.partitionBy("station_id"))
        df = df.withColumn("_draw", F.pmod(F.xxhash64(*DAY_KEY), n_rows))
        df = df.where(F.col("_draw") < settings.max_rows)
    (
        df.join(stations, "station_id")
        .groupBy("station_id", "positive_weight")
        .applyInPandas(fit_station, _MODEL_SCHEMA)
        .write.parquet(path, mode="overwrite")
    )
    return features.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)


def score_by_station(df: DataFrame, models: DataFrame) -> DataFrame:
    """Predict ``probability`` for each labelled row using its station's booster.

    Stations without a model are dropped. A station has at most one feature row per date, so its
    rows always fit in a single task.
    """

    def score_station(pdf: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or nodes.empty:
            return pd.DataFrame()
        matrix = pdf[list(MODEL_INPUTS)].to_numpy(float)
        margins = Trees.from_nodes(nodes, MODEL_INPUTS).total(matrix)
        return pdf[[*DAY_KEY, LABEL]].assign(probability=sigmoid(margins))

    return (
        df.select(*DAY_KEY, *MODEL_INPUTS, LABEL)
        .groupBy("station_id")
        .cogroup(models.groupBy("station_id"))
        .applyInPandas(
            score_station,
            f"station_id bigint, obs_date date, {LABEL} int, probability double",
        )
    )
