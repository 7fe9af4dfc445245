"""The three-member voting ensemble, persisted as a Parquet table with one row per tree node."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from petrichor.columns import BOOSTED_MEMBERS, MEMBERS, MODEL_INPUTS, NODE_SCHEMA
from petrichor.defaults import HOLDOUT_START, RAIN_THRESHOLD_MM
from petrichor.models.trees import Trees, sigmoid
from petrichor.sources.tables import read_table
from petrichor.sources.workspace import exists, list_generations, is_write_complete

DEFAULT_NAME = "soft vote of weighted, histogram and forest"

# Every scoring task receives the full model, at 56 bytes per node. Model size depends on the
# hyperparameters, not the data volume: the largest default ensemble has 700,000 nodes.
MAX_NODES = 4_000_000


@dataclass(frozen=True)
class Ensemble:
    """Fitted members keyed by name, and the input features that their split indices refer to.

    Also records the rain threshold used for the training labels and the holdout start date.
    """

    members: Mapping[str, Trees]
    inputs: tuple[str, ...] = MODEL_INPUTS
    name: str = DEFAULT_NAME
    rain_threshold: float = RAIN_THRESHOLD_MM
    holdout_start: date = HOLDOUT_START

    def __post_init__(self) -> None:
        check_size(self.members.values())

    def probability(self, member: str, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of rain with one member.

        Boosters sum per-tree log-odds, while the forest averages per-tree probabilities.
        """
        trees = self.members[member]
        leaf_sum = trees.total(matrix)
        return (
            sigmoid(leaf_sum)
            if member in BOOSTED_MEMBERS
            else leaf_sum / len(trees.roots)
        )


def check_size(members: Iterable[Trees]) -> None:
    """Raise ValueError if the members have too many nodes to send to every task."""
    _check_node_count(_count_nodes(members))


def from_nodes(
    nodes: DataFrame, inputs: tuple[str, ...] = MODEL_INPUTS, name: str = DEFAULT_NAME
) -> Ensemble:
    """Build an ensemble from a node table."""
    nodes_pdf = nodes.limit(MAX_NODES + 1).toArrow().to_pandas()
    _check_node_count(len(nodes_pdf))
    nodes_by_member = dict(list(nodes_pdf.groupby("member_name")))
    if missing := set(MEMBERS) - set(nodes_by_member):
        raise ValueError(f"The model lacks the members {sorted(missing)}")
    members = {
        member: Trees.from_nodes(nodes_by_member[member], inputs) for member in MEMBERS
    }
    return Ensemble(members, inputs, name)


def to_nodes(
    spark: SparkSession, ensemble: Ensemble, members: tuple[str, ...] = MEMBERS
) -> DataFrame:
    """Convert an ensemble, or a subset of its members, to a node table."""
    nodes_pdf = pd.concat(
        [ensemble.members[name].to_nodes(name, ensemble.inputs) for name in members]
    )
    return spark.createDataFrame(
        pa.Table.from_pandas(nodes_pdf, preserve_index=False), NODE_SCHEMA
    )


def read_input_ensemble(spark: SparkSession, data_dir: str) -> Ensemble:
    """Read the ensemble from the ``ensemble_nodes`` input table."""
    if not exists(spark, f"{data_dir}/ensemble_nodes.parquet"):
        raise FileNotFoundError(f"{data_dir} holds no ensemble_nodes table")
    return from_nodes(read_table(spark, data_dir, "ensemble_nodes"))


def resolve_ensemble(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Ensemble:
    """Load the model from ``model_dir`` if given, otherwise read the input ensemble."""
    return (
        load_ensemble(spark, model_dir)
        if model_dir
        else read_input_ensemble(spark, data_dir)
    )


def save_ensemble(spark: SparkSession, ensemble: Ensemble, model_dir: str) -> None:
    """Save the ensemble as the current model, storing its metadata in the Parquet schema.

    Each save writes a new generation, so the previous model stays live until the write completes.
    """
    metadata = {
        "name": ensemble.name,
        "inputs": list(ensemble.inputs),
        "nodes": _count_nodes(ensemble.members.values()),
        "rain_threshold": ensemble.rain_threshold,
        "holdout_start": ensemble.holdout_start.isoformat(),
    }
    generation = max(list_generations(spark, model_dir, finished=False), default=0) + 1
    nodes = to_nodes(spark, ensemble).withMetadata("split_feature", metadata)
    nodes.write.parquet(f"{model_dir}/generation={generation}")


def has_ensemble(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``load_ensemble`` would find a model."""
    return is_write_complete(spark, _latest_generation_path(spark, model_dir))


def load_ensemble(spark: SparkSession, model_dir: str) -> Ensemble:
    """Load the latest complete model in ``model_dir``, which may also point to one generation.

    Raises FileNotFoundError if there is no complete model.
    """
    if not has_ensemble(spark, model_dir):
        raise FileNotFoundError(f"{model_dir} holds no finished model; train one first")
    nodes = spark.read.parquet(_latest_generation_path(spark, model_dir))
    metadata = nodes.schema["split_feature"].metadata
    ensemble = from_nodes(nodes, tuple(metadata["inputs"]), metadata["name"])
    if _count_nodes(ensemble.members.values()) != metadata["nodes"]:
        raise ValueError(f"The model in {model_dir} has lost some of its nodes")
    return replace(
        ensemble,
        rain_threshold=metadata.get("rain_threshold", RAIN_THRESHOLD_MM),
        holdout_start=date.fromisoformat(
            metadata.get("holdout_start", str(HOLDOUT_START))
        ),
    )


def _latest_generation_path(spark: SparkSession, model_dir: str) -> str:
    generations = list_generations(spark, model_dir)
    return f"{model_dir}/generation={generations[-1]}" if generations else model_dir


def _count_nodes(members: Iterable[Trees]) -> int:
    return sum(len(trees.value) for trees in members)


def _check_node_count(n_nodes: int) -> None:
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"The model has more than {MAX_NODES:,} nodes, too many to send to tasks"
        )
