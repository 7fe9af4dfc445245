"""Score feature rows with fitted trees, one Arrow batch at a time and without a shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.columns import BOOSTED_MEMBERS, LABEL, format_ddl_columns
from petrichor.functions.decisions import mean_probability, predicted_class
from petrichor.models.ensemble import Ensemble


def input_vector(df: DataFrame, inputs: Sequence[str]) -> Column:
    """Assemble the input columns, in the order given, into an array column named ``inputs``."""
    if missing := set(inputs) - set(df.columns):
        raise ValueError(f"The table lacks the model inputs {sorted(missing)}")
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in inputs)})").alias(
        "inputs"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, n_inputs: int) -> np.ndarray:
    """Convert a column of input vectors to an (n_rows, n_inputs) matrix. Nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_inputs)


def with_scores(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add each member's probability, their mean ``probability`` and the ``predicted`` class.

    All added columns are null for rows with a missing input.
    """
    columns = [f"p_{name}" for name in ensemble.members]

    @F.arrow_udf(format_ddl_columns(columns))
    def member_probabilities(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, len(ensemble.inputs))
        has_missing = np.isnan(matrix).any(axis=1)
        scores = [ensemble.probability(name, matrix) for name in ensemble.members]
        return pa.StructArray.from_arrays(
            [pa.array(p, mask=has_missing) for p in scores], columns
        )

    return (
        df.withColumn("_votes", member_probabilities(input_vector(df, ensemble.inputs)))
        .select("*", "_votes.*")
        .drop("_votes")
        .withColumn("probability", mean_probability(columns))
        .withColumn("predicted", predicted_class(F.col("probability")))
    )


def learning_curves(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute both boosters' log loss and accuracy on labelled rows after each boosting round."""
    boosters = {name: ensemble.members[name] for name in BOOSTED_MEMBERS}
    n_inputs = len(ensemble.inputs)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["inputs"], n_inputs)
            is_rain = batch[LABEL].to_numpy() == 1
            for name, trees in boosters.items():
                margins = trees.leaf_values(matrix).cumsum(axis=0)
                n_trees = len(margins)
                yield pa.record_batch(
                    {
                        "member_name": [name] * n_trees,
                        "n_trees": np.arange(1, n_trees + 1, dtype=np.int32),
                        "n_rows": np.full(n_trees, len(matrix)),
                        "loss": np.logaddexp(
                            0, np.where(is_rain, -margins, margins)
                        ).sum(axis=1),
                        "n_right": ((margins > 0) == is_rain).sum(axis=1),
                    }
                )

    schema = (
        "member_name string, n_trees int, n_rows bigint, loss double, n_right bigint"
    )
    return (
        df.select(input_vector(df, ensemble.inputs), LABEL)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("member_name", "n_trees")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("loss") / F.sum("n_rows")).alias("log_loss"),
            (F.sum("n_right") / F.sum("n_rows")).alias("accuracy"),
        )
    )
