"""Reshaping transformations for report tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrichor.sources.workspace import materialize


def stack_rows(
    key: str, fields_by_key: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Return a generator that unpivots a row into one per ``key`` value, with the given fields."""
    structs = [
        F.struct(
            F.lit(name).alias(key),
            *(value.alias(field) for field, value in fields.items())
        )
        for name, fields in fields_by_key.items()
    ]
    return F.inline(F.array(*structs))


def complete_groups(
    summary_df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    key_values: Iterable[str | int],
) -> DataFrame:
    """Return one row per group and listed ``key`` value, with nulls for missing combinations.

    ``summary_df`` must have at most one row per combination, so no group is larger than
    ``key_values``. Without ``group_cols``, the rows are returned even if ``summary_df`` is empty.
    """
    value_cols = [name for name in summary_df.columns if name not in (*group_cols, key)]
    rows_by_key = F.map_from_entries(
        F.collect_list(F.struct(key, F.struct(*value_cols)))
    )
    return (
        summary_df.groupBy(*group_cols)
        .agg(rows_by_key.alias("_present"))
        .withColumn(key, F.explode(F.lit(list(key_values))))
        .withColumn("_found", F.try_element_at("_present", F.col(key)))
        .select(*group_cols, key, "_found.*")
    )


def with_row_index(df: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ``row_no``, ordered by a unique key.

    Only the row counts of the range partitions are shuffled to a single task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(key).withColumn("_range", F.spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", offset.alias("_earlier"))
    )
    local_index = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    row_no = (F.col("_earlier") + local_index).alias("row_no")
    return partitioned_df.join(offsets_df, "_range").select(*df.columns, row_no)


def rank_inputs(
    scores_df: DataFrame,
    score: Column,
    group_cols: Sequence[str] = (),
    top_n: int | None = None,
) -> DataFrame:
    """Rank each group's features (one per row) by descending score, breaking ties by name."""
    window = Window.partitionBy(*group_cols).orderBy(score.desc(), "feature")
    ranked_df = scores_df.withColumn("position", F.row_number().over(window))
    return ranked_df if top_n is None else ranked_df.filter(F.col("position") <= top_n)
