"""Helpers that keep shuffle partition sizes bounded as a table grows.

Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
Weather data compresses so well that these partitions exceed task memory and spill to disk.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 MB of sort memory.
VALUES_PER_TASK = 8_000_000

# Size in 64-bit words of the filter that ``bloom_prefilter`` broadcasts, regardless of key count.
FILTER_WORDS = 2**18


def estimate_partition_count(df: DataFrame, n_columns: int | None = None) -> int:
    """Estimate the partition count for ``df``. Pass ``n_columns`` if the rows will be widened.

    This triggers a count, so pass a scan rather than an expensive plan.
    """
    n_values = df.count() * (n_columns or len(df.columns))
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(n_values / VALUES_PER_TASK))


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a Bloom filter to ``df`` to shrink the shuffle of a join on ``keys_df``'s columns.

    Each join key, with dates truncated to the month, sets one bit. Rows whose bit is unset are
    dropped, so there are no false negatives.
    """
    dtypes = dict(df.dtypes)
    key_cols = [
        (
            F.trunc(name, "month")
            if dtypes[name] == "date"
            else F.col(name).cast(dtypes[name])
        )
        for name in keys_df.columns
    ]
    bit_idx = (
        F.pmod(F.xxhash64(*key_cols), F.lit(64 * FILTER_WORDS))
        .cast("int")
        .alias("_place")
    )
    word_idx = F.expr("_place DIV 64")
    mask = F.expr("shiftleft(1L, _place % 64)")
    bloom_df = (
        keys_df.select(bit_idx)
        .groupBy(word_idx.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    is_set = (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return (
        df.select("*", bit_idx)
        .join(F.broadcast(bloom_df), is_set, "left_semi")
        .drop("_place")
    )
