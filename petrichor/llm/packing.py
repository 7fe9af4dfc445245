"""Best-fit bin packing of token pieces into training sequences, in bulk-synchronous rounds.

Each round range-sorts the pending pieces and the gaps (free space) of all sequences by descending
size. In that order, a piece's best fit is the nearest preceding gap not assigned to a higher-ranked
piece. This is equivalent to bracket matching: a running count of gaps minus pieces gives each row a
nesting level, and a piece is matched to the previous gap on its level. Gap sizes are then updated,
and unmatched pieces are retried in the next round.

Matching is global across partitions. Each round is materialized to the shared file system, and
only counts per size and per range partition are collected to the driver.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrichor.llm.frames import row_struct
from petrichor.sources.workspace import materialize, create_local_df


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, overwriting those columns if present.

    ``length`` is the row's token count. Rows in a sequence are contiguous from offset 0 and total
    at most ``capacity`` tokens. Duplicate rows are placed separately, and ties on length are broken
    by input order. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    """
    row_id = F.monotonically_increasing_id().alias("id")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(row_struct(), row_id)
    )
    state = indexed.filter(F.col("row.length").between(1, capacity)).selectExpr(
        "id", "bigint(row.length) AS size", "false AS is_gap"
    )
    assignments = [
        create_local_df(
            pieces.sparkSession, [], "id bigint, sequence_id bigint, offset bigint"
        )
    ]
    n_sequences = 0
    while True:
        pending_counts, gap_counts = _counts_by_size(state, capacity)
        if not pending_counts.any():
            break
        min_length, max_length = np.flatnonzero(pending_counts)[[0, -1]].tolist()
        length_cutoff = max(min_length, _min_round_length(max_length, capacity))
        pending_counts[:length_cutoff] = 0
        n_new = _min_new_sequences(pending_counts, gap_counts)
        new_sequences = pieces.sparkSession.range(n_sequences, n_sequences + n_new)
        state = state.union(new_sequences.select("id", F.lit(capacity), F.lit(True)))
        n_sequences += n_new

        pieces_per_gap = int(
            -(-pending_counts.sum() // (gap_counts[max_length:].sum() + n_new))
        )
        is_eligible = F.col("size") >= length_cutoff
        matches = _match_pieces_to_gaps(
            _split_gaps_into_slots(
                state.filter(is_eligible), max_length, pieces_per_gap
            )
        )
        carryover = state.filter(
            (F.col("is_gap") | ~is_eligible) & (F.col("size") >= min_length)
        )
        result = materialize(_apply_matches(matches, carryover, capacity))
        assignments.append(
            result.filter("offset IS NOT NULL").select("id", "sequence_id", "offset")
        )
        state = result.filter("offset IS NULL").select("id", "size", "is_gap")
    packed = indexed.join(reduce(DataFrame.union, assignments), "id", "left")
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``token_pieces`` into (sequence_id, ids, offsets) rows.

    ``offsets`` holds the start offset of each piece.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.withColumns({"ids": ids, "offsets": F.col("pieces.offset")}).drop(
        "pieces"
    )


def _counts_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms of pending pieces (row 0) and gaps (row 1)."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _min_round_length(max_length: int, capacity: int) -> int:
    """Return the minimum length eligible for the same round as the longest pending piece.

    Pieces that fit one, two or three to a sequence are packed first, one size class at a time.
    Otherwise, shorter pieces would open new sequences instead of filling the remaining gaps.
    """
    per_sequence = capacity // max_length
    return capacity // (per_sequence + 1) + 1 if per_sequence <= 3 else 1


def _min_new_sequences(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed. A round never opens more than this.

    Pieces of at least a given size only fit gaps of at least that size, which gives one bound
    by token count and one by piece count.
    """
    capacity = len(pending_counts) - 1
    sizes = np.arange(len(pending_counts))
    n_new = 0
    for min_size in np.flatnonzero(pending_counts):
        excess_tokens = (pending_counts - gap_counts)[min_size:] @ sizes[min_size:]
        excess_pieces = pending_counts[min_size:].sum() - gap_counts @ (
            sizes // min_size
        )
        n_new = max(
            n_new,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // min_size)),
        )
    return int(n_new)


def _split_gaps_into_slots(
    state: DataFrame, max_length: int, pieces_per_gap: int
) -> DataFrame:
    """Split large gaps into slots of at least ``max_length``, so short pieces need fewer rounds."""
    slots_per_gap = F.expr(
        f"greatest(1, least(size DIV {max_length}, {pieces_per_gap}))"
    )
    n_slots = F.when(F.col("is_gap"), slots_per_gap).otherwise(1).cast("int")
    slot_size = F.explode(F.array_repeat(F.floor(F.col("size") / n_slots), n_slots))
    return state.select(
        "id", slot_size.alias("size"), "is_gap", F.col("size").alias("room")
    )


def _match_pieces_to_gaps(slots: DataFrame) -> DataFrame:
    """Return each piece with the sequence_id and room of its matched gap, or nulls if unmatched."""
    order = [F.desc("size"), F.desc("is_gap"), F.asc("id")]
    delta = F.when(F.col("is_gap"), 1).otherwise(-1)
    partitioned = slots.repartitionByRange(*order).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    start_depths, depth = [], 0
    for partition_id, net_delta in sorted(
        partitioned.groupBy("part").agg(F.sum(delta)).collect()
    ):
        start_depths.append((partition_id, depth))
        depth += net_delta
    start_depths_df = create_local_df(
        slots.sparkSession, start_depths, "part int, carry bigint"
    )

    window = (
        Window.partitionBy("part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    level = F.col("carry") + F.sum(delta).over(window) + (~F.col("is_gap")).cast("int")
    with_levels = partitioned.join(F.broadcast(start_depths_df), "part").withColumn(
        "level", level
    )
    # Gaps and pieces alternate within a level, with at most one gap and one piece per size.
    previous_gap = F.lag(F.struct("id", "room")).over(
        Window.partitionBy("level").orderBy(*order)
    )
    return (
        with_levels.withColumn("gap", previous_gap)
        .filter("NOT is_gap")
        .select(
            "id", "size", "is_gap", F.col("gap.id").alias("sequence_id"), "gap.room"
        )
    )


def _apply_matches(
    matches: DataFrame, carryover: DataFrame, capacity: int
) -> DataFrame:
    """Assign offsets to matched pieces and shrink each gap by the tokens assigned to it."""
    rows = matches.union(
        carryover.selectExpr("*", "if(is_gap, id, NULL)", "if(is_gap, size, NULL)")
    )
    # Each unassigned piece gets its own window partition.
    by_sequence = Window.partitionBy(F.coalesce("sequence_id", -1 - F.col("id")))
    window = by_sequence.orderBy("is_gap", F.desc("size"), "id")
    preceding_tokens = F.sum("size").over(window) - F.col("size")
    return rows.withColumn("taken", preceding_tokens).selectExpr(
        "id",
        "if(is_gap, size - taken, size) AS size",
        "is_gap",
        "sequence_id",
        f"if(is_gap, NULL, {capacity} - room + taken) AS offset",
    )
