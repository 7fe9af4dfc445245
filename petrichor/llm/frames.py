"""DataFrame helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.sources.workspace import materialize, create_local_df

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20


def row_key() -> Column:
    """Build a composite key that distinguishes documents even if ``doc_id`` is null or reused."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack ``row``, replacing its text and updating any ``n_chars`` if ``text`` is not null."""
    row_schema = df.schema["row"].dataType
    row = F.col("row").withField("text", F.coalesce(text, "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length(text).cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the right side of a join and add a broadcast hint if it is small enough.

    Larger tables are shuffled. Materializing makes them a plain scan, which lets adaptive query
    execution split skewed keys on the other side; Spark cannot do this right after an aggregate.
    """
    return broadcast_if_small(materialize(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized table for broadcast if its row count and JSON size are within limits."""
    if df.count() > MAX_BROADCAST_ROWS:
        return df
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def salt_by_weight(
    df: DataFrame, keys: list[str], weight: Column, limit: int
) -> DataFrame:
    """Add a ``part`` salt splitting each key's distinct rows into buckets of weight ~``limit``."""
    bucket_counts = df.groupBy(keys).agg(F.ceil(F.sum(weight) / limit).alias("parts"))
    joined = df.join(
        materialize_lookup(bucket_counts.filter("parts > 1")), keys, "left"
    )
    salt = F.pmod(F.xxhash64(*df.columns), F.coalesce("parts", F.lit(1)))
    return joined.select(*df.columns, salt.alias("part"))


def split_broadcast_blocks(
    df: DataFrame, weight: Column, limit: int
) -> list[DataFrame]:
    """Hash-partition distinct rows into blocks small enough to broadcast one at a time.

    Returns at least one block. Each has a measured weight of at most ``limit`` or is a single row.
    """
    deduped = materialize(df.distinct())
    n_blocks = 1
    while True:
        block = F.pmod(F.xxhash64(*deduped.columns), F.lit(n_blocks))
        sizes = deduped.groupBy(block).agg(
            F.sum(weight).alias("weight"), F.count("*").alias("rows")
        )
        max_weight = sizes.filter("rows > 1").agg(F.max("weight")).first()[0] or 0
        if max_weight <= limit:
            block_ids = sorted(block_id for block_id, *_ in sizes.collect())
            return [deduped.filter(block == block_id) for block_id in block_ids] or [
                deduped
            ]
        n_blocks = math.ceil(n_blocks * 1.25 * max_weight / limit)


def labelled_sample(
    labels: DataFrame, documents: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic training sample (place, label, text) within the row and byte limits.

    ``labels`` has columns (label, text_hash, text_bytes); see ``text_summary``. Rows are
    deduplicated, those without a label or text are dropped, and texts are never truncated. The
    sample is balanced across labels as far as each label's row count allows.
    """
    valid_labels = materialize(
        labels.filter("label IS NOT NULL AND text_bytes > 0").distinct()
    )
    label_counts = materialize_lookup(valid_labels.groupBy("label").count())
    rank_in_label = F.pmod("text_hash", F.lit(2**40)) / 2**40 * F.col("count")
    # Pre-filter candidates; otherwise every task would send a full sample's worth of rows.
    candidates = valid_labels.join(label_counts, "label").filter(
        rank_in_label < 2 * max_rows + 50
    )
    top_candidates = candidates.orderBy(rank_in_label, "text_hash", "label").limit(
        max_rows
    )
    selected_rows = []
    for row in top_candidates.collect():
        if row.text_bytes <= max_bytes:
            max_bytes -= row.text_bytes
            selected_rows.append((len(selected_rows), row.label, row.text_hash))
    schema = f"place int, label {valid_labels.schema['label'].dataType.simpleString()}, text_hash bigint"
    sample_keys = F.broadcast(
        create_local_df(documents.sparkSession, selected_rows, schema)
    )
    texts = documents.select("text", *text_summary()).join(sample_keys, "text_hash")
    sample = texts.select("place", "label", F.make_valid_utf8("text").alias("text"))
    return materialize(sample.dropDuplicates(["place"]))


def text_summary() -> list[Column]:
    """Return the hash and byte length of ``text``, which are cheaper to shuffle than the text."""
    return [
        F.xxhash64("text").alias("text_hash"),
        F.octet_length("text").alias("text_bytes"),
    ]
