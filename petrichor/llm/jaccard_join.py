"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets and prune those with too many unique shingles to reach the
   threshold. This keeps most of a corpus out of the later shuffles.
2. Sort each remaining set by ascending shingle frequency and group highly similar sets into
   families. In a large family, the sets close to its most representative set (the pivot) form a
   core. Links within a core are inferred from overlaps with the pivot, without pairwise comparison.
3. Salt families and cores into blocks of bounded size. Generate candidate block pairs from an
   inverted index of set prefixes, applying size and positional filters.
4. For each block pair, compute one set's overlaps and derive the others incrementally.

Step 4 emits only link counts and a spanning forest, never all matching pairs. Families and salts
affect performance but not the result. Shingles are compared by 64-bit hashes.
"""

import hashlib
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.llm.components import connected_components
from petrichor.llm.frames import salt_by_weight, materialize_lookup, row_key, row_struct
from petrichor.llm.ragged import as_structs, distinct
from petrichor.llm.set_skipping import link_blocks, probe_posting_lists
from petrichor.llm.texts import WHITE_SPACE, split_words, make_text_udf, window_hashes
from petrichor.sources.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate size limits for a block of sets and for a posting list segment.
BLOCK_SETS = 128
BLOCK_SHINGLES = 2**17
SEGMENT_ENTRIES = 2048

_NUM_ANCHORS = 8
_NO_CORE = -1
_SKETCH_SCHEMA = "size bigint, fingerprint binary, witnesses array<bigint>"


def link_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id and n_links per document.

    Text is split on whitespace and ASCII-lowercased. A document's shingle set is its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two
    documents are linked if their Jaccard similarity is at least ``threshold``; a document without
    words has no links. ``component_id`` is the smallest non-null doc_id in the connected component,
    and ``n_links`` counts the other directly linked rows, including exact duplicates.
    """
    linked = _linked_rows(documents, shingle_words, threshold, count_links=True)
    return linked.select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep one row per ``link_documents`` component: the one with the smallest doc_id."""
    linked = _linked_rows(documents, shingle_words, threshold, count_links=False)
    counts = (
        linked.filter("n_links > 0")
        .groupBy("key", F.expr("key = keeper AS stays"))
        .count()
    )
    duplicate_keys = materialize_lookup(counts.filter("NOT stays OR count > 1"))
    rows = documents.select(row_struct(), row_key())
    deduped = rows.join(duplicate_keys, "key", "left_anti")
    keys_to_restore = duplicate_keys.filter("stays")
    if not keys_to_restore.isEmpty():
        deduped = deduped.union(
            rows.join(keys_to_restore, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _linked_rows(
    documents: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's key, shingle set size, canonical row key (``keeper``) and ``n_links``.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links, which
    allows larger cores.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    sketch = make_text_udf(partial(_sketches, shingle_words, ratio), _SKETCH_SCHEMA)(
        "text"
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    sketches = documents.select(row_id, row_key(), sketch.alias("sketch"))
    rows = materialize(sketches.select("row_id", "key", "sketch.*"))
    sets = materialize(
        rows.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("row_id").alias("set_id"),
            F.count("*").alias("copies"),
            F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias(
                "first"
            ),
        )
    )
    candidates = _filter_candidate_sets(sets, rows, ratio)
    ordered_sets = _order_shingles_by_frequency(
        documents, candidates, shingle_words, ratio
    )
    cores = _find_cores(ordered_sets, ratio, count_links)
    blocks = _build_blocks(ordered_sets, cores)
    links = _links(blocks, _candidate_pairs(blocks, ratio), ratio).union(cores)
    return rows.join(_duplicate_groups(sets, links), "fingerprint", "left").select(
        "key",
        "size",
        F.coalesce("keeper", "key").alias("keeper"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _shingle_sets(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, WHITE_SPACE)
    hashes = words.hashes()
    windows = window_hashes(hashes, shingle_words)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            shingles = windows[start : end - shingle_words + 1]
        else:
            shingles = window_hashes(hashes[start:end], shingle_words)[:1]
        sets.append(distinct(shingles.view(np.int64)))
    return sets


def _sketches(shingle_words: int, threshold: Fraction, texts: pa.Array) -> pa.Array:
    """Compute each set's size, fingerprint and ``witnesses`` (shingles sampled by hash range).

    The sample rate is 0.1 above the fraction of a set's shingles that a matching set may lack.
    """
    sets = _shingle_sets(shingle_words, texts)
    sample_rate = min(1, 1 - threshold + Fraction(1, 10))
    max_hash = int(sample_rate * (2**64 - 1)) - 2**63
    return as_structs(
        size=pa.array(map(len, sets)),
        fingerprint=pa.array(
            hashlib.sha256(shingles).digest()[:16] for shingles in sets
        ),
        witnesses=pa.array([shingles[shingles <= max_hash] for shingles in sets]),
    )


def _min_overlap(size: str, threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of this size must share with a match."""
    p, q = threshold.as_integer_ratio()
    return F.expr(f"({size} * {p} + {q - 1}) DIV {q}")


def _filter_candidate_sets(
    sets: DataFrame, rows: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the sets that can reach the minimum overlap without their unique sampled shingles."""
    shingle_counts = (
        rows.select("row_id", F.explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row_id").alias("set_id"), F.count("*").alias("copies"))
    )
    # A sampled shingle is unique to a set if it occurs no more often than the set does.
    unique_counts = shingle_counts.groupBy("set_id", "copies").agg(
        F.count("*").alias("n_own")
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    return materialize_lookup(
        sets.join(unique_counts, ["set_id", "copies"], "left")
        .filter(max_overlap >= _min_overlap("size", threshold))
        .select("first.key", "set_id", "size", "copies")
    )


def _order_shingles_by_frequency(
    documents: DataFrame, candidates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Sort each set's shared shingles (those also in other sets) by ascending frequency.

    Returns (set_id, size, copies, anchors, typicality, shared). The median frequency approximates
    the set's number of near-duplicates, so shingles of similar frequency are typical of its family.
    The smallest of those hashes are its anchors, and the first anchor is the family key.
    """
    shingle_udf = make_text_udf(
        lambda texts: pa.array(_shingle_sets(shingle_words, texts)), "array<bigint>"
    )
    texts = (
        documents.select(row_key(), "text")
        .join(candidates, "key")
        .dropDuplicates(["set_id"])
    )
    shingled = materialize(
        texts.select("set_id", shingle_udf("text").alias("shingles"))
    )
    postings = shingled.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_counts = materialize_lookup(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    ordered_sets = (
        postings.join(shingle_counts, "shingle")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
        .join(candidates, "set_id")
        .filter(F.size("shared") >= _min_overlap("size", threshold))
    )
    median_freq = F.expr("shared[size(shared) DIV 2].count")
    typical = F.filter(
        "shared", lambda x: x["count"].between(median_freq / 2, median_freq * 2)
    )
    return materialize(
        ordered_sets.withColumn("typical", typical["shingle"]).select(
            "set_id",
            "size",
            "copies",
            F.slice(F.sort_array("typical"), 1, _NUM_ANCHORS).alias("anchors"),
            (2 * F.size("typical") - F.col("size")).alias("typicality"),
            F.col("shared.shingle").alias("shared"),
        )
    )


def _find_cores(
    ordered_sets: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return (set_id, root, n_links) for the sets close to the pivot of a large family.

    The overlap of two sets is at least the sum of their overlaps with the pivot minus its size.
    With ``count_links``, a core contains the sets that this bound proves to be pairwise linked;
    otherwise it contains every set linked to the pivot.
    """
    p, q = threshold.as_integer_ratio()
    members = ordered_sets.withColumn("family", F.col("anchors")[0])
    pivot_id = F.max_by("set_id", "typicality").alias("set_id")
    families = members.groupBy("family").agg(pivot_id, F.count("*").alias("n_sets"))
    large_families = materialize_lookup(
        families.filter(F.col("n_sets") > BLOCK_SETS).drop("family")
    )
    # Assign each pivot to all its anchors' families to cover near-duplicates missing the first one.
    pivots = materialize_lookup(
        ordered_sets.join(large_families, "set_id")
        .withColumn("family", F.explode("anchors"))
        .groupBy("family")
        .agg(F.max_by(F.struct("set_id", "size", "shared"), "n_sets").alias("pivot"))
    )
    overlap = F.size(F.array_intersect("shared", "pivot.shared")).cast("long")
    size = F.col("size")
    if count_links:
        in_core = (p + q) * (2 * overlap - F.size("pivot.shared")) >= 2 * p * size
    else:
        is_pivot = F.col("set_id") == F.col("pivot.set_id")
        in_core = is_pivot | ((p + q) * overlap >= p * (size + F.col("pivot.size")))
    core_sets = members.join(pivots, "family").filter(in_core)
    core_sets = materialize(
        core_sets.select("set_id", "copies", F.col("pivot.set_id").alias("pivot"))
    )
    totals = core_sets.groupBy("pivot").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("n")
    )
    with_totals = core_sets.join(materialize_lookup(totals), "pivot")
    return with_totals.selectExpr("set_id", "root", "n - copies AS n_links")


def _build_blocks(ordered_sets: DataFrame, cores: DataFrame) -> DataFrame:
    """Split each core, and each family's remaining sets, into blocks of bounded size.

    Returns (core, members, block).
    """
    roots = materialize_lookup(cores.select("set_id", F.col("root").alias("core")))
    family_key = F.xxhash64(F.col("anchors")[0], F.floor(F.log2("size")))
    member = F.struct("set_id", "size", "copies", "shared").alias("member")
    members = ordered_sets.join(roots, "set_id", "left").select(
        F.coalesce("core", family_key).alias("kin"), "core", member
    )
    weight = F.greatest(F.size("member.shared"), F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    return materialize(
        salt_by_weight(
            members.fillna({"core": _NO_CORE}), ["kin"], weight, BLOCK_SHINGLES
        )
        .groupBy("kin", "core", "part")
        .agg(F.collect_list("member").alias("members"))
        .select("core", "members", F.array_min("members.set_id").alias("block"))
    )


def _candidate_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the block pairs (left, right) that pass the prefix filter, excluding same-core pairs.

    The index has one entry per block and shingle, using the least restrictive size and position.
    """
    prefix = F.slice(
        "shared", F.lit(1), F.size("shared") - _min_overlap("size", threshold) + 1
    )
    entries = materialize(
        blocks.select("block", "core", F.inline("members"))
        .select(
            "block",
            "core",
            "size",
            F.size("shared").alias("n_shared"),
            F.posexplode(prefix),
        )
        .groupBy(F.col("col").alias("shingle"), "core", "block")
        .agg(
            F.min("size").alias("size"),
            F.expr("bigint(max(n_shared - pos))").alias("rest"),
        )
    )
    entry = F.struct(
        "size", (F.col("size") - F.col("rest")).alias("position"), "rest", "block"
    )
    segments = materialize(
        salt_by_weight(entries, ["shingle", "core"], F.lit(1), SEGMENT_ENTRIES)
        .groupBy("shingle", F.struct("core", "part").alias("segment"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return (
        segments.toDF("shingle", "probing", "probes")
        .join(segments, "shingle")
        .filter(
            f"probing <= segment AND (probing.core < segment.core OR segment.core = {_NO_CORE})"
        )
        .select("probes", "entries")
        .hint("rebalance")
        .mapInArrow(
            partial(probe_posting_lists, threshold), "left bigint, right bigint"
        )
        .distinct()
    )


def _links(blocks: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a spanning forest of the links with per-set link counts: (set_id, root, n_links)."""
    intra_block = blocks.filter(f"core = {_NO_CORE} AND size(members) > 1").select(
        "members", F.lit(None)
    )
    members = blocks.select("block", "members")
    cross_block = (
        pairs.join(members.toDF("left", "left_members"), "left")
        .join(members.toDF("right", "right_members"), "right")
        .select("left_members", "right_members")
    )
    return materialize(
        cross_block.union(intra_block)
        .toDF("left", "right")
        .mapInArrow(
            partial(link_blocks, threshold),
            "set_id bigint, root bigint, n_links bigint",
        )
        .groupBy("set_id", "root")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _duplicate_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return (fingerprint, keeper, n_links) for the sets that have exact duplicates or links."""
    roots = connected_components(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    members = materialize(
        sets.join(degrees, "set_id", "left")
        .filter("copies > 1 OR n_links > 0")
        .join(roots, "set_id", "left")
        .selectExpr(
            "fingerprint",
            "first",
            "coalesce(root, set_id) AS root",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    canonical_keys = materialize_lookup(
        members.groupBy("root").agg(F.min("first")["key"].alias("keeper"))
    )
    return materialize_lookup(
        members.join(canonical_keys, "root").select("fingerprint", "keeper", "n_links")
    )
