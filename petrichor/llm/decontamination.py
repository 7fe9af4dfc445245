"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index per shard of about 1 MB, runs a backward search for the benchmark
windows, and locates only those that match. The corpus is never shuffled or exploded into n-grams.
A benchmark too large to broadcast is split into blocks, each of which requires one pass over the
corpus.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.llm.fm_index import FMIndex
from petrichor.llm.frames import (
    materialize_lookup,
    split_broadcast_blocks,
    row_key,
    row_struct,
    unpack_with_text,
)
from petrichor.llm.ragged import (
    as_lists,
    as_structs,
    distinct,
    from_lists,
    bounds_to_group_ids,
    concat_ranges,
)
from petrichor.llm.texts import (
    NON_ALPHANUMERIC,
    Words,
    split_words,
    make_text_udf,
    to_utf8_buffer,
)
from petrichor.sources.workspace import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2**20
BLOCK_BYTES = 2**23

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, spans {_SPANS_SCHEMA}, item_ids array<string>, clean_text string"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return benchmark matches, one row per document: doc_id, n_words, n_hit, spans and item_ids.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of a ``benchmark`` row (item_id, text), or all words of a
    shorter item; items without words produce no windows. ``spans`` are the merged, end-exclusive
    word ranges covered by matching windows, and ``n_hit`` is their total length.
    ``item_ids`` lists the matched items as sorted distinct strings, with '' for a null id.
    """
    results = _search(
        documents.select("doc_id", "text"), benchmark, window_words, block_bytes
    )
    return results.select("row.doc_id", "n_words", "n_hit", "spans", "item_ids")


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each document's text.

    Fully contaminated documents are dropped. Clean documents, including null texts, are unchanged.
    """
    results = _search(documents, benchmark, window_words, block_bytes)
    return unpack_with_text(
        results.filter("n_hit = 0 OR n_hit < n_words"), F.col("clean_text")
    )


class _Windows(NamedTuple):
    """Window ``i`` is ``word_ids[ends[i] - lengths[i]:ends[i]]`` of ``item_ids[items[i]]``."""

    word_ids: np.ndarray
    vocabulary: pa.Array
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _search(
    documents: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Return each document as ``row`` with its matches. The last pass merges earlier matches."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.filter(F.col("text").isNotNull()).select(item_id, "text")
    *prior_blocks, last_block = split_broadcast_blocks(
        items, F.octet_length("text") + 16, block_bytes
    )
    no_spans = F.array().cast(_SPANS_SCHEMA)
    no_items = F.array().cast("array<string>")

    def search_block(block: DataFrame, text_col: str, prior_spans: Column) -> Column:
        kernel = partial(_search_shard, _build_windows(block.toArrow(), window_words))
        return make_text_udf(kernel, _CONTAMINATION_SCHEMA, SHARD_BYTES)(
            text_col, prior_spans
        ).alias("found")

    def materialize_matches(block: DataFrame) -> DataFrame:
        results = documents.select(row_key(), search_block(block, "text", no_spans))
        return materialize(
            results.filter("found.n_hit > 0").select(
                "key", "found.spans", "found.item_ids"
            )
        )

    if prior_blocks:
        grouped = reduce(
            DataFrame.union, map(materialize_matches, prior_blocks)
        ).groupBy("key")
        agg_exprs = [
            F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
        ]
        prior_matches = materialize_lookup(grouped.agg(*agg_exprs))
        df = documents.select(row_struct(), row_key()).join(
            prior_matches, "key", "left"
        )
    else:
        df = documents.select(
            row_struct(), no_spans.alias("spans"), no_items.alias("item_ids")
        )
    results = df.select(
        "row", "item_ids", search_block(last_block, "row.text", F.col("spans"))
    )
    item_ids = F.sort_array(
        F.array_union("found.item_ids", F.coalesce("item_ids", no_items))
    )
    merged = F.col("found").withField("item_ids", item_ids).alias("found")
    return results.select("row", merged).select("row", "found.*")


def _build_windows(items: pa.Table, window_words: int) -> _Windows:
    words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    item_indices = words.owners()
    lengths = np.minimum(words.counts(), window_words)[item_indices]
    starts = np.flatnonzero(words.remaining() >= lengths)
    columns = (starts + lengths[starts], lengths[starts], item_indices[starts])
    int32_columns = (column.astype(np.int32) for column in columns)
    return _Windows(
        words.ids, words.vocabulary, *int32_columns, items["item_id"].combine_chunks()
    )


def _search_shard(
    windows: _Windows, texts: pa.Array, prior_spans: pa.Array
) -> pa.Array:
    words = split_words(texts, NON_ALPHANUMERIC)
    n_texts = len(texts)
    vocab_size = len(words.vocabulary)
    # Terminate each text with a unique sentinel so matches cannot cross text boundaries.
    sentinels = vocab_size + np.arange(n_texts)
    index = FMIndex(np.insert(words.ids, words.bounds[1:], sentinels))
    symbols = words.ids_of(windows.vocabulary)[windows.word_ids]
    low, high = index.search(symbols, windows.ends, windows.lengths)

    # Deduplicate identical windows across items so each distinct phrase is located only once.
    matched = np.flatnonzero(low < high)
    dedup_keys = low[matched] + windows.lengths[matched].astype(np.int64) * index.size
    _, first_idx, match_to_phrase = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    phrases = matched[first_idx]
    counts = (high - low)[phrases]
    phrase_idx = np.repeat(np.arange(len(phrases)), counts)
    position = index.locate(concat_ranges(low[phrases], counts))
    text_idx = (
        np.searchsorted(words.bounds + np.arange(n_texts + 1), position, "right") - 1
    )
    start = position - text_idx - words.bounds[text_idx]

    prior_values, prior_bounds = from_lists(prior_spans)
    span_text_idx, span_start, span_end = _merge_spans(
        np.concatenate([text_idx, bounds_to_group_ids(prior_bounds)]),
        np.concatenate([start, prior_values.field("start")]),
        np.concatenate(
            [start + windows.lengths[phrases][phrase_idx], prior_values.field("end")]
        ),
    )
    span_bounds = np.searchsorted(span_text_idx, np.arange(n_texts + 1))
    items = _items_by_text(
        n_texts, text_idx, phrase_idx, match_to_phrase, windows.items[matched]
    )
    item_indices, item_bounds = from_lists(items)
    return as_structs(
        n_words=words.counts(),
        n_hit=np.bincount(span_text_idx, span_end - span_start, n_texts),
        spans=as_lists(as_structs(start=span_start, end=span_end), span_bounds),
        item_ids=as_lists(windows.item_ids.take(item_indices), item_bounds),
        clean_text=_remove_spans(texts, words, span_bounds, span_start, span_end),
    )


def _merge_spans(
    text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them in sorted order."""
    stride = end.max(initial=0) + 1
    starts = np.sort(text_idx * stride + start)
    ends = np.sort(text_idx * stride + end)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        *np.divmod(starts[is_new_span], stride),
        ends[np.roll(is_new_span, -1)] % stride,
    )


def _items_by_text(
    n_texts: int,
    text: np.ndarray,
    phrase: np.ndarray,
    item_phrase: np.ndarray,
    item: np.ndarray,
) -> pa.ListArray:
    """Join (text, phrase) with (phrase, item) one text at a time, as the join is many-to-many."""
    order = np.argsort(item_phrase)
    n_phrases = item_phrase.max(initial=0) + 1
    item = item[order]
    bounds = np.searchsorted(item_phrase[order], np.arange(n_phrases + 1))
    text, phrase = np.divmod(distinct(text * n_phrases + phrase), n_phrases)
    text_bounds = np.searchsorted(text, np.arange(n_texts + 1))
    items = [None] * n_texts
    for i in distinct(text):
        keys = phrase[text_bounds[i] : text_bounds[i + 1]]
        items[i] = distinct(
            item[concat_ranges(bounds[keys], bounds[keys + 1] - bounds[keys])]
        )
    return pa.array(items, pa.list_(pa.int32()))


def _remove_spans(
    texts: pa.Array,
    words: Words,
    span_bounds: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.Array:
    """Return each text with its word spans removed, or null if it has no spans."""
    data, text_bounds = to_utf8_buffer(texts)
    cleaned = [None] * len(texts)
    for i in np.flatnonzero(np.diff(span_bounds)):
        span_slice = slice(*span_bounds[i : i + 2])
        first_word = words.bounds[i]
        keep_starts = [text_bounds[i], *words.ends[first_word + end[span_slice] - 1]]
        keep_ends = [*words.starts[first_word + start[span_slice]], text_bounds[i + 1]]
        cleaned[i] = b"".join(
            data[a:b] for a, b in zip(keep_starts, keep_ends, strict=True)
        )
    return pa.array(cleaned, pa.string())
