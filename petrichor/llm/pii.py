"""Detect PII and credentials by bootstrapping from high-confidence seed values.

Seeds are validated e-mail addresses, IP addresses, card and phone numbers, secrets in explicit
assignments or published formats, and any values supplied by the caller. The context words next to
a seed are patterns. Patterns and identifier-like values form a bipartite graph, which Spark scores
iteratively: a pattern's confidence comes from the values that fill its slot and propagates to its
other values, which then support further patterns (Agichtein and Gravano, 2000).

Every occurrence of a pattern's phrase in the corpus counts as a slot, so common phrases never
qualify. Each value counts once per pattern, so duplicate documents add no support.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
    lengths_to_bounds,
    bounds_to_group_ids,
)
from petrichor.llm.texts import (
    NON_ALPHANUMERIC,
    split_words,
    make_text_udf,
    to_utf8_buffer,
    window_hashes,
)
from petrichor.sources.workspace import materialize

# Span kinds, in output order.
VALIDATED_KINDS = ("email", "ip", "card", "phone")
SECRET, DISCOVERED = "secret", "identifier"
KINDS = (*VALIDATED_KINDS, SECRET, DISCOVERED)

# Context window sizes in words, before (negative) or after (positive) a value.
CONTEXTS = (-3, -2, -1, 2)

# Published credential formats that can be detected without context.
CREDENTIAL_PATTERNS = {
    "AWS access key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "GitHub token": r"\b(?:gh[oprsu]|github_pat)_\w{36,}",
    "Google API key": r"\bAIza[\w-]{35}",
    "JSON web token": r"\beyJ[\w-]{8,200}\.eyJ[\w-]+\.[\w-]+",
    "PEM private key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w\s+/=]+-----END [A-Z ]+-----",
    "Slack token": r"\bxox[abprs]-[\w-]{10,}",
    "Stripe key": r"\b[rs]k_(?:live|test)_\w{16,}",
}

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?: ?[0-9]|-[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Unseparated digits, or groups of four. Groups need a card network prefix to exclude year lists.
_CARD_LOOKAHEAD = re.compile(
    r"(?<![0-9])(?=([0-9]{16,19}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9]))"
)
_LEADING_PHONE = re.compile(r"\+(?:[ ().-]*+[0-9]){8,15}(?= )")
_VALUE = re.compile(r"[A-Za-z0-9]++(?:[._@/+-]{1,2}[A-Za-z0-9]++)*+")
_ASSIGNMENT = re.compile(
    r"""(?i)(?:passw(?:or)?d|secret|token|api[_-]?key)["']? ?[=:] ?["']?\Z"""
)
_CREDENTIAL = re.compile("|".join(CREDENTIAL_PATTERNS.values()), re.ASCII)
_IDENTIFIER_MARKER = re.compile(r"[0-9@_]")
_VALUE_CHARACTERS = string.ascii_letters + string.digits + "._@/+-"
_MIN_VALUE_LENGTH = 6

_MENTIONS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, value: binary, phrases: array<bigint>>>"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, confidence: double>>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for propagating confidence from the seeds.

    A pattern needs ``min_support`` distinct known values and ``min_confidence``. A value's
    confidence is ``decay`` times the probability that at least one of its patterns is correct,
    which penalises long inference chains. Values must also reach ``min_confidence``.
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.55
    decay: float = 0.95
    phrases_per_pass: int = 2**21


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per document with doc_id and spans of (kind, start, end, confidence).

    Offsets are in code points, end exclusive. Spans are sorted in ``KINDS`` order, then by start,
    and may overlap. ``seeds`` can supply additional known identifiers in a ``value`` column.
    """
    spans = _spans_by_document(documents, seeds, config)
    joined = documents.select(row_key()).join(spans, "key", "left")
    return joined.select(
        "key.doc_id", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each detected span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including
    nulls, are unchanged. No rows are dropped.
    """
    spans = _spans_by_document(documents, seeds, config)
    joined = documents.select(row_struct(), row_key()).join(spans, "key", "left")
    text_to_redact = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    redacted = make_text_udf(_redact, "string")(text_to_redact, "spans").alias(
        "redacted"
    )
    return unpack_with_text(joined.select("row", redacted), F.col("redacted"))


def find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches that validate."""
    search_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        at_index = domain.start()
        start = search_start + len(
            text[search_start:at_index].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < at_index:
            yield "email", start, domain.end()
        search_start = domain.end() if start < at_index else at_index
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if _is_card(match[0]):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_card(text: str) -> bool:
    return 16 <= len(digits := _digits(text)) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_identifier_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of punctuation-joined ASCII alphanumeric runs containing a digit, '@' or '_'."""
    position = 0
    while marker := _IDENTIFIER_MARKER.search(text, position):
        position += len(text[position : marker.start()].rstrip(_VALUE_CHARACTERS))
        for value in _VALUE.finditer(text, position):
            if len(value[0]) >= _MIN_VALUE_LENGTH and _IDENTIFIER_MARKER.search(
                value[0]
            ):
                yield value.span()
            if value.end() > marker.start():
                position = value.end()
                break
        else:
            return


def _find_mentions(text: str) -> list[tuple[str | None, int, int]]:
    """Return seed spans, plus candidate identifiers (kind None) not fully covered by seeds."""
    credentials = ((SECRET, *match.span()) for match in _CREDENTIAL.finditer(text))
    mentions = [
        *find_validated_spans(text),
        *_find_adjacent_numbers(text),
        *credentials,
    ]
    covered = bytearray(len(text))
    for _, start, end in mentions:
        covered[start:end] = b"\1" * (end - start)
    for start, end in _find_identifier_spans(text):
        if 0 in covered[start:end]:
            assignment = _ASSIGNMENT.search(text, max(0, start - 16), start)
            mentions.append((SECRET if assignment else None, start, end))
    return mentions


def _find_adjacent_numbers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield card and phone spans that fail validation only because of an adjacent number."""
    for match in _CARD.finditer(text):
        if not _is_card(match[0]):
            cards = _CARD_LOOKAHEAD.finditer(text, *match.span())
            yield from (
                (DISCOVERED, *card.span(1)) for card in cards if _is_card(card[1])
            )
    for match in _PHONE.finditer(text):
        if len(_digits(match[0])) > 15 and (
            phone := _LEADING_PHONE.match(text, *match.span())
        ):
            yield DISCOVERED, *phone.span()


def _extract_mentions_batch(all_texts: pa.Array) -> pa.Array:
    """Extract the mentions in each text, with hashes of their context phrases."""
    prefilter = f"{_IDENTIFIER_MARKER.pattern}|{_CREDENTIAL.pattern}"
    is_candidate = pc.match_substring_regex(all_texts, prefilter).to_numpy(
        zero_copy_only=False
    )
    texts = all_texts.filter(is_candidate)
    counts = np.zeros(len(all_texts), np.int64)
    kinds, starts, ends, values = [], [], [], []
    for text_id, text in zip(
        np.flatnonzero(is_candidate), texts.to_pylist(), strict=True
    ):
        for kind, start, end in _find_mentions(text):
            counts[text_id] += 1
            kinds.append(kind)
            starts.append(start)
            ends.append(end)
            values.append(text[start:end])
    starts = np.array(starts, np.int64)
    ends = np.array(ends, np.int64)
    mentions = as_structs(
        kind=pa.array(kinds, pa.string()),
        start=starts,
        end=ends,
        value=pa.array(values, pa.string()),
        phrases=_hash_contexts(
            texts,
            bounds_to_group_ids(lengths_to_bounds(counts[is_candidate])),
            starts,
            ends,
        ),
    )
    return as_lists(mentions, lengths_to_bounds(counts))


def _hash_contexts(
    texts: pa.Array, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Hash each mention's ``CONTEXTS`` windows; null if a window is incomplete or has a digit."""
    data, text_bounds = to_utf8_buffer(texts)
    char_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    text_starts = np.searchsorted(char_offsets, text_bounds)[text_ids]
    words = split_words(texts, NON_ALPHANUMERIC)
    left_end = np.searchsorted(words.ends, char_offsets[text_starts + starts], "right")
    right_start = np.searchsorted(words.starts, char_offsets[text_starts + ends])
    hashes = words.hashes()
    has_digit = pc.match_substring_regex(words.vocabulary, "[0-9]").to_numpy(
        zero_copy_only=False
    )
    digit_word_cumsum = lengths_to_bounds(has_digit[words.ids])
    phrases = np.zeros((len(text_ids), len(CONTEXTS)), np.uint64)
    valid_mask = np.zeros(phrases.shape, bool)
    for i, context in enumerate(CONTEXTS):
        first = left_end + context if context < 0 else right_start
        width = abs(context)
        valid = (first >= words.bounds[text_ids]) & (
            first + width <= words.bounds[text_ids + 1]
        )
        valid[valid] = (
            digit_word_cumsum[first[valid]] == digit_word_cumsum[first[valid] + width]
        )
        phrases[valid, i], valid_mask[:, i] = (
            window_hashes(hashes, width)[first[valid]],
            valid,
        )
    flat = pa.array(phrases.view(np.int64).ravel(), mask=~valid_mask.ravel())
    return as_lists(flat, np.arange(len(text_ids) + 1) * len(CONTEXTS))


def _find_phrase_occurrences(targets: pd.Index, texts: pa.Array) -> pa.Array:
    """Return the target phrase hashes found in each text, one entry per occurrence."""
    words = split_words(texts, NON_ALPHANUMERIC)
    hashes = words.hashes()
    remaining = words.remaining()
    positions, phrases = [], []
    for width in {abs(context) for context in CONTEXTS}:
        windows = window_hashes(hashes, width).view(np.int64)
        positions.append(
            np.flatnonzero((targets.get_indexer(windows) >= 0) & (remaining >= width))
        )
        phrases.append(windows[positions[-1]])
    positions = np.concatenate(positions)
    phrases = np.concatenate(phrases)
    order = np.argsort(positions, kind="stable")
    return as_lists(phrases[order], np.searchsorted(positions[order], words.bounds))


def _spans_by_document(
    documents: DataFrame, seeds: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    """Return (key, spans) for documents with detections. Values are persisted only as hashes."""
    extracted = documents.select(
        row_key(),
        make_text_udf(_extract_mentions_batch, _MENTIONS_SCHEMA)("text").alias("found"),
    )
    mentions = materialize(
        extracted.select("key", F.inline("found")).withColumn(
            "value", F.xxhash64("value")
        )
    )
    all_seeds = mentions.where("kind IS NOT NULL").select("value")
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.dropna(subset="value").select(F.xxhash64("value"))
        )
    all_seeds = materialize(all_seeds.distinct().withColumn("confidence", F.lit(1.0)))
    accepted = _propagate_confidence(
        _pattern_graph(documents, mentions, config), all_seeds, config
    )

    kind = F.coalesce("kind", F.lit(DISCOVERED))
    span = F.struct(kind.alias("kind"), "start", "end", "confidence").alias("span")
    ranked_span = F.struct(F.array_position(F.lit(list(KINDS)), kind), span)
    spans = F.sort_array(F.collect_set(ranked_span))["span"].alias("spans")
    return materialize_lookup(
        mentions.join(accepted, "value").groupBy("key").agg(spans)
    )


def _pattern_graph(
    documents: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build (pattern, n_slots, value) edges for patterns with enough distinct values.

    ``n_slots`` counts a pattern's distinct values plus occurrences of its phrase without a mention.
    """
    edges = materialize(
        mentions.select("value", F.posexplode("phrases").alias("context", "phrase"))
        .dropna()
        .groupBy("context", "phrase", "value")
        .count()
    )
    patterns = materialize(
        edges.groupBy("context", "phrase")
        .agg(F.count("*").alias("n_values"), F.sum("count").alias("n_mentions"))
        .where(F.col("n_values") >= config.min_support)
    )

    def count_occurrences(block: DataFrame) -> DataFrame:
        targets = pd.Index(block.toArrow()["phrase"].to_numpy())
        matches = make_text_udf(
            partial(_find_phrase_occurrences, targets), "array<bigint>"
        )("text")
        exploded = documents.select(matches.alias("uses")).select(
            F.explode("uses").alias("phrase")
        )
        return materialize(exploded.groupBy("phrase").agg(F.count("*").alias("n_uses")))

    blocks = split_broadcast_blocks(
        patterns.select("phrase"), F.lit(1), config.phrases_per_pass
    )
    pattern_stats = patterns.join(
        reduce(DataFrame.union, map(count_occurrences, blocks)), "phrase"
    )
    slot_counts = pattern_stats.selectExpr(
        "context", "phrase", "n_values + greatest(n_uses - n_mentions, 0) AS n_slots"
    )
    graph = edges.join(materialize_lookup(slot_counts), ["context", "phrase"])
    return materialize(
        graph.selectExpr("xxhash64(context, phrase) AS pattern", "n_slots", "value")
    )


def _propagate_confidence(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return (value, confidence) for seeds and inferred values. Stop early if a round adds none."""
    accepted, n_accepted = seeds, seeds.count()
    is_confident = F.col("confidence") >= config.min_confidence
    for _ in range(config.rounds):
        patterns = materialize_lookup(
            graph.join(accepted, "value")
            .groupBy("pattern", "n_slots")
            .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
            .where(F.col("support") >= config.min_support)
            .selectExpr("pattern", "evidence / (n_slots + 1) AS confidence")
            .where(is_confident)
        )
        p_all_wrong = F.product(1 - F.col("confidence"))
        by_value = graph.join(patterns, "pattern").groupBy("value")
        inferred = by_value.agg(
            (config.decay * (1 - p_all_wrong)).alias("confidence")
        ).where(is_confident)
        max_confidence = F.max("confidence").alias("confidence")
        accepted = materialize_lookup(
            seeds.union(inferred).groupBy("value").agg(max_confidence)
        )
        n_previous = n_accepted
        n_accepted = accepted.count()
        if n_accepted == n_previous:
            break
    return accepted


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    redacted = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, cursor = [], 0
        for span in sorted(
            text_spans or [], key=lambda span: (span["start"], -span["end"])
        ):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        redacted.append("".join([*parts, text[cursor:]]) if parts else None)
    return pa.array(redacted, pa.string())
