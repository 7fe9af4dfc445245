"""Detect licences in text by matching SPDX-style templates.

Template text must match word for word, except in two kinds of region:
``<<beginOptional>> ... <<endOptional>>`` is optional, and ``<<var;...;match="...">>`` is variable.
The ``match`` attribute is either a list of alternatives such as ``licence|license``, or a wildcard:
``.+``, ``.*``, or ``.{min,max}`` counted in words. Matching ignores ASCII case, punctuation and
line breaks.

Each template compiles to an acyclic word-level automaton. Tasks run it on a whole batch of texts
at once, tracking an array of active positions per state. No shuffle is required.
"""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrichor.llm.license_templates import TEMPLATES, Template
from petrichor.llm.ragged import as_lists, as_structs, concat_ranges, run_starts
from petrichor.llm.texts import NON_ALPHANUMERIC, split_words, make_text_udf

# Maximum words matched by ``.+`` or ``.*``: enough for a name, but not for an added clause.
WILDCARD_WORDS = 20

# A matched template with this many mandatory words scores 0.5.
_HALF_SCORE_WORDS = 4

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_WILDCARD = re.compile(r"\.(?:([+*])|\{(\d+),(\d+)\})")
_SCAN_SCHEMA = (
    "n_words bigint, matches array<struct<"
    "template: string, label: string, start: bigint, end: bigint, n_mandatory: bigint>>"
)


class Edge(NamedTuple):
    """A transition that consumes ``word``, or ``least`` to ``most`` arbitrary words if None."""

    source: int
    word: bytes | None = None
    least: int = 0
    most: int = 0


# Incoming edges per state, in topological order. State 0 is the start; the last state accepts.
Automaton = list[list[Edge]]


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per document with doc_id, n_words, matches, labels and score.

    ``matches`` holds (template, label, start, end, n_mandatory) in text order, with end-exclusive
    word offsets. If matches of one template share a start or an end, only the longest is kept.
    ``labels`` is deduplicated and sorted. ``score`` is 0 if nothing matches and approaches 1 as
    the best match's mandatory word count grows.
    """
    automata = [compile_template(template.markup) for template in templates]
    metadata = as_structs(
        template=pa.array([template.name for template in templates], pa.string()),
        label=pa.array([template.label for template in templates], pa.string()),
        n_mandatory=pa.array(map(_count_mandatory_words, automata), pa.int64()),
    )
    scan_udf = make_text_udf(partial(_scan, automata, metadata), _SCAN_SCHEMA)
    scanned = documents.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id", "scan.*"
    )
    max_mandatory = F.coalesce(F.array_max("matches.n_mandatory"), F.lit(0))
    return scanned.select(
        "*",
        F.sort_array(F.array_distinct("matches.label")).alias("labels"),
        (max_mandatory / (max_mandatory + _HALF_SCORE_WORDS)).alias("score"),
    )


def compile_template(markup: str) -> Automaton:
    """Compile template markup into an automaton.

    Raises ValueError if the markup is unbalanced, is unsupported or has no mandatory word.
    """
    states: Automaton = [[]]

    def add_state(*edges: Edge) -> int:
        states.append(list(edges))
        return len(states) - 1

    def add_literal(state: int, literal: str) -> int:
        words = split_words(pa.array([literal]), NON_ALPHANUMERIC)
        for word in words.vocabulary.take(words.ids).to_pylist():
            state = add_state(Edge(state, word))
        return state

    def add_variable(state: int, attributes: str) -> int:
        rule = re.search(r'match="(.*)"', attributes, re.DOTALL)
        rule = rule[1] if rule else ".+"
        if wildcard := _WILDCARD.fullmatch(rule):
            min_words = wildcard[2] or wildcard[1] == "+"
            max_words = wildcard[3] or WILDCARD_WORDS
            return add_state(Edge(state, None, int(min_words), int(max_words)))
        if re.search(r"[\\()\[\]{}*+?]", rule):
            raise ValueError(f"{rule} is neither a wildcard nor plain alternatives")
        return add_state(
            *[Edge(add_literal(state, choice)) for choice in rule.split("|")]
        )

    state, position, open_regions = 0, 0, []
    for tag in _MARKUP.finditer(markup):
        state, position = add_literal(state, markup[position : tag.start()]), tag.end()
        if tag[1] == "var":
            state = add_variable(state, tag[2])
        elif tag[1] == "beginOptional":
            open_regions.append(state)
        elif open_regions:
            state = add_state(Edge(state), Edge(open_regions.pop()))
        else:
            raise ValueError("An optional region ends that never began")
    add_literal(state, markup[position:])
    if open_regions or not _count_mandatory_words(states):
        raise ValueError(
            "A template must close its optional regions and have a mandatory word"
        )
    return states


def _count_mandatory_words(automaton: Automaton) -> int:
    """Return the minimum number of literal words on any path to the accepting state."""
    min_words = [0]
    for edges in automaton[1:]:
        min_words.append(
            min(min_words[edge.source] + (edge.word is not None) for edge in edges)
        )
    return min_words[-1]


class _Batch:
    """Concatenated word ids for a batch of texts, with a -1 sentinel after each text.

    Partial matches (automaton threads) are rows of (start, position).
    """

    def __init__(self, texts: pa.Array, automata: list[Automaton]):
        self.words = split_words(texts, NON_ALPHANUMERIC)
        self.ids = np.insert(self.words.ids, self.words.bounds[1:], -1)
        self.text_ends = self.words.bounds[1:] + np.arange(len(texts))
        literals = list(
            {edge.word for states in automata for edges in states for edge in edges}
        )
        ids = self.words.ids_of(pa.array(literals, pa.large_binary()))
        self.id_of = {
            word: id_ for word, id_ in zip(literals, ids, strict=True) if id_ >= 0
        }

    def accepted(self, automaton: Automaton) -> np.ndarray:
        """Run the automaton from every position and return the matched (start, end) spans."""
        # None means the state is still reachable from every position.
        state_threads = [None]
        for edges in automaton[1:]:
            incoming = [
                self._follow(edge, state_threads[edge.source]) for edge in edges
            ]
            if any(threads is None for threads in incoming):
                state_threads.append(None)
            elif len(incoming) == 1:
                state_threads.append(incoming[0])
            else:
                threads = np.concatenate(incoming)
                threads = threads[np.lexsort(threads.T)]
                state_threads.append(threads[run_starts(threads[:, 1])])
        longest_first = state_threads[-1][::-1]
        return longest_first[np.unique(longest_first[:, 0], return_index=True)[1]]

    def _follow(self, edge: Edge, threads: np.ndarray | None) -> np.ndarray | None:
        """Advance threads along an edge, keeping their positions sorted and unique."""
        if edge.word is not None:
            if edge.word not in self.id_of:
                return np.empty((0, 2), np.int64)
            if threads is None:
                return np.flatnonzero(self.ids == self.id_of[edge.word])[:, None] + (
                    0,
                    1,
                )
            return threads[self.ids[threads[:, 1]] == self.id_of[edge.word]] + (0, 1)
        if edge.most == 0 or (threads is None and edge.least == 0):
            return threads
        starts, positions = (
            [np.arange(len(self.ids))] * 2 if threads is None else threads.T
        )
        text_end = self.text_ends[np.searchsorted(self.text_ends, positions)]
        first = positions + edge.least
        last = np.minimum(positions + edge.most, text_end)
        first[1:] = np.maximum(first[1:], last[:-1] + 1)
        counts = np.maximum(last - first + 1, 0)
        return np.column_stack([starts.repeat(counts), concat_ranges(first, counts)])


def _scan(
    automata: list[Automaton], metadata: pa.StructArray, texts: pa.Array
) -> pa.Array:
    batch = _Batch(texts, automata)
    span_arrays = [batch.accepted(automaton) for automaton in automata]
    template_ids = np.repeat(
        np.arange(len(span_arrays)), np.array(list(map(len, span_arrays)), int)
    )
    spans = np.concatenate([np.empty((0, 2), np.int64), *span_arrays])
    order = np.argsort(spans[:, 0], kind="stable")
    spans = spans[order]
    match_metadata = metadata.take(template_ids[order])
    text_ids = np.searchsorted(batch.text_ends, spans[:, 0])
    text_starts = batch.words.bounds[text_ids] + text_ids
    matches = as_structs(
        template=match_metadata.field("template"),
        label=match_metadata.field("label"),
        start=spans[:, 0] - text_starts,
        end=spans[:, 1] - text_starts,
        n_mandatory=match_metadata.field("n_mandatory"),
    )
    bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    return as_structs(n_words=batch.words.counts(), matches=as_lists(matches, bounds))
