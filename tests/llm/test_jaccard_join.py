import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petrichor.llm import frames, jaccard_join
from petrichor.llm.components import connected_components
from petrichor.llm.jaccard_join import drop_near_duplicates, link_documents
from petrichor.llm.set_skipping import Block, compute_overlaps, probe_posting_lists
from petrichor.sources.workspace import create_local_df
from tests.llm import brute_force
from tests.llm.builders import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_near_duplicate,
    generate_text,
)

SETS = st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=5)
ENTRIES = st.lists(
    st.tuples(st.integers(1, 14), st.integers(1, 16)), min_size=1, max_size=8
)


def make_numbered_words(n_words: int) -> str:
    return " ".join(f"w{i}" for i in range(n_words))


def make_corpus() -> list[tuple]:
    """Build rows with clusters, a chain, duplicates, boilerplate, a tiny vocabulary, ties and edge cases."""
    rng = random.Random(0)
    base_text = generate_text(0, 120)
    chain = [generate_text(1, 150)]
    for step in range(25):
        chain.append(make_near_duplicate(chain[-1], step, 2))
    texts = [
        *(make_near_duplicate(base_text, seed, seed % 5) for seed in range(90)),
        *chain,
        *[generate_text(2)] * 40,
        *(
            f"{generate_text(3, 70)} {generate_text(100 + seed, seed)}"
            for seed in range(30)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)),
        *map(generate_text, range(10, 30)),
        *map(make_numbered_words, (11, 12, 14, 20, 22, 23, 24)),
        *["A\tb", "a b", "É", "é", "", "", " \n", None, None],
        generate_text(4, 20_000),
        make_near_duplicate(generate_text(4, 20_000), 0, 50),
    ]
    ids = rng.sample(range(-50, 1000), len(texts))
    return [
        *zip(ids, texts),
        (ids[0], texts[0]),
        (None, base_text),
        (None, "alone"),
        (ids[1], "other"),
    ]


@given(SETS, SETS)
def test_overlaps_match_set_intersection_sizes(left, right):
    def make_block(sets):
        set_indices = [i for i, shingle_set in enumerate(sets) for _ in shingle_set]
        ids = np.arange(len(sets))
        shingles = np.array(
            [shingle for shingle_set in sets for shingle in shingle_set]
        )
        return Block(ids, ids, ids, shingles, np.array(set_indices))

    expected = [[len(left_set & right_set) for right_set in right] for left_set in left]
    assert compute_overlaps(make_block(left), make_block(right)).tolist() == expected


@given(st.lists(st.tuples(ENTRIES, ENTRIES), min_size=1, max_size=3))
def test_probe_returns_exactly_the_pairs_passing_positional_filter(cells):
    block_ids = iter(range(1000))
    rows = []
    expected = set()

    def make_posting_list(entries):
        sorted_entries = sorted(
            (size, size - min(size, remaining)) for size, remaining in entries
        )
        return [
            {"size": size, "rest": size - pos, "block": next(block_ids)}
            for size, pos in sorted_entries
        ]

    for probes, entries in cells:
        rows.append(
            {"probes": make_posting_list(probes), "entries": make_posting_list(entries)}
        )
        expected |= {
            (probe["block"], entry["block"])
            for probe in rows[-1]["probes"]
            for entry in rows[-1]["entries"]
            if 17 * min(probe["rest"], entry["rest"])
            >= 7 * (probe["size"] + entry["size"])
        }
    batches = probe_posting_lists(Fraction(7, 10), [pa.RecordBatch.from_pylist(rows)])
    assert {
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    } == expected


@pytest.mark.parametrize(
    ("width", "threshold", "cramped"), [(3, "0.9", False), (5, "0.8", True)]
)
def test_components_and_links_match_brute_force(
    spark, monkeypatch, width, threshold, cramped
):
    if cramped:
        monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
        monkeypatch.setattr(jaccard_join, "SEGMENT_ENTRIES", 3)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = make_corpus()
    linked_df = link_documents(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), width, float(threshold)
    )
    assert Counter(map(tuple, linked_df.collect())) == Counter(
        brute_force.cluster_by_similarity(rows, width, threshold)
    )


@pytest.mark.parametrize(("n_edits", "count_links"), [(1, True), (3, False)])
def test_large_cluster_core_skips_pairwise_comparison(
    spark, monkeypatch, n_edits, count_links
):
    def links_spy(blocks, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_links(blocks, pairs, threshold)

    pair_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    base_text = generate_text(0, 160)
    cluster_df = make_documents(
        spark,
        [
            base_text,
            *(
                make_near_duplicate(base_text, n, n_edits, [str(n)])
                for n in range(2000)
            ),
        ],
    )
    if count_links:
        components_df = (
            link_documents(cluster_df).select("component_id", "n_links").distinct()
        )
        assert components_df.collect() == [(0, 2000)]
    else:
        assert drop_near_duplicates(cluster_df).collect() == [(0, base_text)]
    assert pair_counts == [0]


def test_deduplication_keeps_min_id_per_component(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    rows = list(enumerate(text for _, text in make_corpus()))
    deduped_df = drop_near_duplicates(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    expected = {
        min_id for _, _, min_id, _ in brute_force.cluster_by_similarity(rows, 5, "0.8")
    }
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1)
    expected = [
        (1, text),
        (5, other_text),
        (6, ""),
        (7, ""),
        (8, None),
        (None, generate_text(2)),
    ]
    duplicates = [
        (1, text),
        (2, make_near_duplicate(text, 0, 2)),
        (3, text.upper()),
        (None, other_text),
    ]
    docs_df = create_local_df(
        spark, duplicates + expected, DOCUMENTS_SCHEMA
    ).withColumn("key", F.lit("mine"))
    deduped_df = drop_near_duplicates(docs_df)
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        (*row, "mine") for row in expected
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(
        connected_components(create_local_df(spark, edges, "a int, b int")).collect()
    )
    assert roots == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [*range(1, 50), 99], 0
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        link_documents(create_local_df(spark, [], DOCUMENTS_SCHEMA), threshold=0)
