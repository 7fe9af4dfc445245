import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petrichor.llm.decontamination import find_contamination, remove_contamination
from petrichor.llm.fm_index import FMIndex, suffix_array
from petrichor.sources.workspace import create_local_df
from tests.llm import brute_force
from tests.llm.builders import (
    BENCHMARK_SCHEMA,
    make_documents,
    collect_sorted,
    generate_text,
)

QUESTION = generate_text(1, 25)
QUESTION_WORDS = QUESTION.split()
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION.upper()),
    (10, QUESTION.upper()),
    (3, "Short, É-item!"),
    (None, "no id at all"),
    (4, None),
    (5, " ?! "),
    (6, "la " * 12),
]
TEXTS = [
    f"{generate_text(2)} {QUESTION} {generate_text(3)}",
    ", ".join(QUESTION_WORDS[3:13]).title(),
    " ".join(QUESTION_WORDS[:9]),
    " ".join(QUESTION_WORDS[9:18]),
    "short É item short é item NO ID AT ALL",
    f"short É item {' '.join(QUESTION_WORDS[:10])}",
    "la " * 5000,
    generate_text(4, 30_000) + " " + QUESTION,
    QUESTION,
    QUESTION,
    "",
    None,
]


@given(
    st.lists(st.integers(0, 3)), st.lists(st.integers(-1, 3), min_size=1, max_size=4)
)
def test_fm_index_matches_linear_search(sequence, pattern):
    symbols = [*sequence, 4]
    expected_suffix_array = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert list(suffix_array(np.array(symbols))) == expected_suffix_array
    index = FMIndex(np.array(symbols))
    size = np.array([len(pattern)])
    (low,), (high,) = index.search(np.array(pattern), size, size)
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "block_bytes", [2**20, 250], ids=["one block", "several blocks"]
)
def test_find_contamination_matches_brute_force(spark, block_bytes):
    benchmark_df = create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    single_partition_df = make_documents(spark, TEXTS).orderBy("doc_id").coalesce(1)
    rows = collect_sorted(
        find_contamination(single_partition_df, benchmark_df, block_bytes=block_bytes)
    )
    actual = [
        (row.n_words, [pos for span in row.spans for pos in range(*span)], row.item_ids)
        for row in rows
    ]
    assert actual == brute_force.contamination(TEXTS, BENCHMARK_ITEMS, 10)
    assert [row.n_hit for row in rows] == [25, 10, 0, 0, 7, 13, 5000, 25, 25, 25, 0, 0]
    assert (rows[5].spans, rows[5].item_ids) == ([(0, 13)], ["10", "2", "3"])


def test_removes_contaminated_spans_and_preserves_other_data(spark):
    texts = [
        f"Première: «x» {QUESTION}. And short É item?",
        f"{QUESTION}!",
        "clean",
        "",
        None,
    ]
    docs_df = make_documents(spark, texts).withColumns(
        {"n_chars": F.lit(-1), "spans": F.lit("mine")}
    )
    cleaned_df = remove_contamination(
        docs_df, create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted(cleaned_df) == [
        (0, "Première: «x» . And ?", 21, "mine"),
        (2, "clean", -1, "mine"),
        (3, "", -1, "mine"),
        (4, None, -1, "mine"),
    ]


def test_empty_benchmark_leaves_corpus_unchanged_without_shuffle(spark, capsys):
    docs_df = create_local_df(spark, [(0, QUESTION)], "doc_id bigint, text string")
    cleaned_df = remove_contamination(
        docs_df, create_local_df(spark, [], BENCHMARK_SCHEMA)
    )
    cleaned_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert cleaned_df.collect() == docs_df.collect()
