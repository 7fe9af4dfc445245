import subprocess
import sys
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from petrichor.llm import frames
from petrichor.llm.texts import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    split_words,
    make_text_udf,
)
from tests.llm import brute_force
from tests.llm.builders import make_documents, collect_sorted, generate_text


@given(st.lists(st.text("aB9É\u00a0😀 \t\n\x0b\x1c\0_.", max_size=12), max_size=6))
def test_split_words_matches_regex_tokenization(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    for separators, pattern in (
        (WHITE_SPACE, brute_force.NON_SPACE),
        (NON_ALPHANUMERIC, brute_force.ALPHANUMERIC),
    ):
        words = split_words(sliced, separators)
        tokens = [
            word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        actual = [tokens[start:end] for start, end in pairwise(words.bounds)]
        assert actual == [brute_force.words(text, pattern) for text in texts]


def test_text_udf_receives_complete_valid_texts_in_bounded_chunks(spark):
    def describe_chunk(texts):
        return pa.array(f"{len(text)} of {len(texts)}" for text in texts.to_pylist())

    df = make_documents(spark, [None, "b" * 5000, ""]).orderBy("doc_id").coalesce(1)
    # The last text is deliberately invalid UTF-8.
    text_col = F.when(
        F.col("doc_id") == 2, F.unhex(F.lit("ff")).cast("string")
    ).otherwise(df.text)
    result_df = df.select(
        "doc_id", make_text_udf(describe_chunk, "string", 1000)(text_col)
    )
    assert [row[1] for row in collect_sorted(result_df)] == [
        "0 of 1",
        "5000 of 1",
        "1 of 1",
    ]


def test_pickled_function_runs_without_package_installed(tmp_path):
    call = "pickle.load(sys.stdin.buffer)(pyarrow.array(['a']), b' ')"
    command = [sys.executable, "-E", "-c", f"import pickle, sys, pyarrow; {call}"]
    subprocess.run(
        command, input=cloudpickle.dumps(split_words), cwd=tmp_path, check=True
    )


def test_broadcasts_lookup_only_within_size_limits(spark, monkeypatch, capsys):
    def is_broadcast(df):
        frames.materialize_lookup(df).explain(extended=True)
        return "strategy=broadcast" in capsys.readouterr().out

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 200)
    assert is_broadcast(make_documents(spark, "abc"))
    assert not is_broadcast(make_documents(spark, "abcd"))
    assert not is_broadcast(make_documents(spark, ["a" * 200]))


def test_salts_only_hot_keys(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", F.expr("if(id < 1000, 0, id DIV 50)")
    )
    salted_df = frames.salt_by_weight(skewed_df, ["key"], F.lit(1), 100)
    groups = salted_df.groupBy("key", "part").count().collect()
    assert sum(group["count"] for group in groups) == 3000
    assert max(group["count"] for group in groups) < 150 and len(groups) == 10 + 40


def test_broadcast_blocks_respect_size_limit_and_preserve_all_rows(spark):
    texts = [*map(generate_text, range(20)), "too long " * 500]
    blocks = frames.split_broadcast_blocks(
        make_documents(spark, texts), F.length("text"), 2000
    )
    contents = [[row.text for row in block.collect()] for block in blocks]
    assert sorted(text for block_texts in contents for text in block_texts) == sorted(
        texts
    )
    assert all(
        len(block_texts) == 1 or len("".join(block_texts)) <= 2000
        for block_texts in contents
    )


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    docs_df = make_documents(
        spark,
        [
            *map(generate_text, range(300)),
            *[generate_text(0)] * 200,
            None,
            "x" * 50_000,
        ],
    )
    labels_df = docs_df.select(
        F.col("doc_id").between(1, 10).alias("label"), *frames.text_summary()
    )
    sample = collect_sorted(
        frames.labelled_sample(labels_df, docs_df, 60, 40_000), "place"
    )
    assert len({row.text for row in sample}) == len(sample) >= 59
    assert sum(row.label for row in sample) == 10
    small_sample = collect_sorted(
        frames.labelled_sample(labels_df.repartition(5), docs_df, 60, 4000), "place"
    )
    assert (
        sum(len(row.text) for row in small_sample) <= 4000
        and small_sample[:9] == sample[:9]
    )
