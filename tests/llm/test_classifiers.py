"""Tests for the toxicity and language classifiers on held-out synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from petrichor.llm.language import fit_languages, identify_languages
from petrichor.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train,
)
from petrichor.sources.workspace import create_local_df
from tests.llm.builders import (
    INSULTS,
    LABELS_SCHEMA,
    SYLLABLES,
    make_documents,
    make_near_duplicate,
    collect_sorted,
    generate_text,
)

EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        make_near_duplicate(generate_text(n, 100), n, 3 * (n % 4 == 0), INSULTS)
        for n in range(200)
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(200)]
    edge_cases = [
        (200, 1, 1),
        (201, 1, None),
        (201, 1, 7),
        (999, 1, 1),
        (None, 1, 1),
        labels[0],
    ]
    docs_df = make_documents(spark, [*texts, None, "unlabelled"])
    return fit_toxicity(
        docs_df, create_local_df(spark, labels + edge_cases, LABELS_SCHEMA)
    )


def scores(spark, model, texts):
    return np.array(
        [
            row.score
            for row in collect_sorted(
                score_toxicity(make_documents(spark, texts), model)
            )
        ]
    )


def test_toxicity_model_generalizes_to_unseen_misspellings(spark, toxicity):
    clean_texts = [generate_text(n, 100) for n in range(1000, 1030)]
    assert scores(spark, toxicity, [*clean_texts, "", None, "?!"]).max() < 0.1
    for insults in (INSULTS, ("BLOCKHEADDD", "numbskul", "diimwit")):
        toxic_texts = [
            make_near_duplicate(text, n, 4, insults)
            for n, text in enumerate(clean_texts)
        ]
        assert scores(spark, toxicity, toxic_texts).min() >= 0.7


def test_toxicity_score_covers_full_text_regardless_of_order(spark, toxicity):
    long_text = generate_text(0, 400_000)
    insults = " dimwit" * 20_000
    suffix_score, prefix_score, clean_score = scores(
        spark, toxicity, [long_text + insults, f"{insults} {long_text}", long_text]
    )
    assert (
        suffix_score == pytest.approx(prefix_score)
        and suffix_score >= 0.7 > clean_score
    )


def test_drop_toxic_preserves_clean_rows(spark, toxicity):
    docs_df = make_documents(
        spark, ["you dimwit, you numbskull", generate_text(0), None]
    )
    filtered_df = drop_toxic(docs_df.withColumn("score", F.lit(9)), toxicity)
    assert collect_sorted(filtered_df) == [(1, generate_text(0), 9), (2, None, 9)]


def test_label_noise_correction_reduces_error(spark):
    indices = np.arange(600)
    is_toxic = indices % 4 == 0
    is_mislabelled = indices % 21 == 0
    train_texts = pa.array(
        make_near_duplicate(generate_text(n, 100), n, 3 * int(is_toxic[n]), INSULTS)
        for n in range(600)
    )
    clean_texts = [generate_text(n, 100) for n in range(1000, 1030)]
    test_texts = clean_texts + [
        make_near_duplicate(text, n, 3, INSULTS) for n, text in enumerate(clean_texts)
    ]

    def mean_absolute_error(config):
        predictions = scores(
            spark, train(train_texts, is_toxic ^ is_mislabelled, config), test_texts
        )
        return np.abs(predictions - np.repeat([0, 1], len(clean_texts))).mean()

    assert (
        mean_absolute_error(TrainingConfig())
        < mean_absolute_error(TrainingConfig(label_noise=0)) / 2
    )


def test_single_class_labels_produce_neutral_scores(spark):
    model = fit_toxicity(
        make_documents(spark, ["dimwit"]),
        create_local_df(spark, [(0, 1, 1)], LABELS_SCHEMA),
    )
    assert list(scores(spark, model, ["dimwit", None])) == [0.5, 0.5]


@pytest.fixture(scope="module")
def examples():
    return [
        (generate_text(n, 5 + n, language), language)
        for language in SYLLABLES
        for n in range(12)
    ]


def test_identifies_languages_of_unseen_texts(spark, examples):
    edge_cases = [(None, "xx"), ("", "xx"), (generate_text(0), None), examples[0]]
    model = fit_languages(
        create_local_df(spark, examples + edge_cases, EXAMPLES_SCHEMA), n_landmarks=9
    )
    expected = {
        generate_text(100 + n, 4 + n, lang): lang
        for lang in SYLLABLES
        for n in range(30)
    }
    expected[generate_text(0, 20, "ru").upper()] = "ru"
    expected["12 " * 10**6 + generate_text(0, 20, "es")] = "es"
    expected |= dict.fromkeys([None, "", "12 ?! 😀"], "und")
    rows = collect_sorted(identify_languages(make_documents(spark, expected), model))
    assert [row.lang_pred for row in rows] == list(expected.values())
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_matches_exact_kernel_ridge_regression_when_all_rows_are_landmarks(
    spark, examples
):
    def extract_char_ngrams(text):
        padded = f" {text}    "
        return {padded[i : i + n] for i in range(len(text) + 2) for n in (1, 2, 3, 4)}

    def compute_kernel(texts):
        train_sets = [extract_char_ngrams(text) for text, _ in examples]
        query_sets = map(extract_char_ngrams, texts)
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_sets]
                for a in query_sets
            ]
        )

    mixed_texts = [
        f"{generate_text(n, 4)} {generate_text(n, 4, 'es')}" for n in range(50, 60)
    ]
    targets = np.where(
        [[label == language for language in SYLLABLES] for _, label in examples], 1, -1
    )
    gram_matrix = compute_kernel(text for text, _ in examples) + 0.5 * np.eye(
        len(examples)
    )
    exp_logits = np.exp(
        5 * compute_kernel(mixed_texts) @ np.linalg.solve(gram_matrix, targets)
    )

    model = fit_languages(create_local_df(spark, examples, EXAMPLES_SCHEMA), ridge=0.5)
    actual = [
        row.score
        for row in collect_sorted(
            identify_languages(make_documents(spark, mixed_texts), model)
        )
    ]
    np.testing.assert_allclose(
        actual, exp_logits.max(axis=1) / exp_logits.sum(axis=1), atol=0.03
    )
