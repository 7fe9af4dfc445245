"""A fastText-style subword toxicity classifier (Joulin, Grave, Bojanowski and Mikolov, 2016).

Each word is a bag of character n-grams, so an unseen misspelling still shares most embeddings with
the original word. Word vectors are averaged per text, and a linear softmax layer maps the average
to a probability. The embeddings and the softmax layer are trained jointly in NumPy on a bounded
sample. Scoring reads each text in full and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.llm.frames import labelled_sample, text_summary, row_struct
from petrichor.llm.ragged import (
    lengths_to_bounds,
    distinct,
    group_sums,
    bounds_to_group_ids,
    concat_ranges,
)
from petrichor.llm.texts import (
    NON_ALPHANUMERIC,
    Words,
    chunk_slices,
    extend_hashes,
    split_words,
    make_text_udf,
    to_utf8_buffer,
)

THRESHOLD = 0.7
NGRAM_LENGTHS = (3, 4, 5)

_HASH_BITS = 22
_TRAINING_CHUNK_BYTES = 2**18
_MIN_LOG_RATIO = 0.5

# Smooth the average with this many neutral words so that one n-gram cannot flag a short text.
_PADDING_WORDS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    The sample contains whole texts, is capped at ``max_rows`` and ``max_bytes``, and is
    class-balanced if there are enough toxic texts. Only the ``n_subwords`` n-grams most associated
    with toxic texts get an embedding. Each label is assumed wrong with probability ``label_noise``,
    so the model does not overfit the few texts whose labels contradict the rest.
    """

    max_rows: int = 8000
    max_bytes: int = 2**25
    n_subwords: int = 4096
    dimensions: int = 16
    epochs: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 1e-5
    label_noise: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the hashed n-grams in ``subwords`` and a softmax layer over (clean, toxic)."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Texts with no words use only the bias."""
        return make_text_udf(partial(_score, self), "double")(text)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Other labels, and labels without a document or text, are ignored. If either class has no
    examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").select(
        "doc_id", F.col("toxic").alias("label")
    )
    summaries = (
        documents.select("doc_id", *text_summary())
        .join(valid_labels, "doc_id")
        .drop("doc_id")
    )
    sample = labelled_sample(summaries, documents, config.max_rows, config.max_bytes)
    rows = sample.toArrow().sort_by("place")
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy() == 1, config)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the doc_id and toxicity score of each document."""
    return documents.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold."""
    scored = documents.select(row_struct(), model.score("text").alias("score"))
    return scored.filter(F.col("score") < threshold).select("row.*")


def train(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax with full-batch Adam on the noisy-label likelihood."""
    subwords, log_ratios = _select_toxic_subwords(texts, is_toxic, config.n_subwords)
    text_idx, subword_idx, weights = _embedding_bag_matrix(texts, subwords)
    # N-grams with high log ratios take larger steps and decay less, as in naive Bayes weighting.
    feature_scale = log_ratios**2
    weights *= feature_scale[subword_idx]
    targets = np.column_stack([~is_toxic, is_toxic])
    with np.errstate(divide="ignore"):
        label_log_probs = np.log(
            np.where(targets, 1 - config.label_noise, config.label_noise)
        )
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(subwords), config.dimensions))
    output = rng.normal(size=(config.dimensions, 2))
    bias = np.zeros(2)
    optimisers = [
        _Adam(params, config.learning_rate) for params in (embeddings, output, bias)
    ]
    for _ in range(config.epochs if targets.any(axis=0).all() else 0):
        # Averaging commutes with the linear layer, so vectors are projected before they are summed.
        logits = (
            _sparse_product(
                text_idx, subword_idx, weights, embeddings @ output, len(texts)
            )
            + bias
        )
        logit_grads = (_softmax(logits) - _softmax(logits + label_log_probs)) / len(
            texts
        )
        subword_grads = _sparse_product(
            subword_idx, text_idx, weights, logit_grads, len(subwords)
        )
        gradients = (
            subword_grads @ output.T + config.weight_decay * embeddings,
            embeddings.T @ subword_grads + config.weight_decay * output,
            logit_grads.sum(axis=0),
        )
        for optimiser, gradient in zip(optimisers, gradients, strict=True):
            optimiser.step(gradient)
    return ToxicityModel(subwords, embeddings * feature_scale[:, None], output, bias)


class _Adam:
    """Adam optimiser that updates one parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, params: np.ndarray, lr: float):
        self.values = params
        self.rate = lr
        self.steps = 0
        self.mean = 0.0
        self.square = 0.0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        m_hat = self.mean / (1 - 0.9**self.steps)
        v_hat = self.square / (1 - 0.99**self.steps)
        self.values -= self.rate * m_hat / (np.sqrt(v_hat) + 1e-8)


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(rows, values * vec[columns], n_rows) for vec in dense.T]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word id, n-gram hash) in word order, for lowercased words wrapped in '<' and '>'."""
    wrapped = pc.binary_join_element_wise(
        "<", pc.utf8_lower(vocabulary.cast(pa.string())), ">", ""
    )
    codepoints = np.frombuffer(
        to_utf8_buffer(wrapped)[0].decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    offsets = lengths_to_bounds(pc.utf8_length(wrapped).to_numpy())
    word_ids = bounds_to_group_ids(offsets)
    buckets = np.zeros((len(codepoints), len(NGRAM_LENGTHS)), np.int32)
    hashes = np.zeros(len(codepoints), np.uint64)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = extend_hashes(hashes, np.roll(codepoints, 1 - length))
        if length in NGRAM_LENGTHS:
            buckets[:, NGRAM_LENGTHS.index(length)] = hashes >> (64 - _HASH_BITS)
    remaining = offsets[word_ids + 1] - np.arange(len(codepoints))
    valid_idx = np.flatnonzero(remaining[:, None] >= NGRAM_LENGTHS)
    return word_ids[valid_idx // len(NGRAM_LENGTHS)], buckets.ravel()[valid_idx]


def _known_subwords(
    vocabulary: pa.Array, subwords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word id, index into ``subwords``) for the n-grams that have an embedding."""
    word_ids, buckets = _extract_subwords(vocabulary)
    is_known = np.isin(buckets, subwords, kind="table")
    return word_ids[is_known], np.searchsorted(subwords, buckets[is_known])


def _subword_occurrences(
    words: Words, word_ids: np.ndarray, subword_ids: np.ndarray
) -> np.ndarray:
    """Return each subword occurrence in the texts as ``text_idx << _HASH_BITS | subword_id``."""
    offsets = np.searchsorted(word_ids, np.arange(len(words.vocabulary) + 1))
    counts = np.diff(offsets)[words.ids]
    return (
        words.owners().repeat(counts) << _HASH_BITS
        | subword_ids[concat_ranges(offsets[words.ids], counts)]
    )


def _training_chunks(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    for rows in chunk_slices(texts, _TRAINING_CHUNK_BYTES):
        yield rows.start, split_words(texts[rows], NON_ALPHANUMERIC)


def _select_toxic_subwords(
    texts: pa.Array, is_toxic: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams significantly more frequent in toxic than clean texts, with their scores.

    The score is a lower confidence bound on the log ratio of the two relative frequencies.
    """
    doc_freqs = np.zeros((2, 2**_HASH_BITS), np.int32)
    for chunk_start, words in _training_chunks(texts):
        pairs = distinct(
            _subword_occurrences(words, *_extract_subwords(words.vocabulary))
        )
        text_idx, buckets = np.divmod(pairs, 2**_HASH_BITS)
        np.add.at(
            doc_freqs.ravel(),
            is_toxic[chunk_start + text_idx] * 2**_HASH_BITS + buckets,
            np.int32(1),
        )
    candidates = np.flatnonzero(doc_freqs[1])
    totals = doc_freqs.sum(axis=1, keepdims=True) + 1
    counts = doc_freqs[:, candidates] + 2 * totals / totals.sum()
    rel_freqs = counts / totals
    log_ratios = np.log(rel_freqs[1] / rel_freqs[0]) - np.sqrt((1 / counts).sum(axis=0))
    top_idx = np.argsort(-log_ratios, kind="stable")[:limit]
    selected_idx = np.sort(top_idx[log_ratios[top_idx] > _MIN_LOG_RATIO])
    return candidates[selected_idx], log_ratios[selected_idx]


def _embedding_bag_matrix(
    texts: pa.Array, subwords: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse mean-pooling matrix in COO format: (text index, subword index, weight)."""
    entries = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for chunk_start, words in _training_chunks(texts):
        pairs = _subword_occurrences(
            words, *_known_subwords(words.vocabulary, subwords)
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        text_idx, subword_idx = np.divmod(pairs, 2**_HASH_BITS)
        entries.append(
            (
                chunk_start + text_idx,
                subword_idx,
                counts / (words.counts() + _PADDING_WORDS)[text_idx],
            )
        )
    return tuple(map(np.concatenate, zip(*entries, strict=True)))


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    words = split_words(texts, NON_ALPHANUMERIC)
    word_ids, subword_idx = _known_subwords(words.vocabulary, model.subwords)
    offsets = np.searchsorted(word_ids, np.arange(len(words.vocabulary) + 1))
    word_vectors = group_sums(model.embeddings[subword_idx], offsets)
    matched_idx = np.flatnonzero(np.diff(offsets)[words.ids])
    sums = group_sums(
        word_vectors[words.ids[matched_idx]], np.searchsorted(matched_idx, words.bounds)
    )
    text_vectors = sums / (words.counts() + _PADDING_WORDS)[:, None]
    return pa.array(_softmax(text_vectors @ model.output + model.bias)[:, 1])
