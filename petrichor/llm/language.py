"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number
of distinct character n-grams of lengths 1 to 4 that two texts share, normalised to at most 1.
A Nystroem approximation keeps the regression small, with a one-vs-rest target per language.

Tasks compute the sample's kernel rows against the landmarks and sum them into normal equations.
For scoring, the landmarks' presence matrix is multiplied by the coefficients once, so a batch of
texts costs one matrix product, regardless of the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrichor.llm.frames import labelled_sample, text_summary
from petrichor.llm.ragged import (
    as_lists,
    as_structs,
    lengths_to_bounds,
    bounds_to_group_ids,
)
from petrichor.llm.texts import chunk_slices, extend_hashes, make_text_udf

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_HASH_BITS = 16
_TEXT_BATCH_SIZE = 32
_SOFTMAX_SCALE = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed character n-grams.

    ``weights[n-gram, language]`` is the landmarks' presence matrix times the coefficients.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_languages(
    examples: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 2**25,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on a balanced sample of (text, lang), capped at ``max_rows`` and ``max_bytes``.

    Rows without text or language are ignored. If no rows remain, the model has no languages.
    """
    labels = examples.select(F.col("lang").alias("label"), *text_summary())
    sample = labelled_sample(labels, examples, max_rows, max_bytes)
    languages = tuple(
        sorted(label for (label,) in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.zeros((2**_HASH_BITS, 0), np.float32))
    # The sample is randomly ordered and interleaved by language, so its first rows are balanced.
    landmark_texts = (
        sample.filter(F.col("place") < n_landmarks).toArrow().sort_by("place")["text"]
    )
    landmarks = np.concatenate(
        list(_ngram_presence_batches(landmark_texts.combine_chunks()))
    )

    sum_partition = partial(
        _normal_equations, np.packbits(landmarks, axis=1), languages
    )
    partial_sums = sample.repartition(16, "place").mapInArrow(
        sum_partition, "row bigint, sums array<double>"
    )
    cells = (
        partial_sums.select("row", F.posexplode("sums"))
        .groupBy("row", "pos")
        .agg(F.sum("col"))
    )
    totals = (
        cells.toArrow()
        .sort_by([("row", "ascending"), ("pos", "ascending")])[2]
        .to_numpy()
    )
    gram, moments = np.hsplit(totals.reshape(len(landmarks), -1), [len(landmarks)])

    active_cols = landmarks.any(axis=0)
    features = landmarks[:, active_cols] * _inverse_norms(landmarks)
    regularized_gram = gram + ridge * (features @ features.T)
    coefficients = np.linalg.lstsq(regularized_gram, moments, rcond=1e-10)[0]
    weights = np.zeros((2**_HASH_BITS, len(languages)), np.float32)
    weights[active_cols] = features.T @ coefficients.astype(np.float32)
    return LanguageModel(languages, weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning doc_id, lang_pred and score.

    ``score`` is a softmax of the regression outputs. If the text has no letters or the model has
    no languages, the result is 'und' with score 0. Ties are broken alphabetically.
    """
    predict = make_text_udf(partial(_predict, model), "lang_pred string, score double")
    return documents.select("doc_id", predict("text").alias("own")).select(
        "doc_id", "own.*"
    )


def _ngram_presence_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a hashed n-gram presence matrix per batch of texts, treating non-letters as spaces."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = pc.utf8_lower(texts[start : start + _TEXT_BATCH_SIZE]).to_pylist()
        padded = [f" {text}{' ' * MAX_NGRAM_LENGTH}" for text in batch]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        codes = np.where(np.strings.isalpha(codes.view("<U1")), codes, ord(" ")).astype(
            np.uint64
        )
        bounds = lengths_to_bounds(list(map(len, padded)))
        rows = bounds_to_group_ids(bounds)
        # N-grams starting late in the padding can cross into the next text; map them to a dummy row.
        rows[(bounds[1:, None] - np.arange(1, MAX_NGRAM_LENGTH)).ravel()] = len(batch)
        rows <<= _HASH_BITS
        presence = np.zeros((len(batch) + 1) << _HASH_BITS, bool)
        hashes = np.zeros(len(codes), np.uint64)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = extend_hashes(hashes[: len(codes) - offset], codes[offset:])
            presence[
                rows[: len(hashes)] | (hashes >> (64 - _HASH_BITS)).view(np.int64)
            ] = True
        yield presence.reshape(-1, 2**_HASH_BITS)[:-1]


def _inverse_norms(presence: np.ndarray) -> np.ndarray:
    ngram_counts = np.array([np.count_nonzero(row) for row in presence], np.float32)
    return 1 / np.sqrt(ngram_counts)[:, None]


def _normal_equations(
    landmark_bits: np.ndarray,
    languages: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's partial sums of ``[K'K | K'Y]``, for the kernel K and targets Y."""
    landmarks, totals = None, 0
    for batch in batches:
        if landmarks is None:
            presence = np.unpackbits(landmark_bits, axis=1).view(bool)
            active_cols = np.flatnonzero(presence.any(axis=0))
            landmarks = presence.take(active_cols, axis=1) * _inverse_norms(presence)
        for chunk in chunk_slices(batch["text"]):
            kernel = np.concatenate(
                [
                    (features.take(active_cols, axis=1) * _inverse_norms(features))
                    @ landmarks.T
                    for features in _ngram_presence_batches(batch["text"][chunk])
                ],
                dtype=float,
            )
            label_ids = pc.index_in(
                batch["label"][chunk], pa.array(languages)
            ).to_numpy()
            targets = 2 * np.eye(len(languages))[label_ids] - 1
            totals += kernel.T @ np.hstack([kernel, targets])
    if landmarks is not None:
        sums = as_lists(totals.ravel(), np.arange(len(totals) + 1) * totals.shape[1])
        yield pa.record_batch({"row": np.arange(len(totals)), "sums": sums})


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    label_ids = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if model.languages and has_letter.any():
        outputs = np.concatenate(
            [
                (presence.astype(np.float32) @ model.weights) * _inverse_norms(presence)
                for presence in _ngram_presence_batches(texts.filter(has_letter))
            ]
        )
        label_ids[has_letter] = outputs.argmax(axis=1)
        shifted_outputs = outputs - outputs.max(axis=1, keepdims=True)
        score[has_letter] = 1 / np.exp(_SOFTMAX_SCALE * shifted_outputs).sum(axis=1)
    return as_structs(lang_pred=labels.take(label_ids), score=score)
