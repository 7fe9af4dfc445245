"""Text processing within a task: size-bounded Arrow chunks and vectorized word splitting."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from petrichor.llm.ragged import (
    lengths_to_bounds,
    bounds_to_group_ids,
    slices_by_weight,
)

# Word separator bytes: whitespace, or every non-alphanumeric ASCII character.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

CHUNK_BYTES = 2**19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64
_LOWER_CASE = bytes(range(256)).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``kernel(texts, *args)``, which returns one value per text, in an Arrow UDF.

    The kernel receives whole texts totalling at most ``chunk_bytes``, or a single oversized text.
    Nulls become empty strings, and invalid UTF-8 becomes replacement characters.

    Spark's default 64 MB batches would be held in several copies in executor off-heap memory, so
    this lowers the session's Arrow batch size unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[rows] for column in columns)).cast(arrow_type)
            for rows in chunk_slices(columns[0], chunk_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    udf = F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text, *args: udf(
        F.make_valid_utf8(F.coalesce(text, F.lit(""))), *args
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that each cover at most ``chunk_bytes``, or a single oversized text."""
    return list(
        slices_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def dictionary_encode(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode byte strings, returning their indices and the distinct values."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, stored in flat arrays.

    Word ``i`` is ``vocabulary[ids[i]]`` and spans ``starts[i]:ends[i]`` in the bytes returned by
    ``to_utf8_buffer``. Text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return bounds_to_group_ids(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.ids))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks."""
        return hash_strings(self.vocabulary)[self.ids]

    def ids_of(self, words: pa.Array) -> np.ndarray:
        """Return the vocabulary id of each given word, or -1 if it is out of vocabulary."""
        return pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split texts into words on the separator bytes, optionally lowercasing A-Z."""
    data, text_offsets = to_utf8_buffer(texts)
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(b"\0" + data.translate(is_word_byte) + b"\0", bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    word_bytes = data.translate(_LOWER_CASE if lower else None, separators)
    ids, vocabulary = dictionary_encode(word_bytes, lengths_to_bounds(ends - starts))
    return Words(ids, vocabulary, np.searchsorted(starts, text_offsets), starts, ends)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string, stable across tasks."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more value. The high bits are the best mixed."""
    return (hashes + values) * _HASH_MULTIPLIER


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, truncated at the array end."""
    hashes = np.zeros(len(values), np.uint64)
    for step in range(min(width, len(values))):
        n_windows = len(values) - step
        hashes[:n_windows] = extend_hashes(hashes[:n_windows], values[step:])
    return hashes
