"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import codecs
import json
import re
import string
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petrichor.llm.ragged import (
    as_lists,
    as_structs,
    lengths_to_bounds,
    bounds_to_group_ids,
    concat_ranges,
)
from petrichor.llm.texts import dictionary_encode, make_text_udf, to_utf8_buffer

_CHUNK_BYTES = 2**20
_WORD_CACHE_SIZE = 600_000
_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"

# The byte-level pre-tokenizer never splits a word matching this pattern. It maps each byte to one
# symbol: printable non-space bytes to themselves, and the rest to code points starting at 256.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize into one row per piece: doc_id, piece, start, length, ids (little-endian uint32).

    Each text is tokenized in full and followed by ``eos_id``; an empty or null text yields only
    that id. Special token strings in the input are treated as plain text. Only documents longer
    than ``max_length`` tokens are split: the first piece holds the remainder and the rest are full.
    ``tokenizer_file`` is a ``tokenizers`` JSON file, loaded on the driver and sent to the tasks.
    """
    if max_length < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(tokenizer):
        encode = partial(_encode_by_word, _WordTokenCache(tokenizer))
    else:
        encode = partial(_encode_texts, tokenizer)
    tokenize_udf = make_text_udf(
        lambda texts: _split_into_pieces(*encode(texts), max_length, eos_id),
        _PIECES_SCHEMA,
        _CHUNK_BYTES,
    )
    tokenized = documents.select("doc_id", tokenize_udf("text").alias("pieces"))
    return tokenized.select("doc_id", F.inline("pieces"))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check whether standard byte-level pre-tokenization is the only preprocessing step."""
    config = json.loads(tokenizer.to_str())
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        config["normalizer"] is None
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        and all(token["special"] for token in config["added_tokens"])
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets of each text."""
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return _concat_token_ids(
        [array("I", encoding.ids).tobytes() for encoding in encodings]
    )


class _WordTokenCache:
    """Per-task cache of token ids by word, to avoid tokenizing the same word repeatedly.

    The word at index ``i`` has token ids ``ids[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self._forget()

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, adding any misses. ``words`` must be distinct."""
        if len(self.words) > _WORD_CACHE_SIZE:
            self._forget()
        input_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx[input_idx[hits]] = hits
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(misses))
        ids, offsets = _concat_token_ids(
            list(map(self._encode, misses.to_numpy(zero_copy_only=False)))
        )
        self.words = pa.concat_arrays([self.words, misses])
        self.bounds = np.append(self.bounds, len(self.ids) + offsets[1:])
        self.ids = np.append(self.ids, ids)
        return cache_idx

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.bounds = _concat_token_ids([])

    def _encode(self, word: str) -> bytes:
        if _LATIN_WORD.fullmatch(word):
            symbols, _ = codecs.charmap_decode(word.encode(), None, _BYTE_SYMBOLS)
            tokens = self.model.tokenize(symbols)
        else:
            parts = self.pre_tokenizer.pre_tokenize_str(word)
            tokens = [token for part, _ in parts for token in self.model.tokenize(part)]
        return array("I", [token.id for token in tokens]).tobytes()


def _encode_by_word(
    cache: _WordTokenCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode like ``_encode_texts`` but several times faster. Plain byte-level tokenizers only."""
    data, text_offsets = to_utf8_buffer(texts)
    split_offsets = _safe_split_offsets(data, text_offsets)
    word_ids, words = dictionary_encode(data, split_offsets)
    cache_idx = cache.places(words.cast(pa.string()))
    starts = cache.bounds[cache_idx]
    lengths = (cache.bounds[cache_idx + 1] - starts)[word_ids]
    offsets = lengths_to_bounds(lengths)[np.searchsorted(split_offsets, text_offsets)]
    return cache.ids[concat_ranges(starts[word_ids], lengths)], offsets


def _concat_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.frombuffer(b"".join(encoded), np.uint32).astype("<u4"), lengths_to_bounds(
        sizes // 4
    )


def _safe_split_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where text can be split without changing its byte-level pre-tokenization.

    A split is safe before a space adjacent to a visible ASCII character, after a newline between
    two such characters, and between a letter and a following punctuation mark.
    """
    visible = _byte_mask(
        data, string.ascii_letters + string.digits + string.punctuation
    )
    can_split = np.zeros(len(data) + 1, bool)
    can_split[1:-2] = _byte_mask(data, " ")[1:-1] & (visible[:-2] | visible[2:])
    can_split[2:-1] |= _byte_mask(data, "\n")[1:-1] & visible[:-2] & visible[2:]
    can_split[1:-1] |= (
        _byte_mask(data, string.ascii_letters)[:-1]
        & _byte_mask(data, string.punctuation)[1:]
    )
    can_split[text_offsets] = True
    return np.flatnonzero(can_split)


def _byte_mask(data: bytes, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(data.translate(lookup_table), bool)


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, max_length: int, eos_id: int
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    piece_offsets = lengths_to_bounds(-(-doc_lengths // max_length))
    doc_idx = bounds_to_group_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    end = ((doc_lengths - 1) % max_length + 1)[doc_idx] + piece_idx * max_length
    length = np.minimum(end, max_length)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * lengths_to_bounds(length)),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(length), buffers)
    pieces = as_structs(
        piece=piece_idx, start=end - length, length=length, ids=packed_ids
    )
    return as_lists(pieces, piece_offsets)
