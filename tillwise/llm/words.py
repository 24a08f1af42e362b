"""Vectorized word tokenization and character n-gram hashing."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

ASCII_WHITE_SPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

_SPACE = ord(" ")
# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """The words of a batch of texts in one contiguous buffer, each followed by a single space."""

    data: np.ndarray
    offsets: np.ndarray
    # Text i contains the words with indices in [bounds[i], bounds[i + 1]).
    bounds: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary in id order."""
        encoded = build_binary_array(self.data, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase A-Z and split texts on runs of ASCII ``separators``, which must include space."""
    data, text_offsets = flatten_binary_array(wrap_texts(texts, "", " "))
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    keep_mask = normalized != _SPACE
    word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    word_bytes = normalized[keep_mask]
    offsets = np.concatenate(([0], np.flatnonzero(word_bytes == _SPACE) + 1))
    return Words(word_bytes, offsets, np.searchsorted(word_ends, text_offsets))


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add ``prefix`` and ``suffix`` to each text."""
    prefix, suffix, separator = (
        pa.scalar(value, texts.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def hash_ngrams(
    texts: pa.Array, orders: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram starting at each character of ``texts``, for each n in ``orders``.

    Returns one row of buckets per order, and the text offsets within a row. An n-gram that would
    run past the end of its text gets the sentinel bucket ``2 ** bits``.
    """
    utf32_bytes = flatten_binary_array(texts)[0].tobytes().decode().encode("utf-32-le")
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    num_chars = offsets[-1]
    code_points = np.frombuffer(utf32_bytes + bytes(4 * max(orders)), "<u4")
    buckets = np.empty((len(orders), num_chars), np.intp)
    hashes = np.zeros(num_chars, np.uint32)
    for order in range(1, max(orders) + 1):
        hashes ^= hashes >> 15
        hashes += code_points[order - 1 : order - 1 + num_chars]
        hashes *= _GOLDEN_RATIO_MULTIPLIER
        if order in orders:
            row = buckets[orders.index(order)]
            row[:] = hashes >> (32 - bits)
            for chars_left in range(1, order):
                row[offsets[offsets >= chars_left] - chars_left] = 1 << bits
    return buckets, offsets
