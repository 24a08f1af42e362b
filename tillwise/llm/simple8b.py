"""Vectorized Simple-8b encoding of token ids.

Based on Anh and Moffat, "Index Compression Using 64-Bit Words" (2010). The top 4 bits of a word
select how its 60 payload bits are split into equal-width slots, least significant slot first.
Each slot stores id + 1. Zero is an escape code: the id is the next entry in a separate list of
raw 32-bit integers, so an outlier does not widen its neighbours' slots. Zero-width slots encode
id 0.

Ids are encoded in word-aligned blocks of ``IDS_PER_BLOCK``. Block offsets give the decoder random
access to any range, and let the encoder choose the next word of every block in one step.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillwise.llm.batches import lengths_to_offsets

# Slots per word and bits per slot for each of the 16 Simple-8b selectors.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

IDS_PER_BLOCK = 1024
# Ids at or above this threshold would need slots wider than 20 bits.
ESCAPE_THRESHOLD = (1 << 20) - 1

_PAYLOAD_BITS = 60
_NO_FIT_SENTINEL = 255


class EncodedBlocks(NamedTuple):
    """Encoded ids. Block b's words and escapes span offset b to offset b + 1 (exclusive)."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray, escape_threshold: int = ESCAPE_THRESHOLD) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, greedily packing as many as possible into each word."""
    is_escaped = ids >= escape_threshold
    values = np.where(is_escaped, 0, ids.astype(np.uint64) + 1)
    selectors = _densest_selectors(values)
    starts = _word_starts(SLOTS.astype(np.uint8)[selectors])
    word_selectors = selectors[starts]
    words = word_selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(
        SLOT_BITS * np.bincount(word_selectors, minlength=len(SLOTS))
    ):
        word_idx = np.flatnonzero(word_selectors == selector)
        value_starts = starts[word_idx]
        packed = words[word_idx]
        for slot in range(SLOTS[selector]):
            packed |= values[value_starts + slot] << int(slot * SLOT_BITS[selector])
        words[word_idx] = packed
    block_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    escape_idx = np.flatnonzero(is_escaped)
    return EncodedBlocks(
        words,
        starts.searchsorted(block_bounds),
        ids[escape_idx],
        escape_idx.searchsorted(block_bounds),
    )


def decode(encoded: EncodedBlocks, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
    start_block = start // IDS_PER_BLOCK
    stop_block = -(-stop // IDS_PER_BLOCK)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
    ]
    word_selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(SLOTS[word_selectors])
    values = np.ones(offsets[-1], np.uint64)
    for selector in np.flatnonzero(
        SLOT_BITS * np.bincount(word_selectors, minlength=len(SLOTS))
    ):
        word_idx = np.flatnonzero(word_selectors == selector)
        bits = int(SLOT_BITS[selector])
        value_starts = offsets[word_idx]
        packed = words[word_idx]
        for slot in range(SLOTS[selector]):
            values[value_starts + slot] = packed >> (slot * bits) & ((1 << bits) - 1)
    ids = (values - 1).astype(np.uint32)
    ids[values == 0] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    return ids[start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK]


def concatenate(parts: Sequence[EncodedBlocks]) -> EncodedBlocks:
    """Concatenate encoded parts. Every part except the last must contain only full blocks."""
    words, word_offsets, escapes, escape_offsets = zip(*parts, strict=True)

    def merge_offsets(offsets: Sequence[np.ndarray]) -> np.ndarray:
        return lengths_to_offsets(np.concatenate([np.diff(part) for part in offsets]))

    return EncodedBlocks(
        np.hstack(words),
        merge_offsets(word_offsets),
        np.hstack(escapes),
        merge_offsets(escape_offsets),
    )


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, per position, the selector with the most slots the rest of its block can fill."""
    num_blocks = -(-len(values) // IDS_PER_BLOCK)
    bit_widths = np.full(num_blocks * IDS_PER_BLOCK, _NO_FIT_SENTINEL, np.uint8)
    bit_widths[: len(values)] = np.maximum(np.frexp(values)[1], 1) * (values != 1)
    max_widths = bit_widths.reshape(num_blocks, IDS_PER_BLOCK)
    span = 1
    selectors = np.full(max_widths.shape, len(SLOTS) - 1, np.uint8)
    # Values that fit one selector also fit all later ones, so counting the fits gives the first.
    for slots, bits in zip(
        SLOTS[-2::-1].tolist(), SLOT_BITS[-2::-1].tolist(), strict=True
    ):
        max_widths = np.maximum(
            max_widths[:, : span - slots], max_widths[:, slots - span :]
        )
        span = slots
        selectors[:, : max_widths.shape[1]] -= max_widths <= bits
    return selectors.ravel()[: len(values)]


def _word_starts(steps: np.ndarray) -> np.ndarray:
    """Return each word's start position by following ``steps`` from the start of every block."""
    is_start = np.zeros(len(steps), bool)
    positions = np.arange(0, len(steps), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + steps[positions]
        positions = positions[
            (positions % IDS_PER_BLOCK != 0) & (positions < len(steps))
        ]
    return np.flatnonzero(is_start)
