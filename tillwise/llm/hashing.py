"""Vectorized XXH64 hashing of byte ranges in a single buffer."""

from itertools import repeat

import numpy as np
import xxhash

_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
# XXH64 processes inputs of at least this length in stripes.
_STRIPE_BYTES = 32


def xxh64_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte range ``[start, stop)``.

    Python call overhead far exceeds the cost of hashing a few words, so short ranges are grouped
    by length and hashed with vectorized operations. Only long ranges are hashed individually.
    """
    hashes = np.empty(len(starts), "<u8")
    lengths = np.minimum(stops - starts, _STRIPE_BYTES).astype(np.uint8)
    group_ends = np.bincount(lengths, minlength=_STRIPE_BYTES + 1).cumsum()
    *short_groups, long_indices = np.split(
        np.argsort(lengths, kind="stable"), group_ends[:-1]
    )
    buffer = data.tobytes()
    for length, indices in enumerate(short_groups):
        if len(indices):
            hashes[indices] = _hash_short_ranges(buffer, starts[indices], length, seed)
    bounds = zip(
        starts[long_indices].tolist(), stops[long_indices].tolist(), strict=True
    )
    ranges = [buffer[start:stop] for start, stop in bounds]
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh64_intdigest, ranges, repeat(seed)), "<u8"
    )
    return hashes


def _hash_short_ranges(
    buffer: bytes, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def read_uint(offset: int, width: int) -> np.ndarray:
        strided_view = np.ndarray(
            len(buffer) - width + 1, f"<u{width}", buffer, strides=(1,)
        )
        return strided_view[offset:][starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), (seed + _PRIME_5 + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        state ^= _rotate_left(read_uint(offset, 8) * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state, 27) * _PRIME_1 + _PRIME_4
    if length % 8 >= 4:
        state ^= read_uint(length - length % 8, 4) * _PRIME_1
        state = _rotate_left(state, 23) * _PRIME_2 + _PRIME_3
    for offset in range(length - length % 4, length):
        state ^= read_uint(offset, 1) * _PRIME_5
        state = _rotate_left(state, 11) * _PRIME_1
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
