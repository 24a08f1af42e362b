"""Word-level suffix array over one shard of documents, with vectorized batch search."""

from typing import NamedTuple

import numpy as np

from tillwise.llm.batches import lengths_to_offsets, run_start_mask


class MatchRanges(NamedTuple):
    """Rank ranges ``[low, high)`` of the suffixes whose first ``length`` symbols match a query."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray


class SuffixArray:
    """Suffix array over non-negative ``symbols``, which must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _build_suffix_array(symbols)
        self._first_ranks = lengths_to_offsets(np.bincount(symbols))

    def search(
        self, queries: np.ndarray, item_ids: np.ndarray, min_lengths: np.ndarray
    ) -> MatchRanges:
        """Binary-search every suffix of ``queries``, extending matches one symbol at a time.

        Query position q belongs to item ``item_ids[q]``, and a match starting there must have at
        least ``min_lengths[q]`` symbols. Each query symbol must either occur in the array or be
        negative, and every item must end with a negative sentinel.

        An item's ranges do not overlap: each suffix keeps only its longest match with the item,
        with ties going to the earliest. A match that is a suffix of a longer match may be
        truncated or omitted.
        """
        query = np.flatnonzero(queries >= 0)
        low = self._first_ranks[queries[query]]
        high = self._first_ranks[queries[query] + 1]
        matches, length = [np.empty((4, 0), np.int64)], 1
        while (is_candidate := _run_sizes(query) + length > min_lengths[query]).any():
            query = query[is_candidate]
            low = low[is_candidate]
            high = high[is_candidate]
            next_symbols = queries[query + length]
            next_low = self._bisect(low, high, length, next_symbols)
            next_high = self._bisect(next_low, high, length, next_symbols + 1)
            match_counts = high - low
            next_match_counts = next_high - next_low
            meets_min_length = length >= min_lengths[query]
            # Prune a query suffix once the preceding one extends to cover all its occurrences.
            is_subsumed = meets_min_length & np.append(False, np.diff(query) == 1)
            is_subsumed[1:] &= match_counts[1:] == next_match_counts[:-1]
            if (
                should_emit := meets_min_length
                & ~is_subsumed
                & (next_match_counts < match_counts)
            ).any():
                ranges = np.stack(
                    (
                        query[should_emit],
                        low[should_emit],
                        high[should_emit],
                        np.full(should_emit.sum(), length),
                    )
                )
                matches.append(_deduplicate_ranges(ranges, item_ids))
            is_active = ~is_subsumed & (next_match_counts > 0)
            query = query[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length += 1
        return _flatten_nested_ranges(
            _deduplicate_ranges(np.hstack(matches), item_ids), item_ids
        )

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the first rank in each range whose symbol at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _run_sizes(positions: np.ndarray) -> np.ndarray:
    """Return the length of the consecutive run containing each of the ascending ``positions``.

    Every substring of a match also matches, so a short run of active searches cannot contain a
    long match.
    """
    run_ids = np.cumsum(run_start_mask(positions - np.arange(len(positions))))
    return np.bincount(run_ids)[run_ids]


def _deduplicate_ranges(ranges: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
    """Deduplicate ranges per item, keeping the longest match and then the earliest.

    Enclosing ranges are sorted before the ranges nested in them.
    """
    query, low, high, length = ranges
    order = np.lexsort((query, -length, -high, low, item_ids[query]))
    return ranges[
        :, order[run_start_mask(item_ids[query[order]], low[order], high[order])]
    ]


def _flatten_nested_ranges(ranges: np.ndarray, item_ids: np.ndarray) -> MatchRanges:
    """Split each item's distinct ranges into disjoint segments, preferring inner (longer) matches.

    Suffix array ranges nest like brackets, so the segment after an endpoint belongs to the range
    most recently opened at that depth.
    """
    query, low, high, length = ranges
    rank = np.concatenate((high, low))
    range_idx = np.tile(np.arange(len(query)), 2)
    endpoint_order = np.lexsort((rank, item_ids[query[range_idx]]))
    rank = rank[endpoint_order]
    range_idx = range_idx[endpoint_order]
    is_start = endpoint_order >= len(query)
    depth = np.cumsum(np.where(is_start, 1, -1))
    depth_order = np.argsort(depth, kind="stable")
    last_opened = np.maximum.accumulate(
        is_start[depth_order] * np.arange(len(is_start))
    )
    range_idx[depth_order] = range_idx[depth_order[last_opened]]
    segments = np.flatnonzero((depth[:-1] > 0) & (np.diff(rank) > 0))
    source_idx = range_idx[segments]
    return MatchRanges(
        query[source_idx], rank[segments], rank[segments + 1], length[source_idx]
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane)."""
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
