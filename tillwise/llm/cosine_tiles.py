"""Cosine similarity verification of candidate pairs, one tile at a time.

A tile compares the query vectors that probe a bucket with the vectors indexed in it. It outputs
link counts and a spanning forest instead of individual pairs. Every vector carries all its bucket
ids, so a pair that collides in several hash tables is counted only in the first.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwise.llm.batches import Columns, run_start_mask
from tillwise.llm.duplicate_groups import to_star_edges

TILE_KEY = ["meeting", "row", "column"]
# For each linked node: the number of newly linked rows and its component's root within the tile.
LINK_RESULT_SCHEMA = "node long, links long, root long"


def verify_tiles(
    batches: Iterator[pa.RecordBatch], tables: int, min_cosine: float
) -> Iterator[Columns]:
    """Yield ``LINK_RESULT_SCHEMA`` columns for rows sorted by tile, skipping same-``core`` pairs."""

    def verify_batch(rows: pa.RecordBatch, offsets: list[int]) -> Columns:
        results = (
            _verify_tile(rows[start:stop], tables, min_cosine)
            for start, stop in pairwise(offsets)
        )
        return [np.concatenate(column) for column in zip(*results, strict=True)]

    pending_tile = None
    for batch in batches:
        rows = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        tile_starts = np.flatnonzero(
            run_start_mask(*(rows[name].to_numpy() for name in TILE_KEY))
        ).tolist()
        if len(tile_starts) > 1:
            yield verify_batch(rows, tile_starts)
        pending_tile = rows[tile_starts[-1] :]
    if pending_tile is not None:
        yield verify_batch(pending_tile, [0, len(pending_tile)])


def scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, scaled exactly by powers of two so squares cannot overflow."""
    matrix = (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _verify_tile(tile: pa.RecordBatch, tables: int, min_cosine: float) -> Columns:
    nodes, cores, copy_counts, is_query, is_indexed = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("node", "core", "copies", "probes", "resides")
    )
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(is_indexed)
    vectors = scaled_matrix(tile["vector"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    norm_products = np.sqrt(np.outer(squared_norms[queries], squared_norms[candidates]))
    is_similar = vectors[queries] @ vectors[candidates].T / norm_products >= min_cosine
    matches = np.nonzero(is_similar & (cores[queries, None] != cores[candidates]))
    buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), tables, -1)
    table = tile["table"][0].as_py()
    left, right = _new_candidate_pairs(
        queries[matches[0]], candidates[matches[1]], nodes, buckets, table
    )

    src = np.concatenate((left, right))
    dst = np.concatenate((right, left))
    link_counts = np.bincount(src, copy_counts[dst], len(tile))
    roots = nodes.copy()
    if len(left):
        leaves, centres = to_star_edges(left, right)
        roots[leaves] = nodes[centres]
    is_linked = link_counts > 0
    return nodes[is_linked], link_counts[is_linked].astype(np.int64), roots[is_linked]


def _new_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    nodes: np.ndarray,
    buckets: np.ndarray,
    table: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collided in an earlier hash table and deduplicate symmetric pairs."""

    def probes_bucket(src: np.ndarray, dst: np.ndarray, table_index: int) -> np.ndarray:
        return (buckets[src, table_index] == buckets[dst, table_index, :1]).any(axis=1)

    for prior_table in range(table):
        is_new = ~(
            probes_bucket(queries, candidates, prior_table)
            | probes_bucket(candidates, queries, prior_table)
        )
        queries = queries[is_new]
        candidates = candidates[is_new]
        if not len(queries):
            break
    is_canonical = (nodes[queries] < nodes[candidates]) | ~probes_bucket(
        candidates, queries, table
    )
    return queries[is_canonical], candidates[is_canonical]
