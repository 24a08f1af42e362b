"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into size-bounded shards, builds a word-level suffix array per shard
and binary-searches it for every suffix of every benchmark item. The corpus is never shuffled, so
frequent passages cause no skew: one shared by a third of all documents costs the same per document
as a rare one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwise.llm.batches import (
    Columns,
    bounded_slices,
    expand_ranges,
    offsets_to_parent_indices,
    run_start_mask,
    temp_column_name,
    apply_text_udf,
    sanitize_text,
)
from tillwise.llm.suffix_array import SuffixArray
from tillwise.llm.words import ASCII_NON_ALPHANUMERICS, split_words
from tillwise.workspace import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
# Maximum benchmark text per broadcast. Each additional block adds a pass over the corpus.
BLOCK_BYTES = 16 << 20

_OCCURRENCES_PER_BATCH = 1 << 19
_ITEM_BYTES = 64


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    name: str = "overlap",
    text: str = "text",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column ``name`` with each text's overlap with a benchmark (``item_id, text``).

    Text is split into words on non-alphanumeric ASCII characters, and A-Z is lowercased. A match
    is an exact sequence of at least ``window`` words from an item, or the entire item if it is
    shorter. Positions are zero-based word offsets. The struct contains:

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by any match;
    - ``spans``, the ``start`` and ``stop`` of ranges that together cover the matched words;
    - ``matches``, the longest match per matching item row: ``item_id``, ``length``, ``start`` and
      ``item_start``. Ties are broken by earliest position in the document, then in the item.

    Null or empty text in either table has no words and never matches. Rows with null or duplicate
    ids get no special handling.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    search_exprs = (_search_block(text, block, window, shard_bytes) for block in blocks)
    acc_col = temp_column_name()
    block_col = temp_column_name()
    df = documents.withColumn(acc_col, next(search_exprs))
    for search_expr in search_exprs:
        merged = col(block_col)
        for field in ("spans", "matches"):
            merged = merged.withField(
                field, concat(col(acc_col)[field], col(block_col)[field])
            )
        # Materialize the previous pass so that a task never needs two blocks at once.
        df = (
            materialize(df)
            .withColumn(block_col, search_expr)
            .withColumn(acc_col, merged)
            .drop(block_col)
        )
    spans = sort_array(col(acc_col).spans)
    overlap = struct(
        col(acc_col).n_words.alias("n_words"),
        _count_covered_words(spans).alias("n_hit"),
        spans.alias("spans"),
        sort_array(col(acc_col).matches).alias("matches"),
    )
    return df.withColumn(name, overlap).drop(acc_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop rows where ``with_benchmark_matches`` finds a match, preserving the input schema."""
    overlap_col = temp_column_name()
    overlap_df = with_benchmark_matches(
        documents, benchmark, name=overlap_col, text=text, window=window
    )
    return overlap_df.where(col(overlap_col).n_hit == 0).drop(overlap_col)


class _BenchmarkBlock(NamedTuple):
    """Benchmark items encoded as vocabulary indices, each item terminated by a -1 sentinel."""

    id_type: DataType
    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the items in at least one block. Only a single-item block can exceed ``block_bytes``."""
    id_type = benchmark.select("item_id").schema[0].dataType

    def build_block(items: list) -> _BenchmarkBlock:
        item_ids = pa.array([item[0] for item in items], to_arrow_type(id_type))
        texts = pa.array([item[1] for item in items], pa.large_string())
        words = split_words(texts, ASCII_NON_ALPHANUMERICS)
        word_ids, vocabulary = words.numbered()
        terminated_ids = np.insert(word_ids, words.bounds[1:], -1)
        offsets = words.bounds + np.arange(len(items) + 1)
        return _BenchmarkBlock(id_type, item_ids, vocabulary, terminated_ids, offsets)

    buffer, buffer_bytes = [], 0
    for item in benchmark.select("item_id", sanitize_text("text")).toLocalIterator():
        item_bytes = len(item[1].encode()) + _ITEM_BYTES
        if buffer and buffer_bytes + item_bytes > block_bytes:
            yield build_block(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(item)
        buffer_bytes += item_bytes
    yield build_block(buffer)


def _search_block(
    text: str, block: _BenchmarkBlock, window: int, shard_bytes: int
) -> Column:
    broadcast_block = SparkSession.active().sparkContext.broadcast(block)
    span_schema = "start long, stop long"
    match_schema = f"item_id {block.id_type.simpleString()}, length long, start long, item_start long"
    schema = f"n_words long, spans array<struct<{span_schema}>>, matches array<struct<{match_schema}>>"

    def search(texts: pa.Array) -> Columns:
        return _search_shard(texts, broadcast_block.value, window)

    return apply_text_udf(text, schema, lambda: search, shard_bytes)


def _search_shard(texts: pa.Array, block: _BenchmarkBlock, window: int) -> Columns:
    words = split_words(texts, ASCII_NON_ALPHANUMERICS)
    word_ids, vocabulary = words.numbered()
    # End each document with a unique sentinel so matches and sort ties cannot span documents.
    sentinels = np.arange(len(texts))
    suffix_array = SuffixArray(
        np.insert(word_ids + len(texts), words.bounds[1:], sentinels)
    )
    offsets = words.bounds + np.arange(len(texts) + 1)

    vocabulary_map = pc.add(
        pc.index_in(block.vocabulary, vocabulary), len(texts)
    ).fill_null(-1)
    queries = np.append(vocabulary_map.to_numpy(), -1)[block.words]
    item_indices = offsets_to_parent_indices(block.offsets)
    doc_indices = offsets_to_parent_indices(offsets)
    min_lengths = np.minimum(np.diff(block.offsets) - 1, window)
    ranges = suffix_array.search(queries, item_indices, min_lengths[item_indices])

    match_ends = np.zeros(offsets[-1], np.int64)
    longest_matches = np.empty((5, 0), np.int64)
    range_sizes = ranges.high - ranges.low
    for batch in bounded_slices(range_sizes, _OCCURRENCES_PER_BATCH):
        shard_pos = suffix_array.order[
            expand_ranges(ranges.low[batch], range_sizes[batch])
        ]
        query_pos, lengths = np.repeat(
            [ranges.query[batch], ranges.length[batch]], range_sizes[batch], axis=1
        )
        np.maximum.at(match_ends, shard_pos, shard_pos + lengths)
        longest_matches = np.hstack(
            (
                longest_matches,
                (
                    doc_indices[shard_pos],
                    item_indices[query_pos],
                    -lengths,
                    shard_pos,
                    query_pos,
                ),
            )
        )
        longest_matches = longest_matches[:, np.lexsort(longest_matches[::-1])]
        longest_matches = longest_matches[:, run_start_mask(*longest_matches[:2])]
    return (
        np.diff(words.bounds),
        _build_match_spans(match_ends, offsets),
        _build_item_matches(longest_matches, offsets, block),
    )


def _build_match_spans(match_ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Merge the match intervals ``[i, match_ends[i])`` into spans for each document."""
    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    starts, stops = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    span_offsets = starts.searchsorted(offsets)
    doc_starts = offsets[offsets_to_parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(span_offsets, spans)


def _build_item_matches(
    longest_matches: np.ndarray, offsets: np.ndarray, block: _BenchmarkBlock
) -> pa.Array:
    doc_indices, item_indices, negated_lengths, shard_pos, query_pos = longest_matches
    fields = {
        "item_id": block.item_ids.take(item_indices),
        "length": -negated_lengths,
        "start": shard_pos - offsets[doc_indices],
        "item_start": query_pos - block.offsets[item_indices],
    }
    matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        doc_indices.searchsorted(np.arange(len(offsets))), matches
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    """Count the words in the union of the spans. Spans from different blocks may overlap."""

    def make_state(covered: Column, max_stop: Column) -> Column:
        return struct(covered.alias("covered"), max_stop.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc.reach, span.stop)
        return make_state(
            acc.covered + max_stop - greatest(acc.reach, span.start), max_stop
        )

    zero = lit(0).cast("long")
    return aggregate(
        sorted_spans, make_state(zero, zero), merge_span, lambda acc: acc.covered
    )
