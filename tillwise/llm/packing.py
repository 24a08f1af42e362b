"""Pack documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). Let N(g) be
the number of open sequences with room for g more tokens. Each chunk is placed to minimize the sum
of N(g) squared. This keeps gaps of every size available, so most later chunks fit exactly. Since
all chunks are known in advance, they are packed longest first, and a new sequence is opened only
when a chunk does not fit in any open one.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from tillwise.llm.batches import (
    Columns,
    expand_ranges,
    flatten_binary_array,
    map_batches,
    temp_column_name,
    text_slices,
    sanitize_text,
)
from tillwise.llm.tokenization import (
    TOKEN_ID_DTYPE,
    pack_token_ids,
    broadcast_tokenizer,
    make_text_encoder,
)
from tillwise.workspace import materialize

MAX_SEQUENCE_LENGTH = 2048
# Target number of chunks per packing group. Each group leaves about one partially filled sequence.
CHUNKS_PER_GROUP = 20_000

_SEQUENCE_BITS = 32
# Only used to estimate the chunk count before tokenization.
_BYTES_PER_TOKEN = 3


class ChunkStats(NamedTuple):
    """Estimates of the total chunk count and the occurrences of the most frequent chunk."""

    pieces: int
    most_repeats: int = 1


def pack_documents(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    group_pieces: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and pack the chunks, shuffling token ids once."""
    options = {"capacity": capacity, "tokenizer_path": tokenizer_path, "end_id": end_id}
    chunks = chunk_documents(documents, key=key, text=text, **options)
    estimated_splits = floor(
        zeroifnull(octet_length(text)) / (_BYTES_PER_TOKEN * capacity)
    )
    stats = _estimate_chunk_stats(documents, col(key), estimated_splits + 1)
    return pack_chunks(
        chunks, capacity=capacity, group_pieces=group_pieces, expected=stats
    )


def chunk_documents(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize texts into chunks: ``key``, ``piece``, ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended to every document, so a null or empty text yields a one-token chunk. Only
    documents longer than ``capacity`` are split; the first chunk may be short, the rest are full.
    ``piece`` is the zero-based chunk index and ``start`` is its token offset in the document. Rows
    with null or duplicate keys are processed normally. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    tokenizer_definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = make_text_encoder(tokenizer_definition.value, end_id)
        for keys, texts in (batch.columns for batch in batches):
            for text_slice in text_slices(texts):
                yield _split_into_chunks(
                    keys[text_slice], encode(texts[text_slice]), capacity
                )

    input_df = documents.select(key, sanitize_text(text).alias(temp_column_name()))
    chunk_fields = StructType.fromDDL(
        "piece int, start long, length long, token_ids binary"
    )
    schema = StructType([StructField(key, input_df.schema[0].dataType), *chunk_fields])
    return map_batches(input_df, chunk_partition, schema)


def pack_chunks(
    chunks: DataFrame,
    *,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_pieces: int = CHUNKS_PER_GROUP,
    expected: ChunkStats | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, keeping their other columns.

    The chunks in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Rows are hash-partitioned into groups of about ``group_pieces`` that are packed independently,
    so the result does not depend on the input partitioning. Ties are broken by the smallest gap.
    Duplicate rows are each assigned their own position. Rows whose length is null, below 1 or
    above ``capacity`` get a null ``sequence_id`` and ``offset``.

    Input partitioning only matters when a row occurs more than ``group_pieces`` times. Hashing
    cannot resolve that skew, so the group key is then salted with the input partition id.

    If no ``expected`` statistics are given, the chunks are first materialized and counted.
    """
    chunks = chunks.drop("sequence_id", "offset")
    if expected is None:
        chunks = materialize(chunks)
        expected = _estimate_chunk_stats(chunks, xxhash64("*"), lit(1))
    n_groups = max(1, ceil(expected.pieces / group_pieces))
    salt = spark_partition_id() if expected.most_repeats > group_pieces else lit(0)
    hash_col = temp_column_name()
    group_col = temp_column_name()
    keyed_df = chunks.withColumn(hash_col, xxhash64("*"))
    keyed_df = keyed_df.withColumn(
        group_col, ((pmod(hash_col, lit(n_groups)) + salt) % n_groups).cast("int")
    )
    # Use one partition per group so the data sorted by each task does not grow with the corpus.
    keyed_df = keyed_df.repartitionById(n_groups, group_col)
    sorted_df = keyed_df.sortWithinPartitions(group_col, desc("length"), hash_col).drop(
        hash_col
    )
    # Rename columns by position, since mapInArrow cannot resolve names containing a dot.
    renamed_df = sorted_df.select("*", "length").toDF(
        *map(str, range(len(sorted_df.columns) + 1))
    )
    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return map_batches(renamed_df, partial(_pack_partition, capacity=capacity), schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``token_ids`` and the start ``offsets`` of its chunks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "token_ids")))
    sequences = packed_df.dropna(subset="sequence_id").groupBy("sequence_id")
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.agg(sorted_chunks.alias("pieces")).select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.offset").alias("offsets"),
    )


class SumOfSquaresPacker:
    """Online bin packer that places one chunk at a time and tracks only open sequences."""

    def __init__(self, capacity: int):
        self.sequences = 0
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place the next chunk and return its zero-based sequence index and offset."""
        gap = self._best_gap(length)
        if gap:
            sequence_index = self._open[gap].pop()
            self._counts[gap] -= 1
        else:
            sequence_index = self.sequences
            gap = self._capacity
            self.sequences += 1
        if gap > length:
            self._open[gap - length].append(sequence_index)
            self._counts[gap - length] += 1
        return sequence_index, self._capacity - gap

    def _best_gap(self, length: int) -> int | None:
        residuals = self._counts[length:].nonzero()[0]
        if not len(residuals):
            return None
        # Decrementing a count n lowers the sum of squares by 2n - 1; incrementing it adds 2n + 1.
        # No count is incremented for a sequence that becomes full.
        deltas = 2 * (self._counts[residuals] - self._counts[residuals + length]) + (
            residuals > 0
        )
        return length + int(residuals[deltas.argmin()])


def _estimate_chunk_stats(df: DataFrame, key: Column, n_chunks: Column) -> ChunkStats:
    """Sum ``n_chunks`` and estimate skew, assuming only rows sharing ``key`` can be duplicates."""
    grouped = df.select(key.alias("identity"), n_chunks.alias("pieces")).groupBy(
        "identity"
    )
    counts_df = grouped.agg(
        F.sum("pieces").alias("pieces"), count("*").alias("repeats")
    )
    total_chunks, max_repeats = counts_df.agg(F.sum("pieces"), F.max("repeats")).first()
    return ChunkStats(total_chunks or 0, max_repeats or 0)


def _split_into_chunks(keys: pa.Array, token_ids: pa.Array, capacity: int) -> Columns:
    data, byte_offsets = flatten_binary_array(token_ids)
    offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
    n_tokens = np.diff(offsets)
    n_chunks = -(-n_tokens // capacity)
    doc_index = np.repeat(np.arange(len(n_tokens)), n_chunks)
    chunk_index = expand_ranges(np.zeros_like(n_chunks), n_chunks)
    start = np.maximum(
        0, n_tokens[doc_index] - (n_chunks[doc_index] - chunk_index) * capacity
    )
    bounds = np.append(offsets[doc_index] + start, offsets[-1])
    return (
        keys.take(doc_index),
        chunk_index,
        start,
        np.diff(bounds),
        pack_token_ids(data.view(TOKEN_ID_DTYPE), bounds),
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[Columns]:
    """Pack sorted rows whose last two columns are the group id and the chunk length."""
    current_group, packer = None, None
    for batch in batches:
        groups, lengths = (column.to_pylist() for column in batch.columns[-2:])
        sequence_ids = [None] * len(batch)
        offsets = [None] * len(batch)
        for i, (group, length) in enumerate(zip(groups, lengths, strict=True)):
            if group != current_group:
                current_group = group
                packer = SumOfSquaresPacker(capacity)
            if length is not None and 1 <= length <= capacity:
                sequence_index, offsets[i] = packer.place(length)
                sequence_ids[i] = group << _SEQUENCE_BITS | sequence_index
        yield *batch.columns[:-2], sequence_ids, offsets
