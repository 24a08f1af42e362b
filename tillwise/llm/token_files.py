"""Read and write a tokenized corpus as Simple-8b encoded binary shards, sorted by document id.

A corpus directory contains ``shards/*.s8b`` and ``manifest``, a Parquet table listing each shard
and its global token offset. The manifest is written last and only the shards it lists belong to
the corpus, so failed, retried or speculative tasks do not affect the result.

A shard is a sequence of little-endian arrays that can be memory-mapped directly:

==================  ==========================================================================
8 bytes             ``S8BIDS01``
4 x int64           document, block, word and escape counts
int64               document ids
int64               token offsets within the shard (documents + 1 entries)
int64, twice        word offsets, then escape offsets (blocks + 1 entries each)
uint64              encoded words
uint32              escaped token ids
uint8               null mask, 1 for each document whose id is null
uint32              CRC-32 of all the above
==================  ==========================================================================
"""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from tillwise.llm import simple8b
from tillwise.llm.batches import (
    Columns,
    bounded_slices,
    flatten_binary_array,
    map_batches,
    lengths_to_offsets,
    text_slices,
    sanitize_text,
)
from tillwise.llm.tokenization import (
    TOKEN_ID_DTYPE,
    pack_token_ids,
    broadcast_tokenizer,
    make_text_encoder,
)
from tillwise.operators.ordering import add_running_totals
from tillwise.session import get_shuffle_partitions
from tillwise.workspace import glob_paths, materialize, qualify_path

IDS_PER_SHARD = 16 << 20

_MAGIC = b"S8BIDS01"
_HEADER_BYTES = len(_MAGIC) + 4 * 8
_SECTION_TYPES = ("<i8", "<i8", "<i8", "<i8", "<u8", "<u4", "u1")
_IDS_PER_DECODE_BATCH = 1 << 20
_WRITTEN_SHARD_SCHEMA = (
    "task int, number int, file string, n_documents long, n_tokens long, n_bytes long"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    end_id: int | None = None,
    shard_ids: int = IDS_PER_SHARD,
) -> DataFrame:
    """Tokenize all texts, write them as a new corpus in ``folder`` and return its manifest.

    Documents are sorted by their integer ``key``, nulls last. Rows with duplicate keys are all
    written, ordered by a hash of the text. ``end_id``, if given, is appended to each document, and
    null text is treated as empty. A shard rolls over at the first document boundary at or after
    ``shard_ids`` tokens. Other columns are ignored.

    ``folder`` must be accessible to both Spark and ``pyarrow.fs`` from every executor. Raises
    ``FileExistsError`` if it already contains a corpus.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    if glob_paths(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = make_text_encoder(definition.value, end_id)
        tokenized = (
            (batch["id"][row_slice], encode(batch["text"][row_slice]))
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )
        partition_id = TaskContext.get().partitionId()
        for shard_idx, shard in enumerate(_build_shards(tokenized, shard_ids)):
            filename = f"{partition_id:06}-{shard_idx:04}-{uuid4().hex[:12]}.s8b"
            size = shard.write(f"{folder}/shards/{filename}")
            yield [partition_id], [shard_idx], [filename], [
                len(shard.doc_ids)
            ], shard.doc_offsets[-1:], [size]

    # Range partitioning evaluates the input and collects sampled sort keys on the driver, so
    # tokenize after the sort and use a hash of the text in the sort key.
    input_df = documents.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    # The order of identical rows is irrelevant, so salt by input partition to split hot keys.
    salted_df = input_df.withColumn("salt", spark_partition_id())
    sorted_df = salted_df.orderBy(asc_nulls_last("id"), xxhash64("text"), "salt").drop(
        "salt"
    )
    shards_df = materialize(
        map_batches(sorted_df, write_partition, _WRITTEN_SHARD_SCHEMA)
    )
    running_totals_df = add_running_totals(
        shards_df, ["task", "number"], end=col("n_tokens")
    ).rows
    start = (col("end") - col("n_tokens")).alias("start")
    running_totals_df.select(
        "file", start, "n_documents", "n_tokens", "n_bytes"
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset) and ``token_ids`` for each document.

    The job fails if any shard has a checksum mismatch.
    """
    folder = qualify_path(spark, folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned_df = manifest_df.repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
    read_partition = partial(_read_shards, folder=folder)
    return map_batches(
        partitioned_df, read_partition, "doc_id long, start long, token_ids binary"
    )


class Shard(NamedTuple):
    """A single shard file, readable from a training loop without Spark."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    coded: simple8b.EncodedBlocks

    @classmethod
    def read(cls, location: str) -> "Shard":
        """Read a shard from a URI or an absolute path."""
        filesystem, path = FileSystem.from_uri(to_arrow_uri(location))
        with filesystem.open_input_file(path) as file:
            data = memoryview(file.read_buffer()).cast("B")
        if (
            data[: len(_MAGIC)] != _MAGIC
            or _crc_to_bytes(zlib.crc32(data[:-4])) != data[-4:]
        ):
            raise ValueError(f"{location} is not an intact token file.")
        num_docs, num_blocks, words, escapes = np.frombuffer(
            data, "<i8", 4, len(_MAGIC)
        )
        counts = (
            num_docs,
            num_docs + 1,
            num_blocks + 1,
            num_blocks + 1,
            words,
            escapes,
            num_docs,
        )
        sections, position = [], _HEADER_BYTES
        for dtype, count in zip(_SECTION_TYPES, counts, strict=True):
            sections.append(np.frombuffer(data, dtype, count, position))
            position += sections[-1].nbytes
        doc_ids, doc_offsets, word_offsets, escape_offsets, words, escapes, is_null = (
            sections
        )
        encoded = simple8b.EncodedBlocks(words, word_offsets, escapes, escape_offsets)
        return cls(pa.array(doc_ids, mask=is_null.astype(bool)), doc_offsets, encoded)

    def write(self, location: str) -> int:
        """Write the shard and return its size in bytes."""
        words, word_offsets, escapes, escape_offsets = self.coded
        counts = [len(self.doc_ids), len(word_offsets) - 1, len(words), len(escapes)]
        doc_ids = self.doc_ids.fill_null(0)
        is_null = self.doc_ids.is_null()
        arrays = (
            doc_ids,
            self.doc_offsets,
            word_offsets,
            escape_offsets,
            words,
            escapes,
            is_null,
        )
        sections = map(np.asarray, arrays, _SECTION_TYPES)
        filesystem, path = FileSystem.from_uri(to_arrow_uri(location))
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as file:
            crc = 0
            for section in (_MAGIC, np.array(counts, "<i8"), *sections):
                file.write(section)
                crc = zlib.crc32(section, crc)
            file.write(_crc_to_bytes(crc))
            return file.tell()

    def token_ids(self, doc_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids for a slice of documents, and each document's offset into them."""
        offsets = self.doc_offsets[doc_slice.start : doc_slice.stop + 1]
        return (
            simple8b.decode(self.coded, offsets[0], offsets[-1]),
            offsets - offsets[0],
        )


class _ShardBuilder:
    """Encodes token ids incrementally, so a task keeps only the encoded shard in memory."""

    def __init__(self):
        self.size = 0
        self.doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self._coded: list[simple8b.EncodedBlocks] = []
        self._last_block = np.empty(0, TOKEN_ID_DTYPE)

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.size += len(ids)
        # Copy the ids, because a slice would keep the whole text batch in memory.
        self.doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        pending_ids = np.concatenate((self._last_block, ids))
        aligned_length = len(pending_ids) - len(pending_ids) % simple8b.IDS_PER_BLOCK
        self._coded.append(simple8b.encode(pending_ids[:aligned_length]))
        self._last_block = pending_ids[aligned_length:]

    def close(self) -> Shard:
        encoded = simple8b.concatenate(
            [*self._coded, simple8b.encode(self._last_block)]
        )
        offsets = lengths_to_offsets(np.concatenate(self._lengths))
        return Shard(pa.concat_arrays(self.doc_ids), offsets, encoded)


def _build_shards(
    tokenized: Iterator[tuple[pa.Array, pa.Array]], shard_ids: int
) -> Iterator[Shard]:
    builder = _ShardBuilder()
    for doc_ids, token_ids in tokenized:
        data, byte_offsets = flatten_binary_array(token_ids)
        ids = data.view(TOKEN_ID_DTYPE)
        offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        start = 0
        while start < len(doc_ids):
            rollover_offset = offsets[start] + max(1, shard_ids - builder.size)
            stop = min(len(doc_ids), int(offsets.searchsorted(rollover_offset)))
            doc_offsets = offsets[start : stop + 1]
            builder.add(
                doc_ids[start:stop],
                np.diff(doc_offsets),
                ids[doc_offsets[0] : doc_offsets[-1]],
            )
            if builder.size >= shard_ids:
                yield builder.close()
                builder = _ShardBuilder()
            start = stop
    if builder.doc_ids:
        yield builder.close()


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = Shard.read(f"{folder}/shards/{entry['file']}")
        for doc_slice in bounded_slices(
            np.diff(shard.doc_offsets), _IDS_PER_DECODE_BATCH
        ):
            starts = entry["start"] + shard.doc_offsets[doc_slice]
            yield shard.doc_ids[doc_slice], starts, pack_token_ids(
                *shard.token_ids(doc_slice)
            )


def to_arrow_uri(location: str) -> str:
    """Convert a Spark URI for Arrow by percent-encoding it and replacing ``s3a`` with ``s3``."""
    if location.startswith("/"):
        return location
    return re.sub("^s3a://", "s3://", quote(location, "/:@"))


def _crc_to_bytes(crc: int) -> bytes:
    return crc.to_bytes(4, "little")
