import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import rows_of, settings, tuples
from tillwise.llm.jobs import packing_plan
from tillwise.llm.packing import (
    SumOfSquaresPacker,
    chunk_documents,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from tillwise.llm.tokenization import TOKEN_ID_DTYPE
from tillwise.session import create_local_dataframe


def reference_chunks(doc_ids, texts, capacity):
    for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts), strict=True):
        token_ids = np.array([*token_ids, 0], TOKEN_ID_DTYPE)
        for chunk_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, stop - capacity)
            yield doc_id, chunk_index, start, stop - start, token_ids[
                start:stop
            ].tobytes()


def sequence_sizes(packed_df):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


def test_chunk_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng, packer, gaps = random.Random(5), SumOfSquaresPacker(20), []
    for length in (rng.randint(1, 16) for _ in range(600)):
        candidates = [
            (sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]]), gap)
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        gaps += [] if candidates else [20]
        sequence_id, offset = packer.place(length)
        assert gaps[sequence_id] == 20 - offset == min(candidates, default=(0, 20))[1]
        gaps[sequence_id] -= length


def test_corpus_packing_is_near_optimal(spark, medium_dir):
    corpus = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    expected_chunks = reference_chunks(corpus["doc_id"], corpus["text"], 2048)
    plan_df = packing_plan(spark, medium_dir)
    assert [dtype for _, dtype in plan_df.dtypes] == ["bigint", "int", *["bigint"] * 5]
    actual = rows_of(plan_df.select("doc_id", "piece", "start", "length", "ids_crc32"))
    assert actual == rows_of(
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks]
    )
    sizes = sequence_sizes(plan_df)
    assert max(sizes) <= 2048
    assert len(sizes) <= ceil(sum(sizes) / 2048) + 1


def test_packing_preserves_tokens_of_edge_case_rows(spark, tiny_batches):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127]
    doc_ids = [None, None, *range(12), 50, 50, 60, 61, 62]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, texts, doc_ids), "length"),
        capacity=64,
    )
    assert rows_of(chunks_df) == rows_of(list(reference_chunks(doc_ids, texts, 64)))

    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df, "sequence_id", "offset"), capacity=64
    )
    assert max(sequence_sizes(packed_df)) == 64
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    placements = tuples(packed_df.select("sequence_id", "offset", "token_ids"))
    assert len(placements) == chunks_df.count()
    for sequence_id, offset, token_bytes in placements:
        assert offset in sequences[sequence_id].offsets
        assert sequences[sequence_id].token_ids.startswith(
            token_bytes, offset * TOKEN_ID_DTYPE.itemsize
        )


def test_groups_are_independent_of_input_partitioning(spark, as_if_large):
    rng = random.Random(2)
    df = create_local_dataframe(
        spark, [(i, rng.randint(1, 60)) for i in range(3000)], "i int, length int"
    )
    baseline_df, repartitioned_df = (
        pack_chunks(df.repartition(n), capacity=100, group_pieces=500) for n in (1, 7)
    )
    assert rows_of(baseline_df) == rows_of(repartitioned_df)
    sizes = sequence_sizes(baseline_df)
    assert max(sizes) <= 100
    assert len(sizes) <= 1.01 * sum(sizes) / 100


def test_duplicate_rows_are_distributed_evenly_across_groups(spark, as_if_large):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "CAST(NULL AS long) doc_id", "'a' text"
    )
    options = {"capacity": 100, "group_pieces": 500}
    # Read the materialized chunks back in six partitions too, despite their small size.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        for packed_df in pack_documents(df, **options), pack_chunks(
            chunk_documents(df), **options
        ):
            assert sequence_sizes(packed_df) == [100] * 60
            group_sizes = Counter(row.sequence_id >> 32 for row in packed_df.collect())
            assert list(group_sizes.values()) == [500] * 6


def test_invalid_lengths_get_null_sequence_and_offset(spark):
    df = create_local_dataframe(spark, [(None,), (0,), (10,), (11,)], "length int")
    expected = [(0, None, None), (10, 0, 0), (11, None, None), (None, None, None)]
    assert rows_of(pack_chunks(df, capacity=10)) == expected


def test_empty_table(spark):
    assert (
        assemble_sequences(pack_chunks(chunk_documents(documents(spark, [])))).count()
        == 0
    )


def test_partition_size_stays_near_group_size(spark):
    df = spark.range(1200).selectExpr("id", "id % 60 + 1 AS length")
    packed_df = pack_chunks(df, capacity=100, group_pieces=100)
    partition_sizes = Counter(tuples(packed_df.selectExpr("spark_partition_id()")))
    assert partition_sizes.total() == 1200
    assert max(partition_sizes.values()) < 150
