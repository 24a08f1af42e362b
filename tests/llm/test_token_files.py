import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import rows_of, tuples
from tillwise.llm import simple8b
from tillwise.llm.jobs import token_file_export
from tillwise.llm.token_files import (
    Shard,
    to_arrow_uri,
    read_token_files,
    write_token_files,
)
from tillwise.llm.tokenization import TOKEN_ID_DTYPE


def reference_encode_block(ids):
    """Encode one block with Simple-8b, yielding one 64-bit word at a time."""
    values = [
        0 if token_id >= simple8b.ESCAPE_THRESHOLD else token_id + 1 for token_id in ids
    ]
    layouts = list(
        zip(simple8b.SLOTS.tolist(), simple8b.SLOT_BITS.tolist(), strict=True)
    )
    while values:
        for selector, (slots, bits) in enumerate(layouts):
            prefix = values[:slots]
            if len(prefix) == slots and all(
                v < 1 << bits if bits else v == 1 for v in prefix
            ):
                yield selector << 60 | sum(
                    v << i * bits for i, v in enumerate(prefix) if bits
                )
                values = values[slots:]
                break


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8), st.data()
)
def test_encoding_is_greedy_and_any_range_decodes(runs, data):
    rng = np.random.default_rng(len(runs))
    ids = [
        token_id
        for bits, count in runs
        for token_id in rng.integers(1 << bits, size=count).tolist()
    ]
    encoded = simple8b.encode(np.array(ids, np.uint32))
    blocks = [
        ids[i : i + simple8b.IDS_PER_BLOCK]
        for i in range(0, len(ids), simple8b.IDS_PER_BLOCK)
    ]
    assert encoded.words.tolist() == [
        word for block in blocks for word in reference_encode_block(block)
    ]
    assert simple8b.decode(encoded, 0, len(ids)).tolist() == ids
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.decode(encoded, start, stop).tolist() == ids[start:stop]


def test_escaped_id_does_not_increase_slot_bit_width():
    encoded = simple8b.encode(np.array([5] * 10 + [2**32 - 1] + [5] * 9, np.uint32))
    assert (len(encoded.words), encoded.escapes.tolist()) == (1, [2**32 - 1])


def test_corpus_round_trip(spark, small_dir, tmp_path):
    corpus = (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    token_arrays = [
        np.array([*ids, 2], TOKEN_ID_DTYPE)
        for ids in reference_token_ids(corpus["text"])
    ]
    token_counts = [len(ids) for ids in token_arrays]
    expected_columns = (
        corpus["doc_id"],
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, token_arrays),
    )
    result_df = token_file_export(spark, small_dir, output_dir=str(tmp_path))
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert rows_of(result_df) == list(zip(*expected_columns, strict=False))
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.s8b"))
        < 2.3 * sum(token_counts)
    )


def test_edge_case_rows_round_trip_across_shards(
    spark, as_if_large, tiny_batches, tmp_path
):
    doc_ids = [9, None, -(2**63), 2**63 - 1, 4, 4, None, *range(30, 37), 20, 20]
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, doc_ids), "start", "token_ids"
    )
    output_dir = str(tmp_path / "with space 100%")
    manifest_df = write_token_files(df, output_dir, end_id=2**32 - 1, shard_ids=20)
    assert manifest_df.count() > 4

    filled_df = documents(spark, EDGE_CASE_TEXTS, doc_ids).fillna("")
    hashed_df = filled_df.select("doc_id", xxhash64("text"), "text")
    sorted_docs = [(doc_id, text) for doc_id, _, text in rows_of(hashed_df)]
    token_arrays = [
        np.array([*ids, 2**32 - 1], TOKEN_ID_DTYPE)
        for ids in reference_token_ids(text for _, text in sorted_docs)
    ]
    expected_columns = (
        (doc_id for doc_id, _ in sorted_docs),
        accumulate(map(len, token_arrays), initial=0),
        map(bytes, token_arrays),
    )
    stored_df = read_token_files(spark, output_dir).orderBy("start")
    assert tuples(stored_df) == list(zip(*expected_columns, strict=False))


def test_duplicate_rows_are_written_by_multiple_tasks(spark, as_if_large, tmp_path):
    df = spark.range(4000, numPartitions=8).selectExpr(
        "7L doc_id", "'Hello world' text"
    )
    manifest_df = write_token_files(df, str(tmp_path))
    assert max(row.n_documents for row in manifest_df.collect()) <= 1500
    token_bytes = np.array([15496, 995], TOKEN_ID_DTYPE).tobytes()
    expected = [(7, start, token_bytes) for start in range(0, 8000, 2)]
    assert rows_of(read_token_files(spark, str(tmp_path))) == expected


def test_ignores_orphaned_shards_rejects_overwrite_and_detects_corruption(
    spark, tmp_path
):
    df = documents(spark, ["Hello world", ""])
    write_token_files(df.coalesce(1), str(tmp_path))
    (shard_path,) = tmp_path.rglob("*.s8b")
    shard_path.with_name("left-by-a-lost-task.s8b").write_bytes(shard_path.read_bytes())
    token_bytes = np.array([15496, 995], TOKEN_ID_DTYPE).tobytes()
    assert rows_of(read_token_files(spark, str(tmp_path))) == [
        (0, 0, token_bytes),
        (1, 2, b""),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(df, str(tmp_path))

    # Truncate the shard to simulate corruption.
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not an intact"):
        Shard.read(str(shard_path))


def test_converts_paths_to_arrow_uris():
    assert to_arrow_uri("/data/100% a") == "/data/100% a"
    assert to_arrow_uri("hdfs://host:8020/100% a") == "hdfs://host:8020/100%25%20a"
    assert to_arrow_uri("s3a://example/s3a/tokens") == "s3://example/s3a/tokens"


def test_empty_table(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path)).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
