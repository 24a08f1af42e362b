"""Test token IDs and token counts against the tokenizers library."""

from cProfile import Profile
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import rows_of
from tillwise.llm.jobs import document_token_counts
from tillwise.llm.token_counts import BpeTokenCounter, with_token_counts
from tillwise.llm.tokenization import TOKEN_ID_DTYPE, make_text_encoder, add_token_ids

TOKENIZER_JSON = Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(
    encoding="utf-8"
)
REFERENCE_TOKENIZER = load_reference_tokenizer()
TOKEN_COUNTER = BpeTokenCounter(TOKENIZER_JSON)

# Strings that cover every type of pre-token boundary when concatenated.
BOUNDARY_STRINGS = [
    *"  \n\t\r'sdtAé1.!\u00a0\u0085\u2003\u3000\x1c\x00中€",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(BOUNDARY_STRINGS), max_size=30).map("".join)
)


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
@settings(max_examples=600)
def test_fragment_encoding_matches_full_text_encoding(texts):
    encoded = make_text_encoder(TOKENIZER_JSON, None)(pa.array(texts)).to_pylist()
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        np.frombuffer(token_bytes, TOKEN_ID_DTYPE).tolist() for token_bytes in encoded
    ] == expected


@given(TEXT_STRATEGY)
@settings(max_examples=1000)
def test_bpe_token_count_matches_reference(text):
    assert TOKEN_COUNTER.count(text) == len(
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_token_ids_match_reference(spark, tiny_batches, name):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "token_ids")
    encoded_df = add_token_ids(df, tokenizer_path=get_tokenizer_path(name), end_id=7)
    actual = [
        np.frombuffer(row.token_ids, TOKEN_ID_DTYPE)
        for row in encoded_df.orderBy("doc_id").collect()
    ]
    assert [ids.tolist() for ids in actual] == [
        [*ids, 7] for ids in reference_token_ids(EDGE_CASE_TEXTS, name)
    ]


def test_token_counts_handle_edge_cases_and_preserve_columns(spark, tiny_batches):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens", "n_bytes"
    )
    counts_df = with_token_counts(df)
    assert counts_df.columns == df.columns
    assert rows_of(counts_df.select("doc_id", "n_bytes", "n_tokens")) == [
        (doc_id, len((text or "").encode()), len(ids))
        for doc_id, (text, ids) in enumerate(
            zip(EDGE_CASE_TEXTS, reference_token_ids(EDGE_CASE_TEXTS), strict=True)
        )
    ]


def test_corpus_token_counts_match_reference(spark, small_dir):
    corpus = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    rows = zip(
        corpus["doc_id"],
        corpus["text"],
        reference_token_ids(corpus["text"]),
        strict=True,
    )
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in rows
    ]
    result_df = document_token_counts(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert rows_of(result_df) == rows_of(expected)


def test_token_counts_reject_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(
            documents(spark, []), tokenizer_path=get_tokenizer_path("word_bpe_49k.json")
        )


def test_empty_table(spark):
    assert add_token_ids(with_token_counts(documents(spark, []))).collect() == []


def test_uncached_words_are_encoded_without_per_word_calls():
    words = list(map("".join, product("aeéinrstkq", repeat=4)))
    encode = make_text_encoder(TOKENIZER_JSON, None)
    texts = pa.array([" ".join(words)])
    encode(pa.array(["warm up"]))
    with Profile() as profile:
        (encoded,) = encode(texts).to_pylist()
    assert [np.frombuffer(encoded, TOKEN_ID_DTYPE).tolist()] == reference_token_ids(
        texts.to_pylist()
    )
    assert sum(entry.callcount for entry in profile.getstats()) < len(words) / 2


def test_token_ids_are_correct_across_fragment_cache_evictions(monkeypatch):
    monkeypatch.setattr("tillwise.llm.tokenization._REMEMBERED_FRAGMENTS", 6)
    texts = [
        "one two",
        "",
        "one two, 3",
        "four two five six seven",
        "two one two",
        "two one",
    ]
    encode = make_text_encoder(TOKENIZER_JSON, None)
    actual = [
        np.frombuffer(encode(pa.array([text]))[0].as_py(), TOKEN_ID_DTYPE).tolist()
        for text in texts
    ]
    assert actual == reference_token_ids(texts)
