import hashlib
import random
import re

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import rows_of
from tillwise.jobs import load_reference_sql
from tillwise.llm.decontamination import drop_contaminated, with_benchmark_matches
from tillwise.llm.jobs import benchmark_contamination
from tillwise.llm.suffix_array import SuffixArray
from tillwise.session import create_local_dataframe


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force_matches(text, items, window):
    """Return the word count, the matched word positions and the longest match per benchmark item."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matches = []
    for item_id, item in enumerate(map(tokenize, items)):
        item_matches = []
        for start, item_start in np.ndindex(len(words), len(item)):
            is_equal = [
                a == b for a, b in zip(words[start:], item[item_start:], strict=False)
            ]
            if (length := [*is_equal, False].index(False)) >= min(window, len(item)):
                matched_positions.update(range(start, start + length))
                item_matches.append((item_id, length, start, item_start))
        matches += sorted(item_matches, key=lambda match: -match[1])[:1]
    return len(words), matched_positions, matches


def run_reference_sql(data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(
            load_reference_sql(benchmark_contamination)
        ).to_arrow_table()


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@given(
    st.lists(st.integers(1, 2), max_size=40),
    st.lists(st.lists(st.integers(1, 2), max_size=14), min_size=1, max_size=3),
    st.integers(1, 5),
)
def test_search_returns_at_most_one_valid_match_per_suffix_and_item(
    text, items, window
):
    text = [*text, 1, 2]
    index = SuffixArray(np.array([*text, 0]))
    queries = np.concatenate([[*item, -1] for item in items])
    item_ids = np.repeat(np.arange(len(items)), [len(item) + 1 for item in items])
    ranges = index.search(
        queries, item_ids, np.minimum(list(map(len, items)), window)[item_ids]
    )
    matches, matched_positions = {}, set()
    for query, low, high, length in zip(*ranges, strict=True):
        item = item_ids[query]
        for start in index.order[low:high]:
            assert (item, start) not in matches
            assert (
                text[start : start + length] == queries[query : query + length].tolist()
            )
            matches[item, start] = (
                item,
                length,
                start,
                query - item_ids.searchsorted(item),
            )
            matched_positions.update(range(start, start + length))
    shortest_first = sorted(matches.values(), key=lambda match: (match[1], -match[2]))
    longest_matches = sorted({match[0]: match for match in shortest_first}.values())
    strings = [" ".join(map(str, symbols)) for symbols in (text, *items)]
    assert (len(text), matched_positions, longest_matches) == brute_force_matches(
        strings[0], strings[1:], window
    )


def test_word_repeated_in_text_and_query_matches_each_position_once():
    index = SuffixArray(np.array([1] * 5000 + [0]))
    ranges = index.search(
        np.array([1] * 300 + [-1]), np.zeros(301, int), np.full(301, 10)
    )
    assert (ranges.high - ranges.low).sum() == 5000 - 9


@pytest.mark.parametrize("bounds", [{}, {"shard_bytes": 700, "block_bytes": 400}])
def test_matches_and_locations_equal_brute_force(spark, bounds):
    rng = random.Random(4)

    def generate_text(max_words):
        return " ".join(
            rng.choices(["Ab,", "ab", "É", "é", "x1"], k=rng.randint(0, max_words))
        )

    texts = [generate_text(40) for _ in range(60)] + [None, "ab " * 30, "x1 é " * 12]
    items = [generate_text(14) for _ in range(12)] + [
        None,
        "ab " * 9,
        "x1 é " * 6,
        "unseen",
        texts[3],
    ]
    matches_df = with_benchmark_matches(
        documents(spark, texts), benchmark(spark, items), window=4, **bounds
    )
    for doc_id, _, overlap in matches_df.collect():
        matched_positions = {
            position for span in overlap.spans for position in range(*span)
        }
        assert (
            overlap.n_words,
            matched_positions,
            overlap.matches,
        ) == brute_force_matches(texts[doc_id], items, 4)
        assert overlap.n_hit == len(matched_positions)


def test_job_matches_reference_sql(spark, medium_dir):
    result = benchmark_contamination(spark, medium_dir).toArrow()
    expected = run_reference_sql(medium_dir)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert rows_of(result) == rows_of(expected)
    assert 0 < sum(result["contaminated"].to_pylist()) < len(result) / 10


def test_job_handles_edge_case_rows(spark, tmp_path):
    item = generate_random_text(1, 12).split()
    texts = [*EDGE_CASE_TEXTS, " ".join(item[:9]), "-".join(item[2:]).upper() + " one"]
    items = [" ".join(item), "ONE!", "one", "one", "words", "ha " * 15, None, "..."]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    ids = [9, 10, 2, 2, None, 5, 6, 7]
    benchmark(spark, items, ids).write.parquet(f"{tmp_path}/benchmark.parquet")
    result = rows_of(benchmark_contamination(spark, str(tmp_path)))
    assert result == rows_of(run_reference_sql(tmp_path))
    assert result[-2][1:] == (9, 0, 0, hashlib.sha256().hexdigest(), False)
    assert result[-1][1:] == (11, 11, 3, hashlib.sha256(b"10,2,9").hexdigest(), True)


def test_finds_long_item_at_end_of_long_text(spark):
    item = generate_random_text(1, 4000)
    documents_df = documents(spark, [f"{generate_random_text(2, 200_000)} {item}"])
    benchmark_df = create_local_dataframe(
        spark, [("quiz/1", item)], "item_id string, text string"
    )
    overlap = (
        with_benchmark_matches(documents_df, benchmark_df, shard_bytes=1000)
        .first()
        .overlap
    )
    assert overlap == (
        204_000,
        4000,
        [(200_000, 204_000)],
        [("quiz/1", 4000, 200_000, 0)],
    )


def test_drops_only_contaminated_rows(spark, tiny_batches):
    item = generate_random_text(1, 30)
    texts = [f"Before. {item} After.", item, "clean", "clean", None]
    documents_df = with_conflicting_columns(
        documents(spark, texts, [1, None, 3, 3, None]), "overlap", "item_id"
    )
    clean_df = drop_contaminated(
        documents_df, with_conflicting_columns(benchmark(spark, [item]), "doc_id")
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert rows_of(clean_df.select("doc_id", "text")) == [
        (3, "clean"),
        (3, "clean"),
        (None, None),
    ]


def test_empty_tables(spark):
    assert drop_contaminated(documents(spark, []), benchmark(spark, ["a"])).count() == 0
    assert (
        drop_contaminated(documents(spark, ["a", None]), benchmark(spark, [])).count()
        == 2
    )
