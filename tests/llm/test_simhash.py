import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_component_ids,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import rows_of, tuples
from tillwise.llm.duplicate_groups import label_connected_components
from tillwise.llm.hashing import xxh64_ranges
from tillwise.llm.jobs import simhash_near_duplicates
from tillwise.llm.simhash import drop_near_duplicates, neighbour_links, simhash_groups
from tillwise.session import create_local_dataframe


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairwise_within_distance(fingerprints, max_distance):
    values = np.array(fingerprints).astype(np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def brute_force_groups(doc_ids, texts):
    fingerprints = np.array([fingerprint(text) for text in texts], np.uint64)
    hex_digests = [f"{value:016x}" for value in fingerprints]
    return rows_of(
        list(
            zip(
                doc_ids,
                hex_digests,
                reference_component_ids(
                    doc_ids, pairwise_within_distance(fingerprints, 2)
                ),
                strict=True,
            )
        )
    )


def test_matches_brute_force_on_corpus(spark, medium_dir):
    corpus = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    expected = brute_force_groups(corpus["doc_id"], corpus["text"])
    assert rows_of(simhash_near_duplicates(spark, medium_dir)) == expected


def test_matches_brute_force_on_sliding_window_texts(spark):
    words = generate_random_text(0, 1500).split()
    texts = [" ".join(words[start : start + 600]) for start in range(0, 900, 3)]
    doc_ids = random.Random(0).sample(range(1000), len(texts))
    expected = brute_force_groups(doc_ids, texts)
    assert len({row[1] for row in expected}) > 2 * len({row[2] for row in expected}) > 2
    assert rows_of(simhash_groups(documents(spark, texts, doc_ids))) == expected


def test_handles_edge_case_texts_bit_ties_duplicates_and_conflicting_columns(
    spark, as_if_large, tiny_batches
):
    texts = [*EDGE_CASE_TEXTS, "two shingles tie here", "one"]
    doc_ids = [*range(len(texts) - 1), 4]
    df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "fingerprint", "simhash", "component_id"
    )
    result_df = simhash_groups(df)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert rows_of(result_df) == brute_force_groups(doc_ids, texts)
    assert rows_of(result_df)[:4] == [(doc_id, "0" * 16, 0) for doc_id in range(4)]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_neighbour_links_connect_nodes_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 1 << 63}
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(12):
            for bit in rng.sample(
                [0, 5, 17, 31, 32, 40, 41, 50, 62, 63], rng.randint(1, 6)
            ):
                value ^= 1 << bit
            fingerprints.add(value)
    nodes = np.array(sorted(fingerprints), np.uint64).astype(np.int64).tolist()
    edges_df = neighbour_links(
        create_local_dataframe(spark, zip(nodes), "node long"), distance
    )
    actual = np.eye(len(nodes), dtype=bool)
    expected = pairwise_within_distance(nodes, distance)
    for left, right in tuples(edges_df.distinct()):
        actual[nodes.index(left), nodes.index(right)] = True
    assert not (actual & ~expected).any()
    assert reference_component_ids(nodes, actual | actual.T) == reference_component_ids(
        nodes, expected
    )


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    nodes = random.Random(1).sample(range(-500, 500), 60)
    members_df = create_local_dataframe(
        spark, enumerate([*nodes, 900]), "id long, node long"
    )
    edges_df = create_local_dataframe(
        spark, zip(nodes, nodes[1:], strict=False), "a long, b long"
    )
    components_df = label_connected_components(
        members_df, edges_df, links_per_task=20
    ).select("id", "component_id")
    assert rows_of(components_df) == [
        *((member_id, 0) for member_id in range(60)),
        (60, 60),
    ]


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, as_if_large, capsys
):
    text_a, text_b, text_c, text_d = (
        generate_random_text(seed, 3000) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (3, f"{text_a} end"),
        (3, f"{text_a} end"),
        (None, text_a.upper()),
    ]
    rows += [(None, text_b), (None, text_b), (3, text_c), (8, None), (9, "")]
    rows += [(doc_id, text_d) for doc_id in range(100, 400)]
    df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string"),
        "digest",
        "simhash",
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    deduplicated_df.explain()
    text_branch_plan = capsys.readouterr().out.partition("LocalTableScan")[0]
    assert text_branch_plan.count("Exchange") == 1
    expected = [
        (3, f"{text_a} end"),
        (3, text_c),
        (8, None),
        (100, text_d),
        (None, text_b),
    ]
    assert rows_of(deduplicated_df.select("doc_id", "text")) == rows_of(expected)


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [0, 1, 5, 70])
def test_vectorized_range_hashes_match_xxhash(size):
    data = random.Random(size).randbytes(size)
    starts, stops = np.triu_indices(size + 1)
    expected = [
        xxhash.xxh64_intdigest(data[a:b], 42)
        for a, b in zip(starts, stops, strict=True)
    ]
    assert (
        xxh64_ranges(np.frombuffer(data, np.uint8), starts, stops, 42).tolist()
        == expected
    )
