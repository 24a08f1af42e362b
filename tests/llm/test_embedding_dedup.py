from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import reference_component_ids, with_conflicting_columns
from tests.support import rows_of
from tillwise.jobs import load_reference_sql
from tillwise.llm import embedding_dedup
from tillwise.llm.cross_polytope import CrossPolytopeHash, rotate
from tillwise.llm.embedding_dedup import embedding_groups
from tillwise.llm.jobs import embedding_near_duplicates
from tillwise.session import create_local_dataframe

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_clustered_vectors(rng, dimensions=64):
    """Generate a large cluster straddling the cosine threshold, many small ones and exact duplicates."""
    centres = unit(rng.normal(size=(80, dimensions)))
    cluster_ids = np.concatenate((np.zeros(150, int), rng.integers(80, size=250)))
    vectors = make_vectors_at_cosine(
        centres[cluster_ids], rng.uniform(0.985, 0.995, (400, 1)), rng
    )
    duplicates = vectors[rng.integers(400, size=50)] * rng.choice([1, 3], (50, 1))
    return np.vstack((vectors, duplicates))


def test_rotation_preserves_norms_and_angles():
    columns = np.random.default_rng(0).normal(size=(128, 5))
    rotated = rotate(columns, np.random.default_rng(1))
    assert np.allclose(rotated.T @ rotated, columns.T @ columns)
    assert not np.allclose(rotated, columns)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_lsh_has_high_recall_at_similarity_threshold(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = unit(rng.normal(size=(3000, dimensions)))
    left_buckets, right_buckets = map(
        CrossPolytopeHash().buckets,
        (vectors, make_vectors_at_cosine(vectors, 0.98, rng)),
    )
    collisions = (
        (left_buckets == right_buckets[:, :, :1])
        | (right_buckets == left_buckets[:, :, :1])
    ).any(axis=2)
    assert collisions.any(axis=1).mean() >= 0.999
    assert collisions.mean() > 1.5 * (left_buckets == right_buckets)[:, :, 0].mean()
    if dimensions >= 64:
        assert not (left_buckets[1:] == left_buckets[:-1, :, :1]).any()


@pytest.mark.parametrize("tile_side", [16, 512])
def test_matches_brute_force(spark, as_if_large, tile_side):
    rng = np.random.default_rng(7)
    vectors = make_clustered_vectors(rng)
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.integers(2, size=len(vectors))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_component_ids(ids, adjacency)
    expected = zip(
        ids,
        adjacency.sum(axis=1) - 1,
        component_ids,
        np.equal(ids, component_ids),
        strict=True,
    )
    embeddings_df = create_local_dataframe(
        spark, zip(ids, vectors.tolist(), labels.tolist(), strict=True), SCHEMA
    )
    assert rows_of(embedding_groups(embeddings_df, tile_side=tile_side)) == rows_of(
        list(expected)
    )


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centre = unit(rng.normal(size=(1, 64)))
    cluster = make_vectors_at_cosine(centre.repeat(1500, axis=0), 0.9999, rng)
    vectors = (
        np.vstack((cluster, cluster[:5], make_vectors_at_cosine(centre, 0.98, rng)))
        * 1e200
    )
    tile_assignments = []
    plan_tiles = embedding_dedup._tile_places
    monkeypatch.setattr(
        embedding_dedup,
        "_tile_places",
        lambda *args: tile_assignments.append(plan_tiles(*args)) or tile_assignments[0],
    )
    embeddings_df = create_local_dataframe(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    unit_vectors = unit(vectors / 1e200)
    link_counts = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    assert 0 < link_counts[-1] < 1500
    expected = [(i, count, 0, i == 0) for i, count in enumerate(link_counts)]
    assert rows_of(embedding_groups(embeddings_df, tile_side=16)) == expected
    assert (
        tile_assignments[0].count()
        < 1.5 * len(vectors) * CrossPolytopeHash().buckets(centre).size
    )


def test_job_matches_reference_sql(spark, tmp_path):
    vectors = make_clustered_vectors(np.random.default_rng(3)).tolist() + [
        None,
        [0.0] * 64,
        [nan] * 64,
    ]
    ids = list(range(len(vectors)))
    labels = [None if vec_id % 17 == 0 else vec_id % 3 for vec_id in ids]
    vectors = pa.array(vectors, pa.list_(pa.float32()))
    table = pa.table({"vec_id": ids, "embedding": vectors, "label": labels})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    with duckdb.connect() as connection:
        connection.register("embeddings", table)
        expected = connection.sql(
            load_reference_sql(embedding_near_duplicates)
        ).to_arrow_table()
    result = embedding_near_duplicates(spark, str(tmp_path)).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert rows_of(result) == rows_of(expected)


def test_handles_edge_case_rows(spark, tiny_batches):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [
        (100 + 2 * i + offset, vector, 1)
        for i, vector in enumerate(invalid_vectors)
        for offset in (0, 1)
    ]
    rows += [(120, [3.0, 4.0], None), (121, [3.0, 4.0], None), (122, [3.0, 4.0], 2)]
    rows += [(123, [3.0, 4.0, 0.0], 1), (124, [-3.0, -4.0], 1), (125, [1.0] * 5000, 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [3.0, 4.0], 1), (1, [3.0, 4.0], 1), (2, [3e300, 4e300], 1)]
    rows += [(None, [3e-300, 4e-300], 1)]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA),
        "vector",
        "n_links",
        "kept",
        "buckets",
    )
    assert rows_of(embedding_groups(embeddings_df)) == rows_of(expected)


def test_cosine_threshold_is_inclusive_and_labels_are_optional(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [24.0, 7.0], 2), (3, [23.999, -7.0], None)]
    groups_df = embedding_groups(
        create_local_dataframe(spark, rows, SCHEMA), label=None, min_cosine=0.96
    )
    assert rows_of(groups_df) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_empty_table(spark):
    assert embedding_groups(create_local_dataframe(spark, [], SCHEMA)).count() == 0
