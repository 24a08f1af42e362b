"""Find near-duplicate embeddings with cross-polytope LSH and exact cosine verification.

Exact duplicates are first collapsed into one weighted node. Buckets are matched on ids alone, and
vectors are shuffled only to candidate buckets, where at least two nodes collide (identified by the
``meeting`` column). Each candidate bucket is split into size-bounded tiles. In a hot bucket, the
nodes within half the threshold angle of the centroid form a dense core. Every pair in a core is
guaranteed to meet the threshold, so its links are counted without pairwise comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillwise.llm.batches import map_batches, prepare_session
from tillwise.llm.cosine_tiles import (
    LINK_RESULT_SCHEMA,
    TILE_KEY,
    scaled_matrix,
    verify_tiles,
)
from tillwise.llm.cross_polytope import CrossPolytopeHash
from tillwise.llm.duplicate_groups import label_connected_components
from tillwise.operators.joins import lookup_join
from tillwise.session import create_local_dataframe, get_shuffle_partitions
from tillwise.workspace import materialize

MIN_COSINE = 0.98
TILE_SIZE = 512

_BLOCKING_KEYS = ["label", "dimensions"]
# Vector components rotated per batch, sized to fit in the CPU cache.
_HASHED_COMPONENTS = 1 << 16
# Prevents rounding errors from adding a vector to a core when it lies just outside the boundary.
_CORE_MARGIN = 1e-9


def embedding_groups(
    embeddings: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    min_cosine: float = MIN_COSINE,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning ``key``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity is at least ``min_cosine``. There are no false positives; ``hashing`` controls recall,
    and its default suits thresholds of 0.98 and above. ``label=None`` disables blocking by label.

    ``n_links`` is the number of other rows linked directly. ``component_id`` is the minimum key in
    the row's connected component, including its own, and ``kept`` flags the rows with that key.
    Duplicate rows link to each other and are all returned. Null keys sort last. A row has no links
    if its label is null or its vector is null, empty, zero or contains a null or non-finite value.
    Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine threshold must be above 0 and at most 1.")
    input_df = embeddings.select(
        col(key).alias("id"),
        (lit(0) if label is None else col(label)).alias("label"),
        col(vector).alias("vector"),
    )
    is_valid = coalesce(
        isnotnull("label") & _is_finite_nonzero(col("vector")), lit(False)
    )
    valid_df = input_df.filter(is_valid)
    nodes = materialize(_deduplicate_vectors(valid_df, hashing))
    link_results = materialize(_find_links(nodes, hashing, min_cosine, tile_side))

    link_counts = link_results.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    node_degrees = nodes.join(link_counts, "node", "left").select(
        "label", "vector", "node", n_links
    )
    members = lookup_join(valid_df, node_degrees, ["label", "vector"]).select(
        "id", "node", "n_links"
    )
    edges = link_results.filter(col("node") != col("root")).select("node", "root")
    grouped_df = label_connected_components(materialize(members), edges).select(
        "id", "n_links", "component_id"
    )
    invalid_df = input_df.filter(~is_valid).select("id", lit(0).cast("long"), "id")
    is_representative = col("id").eqNullSafe(col("component_id"))
    return (
        grouped_df.union(invalid_df)
        .withColumn("kept", is_representative)
        .withColumnRenamed("id", key)
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that all values are finite and at least one is nonzero. NaN sorts above infinity."""
    max_abs = greatest(
        array_max(vector).cast("double"), -array_min(vector).cast("double")
    )
    # array_contains returns null instead of false when the array contains a null.
    is_complete = ~array_contains(vector.cast("array<double>"), float("inf"))
    return is_complete & (max_abs > 0) & (max_abs < float("inf"))


def _deduplicate_vectors(rows: DataFrame, hashing: CrossPolytopeHash) -> DataFrame:
    """Deduplicate by label and vector, adding a ``node`` id, ``copies`` and LSH ``buckets``."""

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        bucket_ids = np.empty((len(vectors), hashing.tables, hashing.probes), np.int64)
        for dimension in np.unique(dimensions):
            indices = np.flatnonzero(dimensions == dimension)
            batch_size = max(1, _HASHED_COMPONENTS // dimension)
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                bucket_ids[batch] = hashing.buckets(scaled_matrix(vectors.take(batch)))
        offsets = np.arange(len(vectors) + 1) * hashing.tables * hashing.probes
        return pa.ListArray.from_arrays(offsets, bucket_ids.ravel())

    prepare_session(rows.sparkSession)
    distinct_vectors = rows.groupBy("label", "vector").agg(count("*").alias("copies"))
    return distinct_vectors.withColumns(
        {
            "node": monotonically_increasing_id(),
            "dimensions": size("vector"),
            "buckets": arrow_udf(compute_buckets, "array<long>")("vector"),
        }
    )


def _find_links(
    nodes: DataFrame, hashing: CrossPolytopeHash, min_cosine: float, side: int
) -> DataFrame:
    """Return the combined link results from tile verification and dense cores."""
    probes = nodes.select(
        "node", *_BLOCKING_KEYS, posexplode("buckets").alias("probe", "bucket")
    )
    table = floor(col("probe") / hashing.probes)
    is_primary = col("probe") % hashing.probes == 0
    probes = probes.withColumns({"table": table, "at_home": is_primary}).drop("probe")
    candidate_buckets = materialize(
        probes.groupBy(*_BLOCKING_KEYS, "bucket")
        .agg(*_bucket_count_aggregates())
        .filter((col("probers") > 1) & (col("residents") > 0))
        .withColumn("meeting", monotonically_increasing_id())
    )
    candidate_probes = materialize(
        lookup_join(probes, candidate_buckets, [*_BLOCKING_KEYS, "bucket"]).drop(
            *_BLOCKING_KEYS, "bucket"
        )
    )
    cores = _find_dense_cores(
        candidate_probes.filter(col("residents") > side), nodes, min_cosine, side
    )

    payload = nodes.select("node", "copies", "vector", "buckets")
    tiled_df = _tile_places(candidate_probes, cores, side).join(payload, "node")
    # Tile cost is quadratic in tile size, so partitions must not be coalesced by byte size.
    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(nodes.sparkSession), *TILE_KEY
    )
    verify = partial(verify_tiles, tables=hashing.tables, min_cosine=min_cosine)
    verified_links = map_batches(
        partitioned_df.sortWithinPartitions(*TILE_KEY, "node"),
        verify,
        LINK_RESULT_SCHEMA,
    )
    return verified_links.union(cores.select("node", "links", "core"))


def _bucket_count_aggregates() -> tuple[Column, Column]:
    return count("*").alias("probers"), count_if("at_home").alias("residents")


def _find_dense_cores(
    hot_probes: DataFrame, nodes: DataFrame, min_cosine: float, side: int
) -> DataFrame:
    """Return each core ``node`` with its ``core`` (minimum node id) and in-core ``links`` count.

    Results are exact for any centroid, so it is estimated from a sample of about ``side`` of the
    bucket's primary members. A node near several centroids is assigned to the largest bucket's core.
    """
    if hot_probes.isEmpty():
        return create_local_dataframe(
            nodes.sparkSession, [], "node long, core long, links long"
        )
    hot_nodes = nodes.join(hot_probes, "node", "left_semi").select(
        "node", "copies", "vector"
    )
    hot_probes = hot_probes.join(
        materialize(_l2_normalise(hot_nodes, "vector")), "node"
    )

    is_sampled = pmod(xxhash64("node"), ceil(col("residents") / side)) == 0
    centroids = (
        hot_probes.filter(col("at_home") & is_sampled)
        .select("meeting", posexplode("vector").alias("axis", "value"))
        .groupBy("meeting", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("meeting")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    with_centroids = lookup_join(
        hot_probes, materialize(_l2_normalise(centroids, "centre")), "meeting"
    )
    half_angle_cosine = ((1 + min_cosine) / 2) ** 0.5
    core_candidates = with_centroids.filter(
        _dot("vector", "centre") >= half_angle_cosine + _CORE_MARGIN
    )
    largest_bucket = F.max(struct("residents", "meeting"))["meeting"].alias("meeting")
    members = materialize(core_candidates.groupBy("node", "copies").agg(largest_bucket))
    core_aggs = F.min("node").alias("core"), F.sum("copies").alias("size")
    with_core_stats = lookup_join(
        members, members.groupBy("meeting").agg(*core_aggs), "meeting"
    )
    link_count = (col("size") - col("copies")).alias("links")
    return materialize(with_core_stats.select("node", "core", link_count))


def _l2_normalise(rows: DataFrame, vector_col: str) -> DataFrame:
    """Scale to unit length, first dividing by the maximum absolute value to avoid overflow."""
    max_abs = array_max(
        transform(vector_col, lambda value: F.abs(value.cast("double")))
    )
    for divisor in (max_abs, sqrt(_dot(vector_col, vector_col))):
        divisors = array_repeat(divisor, size(vector_col))
        rows = rows.withColumn(vector_col, zip_with(vector_col, divisors, try_divide))
    return rows


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _tile_places(visits: DataFrame, cores: DataFrame, side: int) -> DataFrame:
    """Assign nodes to tiles as a probe (``probes``), a primary member (``resides``) or both.

    Nodes that probe a bucket are hash-partitioned across the rows of a grid and its primary members
    across the columns, about ``side`` per row or column, so each probe-member pair falls in exactly
    one tile. The bucket's largest core occupies the last rows and columns, and the tiles where
    those intersect are skipped.
    """
    core_counts = (
        visits.join(cores, "node")
        .groupBy("meeting", "core")
        .agg(*_bucket_count_aggregates())
    )
    main_core = F.max(struct("probers", "residents", "core")).alias("main")
    enriched_df = lookup_join(
        visits, core_counts.groupBy("meeting").agg(main_core), "meeting", "left"
    )
    enriched_df = enriched_df.join(cores, "node", "left").withColumn(
        "core", coalesce("core", "node")
    )
    in_main_core = col("core") == col("main.core")

    def partition_axis(count_col: str) -> tuple[Column, Column]:
        """Return a node's own index on this axis and the indices it must be replicated to."""
        core_size = zeroifnull(col("main")[count_col])
        non_core_splits = ceil((col(count_col) - core_size) / side)
        core_splits = ceil(core_size / side)
        node_hash = xxhash64("node")
        own_index = when(
            in_main_core,
            non_core_splits + pmod(node_hash, greatest(core_splits, lit(1))),
        )
        num_targets = when(in_main_core, non_core_splits).otherwise(
            non_core_splits + core_splits
        )
        target_indices = array_remove(sequence(lit(0), num_targets), num_targets)
        return (
            own_index.otherwise(pmod(node_hash, greatest(non_core_splits, lit(1)))),
            target_indices,
        )

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    (own_row, rows), (own_column, columns) = partition_axis("probers"), partition_axis(
        "residents"
    )
    row_tiles = transform(columns, lambda column: make_tile(own_row, column))
    column_tiles = transform(
        array_remove(rows, own_row), lambda row: make_tile(row, own_column)
    )
    tiles = when(col("at_home"), concat(row_tiles, column_tiles)).otherwise(row_tiles)
    return enriched_df.select("*", inline(tiles)).select(
        "node",
        "core",
        "table",
        *TILE_KEY,
        (col("row") == own_row).alias("probes"),
        (col("at_home") & (col("column") == own_column)).alias("resides"),
    )
