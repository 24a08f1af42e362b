"""Group duplicate rows by the connected components of edges between distinct values."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, pmod, xxhash64

from tillwise.llm.batches import prepare_session
from tillwise.operators.components import connected_components
from tillwise.operators.joins import lookup_join
from tillwise.workspace import materialize

LINKS_PER_TASK = 250_000


def label_connected_components(
    members: DataFrame, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add each component's minimum ``node`` as ``component`` and minimum ``id`` as ``component_id``.

    ``node`` is a long id shared by exact duplicates, and ``edges`` has two node id columns.
    ``members`` is scanned several times and should be materialized.
    """
    components = connected_components(_contract_edges(edges, links_per_task))
    labelled_df = lookup_join(members, components, "node", "left")
    labelled_df = materialize(
        labelled_df.withColumn("component", coalesce("component", "node"))
    )
    component_ids = labelled_df.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    return lookup_join(labelled_df, component_ids, "component")


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Contract edges locally within size-bounded partitions to save shuffle rounds later."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition = pa.Table.from_batches(batches)
        star_edges = to_star_edges(
            partition["left"].to_numpy(), partition["right"].to_numpy()
        )
        yield pa.record_batch(list(star_edges), names=["left", "right"])

    prepare_session(edges.sparkSession)
    node_cols = edges.columns
    canonical_edges = edges.select(
        least(*node_cols).alias("left"), greatest(*node_cols).alias("right")
    )
    distinct_edges = materialize(canonical_edges.distinct())
    num_partitions = max(1, ceil(distinct_edges.count() / links_per_task))
    # Partition by the larger endpoint to avoid skew: the hub of a large star is its minimum node.
    partitioned_edges = distinct_edges.withColumn(
        "share", pmod(xxhash64("right"), lit(num_partitions))
    )
    return partitioned_edges.groupBy("share").applyInArrow(
        contract_partition, "left long, right long"
    )
