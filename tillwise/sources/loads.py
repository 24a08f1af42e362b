"""Incrementally loaded Parquet datasets that can resume after an interruption.

Each load is a regular Spark write to a numbered subfolder and is committed once its ``_SUCCESS``
marker exists. Writing the same load id again overwrites it, so retries never duplicate rows.

A run deletes its own folders once they are superseded. Superseded folders from earlier runs
are left in place and never read again.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, takewhile
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from tillwise.session import create_local_dataframe
from tillwise.workspace import (
    SUCCESS_MARKER_OPTIONS,
    ManagedFolders,
    is_committed,
    list_folder,
)

# Write a full snapshot after this many incremental loads to keep reads cheap.
_CHANGES_PER_SNAPSHOT = 16
# Number of snapshots retained, with the changes between them, for in-flight readers.
_RETAINED_SNAPSHOTS = 3
# Compaction merges this many partitions, each covering a similar number of loads, into one.
_FOLDED_AT_ONCE = 8

_PARTITION_NAME_PATTERN = re.compile(r"load=(\d+)(?:-(\d+))?")


class LoadPartition(NamedTuple):
    """A partition folder covering loads ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return (
            f"load={self.first}"
            if self.first == self.last
            else f"load={self.first}-{self.last}"
        )


class LoadLog:
    """An append-only log partitioned by load, with the columns of the DDL string ``schema``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._empty = create_local_dataframe(spark, [], schema)
        self._written = ManagedFolders(spark)

    def parts(self, before: float = inf) -> Iterator[LoadPartition]:
        """Yield committed, non-overlapping partitions prior to load ``before``, latest first."""
        matches = filter(
            None,
            map(
                _PARTITION_NAME_PATTERN.fullmatch,
                list_folder(self._spark, self._folder),
            ),
        )
        partitions = (
            LoadPartition(int(match[1]), int(match[2] or match[1])) for match in matches
        )
        for partition in sorted(partitions, key=lambda p: (-p.last, p.first)):
            if partition.last < before and is_committed(
                self._spark, self._path(partition)
            ):
                before = partition.first
                yield partition

    def next_load(self) -> int:
        """Return the id following the last committed load, or 0 if there is none."""
        return next((partition.last + 1 for partition in self.parts()), 0)

    def write(self, load_id: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the given load and return the stored copy."""
        typed_rows = rows.select(
            *(col(c.name).cast(c.dataType) for c in self._empty.schema)
        )
        self._store(LoadPartition(load_id, load_id), typed_rows)
        return self.read([LoadPartition(load_id, load_id)])

    def read(self, partitions: Iterable[LoadPartition] | None = None) -> DataFrame:
        """Read the given partitions, or all committed loads by default."""
        paths = list(
            map(self._path, self.parts() if partitions is None else partitions)
        )
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def read_before(self, load_id: int) -> DataFrame:
        """Read the committed loads prior to ``load_id``."""
        return self.read(self.parts(load_id))

    def read_last(self) -> DataFrame:
        """Read the last committed load."""
        return self.read(islice(self.parts(), 1))

    def expire(self, first: int, last: int) -> None:
        """Delete this run's partitions within a load range, except one that spans it exactly."""
        self._written.remove(
            lambda p: first <= p.first and p.last <= last and p != (first, last)
        )

    def _store(self, partition: LoadPartition, rows: DataFrame) -> None:
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._path(partition), mode="overwrite"
        )
        self._written.add(partition, self._path(partition))

    def _path(self, partition: LoadPartition) -> str:
        return f"{self._folder}/{partition.name}"


class CompactedLog(LoadLog):
    """A log compacted into few partitions, because every new load is checked against it."""

    def fold(self, before: int) -> None:
        """Compact recent small partitions prior to load ``before``, sorting by the first column.

        These loads must be final. A partition is only recompacted into one covering several times
        as many loads, so partition count and rewrites per row are logarithmic in the load count.
        Load 0, which may be a full backfill, is never compacted. The new partition takes effect
        once its marker exists, so an interruption cannot lose or duplicate rows.
        """
        partitions = [
            partition for partition in self.parts(before) if partition.first > 0
        ]
        to_compact = []
        for count, oldest in enumerate(partitions, 1):
            if before - oldest.first >= _FOLDED_AT_ONCE * (
                oldest.last - oldest.first + 1
            ):
                to_compact = partitions[:count]
        if len(to_compact) > 1:
            compacted = LoadPartition(to_compact[-1].first, to_compact[0].last)
            self._store(
                compacted, self.read(to_compact).orderBy(self._empty.columns[0])
            )
            self.expire(*compacted)


class KeyedTable:
    """A merge-on-read table in which each load replaces all rows for the keys it contains.

    Loads write only their changed rows. Reads merge them with the latest full snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self.key = list(key)
        self._snapshots = LoadLog(spark, f"{folder}/snapshots", schema)
        self._changes = LoadLog(spark, f"{folder}/changes", f"{schema}, load_no bigint")

    def next_load(self) -> int:
        """Return the id following the last committed load, or 0 for a new table."""
        return max(self._snapshots.next_load(), self._changes.next_load())

    def replace(self, load_id: int, rows: DataFrame) -> None:
        """Write ``rows`` as a full snapshot and expire old snapshots and changes."""
        self._snapshots.write(load_id, rows)
        for oldest in islice(
            self._snapshots.parts(), _RETAINED_SNAPSHOTS - 1, _RETAINED_SNAPSHOTS
        ):
            self._snapshots.expire(1, oldest.last - 1)
            self._changes.expire(1, oldest.last)

    def upsert(self, load_id: int, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` by key and return their stored copy."""
        stored = self._changes.write(load_id, rows.withColumn("load_no", lit(load_id)))
        if len(self._layers(load_id)[1]) + 1 >= _CHANGES_PER_SNAPSHOT:
            self.replace(load_id, self._overlay(self.read(before=load_id), stored))
        return stored.drop("load_no")

    def read(self, before: float = inf, only: DataFrame | None = None) -> DataFrame:
        """Read the current table, or its state prior to load ``before``.

        ``before`` must be 1 or a recent load id. ``only`` restricts the result to the given keys.
        """
        snapshot, changes = self._layers(before)
        base, updates = self._snapshots.read(snapshot), self._changes.read(changes)
        if only is not None:
            base, updates = (
                df.join(only, self.key, "left_semi") for df in (base, updates)
            )
        if len(changes) > 1:
            recency_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("load_no"))
            )
            updates = updates.withColumn("_age", recency_rank).filter(col("_age") == 1)
        return self._overlay(base, updates) if changes else base

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = base.join(updates.select(*self.key), self.key, "left_anti")
        return unchanged.unionByName(updates.select(*base.columns))

    def _layers(self, before: float) -> tuple[list[LoadPartition], list[LoadPartition]]:
        """Return the latest snapshot prior to load ``before``, if any, and the changes since."""
        snapshot = list(islice(self._snapshots.parts(before), 1))
        snapshot_load_id = snapshot[0].last if snapshot else -1
        changes = takewhile(
            lambda p: p.last > snapshot_load_id, self._changes.parts(before)
        )
        return snapshot, list(changes)
