"""Partition sizing that bounds the rows each task sorts or aggregates, at any table size.

Spark sizes partitions by compressed bytes and core count. Narrow rows of ids take ten times their
compressed size in a hash table, so memory-intensive stages are sized by row count instead.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import get_shuffle_partitions

_ROWS_PER_TASK = 500_000
# Below this row count, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 50_000
# Rows use less memory in a shuffle buffer than in a hash table, so scan tasks can be larger.
_PARTITIONS_PER_READER = 4

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def estimate_num_partitions(spark: SparkSession, size: int) -> int:
    """Return a partition count for ``size`` rows that bounds rows per task and uses the cores."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, size // _MIN_ROWS_PER_TASK
    )
    return max(1, useful_parallelism, ceil(size / _ROWS_PER_TASK))


def needs_repartition(spark: SparkSession, size: int) -> bool:
    """Return whether default partitioning of ``size`` rows could exceed the per-task row limit."""
    num_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return size > num_tasks * _ROWS_PER_TASK


def repartition_for_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition about ``size`` rows by ``keys`` if needed to bound partition sizes.

    A subsequent aggregation, window or join on ``keys`` then needs no further shuffle. Rows are
    shuffled without partial aggregation, so use high-cardinality keys with no heavy skew.
    """
    spark = rows.sparkSession
    return (
        rows.repartition(estimate_num_partitions(spark, size), *keys)
        if needs_repartition(spark, size)
        else rows
    )


@contextmanager
def reading_in_shares(spark: SparkSession, size: int) -> Iterator[None]:
    """Bound input partition sizes for actions in the block that scan a table of ``size`` rows.

    A map task writing to hundreds of shuffle partitions buffers all of its input, and one split
    can hold many millions of narrow rows. Splits cannot be smaller than the files' row groups. The
    setting is session-wide until the block exits, but does not affect results.
    """
    previous_value = spark.conf.get(_MIN_PARTITIONS_CONF, None)
    num_partitions = ceil(size / (_ROWS_PER_TASK * _PARTITIONS_PER_READER))
    if num_partitions <= int(previous_value or spark.sparkContext.defaultParallelism):
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_CONF, num_partitions)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MIN_PARTITIONS_CONF)
        else:
            spark.conf.set(_MIN_PARTITIONS_CONF, previous_value)
