"""Global row numbers, running totals and exact quantiles.

An unpartitioned window would move the whole table into one task. These operators range-partition
the table instead, process each partition independently, and propagate totals through one summary
row per partition. The number of summary rows equals the partition count, regardless of table size.

Every ``order_by`` must be free of ties for the result to be deterministic.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate
from math import ceil, inf, nextafter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from tillwise.operators.joins import lookup_join
from tillwise.operators.shares import needs_repartition, estimate_num_partitions
from tillwise.session import create_local_dataframe
from tillwise.workspace import materialize

SortOrder = Sequence[Column | str]

# Maximum number of rows that Spark's built-in top-N may merge in its final task.
_TOP_N_MERGE_ROWS = 1_000_000
_QUANTILE_ERROR = 0.001
# Number of low bits dropped when grouping ids into blocks for counting.
_BLOCK_BITS = 14


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


class RunningTotalsResult(NamedTuple):
    rows: DataFrame
    totals: dict[str, int | Decimal]


def number_rows(
    rows: DataFrame,
    order_by: SortOrder,
    name: str,
    start: int = 1,
    *,
    expected: int = 0,
) -> NumberedRows:
    """Assign consecutive row numbers from ``start``, in a single shuffle.

    Pass an approximate row count as ``expected`` to bound the rows sorted per task.
    """
    sorted_df = _range_partition_and_sort(rows, order_by, expected)
    numbered_df, row_count = number_presorted_rows(
        sorted_df, ["_range"], "_slot", name, start
    )
    return NumberedRows(numbered_df.select(*rows.columns, name), row_count)


def number_presorted_rows(
    rows: DataFrame,
    partition_cols: Sequence[str],
    index_col: str,
    name: str,
    start: int = 1,
) -> NumberedRows:
    """Number rows by ``partition_cols`` and then ``index_col``, without shuffling them.

    ``index_col`` must be consecutive within each partition, and there should be about one
    partition per task. ``rows`` must be deterministic across reads.
    """
    partition_stats_df = rows.groupBy(*partition_cols).agg(
        F.min(index_col).alias("_shift"), F.count("*").alias("_length")
    )
    offsets, row_count = [], 0
    for *partition_key, first_index, partition_size in sorted(
        partition_stats_df.collect()
    ):
        offsets.append((*partition_key, start + row_count - first_index))
        row_count += partition_size
    offsets_df = create_local_dataframe(
        rows.sparkSession, offsets, partition_stats_df.drop("_length").schema
    )
    joined_df = rows.join(broadcast(offsets_df), list(partition_cols))
    return NumberedRows(
        joined_df.withColumn(name, col(index_col) + col("_shift")).drop("_shift"),
        row_count,
    )


def number_in_batches(rows: DataFrame, key: str, batch_size: int) -> NumberedRows:
    """Add a 0-based ``position`` ordered by the id column ``key``, and a partition id ``share``.

    Partitions are ordered, and all but the last contain only full batches. Boundaries are computed
    from the ids alone, so the rows are shuffled once and not materialized. The rows only need to
    be numbered first if null or duplicate ids span a partition boundary.
    """
    row_count = rows.count()
    partition_size = batch_size * max(
        1,
        ceil(
            row_count
            / estimate_num_partitions(rows.sparkSession, row_count)
            / batch_size
        ),
    )
    num_partitions = max(1, ceil(row_count / partition_size))
    order_by = [key, *rows.drop(key).columns]
    boundaries = (
        _find_boundary_ids(rows.select(key).toDF("id"), partition_size)
        if num_partitions > 1
        else []
    )
    if len(boundaries) == num_partitions - 1:
        bucketed_df = _add_bucket_index(rows, key, boundaries, "share")
    else:
        numbered_df = number_rows(
            rows, order_by, "share", start=0, expected=row_count
        ).rows
        bucketed_df = numbered_df.withColumn(
            "share", floor(col("share") / partition_size).cast("int")
        )
    local_row_number = row_number().over(Window.partitionBy("share").orderBy(*order_by))
    position = col("share").cast("bigint") * partition_size + local_row_number - 1
    return NumberedRows(
        bucketed_df.repartitionById(num_partitions, "share").withColumn(
            "position", position
        ),
        row_count,
    )


def number_within_groups(
    rows: DataFrame, group: str, order_by: SortOrder, name: str
) -> DataFrame:
    """Number the rows of each group from 0, splitting large groups across tasks."""
    numbered_df = number_rows(rows, [group, *order_by], name).rows
    offsets_df = materialize(
        numbered_df.groupBy(group).agg(F.min(name).alias("_start"))
    )
    renumbered_df = lookup_join(numbered_df, offsets_df, group).withColumn(
        name, col(name) - col("_start")
    )
    return renumbered_df.drop("_start")


def add_running_totals(
    rows: DataFrame, order_by: SortOrder, **exprs: Column
) -> RunningTotalsResult:
    """Add an inclusive cumulative sum of each expression, in a column named after its keyword.

    Expressions must evaluate to non-null integers or decimals.
    """
    sorted_df = _range_partition_and_sort(rows, order_by)
    partition_sums_df = sorted_df.groupBy("_range").agg(
        *(F.sum(expr).alias(f"_before_{name}") for name, expr in exprs.items())
    )
    partition_sums = sorted(partition_sums_df.collect())
    with localcontext(prec=38):
        prefix_sums = {
            name: list(
                accumulate(
                    (row[f"_before_{name}"] for row in partition_sums), initial=0
                )
            )
            for name in exprs
        }
    offsets = zip(
        (row["_range"] for row in partition_sums), *prefix_sums.values(), strict=False
    )
    offsets_df = create_local_dataframe(
        rows.sparkSession, offsets, partition_sums_df.schema
    )
    running_totals = [
        (F.sum(expr).over(_cumulative_range_window()) + col(f"_before_{name}")).alias(
            name
        )
        for name, expr in exprs.items()
    ]
    result_df = sorted_df.join(broadcast(offsets_df), "_range").select(
        *rows.columns, *running_totals
    )
    return RunningTotalsResult(
        result_df, {name: sums[-1] for name, sums in prefix_sums.items()}
    )


def forward_fill(rows: DataFrame, order_by: SortOrder, column: str) -> DataFrame:
    """Fill each null in ``column`` with the last preceding non-null value."""
    sorted_df = _range_partition_and_sort(rows, order_by)
    last_value = max_by(column, when(isnotnull(column), col("_slot")))
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    fill_values_df = (
        sorted_df.groupBy("_range")
        .agg(last_value.alias("_last"))
        .select(
            "_range",
            last("_last", ignorenulls=True).over(preceding_window).alias("_carried"),
        )
    )
    filled_value = coalesce(
        last(column, ignorenulls=True).over(_cumulative_range_window()), "_carried"
    )
    joined_df = sorted_df.join(broadcast(fill_values_df), "_range")
    return joined_df.withColumn(column, filled_value).select(*rows.columns)


def take_first_rows(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return exactly the first ``count`` rows, for any count. The first sort column must be an id.

    Spark's top-N merges ``count`` rows from every partition in one task. When that is too many,
    a quantile sketch provides a guaranteed upper bound on the cutoff id, and only the rows up to
    that bound are sorted and numbered.
    """
    if count * rows.rdd.getNumPartitions() <= _TOP_N_MERGE_ROWS:
        return rows.orderBy(*order_by).limit(count)
    row_count = rows.count()
    if count >= row_count:
        return rows
    probability = min(1.0, count / row_count + 2 * _QUANTILE_ERROR)
    (upper_bound,) = rows.approxQuantile(order_by[0], [probability], _QUANTILE_ERROR)
    # The sketch stores doubles, so a large id may have been rounded down.
    candidates_df = rows.filter(
        col(order_by[0]) <= min(ceil(nextafter(upper_bound, inf)), 2**63 - 1)
    )
    numbered_df = number_rows(candidates_df, order_by, "_position").rows
    return numbered_df.filter(col("_position") <= count).drop("_position")


def exact_quantiles(
    rows: DataFrame, measures: Mapping[str, Column], probabilities: Sequence[Fraction]
) -> dict[str, list]:
    """Compute the exact quantiles of each measure at the given ``probabilities``.

    The p-quantile is the smallest value with at least a fraction p of the rows at or below it.
    Measures must be non-null. All measures share a single sort of their distinct values.
    """
    values_df = rows.select(
        posexplode(array(*measures.values())).alias("measure", "value")
    )
    histogram_df = values_df.groupBy("measure", "value").agg(
        F.count("*").alias("holders")
    )
    ranked_df, totals = add_running_totals(
        histogram_df, ["measure", "value"], last=col("holders")
    )
    row_count = totals["last"] // len(measures)
    target_ranks = [
        i * row_count + ceil(p * row_count)
        for i in range(len(measures))
        for p in probabilities
    ]
    first_rank = col("last") - col("holders") + 1
    matched_ranks = F.filter(
        lit(target_ranks), lambda rank: rank.between(first_rank, col("last"))
    )
    quantile_rows = sorted(
        ranked_df.select(explode(matched_ranks), "measure", "value").collect()
    )
    return {
        name: [value for _, measure, value in quantile_rows if measure == i]
        for i, name in enumerate(measures)
    }


def _range_partition_and_sort(
    rows: DataFrame, order_by: SortOrder, expected: int = 0
) -> DataFrame:
    """Sort ``rows``, adding an ordered partition id ``_range`` and an index within it, ``_slot``.

    Range boundaries come from a random sample, so the result is materialized to keep them stable.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    if needs_repartition(rows.sparkSession, expected):
        partitioned_df = rows.repartitionByRange(
            estimate_num_partitions(rows.sparkSession, expected), *order_by
        )
        return materialize(
            partitioned_df.sortWithinPartitions(*order_by).withColumns(position_cols)
        )
    return materialize(rows.orderBy(*order_by).withColumns(position_cols))


def _find_boundary_ids(ids: DataFrame, step: int) -> list[int]:
    """Return the sorted ids whose count of lower or null ids is a positive multiple of ``step``."""
    id_blocks_df = ids.withColumn("block", shiftright("id", _BLOCK_BITS))
    end, count = col("end"), col("count")
    block_counts_df = add_running_totals(
        id_blocks_df.groupBy("block").count(), ["block"], end=count
    ).rows
    boundary_blocks_df = block_counts_df.filter((end - 1) % step < count).select(
        "block", (end - count).alias("start")
    )
    candidates_df = (
        id_blocks_df.join(broadcast(boundary_blocks_df), "block")
        .groupBy("block", "start", "id")
        .count()
    )
    running_count = F.sum(count).over(Window.partitionBy("block").orderBy("id"))
    ranked_df = candidates_df.withColumn("lower", col("start") + running_count - count)
    boundaries_df = ranked_df.filter((col("lower") > 0) & (col("lower") % step == 0))
    return sorted(row.id for row in boundaries_df.select("id").collect())


def _add_bucket_index(
    rows: DataFrame, key: str, boundaries: list[int], name: str
) -> DataFrame:
    """Add column ``name``: the number of sorted ``boundaries`` <= the key, by binary search."""
    # Build one SQL string, since each literal would need a JVM call.
    boundary_array = F.expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    )
    rows = rows.withColumn(name, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_index = col(name) + (1 << bit)
        is_at_or_above = col(key) >= get(boundary_array, candidate_index - 1)
        rows = rows.withColumn(
            name, when(is_at_or_above, candidate_index).otherwise(col(name))
        )
    return rows


def _cumulative_range_window() -> WindowSpec:
    window = Window.partitionBy("_range").orderBy("_slot")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
