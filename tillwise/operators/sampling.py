"""Weighted sampling with replacement from a table of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, least, lit, sequence

from tillwise.operators.joins import fits_broadcast
from tillwise.operators.ordering import add_running_totals
from tillwise.operators.shares import repartition_for_size
from tillwise.session import get_shuffle_partitions
from tillwise.workspace import materialize

_BINS_PER_PARTITION = 16


class WeightedSampler:
    """Sample rows in proportion to their weight, using inverse transform sampling.

    Each row with positive weight is assigned a subinterval of [0, 1), ordered by ``key``.
    Equal-width bins turn the range lookup for a sample point into an equi-join. Points are
    uniformly distributed over the bins, so the join stays balanced even with skewed weights.
    """

    def __init__(self, population: DataFrame, key: str, weight: Column):
        # Decimal sums are exact, so adjacent intervals have no gaps or overlaps.
        decimal_weight = weight.cast("decimal(26,6)")
        cumulative, totals = add_running_totals(
            population.filter(decimal_weight > 0),
            [key],
            _end=decimal_weight,
            _position=lit(1),
        )
        self.size = totals["_position"]
        num_partitions = get_shuffle_partitions(population.sparkSession)
        self._bins = max(self.size, num_partitions * _BINS_PER_PARTITION)

        total_weight = lit(totals["_end"] or 1).cast("double")
        intervals = cumulative.select(
            *population.columns,
            ((col("_end") - decimal_weight).cast("double") / total_weight).alias(
                "_from"
            ),
            (col("_end").cast("double") / total_weight).alias("_to"),
        )
        self._stretches = materialize(self._spread_over_bins(intervals))

    def draw(self, df: DataFrame, point: Column, *, expected: int = 0) -> DataFrame:
        """Join each row to the population row whose interval contains ``point``, a value in [0, 1).

        ``expected`` is an optional row count estimate for ``df``, used to bound partition sizes.
        """
        binned = df.withColumn("_point", point).withColumn("_at", self._bin("_point"))
        join_condition = (
            (col("_at") == col("_bin"))
            & (col("_from") <= col("_point"))
            & (col("_point") < col("_to"))
        )
        intervals = self._stretches
        if expected and not fits_broadcast(intervals):
            estimated_rows = expected + self._bins + self.size
            binned = repartition_for_size(binned, estimated_rows, "_at")
            intervals = repartition_for_size(intervals, estimated_rows, "_bin")
        return binned.join(intervals, join_condition).drop(
            "_point", "_at", "_bin", "_from", "_to"
        )

    def _bin(self, point_col: str) -> Column:
        return floor(col(point_col) * self._bins)

    def _spread_over_bins(self, intervals: DataFrame) -> DataFrame:
        # Explode in two stages so no single task generates all the bins of a heavily weighted row.
        stride = int(self._bins**0.5) + 1
        last_bin = self._bin("_to")
        block_starts = sequence(self._bin("_from"), last_bin, lit(stride))
        bins = sequence(col("_block"), least(col("_block") + stride - 1, last_bin))
        by_block = intervals.withColumn("_block", explode(block_starts)).repartition(
            "_block"
        )
        return by_block.withColumn("_bin", explode(bins)).drop("_block")
