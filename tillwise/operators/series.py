"""Operators for time series already aggregated to one row per day or month.

Their row count depends on the time span rather than the number of orders, so unpartitioned
windows are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, least, sequence, when


def fill_gaps(
    series: DataFrame,
    period_col: str,
    *,
    group: Sequence[str] = (),
    counts: Column | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing value of the integer column ``period_col``.

    Each group runs from its own first period to the last period of the whole table, or to the
    last period matching the ``counts`` predicate if one is given.
    """
    period = col(period_col)
    eligible_period = period if counts is None else when(counts, period)
    next_period = lead(period_col).over(Window.partitionBy(*group).orderBy(period_col))
    fill_end = least(next_period - 1, F.max(eligible_period).over(Window.partitionBy()))
    measures = [
        when(col("_period") == period, col(name)).otherwise(0).alias(name)
        for name in series.columns
        if name != period_col and name not in group
    ]
    return (
        series.withColumn("_until", fill_end)
        .filter(period <= col("_until"))
        .withColumn("_period", explode(sequence(period, col("_until"))))
        .select(*group, col("_period").alias(period_col), *measures)
    )
