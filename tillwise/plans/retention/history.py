"""Customer segment snapshots, transitions and projections."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lead,
    lit,
    when,
    zeroifnull,
)

from tillwise.defaults import date_or_today
from tillwise.functions.dates import month_ends
from tillwise.functions.money import money_sum, safe_divide, revenue
from tillwise.functions.segments import (
    SEGMENTS,
    DEFAULT_THRESHOLDS,
    SegmentThresholds,
    assign_segment,
)
from tillwise.operators.joins import union_by_name
from tillwise.session import create_local_dataframe
from tillwise.sources.tables import Shop, read_shop

# Placeholder segment for a customer with no purchases yet.
NO_SEGMENT = "None"


def build_segment_snapshots(
    shop: Shop,
    dates: Sequence[date],
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each buyer's segment and cumulative spend as of each ``snapshot_date``.

    Each line is aggregated once, into the period ending at the next snapshot. All snapshots then
    come from running totals over a few periods per customer, regardless of their line count.
    """
    snapshot_dates = sorted(set(dates))
    period = sum((col("order_date") > day).cast("int") for day in snapshot_dates)
    lines = shop.orders.filter(col("order_date") <= snapshot_dates[-1]).withColumn(
        "period", period
    )
    period_spend = lines.groupBy("customer_id", "period").agg(
        F.max("order_date").alias("last_day"), revenue().alias("amount")
    )
    new_order_counts = (
        lines.groupBy("customer_id", "order_id")
        .agg(F.min("period").alias("period"))
        .groupBy("customer_id", "period")
        .agg(count("*").alias("new_orders"))
    )
    activity = union_by_name([period_spend, new_order_counts]).join(
        shop.customers.select("customer_id"), "customer_id"
    )

    customer_window = Window.partitionBy("customer_id").orderBy("period")
    running_totals = activity.select(
        "customer_id",
        "period",
        lead("period", default=len(snapshot_dates))
        .over(customer_window)
        .alias("next_period"),
        F.max("last_day").over(customer_window).alias("last_order_date"),
        F.sum("new_orders").over(customer_window).alias("order_frequency"),
        F.sum("amount").over(customer_window).alias("total_monetary_value"),
    )
    # Forward-fill until the customer's next period. If a period has two rows, the first is dropped.
    effective_dates = F.slice(
        lit(snapshot_dates), col("period") + 1, col("next_period") - col("period")
    )
    return (
        running_totals.withColumn("snapshot_date", explode(effective_dates))
        .withColumn("recency_days", datediff("snapshot_date", "last_order_date"))
        .withColumn("customer_segment", assign_segment(thresholds))
        .select(
            "customer_id", "snapshot_date", "customer_segment", "total_monetary_value"
        )
    )


def count_segment_transitions(
    shop: Shop,
    start: date,
    end: date,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the customers in each segment transition between ``start`` and ``end``."""

    def get_value_at(snapshot_date: date, col_name: str) -> Column:
        return F.max(when(col("snapshot_date") == snapshot_date, col(col_name)))

    spend_delta = get_value_at(end, "total_monetary_value") - zeroifnull(
        get_value_at(start, "total_monetary_value")
    )
    return (
        build_segment_snapshots(shop, [start, end], thresholds)
        .groupBy("customer_id")
        .agg(
            coalesce(get_value_at(start, "customer_segment"), lit(NO_SEGMENT)).alias(
                "from_segment"
            ),
            get_value_at(end, "customer_segment").alias("to_segment"),
            spend_delta.alias("growth"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("customer_count"), money_sum("growth").alias("added_spend")
        )
    )


def segment_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    months: int = 12,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return customer count and spend per segment at ``as_of`` and the preceding month ends."""
    return (
        build_segment_snapshots(
            read_shop(spark, data_dir),
            month_ends(date_or_today(as_of), months),
            thresholds,
        )
        .groupBy("snapshot_date", "customer_segment")
        .agg(
            count("*").alias("customer_count"),
            money_sum("total_monetary_value").alias("total_spend"),
        )
    )


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    months: int = 3,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count segment transitions between the month end ``months`` months earlier and ``as_of``.

    ``from_share`` is the fraction of the source segment that made the transition, and
    ``added_spend`` is their spend over the period. New buyers have the source segment ``"None"``.
    """
    dates = month_ends(date_or_today(as_of), months + 1)
    transitions = count_segment_transitions(
        read_shop(spark, data_dir), dates[0], dates[-1], thresholds
    )
    from_segment_size = F.sum("customer_count").over(Window.partitionBy("from_segment"))
    return transitions.select(
        "from_segment",
        "to_segment",
        "customer_count",
        safe_divide(col("customer_count"), from_segment_size).alias("from_share"),
        "added_spend",
    )


def segment_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    months: int = 12,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Project segment sizes using the transition rates observed since the last month end.

    The model is a Markov chain over the five segments. It assumes no new customers, and a segment
    that was empty at the month end is treated as an absorbing state.
    """
    start, end = month_ends(date_or_today(as_of), 2)
    transitions = count_segment_transitions(
        read_shop(spark, data_dir), start, end, thresholds
    )
    source_segments = [*SEGMENTS, NO_SEGMENT]
    counts = np.zeros((len(source_segments), len(SEGMENTS)))
    for source, target, customer_count in transitions.drop("added_spend").collect():
        counts[source_segments.index(source), SEGMENTS.index(target)] = customer_count

    observed = counts[: len(SEGMENTS)]
    observed = np.where(
        observed.any(axis=1, keepdims=True), observed, np.eye(len(SEGMENTS))
    )
    transition_matrix = observed / observed.sum(axis=1, keepdims=True)
    rows = []
    sizes = counts.sum(axis=0)
    for step in range(months + 1):
        rows += [
            (step, name, size)
            for name, size in zip(SEGMENTS, sizes.tolist(), strict=True)
        ]
        sizes = sizes @ transition_matrix
    schema = "months_ahead int, customer_segment string, expected_customers double"
    return create_local_dataframe(spark, rows, schema)
