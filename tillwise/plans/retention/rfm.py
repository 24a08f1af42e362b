"""Retention segments from each buyer's recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
)

from tillwise.functions.dates import days_since
from tillwise.functions.money import money_sum, percentage, revenue, rounded_quotient
from tillwise.functions.segments import (
    DEFAULT_THRESHOLDS,
    SegmentThresholds,
    assign_segment,
)
from tillwise.functions.text import full_name
from tillwise.sources.csv_files import export_report
from tillwise.sources.tables import Shop, read_shop

RFM_MEASURES = ["recency_days", "order_frequency", "total_monetary_value"]


def spend_sort_order() -> list[Column]:
    """Return the sort order for customer lists: spend descending, then ID ascending."""
    return [desc("total_monetary_value"), asc("customer_id")]


def summarize_orders(lines: DataFrame) -> DataFrame:
    """Return the last order date, distinct order count and net spend per ``customer_id``."""
    return lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_id").alias("order_frequency"),
        revenue().alias("total_monetary_value"),
    )


def add_customer_names(summaries: DataFrame, customers: DataFrame) -> DataFrame:
    """Join ``customer_name`` to per-customer summaries, dropping unmatched customer IDs."""
    names = customers.select("customer_id", full_name().alias("customer_name"))
    return names.join(summaries, "customer_id")


def summarize_buyers(shop: Shop) -> DataFrame:
    """Return the name and order summary of every customer with order lines.

    Lines are aggregated before the join so that frequent buyers do not cause skew.
    """
    return add_customer_names(summarize_orders(shop.orders), shop.customers)


def segment_buyers(
    summaries: DataFrame,
    as_of: date | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the RFM measures and segment for order summaries that include customer names.

    ``as_of`` (default: today) only sets the reference date for recency. Later orders are still
    included and result in negative recency.
    """
    return summaries.withColumn(
        "recency_days", days_since("last_order_date", as_of)
    ).select(
        "customer_id",
        "customer_name",
        *RFM_MEASURES,
        assign_segment(thresholds).alias("customer_segment"),
    )


def customer_rfm_metrics(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Summarize each buyer: name, last order date, recency in days, order count and spend."""
    return summarize_buyers(read_shop(spark, data_dir)).select(
        "customer_id",
        "customer_name",
        "last_order_date",
        days_since("last_order_date", as_of).alias("recency_days"),
        "order_frequency",
        "total_monetary_value",
    )


def customer_rfm_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Assign each buyer a retention segment and export the list as CSV, highest spend first.

    Recency is measured relative to ``as_of``, which defaults to today.
    """
    segments = segment_buyers(
        summarize_buyers(read_shop(spark, data_dir)), as_of, thresholds
    )
    return export_report(
        segments, spend_sort_order(), output_dir, "customer_rfm_segments"
    )


def segment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report each segment's size, share of the customer base and average spend, largest first.

    The base includes customers who never bought, so the percentages may sum to less than 100.
    """
    shop = read_shop(spark, data_dir)
    segment_size = col("customer_count")
    return (
        segment_buyers(summarize_buyers(shop), as_of, thresholds)
        .groupBy("customer_segment")
        .agg(
            count("*").alias("customer_count"),
            money_sum("total_monetary_value").alias("spend"),
        )
        .select(
            "customer_segment",
            segment_size,
            percentage(segment_size, shop.customers.agg(count("*")).scalar()).alias(
                "customer_pct"
            ),
            rounded_quotient(col("spend"), segment_size).alias("avg_spend"),
        )
        .orderBy(segment_size.desc(), "customer_segment")
    )


def segment_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    vip_spend: Sequence[int] = (150, 300, 600),
    active_days: Sequence[int] = (30, 60, 90),
    churn_days: Sequence[int] = (90, 120, 180),
) -> DataFrame:
    """Report segment size and spend for every combination of the given thresholds.

    Buyers that are equivalent under every combination are pre-aggregated into buckets, so the
    combinations are evaluated on a few buckets per calendar day instead of on every buyer.
    """
    spend = col("total_monetary_value")
    frequency_cap = max(DEFAULT_THRESHOLDS.vip_orders, DEFAULT_THRESHOLDS.loyal_orders)
    buckets = (
        summarize_buyers(read_shop(spark, data_dir))
        .groupBy(
            days_since("last_order_date", as_of).alias("recency_days"),
            least("order_frequency", lit(frequency_cap)).alias("order_frequency"),
            sum((spend >= threshold).cast("int") for threshold in vip_spend).alias(
                "spend_band"
            ),
        )
        .agg(
            count("*").alias("buyers"),
            money_sum(spend).alias("spend"),
            F.min(spend).alias("total_monetary_value"),
        )
    )
    threshold_names = ["vip_spend", "active_days", "churn_days"]
    grid = [
        list(values)
        for values in sorted(set(product(vip_spend, active_days, churn_days)))
    ]
    thresholds = replace(
        DEFAULT_THRESHOLDS, **{name: col(name) for name in threshold_names}
    )
    return (
        buckets.withColumn("limits", explode(lit(grid)))
        .withColumns({name: col("limits")[i] for i, name in enumerate(threshold_names)})
        .groupBy(*threshold_names, assign_segment(thresholds).alias("customer_segment"))
        .agg(
            F.sum("buyers").alias("customer_count"),
            money_sum("spend").alias("total_spend"),
        )
    )
