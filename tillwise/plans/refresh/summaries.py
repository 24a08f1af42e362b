"""Incremental merges of the checkout feed into the customer summary, monthly trend and segments.

Feed lines are merged only if they contain no nulls and their ID has not been processed, so
rerunning a job with the same ``output_dir`` picks up only new lines.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull

from tillwise.defaults import date_or_today
from tillwise.functions.dates import month_index, utc_date
from tillwise.functions.segments import DEFAULT_THRESHOLDS, SegmentThresholds
from tillwise.plans.refresh.tallies import (
    OrderTally,
    to_monthly_totals,
    to_order_summaries,
)
from tillwise.plans.retention.rfm import (
    RFM_MEASURES,
    spend_sort_order,
    segment_buyers,
    add_customer_names,
)
from tillwise.schema import ORDER_LINE_FEED, ORDER_LINES
from tillwise.sources.csv_files import export_report
from tillwise.sources.loads import KeyedTable
from tillwise.sources.tables import read_shop, read_table
from tillwise.workspace import resolve_output_folder


def customer_summary_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored per-customer order summary, one batch per arrival month.

    An order that spans multiple loads counts once, and a backdated line never moves the last
    order date backward. ``new_lines`` is the number of lines merged for the customer.
    """
    table_path = f"{resolve_output_folder(spark, output_dir)}/tables/customer_summary"
    summary = OrderTally.per_customer(spark, table_path)
    summary.start_from(read_table(spark, data_dir, ORDER_LINES))
    for batch in _split_feed_by_month(read_table(spark, data_dir, ORDER_LINE_FEED)):
        summary.merge(batch)
    return to_order_summaries(summary.result.read())


def monthly_trend_restatement(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored monthly trend and return monthly totals before and after.

    Only months with new lines are rewritten.
    """
    trend = OrderTally.per_month(
        spark, f"{resolve_output_folder(spark, output_dir)}/tables/monthly_trend"
    )
    trend.start_from(read_table(spark, data_dir, ORDER_LINES))
    trend.merge(read_table(spark, data_dir, ORDER_LINE_FEED))
    baseline = trend.of_history().select("order_month", "orders", "amount")
    return (
        to_monthly_totals(trend.result.read())
        .join(baseline, "order_month", "left")
        .select(
            "order_month",
            zeroifnull("orders").alias("orders_before"),
            zeroifnull("amount").alias("revenue_before"),
            "new_lines",
            "total_orders",
            "total_revenue",
        )
    )


def segment_change_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    history_as_of: date | None = None,
    as_of: date | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Refresh the stored segments and write a CRM export of customers whose segment changed.

    The first run seeds the table from historical orders as of ``history_as_of`` (default:
    ``as_of``). Each run compares against the table state before its ``as_of``, so reruns are
    idempotent. A segment can change without new orders. ``old_segment`` is null for new buyers.
    """
    as_of = date_or_today(as_of)
    output_root = resolve_output_folder(spark, output_dir)
    shop = read_shop(spark, data_dir)
    schema = "customer_id bigint, customer_segment string"
    segments = KeyedTable(
        spark, f"{output_root}/tables/customer_segments", schema, ["customer_id"]
    )
    load_id = as_of.toordinal()
    if segments.next_load() > load_id + 1:
        raise ValueError(f"The stored segments are already newer than {as_of}.")

    def compute_segments(customer_totals: DataFrame, snapshot_date: date) -> DataFrame:
        buyers = add_customer_names(to_order_summaries(customer_totals), shop.customers)
        return segment_buyers(buyers, snapshot_date, thresholds)

    summary = OrderTally.per_customer(spark, f"{output_root}/tables/customer_summary")
    summary.start_from(shop.orders)
    summary.merge(read_table(spark, data_dir, ORDER_LINE_FEED))
    if segments.next_load() == 0:
        segments.replace(
            0, compute_segments(summary.of_history(), history_as_of or as_of)
        )

    previous = segments.read(before=load_id).withColumnRenamed(
        "customer_segment", "old_segment"
    )
    changes = (
        compute_segments(summary.result.read(), as_of)
        .withColumnRenamed("customer_segment", "new_segment")
        .join(previous, "customer_id", "left")
        .filter(~col("new_segment").eqNullSafe(col("old_segment")))
        .select("customer_id", "old_segment", "new_segment", *RFM_MEASURES)
    )
    exported = export_report(
        changes, spend_sort_order(), output_root, "segment_changes"
    )
    segments.upsert(
        load_id, exported.withColumnRenamed("new_segment", "customer_segment")
    )
    return exported


def _split_feed_by_month(feed: DataFrame) -> list[DataFrame]:
    """Split the feed by UTC arrival month, using timestamp ranges to allow file skipping."""
    micros = unix_micros("sent_at")
    month_ranges = feed.groupBy(month_index(utc_date("sent_at"))).agg(
        F.min(micros), F.max(micros)
    )
    return [
        feed.filter(
            col("sent_at").between(*(timestamp_micros(lit(ts)) for ts in bounds))
        )
        for _, *bounds in sorted(month_ranges.collect())
    ]
