"""Streaming jobs for RFM segments, VIP promotions and churn alerts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    date_add,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from tillwise.defaults import date_or_today
from tillwise.functions.money import line_amount, money_sum
from tillwise.functions.segments import DEFAULT_THRESHOLDS, SegmentThresholds, is_vip
from tillwise.operators.groups import first_per_group
from tillwise.operators.joins import union_by_name
from tillwise.plans.refresh.tallies import (
    OrderTally,
    IncrementalAggregate,
    to_order_summaries,
    get_prior_order_starts,
)
from tillwise.plans.retention.rfm import segment_buyers, add_customer_names
from tillwise.schema import CUSTOMERS, ORDER_LINE_FEED, ORDER_LINES
from tillwise.sources.loads import KeyedTable
from tillwise.sources.tables import read_table
from tillwise.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

_SEGMENTS_SCHEMA = """
    customer_id bigint, customer_name string, recency_days int, order_frequency bigint,
    total_monetary_value decimal(31,2), customer_segment string
"""
_PROMOTIONS_SCHEMA = """
    customer_id bigint, promoted_on date, order_frequency bigint, total_monetary_value decimal(31,2)
"""
_CUSTOMER_DAYS_SCHEMA = (
    "customer_id bigint, order_date date, opened_orders bigint, amount decimal(31,2)"
)
_ALERTS_SCHEMA = (
    "customer_id bigint, last_order_date date, alert_date date, returned_on date"
)


class VipPromotionAggregate(IncrementalAggregate):
    """The first date each customer's end-of-day running totals met the VIP thresholds, or null.

    A late-arriving line can move that date earlier or later, so daily order counts and spend are
    stored per customer and the date is recomputed whenever the customer has a new line.
    """

    def __init__(self, spark: SparkSession, folder: str, thresholds: SegmentThresholds):
        super().__init__(
            spark, folder, ORDER_LINES, _PROMOTIONS_SCHEMA, ["customer_id"]
        )
        self._days = KeyedTable(
            spark, f"{folder}/customer_days", _CUSTOMER_DAYS_SCHEMA, ["customer_id"]
        )
        self._thresholds = thresholds

    def _changed_rows(
        self, load_id: int, new_df: DataFrame, history_df: DataFrame
    ) -> DataFrame:
        stored_df = self._days.read(
            before=load_id, only=new_df.select("customer_id").distinct()
        )
        spend_df = new_df.select(
            "customer_id", "order_date", line_amount().alias("amount")
        )
        updates_df = (
            union_by_name(
                [stored_df, spend_df, _compute_order_count_deltas(new_df, history_df)]
            )
            .groupBy("customer_id", "order_date")
            .agg(
                F.sum("opened_orders").alias("opened_orders"),
                money_sum("amount").alias("amount"),
            )
        )
        daily_totals_df = self._days.upsert(load_id, updates_df)
        running_window = Window.partitionBy("customer_id").orderBy("order_date")
        running_totals_df = daily_totals_df.withColumns(
            {
                "order_frequency": F.sum("opened_orders").over(running_window),
                "total_monetary_value": F.sum("amount").over(running_window),
            }
        ).withColumn("promoted_on", when(is_vip(self._thresholds), col("order_date")))
        sort_order = [asc_nulls_last("promoted_on"), "order_date"]
        return first_per_group(running_totals_df, ["customer_id"], sort_order)


def stream_rfm_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each buyer's RFM segment from the stored order history and incoming feed lines.

    Each micro-batch upserts only the customers it contains.
    """
    job, as_of = StreamJob(spark, output_dir, "rfm_segments", pace), date_or_today(
        as_of
    )
    summary = OrderTally.per_customer(spark, f"{job.folder}/summary")
    segments = KeyedTable(
        spark, f"{job.folder}/segments", _SEGMENTS_SCHEMA, ["customer_id"]
    )

    def assign_segments(customer_totals_df: DataFrame) -> DataFrame:
        customers_df = read_table(spark, data_dir, CUSTOMERS)
        enriched_df = add_customer_names(
            to_order_summaries(customer_totals_df), customers_df
        )
        return segment_buyers(enriched_df, as_of, thresholds)

    summary.start_from(read_table(spark, data_dir, ORDER_LINES))
    # Recompute all segments on startup, since recency changes even without new orders. This also
    # recovers a batch that updated the summary but not the segments before the job stopped.
    segments.replace(segments.next_load(), assign_segments(summary.result.read()))
    job.run(
        job.read(data_dir, ORDER_LINE_FEED),
        lambda batch_df: segments.upsert(
            segments.next_load(), assign_segments(summary.merge(batch_df))
        ),
    )
    return segments.read()


def stream_vip_promotions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Find the date each customer first became a VIP, with order count and spend as of that date.

    A product return dated after the promotion does not revoke it; one dated before it can.
    """
    job = StreamJob(spark, output_dir, "vip_promotions", pace)
    promotions = VipPromotionAggregate(spark, job.folder, thresholds)
    job.run(job.read(data_dir, ORDER_LINES), promotions.merge)
    return promotions.result.read().filter(isnotnull("promoted_on"))


def stream_churn_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    churn_days: int = DEFAULT_THRESHOLDS.churn_days,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert for each inactivity period longer than ``churn_days``, with its end date.

    The state is each customer's set of order dates, bounded by one entry per day. Whenever it
    changes, the customer's stored alerts are replaced, so a late-arriving line retracts the alert
    for the gap it fills. The alert for inactivity after the last order is stored in advance and
    returned once ``as_of`` reaches its ``alert_date``.
    """
    job = StreamJob(spark, output_dir, "churn_alerts", pace)
    alerts = KeyedTable(spark, f"{job.folder}/alerts", _ALERTS_SCHEMA, ["customer_id"])
    inactivity_df = (
        job.read(data_dir, ORDER_LINES)
        .groupBy("customer_id")
        .agg(sort_array(collect_set("order_date")).alias("days"))
        .select(
            "customer_id", inline(_build_inactivity_alerts(col("days"), churn_days))
        )
    )
    job.run(
        inactivity_df,
        lambda batch_df: alerts.upsert(alerts.next_load(), batch_df),
        "update",
    )
    as_of = date_or_today(as_of)
    return (
        alerts.read()
        .filter(col("alert_date") <= as_of)
        .withColumn(
            "returned_on", when(col("returned_on") <= as_of, col("returned_on"))
        )
    )


def _compute_order_count_deltas(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Emit +1 on each new or backdated order's start date, and -1 on its previous start, if any."""
    order_key = ["customer_id", "order_id"]
    changed_orders_df = (
        new_df.groupBy(*order_key)
        .agg(F.min("order_date").alias("earliest"))
        .join(
            get_prior_order_starts(new_df, history_df, "customer_id"), order_key, "left"
        )
        .filter(isnull("opened") | (col("earliest") < col("opened")))
    )
    deltas = stack(lit(2), "earliest", lit(1), "opened", lit(-1))
    return changed_orders_df.select(
        "customer_id", deltas.alias("order_date", "opened_orders")
    ).dropna()


def _build_inactivity_alerts(order_dates: Column, churn_days: int) -> Column:
    """Build an alert for each of the sorted dates with no later order within ``churn_days``."""
    gaps = transform(
        order_dates,
        lambda order_date, i: struct(
            order_date.alias("last_order_date"),
            date_add(order_date, churn_days + 1).alias("alert_date"),
            get(order_dates, i + 1).alias("returned_on"),
        ),
    )
    return F.filter(
        gaps,
        lambda gap: isnull(gap["returned_on"])
        | (gap["returned_on"] >= gap["alert_date"]),
    )
