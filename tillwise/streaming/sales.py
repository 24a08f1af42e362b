"""Streaming sales aggregates over the checkout feed.

Lines containing a null are dropped, redelivered lines are deduplicated, and late-arriving lines
are counted in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.functions.dates import utc_date, truncate_to_utc_hour
from tillwise.functions.money import line_amount, money_sum
from tillwise.operators.groups import top_n_per_group
from tillwise.operators.joins import lookup_join
from tillwise.plans.refresh.tallies import (
    OrderTally,
    IncrementalAggregate,
    to_monthly_totals,
)
from tillwise.plans.sales.products import revenue_sort_order
from tillwise.schema import ORDER_LINE_FEED, PRODUCTS
from tillwise.sources.loads import KeyedTable
from tillwise.sources.tables import read_table
from tillwise.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

_TOTALS_SCHEMA = "line_count bigint, units_sold bigint, total_revenue decimal(31,2)"


class HourlyCategoryAggregate(IncrementalAggregate):
    """Line count, units sold and revenue per UTC arrival hour and category."""

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        schema = f"hour_start timestamp, category string, {_TOTALS_SCHEMA}"
        super().__init__(spark, folder, ORDER_LINE_FEED, schema, ["hour_start"])
        self._categories = products.select("product_id", "category")

    def _changed_rows(
        self, load_id: int, new_df: DataFrame, history_df: DataFrame
    ) -> DataFrame:
        lines_df = new_df.withColumn("hour_start", truncate_to_utc_hour("sent_at"))
        stored_df = self.result.read(only=lines_df.select("hour_start").distinct())
        categorized_df = lookup_join(lines_df, self._categories, "product_id", "left")
        return _add_lines_to_totals(
            stored_df, categorized_df, ["hour_start", "category"]
        )


class DailyTopProductsAggregate(IncrementalAggregate):
    """The top N products by revenue per UTC arrival date.

    A return can drop a product out of the top N and promote any other, so totals for all
    products are stored alongside the ranking.
    """

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, count: int
    ):
        schema = """
            sent_date date, revenue_rank int, product_id bigint, product_name string,
            units_sold bigint, total_revenue decimal(31,2)
        """
        super().__init__(spark, folder, ORDER_LINE_FEED, schema, ["sent_date"])
        self._sums = KeyedTable(
            spark,
            f"{folder}/product_sums",
            f"sent_date date, product_id bigint, {_TOTALS_SCHEMA}",
            ["sent_date", "product_id"],
        )
        self._names = products.select("product_id", "product_name")
        self._count = count

    def _changed_rows(
        self, load_id: int, new_df: DataFrame, history_df: DataFrame
    ) -> DataFrame:
        lines_df = new_df.withColumn("sent_date", utc_date("sent_at"))
        stored_df = self._sums.read(
            before=load_id, only=lines_df.select(*self._sums.key).distinct()
        )
        self._sums.upsert(
            load_id, _add_lines_to_totals(stored_df, lines_df, self._sums.key)
        )
        affected_dates = [
            day for (day,) in lines_df.select("sent_date").distinct().collect()
        ]
        totals_df = self._sums.read().filter(col("sent_date").isin(affected_dates))
        enriched_df = totals_df.join(self._names, "product_id")
        return top_n_per_group(
            enriched_df,
            ["sent_date"],
            revenue_sort_order(),
            self._count,
            "revenue_rank",
        )


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the feed's exact distinct order count and revenue per order month."""
    job = StreamJob(spark, output_dir, "monthly_revenue", pace)
    aggregate = OrderTally.per_month(spark, job.folder)
    job.run(job.read(data_dir, ORDER_LINE_FEED), aggregate.merge)
    return to_monthly_totals(aggregate.result.read()).drop(
        "last_order_date", "new_lines"
    )


def stream_hourly_category_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the feed's line count, units sold and revenue per UTC hour and category.

    Lines for products missing from the catalog are grouped under a null category.
    """
    job = StreamJob(spark, output_dir, "hourly_category_revenue", pace)
    aggregate = HourlyCategoryAggregate(
        spark, job.folder, read_table(spark, data_dir, PRODUCTS)
    )
    job.run(job.read(data_dir, ORDER_LINE_FEED), aggregate.merge)
    return aggregate.result.read()


def stream_daily_top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = 10,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the top ``count`` catalog products by revenue for each UTC date in the feed."""
    job = StreamJob(spark, output_dir, "daily_top_products", pace)
    aggregate = DailyTopProductsAggregate(
        spark, job.folder, read_table(spark, data_dir, PRODUCTS), count
    )
    job.run(job.read(data_dir, ORDER_LINE_FEED), aggregate.merge)
    return aggregate.result.read()


def _add_lines_to_totals(
    totals_df: DataFrame, lines_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add new order lines to the stored totals, grouped by ``key_cols``."""
    deltas_df = lines_df.select(
        *key_cols,
        lit(1).alias("line_count"),
        col("quantity").alias("units_sold"),
        line_amount().alias("total_revenue"),
    )
    return (
        totals_df.unionByName(deltas_df)
        .groupBy(*key_cols)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units_sold").alias("units_sold"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )
