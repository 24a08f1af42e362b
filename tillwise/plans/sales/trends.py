"""Revenue, orders and buyers over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    rank,
    row_number,
    unix_date,
    when,
)

from tillwise.functions.dates import format_month_index, month_index
from tillwise.functions.money import money_sum, safe_divide, revenue
from tillwise.functions.segments import DEFAULT_THRESHOLDS
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.series import fill_gaps
from tillwise.operators.shares import repartition_for_size
from tillwise.schema import MONEY, ORDER_LINES
from tillwise.sources.csv_files import export_report
from tillwise.sources.tables import read_shop, read_table
from tillwise.workspace import materialize

# Indexed by the grouping ID of a cube over month and category.
_GROUPING_LEVELS = ["month_category", "month", "category", "total"]


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Return the distinct order count and revenue for each ``order_month`` with order lines.

    An order with lines in two months counts in both. Revenue is net of returns.
    """
    return _totals_by_month_number(lines).select(
        format_month_index(col("month")).alias("order_month"),
        "total_orders",
        "total_revenue",
    )


def monthly_revenue_trend(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report orders and revenue per calendar month, oldest first, and export the trend as CSV."""
    trend = monthly_totals(read_table(spark, data_dir, ORDER_LINES))
    return export_report(trend, ["order_month"], output_dir, "monthly_revenue_trend")


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the monthly trend with average order value, growth and cumulative revenue.

    Months without sales are zero-filled so that each change is relative to the previous calendar
    month. Growth is null unless the previous month had positive revenue.
    """
    months = fill_gaps(
        _totals_by_month_number(read_table(spark, data_dir, ORDER_LINES)), "month"
    )
    by_month = Window.orderBy("month")
    total_revenue = col("total_revenue")
    prev_revenue = lag(total_revenue).over(by_month)
    return months.select(
        format_month_index(col("month")).alias("order_month"),
        "total_orders",
        "total_revenue",
        safe_divide(total_revenue, col("total_orders")).alias("avg_order_value"),
        (total_revenue - prev_revenue).cast(MONEY).alias("revenue_change"),
        when(
            prev_revenue > 0, safe_divide(total_revenue - prev_revenue, prev_revenue)
        ).alias("growth"),
        F.sum(total_revenue).over(by_month).cast(MONEY).alias("cumulative_revenue"),
    )


def daily_trailing_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    active_days: int = DEFAULT_THRESHOLDS.active_days,
) -> DataFrame:
    """Report revenue and distinct buyers per day and over a trailing window.

    The window covers the current day and the preceding ``active_days``. The trailing buyer count
    is exact without duplicating lines across overlapping windows: each order date opens an active
    interval that ends on the customer's next order date or on expiry, so the count is a running
    sum of interval starts minus ends.
    """
    lines = read_table(spark, data_dir, ORDER_LINES)
    day = col("day")
    customer_days = lines.groupBy(
        "customer_id", unix_date("order_date").alias("day")
    ).agg(revenue().alias("amount"))
    next_order_day = lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    intervals = customer_days.withColumn(
        "lapse", least(next_order_day, day + active_days + 1)
    )
    events = intervals.select(
        "amount", posexplode(array(day, "lapse")).alias("edge", "day")
    )
    is_start = col("edge") == 0
    daily = events.groupBy(day).agg(
        money_sum(when(is_start, col("amount")).otherwise(0)).alias("day_revenue"),
        count_if(is_start).alias("day_buyers"),
        count_if(~is_start).alias("lapsed"),
    )
    by_day = Window.orderBy(day)
    trailing_window = by_day.rowsBetween(-active_days, Window.currentRow)
    return fill_gaps(daily, "day", counts=col("day_buyers") > 0).select(
        date_from_unix_date(day).alias("activity_date"),
        "day_revenue",
        "day_buyers",
        F.sum("day_revenue")
        .over(trailing_window)
        .cast(MONEY)
        .alias("trailing_revenue"),
        F.sum(col("day_buyers") - col("lapsed")).over(by_day).alias("active_buyers"),
    )


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break sales down by month and category, with subtotals for each and a grand total.

    ``level`` identifies each row's grouping level. Orders and buyers are distinct counts, so
    unlike units and revenue they are not additive across rows.
    """
    shop = read_shop(spark, data_dir)
    line_count = shop.orders.count()
    catalog = shop.products.select("product_id", "category")
    lines = lookup_join(shop.orders, catalog, "product_id", expected=line_count)
    dimensions = ["month", "category"]
    sales = materialize(
        lines.withColumn("month", month_index("order_date")).select(
            *dimensions, "order_id", "customer_id", "quantity", "unit_price_at_order"
        )
    )
    level = lit(_GROUPING_LEVELS)[grouping_id().cast("int")]

    # Pre-aggregate by month and category, since a cube replicates each input row for every level.
    amounts = (
        sales.groupBy(*dimensions)
        .agg(F.sum("quantity").alias("units"), revenue().alias("amount"))
        .cube(*dimensions)
        .agg(
            level.alias("level"),
            F.sum("units").alias("units"),
            money_sum("amount").alias("amount"),
        )
    )
    distinct_count = array(*(F.sum(f"in_{name}") for name in _GROUPING_LEVELS))[
        grouping_id().cast("int")
    ]
    counts = [
        _count_first_occurrences(sales, key, line_count)
        .cube(*dimensions)
        .agg(level.alias("level"), distinct_count.alias(name))
        for key, name in (("order_id", "orders"), ("customer_id", "buyers"))
    ]
    return (
        union_by_name([amounts, *counts])
        .withColumn(
            "order_month", when(isnotnull("month"), format_month_index(col("month")))
        )
        .groupBy("level", "order_month", "category")
        .agg(
            F.max("orders").alias("total_orders"),
            F.max("buyers").alias("buyers"),
            F.max("units").alias("units_sold"),
            F.max("amount").alias("total_revenue"),
        )
    )


def monthly_buyer_flows(
    spark: SparkSession,
    data_dir: str,
    *,
    churn_days: int = DEFAULT_THRESHOLDS.churn_days,
) -> DataFrame:
    """Split each month's buyers and revenue into new, retained and won back.

    A buyer is ``new`` in the month of their first line, and ``won_back`` if their first line of
    the month follows more than ``churn_days`` of inactivity. This shows whether growth comes from
    acquisition, retention or win-back campaigns.
    """
    lines = read_table(spark, data_dir, ORDER_LINES)
    customer_months = lines.groupBy(
        "customer_id", month_index("order_date").alias("month")
    ).agg(
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        revenue().alias("amount"),
    )
    prev_date = lag("last_day").over(Window.partitionBy("customer_id").orderBy("month"))
    gap_days = datediff("first_day", prev_date)
    buyer_type = when(isnull(gap_days), "new").when(gap_days > churn_days, "won_back")
    return (
        customer_months.withColumn("buyer_type", buyer_type.otherwise("retained"))
        .groupBy("month", "buyer_type")
        .agg(count("*").alias("buyers"), money_sum("amount").alias("total_revenue"))
        .withColumn("month", format_month_index(col("month")))
        .withColumnRenamed("month", "order_month")
    )


def _count_first_occurrences(sales: DataFrame, key: str, row_count: int) -> DataFrame:
    """Return counts per month and category that sum to each level's distinct count of ``key``.

    Each key is counted only once per month, once per category and once for the grand total. Rows
    are deduplicated first, so window partition size does not depend on a key's line count.
    """
    columns = [key, "month", "category"]
    deduplicated = repartition_for_size(
        repartition_for_size(sales.select(*columns), row_count, *columns).distinct(),
        row_count,
        key,
    )
    by_month, by_category = (
        Window.partitionBy(key).orderBy(name) for name in columns[1:]
    )
    is_first = {
        "in_month_category": lit(True),
        "in_month": row_number().over(by_month) == rank().over(by_month),
        "in_category": row_number().over(by_category) == rank().over(by_category),
        "in_total": row_number().over(by_month) == 1,
    }
    counts = (count(when(col(name), col(key))).alias(name) for name in is_first)
    return deduplicated.withColumns(is_first).groupBy("month", "category").agg(*counts)


def _totals_by_month_number(lines: DataFrame) -> DataFrame:
    return lines.groupBy(month_index("order_date").alias("month")).agg(
        count_distinct("order_id").alias("total_orders"),
        revenue().alias("total_revenue"),
    )
