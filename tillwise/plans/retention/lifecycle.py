"""Customer lifecycle reports: signup conversion, cohort retention, repeat purchases and churn.

Per-customer windows run over daily or monthly aggregates, never over order lines, so the date
range bounds the size of each window partition.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    median,
    product,
    row_number,
)

from tillwise.defaults import date_or_today
from tillwise.functions.dates import days_since, format_month_index, month_index
from tillwise.functions.money import money_sum, safe_divide, revenue
from tillwise.operators.series import fill_gaps
from tillwise.schema import ORDER_LINES
from tillwise.sources.tables import read_shop, read_table


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers, repeat buyers and customers who never bought, per signup month.

    ``median_wait`` is the exact median number of days from signup to first order. The interval is
    negative for customers who bought before they signed up.
    """
    shop = read_shop(spark, data_dir)
    first_orders = shop.orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        (F.min("order_id") != F.max("order_id")).alias("bought_again"),
    )
    days_to_first_order = datediff("first_order_date", "signup_date")
    return (
        shop.customers.join(first_orders, "customer_id", "left")
        .groupBy(month_index("signup_date").alias("signup_month"))
        .agg(
            count("*").alias("signups"),
            count(days_to_first_order).alias("buyers"),
            count_if(isnull(days_to_first_order)).alias("never_bought"),
            count_if("bought_again").alias("repeat_buyers"),
            count_if(days_to_first_order < 0).alias("bought_before_signup"),
            # Spark's median keeps one counter per distinct value, not one entry per customer.
            median(days_to_first_order).alias("median_wait"),
        )
        .withColumn("signup_month", format_month_index(col("signup_month")))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month.

    ``retention`` is the fraction of the cohort that bought in a month, and ``value_per_customer``
    is the cumulative revenue divided by the initial cohort size.
    """
    lines = read_table(spark, data_dir, ORDER_LINES)
    activity = (
        lines.groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(revenue().alias("amount"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), money_sum("amount").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = first("active_customers").over(cohort_window)
    return fill_gaps(activity, "month", group=["cohort"]).select(
        format_month_index(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def purchase_intervals(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Summarize the gaps between each repeat buyer's purchase dates.

    ``is_overdue`` is true once a buyer has been inactive for more than twice their median gap,
    which flags a lapsed weekly buyer much earlier than a fixed threshold would.
    """
    prev_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        read_table(spark, data_dir, ORDER_LINES)
        .filter(col("quantity") > 0)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", datediff("order_date", prev_date))
        .filter(isnotnull("gap"))
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            days_since(F.max("order_date"), as_of).alias("days_silent"),
        )
        .withColumn("is_overdue", col("days_silent") > 2 * col("median_gap"))
    )


def repurchase_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    last_purchase_no: int = 5
) -> DataFrame:
    """Estimate the share of buyers who have not yet repurchased, by days since a purchase.

    Uses the Kaplan-Meier estimator. Each purchase date starts an interval, and intervals still
    open at ``as_of`` are right-censored so that recent buyers are not treated as churned. There is
    one curve per purchase number (a customer's first purchase date, second and so on); numbers
    from ``last_purchase_no`` up are pooled. A plateau indicates the remaining buyers have churned.
    """
    as_of = date_or_today(as_of)
    by_customer = Window.partitionBy("customer_id").orderBy("order_date")
    by_curve = Window.partitionBy("purchase_no")
    at_risk_window = by_curve.orderBy(desc("wait_days"))
    survival_factor = 1 - col("bought_again") / col("waiting")
    return (
        read_table(spark, data_dir, ORDER_LINES)
        .filter((col("quantity") > 0) & (col("order_date") <= as_of))
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("ended_on", lead("order_date").over(by_customer))
        .withColumn(
            "purchase_no", least(row_number().over(by_customer), lit(last_purchase_no))
        )
        .withColumn(
            "wait_days", datediff(coalesce("ended_on", lit(as_of)), "order_date")
        )
        .groupBy("purchase_no", "wait_days")
        .agg(count("*").alias("waits"), count("ended_on").alias("bought_again"))
        .select(
            "purchase_no",
            "wait_days",
            F.sum("waits").over(at_risk_window).alias("waiting"),
            "bought_again",
            (col("waits") - col("bought_again")).alias("still_open"),
        )
        .withColumn(
            "silent_share", product(survival_factor).over(by_curve.orderBy("wait_days"))
        )
    )
