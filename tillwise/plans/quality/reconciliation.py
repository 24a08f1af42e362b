"""Reconciliation of report totals against the source order lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from tillwise.functions.money import money_sum, revenue
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.shares import repartition_for_size
from tillwise.plans.retention.rfm import summarize_buyers
from tillwise.plans.sales.trends import monthly_totals
from tillwise.schema import MONEY
from tillwise.sources.tables import Shop, read_shop


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly, customer and category reports against overall order line totals.

    ``order_gap`` shows orders that a report counts in multiple groups. ``revenue_gap`` shows
    revenue dropped because of an unmatched customer or product, and should be 0.
    """
    shop = read_shop(spark, data_dir)
    agg_exprs = [count_distinct("order_id").alias("orders"), revenue().alias("amount")]
    row_count = shop.orders.count()
    catalog = shop.products.select("product_id", "category")
    # Every report counts distinct orders; partitioning by order_id lets each task do so locally.
    lines = repartition_for_size(shop.orders, row_count, "order_id")
    categorized = repartition_for_size(
        lookup_join(shop.orders, catalog, "product_id", expected=row_count),
        row_count,
        "order_id",
    )
    buyers = summarize_buyers(Shop.of(shop.customers, shop.products, lines))
    reports = {
        "overall": lines.agg(*agg_exprs).filter(col("orders") > 0),
        "monthly": monthly_totals(lines).drop("order_month"),
        "customer": buyers.select("order_frequency", "total_monetary_value"),
        "category": categorized.groupBy("category").agg(*agg_exprs).drop("category"),
    }
    report_totals = union_by_name(
        report.toDF("orders", "amount").agg(
            lit(name).alias("report"),
            count("*").alias("report_rows"),
            zeroifnull(F.sum("orders")).alias("total_orders"),
            zeroifnull(money_sum("amount")).alias("total_revenue"),
        )
        for name, report in reports.items()
    )

    def diff_from_overall(col_name: str) -> Column:
        overall = F.max(when(col("report") == "overall", col(col_name)))
        return col(col_name) - overall.over(Window.partitionBy())

    return report_totals.withColumns(
        {
            "order_gap": diff_from_overall("total_orders"),
            "revenue_gap": diff_from_overall("total_revenue").cast(MONEY),
        }
    )
