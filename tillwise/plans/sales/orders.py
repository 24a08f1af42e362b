"""Tables and aggregates derived from the full set of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    min_by,
    zeroifnull,
)

from tillwise.functions.dates import month_key
from tillwise.functions.money import line_amount, money_sum, safe_divide, revenue
from tillwise.functions.text import full_name
from tillwise.operators.joins import lookup_join
from tillwise.schema import ORDER_LINES
from tillwise.sources.tables import read_shop, read_table
from tillwise.workspace import resolve_output_folder


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset in one row: row counts, distinct orders, date range and revenue."""
    shop = read_shop(spark, data_dir)
    sales = shop.orders.agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        zeroifnull(revenue()).alias("total_revenue"),
    )
    return sales.select(
        shop.customers.agg(count("*")).scalar().alias("customer_count"),
        shop.products.agg(count("*")).scalar().alias("product_count"),
        *sales.columns,
    )


def order_lines_enriched(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a reporting table of order lines enriched with month, amount, customer and product.

    Overwrites ``tables/order_lines_enriched``. The table is partitioned by month so that reports
    benefit from partition pruning. Lines with an unknown customer or product are dropped.
    """
    shop = read_shop(spark, data_dir)
    customers = shop.customers.select(
        "customer_id", full_name().alias("customer_name"), "country"
    )
    # Wide rows with text columns are sorted twice per task, so large partitions would spill.
    line_count = shop.orders.count()
    with_customer = lookup_join(
        shop.orders, customers, "customer_id", expected=line_count
    )
    catalog = shop.products.drop("unit_price")
    joined = lookup_join(
        with_customer, catalog, "product_id", keys_from=shop.orders, expected=line_count
    )
    enriched = joined.select(
        "order_item_id",
        "order_id",
        month_key("order_date").alias("order_month"),
        "customer_id",
        "customer_name",
        "country",
        "product_id",
        "product_name",
        "category",
        "quantity",
        line_amount().alias("line_amount"),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/tables/order_lines_enriched"
    writer = enriched.write.partitionBy("order_month").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", compression="zstd")
    return spark.read.schema(enriched.schema).parquet(path).select(*enriched.columns)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into one header row per order.

    The header uses the customer of the first line and the earliest date. ``is_consistent`` is
    false if the order has more than one customer or date.
    """
    has_single_customer = F.min("customer_id") == F.max("customer_id")
    has_single_date = F.min("order_date") == F.max("order_date")
    return (
        read_table(spark, data_dir, ORDER_LINES)
        .groupBy("order_id")
        .agg(
            min_by("customer_id", "order_item_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            count("*").alias("line_count"),
            count_distinct("product_id").alias("product_count"),
            F.sum("quantity").alias("units"),
            (-F.sum(least("quantity", lit(0)))).alias("returned_units"),
            revenue().alias("order_value"),
            (has_single_customer & has_single_date).alias("is_consistent"),
        )
    )


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, buyers, distinct orders and revenue for every country."""
    shop = read_shop(spark, data_dir)
    customer_countries = shop.customers.select("customer_id", "country")
    customer_spend = shop.orders.groupBy("customer_id").agg(revenue().alias("spend"))
    country_totals = (
        customer_countries.join(customer_spend, "customer_id", "left")
        .groupBy("country")
        .agg(
            count("*").alias("customer_count"),
            count("spend").alias("buyers"),
            zeroifnull(money_sum("spend")).alias("total_revenue"),
        )
    )
    # Two customers can share an order, so summing per-customer order counts would double-count.
    order_counts = (
        lookup_join(shop.orders, customer_countries, "customer_id")
        .groupBy("country")
        .agg(count_distinct("order_id").alias("orders"))
    )
    return country_totals.join(order_counts, "country", "left").select(
        "country",
        "customer_count",
        "buyers",
        zeroifnull("orders").alias("total_orders"),
        "total_revenue",
        safe_divide(col("total_revenue"), col("buyers")).alias("revenue_per_buyer"),
    )
