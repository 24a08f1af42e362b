"""Data cleaning: surrogate keys, deduplication, row limits, truncation and retail pricing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tillwise.defaults import FIRST_ORDER_ID
from tillwise.functions.money import retail_price
from tillwise.functions.text import truncate_text_columns
from tillwise.functions.validity import count_overlong_values
from tillwise.operators.groups import first_per_group
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import take_first_rows, number_rows
from tillwise.schema import CUSTOMER_SIGNUPS, ORDER_LINES, PRICE, PRODUCTS
from tillwise.session import run_concurrently
from tillwise.sources.tables import read_table


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to lines and orders by date, breaking ties by the original ID.

    Line IDs start at 1. Order IDs start at 1001 and follow each order's earliest line date.
    """
    lines = read_table(spark, data_dir, ORDER_LINES)
    lines = lines.select("order_item_id", "order_id", "order_date")
    orders = lines.groupBy("order_id").agg(F.min("order_date").alias("opened"))
    id_specs = [
        (lines, ["order_date", "order_item_id"], "new_item_id", 1),
        (orders, ["opened", "order_id"], "new_order_id", FIRST_ORDER_ID),
    ]
    new_lines, new_orders = run_concurrently(
        spark, lambda spec: number_rows(*spec).rows, id_specs
    )
    return lookup_join(new_lines, new_orders.drop("opened"), "order_id").select(
        "order_item_id", "order_id", "new_item_id", "new_order_id"
    )


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products by category and name, keeping the lowest ID, and count dropped rows."""
    return (
        read_table(spark, data_dir, PRODUCTS)
        .groupBy("category", "product_name")
        .agg(
            F.min("product_id").alias("product_id"),
            min_by("unit_price", "product_id").alias("unit_price"),
            (count("*") - 1).alias("dropped_rows"),
        )
        .select(*PRODUCTS.columns, "dropped_rows")
    )


def dedup_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines by order and product, keeping the lowest ID. Quantities are not summed."""
    lines = read_table(spark, data_dir, ORDER_LINES)
    return first_per_group(lines, ["order_id", "product_id"], ["order_item_id"])


def cap_order_lines(
    spark: SparkSession, data_dir: str, *, rows: int = 5000
) -> DataFrame:
    """Return the first ``rows`` lines by order ID and line ID, even if that splits an order."""
    return take_first_rows(
        read_table(spark, data_dir, ORDER_LINES), ["order_id", "order_item_id"], rows
    )


def clip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each signup's strings to their declared lengths and count the truncated values."""
    return (
        read_table(spark, data_dir, CUSTOMER_SIGNUPS)
        .withColumn("clipped_columns", count_overlong_values(CUSTOMER_SIGNUPS))
        .withColumns(truncate_text_columns(CUSTOMER_SIGNUPS))
        .distinct()
    )


def retail_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust every catalog price to end in .99 and report the price change."""
    price = col("unit_price")
    return read_table(spark, data_dir, PRODUCTS).select(
        "product_id",
        price,
        retail_price(price).alias("retail_price"),
        (retail_price(price) - price).cast(PRICE).alias("price_change"),
    )
