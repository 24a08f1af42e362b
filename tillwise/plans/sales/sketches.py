"""Estimates from fixed-size sketches, for when exact counts would shuffle too much data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillwise.functions.dates import format_month_index, month_index
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.schema import ORDER_LINES
from tillwise.sources.tables import read_shop, read_table

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, buyers and cumulative buyers per category and month.

    The cumulative count merges the monthly sketches, avoiding a second scan of the order lines.
    """
    shop = read_shop(spark, data_dir)
    sketches = (
        lookup_join(
            shop.orders, shop.products.select("product_id", "category"), "product_id"
        )
        .groupBy("category", month_index("order_date").alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("order_id", _HLL_PRECISION).alias("orders"),
            hll_sketch_agg("customer_id", _HLL_PRECISION).alias("buyers"),
        )
    )
    cumulative_sketch = hll_union_agg("buyers").over(
        Window.partitionBy("category").orderBy("month")
    )
    return sketches.select(
        "category",
        format_month_index(col("month")).alias("order_month"),
        "line_count",
        hll_sketch_estimate("orders").alias("approx_orders"),
        hll_sketch_estimate("buyers").alias("approx_buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_buyers_to_date"),
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, one_in: int = 200
) -> DataFrame:
    """Find customers and products that account for at least ``1 / one_in`` of all order lines.

    A frequent-items sketch returns a few hundred candidates, with no false negatives. Only the
    candidates are then counted, so the remaining IDs are never shuffled.
    """
    lines = read_table(spark, data_dir, ORDER_LINES)
    keys = {"customer": "customer_id", "product": "product_id"}
    candidates = lines.freqItems(list(keys.values()), support=0.8 / one_in).first()
    candidate_counts = union_by_name(
        lines.filter(col(key).isin(ids))
        .groupBy(lit(entity).alias("entity"), col(key).alias("entity_id"))
        .agg(count("*").alias("approx_lines"))
        for (entity, key), ids in zip(keys.items(), candidates, strict=True)
    )
    with_total = candidate_counts.withColumn(
        "total_lines", lit(lines.count()).cast("bigint")
    )
    return with_total.filter(col("approx_lines") * one_in >= col("total_lines"))
