"""Price-volume analysis of month-over-month revenue changes per category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when, zeroifnull

from tillwise.functions.dates import format_month_index, month_index
from tillwise.functions.money import money_sum, revenue, rounded_quotient
from tillwise.operators.joins import union_by_name
from tillwise.operators.shares import repartition_for_size
from tillwise.sources.tables import read_shop
from tillwise.workspace import materialize


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into five effects that sum to it exactly.

    For a product sold in both months, ``volume_effect`` is the change in units valued at the
    previous month's average price, rounded to the cent, and ``price_effect`` is the remainder.
    ``started_effect`` and ``stopped_effect`` cover products sold in only one of the two months,
    and ``returns_effect`` is the change in refunds. Every category has a row for each month after
    the first in the dataset.
    """
    shop = read_shop(spark, data_dir)
    month, is_sale = col("month"), col("is_sale")
    group_cols = month_index("order_date").alias("month"), (col("quantity") > 0).alias(
        "is_sale"
    )
    line_count = shop.orders.count()
    # Partition by month too, to limit bestseller skew. Only monthly totals are shuffled by product.
    monthly_sales = (
        repartition_for_size(
            shop.orders.select("*", *group_cols), line_count, "product_id", "month"
        )
        .groupBy("product_id", "month", "is_sale")
        .agg(F.sum("quantity").alias("units"), revenue().alias("amount"))
    )
    catalog = repartition_for_size(
        shop.products.select("product_id", "category"), line_count, "product_id"
    )

    def sum_if(col_name: str, month_lag: int, condition: Column) -> Column:
        return F.sum(
            when((col("age") == month_lag) & condition, col(col_name)).otherwise(0)
        )

    # Each monthly row is used twice: as the current month (age 0) and as the previous one (age 1).
    month_over_month = (
        repartition_for_size(monthly_sales, line_count, "product_id")
        .join(catalog, "product_id")
        .withColumn("age", explode(lit([0, 1])))
        .groupBy("product_id", "category", (month + col("age")).alias("month"))
        .agg(
            sum_if("units", 0, is_sale).alias("units"),
            sum_if("units", 1, is_sale).alias("old_units"),
            sum_if("amount", 0, is_sale).alias("sold"),
            sum_if("amount", 1, is_sale).alias("old_sold"),
            sum_if("amount", 0, ~is_sale).alias("returned"),
            sum_if("amount", 1, ~is_sale).alias("old_returned"),
        )
    )
    effects = _bridge_effects()
    totals = [zeroifnull(money_sum(name)).alias(name) for name in effects]
    bridge = materialize(
        month_over_month.withColumns(effects).groupBy("category", "month").agg(*totals)
    )

    first_month, end_exclusive = (
        bridge.agg(agg_fn(month)).scalar() for agg_fn in (F.min, F.max)
    )
    month_ranges = (
        bridge.select("category")
        .distinct()
        .withColumn("span", sequence(first_month, end_exclusive))
    )
    month_spine = month_ranges.select("category", explode("span").alias("month"))
    return (
        union_by_name([bridge, month_spine])
        .filter((month > first_month) & (month < end_exclusive))
        .groupBy("category", format_month_index(month).alias("order_month"))
        .agg(*totals)
    )


def _bridge_effects() -> dict[str, Column]:
    """Return expressions for a single product's contribution to each bridge column."""
    units, prev_units, sales, prev_sales, returns, prev_returns = map(
        col, ("units", "old_units", "sold", "old_sold", "returned", "old_returned")
    )
    change_at_prev_price = rounded_quotient(
        (units - prev_units) * prev_sales, prev_units
    )
    volume_effect = when(least(units, prev_units) > 0, change_at_prev_price)
    return {
        "previous_revenue": prev_sales + prev_returns,
        "volume_effect": volume_effect,
        "price_effect": sales - prev_sales - volume_effect,
        "started_effect": when(prev_units == 0, sales),
        "stopped_effect": when(units == 0, -prev_sales),
        "returns_effect": returns - prev_returns,
        "total_revenue": sales + returns,
    }
