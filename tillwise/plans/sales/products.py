"""Product and category performance reports.

Order lines are aggregated per product before the catalog join, so bestsellers do not cause skew.
The join drops lines whose product is missing from the catalog.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, greatest, isnull, lit, when

from tillwise.functions.dates import days_since, format_month_index, month_index
from tillwise.functions.money import (
    line_amount,
    money_sum,
    percentage,
    safe_divide,
    revenue,
)
from tillwise.operators.groups import top_n_per_group
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import number_rows, add_running_totals
from tillwise.sources.tables import Shop, read_shop
from tillwise.workspace import materialize


def revenue_sort_order() -> list[Column]:
    """Return the sort order for product rankings: revenue descending, then ID ascending."""
    return [desc("total_revenue"), asc("product_id")]


def product_sales(shop: Shop, *group_cols: Column) -> DataFrame:
    """Return name, category, net units and revenue per ordered product and ``group_cols``."""
    sales = shop.orders.groupBy("product_id", *group_cols).agg(
        F.sum("quantity").alias("units_sold"), revenue().alias("total_revenue")
    )
    return shop.products.drop("unit_price").join(sales, "product_id")


def top_products_by_revenue(shop: Shop, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue, in descending order."""
    return product_sales(shop).orderBy(*revenue_sort_order()).limit(count)


def top_products(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Report the top products by revenue, in descending order, with their units sold."""
    return top_products_by_revenue(read_shop(spark, data_dir), count)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, revenue and the percentage of total revenue per category, largest first."""
    categories = materialize(
        product_sales(read_shop(spark, data_dir))
        .groupBy("category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )
    grand_total = categories.agg(money_sum("total_revenue")).scalar()
    share = percentage(col("total_revenue"), grand_total)
    return categories.withColumn("revenue_pct", share).orderBy(
        desc("total_revenue"), "category"
    )


def monthly_category_leaders(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Find the top products by revenue in each month and category."""
    sales = product_sales(
        read_shop(spark, data_dir), month_index("order_date").alias("month")
    )
    leaders = top_n_per_group(
        sales, ["month", "category"], revenue_sort_order(), count, "revenue_rank"
    )
    return leaders.select(
        format_month_index(col("month")).alias("order_month"),
        "category",
        "revenue_rank",
        "product_id",
        "product_name",
        "units_sold",
        "total_revenue",
    )


def product_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by revenue and by units, to show whether price or volume drives revenue.

    ``cumulative_share`` is the fraction of total revenue from this and all higher-ranked products.
    """
    sales = product_sales(read_shop(spark, data_dir)).drop("category")
    ranked_by_units = number_rows(
        sales, [desc("units_sold"), "product_id"], "units_rank"
    ).rows
    total_revenue = col("total_revenue")
    units = col("units_sold")
    ranked, totals = add_running_totals(
        ranked_by_units, revenue_sort_order(), revenue_rank=lit(1), so_far=total_revenue
    )
    return ranked.select(
        "product_id",
        "product_name",
        "units_sold",
        "total_revenue",
        when(units > 0, safe_divide(total_revenue, units)).alias("avg_unit_price"),
        "revenue_rank",
        "units_rank",
        safe_divide(col("so_far"), lit(totals["so_far"])).alias("cumulative_share"),
    )


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices paid with current catalog prices, per category and month.

    Returns are excluded. ``realization`` is actual revenue divided by the value of the same units
    at catalog prices.
    """
    shop = read_shop(spark, data_dir)
    sales = shop.orders.filter(col("quantity") > 0)
    paid_price = col("unit_price_at_order")
    list_price = col("unit_price")
    return (
        lookup_join(sales, shop.products.drop("product_name"), "product_id")
        .groupBy("category", month_index("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            count_if(paid_price < list_price).alias("lines_below"),
            count_if(paid_price > list_price).alias("lines_above"),
            revenue().alias("paid_revenue"),
            revenue("unit_price").alias("catalog_revenue"),
        )
        .withColumn("order_month", format_month_index(col("order_month")))
        .withColumn(
            "realization", safe_divide(col("paid_revenue"), col("catalog_revenue"))
        )
    )


def dormant_products(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    idle_days: int = 120
) -> DataFrame:
    """List products that never sold or whose last sale was more than ``idle_days`` ago.

    Returns do not count as sales. The ``last_sale_date`` and ``idle_days`` columns are null for
    products that never sold.
    """
    shop = read_shop(spark, data_dir)
    last_sales = (
        shop.orders.filter(col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_sale_date"))
    )
    return (
        shop.products.join(last_sales, "product_id", "left")
        .withColumn("idle_days", days_since("last_sale_date", as_of))
        .filter(isnull("idle_days") | (col("idle_days") > idle_days))
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's net sales into gross sales and returns.

    The revenue reports show net figures only, which hides products that sell well but are often
    returned. ``return_rate`` is the units returned per unit shipped, null if none was shipped.
    """
    shop = read_shop(spark, data_dir)
    quantity = col("quantity").cast("bigint")
    product_totals = shop.orders.groupBy("product_id").agg(
        F.sum(greatest(quantity, lit(0))).alias("units_shipped"),
        F.sum(greatest(-quantity, lit(0))).alias("units_returned"),
        F.sum(when(quantity > 0, line_amount()).otherwise(0)).alias("gross_revenue"),
        F.sum(when(quantity < 0, -line_amount()).otherwise(0)).alias("refunds"),
    )
    enriched = shop.products.drop("unit_price").join(product_totals, "product_id")
    rate = safe_divide(col("units_returned"), col("units_shipped"))
    return enriched.withColumn("return_rate", rate)
