"""Product affinity based on shared orders or buyers.

A product belongs to an order's or customer's basket if they have any order line for it. All
results are exact, and no order or customer is excluded because of its size.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    when,
)

from tillwise.functions.money import safe_divide
from tillwise.operators.components import connected_components
from tillwise.operators.itemsets import find_frequent_itemsets
from tillwise.operators.joins import lookup_join
from tillwise.operators.overlap import find_overlapping_items
from tillwise.operators.shares import repartition_for_size
from tillwise.schema import ORDER_LINES
from tillwise.sources.tables import read_table
from tillwise.workspace import materialize


def product_pair_affinity(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Find the product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    basket_items = _load_basket_items(spark, data_dir, "order_id")
    total_orders = basket_items.agg(count_distinct("basket")).scalar()
    observed = col("shared").cast("double") * total_orders
    expected = col("size_a").cast("double") * col("size_b")
    return find_overlapping_items(basket_items, lambda _: lit(min_orders)).pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("size_a").alias("orders_a"),
        col("size_b").alias("orders_b"),
        safe_divide(observed, expected).alias("lift"),
    )


def similar_products(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: Fraction = Fraction(1, 4),
    min_buyers: int = 5,
) -> DataFrame:
    """Find the product pairs with similar sets of buyers.

    ``similarity`` is the Jaccard index: buyers of both divided by buyers of either.
    Products with fewer than ``min_buyers`` buyers have too little data and are excluded.
    """
    # shared / (a + b - shared) >= s is equivalent to shared >= (a + b) * s / (1 + s).
    overlap_ratio = min_similarity / (1 + min_similarity)

    def pair_threshold(size_a: Column, size_b: Column) -> Column:
        return _ceil_fraction(overlap_ratio, size_a + size_b)

    def item_threshold(size: Column) -> Column:
        min_match_size = greatest(lit(min_buyers), _ceil_fraction(min_similarity, size))
        return when(size >= min_buyers, pair_threshold(size, min_match_size)).otherwise(
            size + 1
        )

    basket_items = _load_basket_items(spark, data_dir, "customer_id")
    shared = col("shared")
    return find_overlapping_items(
        basket_items, item_threshold, pair_threshold
    ).pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        shared.alias("shared_buyers"),
        safe_divide(shared, col("size_a") + col("size_b") - shared).alias("similarity"),
    )


def copurchase_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = 2,
    min_share: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    An edge needs ``min_orders`` shared orders that make up ``min_share`` of each product's
    orders, which keeps bestsellers from creating one giant component. The group id is the lowest
    product id in the group, and a product without edges forms its own group.
    """
    basket_items = _load_basket_items(spark, data_dir, "order_id")
    edges = find_overlapping_items(
        basket_items,
        lambda size: greatest(lit(min_orders), _ceil_fraction(min_share, size)),
    ).pairs
    components = connected_components(edges.select("item_a", "item_b")).toDF(
        "product_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    product_groups = (
        basket_items.select(col("item").alias("product_id"))
        .distinct()
        .join(components, "product_id", "left")
        .withColumn("group_id", coalesce("group_id", "product_id"))
    )
    with_sizes = lookup_join(
        product_groups, group_sizes, "group_id", "left", keys_from=components
    )
    return with_sizes.fillna({"group_size": 1}).select(
        "product_id", "group_id", "group_size"
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 50_000),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` products, as candidates for bundles.

    An itemset must appear in at least ``min_orders`` orders and in ``min_support`` of all orders.
    """
    basket_items = _load_basket_items(spark, data_dir, "order_id")
    total_orders = basket_items.select("basket").distinct().count()
    min_count = max(min_orders, ceil(min_support * total_orders))
    return find_frequent_itemsets(basket_items, min_count, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        col("baskets").alias("set_orders"),
        safe_divide(col("baskets"), lit(total_orders)).alias("support"),
    )


def _load_basket_items(
    spark: SparkSession, data_dir: str, basket_col: str
) -> DataFrame:
    lines = read_table(spark, data_dir, ORDER_LINES)
    line_items = lines.select("product_id", basket_col).toDF("item", "basket")
    basket_items = materialize(
        repartition_for_size(line_items, lines.count(), "item", "basket").distinct()
    )
    return basket_items.withColumn("weight", lit(1))


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Compute ``ceil(fraction * count)`` with integer arithmetic to avoid rounding errors."""
    dividend = count * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", dividend, lit(fraction.denominator))
