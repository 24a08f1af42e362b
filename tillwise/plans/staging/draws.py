"""Deterministic random values for the rows of the source tables.

Each value depends only on the seed and the row's id, so it is stable across reruns and new data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.defaults import SEED, date_or_today
from tillwise.functions.draws import DeterministicSampler
from tillwise.functions.money import scale_price
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.ordering import number_rows
from tillwise.operators.sampling import WeightedSampler
from tillwise.plans.sales.products import product_sales
from tillwise.plans.staging import profile
from tillwise.schema import CATALOG_WORDS, CUSTOMERS, ORDER_LINES
from tillwise.sources.tables import read_shop, read_table


def price_snapshot(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign each order line a sale price up to 5% below its product's catalog price."""
    shop = read_shop(spark, data_dir)
    prices = shop.products.select(
        "product_id", col("unit_price").alias("catalog_price")
    )
    return (
        lookup_join(shop.orders, prices, "product_id")
        .select("order_item_id", "product_id", "catalog_price")
        .withColumn(
            "factor",
            profile.sample_price_factor(DeterministicSampler(seed, "order_item_id")),
        )
        .withColumn("snapshot_price", scale_price(col("catalog_price"), col("factor")))
    )


def uniform_choice(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign each customer a category sampled uniformly from the vocabulary."""
    categories = (
        read_table(spark, data_dir, CATALOG_WORDS).select("category").distinct()
    )
    indexed_categories, num_categories = number_rows(
        categories, ["category"], "choice", start=0
    )
    customer_choices = read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id",
        DeterministicSampler(seed, "customer_id")
        .index("category", num_categories)
        .alias("choice"),
    )
    return lookup_join(customer_choices, indexed_categories, "choice", "left").drop(
        "choice"
    )


def weighted_choice(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Sample a quantity for each order line and a basket size for each order.

    All lines of an order hash the same id, so they get the same basket size without a shuffle.
    """
    return read_table(spark, data_dir, ORDER_LINES).select(
        "order_item_id",
        "order_id",
        profile.quantity(DeterministicSampler(seed, "order_item_id")).alias(
            "drawn_quantity"
        ),
        profile.sample_basket_size(DeterministicSampler(seed, "order_id")).alias(
            "drawn_basket_size"
        ),
    )


def random_order_dates(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None, seed: int = SEED
) -> DataFrame:
    """Assign each order a date sampled uniformly from the year up to ``as_of``."""
    as_of = date_or_today(as_of)
    orders = read_table(spark, data_dir, ORDER_LINES).select("order_id").distinct()
    return orders.withColumns(
        {
            "window_start": lit(profile.history_start(as_of)),
            "drawn_date": profile.order_date(
                DeterministicSampler(seed, "order_id"), as_of
            ),
        }
    )


def pareto_weights(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign each customer and product a Pareto-distributed popularity weight of at least 1."""
    shop = read_shop(spark, data_dir)
    return union_by_name(
        df.select(
            lit(entity).alias("entity"),
            col(f"{entity}_id").alias("entity_id"),
            lit(profile.POPULARITY_SHAPES[entity]).alias("alpha"),
            profile.popularity(entity, seed).alias("weight"),
        )
        for entity, df in (("customer", shop.customers), ("product", shop.products))
    )


def weighted_sample(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Sample one product per customer, with replacement, weighted by net units sold."""
    shop = read_shop(spark, data_dir)
    products = product_sales(shop).select(
        "product_id", col("units_sold").alias("weight")
    )
    sampler = WeightedSampler(products, "product_id", col("weight"))
    return sampler.draw(
        shop.customers.select("customer_id"),
        DeterministicSampler(seed, "customer_id").unit("sample"),
    )
