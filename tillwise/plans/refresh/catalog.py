"""Product catalog upserts and point-in-time price lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnull, struct, when

from tillwise.operators.as_of import as_of_join
from tillwise.operators.groups import first_per_group
from tillwise.operators.joins import lookup_join
from tillwise.operators.screening import Screening, filter_valid, filter_rejected
from tillwise.schema import ORDER_LINE_FEED, PRODUCT_UPDATES, PRODUCTS
from tillwise.sources.database import ShopDatabase
from tillwise.sources.loads import LoadLog
from tillwise.sources.tables import read_table
from tillwise.workspace import materialize


def merge_catalog(
    products: DataFrame, updates: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Upsert one update per product, labeling each row's ``outcome`` relative to ``baseline``."""
    values = struct(*PRODUCTS.columns[1:])
    before, after = col("first"), col("final")
    outcome = when(isnull(before), "inserted").when(after != before, "updated")
    return (
        products.select("product_id", values.alias("old"))
        .join(
            updates.select("product_id", values.alias("new"), "update_id"),
            "product_id",
            "full",
        )
        .withColumn("final", coalesce("new", "old"))
        .join(
            baseline.select("product_id", values.alias("first")), "product_id", "left"
        )
        .withColumn("outcome", outcome.otherwise("unchanged"))
        .select("product_id", "final.*", "update_id", "outcome")
    )


def product_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert the updates into the products table and return the catalog with each row's outcome.

    The latest update per product is applied, with ties broken by highest ID. Applied updates are
    journaled, so a stale update arriving in a later run cannot overwrite a newer one. Updates
    with nulls or overlong strings are quarantined. Outcomes are relative to the catalog in
    ``data_dir``, so reruns report the same result.
    """
    target = ShopDatabase(spark, output_dir, database).open()
    baseline = read_table(spark, data_dir, PRODUCTS)
    target.start_from(PRODUCTS, baseline)
    updates = Screening(read_table(spark, data_dir, PRODUCT_UPDATES)).refuse_unfit(
        PRODUCT_UPDATES
    )
    target.quarantine("product_updates", filter_rejected(updates.rows).distinct())

    journal = LoadLog(
        spark,
        f"{target.folder}/journal/product_updates",
        PRODUCT_UPDATES.struct.toDDL(),
    )
    candidates = filter_valid(updates.rows).unionByName(journal.read_last())
    newest_first = [desc("changed_at"), desc("update_id")]
    latest_updates = journal.write(
        journal.next_load(), first_per_group(candidates, ["product_id"], newest_first)
    )
    catalog = materialize(
        merge_catalog(target.read(PRODUCTS), latest_updates, baseline)
    )
    target.rewrite(PRODUCTS, catalog)
    return catalog


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed line's price with the catalog price in effect at its ``sent_at`` time.

    The effective price comes from the product's latest update as of that time, falling back to
    the stored price. ``price_gap`` is the price paid minus the effective price.
    """
    lines = (
        read_table(spark, data_dir, ORDER_LINE_FEED)
        .select(
            "order_item_id",
            "product_id",
            "unit_price_at_order",
            col("sent_at").alias("at"),
        )
        .dropna()
    )
    updates = (
        read_table(spark, data_dir, PRODUCT_UPDATES)
        .select("product_id", col("changed_at").alias("at"), "update_id", "unit_price")
        .dropna()
    )
    stored_prices = read_table(spark, data_dir, PRODUCTS).select(
        "product_id", col("unit_price").alias("stored_price")
    )
    joined = as_of_join(
        lines.distinct(), updates.distinct(), "product_id", "at", "update_id"
    )
    effective_price = coalesce("unit_price", "stored_price")
    return lookup_join(
        joined, stored_prices, "product_id", "left", keys_from=lines
    ).select(
        "order_item_id",
        "product_id",
        "unit_price_at_order",
        "update_id",
        effective_price.alias("catalog_price"),
        (col("unit_price_at_order") - effective_price).alias("price_gap"),
    )
