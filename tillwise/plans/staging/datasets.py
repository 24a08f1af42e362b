"""Complete staging datasets, synthetic or sampled, with referential integrity."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_distinct, zeroifnull

from tillwise.defaults import SEED, date_or_today
from tillwise.functions.draws import DeterministicSampler
from tillwise.functions.money import revenue
from tillwise.operators.joins import lookup_join
from tillwise.operators.screening import Screening, filter_rejected
from tillwise.plans.loading.exports import export_tables
from tillwise.plans.loading.reloads import checked_reload
from tillwise.plans.staging.profile import CATALOG_SIZE
from tillwise.plans.staging.synthesis import generate_shop
from tillwise.plans.staging.words import built_in_vocabulary
from tillwise.schema import (
    CATALOG_WORDS,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from tillwise.session import run_concurrently, create_local_dataframe
from tillwise.sources.database import ShopDatabase
from tillwise.sources.sql_script import write_reload_script
from tillwise.sources.tables import Shop, read_shop, read_table, write_table
from tillwise.workspace import resolve_output_folder, qualify_path

log = logging.getLogger(__name__)

_BUILD_REPORT_SCHEMA = """
    table_name string, row_count bigint, csv_rows bigint, insert_count bigint, orphan_rows bigint,
    total_revenue decimal(31,2)
"""


class OrphanLinesError(ValueError):
    """Raised when order lines reference a customer or product missing from the dataset."""


def check_referential_integrity(shop: Shop) -> None:
    """Raise :class:`OrphanLinesError` if any line references an unknown customer or product."""
    if orphan_count := filter_rejected(
        Screening(shop.orders).refuse_orphans(ORDERS, shop).rows
    ).count():
        raise OrphanLinesError(
            f"{orphan_count} order lines name an unknown customer or product."
        )


def demo_shop(
    spark: SparkSession,
    *,
    output_dir: str | None = None,
    customers: int = 500,
    products: int = CATALOG_SIZE,
    lines: int = 5000,
    as_of: date | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Load synthetic shop data into a database for trying out the reports. Requires no input."""
    shop = generate_shop(
        built_in_vocabulary(spark),
        customers,
        products,
        lines,
        date_or_today(as_of),
        seed,
    )
    return checked_reload(ShopDatabase(spark, output_dir).open(), shop)


def staging_dataset_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    customers: int | None = None,
    products: int = CATALOG_SIZE,
    lines: int | None = None,
    as_of: date | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate and validate a synthetic shop, then export it as CSV and as a SQL reload script.

    ``customers`` and ``lines`` default to the source row counts. Nothing is exported if a foreign
    key is violated. Returns per-table counts of rows generated, CSV records read back, INSERTs
    written and orphan rows (always 0 after validation), plus total revenue for the orders table.
    """
    source = read_shop(spark, data_dir)
    customers = source.customers.count() if customers is None else customers
    lines = source.orders.count() if lines is None else lines
    vocabulary = read_table(spark, data_dir, CATALOG_WORDS)
    shop = generate_shop(
        vocabulary, customers, products, lines, date_or_today(as_of), seed
    )
    check_referential_integrity(shop)

    folder = resolve_output_folder(spark, output_dir)
    observation = Observation()
    exporters = export_tables, partial(write_reload_script, tally=observation)
    csv_tables, _ = run_concurrently(
        spark, lambda export: export(shop, folder), exporters
    )
    insert_counts = observation.get
    total_revenue = shop.orders.agg(zeroifnull(revenue())).first()[0]
    log.info("Built a staging shop with a revenue of %s in %s", total_revenue, folder)
    report = []
    for table in SHOP_TABLES:
        counts = (
            shop[table.name].count(),
            csv_tables[table.name].count(),
            insert_counts[table.name],
        )
        report.append(
            (table.name, *counts, 0, total_revenue if table is ORDERS else None)
        )
    return create_local_dataframe(spark, report, _BUILD_REPORT_SCHEMA)


def staging_subset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Copy a random ``fraction`` of customers with their order lines and the referenced products.

    The ``subset`` folder uses the input folder layout, so reports can run on it. Returns every
    customer with a ``sampled`` flag and totals for their copied lines.
    """
    shop = read_shop(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/subset"
    if qualify_path(spark, folder) == qualify_path(spark, data_dir):
        raise ValueError("The subset would replace the tables that it is taken from.")
    # Sampling depends only on the customer ID, so lines can be filtered before any join.
    is_sampled = (
        DeterministicSampler(seed, "customer_id").unit("staging subset") < fraction
    )
    customers = write_table(shop.customers.filter(is_sampled), folder, CUSTOMERS)
    sampled_lines = shop.orders.filter(is_sampled)
    lines = lookup_join(
        sampled_lines, customers.select("customer_id"), "customer_id", "left_semi"
    )
    lines = lookup_join(
        lines,
        shop.products.select("product_id"),
        "product_id",
        "left_semi",
        keys_from=sampled_lines,
    )
    lines = write_table(lines, folder, ORDER_LINES)
    products = shop.products.join(
        lines.select("product_id").distinct(), "product_id", "left_semi"
    )
    check_referential_integrity(
        Shop.of(customers, write_table(products, folder, PRODUCTS), lines)
    )

    totals = lines.groupBy("customer_id").agg(
        count("*").alias("line_count"),
        count_distinct("product_id").alias("product_count"),
        revenue().alias("revenue"),
    )
    return shop.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        is_sampled.alias("sampled"),
        *(zeroifnull(name).alias(name) for name in totals.columns[1:]),
    )
