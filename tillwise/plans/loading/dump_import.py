"""Load a SQL dump of INSERT statements and run the end-to-end analysis pipeline on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillwise.functions.segments import DEFAULT_THRESHOLDS, SegmentThresholds
from tillwise.functions.text import row_text
from tillwise.functions.validity import has_null
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.screening import Screening, filter_valid, filter_rejected
from tillwise.plans.retention.rfm import (
    summarize_buyers,
    spend_sort_order,
    segment_buyers,
)
from tillwise.plans.sales.products import top_products_by_revenue, revenue_sort_order
from tillwise.plans.sales.trends import monthly_totals
from tillwise.schema import (
    CUSTOMERS,
    DUMP_STATEMENTS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    Table,
)
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import export_report
from tillwise.sources.database import ShopDatabase
from tillwise.sources.sql_script import parse_insert_rows
from tillwise.sources.tables import Shop, read_table
from tillwise.workspace import materialize


def load_dump(statements: DataFrame, target: ShopDatabase) -> Shop:
    """Overwrite the three shop tables from the INSERT statements, ignoring other statements.

    Statements are atomic: one that is malformed or has a NULL or an invalid value inserts no
    rows. The remaining rows are deduplicated by key, keeping the first, and order lines must
    reference a loaded customer and product. Rejected statements and rows are quarantined.

    Returns the loaded rows, each with its source ``statement_no``.
    """
    validators = run_concurrently(
        target.spark,
        lambda table: _validate_and_flag_duplicates(statements, table, target),
        SHOP_TABLES,
    )
    validators_by_table = dict(zip(SHOP_TABLES, validators, strict=True))

    def load_table(table: Table) -> DataFrame:
        validator = validators_by_table[table].refuse_orphans(table, target.read_shop())
        validated = validator.settled(["statement_no", "tuple_no"])
        target.replace(table, filter_valid(validated))
        target.quarantine(f"dump_{table.name}_rows", filter_rejected(validated))
        return filter_valid(validated)

    return Shop.of(load_table(CUSTOMERS), load_table(PRODUCTS), load_table(ORDERS))


def sql_dump_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the SQL dump into the database and return every loaded row with its statement number."""
    target = ShopDatabase(spark, output_dir, database).open()
    loaded = load_dump(read_table(spark, data_dir, DUMP_STATEMENTS), target)
    return union_by_name(
        loaded[table.name].select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
            "statement_no",
            row_text(table).alias("row_text"),
        )
        for table in SHOP_TABLES
    )


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    as_of: date | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Set up the database, load the SQL dump, and export the trend, top products and segments.

    Every step overwrites its output, so an interrupted run is safe to retry. Returns the union
    of all three reports in a common schema: key, label, volume and revenue.
    """
    target = ShopDatabase(spark, output_dir, database).open()
    load_dump(read_table(spark, data_dir, DUMP_STATEMENTS), target)
    shop = target.read_shop()
    reports = {
        "monthly_revenue_trend": (monthly_totals(shop.orders), ["order_month"]),
        "top_products": (top_products_by_revenue(shop), revenue_sort_order()),
        "customer_rfm_segments": (
            segment_buyers(summarize_buyers(shop), as_of, thresholds),
            spend_sort_order(),
        ),
    }
    months, products, segments = run_concurrently(
        spark,
        lambda name: export_report(*reports[name], target.folder, name),
        list(reports),
    )
    summaries = {
        "monthly": months.select(
            "order_month", lit(None), "total_orders", "total_revenue"
        ),
        "products": products.select(
            "product_id", "product_name", "units_sold", "total_revenue"
        ),
        "segments": segments.select(
            "customer_id", "customer_segment", "order_frequency", "total_monetary_value"
        ),
    }
    return union_by_name(
        summary.toDF("report_key", "label", "volume", "revenue").select(
            lit(name).alias("report"),
            col("report_key").cast("string"),
            col("label").cast("string"),
            "volume",
            "revenue",
        )
        for name, summary in summaries.items()
    )


def _validate_and_flag_duplicates(
    statements: DataFrame, table: Table, target: ShopDatabase
) -> Screening:
    """Quarantine the table's invalid statements and flag duplicate keys in the remaining rows."""
    rows = materialize(parse_insert_rows(statements, table))
    fault = when(isnull("tuple_no"), "malformed").otherwise("bad_value").alias("fault")
    invalid_statements = materialize(
        rows.filter(has_null(table)).select("statement_no", fault).distinct()
    )
    target.quarantine(
        f"dump_{table.name}_statements",
        invalid_statements.join(statements, "statement_no"),
    )
    valid_rows = lookup_join(rows, invalid_statements, "statement_no", "left_anti")
    insert_order = struct("statement_no", "tuple_no")
    return Screening(valid_rows).refuse_repeats(
        col(table.key), insert_order, "duplicate_key"
    )
