"""Export the shop tables as CSV files and SQL statements."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwise.functions.text import row_text
from tillwise.operators.joins import union_by_name
from tillwise.schema import CUSTOMER_SIGNUPS, SHOP_TABLES, Table
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import read_csv, write_csv
from tillwise.sources.sql_script import BATCH_SIZE, render_inserts, write_reload_script
from tillwise.sources.tables import Shop, read_shop, read_table
from tillwise.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def export_tables(shop: Shop, folder: str) -> Shop:
    """Write each table as CSV to ``<folder>/csv/<table>`` and return the data read back."""
    spark = shop.orders.sparkSession

    def export_table(table: Table) -> DataFrame:
        metrics = Observation()
        df = (
            shop[table.name]
            .select(*table.columns)
            .observe(metrics, count("*").alias("rows"))
        )
        path = write_csv(df, f"{folder}/csv", table.name)
        log.info("Wrote %d rows of %s to %s", metrics.get["rows"], table.name, path)
        return read_csv(spark, path, table)

    return Shop.of(*run_concurrently(spark, export_table, SHOP_TABLES))


def csv_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the three tables as CSV and return every row as read back from the files."""
    exported = export_tables(
        read_shop(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return union_by_name(
        exported[table.name].select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
            row_text(table).alias("row_text"),
        )
        for table in SHOP_TABLES
    )


def reload_script_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str = "shop",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write a MySQL script that truncates and reloads ``database``, and return its statements."""
    folder = resolve_output_folder(spark, output_dir)
    statements = write_reload_script(
        read_shop(spark, data_dir), folder, database, batch_size
    )
    return statements.drop("table_name")


def insert_statements(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Render the deduplicated signups as batched SQL INSERT statements, preserving nulls."""
    signups = read_table(spark, data_dir, CUSTOMER_SIGNUPS).distinct()
    return render_inserts(signups, CUSTOMER_SIGNUPS, batch_size).statements
