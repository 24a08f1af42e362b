"""Restore the shop database from export files and verify backup integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, struct, xxhash64, zeroifnull

from tillwise.operators.joins import union_by_name
from tillwise.plans.loading.dump_import import load_dump
from tillwise.plans.loading.exports import export_tables
from tillwise.plans.loading.reloads import checked_reload
from tillwise.schema import SHOP_TABLES, Table
from tillwise.sources.csv_files import read_csv
from tillwise.sources.database import ShopDatabase
from tillwise.sources.sql_script import (
    parse_insert_rows,
    read_inserts,
    write_reload_script,
)
from tillwise.sources.tables import Shop, read_shop
from tillwise.workspace import resolve_output_folder


def restore_from_csv(
    spark: SparkSession,
    *,
    path: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the database with the three CSV exports under ``path``, if all rows are valid.

    Each table is a file such as ``orders.csv`` or a directory of part files such as ``orders``.
    """
    exports = Shop(
        lambda table: read_csv(spark, f"{path}/{table.name}{{,.csv}}", table)
    )
    return checked_reload(ShopDatabase(spark, output_dir, database).open(), exports)


def restore_from_script(
    spark: SparkSession,
    *,
    path: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the database from a SQL script's INSERTs and return the row count per table."""
    target = ShopDatabase(spark, output_dir, database).open()
    load_dump(read_inserts(spark, path), target)
    return union_by_name(
        target.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("rows")
        )
        for table in SHOP_TABLES
    )


def backup_verification(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Back up the shop as CSV and as a SQL script, and verify both by reading the files back.

    Returns the source and backup row counts for each table, and whether each backup is
    ``intact``. Tables are compared by checksum (the sum of their row hashes) to avoid a join.
    """
    source = read_shop(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    write_reload_script(source, folder)
    statements = read_inserts(spark, f"{folder}/reload_script")
    datasets = {
        "source": source,
        "csv": export_tables(source, folder),
        "script": Shop(lambda table: parse_insert_rows(statements, table)),
    }
    digests = union_by_name(
        _compute_checksum(shop[table.name], table).withColumn("copy", lit(name))
        for name, shop in datasets.items()
        for table in SHOP_TABLES
    )
    pivoted = (
        digests.groupBy("table_name").pivot("copy", list(datasets)).agg(first("digest"))
    )
    return pivoted.select(
        "table_name",
        *(col(name)["rows"].alias(f"{name}_rows") for name in datasets),
        *(
            (col(name) == col("source")).alias(f"{name}_intact")
            for name in ("csv", "script")
        ),
    )


def _compute_checksum(df: DataFrame, table: Table) -> DataFrame:
    checksum = zeroifnull(F.sum(xxhash64(*table.columns).cast("decimal(28,0)")))
    digest = struct(count("*").alias("rows"), checksum.alias("checksum"))
    return df.agg(lit(table.name).alias("table_name"), digest.alias("digest"))
