"""Reset the database schema and run full reloads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillwise.functions.money import line_amount, money_sum
from tillwise.operators.joins import union_by_name
from tillwise.operators.screening import find_violations
from tillwise.schema import CUSTOMERS, ORDERS, PRODUCTS, SHOP_TABLES, Field, Table
from tillwise.session import run_concurrently, create_local_dataframe
from tillwise.sources.database import ShopDatabase
from tillwise.sources.tables import Shop, read_shop

log = logging.getLogger(__name__)

_COLUMN_REPORT_SCHEMA = """
    table_name string, column_no int, column_name string, data_type string, max_length int,
    is_required boolean, key_rule string, rows_before bigint, rows_after bigint
"""


def reset_schema(
    spark: SparkSession, *, output_dir: str | None = None, database: str | None = None
) -> DataFrame:
    """Create the database if it does not exist, then drop and recreate its three tables.

    Returns the resulting columns and constraints from the catalog, with each table's row count
    before and after the reset.
    """
    target = ShopDatabase(spark, output_dir, database).open()
    counts_before = {table: target.read(table).count() for table in SHOP_TABLES}
    target.recreate()
    report_rows = []
    for table in SHOP_TABLES:
        table_def = target.declaration(table)
        count_after = target.read(table).count()
        for ordinal, field in enumerate(table_def.fields, 1):
            type_info = (field.data_type.simpleString(), field.max_length, True)
            constraint = _get_key_constraint(table_def, field)
            report_rows.append(
                (
                    table.name,
                    ordinal,
                    field.name,
                    *type_info,
                    constraint,
                    counts_before[table],
                    count_after,
                )
            )
    return create_local_dataframe(spark, report_rows, _COLUMN_REPORT_SCHEMA)


def count_violations(target: ShopDatabase, source: Shop) -> dict[str, int]:
    """Count the rows in each ``source`` table that violate the constraints of ``target``."""

    def count_invalid(table: Table) -> tuple[str, int]:
        return (
            table.name,
            find_violations(
                source[table.name], target.declaration(table), source
            ).count(),
        )

    return dict(run_concurrently(target.spark, count_invalid, SHOP_TABLES))


def replace_contents(target: ShopDatabase, source: Shop) -> None:
    """Overwrite all three tables, writing orders last. Safe to retry after an interruption."""
    for stage in ((CUSTOMERS, PRODUCTS), (ORDERS,)):
        run_concurrently(
            target.spark, lambda table: target.replace(table, source[table.name]), stage
        )


def checked_reload(target: ShopDatabase, source: Shop, loads: int = 1) -> DataFrame:
    """Overwrite the database with ``source``, but only if every row in every table is valid.

    Returns each table's source and invalid row counts, and control totals for the stored data.
    """
    invalid_counts = count_violations(target, source)
    if any(invalid_counts.values()):
        log.warning(
            "Nothing was loaded, because the source has bad rows: %s", invalid_counts
        )
    else:
        for _ in range(loads):
            replace_contents(target, source)

    amounts = {CUSTOMERS: lit(0), PRODUCTS: col("unit_price"), ORDERS: line_amount()}
    return union_by_name(
        target.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(source[table.name].count()).cast("bigint").alias("source_rows"),
            lit(invalid_counts[table.name]).cast("bigint").alias("bad_rows"),
            count("*").alias("stored_rows"),
            F.min(table.key).alias("min_key"),
            F.max(table.key).alias("max_key"),
            zeroifnull(money_sum(amount)).alias("stored_amount"),
        )
        for table, amount in amounts.items()
    )


def truncate_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    loads: int = 1,
) -> DataFrame:
    """Validate the three input tables and, if all rows are valid, overwrite the target tables.

    Setting ``loads`` above 1 repeats the load, so the report shows that it is idempotent.
    """
    target = ShopDatabase(spark, output_dir, database).open()
    return checked_reload(target, read_shop(spark, data_dir), loads)


def _get_key_constraint(table: Table, field: Field) -> str | None:
    if field.name == table.key:
        return "primary"
    if field.unique:
        return "unique"
    return "foreign" if field.references else None
