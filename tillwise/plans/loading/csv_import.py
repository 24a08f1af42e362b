"""Import potentially malformed CSV files with record-level validation.

Each job returns one row per data record: its ``status`` and, if that is ``loaded``, its typed
values. A record is rejected with the first reason that applies:

* ``malformed``: invalid quoting or the wrong number of fields
* ``missing``: an empty field
* ``bad_value``: a field that violates its column's type or length
* ``duplicate_key``, ``duplicate_email``: an earlier valid record has the same value
* ``unknown_customer``, ``unknown_product``: the referenced row was not loaded

Loaded rows overwrite the table. Rejected records are quarantined with their raw text.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, isnull, lit, when

from tillwise.functions.text import fold
from tillwise.functions.validity import has_null, try_cast_field
from tillwise.operators.screening import Screening, filter_valid, filter_rejected
from tillwise.schema import CSV_RECORDS, CUSTOMERS, ORDERS, PRODUCTS, Table
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import split_records
from tillwise.sources.database import ShopDatabase
from tillwise.sources.tables import read_table
from tillwise.workspace import materialize


def validate_records(
    records: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    target: ShopDatabase,
    quarantine_name: str,
) -> DataFrame:
    """Return ``table``'s parsed records with their ``fault``, and quarantine the rejected ones."""
    record_order = col("record_no")
    validator = Screening(materialize(_parse_records(records, table)))
    validator.refuse_repeats(col(table.key), record_order, "duplicate_key")
    for name in table.unique_columns:
        validator.refuse_repeats(fold(col(name)), record_order, f"duplicate_{name}")
    validated = validator.refuse_orphans(table, parents).settled(["record_no"])
    rejected = (
        filter_rejected(validated)
        .select("record_no", "fault")
        .join(records, "record_no")
    )
    target.quarantine(quarantine_name, rejected)
    return validated


def import_records(records: DataFrame, table: Table, target: ShopDatabase) -> DataFrame:
    """Load ``table`` from its CSV records. Its parent tables must already be loaded."""
    validated = validate_records(
        records, table, target.read_shop(), target, f"csv_{table.name}"
    )
    target.replace(table, filter_valid(validated))
    return validated.select(
        "record_no",
        coalesce("fault", lit("loaded")).alias("status"),
        *(when(isnull("fault"), col(name)).alias(name) for name in table.columns),
    )


def csv_import_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Import ``customers.csv``, keeping ids and emails unique, and report on every record."""
    target = ShopDatabase(spark, output_dir, database).open()
    return import_records(read_table(spark, data_dir, CSV_RECORDS), CUSTOMERS, target)


def csv_import_products(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Import ``products.csv``, keeping ids unique, and report on every record."""
    target = ShopDatabase(spark, output_dir, database).open()
    return import_records(read_table(spark, data_dir, CSV_RECORDS), PRODUCTS, target)


def csv_import_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Import customers and products, then ``orders.csv``; return each order record's status."""
    target = ShopDatabase(spark, output_dir, database).open()
    records = read_table(spark, data_dir, CSV_RECORDS)
    run_concurrently(
        spark,
        lambda table: import_records(records, table, target),
        (CUSTOMERS, PRODUCTS),
    )
    return import_records(records, ORDERS, target)


def _parse_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse data records into typed columns and set ``fault`` for record-level errors."""
    fields = col("fields")
    typed_columns = {
        field.name: try_cast_field(fields[i], field)
        for i, field in enumerate(table.fields)
    }
    validator = (
        Screening(split_records(records, table).withColumns(typed_columns))
        .refuse(isnull(fields), "malformed")
        .refuse(array_contains(fields, ""), "missing")
        .refuse(has_null(table), "bad_value")
    )
    return validator.rows.select("record_no", "fault", *table.columns)
