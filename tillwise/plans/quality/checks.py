"""Data quality checks for problems that loading incoming rows as is would cause."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from tillwise.functions.money import line_amount
from tillwise.functions.text import fold
from tillwise.functions.validity import ERROR_CODES, try_cast_field
from tillwise.operators.joins import flag_orphans, union_by_name
from tillwise.schema import (
    CSV_RECORDS,
    CUSTOMER_SIGNUPS,
    CUSTOMERS,
    MONEY,
    ORDER_LINE_FEED,
    ORDER_LINES,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SHOP_TABLES,
    Table,
)
from tillwise.sources.csv_files import split_records
from tillwise.sources.tables import read_shop, read_table


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the row count and null count for every column in a single pass."""
    null_counts = [count_if(isnull(name)).alias(name) for name in df.columns]
    counts = df.agg(count("*").alias("row_count"), *null_counts)
    unpivoted = counts.unpivot("row_count", df.columns, "column_name", "null_count")
    return unpivoted.select("column_name", "row_count", "null_count")


def find_key_conflicts(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that are null or duplicated in the union of both tables."""
    all_keys = union_by_name(
        df.select(col(key).alias("key_value"), lit(is_stored).alias("is_stored"))
        for df, is_stored in ((existing, True), (incoming, False))
    )
    return (
        all_keys.groupBy("key_value")
        .agg(
            count_if("is_stored").alias("stored_rows"),
            count_if(~col("is_stored")).alias("incoming_rows"),
        )
        .filter(isnull("key_value") | (col("stored_rows") + col("incoming_rows") > 1))
    )


def orphan_rows(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row once per non-null foreign key missing from ``parents[key]``, in one pass.

    ``column_name`` holds the foreign key's name and ``missing_id`` holds its value.
    """
    flagged, stack_args = df, []
    for key, parent in parents.items():
        flagged = flag_orphans(flagged, parent, key, f"_lacks_{key}", keys_from=df)
        stack_args += [lit(key), when(col(f"_lacks_{key}"), col(key))]
    stacked = stack(lit(len(parents)), *stack_args).alias("column_name", "missing_id")
    return flagged.select(*df.columns, stacked).filter(isnotnull("missing_id"))


def find_invalid_fields(records: DataFrame, table: Table) -> DataFrame:
    """Return non-empty fields in well-formed CSV records that violate ``table``'s column types."""
    violations = []
    for i, field in enumerate(table.fields):
        raw = col("fields")[i]
        violation = struct(
            lit(field.name).alias("column_name"),
            lit(ERROR_CODES[field.data_type]).alias("problem"),
            raw.alias("raw_value"),
        )
        violations.append(
            when((raw != "") & isnull(try_cast_field(raw, field)), violation)
        )
    return (
        split_records(records, table)
        .withColumn("finding", explode(array(*violations)))
        .filter(isnotnull("finding"))
        .select("record_no", "file_name", "finding.*")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the order line feed, signups and product updates."""
    return union_by_name(
        _add_table_name(table, count_nulls(read_table(spark, data_dir, table)))
        for table in (ORDER_LINE_FEED, CUSTOMER_SIGNUPS, PRODUCT_UPDATES)
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order line and product keys that would be duplicated or null after a plain insert."""
    shop = read_shop(spark, data_dir)
    return union_by_name(
        _add_table_name(
            target,
            find_key_conflicts(
                shop[target.name], read_table(spark, data_dir, feed), target.key
            ),
        )
        for target, feed in ((ORDERS, ORDER_LINE_FEED), (PRODUCTS, PRODUCT_UPDATES))
    )


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails across customers and signups, ignoring case and accents.

    Each email is reported with the spelling that sorts first. A redelivered signup counts once.
    """
    customer_emails = read_table(spark, data_dir, CUSTOMERS).select("email")
    signups = (
        read_table(spark, data_dir, CUSTOMER_SIGNUPS)
        .select("email", "signup_id")
        .distinct()
    )
    return (
        union_by_name([customer_emails, signups])
        .filter(isnotnull("email"))
        .groupBy("email")
        .agg(
            count_if(isnull("signup_id")).alias("stored"),
            count("signup_id").alias("new"),
        )
        .groupBy(fold(col("email")).alias("address"))
        .agg(
            F.min("email").alias("email"),
            F.sum("stored").alias("customer_rows"),
            F.sum("new").alias("signup_rows"),
            count("*").alias("spellings"),
        )
        .filter(col("customer_rows") + col("signup_rows") > 1)
        .drop("address")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List references to missing customers or products in existing and incoming order lines."""
    shop = read_shop(spark, data_dir)
    lines = union_by_name(
        _add_table_name(table, read_table(spark, data_dir, table))
        for table in (ORDER_LINES, ORDER_LINE_FEED)
    )
    parents = {key: shop[parent] for key, parent in ORDERS.foreign_keys.items()}
    orphans = orphan_rows(lines, parents)
    return orphans.select(
        "table_name", "order_item_id", "column_name", "missing_id"
    ).distinct()


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV fields that are too long or cannot be cast to their integer, price or date type."""
    records = read_table(spark, data_dir, CSV_RECORDS)
    violations = union_by_name(
        find_invalid_fields(records, table) for table in SHOP_TABLES
    )
    return violations.select(
        "record_no", "column_name", "file_name", "problem", "raw_value"
    )


def check_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines that differ only by ID.

    The primary key constraint does not catch these, and every report counts each duplicate.
    ``excess_amount`` is the amount by which they overstate revenue.
    """
    duplicate_count = col("entries") - 1
    return (
        read_table(spark, data_dir, ORDER_LINES)
        .groupBy(*ORDERS.columns[1:])
        .agg(F.min("order_item_id").alias("order_item_id"), count("*").alias("entries"))
        .filter(duplicate_count > 0)
        .withColumn("excess_amount", (duplicate_count * line_amount()).cast(MONEY))
        .select(*ORDERS.columns, "entries", "excess_amount")
    )


def _add_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(lit(table.name).alias("table_name"), "*")
