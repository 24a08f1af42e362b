"""Merge another shop's customers, products and orders into the database, remapping their ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillwise.defaults import FIRST_ORDER_ID
from tillwise.functions.money import line_amount
from tillwise.functions.text import fold
from tillwise.operators.insertion import get_next_id
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.ordering import number_rows
from tillwise.operators.screening import Screening, filter_valid
from tillwise.plans.loading.csv_import import validate_records
from tillwise.schema import CSV_RECORDS, CUSTOMERS, ID, ORDERS, PRODUCTS, Field, Table
from tillwise.session import run_concurrently
from tillwise.sources.database import ShopDatabase
from tillwise.sources.intake import Ingestion
from tillwise.sources.tables import read_shop, read_table
from tillwise.workspace import materialize

_LINE_ID_COLUMNS = ["order_id", "customer_id", "product_id"]


def merge_second_shop(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    shop_name: str = "second_shop",
) -> DataFrame:
    """Append the valid rows of another shop's CSV export, continuing the existing id sequences.

    A customer whose email already exists is ``matched`` to that account; all other rows are
    ``added``, and order lines are remapped to the new ids. Returns the mapping from ``old_key``
    to ``new_key``, which is persisted in the journal under ``shop_name``, so later exports from
    that shop load incrementally. Tables that have never been loaded are first seeded from
    ``data_dir``.
    """
    target = ShopDatabase(spark, output_dir, database).open()
    target.fill_unloaded(read_shop(spark, data_dir))
    records = read_table(spark, data_dir, CSV_RECORDS)
    mappings: dict[str, DataFrame] = {}

    def merge_table(table: Table) -> DataFrame:
        parent_keys = {
            parent: mappings[parent].select(col("old_key").alias(key))
            for key, parent in table.foreign_keys.items()
        }
        name = f"{shop_name}_{table.name}"
        valid_rows = filter_valid(
            validate_records(records, table, parent_keys, target, f"{name}_records")
        )
        mappings[table.name] = _MergeIngestion(target, table, name).run(
            valid_rows, mappings
        )
        extra_cols = (
            [*_LINE_ID_COLUMNS, line_amount().alias("line_amount")]
            if table is ORDERS
            else []
        )
        return mappings[table.name].select(
            lit(table.name).alias("table_name"),
            "old_key",
            "outcome",
            col(table.key).alias("new_key"),
            *extra_cols,
        )

    return union_by_name(
        [
            *run_concurrently(spark, merge_table, (CUSTOMERS, PRODUCTS)),
            merge_table(ORDERS),
        ]
    )


class _MergeIngestion(Ingestion):
    """An ingestion that journals each row with its new ids and its ``old_key``."""

    def __init__(self, database: ShopDatabase, table: Table, name: str):
        source = Table(name, (Field("old_key", ID), *table.fields))
        extra_schema = "outcome string" + (
            ", old_order_id bigint" if table is ORDERS else ""
        )
        super().__init__(database, source, table, name, extra_schema)

    def run(self, valid_rows: DataFrame, mappings: dict[str, DataFrame]) -> DataFrame:
        """Append the rows not yet merged, using the key ``mappings`` of their parent tables."""
        table = self._target
        existing = self._database.read(table)

        def assign_ids(df: DataFrame) -> DataFrame:
            matched = []
            if table is CUSTOMERS:
                df = materialize(_match_existing_customers(df, existing))
                matched.append(df.filter(isnotnull(table.key)))
                df = df.filter(isnull(table.key)).drop(table.key)
            added = number_rows(
                df, ["old_key"], table.key, get_next_id(existing, table.key)
            ).rows
            if table is ORDERS:
                added = _remap_foreign_keys(added, self.decisions(), existing, mappings)
            combined = union_by_name(
                [added.withColumn("outcome", lit("added")), *matched]
            )
            return Screening(combined.fillna({"outcome": "matched"})).rows

        self.admit(
            valid_rows.select(*table.columns).withColumnRenamed(table.key, "old_key"),
            assign_ids,
        )
        return self.decisions()

    def _additions(self, validated: DataFrame) -> DataFrame:
        return validated.filter(col("outcome") == "added")


def _match_existing_customers(customers: DataFrame, existing: DataFrame) -> DataFrame:
    """Add the lowest existing ``customer_id`` with the same normalized email, or null if none."""
    source, target = (
        df.withColumn("address", fold(col("email"))) for df in (customers, existing)
    )
    accounts_by_email = target.join(source, "address", "left_semi").groupBy("address")
    min_ids = accounts_by_email.agg(F.min("customer_id").alias("customer_id"))
    return source.join(min_ids, "address", "left").drop("address")


def _remap_foreign_keys(
    lines: DataFrame,
    already_merged: DataFrame,
    existing: DataFrame,
    mappings: dict[str, DataFrame],
) -> DataFrame:
    """Remap order, customer and product ids, reusing the order ids in ``already_merged``."""
    lines = lines.withColumnsRenamed({key: f"old_{key}" for key in _LINE_ID_COLUMNS})
    mapped = already_merged.select("old_order_id", "order_id").distinct()
    unmapped = (
        lines.select("old_order_id")
        .distinct()
        .join(mapped, "old_order_id", "left_anti")
    )
    next_id = get_next_id(existing, "order_id", FIRST_ORDER_ID)
    order_mapping = mapped.union(
        number_rows(unmapped, ["old_order_id"], "order_id", next_id).rows
    )
    id_lookups = {"order_id": order_mapping} | {
        key: mappings[parent].select(col("old_key").alias(f"old_{key}"), key)
        for key, parent in ORDERS.foreign_keys.items()
    }
    remapped = lines
    for key, lookup in id_lookups.items():
        remapped = lookup_join(remapped, lookup, f"old_{key}", keys_from=lines)
    return remapped
