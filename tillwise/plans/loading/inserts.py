"""Insert rows into any database table, enforcing all of its declared constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_replace, when

from tillwise.operators.insertion import validate_inserts
from tillwise.operators.joins import union_by_name
from tillwise.operators.screening import Screening, filter_rejected
from tillwise.schema import (
    CUSTOMER_SIGNUPS,
    CUSTOMERS,
    ID,
    ORDER_LINE_FEED,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
    Field,
    Table,
)
from tillwise.sources.database import ShopDatabase
from tillwise.sources.intake import Ingestion
from tillwise.sources.tables import read_shop, read_table
from tillwise.workspace import materialize

_SOURCES = {
    CUSTOMERS: CUSTOMER_SIGNUPS,
    PRODUCTS: PRODUCT_UPDATES,
    ORDERS: ORDER_LINE_FEED,
}


class _InsertRejectedError(Exception):
    """Raised to abort an all-or-nothing insert before any row is written to the journal."""

    def __init__(self, rows: DataFrame):
        self.rows = rows


def insert_rows(
    database: ShopDatabase,
    table: Table,
    rows: DataFrame,
    *,
    source_name: str = "inserts",
    all_or_nothing: bool = False,
) -> DataFrame:
    """Append the ``rows`` that satisfy the constraints of ``table``, and quarantine the rest.

    The first column of ``rows`` is an id used for ordering and deduplication. Ids already
    processed under this ``source_name`` are skipped until the table is reloaded or reset. The
    other columns are matched by name; a missing or null primary key is generated.

    With ``all_or_nothing``, any invalid row leaves the table unchanged. The valid rows are then
    marked ``batch_refused``, and the whole batch can be resubmitted once corrected.

    Returns ``source_id``, ``status`` and ``row_key`` for all rows received from the source.
    """
    table, source_id = database.declaration(table), rows.columns[0]
    input_fields = [field for field in table.fields if field.name in rows.columns[1:]]
    source = Table(source_name, (Field(source_id, ID), *input_fields))
    name = f"{source_name}_into_{table.name}"
    extra_schema = "" if table.key in source.columns else f"{table.key} bigint"
    ingestion = Ingestion(database, source, table, name, extra_schema)

    def validate_batch(new_rows: DataFrame) -> DataFrame:
        id_checked = Screening(new_rows).refuse(isnull(source_id), "missing").rows
        validated = validate_inserts(id_checked, table, database.read_shop(), source_id)
        status = regexp_replace("fault", "(.+)_(?:taken|repeated)$", "duplicate_$1")
        validated = validated.withColumn("fault", status)
        if all_or_nothing and not filter_rejected(validated).isEmpty():
            raise _InsertRejectedError(
                materialize(validated.fillna({"fault": "batch_refused"}))
            )
        return validated

    rejected_batches = []
    try:
        ingestion.admit(rows.select(*source.columns).to(source.struct), validate_batch)
    except _InsertRejectedError as exc:
        database.quarantine(f"{name}_last_refused_batch", exc.rows)
        rejected_batches.append(exc.rows)
    return union_by_name([ingestion.decisions(), *rejected_batches]).select(
        col(source_id).alias("source_id"),
        coalesce("fault", lit("inserted")).alias("status"),
        when(isnull("fault"), col(table.key)).alias("row_key"),
    )


def checked_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Insert the signups, product updates and order line feed, and return each row's status.

    A row's ``status`` is ``inserted``, or the first of ``missing``, ``too_long``,
    ``duplicate_key``, ``duplicate_email``, ``unknown_customer`` and ``unknown_product`` that
    applies. Tables that have never been loaded are first seeded from ``data_dir``.
    """
    target = ShopDatabase(spark, output_dir, database).open()
    target.fill_unloaded(read_shop(spark, data_dir))
    return union_by_name(
        insert_rows(
            target,
            table,
            read_table(spark, data_dir, source),
            source_name=source.name,
            all_or_nothing=all_or_nothing,
        ).select(lit(table.name).alias("table_name"), "*")
        for table, source in _SOURCES.items()
    )
