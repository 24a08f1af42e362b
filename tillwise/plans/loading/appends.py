"""Incrementally load new order lines and customers into the database.

If its target table is empty, a job first seeds it from the input directory. Reruns with the same
``output_dir`` process only the rows not seen since the table was last reloaded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from tillwise.functions.dates import utc_date
from tillwise.functions.validity import has_null
from tillwise.operators.insertion import validate_inserts
from tillwise.operators.joins import flag_matching_keys, lookup_join, find_existing_ids
from tillwise.operators.screening import Screening, filter_rejected
from tillwise.schema import CUSTOMER_SIGNUPS, CUSTOMERS, ORDER_LINE_FEED, ORDERS
from tillwise.sources.database import ShopDatabase
from tillwise.sources.intake import Ingestion
from tillwise.sources.tables import Shop, read_shop, read_table
from tillwise.workspace import materialize

_BATCH_FLAGS_SCHEMA = (
    "batch_date date, has_null boolean, is_stored boolean, is_orphan boolean"
)


def validate_daily_batches(
    lines: DataFrame, shop: Shop, prior_decisions: DataFrame
) -> DataFrame:
    """Flag invalid lines and reject each UTC day that contains one or was previously rejected."""
    validated = Screening(lines).refuse_orphans(ORDERS, shop).rows
    flagged = validated.withColumns(
        {
            "batch_date": utc_date("sent_at"),
            "has_null": has_null(ORDER_LINE_FEED),
            "is_orphan": isnotnull("fault"),
        }
    )
    existing_ids = materialize(find_existing_ids(shop.orders, lines, ORDERS.key))
    flagged = materialize(
        flag_matching_keys(
            flagged, existing_ids, ORDERS.key, "is_stored", keys_from=lines
        )
    )
    rejected_batches = (
        flagged.filter(col("has_null") | col("is_stored") | col("is_orphan"))
        .select("batch_date", lit("batch_refused").alias("fault"))
        .union(filter_rejected(prior_decisions).select("batch_date", "fault"))
        .distinct()
    )
    return lookup_join(
        flagged.drop("fault"), materialize(rejected_batches), "batch_date", "left"
    )


def append_daily_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Append the feed to the orders table in all-or-nothing daily batches.

    Any null, existing id, or unknown customer or product quarantines the whole batch. Batches are
    independent, so all are validated in one pass. Returns one row per day with its error counts
    and the table's row count after that batch.

    A batch may arrive over several runs. Once rejected, it stays rejected. If an invalid line
    arrives after its batch was accepted, the stored lines are kept, the new ones are all rejected,
    and the batch is no longer reported as ``accepted``.
    """
    shop = read_shop(spark, data_dir)
    target = ShopDatabase(spark, output_dir, database).open()
    target.start_from(ORDERS, shop.orders)
    ingestion = Ingestion(
        target, ORDER_LINE_FEED, ORDERS, "daily_batches", _BATCH_FLAGS_SCHEMA
    )
    ingestion.admit(
        read_table(spark, data_dir, ORDER_LINE_FEED),
        lambda lines: validate_daily_batches(
            lines,
            Shop.of(shop.customers, shop.products, target.read(ORDERS)),
            ingestion.decisions(),
        ),
    )

    batches = (
        ingestion.decisions()
        .groupBy("batch_date")
        .agg(
            count("*").alias("batch_rows"),
            count_if("has_null").alias("null_rows"),
            count_if("is_stored").alias("stored_key_rows"),
            count_if("is_orphan").alias("orphan_rows"),
            bool_and(isnull("fault")).alias("accepted"),
            count_if(isnull("fault")).alias("added"),
        )
    )
    following_window = Window.orderBy("batch_date").rowsBetween(
        1, Window.unboundedFollowing
    )
    table_rows = lit(target.read(ORDERS).count()) - zeroifnull(
        F.sum("added").over(following_window)
    )
    return batches.withColumn("table_rows", table_rows).drop("added")


def register_signups(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Insert signups into the customers table, with sequential ids after the current maximum.

    Returns each signup's ``status``: ``added``, or the first of ``missing``, ``too_long``,
    ``email_taken`` (by a customer) and ``email_repeated`` (by an earlier signup) that applies.
    """
    target = ShopDatabase(spark, output_dir, database).open()
    target.start_from(CUSTOMERS, read_table(spark, data_dir, CUSTOMERS))
    ingestion = Ingestion(
        target, CUSTOMER_SIGNUPS, CUSTOMERS, "signups", "customer_id bigint"
    )
    ingestion.admit(
        read_table(spark, data_dir, CUSTOMER_SIGNUPS),
        lambda signups: validate_inserts(
            signups, CUSTOMERS, target.read_shop(), "signup_id"
        ),
    )
    status = coalesce("fault", lit("added")).alias("status")
    return ingestion.decisions().select("signup_id", "email", status, "customer_id")
