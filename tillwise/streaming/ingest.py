"""Streaming ingestion of the checkout feed into the orders table, with row-level validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillwise.operators.insertion import validate_inserts
from tillwise.operators.screening import Screening
from tillwise.schema import ORDER_LINE_FEED, ORDER_LINES, ORDERS
from tillwise.sources.database import ShopDatabase
from tillwise.sources.intake import Ingestion
from tillwise.sources.tables import Shop, read_shop, read_table
from tillwise.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob


def stream_ingest_order_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each valid feed line to the orders table exactly once and quarantine the rest.

    Returns every distinct line with its ``status``: ``appended``, or the first of ``missing``,
    ``already_stored``, ``unknown_customer`` and ``unknown_product`` that applies.
    """
    target_db = ShopDatabase(spark, output_dir, database).open()
    target_db.start_from(ORDERS, read_table(spark, data_dir, ORDER_LINES))
    ingestion = Ingestion(target_db, ORDER_LINE_FEED, ORDERS, "order_line_stream")

    def validate_batch(lines_df: DataFrame) -> DataFrame:
        # Reload on every batch so a long-running stream picks up new customers and products.
        parent_tables = read_shop(spark, data_dir)
        current_shop = Shop.of(
            parent_tables.customers, parent_tables.products, target_db.read(ORDERS)
        )
        schema_checked_df = Screening(lines_df).refuse_unfit(ORDER_LINE_FEED).rows
        validated_df = validate_inserts(
            schema_checked_df, ORDERS, current_shop, ORDERS.key
        )
        return validated_df.replace("key_taken", "already_stored", "fault")

    # A reload drops the appended rows, so each generation has its own checkpoint and reprocesses
    # all files.
    job_name = f"ingest_order_lines/generation={ingestion.generation}"
    job = StreamJob(spark, target_db.folder, job_name, pace)
    job.run(
        job.read(data_dir, ORDER_LINE_FEED),
        lambda batch_df: ingestion.admit(batch_df, validate_batch),
    )
    status = coalesce("fault", lit("appended")).alias("status")
    return ingestion.decisions().select(*ORDERS.columns, status)
