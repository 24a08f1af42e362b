"""SCD Type 2 history of the catalog: each product's versions and their validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, struct

from tillwise.operators.groups import first_per_group
from tillwise.operators.joins import lookup_join, union_by_name, find_existing_ids
from tillwise.operators.ordering import number_rows, number_within_groups
from tillwise.operators.screening import Screening, filter_valid, filter_rejected
from tillwise.schema import PRODUCT_UPDATES, PRODUCTS
from tillwise.sources.loads import KeyedTable, CompactedLog, LoadLog
from tillwise.sources.tables import read_table
from tillwise.workspace import materialize, resolve_output_folder

_TRACKED_COLUMNS = PRODUCTS.columns[1:]
_VERSIONS_SCHEMA = """
    product_id bigint, version_no int, product_name string, category string,
    unit_price decimal(10,2), update_id bigint, valid_from timestamp, valid_to timestamp,
    is_current boolean
"""


def build_version_history(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from all of each product's updates and at most one undated row.

    Timestamp ties resolve to the highest update ID, and no-op updates do not create a version.
    Adjacent records are matched with a self-join on row number instead of a per-product window,
    so a frequently updated product is spread across tasks and does not cause skew.
    """
    deduped = first_per_group(
        records, ["product_id", "changed_at"], [desc("update_id")]
    )
    timeline = number_rows(deduped, ["product_id", "changed_at"], "place").rows
    state = struct("product_id", *_TRACKED_COLUMNS)
    previous = timeline.select((col("place") + 1).alias("place"), state.alias("state"))
    changes = timeline.withColumn("state", state).join(
        previous, ["place", "state"], "left_anti"
    )
    changes = materialize(changes.drop("place", "state"))

    versions = number_within_groups(changes, "product_id", ["changed_at"], "place")
    versions = versions.withColumnRenamed("changed_at", "valid_from")
    end_times = versions.select(
        "product_id",
        (col("place") - 1).alias("place"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["product_id", "place"], "left").withColumns(
        {"version_no": col("place") + 1, "is_current": isnull("valid_to")}
    )


def product_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update and return the stored SCD Type 2 history of product name, category and price.

    A product's first version is its catalog row as first ingested, with a null ``valid_from``.
    Later runs recompute only products with new updates, so a backdated update splits or merges
    versions as if it had arrived in order. Updates with nulls or overlong strings are
    quarantined.
    """
    output_root = resolve_output_folder(spark, output_dir)
    validated_schema = f"{PRODUCT_UPDATES.struct.toDDL()}, fault string"
    table_path = f"{output_root}/tables/product_versions"
    history = KeyedTable(
        spark, f"{table_path}/result", _VERSIONS_SCHEMA, [PRODUCTS.key]
    )
    ledger = CompactedLog(spark, f"{table_path}/ledger", validated_schema)
    quarantine = LoadLog(
        spark, f"{output_root}/quarantine/product_versions", validated_schema
    )

    # The history is written last, so an interrupted load is retried with the same load ID.
    load_id = history.next_load()
    ledger.fold(load_id)
    processed = ledger.read_before(load_id)
    products = read_table(spark, data_dir, PRODUCTS)
    updates = read_table(spark, data_dir, PRODUCT_UPDATES)
    if load_id > 0:
        products = products.join(
            processed.filter(isnull("update_id")), "product_id", "left_anti"
        )
        updates = updates.join(
            find_existing_ids(processed, updates, "update_id"), "update_id", "left_anti"
        )
    validated = Screening(updates.distinct()).refuse_unfit(PRODUCT_UPDATES).rows
    batch = ledger.write(load_id, union_by_name([validated, products]))
    quarantine.write(load_id, filter_rejected(batch))

    if load_id == 0:
        history.replace(load_id, build_version_history(filter_valid(batch)))
    else:
        affected_ids = filter_valid(batch).select("product_id").distinct()
        existing = lookup_join(
            filter_valid(processed), affected_ids, "product_id", "left_semi"
        )
        history.upsert(
            load_id,
            build_version_history(union_by_name([existing, filter_valid(batch)])),
        )
    return history.read()
