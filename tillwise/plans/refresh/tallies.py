"""Persisted order line aggregates, updated incrementally with each load."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from tillwise.functions.dates import month_key
from tillwise.functions.money import money_sum, revenue
from tillwise.operators.joins import (
    lookup_join,
    union_by_name,
    find_existing_ids,
    filter_to_key_range,
)
from tillwise.schema import ORDERS, Table
from tillwise.sources.loads import KeyedTable, CompactedLog


class IncrementalAggregate(ABC):
    """A persisted aggregate that counts each order line exactly once, even if late or redelivered.

    A watermark would drop late lines, so each load is deduplicated against a persisted ledger of
    processed lines. The result is written last and commits the load. An interrupted load is
    retried with the same load ID, which overwrites its partial output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lines: Table,
        schema: str,
        key: Sequence[str],
    ):
        self.result = KeyedTable(spark, f"{folder}/result", schema, key)
        self._ledger = CompactedLog(spark, f"{folder}/ledger", lines.struct.toDDL())

    def merge(self, lines: DataFrame) -> DataFrame:
        """Merge unprocessed lines that contain no nulls and return the changed result rows."""
        load_id = self.result.next_load()
        self._ledger.fold(load_id)
        prior_lines = self._ledger.read_before(load_id)
        pending = lines.dropna().distinct()
        if load_id > 0:
            pending = pending.join(
                find_existing_ids(prior_lines, lines, ORDERS.key),
                ORDERS.key,
                "left_anti",
            )
        batch = self._ledger.write(load_id, pending)
        return self.result.upsert(
            load_id, self._changed_rows(load_id, batch, prior_lines)
        )

    @abstractmethod
    def _changed_rows(
        self, load_id: int, batch: DataFrame, prior_lines: DataFrame
    ) -> DataFrame:
        """Return the updated result rows for every key affected by the new lines in ``batch``."""


def get_prior_order_starts(
    batch: DataFrame, prior_lines: DataFrame, key: Column | str
) -> DataFrame:
    """Return the earliest prior date (``opened``) per ``key`` for each order in ``batch``."""
    in_range = filter_to_key_range(prior_lines, batch, "order_id")
    matched = lookup_join(
        in_range, batch.select("order_id").distinct(), "order_id", "left_semi"
    )
    return matched.groupBy(key, "order_id").agg(F.min("order_date").alias("opened"))


class OrderTally(IncrementalAggregate):
    """Distinct order count, revenue and last order date, grouped by a single key.

    ``new_lines`` counts the lines merged after the initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        key_type: str,
        key_expr: Column,
    ):
        schema = f"""
            {key} {key_type}, last_order_date date, orders bigint, amount decimal(31,2),
            new_lines bigint
        """
        super().__init__(spark, folder, ORDERS, schema, [key])
        self._key, self._value = key, key_expr.alias(key)

    @classmethod
    def per_customer(cls, spark: SparkSession, folder: str) -> "OrderTally":
        return cls(spark, folder, "customer_id", "bigint", col("customer_id"))

    @classmethod
    def per_month(cls, spark: SparkSession, folder: str) -> "OrderTally":
        return cls(spark, folder, "order_month", "string", month_key("order_date"))

    def start_from(self, history: DataFrame) -> None:
        """Seed the aggregate with historical order lines as load 0, unless already initialized."""
        if self.result.next_load() > 0:
            return
        # Later loads only look up existing lines and orders, so null out the unused columns.
        null_columns = dict.fromkeys(
            ["product_id", "quantity", "unit_price_at_order"], lit(None)
        )
        self._ledger.write(0, history.withColumns(null_columns))
        totals = history.groupBy(self._value).agg(
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_id").alias("orders"),
            revenue().alias("amount"),
            lit(0).alias("new_lines"),
        )
        self.result.replace(0, totals)

    def of_history(self) -> DataFrame:
        """Return the result as of the initial load written by :meth:`start_from`."""
        return self.result.read(before=1)

    def _changed_rows(
        self, load_id: int, batch: DataFrame, prior_lines: DataFrame
    ) -> DataFrame:
        deltas = (
            batch.groupBy(self._value, "order_id")
            .agg(
                F.max("order_date").alias("last_order_date"),
                revenue().alias("amount"),
                count("*").alias("new_lines"),
            )
            .join(
                get_prior_order_starts(batch, prior_lines, self._value),
                [self._key, "order_id"],
                "left",
            )
            .withColumn("orders", isnull("opened").cast("bigint"))
        )
        existing_totals = self.result.read(only=batch.select(self._value).distinct())
        return (
            union_by_name([existing_totals, deltas])
            .groupBy(self._key)
            .agg(
                F.max("last_order_date").alias("last_order_date"),
                F.sum("orders").alias("orders"),
                money_sum("amount").alias("amount"),
                F.sum("new_lines").alias("new_lines"),
            )
        )


def to_order_summaries(customer_totals: DataFrame) -> DataFrame:
    """Rename per-customer aggregate columns to match the schema of the retention jobs."""
    return customer_totals.withColumnsRenamed(
        {"orders": "order_frequency", "amount": "total_monetary_value"}
    )


def to_monthly_totals(monthly_totals: DataFrame) -> DataFrame:
    """Rename per-month aggregate columns to match the monthly trend schema."""
    return monthly_totals.withColumnsRenamed(
        {"orders": "total_orders", "amount": "total_revenue"}
    )
