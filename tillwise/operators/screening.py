"""Validate rows against a table's constraints before they are written.

Parquet tables do not enforce constraints. Rows go through a series of checks instead, and the
first failed check records its rejection reason in the row's ``fault`` column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tillwise.functions.text import fold
from tillwise.functions.validity import has_null, count_overlong_values
from tillwise.operators.joins import flag_matching_keys, flag_orphans, lookup_join
from tillwise.schema import Table
from tillwise.workspace import materialize


class Screening:
    """Chainable row validator. ``fault`` is null for rows that have passed every check so far.

    Some checks rescan the input, so start from a stored or materialized table.
    """

    def __init__(self, rows: DataFrame):
        self._source = rows
        null_fault = lit(None).cast("string")
        self.rows = (
            rows if "fault" in rows.columns else rows.withColumn("fault", null_fault)
        )

    def refuse(self, condition: Column, reason: str) -> "Screening":
        """Reject rows that match ``condition``."""
        self.rows = self.rows.withColumn(
            "fault", coalesce("fault", when(condition, reason))
        )
        return self

    def refuse_unfit(self, table: Table) -> "Screening":
        """Reject rows with a null as ``missing`` and those with overlong text as ``too_long``."""
        self.refuse(has_null(table), "missing")
        return self.refuse(count_overlong_values(table) > 0, "too_long")

    def refuse_repeats(
        self, value: Column, order_by: Column, reason: str
    ) -> "Screening":
        """Reject duplicates of ``value`` among valid rows, keeping the first by ``order_by``."""
        self.rows = self.rows.withColumn("_value", when(isnull("fault"), value))
        self._attach_shared_values(F.min(order_by))
        return self.refuse(order_by > col("_shared"), reason)._drop("_value", "_shared")

    def refuse_shared(self, value: Column, reason: str) -> "Screening":
        """Reject every row whose ``value`` is not unique, counting already rejected rows too."""
        self.rows = self.rows.withColumn("_value", value)
        self._attach_shared_values(lit(True))
        return self.refuse(col("_shared"), reason)._drop("_value", "_shared")

    def refuse_listed(
        self, value: Column, denylist: DataFrame, reason: str
    ) -> "Screening":
        """Reject rows whose ``value`` is in ``denylist``, a single column of distinct values."""
        with_value = self.rows.withColumn("_value", value)
        self.rows = flag_matching_keys(
            with_value, denylist.toDF("_value"), "_value", "_listed"
        )
        return self.refuse(col("_listed"), reason)._drop("_value", "_listed")

    def refuse_orphans(
        self, table: Table, parents: Mapping[str, DataFrame]
    ) -> "Screening":
        """Reject foreign key violations as ``unknown_customer`` or ``unknown_product``."""
        for key, parent in table.foreign_keys.items():
            self.rows = flag_orphans(
                self.rows, parents[parent], key, "_orphan", keys_from=self._source
            )
            self.refuse(col("_orphan"), f"unknown_{key.removesuffix('_id')}")._drop(
                "_orphan"
            )
        return self

    def settled(self, key_columns: Sequence[str]) -> DataFrame:
        """Return all rows with their ``fault``, in a form that is cheap to reread.

        Only the rejections are materialized. They are joined back to the source rows on
        ``key_columns``, which must uniquely identify a row.
        """
        rejections = materialize(
            filter_rejected(self.rows).select(*key_columns, "fault")
        )
        return self._source.drop("fault").join(rejections, list(key_columns), "left")

    def _attach_shared_values(self, agg_expr: Column) -> None:
        # Duplicates are rare, so this is usually a broadcast join that avoids shuffling the rows.
        duplicates = (
            self.rows.filter(isnotnull("_value"))
            .groupBy("_value")
            .agg(count("*").alias("holders"), agg_expr.alias("_shared"))
            .filter(col("holders") > 1)
            .drop("holders")
        )
        self.rows = lookup_join(self.rows, materialize(duplicates), "_value", "left")

    def _drop(self, *columns: str) -> "Screening":
        self.rows = self.rows.drop(*columns)
        return self


def filter_valid(rows: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``fault`` column."""
    return rows.filter(isnull("fault")).drop("fault")


def filter_rejected(rows: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return rows.filter(isnotnull("fault"))


def find_violations(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows that violate the constraints of ``table``, reporting each row once."""
    validator = Screening(rows).refuse_unfit(table)
    validator.refuse_shared(col(table.key), "duplicate_key")
    for name in table.unique_columns:
        validator.refuse_shared(fold(col(name)), f"duplicate_{name}")
    return filter_rejected(validator.refuse_orphans(table, parents).rows)
