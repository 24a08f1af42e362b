"""Constraint validation for new rows, with the semantics of sequential database inserts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, lit

from tillwise.functions.text import fold
from tillwise.operators.joins import (
    flag_matching_keys,
    lookup_join,
    union_by_name,
    find_existing_ids,
)
from tillwise.operators.ordering import number_rows
from tillwise.operators.screening import Screening
from tillwise.schema import ID, Table
from tillwise.workspace import materialize


def validate_inserts(
    incoming_df: DataFrame,
    table: Table,
    stored_tables: Mapping[str, DataFrame],
    order_col: str,
) -> DataFrame:
    """Check all constraints of ``table``, record violations in ``fault`` and assign missing keys.

    ``stored_tables`` holds the target table and its parents by name. ``incoming_df`` should be
    materialized and unique on ``order_col``, which defines the insert order. An existing fault is
    preserved. Otherwise the first applicable one is used: ``missing``, ``too_long``, ``key_taken``
    (conflicts with a stored row), ``key_repeated`` (conflicts with an earlier accepted row), the
    same two for each unique column, such as ``email_taken``, then ``unknown_customer`` or
    ``unknown_product``.

    Valid rows without a key get sequential keys, starting after the highest stored or accepted key.
    """
    unique_exprs = {name: fold(col(name)) for name in table.unique_columns}
    if table.key in incoming_df.columns:
        unique_exprs = {"key": col(table.key), **unique_exprs}
    else:
        incoming_df = incoming_df.withColumn(table.key, lit(None).cast(ID))
    field_checked_df = (
        Screening(incoming_df).refuse_unfit(Table(table.name, table.fields[1:])).rows
    )

    flagged_df = (
        Screening(field_checked_df.withColumnRenamed("fault", "_own"))
        .refuse_orphans(table, stored_tables)
        .rows
    )
    flagged_df = flagged_df.withColumnRenamed("fault", "_orphan").withColumnRenamed(
        "_own", "fault"
    )
    for name, value in unique_exprs.items():
        existing_values_df = materialize(
            _taken(stored_tables[table.name], incoming_df, table, name, value).toDF(
                f"_{name}"
            )
        )
        keyed_df = flagged_df.withColumn(f"_{name}", value)
        keys_df = incoming_df.select(value.alias(f"_{name}"))
        flagged_df = flag_matching_keys(
            keyed_df,
            existing_values_df,
            f"_{name}",
            f"_{name}_taken",
            keys_from=keys_df,
        )

    dedup_keys = [
        name for name in unique_exprs if (name, order_col) != ("key", table.key)
    ]
    if dedup_keys:
        flagged_df = materialize(flagged_df)
        already_exists = reduce(or_, (col(f"_{name}_taken") for name in unique_exprs))
        eligible_df = flagged_df.filter(
            isnull(coalesce("fault", "_orphan")) & ~already_exists
        )
        flagged_df = _resolve_unique_conflicts(
            flagged_df, eligible_df, [f"_{name}" for name in dedup_keys], order_col
        )

    screening = Screening(flagged_df)
    for name in unique_exprs:
        screening.refuse(col(f"_{name}_taken"), f"{name}_taken")
        if name in dedup_keys:
            screening.refuse(
                col(f"_{name}_holder") < col(order_col), f"{name}_repeated"
            )
    fault = coalesce("fault", "_orphan")
    validated_df = screening.rows.withColumn("fault", fault).select(
        *field_checked_df.columns
    )
    if order_col == table.key:
        return validated_df
    return _assign_surrogate_keys(
        materialize(validated_df), table.key, stored_tables[table.name], order_col
    )


def get_next_id(df: DataFrame, column: str, default: int = 1) -> int:
    """Return the maximum of ``column`` plus one, or ``default`` if it has no values."""
    (max_id,) = df.agg(F.max(column)).first()
    return default if max_id is None else max_id + 1


def _taken(
    stored_df: DataFrame, incoming_df: DataFrame, table: Table, name: str, value: Column
) -> DataFrame:
    """Return the distinct values of a small incoming batch that exist in the large stored table."""
    if name == "key":
        return find_existing_ids(stored_df, incoming_df, table.key).distinct()
    stored_values_df, incoming_values_df = (
        df.select(value.alias("value")) for df in (stored_df, incoming_df)
    )
    return stored_values_df.join(
        incoming_values_df.distinct(), "value", "left_semi"
    ).distinct()


def _resolve_unique_conflicts(
    df: DataFrame, eligible_df: DataFrame, unique_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``<column>_holder``: the ``order_col`` of the first eligible row accepted for each value.

    With multiple unique columns, a row rejected on one does not reserve its other values. Each
    iteration accepts the rows that come first on every column, drops the rows that conflict with
    them and retries the rest. The number of iterations equals the length of the longest chain of
    dependent conflicts, usually one.
    """

    def add_holder_columns(target_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        result_df = target_df
        for column in unique_cols:
            holders_df = candidates_df.groupBy(column).agg(
                F.min(order_col).alias(f"{column}_holder")
            )
            result_df = lookup_join(
                result_df, holders_df, column, "left", keys_from=target_df
            )
        return result_df

    def drop_conflicting_rows(
        target_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        earliest = least(order_col, *(f"{column}_holder" for column in unique_cols))
        earliest_df = add_holder_columns(target_df, candidates_df).filter(
            col(order_col) == earliest
        )
        return materialize(earliest_df.select(order_col, *unique_cols))

    if len(unique_cols) == 1:
        return add_holder_columns(df, eligible_df)
    pending_df = eligible_df.select(order_col, *unique_cols)
    accepted_dfs = [drop_conflicting_rows(pending_df, pending_df)]
    while True:
        pending_df = drop_conflicting_rows(
            pending_df.join(accepted_dfs[-1], order_col, "left_anti"), accepted_dfs[-1]
        )
        if pending_df.isEmpty():
            return add_holder_columns(df, union_by_name(accepted_dfs))
        accepted_dfs.append(drop_conflicting_rows(pending_df, pending_df))


def _assign_surrogate_keys(
    validated_df: DataFrame, key: str, stored_df: DataFrame, order_col: str
) -> DataFrame:
    needs_key = isnull("fault") & isnull(key)
    if validated_df.filter(needs_key).isEmpty():
        return validated_df
    used_keys_df = stored_df.select(key).union(
        validated_df.filter(isnull("fault")).select(key)
    )
    numbered = number_rows(
        validated_df.filter(needs_key).drop(key),
        [order_col],
        key,
        get_next_id(used_keys_df, key),
    )
    return union_by_name([validated_df.filter(~needs_key), numbered.rows])
