"""Test helpers for building input directories and comparing results."""

import inspect
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise import schema
from tillwise.jobs import load_reference_sql

INPUT_TABLES = {
    table.name: table
    for table in (
        schema.CUSTOMERS,
        schema.PRODUCTS,
        schema.ORDER_LINES,
        schema.ORDER_LINE_FEED,
        schema.CUSTOMER_SIGNUPS,
        schema.PRODUCT_UPDATES,
        schema.CSV_RECORDS,
        schema.DUMP_STATEMENTS,
        schema.CATALOG_WORDS,
    )
}

# Spark settings that force small tables through the code paths used for large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# End dates of the order history and the checkout feed in the sample datasets.
AS_OF_DATE = date(2024, 6, 30)
FEED_END_DATE = date(2024, 8, 31)

_JOB_DATE_OVERRIDES = {
    "churn_prediction": {"cutoff": date(2024, 3, 1)},
    "customer_value_prediction": {"cutoff": date(2024, 3, 1)},
    "product_recommendations": {"cutoff": date(2024, 4, 30)},
    "revenue_forecast": {"cutoff": date(2024, 5, 31)},
    "segment_change_export": {"history_as_of": AS_OF_DATE, "as_of": FEED_END_DATE},
    "stream_rfm_segments": {"as_of": FEED_END_DATE},
}


class Stopped(Exception):
    """Raised to simulate an application crash in the middle of a job."""


def bind_test_dates(job):
    """Bind ``job`` to the sample dataset dates used by its reference SQL instead of today's date."""
    default_dates = (
        {"as_of": AS_OF_DATE} if "as_of" in inspect.signature(job).parameters else {}
    )
    return partial(job, **_JOB_DATE_OVERRIDES.get(job.__name__, default_dates))


def customer(
    customer_id, first_name="Ada", last_name="Stone", email=None, country="Kenya"
):
    email = email or f"c{customer_id}@example.com"
    return customer_id, first_name, last_name, email, country, date(2023, 1, 1)


def product(product_id, name="Oak Tray", category="Kitchen", price="10.00"):
    return product_id, name, category, Decimal(price)


def make_order_line(
    item_id,
    order_id,
    customer_id=1,
    product_id=1,
    quantity=1,
    price="10",
    day="2024-06-01",
):
    order_date = date.fromisoformat(day)
    return (
        item_id,
        order_id,
        customer_id,
        product_id,
        quantity,
        Decimal(price),
        order_date,
    )


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def append_parquet_file(data_dir, name, rows):
    """Add one Parquet file with ``rows`` to an input table, and return its path."""
    table = INPUT_TABLES[name]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.struct))
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(arrow_table, table_dir / ".new")
    return (table_dir / ".new").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def make_input_dir(folder, **tables):
    """Create an input directory with the given rows, leaving all other tables empty."""
    for name in INPUT_TABLES:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def tuples(table):
    """Return DataFrame or Arrow table rows as tuples, in order, with naive UTC timestamps."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def rows_of(table):
    """Return the rows of a table or list, sorted nulls last, for order-insensitive comparison."""
    rows = table if isinstance(table, list) else tuples(table)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def query(data_dir, sql):
    """Run DuckDB SQL over an input directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(job, result, data_dir):
    """Assert that ``result`` matches the job's reference SQL, and return its rows.

    Row order is checked only if the SQL has a top-level ORDER BY.
    """
    sql = load_reference_sql(job)
    expected = query(data_dir, sql)
    assert result.columns == expected.column_names
    result = result.toArrow()
    assert list(map(_kind, result.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    collect_rows = tuples if "\nORDER BY" in sql else rows_of
    actual_rows = collect_rows(result)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        )
    return actual_rows


def _kind(arrow_type):
    """Normalize an Arrow type to ignore width and precision, which differ in Spark and DuckDB."""
    if pa.types.is_integer(arrow_type) or pa.types.is_decimal(arrow_type):
        return f"{getattr(arrow_type, 'scale', 0)} decimals"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def assert_matches_distribution(values, weights):
    """Assert that each value's count is within about six standard deviations of its expectation."""
    counts = Counter(values)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        expected = counts.total() * weight / sum(weights.values())
        assert abs(counts[value] - expected) <= 6 * math.sqrt(expected) + 6, value


def read_part_files(folder):
    """Read and concatenate the part files of a Spark text or CSV output in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_after(owner, method, calls=1):
    """Inject a crash after ``owner.method`` has run ``calls`` times and expect the block to raise."""
    original_method = getattr(owner, method)
    results = []

    def call_and_maybe_crash(*args, **kwargs):
        results.append(original_method(*args, **kwargs))
        if len(results) >= calls:
            raise Stopped("stopped on purpose")
        return results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, call_and_maybe_crash)
        yield
