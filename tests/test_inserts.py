"""Tests for constraint-checked inserts and for merging a second shop's data."""

import random
from decimal import Decimal

import pytest

from tests.support import (
    append_parquet_file,
    customer,
    make_order_line,
    make_input_dir,
    product,
    rows_of,
    stopping_after,
)
from tillwise.plans.loading.inserts import checked_insert, insert_rows
from tillwise.plans.loading.mergers import merge_second_shop
from tillwise.plans.loading.reloads import reset_schema
from tillwise.schema import CUSTOMERS, ORDERS, PRODUCTS
from tillwise.session import create_local_dataframe
from tillwise.sources.database import ShopDatabase
from tillwise.sources.tables import read_shop

EXISTING_ROWS = {
    "customers": [customer(1)],
    "products": [product(1)],
    "order_lines": [make_order_line(1, 1001)],
}


@pytest.fixture
def database(spark, tmp_path, output_dir):
    db = ShopDatabase(spark, output_dir).open()
    db.fill_unloaded(
        read_shop(spark, make_input_dir(tmp_path / "input", **EXISTING_ROWS))
    )
    return db


def insert_and_collect(database, table, rows, **options):
    numbered_rows = [(number, *row) for number, row in enumerate(rows)]
    input_df = create_local_dataframe(
        database.spark, numbered_rows * 2, f"number int, {table.struct.toDDL()}"
    )
    return [
        row[1:] for row in rows_of(insert_rows(database, table, input_df, **options))
    ]


def test_customer_batch_insert_matches_sequential_inserts(database):
    rng = random.Random(3)
    rows = [
        customer(
            rng.choice([None, *range(1, 16)]), email=f"{letter}{number}@example.com"
        )
        for letter, number in (
            (rng.choice("cCç"), rng.randrange(20)) for _ in range(60)
        )
    ]
    keys, emails, expected = {1}, {"1@example.com"}, []
    for key, _, _, email, *_ in rows:
        if key in keys or email[1:] in emails:
            expected.append(
                ("duplicate_key" if key in keys else "duplicate_email", None)
            )
        else:
            keys = keys | {key} - {None}
            emails = emails | {email[1:]}
            expected.append(("inserted", key))
    generated_keys = iter(range(max(keys) + 1, 100))
    expected = [
        (s, k or next(generated_keys)) if s == "inserted" else (s, k)
        for s, k in expected
    ]
    assert insert_and_collect(database, CUSTOMERS, rows) == expected
    inserted_rows = [
        (key, *row[1:]) for row, (_, key) in zip(rows, expected, strict=True) if key
    ]
    assert rows_of(database.read(CUSTOMERS)) == sorted([customer(1), *inserted_rows])


def test_preserves_explicit_keys_and_auto_increments_missing_keys(database):
    rows = [
        product(None),
        product(1),
        product(9, None),
        product(9, "x" * 101),
        product(9, ""),
    ]
    expected = [
        ("inserted", 10),
        ("duplicate_key", None),
        ("missing", None),
        ("too_long", None),
    ]
    for _ in range(2):
        assert insert_and_collect(database, PRODUCTS, rows) == [
            *expected,
            ("inserted", 9),
        ]
    assert rows_of(database.read(PRODUCTS)) == [product(1), product(9, ""), product(10)]
    rejected_df = database.spark.read.parquet(
        database.quarantine_folder("inserts_into_products")
    )
    assert rows_of(rejected_df.select("fault")) == [
        ("duplicate_key",),
        ("missing",),
        ("too_long",),
    ]


def test_rejected_line_does_not_reserve_its_key(database):
    rows = [
        make_order_line(2, 1, 7, 7),
        make_order_line(2, 1, 1, 7),
        make_order_line(2, 1),
        make_order_line(2, 1, 7),
    ]
    statuses = [status for status, _ in insert_and_collect(database, ORDERS, rows)]
    assert statuses == [
        "unknown_customer",
        "unknown_product",
        "inserted",
        "duplicate_key",
    ]


def test_atomic_insert_rejects_batch_until_all_rows_are_valid(database):
    rejected_results = insert_and_collect(
        database, PRODUCTS, [product(2), product(1)], all_or_nothing=True
    )
    assert rejected_results == [("batch_refused", None), ("duplicate_key", None)]
    assert rows_of(database.read(PRODUCTS)) == [product(1)]
    retry_results = insert_and_collect(
        database, PRODUCTS, [product(2), product(3)], all_or_nothing=True
    )
    assert retry_results == [("inserted", 2), ("inserted", 3)]


def test_schema_reset_restarts_id_sequence(spark, tmp_path, output_dir):
    data_dir = make_input_dir(
        tmp_path / "input", **EXISTING_ROWS, customer_signups=[customer(50)]
    )
    with stopping_after(ShopDatabase, "append"):
        checked_insert(spark, data_dir, output_dir=output_dir)
    assert checked_insert(spark, data_dir, output_dir=output_dir).first().row_key == 2
    assert ShopDatabase(spark, output_dir).read(CUSTOMERS).count() == 2
    reset_schema(spark, output_dir=output_dir)
    report_df = checked_insert(spark, data_dir, output_dir=output_dir)
    assert rows_of(report_df) == [("customers", 50, "inserted", 1)]


def test_shop_merge_is_idempotent_across_restart_and_second_export(
    spark, tmp_path, output_dir
):
    # Synthetic export with one invalid record.
    records = [
        (1, "customers.csv", "9,Bo,Park,bo@example.com,Peru,2023-01-01"),
        (2, "customers.csv", "5,Ada,Stone,Ç1@example.com,Kenya,2023-01-01"),
        (3, "products.csv", "1,Oak Tray,Kitchen,10"),
        (4, "orders.csv", "8,70,9,1,2,3.50,2024-06-01"),
        (5, "orders.csv", "7,80,5,1,-1,3,2024-06-01"),
        (6, "orders.csv", "6,80,1,1,1,3,2024-06-01"),
    ]
    data_dir = make_input_dir(tmp_path / "input", **EXISTING_ROWS, csv_records=records)
    with stopping_after(ShopDatabase, "append", calls=3):
        merge_second_shop(spark, data_dir, output_dir=output_dir)
    append_parquet_file(
        data_dir, "csv_records", [(7, "orders.csv", "2,70,9,1,1,10,2024-06-01")]
    )
    assert rows_of(merge_second_shop(spark, data_dir, output_dir=output_dir)) == [
        ("customers", 5, "matched", 1, None, None, None, None),
        ("customers", 9, "added", 2, None, None, None, None),
        ("orders", 2, "added", 4, 1002, 2, 2, Decimal(10)),
        ("orders", 7, "added", 2, 1003, 1, 2, Decimal(-3)),
        ("orders", 8, "added", 3, 1002, 2, 2, Decimal(7)),
        ("products", 1, "added", 2, None, None, None, None),
    ]
    shop = ShopDatabase(spark, output_dir).read_shop()
    new_customer = customer(2, "Bo", "Park", "bo@example.com", "Peru")
    assert rows_of(shop.customers) == [customer(1), new_customer]
    assert rows_of(shop.products) == [product(1), product(2)]
    merged_lines = [
        make_order_line(2, 1003, 1, 2, -1, "3"),
        make_order_line(3, 1002, 2, 2, 2, "3.5"),
        make_order_line(4, 1002, 2, 2),
    ]
    assert rows_of(shop.orders) == [make_order_line(1, 1001), *merged_lines]
    rejected_df = spark.read.parquet(
        f"{output_dir}/quarantine/second_shop_orders_records"
    )
    assert rows_of(rejected_df.select("record_no", "fault")) == [
        (6, "unknown_customer")
    ]
