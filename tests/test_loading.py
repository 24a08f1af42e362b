"""Tests for the database and quarantine output of the loading jobs, including crash recovery."""

from datetime import date
from decimal import Decimal

import pytest

from tests import awkward
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    customer,
    bind_test_dates,
    parse_utc_timestamp,
    make_order_line,
    make_input_dir,
    product,
    rows_of,
    stopping_after,
    read_part_files,
)
from tillwise.plans.loading import csv_import
from tillwise.plans.loading.appends import append_daily_batches, register_signups
from tillwise.plans.loading.dump_import import full_analysis_run, sql_dump_load
from tillwise.plans.loading.reloads import reset_schema, truncate_reload
from tillwise.schema import CUSTOMERS, ORDERS, PRODUCTS, SHOP_TABLES
from tillwise.session import create_local_dataframe
from tillwise.sources.database import ShopDatabase
from tillwise.sources.loads import LoadLog

SINGLE_ROW_TABLES = {
    "customers": [customer(1)],
    "products": [product(1)],
    "order_lines": [make_order_line(1, 1001)],
}


def stored(spark, output_dir, table):
    return rows_of(ShopDatabase(spark, output_dir).open().read(table))


def read_quarantined_rows(spark, output_dir, name, *columns):
    return rows_of(
        spark.read.parquet(f"{output_dir}/quarantine/{name}").select(*columns)
    )


def test_schema_reset_empties_tables_and_records_constraints(
    spark, small_dir, output_dir
):
    assert {
        row.rows_before for row in reset_schema(spark, output_dir=output_dir).collect()
    } == {0}
    truncate_reload(spark, small_dir, output_dir=output_dir)
    customer_count = len(stored(spark, output_dir, CUSTOMERS))

    columns = rows_of(reset_schema(spark, output_dir=output_dir))
    assert len(columns) == 17
    assert (
        customer_count > 0
        and ("customers", 4, "email", "string", 100, True, "unique", customer_count, 0)
        in columns
    )
    for table in SHOP_TABLES:
        assert stored(spark, output_dir, table) == []
        assert ShopDatabase(spark, output_dir).declaration(table) == table


def test_new_catalog_database_reads_existing_files(spark, tmp_path, output_dir):
    truncate_reload(
        spark, make_input_dir(tmp_path, **SINGLE_ROW_TABLES), output_dir=output_dir
    )
    reopened = ShopDatabase(spark, output_dir, "reopened").open()
    assert rows_of(reopened.read(PRODUCTS)) == [product(1)]


def test_schema_reset_rejects_database_at_different_location(spark, tmp_path):
    ShopDatabase(spark, str(tmp_path / "first place"), "occupied").open()
    with pytest.raises(ValueError, match="elsewhere"):
        reset_schema(spark, output_dir=str(tmp_path / "second"), database="occupied")


def test_reloading_database_from_itself_fails_without_data_loss(
    spark, tmp_path, output_dir
):
    truncate_reload(
        spark, make_input_dir(tmp_path, **SINGLE_ROW_TABLES), output_dir=output_dir
    )
    with pytest.raises(Exception, match="UNSUPPORTED_OVERWRITE"):
        truncate_reload(spark, f"{output_dir}/database", output_dir=output_dir)
    assert [stored(spark, output_dir, t) for t in SHOP_TABLES] == list(
        SINGLE_ROW_TABLES.values()
    )


def test_reload_with_invalid_rows_leaves_all_tables_unchanged(
    spark, tmp_path, output_dir
):
    truncate_reload(
        spark,
        make_input_dir(tmp_path / "good", **SINGLE_ROW_TABLES),
        output_dir=output_dir,
    )
    invalid_dir = make_input_dir(
        tmp_path / "bad",
        customers=[customer(1), customer(2, None, email="Ç1@example.com"), customer(3)],
        products=[product(5), product(5), product(6, "x" * 101), product(7, "x" * 100)],
        order_lines=[
            make_order_line(1, 1, 3, 5),
            make_order_line(2, 1, 99, 99),
            make_order_line(3, 1, None, 7),
        ],
    )
    report = truncate_reload(spark, invalid_dir, output_dir=output_dir)
    assert rows_of(
        report.select("table_name", "source_rows", "bad_rows", "stored_rows")
    ) == [
        ("customers", 3, 2, 1),
        ("orders", 3, 2, 1),
        ("products", 4, 3, 1),
    ]


def test_invalid_order_line_with_duplicate_product_is_counted_once(spark, tmp_path):
    invalid_dir = make_input_dir(
        tmp_path,
        products=[product(1)] * 2,
        order_lines=[make_order_line(1, 1001, 99, 1)],
    )
    assert (
        truncate_reload(spark, invalid_dir)
        .filter("table_name = 'orders'")
        .first()
        .bad_rows
        == 1
    )


def test_reload_after_crash_leaves_no_stale_rows(
    spark, tmp_path, small_dir, output_dir
):
    truncate_reload(spark, small_dir, output_dir=output_dir)
    data_dir = make_input_dir(tmp_path / "input", **SINGLE_ROW_TABLES)
    with stopping_after(ShopDatabase, "replace"):
        truncate_reload(spark, data_dir, output_dir=output_dir)
    truncate_reload(spark, data_dir, output_dir=output_dir)
    assert [stored(spark, output_dir, t) for t in SHOP_TABLES] == list(
        SINGLE_ROW_TABLES.values()
    )


@pytest.mark.parametrize("table", SHOP_TABLES, ids=lambda table: table.name)
def test_csv_import_loads_valid_and_quarantines_invalid_records(
    spark, awkward_dir, output_dir, table
):
    job = getattr(csv_import, f"csv_import_{table.name}")
    job(spark, awkward_dir, output_dir=output_dir)
    report = rows_of(job(spark, awkward_dir, output_dir=output_dir))
    expected = [
        (text, status) for text, status in awkward.CSV_RECORDS[table.name] if status
    ]
    assert [row[1] for row in report] == [status for _, status in expected]
    assert stored(spark, output_dir, table) == sorted(
        r[2:] for r in report if r[1] == "loaded"
    )
    assert read_quarantined_rows(
        spark, output_dir, f"csv_{table.name}", "record_text", "fault"
    ) == sorted(record for record in expected if record[1] != "loaded")


def test_dump_load_rejects_entire_invalid_statements(spark, awkward_dir, output_dir):
    sql_dump_load(spark, awkward_dir, output_dir=output_dir)
    assert stored(spark, output_dir, CUSTOMERS) == [
        customer(1, "O'Neil", "a\\", "same@example.com", "'),(;"),
        customer(2, "", "NULL", "same@example.com", "two\nlines"),
    ]
    assert stored(spark, output_dir, PRODUCTS) == [
        product(1, "Tray", "Kitchen", "9.90"),
        product(2, "Peg", "Outdoor", "-1"),
    ]
    assert [row[0] for row in stored(spark, output_dir, ORDERS)] == [1, 3]
    rejection_reasons = read_quarantined_rows(
        spark, output_dir, "dump_products_statements", "fault"
    )
    assert rejection_reasons == [("bad_value",)] * 2 + [("malformed",)] * 3
    assert read_quarantined_rows(
        spark, output_dir, "dump_orders_rows", "order_item_id", "fault"
    ) == [
        (2, "duplicate_key"),
        (2, "unknown_customer"),
        (4, "unknown_product"),
    ]


def test_full_analysis_run_recovers_after_crash(spark, awkward_dir, output_dir):
    with stopping_after(ShopDatabase, "replace", calls=2):
        bind_test_dates(full_analysis_run)(spark, awkward_dir, output_dir=output_dir)
    assert rows_of(
        bind_test_dates(full_analysis_run)(spark, awkward_dir, output_dir=output_dir)
    ) == [
        ("monthly", "2024-01", None, 1, Decimal(7)),
        ("monthly", "2024-06", None, 1, Decimal(-1)),
        ("products", "1", "Tray", 2, Decimal(7)),
        ("products", "2", "Peg", -1, Decimal(-1)),
        ("segments", "1", "Churned", 1, Decimal(7)),
        ("segments", "2", "New / Low Engagement", 1, Decimal(-1)),
    ]
    assert read_part_files(f"{output_dir}/reports/top_products").splitlines() == [
        "product_id,product_name,category,units_sold,total_revenue",
        "1,Tray,Kitchen,2,7.00",
        "2,Peg,Outdoor,-1,-1.00",
    ]


@pytest.mark.parametrize(
    ("owner", "step"), [(LoadLog, "write"), (ShopDatabase, "append")]
)
def test_batches_are_appended_exactly_once_after_crash(
    spark, tmp_path, output_dir, owner, step
):
    feed = [
        *[(*make_order_line(2, 1002), parse_utc_timestamp("2024-07-01 23:59"))] * 2,
        (*make_order_line(3, 1003), parse_utc_timestamp("2024-07-02")),
        (
            *make_order_line(4, 1003, product_id=99),
            parse_utc_timestamp("2024-07-02 12:00"),
        ),
        (*make_order_line(5, 1004), parse_utc_timestamp("2024-07-03")),
    ]
    data_dir = make_input_dir(
        tmp_path / "input", **SINGLE_ROW_TABLES, order_line_feed=feed
    )
    with stopping_after(owner, step):
        append_daily_batches(spark, data_dir, output_dir=output_dir)
    report = append_daily_batches(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(append_daily_batches, report, data_dir)
    assert stored(spark, output_dir, ORDERS) == [
        make_order_line(1, 1001),
        make_order_line(2, 1002),
        make_order_line(5, 1004),
    ]
    quarantined = read_quarantined_rows(
        spark, output_dir, "daily_batches", "order_item_id", "batch_date"
    )
    assert quarantined == [(3, date(2024, 7, 2)), (4, date(2024, 7, 2))]


def test_append_ignores_uncommitted_task_files(spark, output_dir):
    database = ShopDatabase(spark, output_dir).open()
    products_df = create_local_dataframe(spark, [product(1)], PRODUCTS.struct)
    products_df.write.parquet(
        f"{output_dir}/database/products.parquet/_temporary/0/task_1_0001_m_000000"
    )
    database.append(PRODUCTS, products_df.select(*reversed(products_df.columns)))
    assert rows_of(database.read(PRODUCTS)) == [product(1)]


def test_new_signups_get_sequential_ids_and_preserve_existing_ids(
    spark, tmp_path, output_dir
):
    signups = [customer(20, email="b@x.test"), customer(10, email="a@x.test")]
    data_dir = make_input_dir(
        tmp_path / "input", customers=[customer(7)], customer_signups=signups
    )
    with stopping_after(ShopDatabase, "append"):
        register_signups(spark, data_dir, output_dir=output_dir)
    later_signups = [
        customer(5, email="Á@x.test"),
        customer(6, email="c@x.test"),
        signups[0],
    ]
    append_parquet_file(data_dir, "customer_signups", later_signups)
    assert rows_of(register_signups(spark, data_dir, output_dir=output_dir)) == [
        (5, "Á@x.test", "email_taken", None),
        (6, "c@x.test", "added", 10),
        (10, "a@x.test", "added", 8),
        (20, "b@x.test", "added", 9),
    ]
    assert [row[0] for row in stored(spark, output_dir, CUSTOMERS)] == [7, 8, 9, 10]


def test_signups_are_validated_against_reloaded_table(spark, tmp_path, output_dir):
    data_dir = make_input_dir(tmp_path / "input", customers=[customer(7)])
    for signup_id in (10, 20):
        truncate_reload(spark, data_dir, output_dir=output_dir)
        append_parquet_file(data_dir, "customer_signups", [customer(signup_id)])
        report = register_signups(spark, data_dir, output_dir=output_dir)
    assert rows_of(report.drop("email")) == [(10, "added", 8), (20, "added", 9)]
    emails = {row[0]: row[3] for row in stored(spark, output_dir, CUSTOMERS)}
    assert emails == {7: "c7@example.com", 8: "c10@example.com", 9: "c20@example.com"}


def test_batches_are_reprocessed_after_schema_reset(spark, tmp_path, output_dir):
    feed = [(*make_order_line(2, 1002), parse_utc_timestamp("2024-07-01"))]
    data_dir = make_input_dir(
        tmp_path / "input", **SINGLE_ROW_TABLES, order_line_feed=feed
    )
    append_daily_batches(spark, data_dir, output_dir=output_dir)
    reset_schema(spark, output_dir=output_dir)
    report = append_daily_batches(spark, data_dir, output_dir=output_dir)
    assert rows_of(report) == [(date(2024, 7, 1), 1, 0, 0, 0, True, 2)]
    assert stored(spark, output_dir, ORDERS) == [
        make_order_line(1, 1001),
        make_order_line(2, 1002),
    ]


def test_day_split_across_runs_is_treated_as_one_batch(spark, tmp_path, output_dir):
    data_dir = make_input_dir(tmp_path / "input", **SINGLE_ROW_TABLES)
    # Day 1 has an invalid order line in the first run, day 2 in the second, and day 3 in neither.
    for id_offset, invalid_day in ((10, 1), (20, 2)):
        feed = [
            (
                *make_order_line(
                    id_offset + day, 1, product_id=1 + (day == invalid_day)
                ),
                parse_utc_timestamp(f"2024-07-0{day}"),
            )
            for day in (1, 2, 3)
        ]
        append_parquet_file(data_dir, "order_line_feed", feed)
        report = append_daily_batches(spark, data_dir, output_dir=output_dir)
    assert rows_of(report) == [
        (date(2024, 7, 1), 2, 0, 0, 1, False, 1),
        (date(2024, 7, 2), 2, 0, 0, 1, False, 2),
        (date(2024, 7, 3), 2, 0, 0, 0, True, 4),
    ]
    assert [row[0] for row in stored(spark, output_dir, ORDERS)] == [1, 12, 13, 23]
    assert read_quarantined_rows(
        spark, output_dir, "daily_batches", "order_item_id"
    ) == [(11,), (21,), (22,)]
