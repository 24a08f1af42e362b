"""Tests for the output format and lossless round trips of CSV and SQL script exports."""

import csv
import io
from pathlib import Path

import duckdb
import pytest

from tests import awkward
from tests.support import (
    customer,
    make_order_line,
    make_input_dir,
    product,
    rows_of,
    settings,
    read_part_files,
)
from tillwise.plans.loading.exports import (
    csv_export,
    insert_statements,
    reload_script_export,
)
from tillwise.plans.loading.files import (
    backup_verification,
    restore_from_csv,
    restore_from_script,
)
from tillwise.schema import CUSTOMER_SIGNUPS, CUSTOMERS, PRODUCTS, SHOP_TABLES
from tillwise.session import create_local_dataframe
from tillwise.sources.database import ShopDatabase
from tillwise.sources.sql_script import parse_insert_rows, read_inserts, render_inserts
from tillwise.sources.tables import read_shop, read_table


def assert_database_equals(spark, output_dir, data_dir):
    actual = ShopDatabase(spark, output_dir).open().read_shop()
    expected = read_shop(spark, data_dir)
    for table in SHOP_TABLES:
        assert rows_of(actual[table.name]) == rows_of(expected[table.name])


def test_csv_export_is_compatible_with_stdlib_parser(spark, awkward_dir, output_dir):
    csv_export(spark, awkward_dir, output_dir=output_dir)
    csv_buffer = io.StringIO(read_part_files(f"{output_dir}/csv/customers"), newline="")
    header, *records = csv.reader(csv_buffer, strict=True)
    source_rows = rows_of(read_table(spark, awkward_dir, CUSTOMERS))
    assert header == CUSTOMERS.columns
    assert sorted(r for r in records if r != header) == sorted(
        list(map(str, r)) for r in source_rows
    )


def test_csv_export_round_trips(spark, small_dir, output_dir):
    csv_export(spark, small_dir, output_dir=output_dir)
    restore_from_csv(spark, path=f"{output_dir}/csv", output_dir=output_dir)
    assert_database_equals(spark, output_dir, small_dir)


def test_restores_single_csv_files_with_crlf_line_endings(spark, tmp_path, output_dir):
    rows = [[customer(1, 'a "b", c', " d\\")], [product(1)], [make_order_line(1, 1001)]]
    for table, table_rows in zip(SHOP_TABLES, rows, strict=True):
        with open(tmp_path / f"{table.name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([table.columns, *table_rows])
    restore_from_csv(spark, path=str(tmp_path), output_dir=output_dir)
    database = ShopDatabase(spark, output_dir).open()
    assert [rows_of(database.read(table)) for table in SHOP_TABLES] == rows


def test_reload_script_matches_expected_sql(spark, tmp_path, output_dir, as_if_large):
    products = [product(3, "a\\b"), product(1, "O'Neil", price="19.5"), product(2, "")]
    data_dir = make_input_dir(tmp_path / "input", products=products)
    reload_script_export(
        spark, data_dir, output_dir=output_dir, database="outlet", batch_size=2
    )
    assert read_part_files(f"{output_dir}/reload_script").splitlines() == [
        "-- Rows: 0 customers, 3 products, 0 orders",
        "USE outlet;",
        "SET FOREIGN_KEY_CHECKS = 0;",
        "TRUNCATE TABLE orders;",
        "TRUNCATE TABLE products;",
        "TRUNCATE TABLE customers;",
        "SET FOREIGN_KEY_CHECKS = 1;",
        "-- customers: 0 rows",
        "-- products: 3 rows",
        awkward.PRODUCTS_INSERT_PREFIX,
        "    (1, 'O''Neil', 'Kitchen', 19.50),",
        "    (2, '', 'Kitchen', 10.00);",
        awkward.PRODUCTS_INSERT_PREFIX,
        "    (3, 'a\\\\b', 'Kitchen', 10.00);",
        "-- orders: 0 rows",
    ]


def test_script_round_trips_across_input_splits(
    spark, small_dir, output_dir, as_if_large
):
    reload_script_export(spark, small_dir, output_dir=output_dir, batch_size=70)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        restore_from_script(
            spark, path=f"{output_dir}/reload_script", output_dir=output_dir
        )
    assert_database_equals(spark, output_dir, small_dir)


@pytest.mark.parametrize("split_bytes", ["100", "1000000"])
def test_strings_containing_statement_delimiter_round_trip(
    spark, tmp_path, output_dir, split_bytes
):
    # Synthetic names that contain SQL script fragments.
    sep = "\nINSERT INTO "
    names = [
        sep,
        sep * 2,
        f"{sep}INSERT INTO a",
        f"'{sep}');",
        f"a{sep}b{sep}orders (",
        "plain",
    ]
    products = [product(i, names[i % 6], names[i // 6]) for i in range(36)]
    products += [
        product(36, f"\n{awkward.PRODUCTS_INSERT_PREFIX} (99,',',1);"),
        product(37),
        product(38),
    ]
    data_dir = make_input_dir(
        tmp_path / "input", customers=[customer(1, sep)], products=products
    )
    reload_script_export(spark, data_dir, output_dir=output_dir, batch_size=2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        statements_df = read_inserts(spark, f"{output_dir}/reload_script")
    for table, rows in ((CUSTOMERS, [customer(1, sep)]), (PRODUCTS, products)):
        assert (
            rows_of(parse_insert_rows(statements_df, table).select(*table.columns))
            == rows
        )


def test_csv_export_logs_row_counts(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "tillwise"):
        csv_export(spark, make_input_dir(tmp_path, products=[product(1), product(2)]))
    logged_counts = sorted(record.args[:2] for record in caplog.records)
    assert logged_counts == [(0, "customers"), (0, "orders"), (2, "products")]


def test_script_parser_recovers_after_malformed_statement(spark, tmp_path, output_dir):
    # Synthetic script whose first INSERT is truncated inside a string literal.
    truncated_sql = awkward.build_insert_statement(
        awkward.PRODUCTS_INSERT_PREFIX, "1, 'Tray', 'Kit"
    )[:-2]
    valid_sql = awkward.build_insert_statement(
        awkward.PRODUCTS_INSERT_PREFIX, "2, 'Oak Tray', 'Kitchen', 10"
    )
    (tmp_path / "dump.sql").write_text(
        f"{truncated_sql}\n{valid_sql}\n-- that's all\nCOMMIT;\n"
    )
    restore_from_script(spark, path=str(tmp_path / "dump.sql"), output_dir=output_dir)
    assert rows_of(ShopDatabase(spark, output_dir).read(PRODUCTS)) == [product(2)]


def test_insert_statements_execute_in_duckdb(spark, awkward_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE customer_signups ({CUSTOMER_SIGNUPS.struct.toDDL()})"
        )
        for statement in insert_statements(spark, awkward_dir).collect():
            # DuckDB does not treat backslashes as escape characters.
            conn.execute(statement.statement_text.replace("\\\\", "\\"))
        loaded_table = conn.table("customer_signups").to_arrow_table()
    assert rows_of(loaded_table) == rows_of(
        read_table(spark, awkward_dir, CUSTOMER_SIGNUPS).distinct()
    )


def test_backups_preserve_edge_case_strings(spark, awkward_dir):
    source = read_shop(spark, awkward_dir)
    assert rows_of(backup_verification(spark, awkward_dir)) == [
        (name, *[source[name].count()] * 3, True, True)
        for name in ("customers", "orders", "products")
    ]


def test_verification_detects_unrestorable_backup(spark, tmp_path):
    data_dir = make_input_dir(tmp_path, products=[product(1, "x" * 101)])
    report = (
        backup_verification(spark, data_dir).filter("table_name = 'products'").first()
    )
    assert (report.csv_intact, report.script_intact) == (True, False)


def test_restore_fails_on_malformed_csv(spark, tmp_path, output_dir):
    # The malformed record is synthetic test data.
    for table in SHOP_TABLES:
        (tmp_path / f"{table.name}.csv").write_text(
            ",".join(table.columns) + "\njunk\n"
        )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        restore_from_csv(spark, path=str(tmp_path), output_dir=output_dir)


def test_verification_leaves_no_intermediate_tables(spark, tmp_path, output_dir):
    data_dir = make_input_dir(
        tmp_path / "input", order_lines=[make_order_line(i, i) for i in range(1200)]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("*/table-*"))
    report = rows_of(backup_verification(spark, data_dir, output_dir=output_dir))
    assert report[1] == ("orders", 1200, 1200, 1200, True, True)
    assert set(checkpoint_dir.glob("*/table-*")) == tables_before


@pytest.mark.parametrize(
    "ids",
    [
        [
            None,
            -(2**63),
            *range(-9, 30),
            *(7**power for power in range(4, 22)),
            2**63 - 1,
        ],
        [*[None] * 14, *[5] * 30, *range(6, 20)],
    ],
    ids=["distinct", "repeated"],
)
def test_batches_are_complete_and_ordered_across_partitions(spark, monkeypatch, ids):
    monkeypatch.setattr("tillwise.operators.shares._ROWS_PER_TASK", 10)
    products_df = create_local_dataframe(
        spark, map(product, reversed(ids)), PRODUCTS.struct
    )
    row_literals = [
        f"\n    ({'NULL' if i is None else i}, 'Oak Tray', 'Kitchen', 10.00)"
        for i in ids
    ]
    batches = [row_literals[start : start + 4] for start in range(0, len(ids), 4)]
    statements_df = render_inserts(products_df, PRODUCTS, batch_size=4).statements
    assert list(map(tuple, statements_df.collect())) == [
        (
            batch_number,
            len(batch),
            f"{awkward.PRODUCTS_INSERT_PREFIX}{','.join(batch)};",
        )
        for batch_number, batch in enumerate(batches, 1)
    ]
    assert statements_df.rdd.getNumPartitions() == 5


def test_returned_statements_need_no_extra_shuffle(spark, tmp_path, output_dir, capsys):
    data_dir = make_input_dir(
        tmp_path / "input", products=[product(i) for i in range(9)]
    )
    statements_df = reload_script_export(
        spark, data_dir, output_dir=output_dir, batch_size=2
    )
    statements_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    statement_lines = "\n".join(
        text for _, _, text in rows_of(statements_df)
    ).splitlines()
    script_lines = read_part_files(f"{output_dir}/reload_script").splitlines()
    assert statement_lines == [
        line for line in script_lines if not line.startswith("--")
    ]
