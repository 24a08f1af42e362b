"""Fuzz tests for the CSV and SQL readers, using only synthetic text."""

import random

from tests.support import product, rows_of, tuples
from tillwise.schema import CSV_RECORDS, DUMP_STATEMENTS, PRODUCTS
from tillwise.session import create_local_dataframe
from tillwise.sources.csv_files import read_csv, split_records, write_csv
from tillwise.sources.sql_script import parse_insert_rows, render_inserts


def scan_record(text):
    """Parse an RFC 4180 record character by character; return its fields, or None if malformed."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char in '"\r\n':
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def make_edge_case_products(count):
    rng = random.Random(5)
    tokens = [*"'\"\\,;()\n\r\t #é\0", "NULL", "--", "),\n    (", "\N{GRINNING FACE}"]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(6)))

    return [product(i, random_text(), random_text()) for i in range(count)]


def test_split_records_matches_reference_parser(spark):
    rng = random.Random(3)
    tokens = [",", ",", ",", ',"', '",', '"', '""', "a", " ", "\n", "\\"]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(3, 11))) for _ in range(20_000)
    ]
    rows = [(record_no, "products.csv", text) for record_no, text in enumerate(texts)]
    parsed_df = split_records(
        create_local_dataframe(spark, rows, CSV_RECORDS.struct), PRODUCTS
    )
    expected = [
        fields if len(fields or ()) == 4 else None for fields in map(scan_record, texts)
    ]
    assert dict(tuples(parsed_df.select("record_no", "fields"))) == dict(
        enumerate(expected)
    )
    assert sum(map(bool, expected)) > 500


def test_csv_round_trip_preserves_text(spark, output_dir):
    rows = make_edge_case_products(3000)
    path = write_csv(
        create_local_dataframe(spark, rows, PRODUCTS.struct), output_dir, "products"
    )
    assert rows_of(read_csv(spark, path, PRODUCTS)) == rows


def test_sql_round_trip_preserves_text(spark):
    rows = make_edge_case_products(3000)
    statements_df = render_inserts(
        create_local_dataframe(spark, rows, PRODUCTS.struct), PRODUCTS
    ).statements
    parsed_df = parse_insert_rows(
        statements_df.withColumnRenamed("batch_no", "statement_no"), PRODUCTS
    )
    assert rows_of(parsed_df.select(*PRODUCTS.columns)) == rows


def test_truncated_statement_yields_no_rows(spark):
    products_df = create_local_dataframe(
        spark, make_edge_case_products(40), PRODUCTS.struct
    )
    text = render_inserts(products_df, PRODUCTS).statements.first().statement_text
    truncated_df = create_local_dataframe(
        spark, [(n, text[:n]) for n in range(len(text))], DUMP_STATEMENTS.struct
    )
    assert (
        parse_insert_rows(truncated_df, PRODUCTS)
        .filter("tuple_no IS NOT NULL")
        .isEmpty()
    )
