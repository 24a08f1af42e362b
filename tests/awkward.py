"""Synthetic retail dataset of edge cases. All data, including the malformed exports, is made up."""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    append_parquet_file,
    customer,
    parse_utc_timestamp,
    make_order_line,
    product,
)

LARGE_ID = 2**40

EDGE_CASE_STRINGS = [
    "O'Neil",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "\\'",
    "two\nlines",
    "crlf\r\nend",
    " padded ",
    "",
    "NULL",
    "Zoe\N{COMBINING DIAERESIS}",
    "\N{GRINNING FACE}" * 50,
    "'),\n    (9, 'x');",
    "x\n-- don't",
]

CUSTOMERS_INSERT_PREFIX = (
    "INSERT INTO customers (customer_id, first_name, last_name, email, country, "
)
CUSTOMERS_INSERT_PREFIX += "signup_date) VALUES"
PRODUCTS_INSERT_PREFIX = (
    "INSERT INTO products (product_id, product_name, category, unit_price) VALUES"
)
ORDERS_INSERT_PREFIX = (
    "INSERT INTO orders (order_item_id, order_id, customer_id, product_id, quantity, "
)
ORDERS_INSERT_PREFIX += "unit_price_at_order, order_date) VALUES"

# (record, expected import status) pairs. The status is None for skipped records.
CSV_RECORDS = {
    "customers": [
        ("customer_id,first_name,last_name,email,country,signup_date", None),
        ("", None),
        ("1,Ada,Stone,zoe@example.com,Kenya,2023-01-01", "loaded"),
        ('"2","say ""hi""","a,\nb",b@example.com, x ,2024-02-29', "loaded"),
        ("3,NULL, ,ZOË@example.com,Peru,2023-01-01", "duplicate_email"),
        ("3,Cy,Park,c@example.com,Peru,2023-01-01", "duplicate_key"),
        ("4,Cy,Park,c@example.com,Peru,2023-01-01", "loaded"),
        ("5,Di,Park,d@example.com,Peru,2023-02-29", "bad_value"),
        ("005,Di,Park,zoe@example.com ,Peru,2023-02-28", "loaded"),
        (f"6,{'é' * 51},Moss,e@example.com,Chile,2023-01-01", "bad_value"),
        (f"6,{EDGE_CASE_STRINGS[11]},Moss,e@example.com,Chile,0001-01-01", "loaded"),
        ('x,"",Moss,f@example.com,Chile,2023-01-01', "missing"),
        ('7,Fa"y,Moss,f@example.com,Chile,2023-01-01', "malformed"),
        ('7,"Fay"x,Moss,f@example.com,Chile,2023-01-01', "malformed"),
        ('7,"Fay,Moss,f@example.com,Chile,2023-01-01', "malformed"),
        ("7,Fay,Moss,f@example.com,Chile,2023-01-01,", "malformed"),
        (f'8,"{"ab" * 50_000}",Moss,g@example.com,Chile,2023-01-01', "bad_value"),
    ],
    "products": [
        ("1,Tray,Kitchen,3.5", "loaded"),
        ('-2,"Tray 12""",Kitchen,-99999999', "loaded"),
        ("1,Tray,Kitchen,3.5", "duplicate_key"),
        ("3,Tray,Kitchen,100000000", "bad_value"),
        ("3,Tray,Kitchen,1.999", "bad_value"),
        ("3,Tray,Kitchen,1.", "bad_value"),
        ('3,Tray,Kitchen,"1\n"', "bad_value"),
        ("9223372036854775808,Tray,Kitchen,1", "bad_value"),
        ("9223372036854775807,Tray,Kitchen,1", "loaded"),
        ("+4,Tray,Kitchen,1", "bad_value"),
        ("\N{ARABIC-INDIC DIGIT FOUR},Tray,Kitchen,1", "bad_value"),
        (" ", "malformed"),
    ],
    "orders": [
        ("1,1001,1,1,-2147483648,0,2024-01-01", "loaded"),
        ("2,1001,1,1,2147483648,1,2024-01-01", "bad_value"),
        ("2,1001,3,99,1,1,2024-01-01", "unknown_customer"),
        ("2,1001,1,1,1,1,2024-01-01", "duplicate_key"),
        ("3,1001,5,3,1,1,2024-01-01", "unknown_product"),
        ("4,1001,1,1, 1,1,2024-01-01", "bad_value"),
        ("4,1001,1,1,1,1,2024-1-1", "bad_value"),
        ("4,1001,2,-2,0,1e2,2024-01-01", "bad_value"),
    ],
}


def build_insert_statement(prefix, *rows):
    return prefix + ",".join(f"\n    ({row})" for row in rows) + ";"


SQL_DUMP = [
    "-- don't edit",
    "TRUNCATE TABLE orders;",
    build_insert_statement(
        ORDERS_INSERT_PREFIX,
        "1, 7, 1, 1, 2, 3.5, '2024-01-01'",
        "2, 7, 3, 1, 2, 3, '2024-01-01'",
    ),
    build_insert_statement(
        CUSTOMERS_INSERT_PREFIX,
        r"1, 'O''Neil', 'a\\', 'same@example.com', '''),(;', '2023-01-01'",
        "2, '', 'NULL', 'same@example.com', 'two\nlines', '2023-01-01'",
        "1, 'Second', 'Tuple', 'x@example.com', 'Peru', '2023-01-01'",
    ),
    build_insert_statement(
        CUSTOMERS_INSERT_PREFIX,
        "3, '', '', '', '', '2023-01-01'",
        "4, NULL, '', '', '', '2023-01-01'",
    ),
    build_insert_statement(
        CUSTOMERS_INSERT_PREFIX, "5, 'a', 'b', 'c', 'd', '2023-02-30'"
    ),
    build_insert_statement(
        CUSTOMERS_INSERT_PREFIX, f"6, '{'x' * 51}', 'b', 'c', 'd', '2023-01-01'"
    ),
    build_insert_statement(
        PRODUCTS_INSERT_PREFIX, "1, 'Cut', 'Short', 1.00", "2, 'in text);"
    )[:-2],
    build_insert_statement(PRODUCTS_INSERT_PREFIX, "1, 'No', 'Semicolon', 1.00")[:-1],
    build_insert_statement(PRODUCTS_INSERT_PREFIX, "1, 'Tray', 'Kitchen', 9.9"),
    build_insert_statement(
        PRODUCTS_INSERT_PREFIX, "1, 'Later', 'Kitchen', 1.00", "2, 'Peg', 'Outdoor', -1"
    ),
    build_insert_statement(PRODUCTS_INSERT_PREFIX, "3, 'Too', 'Dear', 100000000.00"),
    build_insert_statement(PRODUCTS_INSERT_PREFIX, "'4', 'Quoted', 'Id', 1.00"),
    build_insert_statement(PRODUCTS_INSERT_PREFIX, "5, 'Few', 1.00"),
    build_insert_statement(
        PRODUCTS_INSERT_PREFIX.replace("products", "products_old"),
        "6, 'Other', 'Table', 1.00",
    ),
    build_insert_statement(
        ORDERS_INSERT_PREFIX,
        "2, 8, 1, 1, 1, 1, '2024-01-01'",
        "3, 8, 2, 2, -1, 1, '2024-06-01'",
    ),
    build_insert_statement(ORDERS_INSERT_PREFIX, "4, 9, 2, 3, 1, 1, '2024-01-01'"),
]


def write_edge_case_dataset(folder, seed=7):
    """Write the dataset to ``folder``, splitting each table's shuffled rows across several files."""
    rng = random.Random(seed)
    customers = _generate_customers(rng)
    products = _generate_products(rng)
    order_lines = _generate_order_lines(
        rng, [row[0] for row in customers], [row[0] for row in products]
    )
    records = [(name, text) for name, rows in CSV_RECORDS.items() for text, _ in rows]
    tables = {
        "customers": customers,
        "products": products,
        "order_lines": order_lines,
        "order_line_feed": _generate_order_feed(rng, order_lines),
        "customer_signups": _generate_signups(rng),
        "product_updates": _generate_product_updates(rng, products),
        "csv_records": [
            (i, f"{name}.csv", text) for i, (name, text) in enumerate(records)
        ],
        "dump_statements": list(enumerate(SQL_DUMP, LARGE_ID)),
        "catalog_words": _words(),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        for part in range(3):
            append_parquet_file(folder, name, shuffled[part::3])
    return str(folder)


def _generate_customers(rng):
    ids = [-3, 0, *range(1, 55), LARGE_ID, LARGE_ID + 5]
    countries = ["Kenya", "kenya", "Kenya ", "Peru", ""]
    return [
        (
            *customer(
                i, *rng.sample(EDGE_CASE_STRINGS, 2), country=rng.choice(countries)
            )[:5],
            date(2023, 1, 1) + timedelta(days=rng.randrange(500)),
        )
        for i in ids
    ] + [customer(77, country="Nobody buys here")]


def _generate_products(rng):
    categories = ["Kitchen", "kitchen", "Outdoor", "", "Étagères", "\N{GRINNING FACE}"]
    prices = ["0.00", "-1.50", "10.00", "15.50", "19.99", "99999999.99"]
    return [
        product(
            i, rng.choice(EDGE_CASE_STRINGS), rng.choice(categories), rng.choice(prices)
        )
        for i in [-1, *range(1, 95), LARGE_ID]
    ]


def _generate_order_lines(rng, customer_ids, product_ids):
    buyer_ids = [*customer_ids[:-1], 999]
    sold_product_ids = [*product_ids[:-6], LARGE_ID, 999]
    days = [date(2023, 6, 1) + timedelta(days=i) for i in range(400)]
    days = [day for day in days if day.month != 10]
    rows = []

    def add_order_line(order_id, customer_id, product_id, day):
        quantity = rng.choice([1, 1, 2, 5, 0, -1])
        price = rng.choice(["0.00", "10.00", "10.00", "19.99", "60.00"])
        item_id = LARGE_ID - 3 * len(rows)
        rows.append(
            make_order_line(
                item_id,
                order_id,
                customer_id,
                product_id,
                quantity,
                price,
                day.isoformat(),
            )
        )

    for order_id in range(260):
        customer_id = 7 if order_id % 3 == 0 else rng.choice(buyer_ids)
        day = rng.choice(days)
        related_product_ids = sold_product_ids[
            rng.randrange(0, len(sold_product_ids), 5) :
        ][:5]
        for product_id in rng.choices(related_product_ids, k=rng.choice([1, 2, 3, 8])):
            add_order_line(order_id, customer_id, product_id, day)
        if order_id % 11 == 0:
            add_order_line(
                order_id,
                rng.choice([customer_id, 8]),
                sold_product_ids[0],
                rng.choice(days),
            )
    for order_id, basket_size in ((LARGE_ID, 66), (LARGE_ID + 1, 70)):
        for product_id in rng.sample(sold_product_ids, basket_size):
            add_order_line(order_id, 9, product_id, days[-40])

    max_quantity_and_price = (2**31 - 1, "99999999.99")
    rows += [
        make_order_line(i, 5000, 10, 3, *max_quantity_and_price, "2024-02-29")
        for i in (1, 2)
    ]
    return [
        *rows,
        make_order_line(3, 5001, 11, 4, -(2**31), "99999999.99", "2024-03-31"),
    ]


def _add_nulls_and_duplicates(rng, rows, nullable_indices):
    def maybe_inject_null(row):
        null_index = rng.choice(nullable_indices) if rng.random() < 0.1 else None
        return tuple(None if i == null_index else value for i, value in enumerate(row))

    rows = [maybe_inject_null(row) for row in rows]
    return rows + rng.sample(rows, len(rows) // 8) + [rows[-1]] * (len(rows) // 2)


def _random_timestamp(rng):
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=13, minutes=30),
    ]
    return (
        parse_utc_timestamp("2024-07-01")
        + timedelta(days=rng.randrange(62))
        + rng.choice(offsets)
    )


def _generate_order_feed(rng, existing_lines):
    redelivered_lines = [(*row, _random_timestamp(rng)) for row in existing_lines[:5]]
    added_lines = [
        (LARGE_ID + i, *rng.choice(existing_lines)[1:], _random_timestamp(rng))
        for i in range(1, 60)
    ]
    new_orders = [
        (
            *make_order_line(
                100 + i,
                9000 + i // 3,
                1 + i % 80,
                1 + i % 97,
                day=f"2024-0{7 + i % 2}-15",
            ),
            (
                _random_timestamp(rng)
                if i % 2
                else parse_utc_timestamp("2024-08-05 10:00")
            ),
        )
        for i in range(100)
    ]
    return _add_nulls_and_duplicates(
        rng, redelivered_lines + added_lines + new_orders, range(1, 7)
    )


def _generate_signups(rng):
    emails = [
        "C1@EXAMPLE.COM",
        "ç2@example.com",
        "c3@example.com ",
        "x" * 101,
        "",
        "zoe@x.test",
    ]
    emails += [
        "ZOË@x.test",
        "zoe\N{COMBINING DIAERESIS}@x.test",
        "zoe\N{ZERO WIDTH SPACE}@x.test",
    ]
    names = [*EDGE_CASE_STRINGS, "\N{GRINNING FACE}" * 51]
    rows = [
        customer(
            7 * i, *rng.sample(names, 2), rng.choice([*emails, *[f"s{i}@x.test"] * 9])
        )
        for i in range(620)
    ]
    return _add_nulls_and_duplicates(rng, rows, range(1, 6))


def _generate_product_updates(rng, products):
    rows = [(i, *products[i], _random_timestamp(rng)) for i in range(40, 50)]
    for update_id in range(100, 220):
        product_id = rng.choice([1, 1, 1, 2, 3, 500, rng.randrange(40)])
        name = rng.choice([*EDGE_CASE_STRINGS, "x" * 101])
        values = product(product_id, name, price=str(rng.randrange(30)))
        rows.append((update_id, *values, _random_timestamp(rng)))
    return _add_nulls_and_duplicates(rng, rows, range(1, 5))


def _words():
    words = [("Kitchen", "adjective", word) for word in ("Oak", "Oak", "Oak Serving")]
    words += [("Kitchen", "noun", word) for word in ("Tray", "Serving Tray", "x" * 120)]
    words += [("Vouchers", "noun", "Card")]
    return [(*word, Decimal("5.00"), Decimal("20.00")) for word in words]
