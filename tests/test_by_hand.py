"""Compare report and check results, including column types, with hand-calculated values.

The seven order lines cover a return, a zero quantity, a month without sales, an order spanning two
customers and two months, a purchase before signup, and an unknown customer and product.
"""

from datetime import date

import pytest

from tests.support import (
    customer,
    bind_test_dates,
    parse_utc_timestamp,
    make_order_line,
    make_input_dir,
    product,
    rows_of,
    read_part_files,
)
from tillwise.functions.segments import SegmentThresholds
from tillwise.jobs import discover_jobs

JOBS = discover_jobs()

ORDER_LINE_ROWS = [
    make_order_line(1, 50, 1, 1, 2, "10", "2024-03-01"),
    make_order_line(2, 50, 1, 2, 1, "16", "2024-03-01"),
    make_order_line(6, 50, 1, 1, -1, "10", "2024-05-01"),
    make_order_line(4, 40, 2, 1, 3, "9", "2024-05-01"),
    make_order_line(5, 40, 3, 3, 0, "1", "2024-06-01"),
    make_order_line(3, 60, 1, 1, 1, "12", "2024-06-01"),
    make_order_line(7, 70, 9, 8, 1, "5", "2024-06-01"),
]
STRICT_THRESHOLDS = SegmentThresholds(loyal_orders=2, active_days=29, churn_days=59)

TYPE_ALIASES = {"bigint": "long", "decimal(31,2)": "money", "decimal(10,2)": "price"}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    timestamp = parse_utc_timestamp("2024-07-02")
    return make_input_dir(
        tmp_path_factory.mktemp("shop"),
        customers=[
            customer(1),
            customer(2, country="kenya"),
            (*customer(3)[:5], date(2024, 6, 15)),
            customer(4, country="Peru"),
        ],
        products=[
            product(1, "Tray"),
            product(2, "Tray", price="15.50"),
            product(3, "Tray", "Outdoor", "0.99"),
            product(4, "Peg", "Outdoor", "-1"),
        ],
        order_lines=ORDER_LINE_ROWS,
        order_line_feed=[
            (*line, timestamp)
            for line in (
                ORDER_LINE_ROWS[-1],
                *[make_order_line(8, 80, None)] * 2,
                make_order_line(9, 80, 1, None),
            )
        ],
        customer_signups=[
            *[customer(1, "é" * 51, None, "Ç1@EXAMPLE.com")] * 2,
            customer(2, "é" * 50, email="c1@example.com "),
        ],
        product_updates=[
            (1, *product(1, price="12"), timestamp),
            (2, *product(1, price="13"), timestamp),
            (3, *product(1, price="14"), parse_utc_timestamp("2024-07-03")),
            (4, None, "", "NULL", None, timestamp),
        ],
        # Synthetic records, intentionally malformed.
        csv_records=[
            (1, "orders.csv", '1,2,3,,2147483648,"1.999",2023-02-29'),
            (2, "orders.csv", "too,few"),
            (3, "products.csv", f"-1,{'é' * 100},{'x' * 51},3"),
        ],
    )


@pytest.fixture
def run(spark, shop_dir):
    return lambda name, data_dir=shop_dir, **options: bind_test_dates(JOBS[name])(
        spark, data_dir, **options
    )


def assert_table_equals(df, expected):
    """Assert that df matches a text table: column types, then sorted rows, with "-" for null."""

    def format_cell(value):
        return (
            "-"
            if value is None
            else str(round(value, 3) if type(value) is float else value)
        )

    types = " ".join(TYPE_ALIASES.get(dtype, dtype) for _, dtype in df.dtypes)
    rows = [" ".join(map(format_cell, row)) for row in rows_of(df)]
    expected_lines = expected.strip().splitlines()
    assert [row.split() for row in (types, *rows)] == [
        row.split() for row in expected_lines
    ]


EXPECTED_SALES = {
    "monthly_revenue_growth": """
        string  long money double money  double money
        2024-03 1    36.00 36.0   -      -      36.00
        2024-04 0    0.00  -      -36.00 -1.0   36.00
        2024-05 2    17.00 8.5    17.00  -      53.00
        2024-06 3    17.00 5.667  0.00   0.0    70.00""",
    "category_monthly_trend": """
        string         string  string  long long long money
        category       -       Kitchen 3    2    6    65.00
        category       -       Outdoor 1    1    0    0.00
        month          2024-03 -       1    1    3    36.00
        month          2024-05 -       2    2    2    17.00
        month          2024-06 -       2    2    1    12.00
        month_category 2024-03 Kitchen 1    1    3    36.00
        month_category 2024-05 Kitchen 2    2    2    17.00
        month_category 2024-06 Kitchen 1    1    1    12.00
        month_category 2024-06 Outdoor 1    1    0    0.00
        total          -       -       3    3    6    65.00""",
    "price_volume_bridge": """
        string  string  money money  money money money  money  money
        Kitchen 2024-04 36.00 0.00   0.00  0.00  -36.00 0.00   0.00
        Kitchen 2024-05 0.00  0.00   0.00  27.00 0.00   -10.00 17.00
        Kitchen 2024-06 17.00 -18.00 3.00  0.00  0.00   10.00  12.00
        Outdoor 2024-04 0.00  0.00   0.00  0.00  0.00   0.00   0.00
        Outdoor 2024-05 0.00  0.00   0.00  0.00  0.00   0.00   0.00
        Outdoor 2024-06 0.00  0.00   0.00  0.00  0.00   0.00   0.00""",
    "order_totals": """
        long long date       long long long long money boolean
        40   2    2024-05-01 2    2    3    0    27.00 False
        50   1    2024-03-01 3    2    2    1    26.00 False
        60   1    2024-06-01 1    1    1    0    12.00 True
        70   9    2024-06-01 1    1    1    0    5.00  True""",
    "country_revenue": """
        string long long long money double
        Kenya  2    2    3    38.00 19.0
        Peru   1    0    0    0.00  -
        kenya  1    1    1    27.00 27.0""",
    "dormant_products": """
        long string string  price date       int
        2    Tray   Kitchen 15.50 2024-03-01 121
        3    Tray   Outdoor 0.99  -          -
        4    Peg    Outdoor -1.00 -          -""",
    "monthly_category_leaders": """
        string  string  int long string long money
        2024-03 Kitchen 1   1    Tray   2    20.00
        2024-03 Kitchen 2   2    Tray   1    16.00
        2024-05 Kitchen 1   1    Tray   2    17.00
        2024-06 Kitchen 1   1    Tray   1    12.00
        2024-06 Outdoor 1   3    Tray   0    0.00""",
    "price_realization": """
        string  string  long long long money money double
        Kitchen 2024-03 2    0    1    36.00 35.50 1.014
        Kitchen 2024-05 1    1    0    27.00 30.00 0.9
        Kitchen 2024-06 1    0    1    12.00 10.00 1.2""",
    "product_revenue_drivers": """
        long string long money double long long double
        1    Tray   5    49.00 9.8    1    1    0.754
        2    Tray   1    16.00 16.0   2    2    1.0
        3    Tray   0    0.00  -      3    3    1.0""",
    "product_return_rates": """
        long string string  long long money money double
        1    Tray   Kitchen 6    1    59.00 10.00 0.167
        2    Tray   Kitchen 1    0    16.00 0.00  0.0
        3    Tray   Outdoor 0    0    0.00  0.00  -""",
}

EXPECTED_RETENTION = {
    "cohort_retention": """
        string  int long long money  double double
        2024-03 0   1    1    36.00  1.0    36.0
        2024-03 1   1    0    0.00   0.0    36.0
        2024-03 2   1    1    -10.00 1.0    26.0
        2024-03 3   1    1    12.00  1.0    38.0
        2024-05 0   1    1    27.00  1.0    27.0
        2024-05 1   1    0    0.00   0.0    27.0
        2024-06 0   2    2    5.00   1.0    2.5""",
    "signup_conversion": """
        string  long long long long long double
        2023-01 3    2    1    1    0    455.5
        2024-06 1    1    0    0    1    -14.0""",
    "purchase_intervals": """
        long long double double int int boolean
        1    2    92.0   92.0   92  29  False""",
    "repurchase_survival": """
        int int long long long double
        1   29  3    0    1    1.0
        1   60  2    0    1    1.0
        1   92  1    1    0    0.0
        2   29  1    0    1    1.0""",
    "customer_revenue_concentration": """
        int long money money money double
        1   1    38.00 38.00 38.00 0.585
        4   1    27.00 27.00 27.00 1.0
        7   1    0.00  0.00  0.00  1.0""",
    "rfm_quintile_scores": """
        long int long money int int int
        1    29  2    38.00 2   4   4
        2    60  1    27.00 1   1   2
        3    29  1    0.00  2   1   1""",
}

EXPECTED_QUALITY = {
    "revenue_reconciliation": """
        string   long long money long money
        category 2    4    65.00 0    -5.00
        customer 3    4    65.00 0    -5.00
        monthly  3    6    70.00 2    0.00
        overall  1    4    70.00 0    0.00""",
    "assign_ids": """
        long long long long
        1    50   1    1001
        2    50   2    1001
        3    60   5    1003
        4    40   3    1002
        5    40   6    1002
        6    50   4    1001
        7    70   7    1004""",
    "dedup_products": """
        long string string  price long
        1    Tray   Kitchen 10.00 1
        3    Tray   Outdoor 0.99  0
        4    Peg    Outdoor -1.00 0""",
    "retail_prices": """
        long price price price
        1    10.00 10.99 0.99
        2    15.50 15.99 0.49
        3    0.99  0.99  0.00
        4    -1.00 -     -""",
    "check_primary_keys": """
        string   long long long
        orders   7    1    1
        orders   8    0    2
        products 1    1    3
        products -    0    1""",
    "check_unique_emails": """
        string         long long long
        c1@example.com 1    1    2""",
    "check_foreign_keys": """
        string          long string      long
        order_line_feed 7    customer_id 9
        order_line_feed 7    product_id  8
        order_lines     7    customer_id 9
        order_lines     7    product_id  8""",
    "check_column_types": f"""
        long string              string       string      string
        1    order_date          orders.csv   bad_date    2023-02-29
        1    quantity            orders.csv   bad_integer 2147483648
        1    unit_price_at_order orders.csv   bad_decimal 1.999
        3    category            products.csv too_long    {"x" * 51}""",
    "clip_strings": f"""
        long string     string string         string date       int
        1    {"é" * 50} -      Ç1@EXAMPLE.com Kenya  2023-01-01 1
        2    {"é" * 50} Stone  c1@example.com Kenya  2023-01-01 0""",
    "price_in_force": """
        long long price long price decimal(11,2)
        7    8    5.00  -    -     -
        8    1    10.00 2    13.00 -3.00""",
}

EXPECTED_STRICT_SEGMENTS = {
    "segment_history": """
        date       string               long money
        2024-03-31 At Risk              1    36.00
        2024-04-30 Churned              1    36.00
        2024-05-31 At Risk              2    53.00
        2024-06-30 Churned              1    27.00
        2024-06-30 Loyal                1    38.00
        2024-06-30 New / Low Engagement 1    0.00""",
    "segment_migration": """
        string  string               long double money
        At Risk Loyal                1    1.0    2.00
        None    Churned              1    0.5    27.00
        None    New / Low Engagement 1    0.5    0.00""",
    "segment_category_mix": """
        string               string  long money double
        Churned              Kitchen 1    27.00 1.0
        Loyal                Kitchen 1    38.00 1.0
        New / Low Engagement Outdoor 1    0.00  -""",
}

EXPECTED_BASKETS = {
    "product_pair_affinity": """
        long long long long long double
        2    10   5    5    5    1.6
        2    30   5    5    7    1.143
        10   30   5    5    7    1.143""",
    "similar_products": """
        long long long double
        2    10   5    1.0
        2    30   5    0.714
        10   30   5    0.714""",
    "copurchase_groups": """
        long long long
        2    2    4
        10   2    4
        30   2    4
        40   2    4
        50   50   1""",
    "frequent_product_sets": """
        string  int long double
        10,30   2   5    0.625
        2,10    2   5    0.625
        2,10,30 3   5    0.625
        2,30    2   5    0.625""",
    "check_double_entries": """
        long long long long int price date       long money
        16   5    5    40   1   10.00 2024-06-01 2    10.00""",
}


@pytest.mark.parametrize("name", EXPECTED_SALES | EXPECTED_RETENTION | EXPECTED_QUALITY)
def test_job_output_matches_expected(run, name):
    assert_table_equals(
        run(name), (EXPECTED_SALES | EXPECTED_RETENTION | EXPECTED_QUALITY)[name]
    )


@pytest.mark.parametrize("name", EXPECTED_STRICT_SEGMENTS)
def test_segment_reports_with_strict_thresholds(run, name):
    assert_table_equals(
        run(name, thresholds=STRICT_THRESHOLDS), EXPECTED_STRICT_SEGMENTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_BASKETS)
def test_baskets_count_duplicate_lines_once(run, tmp_path, name):
    orders = [*[[2, 10, 30]] * 5, [30, 40, 40], [30, 40], [50]]
    line_keys = [
        (order_id, order_id, item)
        for order_id, items in enumerate(orders)
        for item in items
    ]
    lines = [make_order_line(line_id, *keys) for line_id, keys in enumerate(line_keys)]
    assert_table_equals(
        run(name, make_input_dir(tmp_path, order_lines=lines)), EXPECTED_BASKETS[name]
    )


def test_trailing_window_includes_day_60_but_not_day_61(run):
    activity_df = run("daily_trailing_activity")
    expected = """
        date       money long money long
        2024-04-30 0.00  0    36.00 1
        2024-05-01 17.00 2    17.00 2
        2024-06-01 17.00 3    34.00 4"""
    date_filter = activity_df.activity_date.isin(
        "2024-04-30", "2024-05-01", "2024-06-01"
    )
    assert_table_equals(activity_df.filter(date_filter), expected)
    assert activity_df.count() == 93


def test_buyer_is_won_back_after_exceeding_churn_threshold(run):
    expected = """
        string  string   long money
        2024-03 new      1    36.00
        2024-05 new      1    27.00
        2024-05 won_back 1    -10.00
        2024-06 new      2    5.00
        2024-06 retained 1    12.00"""
    assert_table_equals(run("monthly_buyer_flows", churn_days=60), expected)


def test_one_day_threshold_change_reassigns_segment(run):
    threshold_grid = {"vip_spend": [300], "active_days": [59, 60], "churn_days": [120]}
    expected = """
        int int int string               long money
        300 59  120 At Risk              1    27.00
        300 59  120 New / Low Engagement 2    38.00
        300 60  120 New / Low Engagement 3    65.00"""
    assert_table_equals(run("segment_threshold_sweep", **threshold_grid), expected)


def test_projection_applies_last_month_transition_rates(run, tmp_path):
    lines = [
        make_order_line(1, 1, 1, day="2024-04-15"),
        make_order_line(2, 2, 2, day="2024-05-15"),
    ]
    data_dir = make_input_dir(
        tmp_path, customers=[customer(1), customer(2)], order_lines=lines
    )
    projection_df = run("segment_projection", data_dir, months=2)
    expected = """
        int string               double
        0   At Risk              1.0
        0   New / Low Engagement 1.0
        1   At Risk              1.5
        1   New / Low Engagement 0.5
        2   At Risk              1.75
        2   New / Low Engagement 0.25"""
    assert_table_equals(projection_df.filter("expected_customers > 0"), expected)


def test_null_counts_include_duplicates_and_exclude_empty_strings(run):
    null_counts_df = run("check_not_null")
    expected = """
        string           string      long long
        customer_signups last_name   3    2
        order_line_feed  customer_id 4    2
        order_line_feed  product_id  4    1
        product_updates  product_id  4    1
        product_updates  unit_price  4    1"""
    assert_table_equals(null_counts_df.filter("null_count > 0"), expected)
    assert null_counts_df.count() == 20


def test_dedup_and_cap_drop_entire_order_lines(run):
    assert rows_of(run("dedup_order_lines")) == sorted(
        row for row in ORDER_LINE_ROWS if row[0] != 6
    )
    assert rows_of(run("cap_order_lines", rows=3)) == [
        ORDER_LINE_ROWS[0],
        *ORDER_LINE_ROWS[3:5],
    ]


def test_enriched_lines_overwrite_existing_table(spark, run, small_dir, output_dir):
    run("order_lines_enriched", small_dir, output_dir=output_dir)
    enriched_df = run("order_lines_enriched", output_dir=output_dir)
    expected = """
        long long string  long string    string long string string  int decimal(21,2)
        6    50   2024-05 1    Ada Stone Kenya  1    Tray   Kitchen -1  -10.00"""
    assert_table_equals(enriched_df.filter("quantity < 0"), expected)
    assert spark.read.parquet(f"{output_dir}/tables/order_lines_enriched").count() == 6


def test_campaign_export(run, output_dir):
    run("campaign_targets", output_dir=output_dir, thresholds=STRICT_THRESHOLDS)
    assert read_part_files(f"{output_dir}/reports/campaign_targets").splitlines()[
        1:
    ] == [
        "1,Ada Stone,29,2,38.00,Loyal,upsell",
        "2,Ada Stone,60,1,27.00,Churned,win_back",
        "3,Ada Stone,29,1,0.00,New / Low Engagement,onboarding",
    ]
