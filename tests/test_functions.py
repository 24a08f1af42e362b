"""Edge-case tests for column expressions."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, least, lit, sequence

from tests.support import (
    assert_matches_distribution,
    parse_utc_timestamp,
    rows_of,
    settings,
    tuples,
)
from tillwise.functions.dates import (
    days_since,
    month_ends,
    month_key,
    format_month_index,
    month_index,
    utc_date,
    truncate_to_utc_hour,
)
from tillwise.functions.draws import DeterministicSampler
from tillwise.functions.money import (
    line_amount,
    retail_price,
    revenue,
    rounded_quotient,
    scale_price,
)
from tillwise.functions.segments import (
    AT_RISK,
    CHURNED,
    LOYAL,
    NEW,
    VIP,
    assign_segment,
)
from tillwise.functions.text import fold
from tillwise.session import create_local_dataframe


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in tuples(
            create_local_dataframe(spark, rows, schema).select(expression)
        )
    ]


def test_segment_assignment_at_threshold_boundaries(spark):
    cases = {
        (400, 5, "300.00"): VIP,
        (60, 5, "299.99"): LOYAL,
        (60, 4, "5000.00"): LOYAL,
        (-5, 3, "50.00"): LOYAL,
        (61, 3, "50.00"): AT_RISK,
        (120, 1, "50.00"): AT_RISK,
        (121, 1, "50.00"): CHURNED,
        (121, 5, "299.99"): CHURNED,
        (60, 2, "5000.00"): NEW,
    }
    schema = (
        "recency_days int, order_frequency bigint, total_monetary_value decimal(31,2)"
    )
    rows = [(days, orders, Decimal(spend)) for days, orders, spend in cases]
    assert evaluate(spark, schema, rows, assign_segment()) == list(cases.values())


def test_quotients_round_half_up_without_double_rounding(spark):
    cases = {
        ("0.01", "2"): "0.01",
        ("-0.01", "2"): "-0.01",
        ("0.01", "-2"): "-0.01",
        ("499.96", "100000"): "0.00",
        ("2", "3"): "0.67",
        ("9" * 28, "1"): "9" * 28,
        ("1", "0"): None,
    }
    rows = [tuple(map(Decimal, pair)) for pair in cases]
    quotient = rounded_quotient(col("a"), col("b"))
    actual = evaluate(spark, "a decimal(31,2), b decimal(31,2)", rows, quotient)
    assert actual == [text and Decimal(text) for text in cases.values()]


def test_revenue_matches_decimal_sum_across_magnitudes_and_signs(spark):
    quantities = [-(2**31), -100_001, -1, 0, 7, 99_999, 2**31 - 1, None]
    prices = [
        "-99999999.99",
        "-1000.01",
        "0",
        "0.01",
        "999.99",
        "1000",
        "123456.78",
        "99999999.99",
    ]
    rows = [(quantity, Decimal(price)) for quantity in quantities for price in prices]
    lines_df = create_local_dataframe(
        spark, rows, "quantity int, unit_price_at_order decimal(10,2)"
    )
    replicated_df = lines_df.withColumn("copy", explode(sequence(lit(1), lit(50_000))))
    for group_keys in (lines_df.columns, ["quantity"], ["unit_price_at_order"], []):
        totals = tuples(
            replicated_df.groupBy(*group_keys).agg(revenue(), F.sum(line_amount()))
        )
        assert [row[-2] for row in totals] == [row[-1] for row in totals]


def test_retail_and_scaled_prices(spark):
    rows = [(Decimal(text),) for text in ("15.00", "0.10", "-0.10", "99999999.99")]
    retail = evaluate(spark, "p decimal(10,2)", rows, retail_price(col("p")))
    scaled = evaluate(
        spark, "p decimal(10,2)", rows, scale_price(col("p"), lit(Decimal("0.95")))
    )
    assert list(map(str, retail)) == ["15.99", "0.99", "None", "99999999.99"]
    assert list(map(str, scaled)) == ["14.25", "0.10", "-0.10", "94999999.99"]


def test_fold_normalizes_only_case_and_accents(spark):
    equivalence_groups = [
        ["zoe", "ZOË", "Zoe\N{COMBINING DIAERESIS}", "zỗé"],
        ["οδος", "ΟΔΌΣ"],
        ["ilk", "İLK"],
        ["\u0622", "\u0627\N{ARABIC MADDAH ABOVE}"],
        ["が", "か\N{COMBINING KATAKANA-HIRAGANA VOICED SOUND MARK}"],
        ["zoe "],
        ["z.oe"],
        ["zoe\N{ZERO WIDTH SPACE}"],
        ["\N{FULLWIDTH LATIN SMALL LETTER Z}oe"],
    ]
    texts = [text for group in equivalence_groups for text in group]
    keys = dict(
        zip(texts, evaluate(spark, "t string", zip(texts), fold(col("t"))), strict=True)
    )
    assert all(
        keys[text] == keys[group[0]] for group in equivalence_groups for text in group
    )
    assert len(set(keys.values())) == len(equivalence_groups)


def test_month_labels_and_end_dates(spark):
    days = [(date(2023, 12, 31),), (date(2024, 1, 1),), (date(999, 2, 3),)]
    labels = ["2023-12", "2024-01", "0999-02"]
    assert evaluate(spark, "d date", days, month_key("d")) == labels
    assert (
        evaluate(spark, "d date", days, format_month_index(month_index("d"))) == labels
    )
    end_dates = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 10)]
    assert month_ends(date(2024, 3, 10), 3) == end_dates


def test_days_since_defaults_to_today(spark):
    assert evaluate(
        spark, "d date", [(date.today() - timedelta(days=3),)], days_since("d")
    ) == [3]


def test_utc_truncation_ignores_session_time_zone(spark):
    rows = [
        (parse_utc_timestamp("2024-06-30 23:59:59.999999"),),
        (parse_utc_timestamp("1969-12-31 23:30"),),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        days = evaluate(spark, "t timestamp", rows, utc_date("t"))
        hours = evaluate(spark, "t timestamp", rows, truncate_to_utc_hour("t"))
    assert days == [date(2024, 6, 30), date(1969, 12, 31)]
    assert list(map(str, hours)) == ["2024-06-30 23:00:00", "1969-12-31 23:00:00"]


def test_samples_match_expected_distributions(spark):
    sampler = DeterministicSampler(1, "id")
    start_date = date(2024, 2, 28)
    samples_df = spark.range(40_000).select(
        sampler.choice("a", "xyz"),
        sampler.weighted_choice("b", {"often": 9, "never": 0, "seldom": 1}),
        sampler.day("c", start_date, date(2024, 3, 1)),
        least(floor(sampler.pareto("d", 2.0)), lit(3)),
    )
    letters, weighted_choices, days, pareto_buckets = zip(
        *tuples(samples_df), strict=True
    )
    assert_matches_distribution(letters, dict.fromkeys("xyz", 1))
    assert_matches_distribution(weighted_choices, {"often": 9, "seldom": 1})
    assert_matches_distribution(
        days, {start_date + timedelta(days=i): 1 for i in range(3)}
    )
    assert_matches_distribution(
        pareto_buckets, {1: 1 - 1 / 4, 2: 1 / 4 - 1 / 9, 3: 1 / 9}
    )


def test_samples_are_independent_across_seeds_labels_and_adjacent_keys(spark):
    uniform_cols = [
        DeterministicSampler(1, "id").unit("a"),
        DeterministicSampler(2, "id").unit("a"),
        DeterministicSampler(1, "id").unit("b"),
    ]
    samples = np.array(tuples(spark.range(40_000).select(*uniform_cols))).T
    correlations = np.corrcoef([*samples, np.roll(samples[0], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_samples_do_not_depend_on_partitioning_or_integer_key_type(spark):
    uniform_col = DeterministicSampler(1, "id").unit("a")
    int_key_df = spark.range(500).repartition(7).select(col("id").cast("int"))
    assert rows_of(int_key_df.select("id", uniform_col)) == rows_of(
        spark.range(500).select("id", uniform_col)
    )
