"""Tests for the invariants, distributions and determinism of sampling and synthetic data."""

import re
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, least, lit, log2

from tests.support import (
    LARGE_DATA_CONF,
    AS_OF_DATE,
    assert_matches_distribution,
    bind_test_dates,
    make_input_dir,
    query,
    rows_of,
    settings,
    tuples,
)
from tillwise.operators.screening import find_violations
from tillwise.plans.staging import datasets, draws, synthesis
from tillwise.schema import CATALOG_WORDS, CUSTOMERS, PRODUCTS
from tillwise.session import create_local_dataframe
from tillwise.sources.tables import read_shop, read_table

QUANTITY_WEIGHTS = {1: 50, 2: 25, 3: 12, 4: 8, 5: 5}
LAST_YEAR_DATE_WEIGHTS = {date(2023, 7, 1) + timedelta(days=i): 1 for i in range(366)}


def column(df, name):
    return [value for (value,) in tuples(df.select(name))]


@pytest.mark.parametrize(
    "job",
    [
        draws.price_snapshot,
        draws.uniform_choice,
        draws.weighted_sample,
        synthesis.synth_products,
        synthesis.synth_order_lines,
        datasets.staging_subset,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, awkward_dir, job):
    baseline = rows_of(job(spark, awkward_dir))
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "7"}):
        assert baseline and rows_of(job(spark, awkward_dir)) == baseline


def test_price_snapshot(spark, small_dir):
    rows = tuples(draws.price_snapshot(spark, small_dir))
    for *_, price, factor, snapshot in rows:
        assert snapshot == (price * factor).quantize(Decimal("0.01"), ROUND_HALF_UP)
    percents = [min(int(row[3] * 100), 99) for row in rows]
    assert_matches_distribution(percents, dict.fromkeys(range(95, 100), 1))


def test_uniform_choice(spark, medium_dir):
    categories = column(read_table(spark, medium_dir, CATALOG_WORDS), "category")
    sampled = column(draws.uniform_choice(spark, medium_dir), "category")
    assert_matches_distribution(sampled, dict.fromkeys(categories, 1))


def test_weighted_choice(spark, medium_dir):
    sampled_df = draws.weighted_choice(spark, medium_dir)
    orders_df = sampled_df.select("order_id", "drawn_basket_size").distinct()
    assert orders_df.count() == sampled_df.select("order_id").distinct().count()
    assert_matches_distribution(
        column(orders_df, "drawn_basket_size"), {1: 55, 2: 28, 3: 12, 4: 5}
    )
    assert_matches_distribution(column(sampled_df, "drawn_quantity"), QUANTITY_WEIGHTS)


def test_random_order_dates(spark, medium_dir):
    sampled_df = bind_test_dates(draws.random_order_dates)(spark, medium_dir)
    assert set(column(sampled_df, "window_start")) == {min(LAST_YEAR_DATE_WEIGHTS)}
    assert_matches_distribution(
        column(sampled_df, "drawn_date"), LAST_YEAR_DATE_WEIGHTS
    )


@pytest.mark.parametrize(("entity", "shape"), [("customer", 1.5), ("product", 1.2)])
def test_pareto_weights(spark, large_dir, entity, shape):
    weights_df = draws.pareto_weights(spark, large_dir).filter(col("entity") == entity)
    bins = column(weights_df, least(floor(log2("weight")), lit(5)))
    tail_probs = [2 ** (-shape * i) for i in range(6)] + [0]
    assert_matches_distribution(
        bins, {i: tail_probs[i] - tail_probs[i + 1] for i in range(6)}
    )


def test_weighted_sample(spark, medium_dir):
    sql = "SELECT product_id, sum(quantity)::BIGINT AS n FROM order_lines GROUP BY 1 HAVING n > 0"
    weights = dict(tuples(query(medium_dir, sql)))
    sample = tuples(draws.weighted_sample(spark, medium_dir))
    customer_ids = column(read_table(spark, medium_dir, CUSTOMERS), "customer_id")
    assert sorted(row[0] for row in sample) == sorted(customer_ids)
    assert all(weights[product_id] == weight for _, product_id, weight in sample)
    assert_matches_distribution([row[1] for row in sample], weights)


def test_synthetic_customers(spark, medium_dir):
    customers_df = bind_test_dates(synthesis.synth_customers)(spark, medium_dir)
    customer_count = read_table(spark, medium_dir, CUSTOMERS).count()
    assert sorted(column(customers_df, "customer_id")) == list(
        range(1, customer_count + 1)
    )
    assert find_violations(customers_df, CUSTOMERS, {}).isEmpty()
    assert all(
        re.fullmatch(r"[^@]+@example\.\w+", email)
        for email in column(customers_df, "email")
    )
    days_since_signup = [
        (AS_OF_DATE - day).days for day in column(customers_df, "signup_date")
    ]
    assert (min(days_since_signup), max(days_since_signup)) == (30, 540)


def test_synthetic_product_categories_are_uniform_regardless_of_vocabulary_size(spark):
    words = [
        (category, word_type, f"{word_type}{i}", Decimal(5), Decimal(9))
        for category, size in (("small", 40), ("large", 120))
        for word_type in ("adjective", "noun")
        for i in range(size)
    ]
    products_df = synthesis.generate_products(
        create_local_dataframe(spark, words, CATALOG_WORDS.struct), 300, seed=1
    )
    assert sorted(column(products_df, "product_id")) == list(range(1, 301))
    assert products_df.select("category", "product_name").distinct().count() == 300
    assert_matches_distribution(
        column(products_df, "category"), {"small": 1, "large": 1}
    )
    price_weights = {Decimal(f"{units}.99"): 1 for units in range(5, 9)}
    assert_matches_distribution(column(products_df, "unit_price"), price_weights)


def test_small_vocabulary_generates_all_distinct_names(spark, awkward_dir):
    names = column(synthesis.synth_products(spark, awkward_dir), "product_name")
    assert sorted(map(len, names)) == [8, 16, 24, 100, 100]


def test_synthetic_order_lines(spark, medium_dir):
    shop = read_shop(spark, medium_dir)
    lines = rows_of(bind_test_dates(synthesis.synth_order_lines)(spark, medium_dir))
    item_ids, order_ids, customer_ids, product_ids, quantities, paid_prices, dates = (
        zip(*lines, strict=True)
    )
    assert list(item_ids) == list(range(1, shop.orders.count() + 1))
    assert list(order_ids) == sorted(order_ids) and set(order_ids) == set(
        range(1001, order_ids[-1] + 1)
    )
    assert len(set(zip(order_ids, product_ids, strict=True))) == len(lines)
    order_headers = set(zip(order_ids, customer_ids, dates, strict=True))
    assert len(order_headers) == len(set(order_ids))
    assert_matches_distribution(quantities, QUANTITY_WEIGHTS)
    assert_matches_distribution(
        [day for *_, day in order_headers], LAST_YEAR_DATE_WEIGHTS
    )

    prices = dict(tuples(shop.products.select("product_id", "unit_price")))
    for product_id, price in zip(product_ids, paid_prices, strict=True):
        assert prices[product_id] * 95 - 1 <= price * 100 <= prices[product_id] * 100
    for sampled_ids, valid_ids in (
        (customer_ids, column(shop.customers, "customer_id")),
        (product_ids, prices),
    ):
        assert set(sampled_ids) <= set(valid_ids)
        assert sum(
            n for _, n in Counter(sampled_ids).most_common(len(valid_ids) // 100)
        ) > 0.08 * len(lines)


def test_line_count_is_exact_when_most_samples_are_duplicates(spark, small_dir):
    single_product_df = (
        read_table(spark, small_dir, PRODUCTS).orderBy("product_id").limit(1)
    )
    customers_df = read_table(spark, small_dir, CUSTOMERS)
    lines_df = synthesis.make_order_lines(
        customers_df, single_product_df, 200, AS_OF_DATE, seed=1
    )
    assert sorted(column(lines_df, "order_id")) == list(range(1001, 1201))


def test_staging_build(spark, small_dir, output_dir):
    sizes = {"customers": 501, "products": 20, "lines": 1000}
    report_df = bind_test_dates(datasets.staging_dataset_build)(
        spark, small_dir, output_dir=output_dir, **sizes
    )
    report_rows = rows_of(report_df)
    assert [row[:5] for row in report_rows] == [
        ("customers", 501, 501, 2, 0),
        ("orders", 1000, 1000, 2, 0),
        ("products", 20, 20, 1, 0),
    ]
    amount_sql = "quantity * unit_price_at_order::DECIMAL(10, 2)"
    exported = query(
        small_dir, f"SELECT sum({amount_sql}) FROM '{output_dir}/csv/orders/*.csv'"
    )
    assert [row[5] for row in report_rows] == [None, tuples(exported)[0][0], None]


def test_staging_build_exports_nothing_with_orphans(
    spark, small_dir, output_dir, monkeypatch
):
    orphan_lines_df = read_shop(spark, small_dir).orders
    monkeypatch.setattr(synthesis, "make_order_lines", lambda *_: orphan_lines_df)
    with pytest.raises(datasets.OrphanLinesError):
        bind_test_dates(datasets.staging_dataset_build)(
            spark, small_dir, output_dir=output_dir, customers=3
        )
    assert not Path(output_dir).exists()


def test_subset_contains_exactly_sampled_customers_and_related_rows(
    spark, awkward_dir, output_dir
):
    report_df = datasets.staging_subset(
        spark, awkward_dir, output_dir=output_dir, fraction=0.5
    )
    sampled_ids = set(column(report_df.filter("sampled"), "customer_id"))
    source = read_shop(spark, awkward_dir)
    subset = read_shop(spark, f"{output_dir}/subset")
    product_ids = set(column(source.products, "product_id"))
    lines = [
        row
        for row in rows_of(source.orders)
        if row[2] in sampled_ids and row[3] in product_ids
    ]
    sold_ids = {row[3] for row in lines}
    assert rows_of(subset.customers) == [
        row for row in rows_of(source.customers) if row[0] in sampled_ids
    ]
    assert rows_of(subset.products) == [
        row for row in rows_of(source.products) if row[0] in sold_ids
    ]
    assert lines and rows_of(subset.orders) == lines
    line_counts = dict(
        tuples(report_df.filter("line_count > 0").select("customer_id", "line_count"))
    )
    assert line_counts == Counter(row[2] for row in lines)


def test_subset_does_not_overwrite_input(spark, tmp_path):
    data_dir = make_input_dir(tmp_path / "subset")
    with pytest.raises(ValueError, match="taken from"):
        datasets.staging_subset(spark, data_dir, output_dir=str(tmp_path))


def test_subset_samples_ten_percent_by_default(spark, medium_dir):
    sampled = column(datasets.staging_subset(spark, medium_dir), "sampled")
    assert_matches_distribution(sampled, {True: 1, False: 9})
