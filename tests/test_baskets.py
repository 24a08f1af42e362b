"""Test item pairs, frequent itemsets, connected components and offers against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, greatest, lit

from tests.support import rows_of, tuples
from tillwise.operators import joins, overlap, signatures
from tillwise.operators.components import connected_components
from tillwise.operators.itemsets import find_frequent_itemsets
from tillwise.operators.offers import top_unpurchased_products
from tillwise.session import create_local_dataframe
from tillwise.workspace import materialize

BASKETS = [
    sorted(random.Random(i).sample(range(6 + i % 20 + width), width))
    for i, width in enumerate([1, 2, 2, 3, 3, 4, 5, 6, 9] * 8 + [15, 15, 18])
]
BASKETS += BASKETS[3:9] + BASKETS[-2:-1]


@pytest.fixture
def holdings(spark, monkeypatch):
    """Return ``BASKETS`` as a DataFrame, lowering thresholds so many count as wide and are tiled."""
    monkeypatch.setattr(overlap, "_SHORT_WIDTH", 2)
    monkeypatch.setattr(overlap, "_NARROW_WIDTH", 3)
    monkeypatch.setattr(joins, "_TILE_ROWS", 2)
    rows = [(item, basket, 1) for basket, items in enumerate(BASKETS) for item in items]
    return create_local_dataframe(spark, rows, "item bigint, basket bigint, weight int")


def count_itemsets(size):
    return Counter(
        itemset for items in BASKETS for itemset in combinations(items, size)
    )


@pytest.mark.parametrize(("least", "one_in"), [(1, 1000), (3, 1000), (2, 3)])
def test_overlapping_items(holdings, least, one_in):
    item_counts = {item: count for (item,), count in count_itemsets(1).items()}
    expected = [
        (a, b, item_counts[a], item_counts[b], pair_count)
        for (a, b), pair_count in sorted(count_itemsets(2).items())
        if pair_count >= least
        and pair_count * one_in >= max(item_counts[a], item_counts[b])
    ]
    result = overlap.find_overlapping_items(
        holdings, lambda count: greatest(lit(least), ceil(count / one_in))
    )
    assert expected and rows_of(result.pairs) == expected


@pytest.mark.parametrize(
    ("rows", "weights"), [(199_999, {0: 1, 1: 1, 2: 1}), (200_000, {0: 2, 2: 1})]
)
def test_large_distinct_or_duplicate_baskets_are_counted_without_pair_explosion(
    spark, rows, weights
):
    large_df = spark.range(rows).selectExpr(
        "id % 100000 AS item", "id div 100000 AS basket"
    )
    small_df = create_local_dataframe(spark, [(5, 2), (6, 2), (7, 3)], large_df.schema)
    basket_items_df = materialize(large_df.union(small_df).withColumn("weight", lit(1)))
    result = overlap.find_overlapping_items(basket_items_df, lambda _: lit(3))
    assert rows_of(result.pairs) == [(5, 6, 3, 3, 3)]
    assert rows_of(result.meetings) == [(5, 6, *basket) for basket in weights.items()]


def test_identical_baskets_are_deduplicated_before_pairing(spark):
    basket_items_df = spark.range(60_000).selectExpr(
        "id % 30 AS item", "id div 30 AS basket", "1 AS weight"
    )
    result = overlap.find_overlapping_items(basket_items_df, lambda _: lit(3))
    assert rows_of(result.meetings) == [
        (*pair, 0, 2000) for pair in combinations(range(30), 2)
    ]


def test_hash_collisions_do_not_merge_distinct_baskets(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_contents_hash", lambda: F.min(lit(0)))
    baskets = [range(8), range(1, 9), range(8), range(20, 28)]
    rows = [(item, basket, 1) for basket, items in enumerate(baskets) for item in items]
    basket_items_df = create_local_dataframe(
        spark, rows, "item bigint, basket bigint, weight int"
    )
    pairs_df = overlap.find_overlapping_items(basket_items_df, lambda _: lit(1)).pairs
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert {(a, b): pair_count for a, b, *_, pair_count in tuples(pairs_df)} == expected


@pytest.mark.parametrize(
    ("orders", "draws", "needed"), [(40, 15, 12), (60, 15, 10), (60, 3, 3)]
)
def test_signatures_reduce_candidate_pairs_for_bulk_orders(
    spark, monkeypatch, orders, draws, needed
):
    rng = random.Random(draws)
    baskets_by_item = [set(rng.choices(range(orders), k=draws)) for _ in range(2000)]
    baskets_by_item += [baskets | {0} for baskets in baskets_by_item[:20]]
    rows = [
        (item, basket, 1)
        for item, baskets in enumerate(baskets_by_item)
        for basket in baskets
    ]
    basket_items_df = materialize(
        create_local_dataframe(spark, rows, "item bigint, basket bigint, weight int")
    )
    result = overlap.find_overlapping_items(basket_items_df, lambda _: lit(needed))
    assert rows_of(result.pairs.select("item_a", "item_b", "shared")) == [
        (a, b, pair_count)
        for a, b in combinations(range(len(baskets_by_item)), 2)
        if (pair_count := len(baskets_by_item[a] & baskets_by_item[b])) >= needed
    ]

    monkeypatch.setattr(signatures, "_MOST_SLACK", {})
    per_basket_result = overlap.find_overlapping_items(
        basket_items_df, lambda _: lit(needed)
    )
    assert 4 * result.proposals.count() < per_basket_result.proposals.count()


def test_frequent_itemsets(holdings):
    expected = {
        items: n
        for size in (2, 3, 4)
        for items, n in count_itemsets(size).items()
        if n >= 3
    }
    actual = {
        tuple(items): n for items, n in tuples(find_frequent_itemsets(holdings, 3, 4))
    }
    assert actual == expected
    assert max(map(len, actual)) == 4


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_nodes = random.Random(1).sample(range(300), 300)
    star_edges = [(500, leaf) for leaf in range(400, 500)]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1), (-1, -3), (-2, -2)]
    edges_df = create_local_dataframe(
        spark, [*pairwise(chain_nodes), *star_edges, *cycle_edges], "a bigint, b bigint"
    )
    expected = [(-2, -3), (-1, -3)]
    expected += [(node, 0) for node in range(1, 300)] + [
        (node, 400) for node in range(401, 501)
    ]
    assert rows_of(connected_components(edges_df)) == expected


@pytest.mark.parametrize("count", [1, 10])
def test_top_unpurchased_products_scans_past_purchased_items(spark, as_if_large, count):
    rng = random.Random(count)
    rankings = {"long": rng.sample(range(120), 120), "short": [3, 1, 2], "absent": []}
    customers = list(enumerate(["long"] * 12 + ["short"] * 3 + ["absent"]))
    purchases_by_customer = {
        customer_id: rankings[ranking_key][: customer_id % 12 * 11]
        + rng.sample(range(120), customer_id * 7)
        for customer_id, ranking_key in customers
    }
    ranking_rows = [
        (ranking_key, item, i)
        for ranking_key, items in rankings.items()
        for i, item in enumerate(items)
    ]
    purchase_rows = [
        (customer_id, item)
        for customer_id, items in purchases_by_customer.items()
        for item in items
    ]
    offers_df = top_unpurchased_products(
        create_local_dataframe(
            spark, ranking_rows, "shelf string, product_id bigint, position int"
        ),
        ["position"],
        create_local_dataframe(spark, customers, "customer_id bigint, shelf string"),
        create_local_dataframe(
            spark, purchase_rows, "customer_id bigint, product_id bigint"
        ),
        count,
    )
    assert rows_of(offers_df.select("customer_id", "offer_rank", "product_id")) == [
        (customer_id, rank, item)
        for customer_id, ranking_key in customers
        for rank, item in enumerate(
            [
                i
                for i in rankings[ranking_key]
                if i not in purchases_by_customer[customer_id]
            ][:count],
            1,
        )
    ]
