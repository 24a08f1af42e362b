"""Selection of the top-ranked products that each customer has not yet purchased.

Joining customers to full rankings would be quadratic, and truncating the rankings would miss offers
for customers who already own the top products. Rankings are paginated instead: every customer gets
the first page, and a following page only when their purchases nearly fill the previous one. The
cost is linear in the number of purchases and the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    size,
)

from tillwise.operators.groups import top_n_per_group
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import SortOrder, number_within_groups
from tillwise.operators.shares import repartition_for_size
from tillwise.workspace import materialize

_EXTRA_CANDIDATES_PER_PAGE = 16


def top_unpurchased_products(
    shelves: DataFrame,
    order_by: SortOrder,
    shoppers: DataFrame,
    purchases: DataFrame,
    count: int,
) -> DataFrame:
    """Return the top ``count`` unpurchased products from each customer's shelf (candidate list).

    ``shelves`` has ``shelf``, ``product_id`` and the ranking columns used by ``order_by``.
    ``shoppers`` has one ``shelf`` per ``customer_id``, and ``purchases`` has ``customer_id`` and
    ``product_id``; both should be stored or materialized. The result has ``customer_id``, a
    1-based ``offer_rank`` and the columns of ``shelves``.
    """
    ranked_df = materialize(number_within_groups(shelves, "shelf", order_by, "place"))
    page_size = count + _EXTRA_CANDIDATES_PER_PAGE
    page_keys = ["customer_id", "shelf", "page_start"]

    num_purchases = purchases.count()
    max_offers = shoppers.count() * count
    customer_products_df = purchases.select("customer_id", "product_id")
    purchased_df = lookup_join(
        customer_products_df, shoppers, "customer_id", expected=num_purchases
    )
    ranks_df = ranked_df.select("shelf", "product_id", "place")
    ranked_purchases_df = lookup_join(
        purchased_df, ranks_df, ["shelf", "product_id"], expected=num_purchases
    )
    paged_df = ranked_purchases_df.withColumn(
        "page_start", col("place") - col("place") % page_size
    )
    purchased_ranks_df = materialize(
        repartition_for_size(paged_df, num_purchases, *page_keys)
        .groupBy(*page_keys)
        .agg(collect_set("place").alias("taken"))
    )
    first_pages_df = shoppers.withColumn("page_start", lit(0))
    next_pages_df = purchased_ranks_df.filter(
        size("taken") > _EXTRA_CANDIDATES_PER_PAGE
    ).withColumn("page_start", col("page_start") + page_size)
    page_ranks = sequence(col("page_start"), col("page_start") + page_size - 1)
    unpurchased_ranks = F.slice(
        array_except(page_ranks, coalesce("taken", array())), 1, count
    )
    candidates_df = (
        repartition_for_size(
            first_pages_df.select(*page_keys).union(next_pages_df.select(*page_keys)),
            num_purchases,
            *page_keys
        )
        .join(
            repartition_for_size(purchased_ranks_df, num_purchases, *page_keys),
            page_keys,
            "left",
        )
        .select("customer_id", "shelf", explode(unpurchased_ranks).alias("place"))
    )
    partitioned_df = repartition_for_size(candidates_df, max_offers, "customer_id")
    top_candidates_df = top_n_per_group(
        partitioned_df, ["customer_id"], ["place"], count, "offer_rank"
    )
    offers_df = lookup_join(
        top_candidates_df,
        ranked_df,
        ["shelf", "place"],
        keys_from=candidates_df,
        expected=max_offers,
    )
    return offers_df.drop("place")
