"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth collects each basket into one row and has no size limit, so a few large, repeated
baskets make it enumerate exponentially many itemsets. This module builds itemsets level by level
instead, as in Eclat (Zaki, TKDE 2000): two frequent itemsets that differ only in their last item
are merged into a candidate whose baskets are the intersection of theirs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_union, col, lit, struct

from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.overlap import find_overlapping_items
from tillwise.workspace import materialize


def find_frequent_itemsets(
    basket_items_df: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` items found in at least ``min_baskets`` baskets.

    See :func:`find_overlapping_items` for the input schema. The result has the sorted ``items``
    and their exact support count in ``baskets``.
    """
    if max_size < 2:
        raise ValueError("A set has at least two items.")
    level_dfs = []
    for size in range(2, max_size + 1):
        overlaps = find_overlapping_items(basket_items_df, lambda _: lit(min_baskets))
        frequent_df = materialize(overlaps.pairs.select("item_a", "item_b", "shared"))
        itemset = (
            array("item_a", "item_b") if size == 2 else array_union("item_a", "item_b")
        )
        level_dfs.append(
            frequent_df.select(itemset.alias("items"), col("shared").alias("baskets"))
        )
        if size == max_size or frequent_df.isEmpty():
            break
        # Itemsets become the next level's items. Only those with the same prefix share a basket key.
        occurrences_df = lookup_join(
            overlaps.meetings, frequent_df, ["item_a", "item_b"], "left_semi"
        )
        basket_key = struct("basket", col("item_a").alias("stem")).alias("basket")
        basket_items_df = materialize(
            occurrences_df.select(itemset.alias("item"), basket_key, "weight")
        )
    return union_by_name(level_dfs)
