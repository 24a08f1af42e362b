"""Exact set-overlap join: find the item pairs that share enough baskets.

A basket is any set of items, such as an order or a customer's purchase history. Generating all
pairs in a basket is quadratic in its width (item count), which is infeasible for a huge basket.
Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids this: an item that needs ``t``
shared baskets can defer its ``t - 1`` widest and still co-occur with every match in one of the
rest. Deferred baskets generate no candidates and are only probed for pairs that can still qualify.

Items with slightly more wide baskets than they can defer are matched on multi-basket
``signatures``. Only items in very many wide baskets fall back to full pair generation.

Long baskets with identical items, such as recurring orders, are deduplicated and weighted.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    when,
    xxhash64,
)

from tillwise.operators.joins import lookup_join, build_tile_keys
from tillwise.operators.shares import repartition_for_size
from tillwise.operators.signatures import max_signature_length, find_signature_matches
from tillwise.workspace import materialize

# Baskets up to this width generate too few pairs to be worth deduplicating.
_SHORT_WIDTH = 6
# Up to this width, generating all of a basket's pairs is cheaper than probing it later.
_NARROW_WIDTH = 64
_NO_CUTOFF = 2**62
# Approximate pairs per item in a basket of _SHORT_WIDTH. Only used for partition sizing.
_PAIRS_PER_BASKET_ITEM = 3

_PROFILE_COLUMNS = ("item", "size", "wide", "cutoff", "aside", "signed")
_PAIR_COLUMNS = ("item_a", "item_b", "size_a", "size_b")


class OverlapResult(NamedTuple):
    """The result of an overlap join.

    ``pairs`` has item_a < item_b, their basket counts size_a and size_b, and the shared count.
    ``meetings`` lists co-occurrences (item_a, item_b, basket, weight), complete for ``pairs``.
    ``proposals`` has one row per generated candidate, duplicates included, to measure the work.
    """

    pairs: DataFrame
    meetings: DataFrame
    proposals: DataFrame


def find_overlapping_items(
    basket_items: DataFrame,
    item_threshold: Callable[[Column], Column],
    pair_threshold: Callable[[Column, Column], Column] | None = None,
) -> OverlapResult:
    """Find the item pairs whose shared basket count meets the overlap thresholds.

    ``basket_items`` must be materialized, with distinct ``item``, ``basket`` rows and a ``weight``
    column giving the number of baskets that each basket represents.

    ``item_threshold`` maps an item's basket count to its minimum overlap with any other item.
    ``pair_threshold`` can raise that minimum based on the basket counts of both items.
    """
    row_count = basket_items.count()
    basket_stats = _find_wide_or_duplicate_baskets(basket_items)
    # From here on, width 0 is the sentinel for a narrow basket.
    with_widths = (
        lookup_join(basket_items, basket_stats, "basket", "left", expected=row_count)
        .fillna({"width": 0})
        .withColumn("weight", coalesce("pooled_weight", "weight"))
        .filter(col("weight") > 0)
    )
    profiles = materialize(_build_item_profiles(with_widths, item_threshold))
    with_profiles = lookup_join(
        with_widths, profiles, "item", keys_from=basket_items, expected=row_count
    )

    min_overlap = greatest(item_threshold(col("size_a")), item_threshold(col("size_b")))
    if pair_threshold:
        min_overlap = greatest(
            min_overlap, pair_threshold(col("size_a"), col("size_b"))
        )
    cooccurrences = _find_cooccurrences(
        with_profiles.filter(col("width") == 0), row_count, wide=False
    )
    has_wide = not basket_stats.filter(col("width") > 0).isEmpty()
    if has_wide:
        wide_basket_items = materialize(with_profiles.filter(col("width") > 0))
        prefix_rows = wide_basket_items.filter(col("width") < col("cutoff"))
        cooccurrences = cooccurrences.union(
            _find_cooccurrences(prefix_rows, row_count, wide=True)
        )
    candidates = cooccurrences.select("item_a", "item_b")
    cooccurrences = cooccurrences.filter(least("size_a", "size_b") >= min_overlap)
    pair_weights = cooccurrences.drop("basket")
    if has_wide and not profiles.filter(col("signed") > 0).isEmpty():
        signature_matches = find_signature_matches(
            wide_basket_items.filter(col("signed") > 0), _PROFILE_COLUMNS
        )
        candidates = candidates.union(signature_matches.select("item_a", "item_b"))
        viable_matches = signature_matches.filter(
            col("wide_a") - col("unshared") >= min_overlap
        )
        pair_weights = pair_weights.union(
            viable_matches.withColumn("weight", lit(0)).select(*pair_weights.columns)
        )

    group_columns = pair_weights.drop("weight").columns
    by_pair = repartition_for_size(
        pair_weights, row_count * _PAIRS_PER_BASKET_ITEM, "item_a", "item_b"
    )
    pair_counts = by_pair.groupBy(*group_columns).agg(F.sum("weight").alias("shared"))
    result = OverlapResult(
        pair_counts,
        cooccurrences.select("item_a", "item_b", "basket", "weight"),
        candidates,
    )
    if has_wide:
        result = _add_deferred_baskets(result, wide_basket_items, min_overlap)
    qualifying_pairs = result.pairs.filter(col("shared") >= min_overlap).select(
        *_PAIR_COLUMNS, "shared"
    )
    return result._replace(pairs=qualifying_pairs)


def _find_wide_or_duplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Return wide or duplicated baskets with their width (null if narrow) and pooled weight.

    The first basket in each group of duplicates gets the group's total weight; the rest get 0.
    """
    long_baskets = materialize(
        basket_items.groupBy("basket", "weight")
        .agg(count("*").alias("width"), _contents_hash().alias("hash"))
        .filter(col("width") > _SHORT_WIDTH)
    )
    delta_expr = stack(lit(2), "first", "weight", "basket", -col("weight")).alias(
        "basket", "gain"
    )
    weight_deltas = _find_duplicate_baskets(long_baskets, basket_items).select(
        delta_expr
    )
    net_deltas = weight_deltas.groupBy("basket").agg(F.sum("gain").alias("gain"))
    is_wide = col("width") > _NARROW_WIDTH
    return materialize(
        long_baskets.join(net_deltas, "basket", "left")
        .filter(is_wide | isnotnull("gain"))
        .select(
            "basket",
            when(is_wide, col("width")).alias("width"),
            (col("weight") + col("gain")).alias("pooled_weight"),
        )
    )


def _contents_hash() -> Column:
    """Return an order-independent aggregate hash of a basket's items, without collecting them."""
    return bit_xor(xxhash64("item"))


def _find_duplicate_baskets(baskets: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Find duplicates of the ``first`` basket per width and hash, verified item by item."""
    canonical = baskets.groupBy("width", "hash").agg(F.min("basket").alias("first"))
    candidates = lookup_join(baskets, canonical, ["width", "hash"]).filter(
        col("basket") != col("first")
    )
    candidates = materialize(candidates.select("basket", "first", "weight"))
    if candidates.isEmpty():
        return candidates
    candidate_items = materialize(
        lookup_join(basket_items, candidates.drop("weight"), "basket")
    )
    reference_items = basket_items.select(col("basket").alias("first"), "item")
    collisions = (
        lookup_join(candidate_items, reference_items, ["first", "item"], "left_anti")
        .select("basket")
        .distinct()
    )
    return candidates.join(collisions, "basket", "left_anti")


def _build_item_profiles(
    basket_items: DataFrame, item_threshold: Callable[[Column], Column]
) -> DataFrame:
    """Count the total (``size``), ``wide`` and deferred (``aside``) baskets of each eligible item.

    An item defers the baskets whose width is at least its cutoff. Each window partition holds an
    item's distinct basket widths, of which there are at most sqrt(2n) for n input rows.
    """
    item_window = Window.partitionBy("item")
    by_width = (
        basket_items.groupBy("item", "width")
        .agg(
            F.sum("weight").alias("baskets"),
            count_if(col("width") > 0).alias("wide_rows"),
        )
        .withColumn("size", F.sum("baskets").over(item_window))
        .withColumn(
            "as_wide", F.sum("baskets").over(item_window.orderBy(desc("width")))
        )
    )
    min_overlap = item_threshold(col("size"))
    can_defer = (col("width") > 0) & (col("as_wide") < min_overlap)
    return (
        by_width.filter(col("size") >= min_overlap)
        .groupBy("item", "size")
        .agg(
            F.min(when(can_defer, col("width")).otherwise(_NO_CUTOFF)).alias("cutoff"),
            F.max(when(can_defer, col("as_wide")).otherwise(0)).alias("aside"),
            F.max(when(col("width") > 0, col("as_wide")).otherwise(0)).alias("wide"),
            F.sum("wide_rows").alias("wide_rows"),
        )
        .withColumn("slack", col("wide") - min_overlap)
        .withColumn("signed", max_signature_length(col("wide_rows"), col("slack")))
    )


def _find_cooccurrences(prefix_rows: DataFrame, size: int, *, wide: bool) -> DataFrame:
    """Return one row per item pair and shared basket that neither item has deferred.

    Wide baskets use a tiled self-join that skips pairs where both items have signatures. For
    narrow baskets the join sides are identical, so Spark reuses one shuffle. ``prefix_rows`` has
    at most ``size`` rows.
    """

    def build_join_side(
        suffix: str, tile: Column, b_has_signatures: Column
    ) -> DataFrame:
        profile_columns = [col(name).alias(name + suffix) for name in _PROFILE_COLUMNS]
        return prefix_rows.select(
            "basket",
            "weight",
            tile.alias("tile"),
            b_has_signatures.alias("kind"),
            *profile_columns
        )

    tile_keys = kind_keys = lit(0), lit(0)
    if wide:
        has_signatures = col("signed") > 0
        tile_keys = build_tile_keys(prefix_rows, size="width", spread_by="item")
        kind_keys = (
            explode(array_distinct(array(lit(False), ~has_signatures))),
            has_signatures,
        )
    join_keys = ["basket", "weight", "tile", "kind"]
    # Exclude constant keys: Spark drops them from the join and would reshuffle on the rest.
    partition_keys = join_keys if wide else join_keys[:2]
    left, right = (
        repartition_for_size(df, size, *partition_keys)
        for df in map(build_join_side, ("_a", "_b"), tile_keys, kind_keys)
    )
    joined = left.join(right, join_keys)
    return joined.filter(col("item_a") < col("item_b")).drop("tile", "kind")


def _both_have_signatures() -> Column:
    return least("signed_a", "signed_b") > 0


def _add_deferred_baskets(
    result: OverlapResult, wide_basket_items: DataFrame, min_overlap: Column
) -> OverlapResult:
    """Count deferred baskets for pairs that can still reach ``min_overlap``; prune the rest."""
    # The item with the lower cutoff has deferred every basket that is not counted yet.
    a_has_lower_cutoff = col("cutoff_a") <= col("cutoff_b")
    deferred_count = when(a_has_lower_cutoff, col("aside_a")).otherwise(col("aside_b"))
    deferred_count = when(_both_have_signatures(), col("wide_a")).otherwise(
        deferred_count
    )
    candidates = materialize(
        result.pairs.withColumn(
            "uncounted", least(deferred_count, "wide_a", "wide_b")
        ).filter(col("shared") + col("uncounted") >= min_overlap)
    )
    matches = _probe(candidates.filter(col("uncounted") > 0), wide_basket_items)
    counts = candidates.select(*_PAIR_COLUMNS, "shared").union(
        matches.select(*_PAIR_COLUMNS, "weight")
    )
    return result._replace(
        pairs=counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared")),
        meetings=result.meetings.union(matches.select(*result.meetings.columns)),
    )


def _probe(pairs: DataFrame, wide_basket_items: DataFrame) -> DataFrame:
    """Return one row per pair and shared basket that has not been counted yet.

    Joins on the less frequent item first, to avoid skew on a bestseller's key.
    """
    a_is_rarer = array("wide_a", "size_a") <= array("wide_b", "size_b")
    rarer_item = when(a_is_rarer, col("item_a")).otherwise(col("item_b"))
    other_item = when(a_is_rarer, col("item_b")).otherwise(col("item_a"))
    assigned_tile, all_tiles = build_tile_keys(pairs, size="wide", spread_by="basket")
    tiled_items = wide_basket_items.select(
        "item", assigned_tile.alias("tile"), "basket", "width", "weight"
    )
    candidates = (
        pairs.withColumns({"item": rarer_item, "wide": least("wide_a", "wide_b")})
        .withColumn("tile", all_tiles)
        .join(tiled_items, ["item", "tile"])
        .filter(
            _both_have_signatures() | (col("width") >= least("cutoff_a", "cutoff_b"))
        )
        .withColumn("item", other_item)
    )
    return lookup_join(
        candidates,
        wide_basket_items.select("item", "basket"),
        ["item", "basket"],
        "left_semi",
    )
