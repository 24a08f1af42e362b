"""Generate candidate item pairs from multi-basket signatures.

A few wholesale orders that each cover much of the catalog make almost any two items co-occur. But
if an item can miss ``slack`` of its baskets and still qualify, it shares at least k of its first
``slack + k`` with every match, for any k up to its minimum overlap. Each k-combination of that
prefix is therefore a signature, and only items with a common signature become candidates. Each
additional basket in a signature reduces false positives by the same factor as the first.
"""

import json
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.operators.joins import lookup_join, build_tile_keys
from tillwise.workspace import materialize

# Maximum slack by signature length, which limits an item to 126 signatures per length.
_MOST_SLACK = {4: 5, 3: 7, 2: 14}
# Each item's baskets are stored in an array column, which must stay small.
_MAX_BASKETS = 64


def max_signature_length(basket_count: Column, slack: Column) -> Column:
    """Return the longest signature length allowed by ``basket_count`` and ``slack``, or 0."""
    eligible_lengths = [
        when(
            slack.between(0, max_slack)
            & basket_count.between(slack + length, _MAX_BASKETS),
            length,
        )
        for length, max_slack in _MOST_SLACK.items()
    ]
    return coalesce(*eligible_lengths, lit(0))


def find_signature_matches(
    basket_items: DataFrame, profile_columns: Sequence[str]
) -> DataFrame:
    """Return one row per signature shared by item_a < item_b, with both items' profile columns.

    ``basket_items`` has ``basket`` and its ``width``, and the item's ``slack``, ``signed`` (its
    signature length) and ``profile_columns``. ``unshared`` is a lower bound on the number of
    baskets that contain item_a but not item_b. Hash collisions can only add rows or lower that
    bound, so they cause no false negatives.
    """
    sorted_baskets = sort_array(collect_list(struct("width", "basket")))["basket"]
    items = basket_items.groupBy(
        *dict.fromkeys([*profile_columns, "slack", "signed"])
    ).agg(transform(sorted_baskets, lambda basket: xxhash64(basket)).alias("marks"))
    # Two items match at the shorter of their signature lengths, so generate shorter ones too.
    item_lengths = materialize(items).withColumn(
        "length", explode(sequence(lit(2), "signed"))
    )
    indices = explode(_index_combinations()[col("length")][col("slack").cast("int")])
    signature = xxhash64(transform("choice", lambda index: col("marks")[index]))
    item_signatures = item_lengths.withColumn("choice", indices).withColumn(
        "signature", signature
    )
    signature_counts = item_signatures.groupBy("signature").agg(
        count("*").alias("signers")
    )
    shared_signatures = lookup_join(
        item_signatures,
        materialize(signature_counts.filter(col("signers") > 1)),
        "signature",
    )

    def build_join_side(
        suffix: str, tile: Column, b_is_max_length: Column
    ) -> DataFrame:
        item_columns = [
            col(name).alias(name + suffix) for name in (*profile_columns, "marks")
        ]
        return shared_signatures.select(
            "signature",
            tile.alias("tile"),
            b_is_max_length.alias("kind"),
            *item_columns
        )

    is_max_length = col("length") == col("signed")
    assigned_tile, all_tiles = build_tile_keys(
        shared_signatures, size="signers", spread_by="item"
    )
    matching_kinds = explode(
        when(is_max_length, lit([True, False])).otherwise(lit([True]))
    )
    left = build_join_side("_a", assigned_tile, matching_kinds)
    right = build_join_side("_b", all_tiles, is_max_length)
    matches = left.join(right, ["signature", "tile", "kind"]).filter(
        col("item_a") < col("item_b")
    )
    return matches.withColumn("unshared", size(array_except("marks_a", "marks_b")))


def _index_combinations() -> Column:
    """Build a lookup array of all k-combinations of ``range(slack + k)``, indexed by [k][slack]."""
    lookup = [
        [
            list(combinations(range(slack + k), k))
            for slack in range(_MOST_SLACK.get(k, -1) + 1)
        ]
        for k in range(max(_MOST_SLACK) + 1)
    ]
    return from_json(lit(json.dumps(lookup)), "array<array<array<array<int>>>>")
