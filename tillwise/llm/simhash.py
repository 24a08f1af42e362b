"""Near-duplicate detection with SimHash, using meet-in-the-middle hashing of Hamming balls.

Two fingerprints are within Hamming distance r if and only if their Hamming balls of radius r / 2
intersect. Each distinct fingerprint is therefore exploded into the variants in its ball, and a
single shuffle on the variant co-locates all neighbours. Bucket size is bounded by the ball size
(65 for a distance of 2), so there are no hot keys regardless of the corpus.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    concat_ws,
    explode,
    first,
    lit,
    lower,
    lpad,
    split,
    struct,
    to_json,
    xxhash64,
)

from tillwise.llm.batches import (
    expand_ranges,
    temp_column_name,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from tillwise.llm.duplicate_groups import label_connected_components
from tillwise.llm.hashing import xxh64_ranges
from tillwise.llm.words import ASCII_WHITE_SPACE, split_words
from tillwise.operators.groups import first_per_group, top_n_per_group
from tillwise.session import get_shuffle_partitions
from tillwise.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
# Above this distance, a Hamming ball has more than 43,745 variants.
_DISTANCE_LIMIT = 6
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(
    documents: DataFrame, *, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``simhash`` column with each text's 64-bit fingerprint as a long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, including duplicates, so ties resolve to 0. A text
    shorter than a shingle is treated as one shingle. Null texts and texts with no words get 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_struct_fields(
        documents, apply_text_udf(text, "simhash long", lambda: fingerprint_fn)
    )


def simhash_groups(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the minimum key in the row's connected component, and is null only if every
    key in the component is null. Duplicate rows are preserved. Other columns are ignored.
    """
    input_df = documents.select(col(key).alias("id"), col(text).alias("text"))
    fingerprint_hex = lower(lpad(F.hex("node"), 16, "0"))
    components_df = _assign_groups(input_df, shingle_words, max_distance)
    return components_df.select(
        col("id").alias(key), fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, preserving all columns.

    The row with the smallest key is kept (nulls last). Ties are broken by a hash of the text and
    then by the remaining columns, so the result is deterministic even with duplicate rows.
    """
    text_hash = xxhash64(sanitize_text(text))
    input_df = documents.select(key, text_hash, text).toDF("id", "digest", "text")
    components_df = _assign_groups(input_df, shingle_words, max_distance)
    canonical_df = first_per_group(
        components_df, ["component"], [asc_nulls_last("id"), "digest"]
    )

    join_key = temp_column_name()
    rank_col = temp_column_name()
    other_cols = documents.drop(text).columns
    tiebreaker = to_json(
        struct(*(col("`" + name.replace("`", "``") + "`") for name in other_cols))
    )
    # Deduplicate in the only shuffle of the texts. A plain column key lets the join reuse it.
    keyed_df = documents.withColumn(join_key, concat_ws(" ", text_hash, key))
    deduplicated_df = top_n_per_group(keyed_df, [join_key], [tiebreaker], 1, rank_col)
    canonical_keys_df = canonical_df.select(
        concat_ws(" ", "digest", "id").alias(join_key)
    )
    return deduplicated_df.join(canonical_keys_df, join_key, "left_semi").drop(
        join_key, rank_col
    )


def neighbour_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges connecting all fingerprints within Hamming distance ``max_distance``.

    The input must have a single long column. Fingerprints that share a variant are linked to the
    one nearest that variant rather than pairwise. This preserves connectivity, because any two
    neighbours share a variant whose nearest fingerprint is within range of both. An edge may be
    returned once for each variant that produced it.
    """
    if not 0 <= max_distance <= _DISTANCE_LIMIT:
        raise ValueError(f"The distance must be from 0 to {_DISTANCE_LIMIT} bits.")
    masks = split(
        lit(",".join(map(str, _hamming_ball_masks((max_distance + 1) // 2)))), ","
    )
    # Each row explodes into a full Hamming ball, so partitions must not be coalesced by size.
    # Repartition by a hash, because Spark would optimize away a repartition on the grouping key.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct_df = (
        fingerprints.toDF("node")
        .distinct()
        .repartition(num_partitions, xxhash64("node"))
    )
    variants_df = distinct_df.select(
        "node", explode(masks.cast("array<long>")).alias("mask")
    )
    # Shuffle the mask instead of the fingerprint: it is mostly zeros and compresses well.
    variants_df = variants_df.select(
        col("node").bitwiseXOR(col("mask")).alias("variant"), "mask"
    )
    variant_window = Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    nearest_mask = first("mask").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates_df = variants_df.withColumn("nearest", nearest_mask).select(
        col("variant").bitwiseXOR(col("nearest")).alias("left"),
        col("variant").bitwiseXOR(col("mask")).alias("right"),
    )
    return candidates_df.filter(
        bit_count(col("left").bitwiseXOR(col("right"))).between(1, max_distance)
    )


def _assign_groups(df: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Replace ``text`` with its fingerprint (``node``) and component. Requires an ``id`` column."""
    hashed_df = with_fingerprints(df, shingle_words=shingle_words).drop("text")
    nodes_df = materialize(hashed_df.withColumnRenamed("simhash", "node"))
    return label_connected_components(
        nodes_df, neighbour_links(nodes_df.select("node"), max_distance)
    )


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` bits set."""
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    return [
        sum(flips) for count in range(radius + 1) for flips in combinations(bits, count)
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = split_words(texts, ASCII_WHITE_SPACE)
    word_counts = np.diff(words.bounds)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    first_word_idx = expand_ranges(words.bounds[:-1], shingle_counts)
    end_offsets = (
        words.offsets[first_word_idx + np.repeat(shingle_sizes, shingle_counts)] - 1
    )
    hashes = xxh64_ranges(
        words.data, words.offsets[first_word_idx], end_offsets, _HASH_SEED
    )

    # Build one histogram per (text, hash byte) to count eight bits at a time.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]
