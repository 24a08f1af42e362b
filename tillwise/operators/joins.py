"""Join and union helpers that handle key skew and minimise shuffling."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwise.operators.shares import repartition_for_size, estimate_num_partitions
from tillwise.session import get_shuffle_partitions
from tillwise.workspace import materialize

# A hot key is salted until each salt holds at most this fraction of an average task's rows.
_TASK_SHARE_PER_SALT = 0.25
# Sample fraction and minimum sampled count for hot key detection. The join itself uses all rows.
_KEY_SAMPLE_FRACTION = 0.05
_MIN_HOT_KEY_COUNT = 4
# Target number of rows per key for each task of a many-to-many join.
_TILE_ROWS = 256

# Hot keys, cached by the query plan they were counted from. They only affect partitioning, so
# a stale entry can hurt performance but never changes a result.
_hot_key_cache: dict[tuple[int, int], dict[int, list[int]]] = {}
_MAX_CACHED_PLANS = 256


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def lookup_join(
    rows: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    expected: int = 0,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a dimension table with no hot keys.

    A dimension within the session's broadcast threshold is left for Spark to broadcast. If only
    ``rows`` is that small, the dimension is pre-filtered with a semi join before any shuffle. If
    both sides are large, hot keys are salted.

    The last two strategies need an extra scan of the keys in ``rows``. If that is expensive, pass
    a cheaper ``keys_from`` table that contains every matching key with a similar distribution.

    Pass an approximate row count as ``expected`` to bound the rows sorted per salted join task.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension_df):
        return rows.join(dimension_df, join_keys, how)
    key_source_df = rows if keys_from is None else keys_from
    keys_df = key_source_df.select(*join_keys)
    if fits_broadcast(key_source_df):
        return rows.join(
            dimension_df.join(keys_df.distinct(), join_keys, "left_semi"),
            join_keys,
            how,
        )
    return _salted_join(rows, dimension_df, keys_df, how, expected)


def flag_matching_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    name: str,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column ``name``, true if the key is in ``lookup_df`` (unique on ``key``)."""
    flags_df = lookup_df.select(key, lit(True).alias(name))
    return lookup_join(rows, flags_df, key, "left", keys_from=keys_from).fillna(
        {name: False}
    )


def flag_orphans(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    name: str,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column ``name``, true if the key is non-null and missing from ``parents``.

    With a large parent table, only the distinct keys are shuffled. The missing keys are usually
    few enough to broadcast, which avoids shuffling ``rows``. ``keys_from`` is an optional cheaper
    table that contains every key in ``rows``.
    """
    parent_keys_df = parents.select(key)
    if fits_broadcast(parent_keys_df):
        flagged_df = flag_matching_keys(
            rows, parent_keys_df.distinct(), key, name, keys_from=keys_from
        )
        return flagged_df.withColumn(name, isnotnull(key) & ~col(name))
    child_keys_df = (
        (rows if keys_from is None else keys_from).select(key).dropna().distinct()
    )
    orphan_keys_df = materialize(child_keys_df.join(parent_keys_df, key, "left_anti"))
    return flag_matching_keys(rows, orphan_keys_df, key, name, keys_from=keys_from)


def filter_to_key_range(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``stored_df`` to ids between the minimum and maximum id in ``incoming_df``.

    Ids increase over time, so the scan can skip most historical files.
    """
    min_id, max_id = incoming_df.agg(F.min(key), F.max(key)).first()
    return stored_df.filter(col(key).between(min_id, max_id))


def find_existing_ids(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the ids of a small incoming batch that already exist in a large stored table.

    ``stored_df`` must be unique on ``key``. It is the streamed side of the semi join, so it is not
    shuffled if the incoming ids can be broadcast.
    """
    in_range_df = filter_to_key_range(stored_df.select(key), incoming_df, key)
    return in_range_df.join(incoming_df.select(key).distinct(), key, "left_semi")


def build_tile_keys(
    rows: DataFrame, size: str, spread_by: str
) -> tuple[Column, Column]:
    """Build salt columns for a hot key: a hashed tile for one side, all tiles for the other."""
    max_tiles = get_shuffle_partitions(rows.sparkSession)
    num_tiles = least(floor(col(size) / _TILE_ROWS) + 1, lit(max_tiles))
    return pmod(xxhash64(spread_by), num_tiles), explode(
        sequence(lit(0), num_tiles - 1)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _salted_join(
    rows: DataFrame, dimension_df: DataFrame, wanted: DataFrame, how: str, expected: int
) -> DataFrame:
    """Join with hot keys salted by frequency, replicating only their dimension rows."""
    join_keys = wanted.columns
    spark = rows.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_num_partitions(spark, expected)
    )

    def repartition_and_join(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        return repartition_for_size(left, expected, *on).join(
            repartition_for_size(right, expected, *on), on, how
        )

    # Cast first, since equal keys only hash to the same value if their types match.
    fingerprint = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in wanted.schema)
    )
    salt_count_exprs = [
        # Build one SQL string, since thousands of literals would each need a JVM call.
        when(
            expr(f"_fingerprint IN ({', '.join(f'{key}L' for key in hot_keys)})"),
            num_salts,
        )
        for num_salts, hot_keys in _group_hot_keys_by_salt_count(
            wanted.select(fingerprint.alias("key")), num_partitions
        ).items()
    ]
    if not salt_count_exprs:
        return repartition_and_join(rows, dimension_df, join_keys)
    num_salts = coalesce(*salt_count_exprs, lit(1))

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        fingerprinted_df = table.withColumn("_fingerprint", fingerprint)
        return fingerprinted_df.withColumn("_salt", salt).drop("_fingerprint")

    # Salt by input partition id: it is stable across retries and also distributes duplicate rows.
    salted_df = add_salt(rows, spark_partition_id() % num_salts)
    replicated_df = add_salt(dimension_df, explode(sequence(lit(0), num_salts - 1)))
    return repartition_and_join(salted_df, replicated_df, [*join_keys, "_salt"]).drop(
        "_salt"
    )


def _group_hot_keys_by_salt_count(
    keys_df: DataFrame, num_partitions: int
) -> dict[int, list[int]]:
    """Group hot ``key`` values by required salt count, cached per plan and partition count."""
    cache_key = keys_df.semanticHash(), num_partitions
    if (cached := _hot_key_cache.get(cache_key)) is not None:
        return cached
    counts_df = keys_df.sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy("key").count()
    required_salts = (
        col("count")
        / counts_df.agg(F.sum("count")).scalar()
        * num_partitions
        / _TASK_SHARE_PER_SALT
    )
    # Relative key frequencies sum to at most 1, so there are only a few hot keys per partition.
    hot_keys_df = counts_df.filter(
        (col("count") >= _MIN_HOT_KEY_COUNT) & (required_salts > 1)
    ).select("key", required_salts)
    keys_by_salt_count = defaultdict(list)
    for key, num_salts in hot_keys_df.collect():
        keys_by_salt_count[min(num_partitions, 1 << ceil(log2(num_salts)))].append(key)
    if len(_hot_key_cache) >= _MAX_CACHED_PLANS:
        _hot_key_cache.clear()
    _hot_key_cache[cache_key] = keys_by_salt_count
    return keys_by_salt_count
