"""Tests for joins on skewed keys."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support import rows_of, settings, tuples
from tillwise.operators.as_of import as_of_join
from tillwise.operators.groups import top_n_per_group
from tillwise.operators.joins import lookup_join
from tillwise.session import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key -7 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, -7).when(col("id") % 6 != 1, col("id") % 2000)
    return spark.range(0, 12_000, 1, 16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    dimension_df = spark.range(-7, 1500, 2).select(
        col("id").cast("int").alias("key"), lit("x")
    )
    assert rows_of(lookup_join(skewed, dimension_df, "key", how)) == rows_of(
        skewed.join(dimension_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_small_input_and_large_dimension(spark, how):
    input_df = create_local_dataframe(spark, [(3,), (3,), (-1,), (None,)], "id bigint")
    dimension_df = spark.range(100_000).withColumn("twice", col("id") * 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        actual = rows_of(lookup_join(input_df, dimension_df, "id", how))
    assert actual == rows_of(input_df.join(dimension_df, "id", how))


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(
            skewed, spark.range(-7, 2000).toDF("key"), "key", "left"
        )
        partition_sizes = Counter(tuples(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 6


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError):
        lookup_join(skewed, skewed, "key", "full")


def test_top_n_per_group_limits_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], 2, "rank")
    assert rows_of(top_df.filter("key = -7")) == [(11_994, -7, 2), (11_997, -7, 1)]
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(1)
    events = [
        (i, rng.choice([1, 1, 1, 1, 2, 3, 4]), rng.randrange(30)) for i in range(600)
    ]
    versions = [(i, rng.choice([0, 1, 3]), rng.choice([5, 5, 20])) for i in range(15)]

    def get_version_as_of(key, event_time):
        candidates = [
            (valid_from, version)
            for version, version_key, valid_from in versions
            if version_key == key and valid_from <= event_time
        ]
        return max(candidates, default=(None, None))[1]

    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        joined_df = as_of_join(
            create_local_dataframe(spark, events, "event int, key int, time int"),
            create_local_dataframe(spark, versions, "version int, key int, time int"),
            "key",
            "time",
            "version",
        )
        assert rows_of(joined_df) == [
            (*event, get_version_as_of(*event[1:])) for event in events
        ]
