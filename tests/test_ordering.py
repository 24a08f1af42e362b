"""Tests for row numbering, running totals, quantiles and weighted sampling across partitions."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from math import ceil

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import assert_matches_distribution, rows_of, settings, tuples
from tillwise.functions.draws import DeterministicSampler
from tillwise.operators import ordering
from tillwise.operators.sampling import WeightedSampler
from tillwise.session import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

# Sorted rows with the leading sort key heavily skewed toward one value.
ROWS = sorted(
    (random.Random(i).choice([5, 5, i % 40, 2**60 + i]), i) for i in range(900)
)


@pytest.fixture
def table(spark):
    return create_local_dataframe(spark, ROWS, "lead bigint, id bigint").repartition(5)


def test_number_rows(table):
    numbered_df, row_count = ordering.number_rows(
        table, ["lead", "id"], "n", start=2**40
    )
    assert row_count == len(ROWS)
    assert rows_of(numbered_df) == [(*row, n) for n, row in enumerate(ROWS, 2**40)]


def test_number_within_groups(table):
    expected = [
        (*row, sum(other[0] == row[0] and other > row for other in ROWS))
        for row in ROWS
    ]
    assert (
        rows_of(ordering.number_within_groups(table, "lead", [desc("id")], "n"))
        == expected
    )


def test_running_totals_stay_exact_beyond_28_digits(table):
    large_decimal = col("lead").cast("decimal(19,0)") * 1_000_000_007
    result_df, totals = ordering.add_running_totals(
        table, ["lead", "id"], so_far=large_decimal
    )
    expected = list(accumulate(lead * 1_000_000_007 for lead, _ in ROWS))
    assert [int(row[-1]) for row in rows_of(result_df)] == expected
    assert totals == {"so_far": expected[-1]}


@pytest.mark.parametrize("count", [0, 1, 300, 899, 5000])
def test_take_first_rows_above_single_task_merge_limit(table, monkeypatch, count):
    monkeypatch.setattr(ordering, "_TOP_N_MERGE_ROWS", 0)
    assert (
        rows_of(ordering.take_first_rows(table, ["lead", "id"], count)) == ROWS[:count]
    )


def test_exact_quantiles(table):
    probabilities = [Fraction(1, 7), Fraction(1, 2), Fraction(3, 5), Fraction(1)]
    quantiles = ordering.exact_quantiles(
        table, {"a": col("lead"), "b": -col("id")}, probabilities
    )
    columns = {"a": [lead for lead, _ in ROWS], "b": sorted(-i for _, i in ROWS)}
    assert quantiles == {
        name: [
            values[ceil(probability * len(ROWS)) - 1] for probability in probabilities
        ]
        for name, values in columns.items()
    }


def test_weighted_sampler_follows_weights_regardless_of_partitioning(spark):
    weights = {
        1: 600,
        2: 0,
        3: 250,
        4: -50,
        5: Decimal("0.5"),
        **dict.fromkeys(range(6, 56), 3),
    }
    population = create_local_dataframe(
        spark, weights.items(), "item int, weight decimal(9,1)"
    )

    def draw_samples():
        sampler = WeightedSampler(population, "item", col("weight"))
        return rows_of(
            sampler.draw(
                spark.range(20_000), DeterministicSampler(3, "id").unit("test")
            )
        )

    samples = draw_samples()
    assert [row[0] for row in samples] == list(range(20_000))
    positive_weights = {
        item: float(weight) for item, weight in weights.items() if weight > 0
    }
    assert_matches_distribution([row[1] for row in samples], positive_weights)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert draw_samples() == samples


def test_weighted_sampler_handles_boundaries_and_avoids_partition_skew(spark):
    population = create_local_dataframe(
        spark, [(1, 1), (2, 10**12), (3, 1)], "item int, weight bigint"
    )
    sampler = WeightedSampler(population, "item", col("weight"))
    boundaries_df = create_local_dataframe(
        spark, [(0.0,), (1 - 2**-53,)], "point double"
    )
    assert [row[1] for row in rows_of(sampler.draw(boundaries_df, col("point")))] == [
        1,
        3,
    ]
    samples_df = sampler.draw(
        spark.range(8000), DeterministicSampler(3, "id").unit("test")
    )
    assert max(Counter(tuples(samples_df.select(spark_partition_id()))).values()) < 4000
