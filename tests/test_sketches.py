"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_matches_sql, bind_test_dates, query, rows_of, tuples
from tillwise.jobs import load_reference_sql
from tillwise.plans.retention.rankings import approx_rfm_quantiles
from tillwise.plans.retention.rfm import RFM_MEASURES, customer_rfm_metrics
from tillwise.plans.sales.sketches import approx_heavy_hitters, approx_monthly_reach


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, data_dir):
    exact = query(
        data_dir, load_reference_sql(approx_monthly_reach, "exact_monthly_reach")
    )
    estimated = approx_monthly_reach(spark, data_dir)
    for actual, expected in zip(rows_of(estimated), rows_of(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    metrics = bind_test_dates(customer_rfm_metrics)(spark, data_dir)
    columns = zip(*tuples(metrics.select(*RFM_MEASURES)), strict=True)
    values = dict(
        zip(["recency", "frequency", "spend"], map(sorted, columns), strict=True)
    )
    estimates = rows_of(bind_test_dates(approx_rfm_quantiles)(spark, data_dir))
    assert len(estimates) == 18
    for measure, percentile, buyer_count, estimate in estimates:
        assert buyer_count == len(values[measure])
        assert values[measure][0] <= estimate <= values[measure][-1]
        assert (
            bisect_left(values[measure], estimate)
            <= buyer_count * (percentile + 0.5) / 100 + 1
        )
        assert (
            bisect_right(values[measure], estimate)
            >= buyer_count * (percentile - 0.5) / 100 - 1
        )


def test_finds_all_heavy_hitters_in_high_cardinality_data(spark, large_dir):
    assert_matches_sql(
        approx_heavy_hitters, approx_heavy_hitters(spark, large_dir), large_dir
    )
