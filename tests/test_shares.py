"""Tests that large tables are processed in bounded partitions without changing the results."""

import random
from datetime import date, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, raise_error, when

from tests.support import (
    Stopped,
    append_parquet_file,
    assert_matches_sql,
    customer,
    bind_test_dates,
    make_order_line,
    make_input_dir,
    product,
    rows_of,
)
from tillwise.jobs import discover_jobs
from tillwise.operators import shares
from tillwise.plans.models import customers
from tillwise.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_if_large")

LINES, SHARE = 780, 60


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Create synthetic data with returns, multi-month orders and a few orphaned foreign keys."""
    randint = random.Random(3).randint
    days = (
        str(date(2023, 7, 1) + timedelta(days=randint(0, 365))) for _ in range(LINES)
    )
    prices = product(0, price="5")[-1], product(0, price="50")[-1]
    words = [
        ("adjective", "Oak"),
        ("adjective", "Tin"),
        ("noun", "Tray"),
        ("noun", "Cup"),
    ]
    return make_input_dir(
        tmp_path_factory.mktemp("shop"),
        customers=[customer(i) for i in range(40)],
        products=[product(i, category="ABC"[i % 3]) for i in range(50)],
        order_lines=[
            make_order_line(
                i,
                randint(1, 300),
                randint(0, 41),
                randint(0, 51),
                randint(-1, 4),
                f"{randint(0, 90)}.99",
                day,
            )
            for i, day in enumerate(days)
        ],
        catalog_words=[("Kitchen", *word, *prices) for word in words],
    )


@pytest.fixture
def assert_bounded(spark, shop_dir, monkeypatch):
    """Assert that smaller partitions give the same rows with more tasks in at least `stages` stages."""

    def check(job_name, stages):
        job = bind_test_dates(discover_jobs()[job_name])
        sc = spark.sparkContext
        job_group = uuid4().hex
        expected = rows_of(job(spark, shop_dir))
        monkeypatch.setattr(shares, "_ROWS_PER_TASK", SHARE)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert expected and rows_of(job(spark, shop_dir)) == expected
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_infos = map(
            tracker.getStageInfo,
            {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
        )
        assert (
            sum(
                stage.numCompletedTasks >= LINES // SHARE
                for stage in stage_infos
                if stage
            )
            >= stages
        )

    return check


def test_staging_dataset_build_uses_bounded_partitions(assert_bounded):
    assert_bounded("staging_dataset_build", stages=3)


def test_revenue_reconciliation_uses_bounded_partitions(assert_bounded):
    assert_bounded("revenue_reconciliation", stages=5)


def test_product_recommendations_use_bounded_partitions(assert_bounded):
    assert_bounded("product_recommendations", stages=3)


def test_category_trend_uses_bounded_partitions_and_aggregates_before_cube(
    spark, shop_dir, assert_bounded, capsys
):
    assert_bounded("category_monthly_trend", stages=5)
    job = discover_jobs()["category_monthly_trend"]
    trend = job(spark, shop_dir)
    trend.explain()
    expand_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "Expand" in node
    ]
    assert expand_nodes and not any(
        "order_id" in node or "customer_id" in node for node in expand_nodes
    )
    assert_matches_sql(job, trend, shop_dir)


def test_similar_products_uses_bounded_partitions(assert_bounded):
    assert_bounded("similar_products", stages=2)


def test_churn_features_use_bounded_partitions(assert_bounded):
    assert_bounded("churn_prediction", stages=2)


def test_customer_value_features_use_bounded_partitions(assert_bounded):
    assert_bounded("customer_value_prediction", stages=2)


@pytest.mark.parametrize("name", ["customer_value_prediction", "churn_prediction"])
def test_shuffled_rows_per_task_are_bounded(spark, tmp_path, monkeypatch, name):
    days = (str(date(2023, 7, 1) + timedelta(days=offset)) for offset in range(360))
    lines = [
        make_order_line(i, i, i % (7 + i // 20), day=day) for i, day in enumerate(days)
    ]
    for start in range(0, len(lines), 10):
        append_parquet_file(tmp_path, "order_lines", lines[start : start + 10])
    job = bind_test_dates(discover_jobs()[name])
    expected = rows_of(job(spark, str(tmp_path)))

    def read_with_limit(*args):
        partition_row_index = monotonically_increasing_id() % 2**33
        limit_check = when(
            partition_row_index >= 40, raise_error("too many lines in one task")
        )
        return read_table(*args).withColumn(
            "quantity", limit_check.otherwise(col("quantity"))
        )

    monkeypatch.setattr(shares, "_ROWS_PER_TASK", 10)
    monkeypatch.setattr(customers, "read_table", read_with_limit)
    assert expected and rows_of(job(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(("own", "inside"), [(None, "50"), ("2", "50"), ("900", "900")])
def test_bounded_read_never_lowers_min_partitions_and_restores_config(
    spark, own, inside
):
    session = spark.newSession()
    config_key = "spark.sql.files.minPartitionNum"
    if own:
        session.conf.set(config_key, own)
    with pytest.raises(Stopped), shares.reading_in_shares(session, 100_000_000):
        assert session.conf.get(config_key) == inside
        raise Stopped
    assert session.conf.get(config_key, None) == own


def test_price_volume_bridge_uses_bounded_partitions(assert_bounded):
    assert_bounded("price_volume_bridge", stages=2)


def test_order_line_enrichment_uses_bounded_partitions_and_zstd_compression(
    spark, shop_dir, assert_bounded, tmp_path
):
    assert_bounded("order_lines_enriched", stages=2)
    discover_jobs()["order_lines_enriched"](spark, shop_dir, output_dir=str(tmp_path))
    file_metadata = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
