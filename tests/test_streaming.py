"""Tests that streams match batch results regardless of batching, input order and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    customer,
    bind_test_dates,
    parse_utc_timestamp,
    make_order_line,
    make_input_dir,
    product,
    rows_of,
    stopping_after,
)
from tillwise.plans.loading.reloads import truncate_reload
from tillwise.plans.refresh.tallies import OrderTally
from tillwise.schema import ORDER_LINES, ORDERS
from tillwise.sources.database import ShopDatabase
from tillwise.sources.tables import read_table
from tillwise.streaming.ingest import stream_ingest_order_lines
from tillwise.streaming.retention import (
    stream_churn_alerts,
    stream_vip_promotions,
)
from tillwise.streaming.runner import TriggerConfig
from tillwise.streaming.sales import (
    stream_monthly_revenue,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def test_ingest_stores_or_quarantines_each_line_exactly_once(
    spark, awkward_dir, output_dir
):
    options = {"output_dir": output_dir, "pace": ONE_FILE_PER_BATCH}
    with stopping_after(ShopDatabase, "append", calls=2):
        stream_ingest_order_lines(spark, awkward_dir, **options)
    report_df = stream_ingest_order_lines(spark, awkward_dir, **options)
    assert_matches_sql(stream_ingest_order_lines, report_df, awkward_dir)

    appended_df = report_df.filter("status = 'appended'").drop("status")
    expected_df = read_table(spark, awkward_dir, ORDER_LINES).union(appended_df)
    assert rows_of(ShopDatabase(spark, output_dir).read(ORDERS)) == rows_of(expected_df)
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/order_line_stream")
    assert rows_of(quarantined_df.select(*ORDERS.columns, "fault")) == rows_of(
        report_df.filter("status != 'appended'")
    )


def test_ingest_reappends_lines_removed_by_reload(spark, tmp_path, output_dir):
    parent_tables = {"customers": [customer(1)], "products": [product(1)]}
    data_dir = make_input_dir(
        tmp_path / "input", **parent_tables, order_lines=[make_order_line(1, 1)]
    )
    for item_id in (2, 3):
        truncate_reload(spark, data_dir, output_dir=output_dir)
        append_parquet_file(
            data_dir,
            "order_line_feed",
            [(*make_order_line(item_id, item_id), parse_utc_timestamp("2024-07-01"))],
        )
        report_df = stream_ingest_order_lines(spark, data_dir, output_dir=output_dir)
    assert rows_of(report_df.select("order_item_id", "status")) == [
        (2, "appended"),
        (3, "appended"),
    ]
    assert rows_of(ShopDatabase(spark, output_dir).read(ORDERS)) == [
        make_order_line(i, i) for i in (1, 2, 3)
    ]


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, output_dir):
    data_dir = make_input_dir(tmp_path / "input")
    monthly_totals = OrderTally.per_month(
        spark, f"{output_dir}/streams/monthly_revenue"
    )
    options = {"output_dir": output_dir, "pace": TriggerConfig(poll_seconds=1)}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_monthly_revenue, spark, data_dir, **options)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            for order_count in (1, 2):
                event = (
                    *make_order_line(order_count, order_count),
                    parse_utc_timestamp("2024-07-01"),
                )
                append_parquet_file(data_dir, "order_line_feed", [event])
                # The first call may return early if a poll started before the file was written.
                stream.processAllAvailable()
                stream.processAllAvailable()
                assert monthly_totals.result.read().first().orders == order_count
        finally:
            stream.stop()
    assert rows_of(future.result()) == [("2024-06", 2, Decimal(20))]


def test_late_lines_update_and_retract_vip_promotion(spark, tmp_path, output_dir):
    data_dir = make_input_dir(tmp_path / "input")

    def append_and_run(*lines):
        append_parquet_file(data_dir, "order_lines", lines)
        return rows_of(stream_vip_promotions(spark, data_dir, output_dir=output_dir))

    orders = [
        make_order_line(i, i, price="75", day=f"2024-03-0{i}") for i in range(1, 6)
    ]
    assert append_and_run(*orders) == [(1, date(2024, 3, 5), 5, Decimal(375))]
    backdated_line = make_order_line(6, 5, quantity=0, day="2024-03-01")
    assert append_and_run(backdated_line) == [(1, date(2024, 3, 4), 5, Decimal(300))]
    assert (
        append_and_run(make_order_line(7, 1, quantity=-2, price="75", day="2024-03-02"))
        == []
    )


def test_late_line_in_inactivity_gap_retracts_churn_alert(spark, tmp_path, output_dir):
    data_dir = make_input_dir(tmp_path / "input")

    def append_and_run(item_id, order_date):
        append_parquet_file(
            data_dir, "order_lines", [make_order_line(item_id, item_id, day=order_date)]
        )
        return rows_of(
            bind_test_dates(stream_churn_alerts)(spark, data_dir, output_dir=output_dir)
        )

    alert = (1, date(2024, 1, 1), date(2024, 5, 1))
    assert append_and_run(1, "2024-01-01") == [(*alert, None)]
    assert append_and_run(2, "2024-07-02") == [(*alert, None)]
    assert append_and_run(3, "2024-05-01") == [(*alert, date(2024, 5, 1))]
    assert append_and_run(4, "2024-04-30") == []
