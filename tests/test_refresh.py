"""Tests for incremental table refreshes across reruns, late-arriving data and crashes."""

import os
from datetime import date

import pytest

from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    bind_test_dates,
    parse_utc_timestamp,
    make_order_line,
    make_input_dir,
    product,
    rows_of,
    stopping_after,
    read_part_files,
)
from tillwise.plans.refresh.catalog import product_catalog_upsert
from tillwise.plans.refresh.summaries import (
    customer_summary_merge,
    monthly_trend_restatement,
    segment_change_export,
)
from tillwise.plans.refresh.tallies import OrderTally
from tillwise.plans.refresh.versions import product_version_history
from tillwise.schema import ORDERS, PRODUCTS
from tillwise.session import create_local_dataframe
from tillwise.sources import loads
from tillwise.sources.database import ShopDatabase
from tillwise.sources.loads import KeyedTable, CompactedLog, LoadLog


def test_uncommitted_load_is_ignored_and_overwritten(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path), "id bigint")
    log.write(0, spark.range(1))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(50, 60).write.options(**no_success_marker).parquet(
        str(tmp_path / "load=1")
    )
    assert (log.next_load(), rows_of(log.read())) == (1, [(0,)])
    log.write(1, spark.range(1, 2))
    assert rows_of(log.read()) == [(0,), (1,)]


def test_keyed_table_reads_are_consistent_across_upserts_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "_CHANGES_PER_SNAPSHOT", 3)
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected_states = [[]]
    for load_id, keys in enumerate([[1, 2, 2], [2, 3], [], [1, 1], [1, 4], [3]]):
        rows = [(key, 10 * load_id + i) for i, key in enumerate(keys)]
        table.upsert(table.next_load(), create_local_dataframe(spark, rows, schema))
        expected_states.append(
            sorted([row for row in expected_states[-1] if row[0] not in keys] + rows)
        )
        assert rows_of(table.read()) == expected_states[-1]
    assert [
        rows_of(table.read(before=load_id)) for load_id in range(7)
    ] == expected_states
    assert rows_of(
        table.read(only=create_local_dataframe(spark, [(2,)], "key int"))
    ) == [(2, 10)]
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_directory_count_stays_small_after_many_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "_FOLDED_AT_ONCE", 3)
    monkeypatch.setattr(loads, "_CHANGES_PER_SNAPSHOT", 2)
    monthly_totals = OrderTally.per_month(spark, str(tmp_path))
    for load_id in range(11):
        monthly_totals.merge(
            create_local_dataframe(
                spark,
                [make_order_line(load_id, load_id // 2), make_order_line(1, 0)],
                ORDERS.struct,
            )
        )
    assert rows_of(monthly_totals.result.read().select("orders", "new_lines")) == [
        (6, 11)
    ]
    assert sorted(os.listdir(tmp_path / "ledger")) == ["load=0", "load=1-9", "load=10"]
    assert len(os.listdir(tmp_path / "result/snapshots")) == 3


def test_crash_during_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "_FOLDED_AT_ONCE", 3)
    original_log, reopened_log = (
        CompactedLog(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    for load_id in range(4):
        original_log.write(load_id, spark.range(load_id, load_id + 1))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(1, 3).write.options(**no_success_marker).parquet(
        str(tmp_path / "load=1-3")
    )
    assert rows_of(reopened_log.read()) == rows_of(spark.range(4))

    reopened_log.fold(4)
    assert list(reopened_log.parts()) == [(1, 3), (0, 0)]
    assert rows_of(reopened_log.read()) == rows_of(spark.range(4))
    assert len(os.listdir(tmp_path)) == 5


def test_summary_merge_resumes_and_includes_late_arriving_rows(
    spark, tmp_path, output_dir
):
    july = parse_utc_timestamp("2024-07-31 23:59:59")
    august = parse_utc_timestamp("2024-08-01")
    data_dir = make_input_dir(
        tmp_path / "input",
        order_lines=[make_order_line(1, 1001)],
        order_line_feed=[
            (*make_order_line(2, 1002), july),
            (*make_order_line(3, 1002, day="2024-01-01"), august),
        ],
    )
    with stopping_after(LoadLog, "write", calls=3):
        customer_summary_merge(spark, data_dir, output_dir=output_dir)
    customer_summary_merge(spark, data_dir, output_dir=output_dir)
    append_parquet_file(
        data_dir, "order_line_feed", [(*make_order_line(4, 1001, customer_id=2), july)]
    )
    summary = customer_summary_merge(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(customer_summary_merge, summary, data_dir)


def test_restatement_writes_only_months_with_new_order_lines(
    spark, tmp_path, output_dir
):
    data_dir = make_input_dir(
        tmp_path / "input",
        order_lines=[
            make_order_line(1, 1001, day="2024-05-01"),
            make_order_line(2, 1002),
        ],
        order_line_feed=[
            (*make_order_line(3, 1002), parse_utc_timestamp("2024-07-01"))
        ],
    )
    for _ in range(2):
        trend = monthly_trend_restatement(spark, data_dir, output_dir=output_dir)
        assert_matches_sql(monthly_trend_restatement, trend, data_dir)
    changes_df = spark.read.parquet(f"{output_dir}/tables/monthly_trend/result/changes")
    assert rows_of(changes_df.select("order_month")) == [("2024-06",)]


def test_segment_change_export_is_idempotent_and_incremental(
    spark, small_dir, output_dir
):
    def export(as_of):
        bind_test_dates(segment_change_export)(
            spark, small_dir, output_dir=output_dir, as_of=as_of
        )
        return read_part_files(f"{output_dir}/reports/segment_changes").splitlines()

    august_export = export(date(2024, 8, 31))
    assert export(date(2024, 8, 31)) == august_export
    assert 1 < len(export(date(2024, 9, 5))) < len(august_export) / 2
    with pytest.raises(ValueError, match="newer"):
        export(date(2024, 8, 31))


def test_catalog_upsert_ignores_duplicate_and_stale_updates(
    spark, tmp_path, output_dir
):
    latest_update = (1, *product(1, price="12.00"), parse_utc_timestamp("2024-07-02"))
    stale_update = (2, *product(1, price="11.00"), parse_utc_timestamp("2024-07-01"))
    invalid_update = (3, *product(1, None), parse_utc_timestamp("2024-07-03"))
    outcomes = []
    for run, updates in enumerate(
        [[latest_update], [latest_update], [stale_update, invalid_update]]
    ):
        data_dir = make_input_dir(
            tmp_path / str(run), products=[product(1)], product_updates=updates
        )
        merged_df = product_catalog_upsert(spark, data_dir, output_dir=output_dir)
        outcomes += rows_of(merged_df.select("update_id", "outcome"))
    assert outcomes == [(1, "updated")] * 3
    assert rows_of(ShopDatabase(spark, output_dir).read(PRODUCTS)) == [
        product(1, price="12.00")
    ]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/product_updates")
    assert rows_of(quarantined_df.select("update_id", "fault")) == [(3, "missing")]


def test_backdated_updates_split_and_merge_versions(spark, tmp_path, output_dir):
    def make_update(update_id, day, price, name="Oak Tray", product_id=1):
        return (
            update_id,
            *product(product_id, name, price=price),
            parse_utc_timestamp(f"2024-07-0{day}"),
        )

    def apply_updates(*updates):
        append_parquet_file(data_dir, "product_updates", updates)
        history = product_version_history(spark, data_dir, output_dir=output_dir)
        rows = assert_matches_sql(product_version_history, history, data_dir)
        return [(row[0], int(row[4]), row[5], row[7] and row[7].day) for row in rows]

    data_dir = make_input_dir(tmp_path / "input", products=[product(1), product(2)])
    initial_updates = (
        make_update(1, 3, "12"),
        make_update(2, 5, "12"),
        make_update(3, 6, "99", None),
    )
    assert apply_updates(*initial_updates) == [
        (1, 10, None, 3),
        (1, 12, 1, None),
        (2, 10, None, None),
    ]
    append_parquet_file(
        data_dir,
        "product_updates",
        [make_update(4, 4, "11"), make_update(5, 3, "10"), *initial_updates],
    )
    with stopping_after(LoadLog, "write", calls=2):
        product_version_history(spark, data_dir, output_dir=output_dir)
    expected = [(1, 10, None, 4), (1, 11, 4, 5), (1, 12, 2, None), (2, 10, None, None)]
    assert (
        apply_updates(make_update(6, 1, "7", product_id=3))
        == apply_updates()
        == [*expected, (3, 7, 6, None)]
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/product_versions")
    assert rows_of(quarantined_df.select("update_id", "fault")) == [(3, "missing")]
