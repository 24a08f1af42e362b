"""Tests for the CLI and the job workspace."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    append_parquet_file,
    customer,
    make_order_line,
    make_input_dir,
    rows_of,
    read_part_files,
)
from tillwise import workspace
from tillwise.cli import main
from tillwise.jobs import discover_jobs


@pytest.fixture
def data_dir(tmp_path):
    lines = [make_order_line(1, 1001), make_order_line(2, 1002)]
    return make_input_dir(
        tmp_path / "input", customers=[customer(1)], order_lines=lines
    )


def test_options_are_passed_to_job(spark, data_dir, output_dir, capsys):
    options = "--as-of 2024-06-11 --vip-orders 2 --vip-spend 19.99 --segments Loyal VIP".split()
    main(["campaign_targets", data_dir, "--output-dir", output_dir, *options])
    exported_lines = read_part_files(
        f"{output_dir}/reports/campaign_targets"
    ).splitlines()
    assert exported_lines[1:] == ["1,Ada Stone,10,2,20.00,VIP,loyalty_perks"]
    assert "loyalty_perks" in capsys.readouterr().out


def test_saves_result_as_of_today_and_fails_if_path_exists(spark, data_dir, output_dir):
    main(["customer_rfm_metrics", data_dir, "--save", output_dir])
    recency = rows_of(spark.read.parquet(output_dir).select("recency_days"))
    assert recency == [((date.today() - date(2024, 6, 1)).days,)]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["customer_rfm_metrics", data_dir, "--save", output_dir])


def test_reports_run_on_demo_shop_database(spark, output_dir):
    main(["demo_shop", "--output-dir", output_dir, "--lines", "900"])
    main(
        [
            "dataset_overview",
            f"{output_dir}/database",
            "--save",
            f"{output_dir}/overview",
        ]
    )
    assert rows_of(spark.read.parquet(f"{output_dir}/overview"))[0][:3] == (
        500,
        150,
        900,
    )


def test_job_requires_only_tables_it_reads(spark, tmp_path, capsys):
    append_parquet_file(tmp_path, "customers", [customer(1)])
    append_parquet_file(tmp_path, "order_lines", [make_order_line(1, 1001)])
    main(["segment_summary", str(tmp_path)])
    assert "Churned" in capsys.readouterr().out


def test_export_job_requires_output_dir(data_dir, capsys):
    with pytest.raises(SystemExit):
        main(["csv_export", data_dir])
    assert "--output-dir" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_materialized_tables_stay_in_checkpoint_dir_until_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(workspace.materialize(spark.range(3)))
    with workspace.scratch_scope(spark):
        scoped_file = get_first_input_file(workspace.materialize(spark.range(3)))
        assert scoped_file.exists()
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not scoped_file.exists()


def test_materialize_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_SHARED_FOLDER_SETTING", "spark.tillwise.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.materialize(spark.range(3))
