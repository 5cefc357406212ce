"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from staylake import cli
from staylake.catalog import jobs
from tests.support import listing, write_rows, write_tables

pytestmark = pytest.mark.usefixtures("command_line")


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_accepts_parameters_and_saves_result(tmp_path):
    data_dir = write_tables(tmp_path / "raw", listings=map(listing, range(7)))
    options = [
        "--output-dir",
        str(tmp_path / "lake"),
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["run", "export_clean_listings", data_dir, "files=2", "runs=1", *options])

    assert len(list(tmp_path.glob("lake/export/clean_listings/*.parquet"))) == 2
    assert pq.read_table(tmp_path / "result")["records_per_partition"].to_pylist() == [
        3
    ]


def test_save_does_not_overwrite_existing_directory(tmp_path):
    data_dir = write_tables(tmp_path, listings=[listing(1)])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["run", "categorize_properties", data_dir, "--save", data_dir])
    assert (tmp_path / "listings.parquet").exists()


def test_unknown_parameter_is_rejected_before_job_runs():
    with pytest.raises(SystemExit, match="no parameter limt; it takes .'limit'."):
        cli.main(["run", "price_anomalies", "nowhere", "limt=2"])


def test_watch_processes_all_pending_input_files(spark, tmp_path):
    for listing_id in range(2):
        write_rows(
            tmp_path / f"inbox/{listing_id}.parquet", "listings", [listing(listing_id)]
        )
    cli.main(
        [
            "watch",
            "cleaning",
            f"{tmp_path}/inbox",
            f"{tmp_path}/lake",
            "--batch-files",
            "1",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/lake/live/clean_listings").count() == 2
