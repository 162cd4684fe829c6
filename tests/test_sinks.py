"""Tests for report output directories, versioned tables and the shared work directory."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfscope import ReportScope
from shelfscope.analyses import ANALYSES
from shelfscope.sinks.versioned import VersionedTable
from shelfscope.workspace import (
    materialize,
    release,
    materialize_and_release,
    new_work_dir,
)
from tests.builders import GROUP_NODE, to_multiset, description, node, rows_of, scan

SCOPE = ReportScope(["GROC"], "weekly", 202404, 4)


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    rows = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.mark.parametrize(
    "name", ["validate_requests", "report_row_funnel", "approx_panel_coverage"]
)
def test_rerunning_job_at_same_destination_is_idempotent(
    spark, awkward_folder, tmp_path, name
):
    first_run_rows = rows_of(ANALYSES[name](spark, awkward_folder, str(tmp_path)))
    assert (
        rows_of(ANALYSES[name](spark, awkward_folder, str(tmp_path))) == first_run_rows
    )


def numbers(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS t(period, amount)")


def test_write_overwrites_only_targeted_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "period")
    table.write(numbers(spark, (1, 10), (2, 20), (-3, 30)), notes={"run": 1})
    first_version_df = table.read()
    table.write(numbers(spark, (2, 21), (4, 40)), clear=[1, 2])

    reopened = VersionedTable(spark, str(tmp_path), "period")
    assert rows_of(reopened.read()) == to_multiset((2, 21), (-3, 30), (4, 40))
    assert rows_of(reopened.read([4, 5])) == to_multiset((4, 40))
    assert reopened.read([]).isEmpty()
    assert reopened.notes == {"run": 1}
    assert rows_of(first_version_df) == to_multiset((1, 10), (2, 20), (-3, 30))
    assert [Path(directory).name for directory in reopened.unused_folders()] == [
        "part=1",
        "part=2",
    ]


def test_failed_and_uncommitted_writes_leave_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "period")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(numbers(spark, (1, 10)))
    table.stage(numbers(spark, (1, 11)))
    with pytest.raises(Exception, match="broken"):
        table.write(
            table.read().selectExpr(
                "period", "IF(amount > 0, raise_error('broken'), 0) AS amount"
            )
        )
    assert rows_of(
        VersionedTable(spark, str(tmp_path), "period").read()
    ) == to_multiset((1, 10))


def test_write_from_stale_version_is_rejected(spark, tmp_path):
    writer, stale_writer = (
        VersionedTable(spark, str(tmp_path), "period") for _ in range(2)
    )
    writer.write(numbers(spark, (1, 10)))
    with pytest.raises(FileExistsError):
        stale_writer.write(numbers(spark, (2, 20)))


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    work_dirs = {new_work_dir(spark, "trial") for _ in range(2)}
    assert len(work_dirs) == 2
    assert all(
        work_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        for work_dir in work_dirs
    )


def test_release_deletes_only_work_dirs(spark, tmp_path):
    named_df = materialize(spark.range(3), str(tmp_path / "named"))
    temp_df = materialize(spark.range(3))
    temp_files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
    derived_df = materialize_and_release(temp_df, temp_df.selectExpr("id + 1"))
    release(named_df, derived_df.select("*"))
    assert temp_files and not any(file.exists() for file in temp_files)
    assert len(named_df.collect()) == len(derived_df.collect()) == 3


def test_new_work_dir_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(session, "trial")
