"""End-to-end CLI tests, from argument parsing to written output."""

from __future__ import annotations

import json
import shutil

import pytest
from shelfscope.cli import main
from shelfscope.plans.redeliveries import CurrentObservations
from shelfscope.sinks.editions import read_published
from tests.builders import (
    GROUP_NODE,
    to_multiset,
    benchmark,
    node,
    product,
    rows_of,
    scan,
    store,
    table,
    weeks,
    write_panel,
)

SCOPE_ARGS = "--channels GROC --periodicity weekly --period-to 202402 --periods-back 2"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_panel(
        tmp_path_factory.mktemp("panel"),
        observations=[scan(2, 5), scan(2, 50, period_id=202402)],
        periods=weeks(202401, 202402),
        stores=[store()],
        products=[product()],
        hierarchy_nodes=[node(1, GROUP_NODE + 10)],
        price_benchmarks=[benchmark(2.5)],
    )


def run(command_line: str) -> None:
    main(command_line.split())


@pytest.mark.parametrize(
    ("command", "shown"), [("resume", "completed_in"), ("roll-forward", "added")]
)
def test_persisted_reports_print_their_periods(data, tmp_path, capsys, command, shown):
    run(f"{command} --data {data} {SCOPE_ARGS} --items 1 --destination {tmp_path}")
    stdout = capsys.readouterr().out
    assert shown in stdout
    assert "202402" in stdout


@pytest.mark.parametrize(
    ("command", "rows"),
    [("stream price-alerts", 1), (f"stream-report {SCOPE_ARGS} --items 1", 2)],
)
def test_stream_commands_process_available_input_files(
    spark, data, tmp_path, command, rows
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{data}/observations.parquet", tmp_path / "inbox")
    run(f"{command} --data {data} --inbox {tmp_path}/inbox --destination {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/table").count() == rows


def test_merge_applies_batch_idempotently(spark, data, tmp_path):
    for _ in range(2):
        run(
            f"merge --batch {data}/observations.parquet --batch-id 1 --destination {tmp_path}"
        )
    assert CurrentObservations(spark, str(tmp_path)).current.read().count() == 2
    run(f"compact --destination {tmp_path}")
    assert CurrentObservations(spark, str(tmp_path)).current.stored.read().count() == 2


def test_run_writes_result_and_side_outputs(spark, data, tmp_path):
    run(f"run price_jumps --data {data} --destination {tmp_path}/jumps")
    assert rows_of(
        read_published(spark, f"{tmp_path}/jumps/result"), "previous_price", "price"
    ) == to_multiset((2.5, 25))
    run(f"run report_row_funnel --data {data} --destination {tmp_path}/funnel")
    assert sorted(path.name for path in (tmp_path / "funnel").iterdir()) == [
        "quarantine",
        "result",
    ]


def test_list_prints_available_analyses(capsys):
    run("list")
    assert "price_jumps" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("--tags LA", "needs --hierarchies"),
        ("--items 1 --periods-back 0", "at least 1"),
        ("", "--items --tags"),
    ],
)
def test_invalid_report_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        run(f"report --data nowhere --destination nowhere {SCOPE_ARGS} {arguments}")
    assert message in capsys.readouterr().err
