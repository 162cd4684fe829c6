"""End-to-end tests for the price report: a hand-computed row, invariants and query plan checks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

import pytest

from shelfscope import Panel, ReportScope, price_report, select_by_keys, select_by_tags
from shelfscope.operators.selection import select_items
from shelfscope.plans import batch_reports
from shelfscope.plans.batch_reports import read_requested_reports, run_requested_reports
from shelfscope.plans.report import STANDARD_WEEKLY
from shelfscope.sources.schemas import SCHEMAS
from shelfscope.sources.site import Site
from tests.builders import (
    GROUP_NODE,
    to_multiset,
    benchmark,
    description,
    market,
    membership,
    node,
    make_panel,
    product,
    request,
    rows_of,
    sample,
    scan,
    store,
    suffix,
)

SCOPE = ReportScope(["GROC"], "weekly", 202404, 4)


def test_report_row_joins_all_source_tables(spark):
    attributes = [
        (1016, "6"),
        (1015, "330"),
        (1043, "1"),
        (1318, "FIZZ"),
        (1332, "CAN"),
    ]
    panel = make_panel(
        spark,
        observations=[
            scan(
                4,
                10,
                slot5=2.755,
                conv_factor=2,
                matched_code_group="GEN",
                code_suffix="02",
            )
        ],
        stores=[store(store_status="ACTIVE")],
        products=[
            product(
                1,
                attributes,
                item_type="PACK",
                item_name="FIZZ COLA",
                module_name="COLA",
            )
        ],
        hierarchy_nodes=[node(1, GROUP_NODE + 1), node(1, GROUP_NODE + 10)],
        code_texts=[description("fizz cola"), suffix("NEW", 202401, 202401)],
        markets=[market()],
        store_markets=[membership()],
        store_samples=[sample(7, 1.5)],
        price_benchmarks=[benchmark(1.2), benchmark(1.4, store_group="XA:MINI")],
        cross_codes=[{"item_id": 1, "code_key": 0, "conv_factor": 2}],
    )
    (row,) = price_report(
        panel, select_by_tags(panel.hierarchy_nodes, ["LA", "L1"], [1]), SCOPE
    ).collect()
    assert row[:11] == (
        "W202401",
        202401,
        "GROC",
        "R1",
        "XA:SUPER",
        "S1",
        "North",
        "M1: Total",
        "ACTIVE",
        "7",
        1.5,
    )
    assert row[11:21] == (
        "VOLUMETRIC",
        10,
        "NEW",
        "BAR",
        "001",
        "fizz cola",
        1,
        None,
        10,
        "COLA",
    )
    assert row[21:35] == (
        "L1, LA",
        1,
        "PACK",
        "FIZZ COLA",
        "6",
        "330",
        "1",
        "FIZZ",
        "CAN",
        2.5,
        1.25,
        2.76,
        1.2,
        "",
    )
    assert row[35:] == ("GEN", "02", 2, 0, 4, 8, 10, None, None, "2", 1.2, 1.4, 12, 15)


@pytest.mark.parametrize(
    "settings", [{"attributes": {"brand": 1}}, {"alphabet": "0123"}]
)
def test_incomplete_site_config_is_rejected(settings):
    with pytest.raises(ValueError):
        Site(**settings)


@pytest.mark.parametrize(
    "change", [{"periodicity": "daily"}, {"periods_back": 0}, {"channels": "GROC"}]
)
def test_invalid_scope_parameters_are_rejected(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(SCOPE, **change)


def test_report_equals_union_of_single_period_reports(spark, awkward_folder):
    panel = Panel(spark, awkward_folder)
    selection_df = select_by_keys(spark, [100, 101, 7])
    scope = replace(STANDARD_WEEKLY, period_to=202501, periods_back=2)
    week_scopes = [
        replace(scope, period_to=week, periods_back=1) for week in (202452, 202501)
    ]
    weekly_reports = [
        price_report(panel, selection_df, week_scope) for week_scope in week_scopes
    ]
    assert (
        rows_of(price_report(panel, selection_df, scope))
        == sum(map(rows_of, weekly_reports), Counter())
        != Counter()
    )


def test_item_mode_needs_no_hierarchy_and_matches_tag_mode_except_for_tags(
    spark, awkward_folder
):
    tag_selection_df = select_by_tags(
        Panel(spark, awkward_folder).hierarchy_nodes, ["L1", "LA"], [1, 2]
    )
    sources = {
        name: f"{awkward_folder}/{name}.parquet"
        for name in SCHEMAS
        if name != "hierarchy_nodes"
    }
    rows_by_tag, rows_by_key = (
        rows_of(
            price_report(Panel(spark, **sources), selection_df, STANDARD_WEEKLY).drop(
                "tags"
            )
        )
        for selection_df in (tag_selection_df, select_by_keys(spark, tag_selection_df))
    )
    assert rows_by_tag == rows_by_key != Counter()


def test_observations_are_scanned_once_with_partition_pruning(
    spark, awkward_folder, tmp_path, capsys
):
    path = str(tmp_path / "partitioned")
    recent_df = (
        Panel(spark, awkward_folder)
        .observations.filter("period_id > 202504")
        .coalesce(1)
    )
    recent_df.write.partitionBy("periodicity", "period_id").parquet(path)
    panel = Panel(spark, awkward_folder, observations=path)
    price_report(
        panel, select_by_keys(spark, [100]), replace(STANDARD_WEEKLY, periods_back=2)
    ).explain("formatted")

    plan = capsys.readouterr().out
    (fact_scan,) = [section for section in plan.split("\n\n") if path in section]
    assert (
        "IN (202505,202506)"
        in fact_scan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "In(record_type" in fact_scan
    assert "loaded_at" not in fact_scan
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoop", "EvalPython")
    )


def test_requests_run_in_one_batch_and_can_be_read_individually(spark, tmp_path):
    panel = make_panel(
        spark,
        observations=[
            scan(),
            scan(period_id=202402),
            scan(period_id=202402, store_id="kiosk"),
        ],
        stores=[store(), store("kiosk", channel="TOBA")],
        hierarchy_nodes=[node(1, GROUP_NODE + 1)],
        report_requests=[
            request(1, item_ids=[1], channels=["GROC", "GROC", None]),
            request(
                2,
                selection_mode="TAG",
                tags=["L1", "?"],
                hierarchy_ids=[1],
                channels=["TOBA"],
            ),
            request(3, item_ids=[1], channels=[]),
            request(
                4, item_ids=[1], periodicity="Weekly", periods_back=0, channels=None
            ),
        ],
    )
    destination = str(tmp_path)
    with pytest.raises(Exception, match="broken"):
        failing_df = panel.observations.repartition(1).filter(
            "assert_true(slot1 < 0, 'broken') IS NULL"
        )
        run_requested_reports(panel.with_sources(observations=failing_df), destination)
    edition_path = run_requested_reports(panel, destination, shelves=5)

    assert rows_of(
        read_requested_reports(spark, destination),
        "request_id",
        "period_id",
        "store_id",
        "tags",
    ) == to_multiset(
        (1, 202401, "S1", "-1"), (1, 202402, "S1", "-1"), (2, 202402, "kiosk", "L1")
    )
    assert rows_of(
        read_requested_reports(spark, destination, 2), "store_id"
    ) == to_multiset(("kiosk",))
    assert rows_of(
        spark.read.parquet(f"{edition_path}/selection"), "request_id"
    ) == to_multiset((1,), (2,), (3,))
    assert rows_of(
        spark.read.parquet(f"{edition_path}/quarantine"), "request_id", "problems"
    ) == to_multiset((4, "bad_periodicity, bad_periods_back, no_channels"))


def get_scan_details(df, capsys, field_name: str) -> list[str]:
    df.explain("formatted")
    return re.findall(rf"^{field_name}: (.*)", capsys.readouterr().out, re.MULTILINE)


def test_batch_reports_prune_partitions_to_requested_periods(
    spark, awkward_folder, tmp_path, capsys
):
    source_panel = Panel(spark, awkward_folder)
    partitioned_tables = ("observations", "store_markets", "store_samples")
    for name in partitioned_tables:
        source_panel.table(name).write.partitionBy("periodicity", "period_id").parquet(
            f"{tmp_path}/{name}"
        )
    panel = source_panel.with_sources(
        **{name: f"{tmp_path}/{name}" for name in partitioned_tables}
    )
    request_rows = [
        request(1, item_ids=[100], period_to=202504, periods_back=2),
        request(
            2, item_ids=[100], periodicity="monthly", period_to=202411, periods_back=1
        ),
    ]
    requests_df = make_panel(spark, report_requests=request_rows).report_requests
    request_items_df = batch_reports.expand_request_items(
        requests_df, select_items(requests_df), panel.periods
    )
    filters = get_scan_details(
        batch_reports.build_requested_reports(panel, requests_df, request_items_df),
        capsys,
        "PartitionFilters",
    )
    assert len(filters) == len(partitioned_tables)
    assert all(
        set(re.findall(r"\b202[45]\d\d\b", predicate)) == {"202502", "202504", "202411"}
        for predicate in filters
    )


def test_literal_item_filter_is_pushed_down_to_file_scans(
    spark, awkward_folder, capsys
):
    panel = Panel(spark, awkward_folder)
    selection_df = select_by_keys(spark, [100, 7])
    filtered_df = price_report(panel.for_items([100, 7]), selection_df, STANDARD_WEEKLY)
    assert (
        sum(
            "In(item_id, [100,7])" in predicate
            for predicate in get_scan_details(filtered_df, capsys, "PushedFilters")
        )
        == 3
    )
    assert rows_of(filtered_df) == rows_of(
        price_report(panel, selection_df, STANDARD_WEEKLY)
    )
