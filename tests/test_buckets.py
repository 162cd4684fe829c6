"""Tests that reports on a bucketed panel join stores without a shuffle, even when the join key is skewed."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfscope import ReportScope, price_report, select_by_keys
from shelfscope.storage.buckets import BucketedPanel, bucket_panel
from tests.builders import (
    benchmark,
    description,
    market,
    membership,
    make_panel,
    rows_of,
    sample,
    scan,
    store,
    suffix,
)
from tests.plans import get_query_plan

SCOPE = ReportScope(["GROC"], "weekly", 202401, 1)
STORES = [f"S{i}" for i in range(20)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a skewed panel (one store has two thirds of a week's rows) and the path to its four-bucket copy."""
    panel = make_panel(
        spark,
        stores=map(store, STORES),
        observations=[
            *(scan(1, value, store_id="S0") for value in range(800)),
            *(
                scan(1, value, store_id=store_id)
                for store_id in STORES
                for value in range(20)
            ),
            scan(period_id=202402),
        ],
        markets=[market()],
        store_markets=[membership(store_id=store_id) for store_id in STORES[:15]],
        store_samples=[sample(1, 2, store_id=store_id) for store_id in STORES],
        price_benchmarks=[benchmark(1)],
    )
    folder = tmp_path_factory.mktemp("bucketed")
    bucket_panel(panel, str(folder), buckets=4)
    return panel, folder


def test_store_join_requires_no_exchange_or_sort(spark, stored, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    BucketedPanel(session, str(stored[1])).price_report(
        select_by_keys(session, [1]), SCOPE
    ).explain()
    plan = capsys.readouterr().out
    join_lines = plan[plan.index("ShuffledHashJoin [store_period") :].splitlines()
    scan_indexes = [i for i, line in enumerate(join_lines) if "Bucketed: true" in line]
    join_subtree = "\n".join(join_lines[: scan_indexes[1] + 1])
    assert (
        len(scan_indexes) == 2
        and "Exchange" not in join_subtree
        and "Sort" not in join_subtree
    )
    assert all(
        "= 202401" in join_lines[i].partition("PartitionFilters")[2]
        for i in scan_indexes
    )


def test_skewed_store_is_distributed_across_buckets(stored):
    row_counts = Counter()
    for file in stored[1].glob(
        "edition-*/facts/periodicity=weekly/period_id=202401/*.parquet"
    ):
        row_counts[file] = pq.read_metadata(file).num_rows
    assert (
        len(row_counts) == 4
        and row_counts.total() == 1200
        and max(row_counts.values()) < 600
    )


def test_reopening_without_catalog_tables_produces_same_report(spark, stored):
    for table in spark.catalog.listTables(pattern="bucketed_panel_*"):
        spark.sql(f"DROP TABLE {table.name}")
    selection = select_by_keys(spark, [1])
    report = rows_of(
        BucketedPanel(spark, str(stored[1])).price_report(selection, SCOPE)
    )
    assert report.total() == 1200 and report == rows_of(
        price_report(stored[0], selection, SCOPE)
    )


def test_shuffle_by_code_is_skipped_on_write_and_runs_once_per_report(
    large, tmp_path, written_plans
):
    texts = [
        description("COLA"),
        suffix("NEW", 0, 999999),
        suffix("OTHER", 0, 999999, code_group="GEN"),
    ]
    bucketed = bucket_panel(
        make_panel(large, observations=[scan()], code_texts=texts),
        str(tmp_path),
        buckets=2,
    )
    assert not any("hashpartitioning(signature" in plan for plan in written_plans)
    report_df = bucketed.price_report(select_by_keys(large, [1]), SCOPE)
    # One exchange shuffles the report rows and the other shuffles the descriptions.
    assert get_query_plan(report_df).count("hashpartitioning(signature") == 2
    assert rows_of(report_df, "description", "description_suffix") == {
        ("COLA", "NEW"): 1
    }
