"""Tests for clustered observations: partition contents, partition balance and data skipping."""

from __future__ import annotations

import json
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfscope import Panel, price_report
from shelfscope.plans.report import STANDARD_WEEKLY, select_items_by_tags
from shelfscope.scaling.ordering import with_range_number, with_exclusive_prefix_sum
from shelfscope.sinks.editions import EditionStore
from shelfscope.storage import clustering
from shelfscope.storage.clustering import (
    ClusteredObservations,
    RowMismatchError,
    cluster_observations,
)
from shelfscope.vocabulary import AUDIT, SCAN
from tests.builders import make_panel, rows_of, scan
from tests.comparison import assert_same_table


def nulls_first_key(value: int | None) -> tuple:
    return () if value is None else (value,)


def value_of(row: dict) -> Decimal:
    if row["record_type"] == AUDIT and row["slot3"] is not None:
        return (row["slot3"] * (row["slot4"] or 0)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    return row["slot2"] or 0 if row["record_type"] == SCAN else 0


def assert_balanced_partitions(index_df: DataFrame, rows: list[dict]) -> None:
    """Assert that the min/max bounds split the rows into balanced partitions that match the index statistics."""
    rows_by_key = {}
    for row in rows:
        rows_by_key.setdefault(
            (
                row["periodicity"],
                nulls_first_key(row["item_id"]),
                nulls_first_key(row["period_id"]),
            ),
            [],
        ).append(row)
    partitions = index_df.collect()
    for partition in partitions:
        items = nulls_first_key(partition.first_item), nulls_first_key(
            partition.last_item
        )
        periods = nulls_first_key(partition.first_period), nulls_first_key(
            partition.last_period
        )
        keys_in_bounds = [
            (periodicity, item, period)
            for periodicity, item, period in rows_by_key
            if periodicity == partition.periodicity
            and items[0] <= item <= items[1]
            and periods[0] <= period <= periods[1]
        ]
        partition_rows = [row for key in keys_in_bounds for row in rows_by_key[key]]
        assert [
            (min(values), max(values)) for values in zip(*keys_in_bounds, strict=True)
        ][1:] == [items, periods]
        assert (len(partition_rows), sum(map(value_of, partition_rows))) == (
            partition.row_count,
            partition.value,
        )
        assert partition.row_count <= len(rows) / 32 or len(keys_in_bounds) == 1
    assert sum(partition.row_count for partition in partitions) == len(rows)
    assert (
        max(Counter(partition.periodicity for partition in partitions).values()) <= 200
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows scanned after row group pruning."""
    df.collect()
    scan_node = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan_node.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def clustered(spark, sample_folder, tmp_path_factory):
    panel = Panel(spark, sample_folder)
    path = str(tmp_path_factory.mktemp("clustered"))
    index_df = cluster_observations(panel, path, row_group_bytes=8192)
    return (
        panel,
        panel.with_sources(observations=ClusteredObservations(spark, path)),
        index_df,
        path,
    )


def test_prefix_sums_and_range_numbers_follow_global_sort_order(spark):
    keys = [
        ("a", None),
        *(("a", number) for number in range(-50, 50)),
        ("b'\\é", None),
        ("b'\\é", 2**63 - 1),
    ]
    rows = [(*key, i % 7) for i, key in enumerate(keys)]
    df = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)),
        "name string, number long, amount long",
    )
    prefix_sum_df = with_exclusive_prefix_sum(
        df, ["name", "number"], "amount", "before"
    )
    numbered_df = with_range_number(
        prefix_sum_df, ["name", "number"], keys[:100:20] + [keys[101]], "range"
    )
    ranges = [min(i // 20, 4) + (i > 100) for i in range(len(rows))]
    prefix_sums = accumulate((amount for *_, amount in rows[:-1]), initial=0)
    assert rows_of(numbered_df) == Counter(
        (*row, *extra) for row, *extra in zip(rows, prefix_sums, ranges, strict=True)
    )


def test_clustering_preserves_rows_and_limits_rows_read_per_item(clustered):
    source_panel, clustered_panel, index_df, _ = clustered
    observations = source_panel.observations.toArrow()
    assert_same_table(clustered_panel.observations.toArrow(), observations)
    assert_balanced_partitions(index_df, observations.to_pylist())
    partitions = index_df.collect()
    items = observations["item_id"].drop_null().unique().to_pylist()
    rows_read = [
        sum(
            p.row_count
            for p in partitions
            if nulls_first_key(p.first_item) <= (key,) <= nulls_first_key(p.last_item)
        )
        for key in items
    ]
    assert len(items) >= 200 and sorted(rows_read)[-2] <= len(observations) / 10


def test_clustering_handles_nulls_duplicates_and_unknown_periodicities(
    spark, awkward_folder, tmp_path
):
    panel = Panel(spark, awkward_folder)
    assert_balanced_partitions(
        cluster_observations(panel, str(tmp_path)),
        panel.observations.toArrow().to_pylist(),
    )
    clustered_panel = panel.with_sources(
        observations=ClusteredObservations(spark, str(tmp_path))
    )
    for items in ([100], [7, 3, 10**12], []):
        filtered_dfs = (
            p.during("weekly", [202502]).for_items(items).observations
            for p in (clustered_panel, panel)
        )
        assert_same_table(*(df.toArrow() for df in filtered_dfs))


@pytest.mark.parametrize("count", [1, 45])
def test_partitions_small_tables(spark, tmp_path, count):
    rows = [scan(item_id=i % 9 or None, period_id=i % 4 or None) for i in range(count)]
    assert_balanced_partitions(
        cluster_observations(make_panel(spark, observations=rows), str(tmp_path)), rows
    )


def test_single_tag_report_prunes_most_files_and_row_groups(clustered):
    source_panel, clustered_panel, _, path = clustered
    selection = select_items_by_tags(source_panel, ["LA"], [1])
    reports = [
        price_report(panel, selection, STANDARD_WEEKLY).toArrow()
        for panel in (clustered_panel, source_panel)
    ]
    assert len(reports[0]) > 0
    assert_same_table(*reports)

    files = ds.dataset(
        Path(EditionStore(source_panel.spark, path).current().path, "pieces")
    ).files
    assert sum(pq.read_metadata(file).num_row_groups for file in files) > 5 * len(files)
    scans = [
        STANDARD_WEEKLY.narrow(panel, selection).observations
        for panel in (clustered_panel, source_panel)
    ]
    assert len(scans[0].inputFiles()) < len(files) / 3
    assert count_scanned_rows(scans[0]) < count_scanned_rows(scans[1]) / 10


@pytest.mark.parametrize("fault", ["lost", "doubled", "exchanged"])
def test_output_with_missing_or_duplicate_rows_is_not_published(
    spark, tmp_path, monkeypatch, fault
):
    def faulty_with_range_number(*args):
        df = with_range_number(*args)
        first_row_df = df.filter("code = '0'")
        return {
            "lost": first_row_df,
            "doubled": df.union(first_row_df),
            "exchanged": first_row_df.union(first_row_df),
        }[fault]

    monkeypatch.setattr(clustering, "with_range_number", faulty_with_range_number)
    with pytest.raises(RowMismatchError):
        cluster_observations(
            make_panel(spark, observations=[scan(code="0"), scan(code="1")]),
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        ClusteredObservations(spark, str(tmp_path))
