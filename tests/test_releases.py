"""Tests for publishing releases of cleaned records, including concurrent writes to one destination."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from shelfscope.operators.versions import MARKED_COLUMN, RECORD_KEY, VERSION_COLUMNS
from shelfscope.plans import releases
from shelfscope.plans.releases import publish_release
from shelfscope.sinks.editions import EditionStore
from shelfscope.sinks.filesystem import Folder
from shelfscope.vocabulary import AUDIT
from tests.builders import (
    audit,
    to_multiset,
    day,
    make_panel,
    review,
    rows_of,
    scan,
    store,
)
from tests.plans import find_unshuffled_scans

OBSERVATIONS = [
    scan(2, 10),
    scan(2, 100, loaded_at=day(9)),
    scan(1, 7, code=None),
    audit(price=30, code="A"),
    audit(price="1.0001", code="A", store_id="unknown"),
    audit(price=None, units=100, code="B"),
    audit(price=None, units=10, code="A", period_id=202402),
    audit(price=None, item_id=None, code="C"),
]
REVIEWS = [
    review(1, 50, corrected_price=6),
    review(2, 30, corrected_price=3, record_type=AUDIT, code="A"),
    review(3, 1, corrected_price=2, code="absent"),
]


def make_reviewed_panel(spark, observations=OBSERVATIONS):
    return make_panel(
        spark,
        observations=observations,
        report_reviews=REVIEWS,
        stores=[store(default_weight=2)],
    )


def test_release_reports_totals_per_step_and_quarantines_rejected_rows(spark, tmp_path):
    totals_df = publish_release(make_reviewed_panel(spark), str(tmp_path))
    assert rows_of(totals_df.drop("periodicity")) == to_multiset(
        (202401, 10, 3, 294, 260, 30, 430.02, 206),
        (202402, 10, 1, 0, 0, 0, 60, 20),
        (202401, None, 1, 0, 0, 0, 0, 2),
    )

    def read_output_rows(table_name: str, *columns: str):
        return rows_of(
            spark.read.parquet(
                f"{EditionStore(spark, str(tmp_path)).current().path}/{table_name}"
            ),
            *columns,
        )

    assert read_output_rows(
        "records", "code", "slot3", "corrected", "filled_from"
    ) == to_multiset(
        ("001", None, True, None),
        ("A", 3, True, None),
        ("A", 1.0001, False, None),
        ("B", 2.0001, False, "peers"),
        ("A", 3, False, "history"),
        ("C", None, False, None),
    )
    assert read_output_rows("incomplete_keys", "slot2") == to_multiset((7,))
    assert read_output_rows(
        "unapplied_corrections", "review_id", "outcome"
    ) == to_multiset((3, "no_record"))


def test_concurrent_releases_are_isolated_and_not_visible_until_complete(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(2)
    original_release_totals = releases.release_totals

    def release_totals_after_barrier(*args):
        with pytest.raises(FileNotFoundError):
            EditionStore(spark, str(tmp_path)).current()
        barrier.wait(timeout=120)
        return original_release_totals(*args)

    monkeypatch.setattr(releases, "release_totals", release_totals_after_barrier)
    panels = [make_reviewed_panel(spark), make_reviewed_panel(spark, OBSERVATIONS * 2)]
    with ThreadPoolExecutor() as pool:
        base_df, doubled_df = pool.map(publish_release, panels, [str(tmp_path)] * 2)
    assert len(list(tmp_path.glob("edition-*/_COMPLETE"))) == 2
    assert rows_of(doubled_df) == rows_of(
        base_df.withColumn("delivered_value", base_df.delivered_value * 2)
    )


def test_runs_racing_for_same_edition_number_get_distinct_editions(
    spark, tmp_path, monkeypatch
):
    barrier, original_touch = Barrier(6), Folder.touch

    def touch_after_barrier(folder: Folder, name: str) -> None:
        if name.startswith("edition-0001/"):
            barrier.wait(timeout=60)
        original_touch(folder, name)

    def create_edition(_: int) -> str:
        with EditionStore(spark, str(tmp_path)).new() as path:
            return path

    monkeypatch.setattr(Folder, "touch", touch_after_barrier)
    with ThreadPoolExecutor(6) as pool:
        paths = sorted(pool.map(create_edition, range(6)))
    assert len(set(paths)) == 6 and all(
        Path(path, "_COMPLETE").exists() for path in paths
    )
    assert EditionStore(spark, str(tmp_path)).current().path == paths[-1]


def test_records_without_correction_or_imputation_are_not_reshuffled(
    large, tmp_path, written_plans
):
    panel = make_panel(
        large, observations=OBSERVATIONS, report_reviews=[review(corrected_price=2)]
    )
    publish_release(panel, str(tmp_path))
    (records_plan,) = (plan for plan in written_plans if "filled_from" in plan)
    assert len(find_unshuffled_scans(records_plan)) == 1


def test_release_joins_corrections_once_and_scans_all_merged_records_once(
    large, tmp_path, written_plans
):
    publish_release(make_reviewed_panel(large), str(tmp_path))
    (records_plan,) = (plan for plan in written_plans if "filled_from" in plan)
    assert (
        sum(
            "FileScan" in line and MARKED_COLUMN in line
            for line in records_plan.splitlines()
        )
        == 1
    )
    assert (
        sum(
            "FileScan" in line and "changes#" in line
            for plan in written_plans
            for line in plan.splitlines()
        )
        == 1
    )


def test_each_record_is_released_once_regardless_of_correction_or_imputation_outcome(
    spark, tmp_path
):
    observations = [
        audit(price=4, code="priced"),
        audit(price=None, code="refused"),
        audit(price=None, code="corrected"),
        audit(price=None, item_id=None, code="no item"),
        audit(price=None, store_id=None, code="no store"),
        scan(1, 5, code="outdated"),
        scan(None, None, item_id=None, code="empty"),
    ]
    reviews = [
        review(1, 0, corrected_price=-1, record_type=AUDIT, code="refused"),
        review(2, 0, corrected_price=8, record_type=AUDIT, code="corrected"),
        review(3, 9, corrected_price=2, code="outdated"),
        review(4, 9, corrected_price=2, code=None),
    ]
    publish_release(
        make_panel(spark, observations=observations * 2, report_reviews=reviews),
        str(tmp_path),
    )
    records_df = spark.read.parquet(
        f"{EditionStore(spark, str(tmp_path)).current().path}/records"
    )
    lineage_columns = ["merged_value", "corrected", "corrected_value", "filled_from"]
    assert records_df.columns == [*RECORD_KEY, *VERSION_COLUMNS, *lineage_columns]
    assert rows_of(records_df, "code", "slot3", *lineage_columns) == to_multiset(
        ("priced", 4, 4, False, 4, None),
        ("refused", 6, None, False, None, "peers"),
        ("corrected", 8, None, True, 8, None),
        ("no item", None, None, False, None, None),
        ("outdated", None, 5, False, 5, None),
        ("empty", None, None, False, None, None),
    )


def test_empty_panel_produces_empty_release(spark, tmp_path):
    assert publish_release(make_panel(spark), str(tmp_path)).count() == 0
