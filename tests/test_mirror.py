"""Test mirroring of a live database: incremental loads, late-arriving rows, failures and concurrent runs."""

from __future__ import annotations

import pytest

from shelfscope import Panel
from shelfscope.storage.mirror import ObservationMirror
from tests.builders import arrow_table, audit, to_multiset, day, rows_of, scan, table
from tests.databases import create_database_from_tables, insert

FIRST_BATCH = [
    scan(1, 5),
    scan(1, 5),
    scan(1, 9, record_type="OTHER"),
    scan(period_id=None, item_id=None),
]
SECOND_BATCH = [
    audit(price="0.125", units=1, loaded_at=day(15)),
    scan(1, 2, period_id=202402, loaded_at=day(16)),
]
THIRD_BATCH = [
    scan(1, 3, store_id=store, periodicity="monthly", loaded_at=day(16.0000001))
    for store in "abc"
]


@pytest.fixture
def live(spark):
    """Return a database-backed panel and a function that inserts observations into it."""
    database = create_database_from_tables(
        spark, observations=arrow_table("observations", [])
    )
    panel = Panel(spark, observations=database.table("observations"))
    return panel, lambda rows: insert(
        spark, database, "observations", arrow_table("observations", rows)
    )


def open_mirror_panel(spark, path) -> Panel:
    return Panel(spark, observations=ObservationMirror(spark, str(path)))


def test_each_run_fetches_only_new_rows_up_to_its_watermark(
    spark, live, fetches, tmp_path
):
    (source, insert_rows), mirror = live, ObservationMirror(spark, str(tmp_path))
    mirror.update(source)
    assert (
        mirror.reach is None
        and open_mirror_panel(spark, tmp_path).observations.isEmpty()
    )
    insert_rows(FIRST_BATCH)
    mirror.update(source)
    insert_rows(SECOND_BATCH)
    watermark = mirror.next_mark(source)
    insert_rows(THIRD_BATCH)
    mirror.copy(source, watermark)
    assert fetches["observations"].count() == len(SECOND_BATCH)
    assert ObservationMirror(spark, str(tmp_path)).reach == day(16).timestamp() * 1e6

    mirror.update(source)
    files = set(tmp_path.rglob("*"))
    mirror.update(source)
    mirror.copy(source, watermark)
    assert set(tmp_path.rglob("*")) == files
    expected_df = table(spark, "observations", FIRST_BATCH + SECOND_BATCH + THIRD_BATCH)
    assert rows_of(open_mirror_panel(spark, tmp_path).observations) == rows_of(
        expected_df
    )
    assert rows_of(mirror.history().drop("last_loaded_at")) == to_multiset(
        (1, "weekly", 202401, 3, 10),
        (1, "weekly", None, 1, 1),
        (2, "weekly", 202401, 1, 0.13),
        (2, "weekly", 202402, 1, 2),
        (3, "monthly", 202401, 3, 9),
    )


def test_failed_and_concurrent_runs_do_not_lose_or_duplicate_rows(
    spark, live, tmp_path
):
    source, insert_rows = live
    insert_rows(FIRST_BATCH)
    ObservationMirror(spark, str(tmp_path)).update(source)
    insert_rows(SECOND_BATCH)
    failing_df = source.observations.filter(
        "IF(period_id = 202402, raise_error('connection lost'), true)"
    )
    failing_mirror, retry_mirror, concurrent_mirror = (
        ObservationMirror(spark, str(tmp_path)) for _ in range(3)
    )
    with pytest.raises(Exception, match="connection lost"):
        failing_mirror.copy(
            source.with_sources(observations=failing_df),
            failing_mirror.next_mark(source),
        )
    assert open_mirror_panel(spark, tmp_path).observations.count() == len(FIRST_BATCH)

    retry_mirror.update(source)
    with pytest.raises(FileExistsError):
        concurrent_mirror.update(source)
    assert rows_of(open_mirror_panel(spark, tmp_path).observations) == rows_of(
        table(spark, "observations", FIRST_BATCH + SECOND_BATCH)
    )


def test_period_filter_prunes_files_and_compaction_reduces_file_count(spark, tmp_path):
    mirror = ObservationMirror(spark, str(tmp_path))
    for rows in (FIRST_BATCH, FIRST_BATCH + SECOND_BATCH + THIRD_BATCH):
        mirror.update(Panel(spark, observations=table(spark, "observations", rows)))
    history = rows_of(mirror.history())
    week_df = open_mirror_panel(spark, tmp_path).during("weekly", [202401]).observations
    mirror.compact()
    compacted_df = (
        open_mirror_panel(spark, tmp_path).during("weekly", [202401]).observations
    )
    assert (
        len(week_df.inputFiles()),
        len(compacted_df.inputFiles()),
        week_df.count(),
    ) == (2, 1, 3)
    assert (
        rows_of(compacted_df) == rows_of(week_df)
        and rows_of(mirror.history()) == history
    )
