"""Tests that streaming jobs match batch results regardless of batching, arrival order, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope import Panel, price_report, select_by_keys
from shelfscope.functions.columns import named_exprs
from shelfscope.operators.measures import derive_measures
from shelfscope.operators.versions import current_versions
from shelfscope.plans.report import STANDARD_WEEKLY
from shelfscope.pricing.queries import benchmark_deviations
from shelfscope.streaming.alerts import PriceAlerts
from shelfscope.streaming.backlog import ReviewBacklog
from shelfscope.streaming.delivery_monitor import DeliveryMonitor
from shelfscope.streaming.job import read_deliveries, read_reviews
from shelfscope.streaming.latest_prices import LatestPrices
from shelfscope.streaming.period_totals import PeriodTotals
from shelfscope.streaming.report import IncrementalReport
from shelfscope.vocabulary import OBSERVATION_KEY, STORE_PERIOD_KEY
from tests.builders import (
    arrow_table,
    to_multiset,
    benchmark,
    day,
    make_panel,
    review,
    rows_of,
    scan,
    table,
)


def deliver_and_run(job, rows: pa.Table | list) -> None:
    """Write ``rows`` to a new file in the job's input directory and run the job until all input is processed."""
    input_dir = Path(job.destination, "inbox")
    input_dir.mkdir(exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else arrow_table("observations", rows)
    pq.write_table(rows, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    job.catch_up(read_deliveries(job.panel.spark, str(input_dir)))


def delete_last_commit(job) -> None:
    """Simulate a crash between the sink write and the checkpoint commit, so the job replays its last micro-batch."""
    commits_dir = Path(job.destination, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_three_batches_with_replay(job, panel_dir: str):
    observations = pq.read_table(f"{panel_dir}/observations.parquet")
    batch_size = observations.num_rows // 3 + 1
    deliver_and_run(job, observations.slice(0, batch_size))
    deliver_and_run(job, observations.slice(batch_size, batch_size))
    delete_last_commit(job)
    deliver_and_run(job, observations.slice(2 * batch_size))
    return rows_of(job.read())


@pytest.fixture
def panel(spark, awkward_folder):
    return Panel(spark, awkward_folder)


def test_incremental_report_matches_batch_report(
    spark, panel, awkward_folder, tmp_path
):
    selection = select_by_keys(spark, [100, 101, 7])
    job = IncrementalReport(panel, str(tmp_path), selection, STANDARD_WEEKLY)
    expected = rows_of(price_report(panel, selection, STANDARD_WEEKLY))
    assert expected
    assert run_three_batches_with_replay(job, awkward_folder) == expected


def test_alerts_match_distinct_benchmark_deviations(
    spark, panel, awkward_folder, tmp_path
):
    expected = rows_of(
        benchmark_deviations(spark, panel)
        .select(*OBSERVATION_KEY, "fact_price")
        .distinct()
    )
    assert (
        run_three_batches_with_replay(PriceAlerts(panel, str(tmp_path)), awkward_folder)
        == expected
    )


def test_period_totals_match_batch_aggregation_of_current_versions(
    panel, awkward_folder, tmp_path
):
    expected_df = (
        derive_measures(current_versions(panel.observations))
        .groupBy(*STORE_PERIOD_KEY)
        .agg(
            *named_exprs(
                records="count(*)",
                sales="sum(coalesce(fact_sales, 0))",
                value="sum(coalesce(value, 0))",
            )
        )
    )
    assert run_three_batches_with_replay(
        PeriodTotals(panel, str(tmp_path)), awkward_folder
    ) == rows_of(expected_df)


def test_latest_prices_match_brute_force(panel, awkward_folder, tmp_path):
    valid_df = (
        derive_measures(panel.observations)
        .filter("fact_price > 0")
        .dropna(subset=[*STORE_PERIOD_KEY, "item_id"])
    )
    history = {}
    for row in valid_df.orderBy("loaded_at", "fact_price").collect():
        history.setdefault((row.periodicity, row.store_id, row.item_id), {})[
            row.period_id
        ] = float(row.fact_price)
    latest_first = {
        key: [*sorted(prices.items(), reverse=True), (None, None)]
        for key, prices in history.items()
    }
    expected = to_multiset(
        *((*key, *prices[0], *prices[1]) for key, prices in latest_first.items())
    )
    assert (
        run_three_batches_with_replay(
            LatestPrices(panel, str(tmp_path)), awkward_folder
        )
        == expected
    )


def test_alerts_are_deduplicated_by_observation_key_and_price(spark, tmp_path):
    job = PriceAlerts(make_panel(spark, price_benchmarks=[benchmark(2)]), str(tmp_path))
    deliver_and_run(job, [scan(1, 3), scan(1, 9, code=None)])
    deliver_and_run(
        job, [scan(1, 9, code=None, loaded_at=day(900)), scan(1, 8, code=None)]
    )
    assert rows_of(job.read(), "fact_price") == to_multiset((9,), (8,))


def test_correction_retracts_previous_version_from_period_totals(spark, tmp_path):
    job = PeriodTotals(make_panel(spark), str(tmp_path))
    deliver_and_run(job, [])
    deliver_and_run(job, [scan(2, 20), scan(1, 5, code="002")])
    assert rows_of(job.read(), "records", "fact_sales", "value") == to_multiset(
        (2, 3, 25)
    )
    deliver_and_run(job, [scan(1, None, loaded_at=day(900))])
    assert rows_of(job.read(), "records", "fact_sales", "value") == to_multiset(
        (2, 2, 5)
    )


def test_monitor_aggregates_days_across_batches_and_retains_earlier_days(
    spark, tmp_path
):
    job = DeliveryMonitor(make_panel(spark), str(tmp_path))
    deliver_and_run(job, [scan(loaded_at=day(13.99)), scan(loaded_at=day(14))])
    delete_last_commit(job)
    deliver_and_run(
        job,
        [
            scan(loaded_at=day(14.5), period_id=202402),
            scan(loaded_at=day(14.6), period_id=None),
        ],
    )
    deliver_and_run(job, [scan(loaded_at=day(30), store_id="unknown", period_id=1)])
    assert rows_of(job.read().drop("periodicity")) == to_multiset(
        (day(13).date(), "R1", 1, 0, 0, 7),
        (day(14).date(), "R1", 3, 1, 1, 8),
        (day(30).date(), None, 1, 0, 1, None),
    )


def test_monitor_counts_late_arriving_file_exactly_once(spark, tmp_path):
    job = DeliveryMonitor(make_panel(spark), str(tmp_path))
    for load_day in (30, 31, 10):
        deliver_and_run(job, [scan(loaded_at=day(load_day))])
    delete_last_commit(job)
    deliver_and_run(job, [])
    assert rows_of(job.read(), "load_date", "row_count") == to_multiset(
        *((day(offset).date(), 1) for offset in (30, 31, 10))
    )


@pytest.mark.parametrize(
    ("kind", "rows_written"), [(LatestPrices, 1), (PeriodTotals, 2)]
)
def test_correction_writes_rows_only_for_affected_store(
    spark, tmp_path, kind, rows_written
):
    job = kind(make_panel(spark), str(tmp_path))
    job.apply(table(spark, "observations", [scan(store_id=f"S{i}") for i in range(50)]))
    existing_files = set(tmp_path.rglob("*.parquet"))
    job.apply(table(spark, "observations", [scan(1, 9, loaded_at=day(30))]))
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert [pq.read_table(file)["store_id"].to_pylist() for file in new_files] == [
        ["S1"]
    ] * rows_written
    assert job.read().count() == 50


def test_stream_compacts_small_files_without_changing_result(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfscope.streaming.delivery_monitor.CROWDED", 3)
    job = DeliveryMonitor(make_panel(spark), str(tmp_path))
    for batch_id in (0, 1, 2, 2, 3):
        job.apply(table(spark, "observations", [scan()]), batch_id)
    assert rows_of(job.read(), "row_count") == to_multiset((4,))
    assert len(job.read().inputFiles()) == 2


def test_review_resolves_alert_regardless_of_arrival_order(spark, tmp_path):
    reviews_dir = tmp_path / "reviews"
    reviews_dir.mkdir()

    def write_reviews(*reviews):
        pq.write_table(
            arrow_table("report_reviews", reviews),
            reviews_dir / f"{reviews[0]['review_id']}.parquet",
        )

    panel = make_panel(spark, price_benchmarks=[benchmark(2)])
    job = ReviewBacklog(panel, str(tmp_path), read_reviews(spark, str(reviews_dir)))
    write_reviews(
        review(1, 9, corrected_price=2, code=None, reviewed_at=day(900)), review(2, 5)
    )
    deliver_and_run(job, [scan(1, 8), scan(1, 7, period_id=None), scan(1, 2)])
    assert rows_of(job.read(), "fact_price", "status") == to_multiset(
        (8, "open"), (7, "open")
    )
    delete_last_commit(job)
    write_reviews(
        review(3, 9, code=None),
        review(4, 8, corrected_price=1),
        review(5, 8, corrected_price=8),
    )
    deliver_and_run(job, [scan(1, 9, code=None), scan(1, 8, loaded_at=day(1))])
    assert rows_of(
        job.read().selectExpr(
            "fact_price", "status", "review_id", "unix_seconds(raised_at)"
        )
    ) == to_multiset(
        (9, "corrected", 1, day(8).timestamp()),
        (8, "accepted", 5, day(1).timestamp()),
        (7, "open", None, day(8).timestamp()),
    )


def test_running_query_processes_one_file_per_batch_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for period_id, price in [(202402, 2), (202403, 3), (202401, 1)]:
        pq.write_table(
            arrow_table("observations", [scan(1, price, period_id=period_id)]),
            input_dir / f"{price}.parquet",
        )
    job = LatestPrices(make_panel(spark), str(tmp_path))
    query = job.start(
        read_deliveries(spark, str(input_dir), files_per_batch=1), interval="0 seconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.read()) == to_multiset(("weekly", "S1", 1, 202403, 3, 202402, 2))


def test_period_totals_write_batch_records_with_single_shuffle(
    panel, tmp_path, written_plans
):
    PeriodTotals(panel, str(tmp_path)).apply(panel.observations)
    assert written_plans[0].count("Exchange") == 1


def test_period_totals_scan_new_periods_once_and_merge_only_existing_periods(
    large, tmp_path, written_plans
):
    large.conf.set("spark.sql.maxMetadataStringLength", "10000")
    job = PeriodTotals(make_panel(large), str(tmp_path))
    job.apply(table(large, "observations", [scan()]))
    assert written_plans[-1].count("FileScan") == 1 and "Join" not in written_plans[-1]
    job.apply(
        table(large, "observations", [scan(loaded_at=day(30)), scan(period_id=202402)])
    )
    assert written_plans[-1].count("part=w2402") == 1


def test_period_totals_ignore_duplicates_and_null_keys_in_new_and_updated_periods(
    spark, tmp_path
):
    job = PeriodTotals(make_panel(spark), str(tmp_path))
    null_key_rows = [
        scan(code=None),
        scan(store_id=None),
        scan(period_id=None),
        scan(record_type=None),
    ]
    first_batch = [
        scan(2, 20),
        scan(1, 5, code="002"),
        scan(3, 7, store_id="S2"),
        *null_key_rows,
    ]
    second_batch = [
        scan(1, 9, loaded_at=day(30)),
        scan(8, 8, code="002", loaded_at=day(1)),
        scan(4, 4, period_id=202402),
        scan(None, None, period_id=202402, item_id=None, loaded_at=day(30)),
        scan(6, 6, period_id=212401),
        *null_key_rows,
    ]
    for batch in (null_key_rows, first_batch * 2, second_batch * 2, []):
        job.apply(table(spark, "observations", batch))
    assert rows_of(job.read().drop("periodicity")) == to_multiset(
        (202401, "S1", 2, 2, 14),
        (202401, "S2", 1, 3, 7),
        (202402, "S1", 1, 0, 0),
        (212401, "S1", 1, 6, 6),
    )
