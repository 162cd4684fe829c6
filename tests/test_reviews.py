"""Tests for review comments, corrections and verdicts using hand-computed cases. The review comments are synthetic."""

from __future__ import annotations

from shelfscope import ReportScope, price_report, select_by_keys
from shelfscope.reviews import queries
from shelfscope.reviews.comments import carry_comments
from shelfscope.sinks.editions import EditionStore
from shelfscope.vocabulary import AUDIT
from tests.builders import (
    audit,
    to_multiset,
    benchmark,
    day,
    make_panel,
    review,
    rows_of,
    scan,
    store,
)
from tests.plans import find_unshuffled_scans


def test_carries_forward_latest_non_blank_comment_and_flags_price_change(spark):
    panel = make_panel(
        spark,
        observations=[scan(1, 2), scan(1, 2), scan(0, 3, code=None), scan(code="002")],
        report_reviews=[
            review(9, 2, comments="first", reviewed_at=day(10)),
            review(1, 2, comments="tied"),
            review(2, 5, comments=" checked,\ttwice "),
            review(3, 2, comments="  ", reviewed_at=day(99)),
            review(4, None, comments="no code", code=None),
            review(5, 1, comments="lost its zeros", code="2"),
        ],
    )
    report_df = price_report(
        panel, select_by_keys(spark, [1]), ReportScope(["GROC"], "weekly", 202401, 1)
    )
    assert rows_of(
        carry_comments(report_df, panel.report_reviews),
        "comments",
        "review_id",
        "price_changed",
    ) == to_multiset(
        *[(" checked,\ttwice ", 2, True)] * 2, ("no code", 4, False), ("", None, None)
    )


def test_corrections_are_applied_or_quarantined_and_rerun_is_idempotent(
    spark, tmp_path
):
    records_by_code = {
        "value": scan(3, 30, conv_factor=0.5),
        "just under": scan("0.0001", 1, conv_factor="0.499999"),
        "factor": scan(2, 24, modified_flag=7),
        "audit": audit(price=None, units=3),
        "no units": scan(0, 5),
        "refused": scan(1, 1),
        "resent": scan(1, 2),
    }
    reviews = [
        review(1, 20, code="value", corrected_price=1.23, corrected_factor=0),
        review(2, "20000.04", code="just under", corrected_price=100),
        review(3, 12, code="factor", corrected_price=99, corrected_factor=6),
        review(4, 0, code="audit", record_type=AUDIT, corrected_price=1.005),
        review(5, None, code="no units", corrected_price=1),
        review(6, 1, code="refused", corrected_price=0),
        review(7, 1, code="refused", corrected_price=5),
        review(8, 1, code="refused"),
        review(9, 1, code="resent", corrected_price=5),
        review(10, 1, code=None, corrected_price=5),
    ]
    observations = [record | {"code": code} for code, record in records_by_code.items()]
    panel = make_panel(spark, observations=observations * 2, report_reviews=reviews)
    expected_rejections = [
        (5, "no_units"),
        (6, "bad_price"),
        (7, "overruled"),
        (9, "outdated"),
        (10, "no_record"),
    ]
    for _ in range(2):
        assert rows_of(
            queries.apply_price_corrections(spark, panel, str(tmp_path))
        ) == to_multiset(
            *[(1, "applied", 30, 1.85, 1.23), (2, "applied", 1, 0, 0)],
            *[(3, "applied", 24, 24, 2), (4, "applied", None, 3.02, 1.005)],
            *((*row, None, None, None) for row in expected_rejections),
        )
        edition_path = EditionStore(spark, str(tmp_path)).current().path
        assert rows_of(
            spark.read.parquet(f"{edition_path}/quarantine"), "review_id", "outcome"
        ) == to_multiset(*expected_rejections)
        records_df = spark.read.parquet(f"{edition_path}/records")
        assert rows_of(
            records_df, "modified_flag", "conv_factor", "slot2", "slot3"
        ) == to_multiset(
            *[
                (1, 0.5, 1.85, None),
                (1, 0.499999, 0, None),
                (7, 6, 24, None),
                (1, None, 0, 1.005),
            ],
            *((0, None, value, None) for value in (5, 1, 2)),
        )


def test_price_check_accuracy_uses_latest_verdicts(spark):
    price_by_store = {"hit": 9, "false alarm": 9, "unreviewed": 9, "miss": 2}
    panel = make_panel(
        spark,
        stores=map(store, price_by_store),
        observations=[
            scan(1, price, store_id=store_id)
            for store_id, price in price_by_store.items()
        ],
        price_benchmarks=[benchmark(2)],
        report_reviews=[
            review(1, 9, store_id="hit", corrected_price=2),
            review(2, 9, store_id="hit", code="002"),
            review(3, 9, store_id="false alarm", corrected_price=2),
            review(4, 9, store_id="false alarm", corrected_price=9),
            review(5, None, store_id="miss", corrected_price=3),
        ],
    )
    assert rows_of(
        queries.price_check_accuracy(spark, panel).drop("periodicity", "module_id")
    ) == to_multiset(
        *(
            (check_name, 3, 1, 1, 1, 0.5, 0.5)
            for check_name in ("benchmark_deviations", "any")
        ),
        *(
            (check_name, 0, 0, 0, 2, None, 0)
            for check_name in ("peer_price_outliers", "price_jumps")
        ),
    )


def test_uncorrected_records_are_written_without_extra_shuffle(
    large, tmp_path, written_plans
):
    reviews = [review(1, corrected_price=2), review(2, corrected_price=2, code="gone")]
    panel = make_panel(
        large, observations=[scan(), scan(), scan(code="002")], report_reviews=reviews
    )
    outcomes_df = queries.apply_price_corrections(large, panel, str(tmp_path))
    assert rows_of(outcomes_df, "review_id", "outcome") == to_multiset(
        (1, "applied"), (2, "no_record")
    )
    assert any(
        "slot1" in scan_node
        for plan in written_plans
        for scan_node in find_unshuffled_scans(plan)
    )
    records_df = large.read.parquet(
        f"{EditionStore(large, str(tmp_path)).current().path}/records"
    )
    assert len(records_df.columns) == 15 and rows_of(
        records_df, "code", "slot2"
    ) == to_multiset(("001", 2), ("002", 1))
