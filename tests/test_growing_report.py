"""The incremental report joins its lookup tables on the executors instead of broadcasting them."""

from __future__ import annotations

from shelfscope import ReportScope, select_by_keys
from shelfscope.streaming.job import read_deliveries
from shelfscope.streaming.report import IncrementalReport
from tests.builders import (
    benchmark,
    description,
    market,
    membership,
    make_panel,
    sample,
    scan,
    table,
)


def test_micro_batches_do_not_broadcast_lookups_that_scale_with_panel_size(
    spark, tmp_path, capsys
):
    panel = make_panel(
        spark,
        code_texts=[description("COLA")],
        markets=[market()],
        store_markets=[membership()],
        store_samples=[sample()],
        price_benchmarks=[benchmark(1)],
    )
    table(spark, "observations", [scan()]).write.parquet(f"{tmp_path}/inbox")
    scope = ReportScope(["GROC"], "weekly", 202401, 1)
    job = IncrementalReport(
        panel, f"{tmp_path}/report", select_by_keys(spark, [1]), scope
    )
    query = job.start(read_deliveries(spark, f"{tmp_path}/inbox"), "0 seconds")
    try:
        query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)
    assert job.read().count() == 1
