"""Command-line interface for price reports, analyses, upserts and streaming jobs over a retail panel."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfscope.analyses import ANALYSES
from shelfscope.functions.tags import DEFAULT_ALPHABET
from shelfscope.operators.selection import select_by_keys
from shelfscope.plans.redeliveries import CurrentObservations
from shelfscope.plans.releases import publish_release
from shelfscope.plans.report import ReportScope, store_report, select_items_by_tags
from shelfscope.plans.stored_report import StoredReport
from shelfscope.reviews.comments import store_commented_report
from shelfscope.session import build_session
from shelfscope.sinks.editions import EditionStore
from shelfscope.sinks.reports import FILE_FORMATS, ReportFolder, write_table
from shelfscope.sinks.upserts import CROWDED
from shelfscope.sources.databases import Database
from shelfscope.sources.layouts import LAYOUTS, PACKED, database_sources, folder_sources
from shelfscope.sources.panel import Panel, Source
from shelfscope.sources.site import Site
from shelfscope.storage.buckets import BucketedPanel, bucket_panel
from shelfscope.storage.catch_up import CatchUpSource
from shelfscope.storage.clustering import (
    DEFAULT_SHARDS,
    ClusteredObservations,
    cluster_observations,
)
from shelfscope.storage.mirror import ObservationMirror
from shelfscope.streaming.alerts import PriceAlerts
from shelfscope.streaming.backlog import ReviewBacklog
from shelfscope.streaming.delivery_monitor import DeliveryMonitor
from shelfscope.streaming.job import StreamingJob, read_deliveries, read_reviews
from shelfscope.streaming.latest_prices import LatestPrices
from shelfscope.streaming.period_totals import PeriodTotals
from shelfscope.streaming.report import IncrementalReport
from shelfscope.vocabulary import PERIODICITIES, REPORT_ATTRIBUTES

_STREAMING_JOBS = {
    "price-alerts": PriceAlerts,
    "latest-prices": LatestPrices,
    "period-totals": PeriodTotals,
    "delivery-monitor": DeliveryMonitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command. Report parameters are validated before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "tags" in options and options.tags and not options.hierarchies:
        parser.error("--tags needs --hierarchies")
    try:
        if "alphabet" in options:
            attributes = {
                column: int(attribute_id) for column, attribute_id in options.attributes
            }
            options.site = Site(options.alphabet, REPORT_ATTRIBUTES | attributes)
        if "periodicity" in options:
            options.scope = ReportScope(
                options.channels,
                options.periodicity,
                options.period_to,
                options.periods_back,
            )
    except ValueError as exc:
        parser.error(str(exc))
    options.command(options)


def _run_report(options: Namespace) -> None:
    """Write a price report's selection and data, and print the output path."""
    panel = _load_panel(options)
    destination = ReportFolder(panel.spark, options.destination, options.format)
    if options.from_buckets:
        write_report = BucketedPanel(panel.spark, options.from_buckets).store_report
    else:
        write_report = partial(
            store_commented_report if options.carry_comments else store_report, panel
        )
    print(write_report(_selection(panel, options), options.scope, destination).path)


def _resume_report(options: Namespace) -> None:
    """Write a long report in batches, resuming where the previous run stopped."""
    panel = _load_panel(options)
    report = StoredReport(panel.spark, options.destination)
    _show_period_summary(
        report.resume(
            panel,
            _selection(panel, options),
            options.scope,
            options.periods_per_step,
            options.stop_after,
        )
    )


def _roll_forward(options: Namespace) -> None:
    """Roll a stored report forward to a new window and restate periods with late-arriving rows."""
    panel = _load_panel(options)
    report = StoredReport(panel.spark, options.destination)
    _show_period_summary(
        report.roll_forward(panel, _selection(panel, options), options.scope)
    )


def _stream_report(options: Namespace) -> None:
    """Update a price report incrementally as deliveries arrive."""
    panel = _load_panel(options)
    _run_streaming_job(
        IncrementalReport(
            panel, options.destination, _selection(panel, options), options.scope
        ),
        options,
    )


def _stream(options: Namespace) -> None:
    """Update alerts, latest prices, totals or delivery metrics as deliveries arrive."""
    _run_streaming_job(
        _STREAMING_JOBS[options.job](_load_panel(options), options.destination), options
    )


def _stream_alert_backlog(options: Namespace) -> None:
    """Track the alerts pending analyst review as deliveries and reviews arrive."""
    panel = _load_panel(options)
    reviews = read_reviews(panel.spark, options.review_inbox, options.files_per_batch)
    _run_streaming_job(ReviewBacklog(panel, options.destination, reviews), options)


def _merge(options: Namespace) -> None:
    """Upsert one batch of deliveries into the current observations table."""
    batch = (
        Panel(build_session(options.master), observations=options.batch)
        .checked()
        .observations
    )
    CurrentObservations(batch.sparkSession, options.destination).apply(
        batch, options.batch_id
    )


def _compact(options: Namespace) -> None:
    """Compact the current observations table, dropping superseded row versions to speed up reads."""
    CurrentObservations(
        build_session(options.master), options.destination
    ).current.compact()


def _mirror(options: Namespace) -> None:
    """Incrementally copy the observations added to a live panel since the last run."""
    panel = _load_panel(options)
    mirror = ObservationMirror(panel.spark, options.destination)
    mirror.update(panel, options.run)
    mirror.compact(options.compact_after)


def _cluster(options: Namespace) -> None:
    """Rewrite the observations clustered by item, so that reports on a few items scan less data."""
    cluster_observations(_load_panel(options), options.destination, options.shares)


def _bucket(options: Namespace) -> None:
    """Write the fact and lookup tables with matching bucketing, for reuse across many reports."""
    bucket_panel(_load_panel(options), options.destination, options.buckets)


def _publish_release(options: Namespace) -> None:
    """Merge, correct and impute the deliveries, and publish them with their category totals."""
    publish_release(_load_panel(options), options.destination)


def _run_analysis(options: Namespace) -> None:
    """Run an analysis over the whole panel and write it as a new edition in DESTINATION/result."""
    panel = _load_panel(options)
    analysis = ANALYSES[options.analysis]
    if "destination" in inspect.signature(analysis).parameters:
        analysis = partial(analysis, destination=options.tables or options.destination)
    with EditionStore(panel.spark, f"{options.destination}/result").new(
        options.format
    ) as output_dir:
        write_table(
            analysis(panel.spark, panel), output_dir, options.format, mode="append"
        )
    print(output_dir)


def _list_analyses(_: Namespace) -> None:
    """List the available analyses."""
    width = max(map(len, ANALYSES))
    for name, analysis in ANALYSES.items():
        print(f"{name:<{width}}  {inspect.getdoc(analysis)}")


def _load_panel(options: Namespace) -> Panel:
    """Load the panel from the databases if configured, otherwise from the data folder.

    If both are given, report requests and reviews are still read from the folder.
    """
    spark = build_session(options.master)
    table_names = dict(options.table_names)
    sources = (
        folder_sources(options.data, options.layout, table_names)
        if options.data
        else {}
    )
    if databases := {
        role: Database(**settings)
        for role, settings in _load_settings(options.databases).items()
    }:
        file_sources = {
            name: sources[name]
            for name in sources.keys() & {"report_requests", "report_reviews"}
        }
        sources = (
            database_sources(
                databases["panel"],
                databases.get("hierarchy"),
                options.layout,
                table_names,
            )
            | file_sources
        )
    sources |= {
        name: _source(spark, spec)
        for name, spec in _load_settings(options.sources).items()
    }
    panel = Panel(spark, site=options.site, **sources).checked()
    return (
        panel.for_items(options.items)
        if "items" in options and options.items
        else panel
    )


def _load_settings(path: Path | None) -> dict[str, Any]:
    return json.loads(path.read_text(encoding="utf-8")) if path else {}


def _source(spark: SparkSession, spec: str | dict[str, Any]) -> Source:
    """Resolve a source spec to a panel source.

    A spec is a Parquet path, ``{"table": ...}`` for a catalog table, or ``{"url": ..., "table": ...}`` for a
    database table. Observations also accept ``{"mirror": ...}`` or ``{"clustered": ...}``, pointing to that
    command's destination, with an optional nested ``"live"`` spec for rows that arrived after the snapshot.
    """
    if isinstance(spec, str):
        return spec
    for source_type, source_cls in (
        ("mirror", ObservationMirror),
        ("clustered", ClusteredObservations),
    ):
        if source_type in spec:
            snapshot = source_cls(spark, spec[source_type])
            return (
                CatchUpSource(snapshot, _source(spark, spec["live"]))
                if "live" in spec
                else snapshot
            )
    if "url" not in spec:
        return spark.table(spec["table"])
    return Database(spec["url"], spec.get("properties", {})).table(
        spec["table"], spec.get("slices", ())
    )


def _selection(panel: Panel, options: Namespace) -> DataFrame:
    if options.tags:
        return select_items_by_tags(panel, options.tags, options.hierarchies)
    return select_by_keys(panel.spark, options.items)


def _run_streaming_job(job: StreamingJob, options: Namespace) -> None:
    deliveries = read_deliveries(
        job.panel.spark, options.inbox, options.files_per_batch
    )
    if options.every:
        job.start(deliveries, options.every).awaitTermination()
    else:
        job.catch_up(deliveries)


def _show_period_summary(summary: DataFrame) -> None:
    summary.orderBy("period_id").show(n=1000, truncate=False)


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, value = argument.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    job_args = ArgumentParser(add_help=False)
    job_args.add_argument("--destination", required=True, help="folder for the output")
    job_args.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )

    panel_args = ArgumentParser(add_help=False, parents=[job_args])
    panel_args.add_argument(
        "--data", help="folder that holds <table>.parquet for each input table"
    )
    panel_args.add_argument(
        "--databases",
        type=Path,
        help="JSON file with the connections 'panel' and maybe 'hierarchy'",
    )
    panel_args.add_argument(
        "--sources", type=Path, help="JSON file that gives some tables another source"
    )
    panel_args.add_argument(
        "--layout",
        choices=LAYOUTS,
        default=PACKED,
        help="how the folder or database is arranged",
    )
    key_value_kwargs = {"nargs": "+", "type": _parse_key_value, "default": ()}
    panel_args.add_argument(
        "--table-names",
        **key_value_kwargs,
        metavar="TABLE=NAME",
        help="other names for tables of the layout",
    )
    panel_args.add_argument(
        "--alphabet",
        default=DEFAULT_ALPHABET,
        help="the 36 digits of a tag, in ascending order",
    )
    panel_args.add_argument(
        "--attributes",
        **key_value_kwargs,
        metavar="COLUMN=ID",
        help="other attribute ids, such as brand=1318",
    )

    report_args = ArgumentParser(add_help=False, parents=[panel_args])
    report_args.add_argument(
        "--channels", nargs="+", required=True, help="sales channels, such as GROC"
    )
    report_args.add_argument("--periodicity", choices=PERIODICITIES, required=True)
    report_args.add_argument(
        "--period-to",
        type=int,
        required=True,
        help="newest period wanted, such as 202506",
    )
    report_args.add_argument(
        "--periods-back", type=int, required=True, help="number of periods"
    )
    selection_group = report_args.add_mutually_exclusive_group(required=True)
    selection_group.add_argument("--items", nargs="+", type=int, help="item keys")
    selection_group.add_argument("--tags", nargs="+", help="hierarchy tags")
    report_args.add_argument(
        "--hierarchies",
        nargs="+",
        type=int,
        help="hierarchies in which to look up the tags",
    )

    format_args = ArgumentParser(add_help=False)
    format_args.add_argument("--format", choices=FILE_FORMATS, default="parquet")

    stream_args = ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of observations appear",
    )
    stream_args.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files at a time"
    )
    stream_args.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of catching up",
    )

    parser = ArgumentParser(prog="shelfscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    report_mode_group = add_command(
        "report", _run_report, report_args, format_args
    ).add_mutually_exclusive_group()
    report_mode_group.add_argument(
        "--from-buckets",
        metavar="FOLDER",
        help="read what the bucket command has stored there",
    )
    report_mode_group.add_argument(
        "--carry-comments",
        action="store_true",
        help="fill the comments from report_reviews",
    )
    resume_parser = add_command("resume", _resume_report, report_args)
    resume_parser.add_argument(
        "--periods-per-step", type=int, default=8, help="periods to commit at a time"
    )
    resume_parser.add_argument(
        "--stop-after", type=int, help="end this run after so many periods"
    )
    add_command("roll-forward", _roll_forward, report_args)
    add_command("stream-report", _stream_report, report_args, stream_args)
    add_command("stream", _stream, panel_args, stream_args).add_argument(
        "job", choices=_STREAMING_JOBS
    )
    backlog_parser = add_command(
        "stream-backlog", _stream_alert_backlog, panel_args, stream_args
    )
    backlog_parser.add_argument(
        "--review-inbox",
        required=True,
        help="folder in which Parquet files of reviews appear",
    )
    merge_parser = add_command("merge", _merge, job_args)
    merge_parser.add_argument(
        "--batch", required=True, help="Parquet path of the delivered observations"
    )
    merge_parser.add_argument(
        "--batch-id",
        type=int,
        required=True,
        help="number under which set-aside rows are filed",
    )
    add_command("compact", _compact, job_args)
    mirror_parser = add_command("mirror", _mirror, panel_args)
    mirror_parser.add_argument(
        "--run",
        type=int,
        help="number under which the copied rows are filed, if not the next",
    )
    mirror_parser.add_argument(
        "--compact-after",
        type=int,
        default=CROWDED,
        help="runs after which a period is rewritten",
    )
    cluster_parser = add_command("cluster", _cluster, panel_args)
    cluster_parser.add_argument(
        "--shares",
        type=int,
        default=DEFAULT_SHARDS,
        help="a piece holds at most one of so many equal shares",
    )
    add_command("bucket", _bucket, panel_args).add_argument(
        "--buckets", type=int, help="tasks that are to read a report's facts"
    )
    add_command("release", _publish_release, panel_args)
    run_parser = add_command("run", _run_analysis, panel_args, format_args)
    run_parser.add_argument("analysis", choices=ANALYSES, metavar="ANALYSIS")
    run_parser.add_argument(
        "--tables",
        help="folder for the tables that an analysis keeps, if not the destination",
    )
    add_command("list", _list_analyses)
    return parser
