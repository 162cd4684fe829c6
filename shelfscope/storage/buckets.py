"""Materialize a panel for reuse across reports, with precomputed lookups and facts bucketed like the largest lookup.

    <path>/edition-<number>/{facts,store_periods}/periodicity=<name>/period_id=<id>/*.parquet
    <path>/edition-<number>/{periods,items,benchmarks,code_texts}/*.parquet

The facts are denormalized with their store columns. They use the same bucketing as the store-period lookup (markets,
samples and weight), so reports join the two without a shuffle. Item lookups are filtered to the selection and left to
adaptive query execution, because bucketing by item could not split a hot item. Descriptions are joined at report
time, which avoids shuffling the whole panel by code.
"""

from __future__ import annotations

import hashlib
import json
import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.operators.benchmarks import join_benchmarks
from shelfscope.operators.calendar import in_listed_periods, get_latest_period_ids
from shelfscope.operators.enrichment import prepare_lookups
from shelfscope.operators.observations import attach_descriptions
from shelfscope.operators.selection import collect_tags, filter_selected_items
from shelfscope.operators.stores import with_store
from shelfscope.plans.report import ReportScope, with_report_measures
from shelfscope.scaling.joins import look_up
from shelfscope.session import map_concurrently
from shelfscope.sinks.editions import EditionStore
from shelfscope.sinks.filesystem import Folder
from shelfscope.sinks.reports import Edition, ReportFolder, in_data_layout, schema_of
from shelfscope.sources.extract import ExtractFilter
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import IS_SCAN_OR_AUDIT, PERIOD_KEY, STORE_PERIOD_KEY
from shelfscope.workspace import materialize, release

# Stores with over one bucket's share of a period are salted by ``lane``, with their lookup row replicated per salt.
_BUCKET_KEY = ["store_period", "lane"]
_STORE_PERIOD_KEY = "concat_ws('|', periodicity, period_id, store_id)"
_LANES_PER_BUCKET = 4
_LAYOUT_FILE = "_LAYOUT"


def bucket_panel(
    panel: Panel, destination: str, buckets: int | None = None
) -> BucketedPanel:
    """Publish the panel's bucketed facts and report lookups as a new edition at ``destination``.

    ``buckets`` sets both the number of tasks that read a report's facts and the number of files per period. It
    defaults to ``spark.sql.shuffle.partitions``. Attribute columns come from the panel's site configuration.
    """
    spark = panel.spark
    panel = panel.for_report_details().pinned()
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    observations = in_listed_periods(
        panel.observations.filter(IS_SCAN_OR_AUDIT), panel.periods
    )
    lookups = prepare_lookups(panel)
    skewed_stores = materialize(_find_skewed_stores(observations, buckets))

    def add_bucket_key(rows: DataFrame, salt_expr: str) -> DataFrame:
        # Safe to broadcast: each period has fewer skewed stores than buckets.
        joined_df = rows.join(
            F.broadcast(skewed_stores), STORE_PERIOD_KEY, "left"
        ).fillna(1, ["lanes"])
        return joined_df.select(
            "*", *named_exprs(store_period=_STORE_PERIOD_KEY, lane=salt_expr)
        ).drop("lanes")

    facts = with_store(observations, panel.stores)
    bucketed = {
        "facts": add_bucket_key(
            facts, "pmod(xxhash64(item_id, code, slot1, slot2), lanes)"
        ),
        "store_periods": add_bucket_key(
            lookups.store_periods, "explode(sequence(0, lanes - 1))"
        ).drop("store_id"),
    }
    unbucketed = {
        "periods": lookups.periods,
        "items": lookups.items,
        "benchmarks": lookups.benchmarks,
        "code_texts": panel.code_texts,
    }
    with EditionStore(spark, destination).new() as folder:
        writes = [
            partial(_write_bucketed, df, f"{folder}/{name}", buckets)
            for name, df in bucketed.items()
        ]
        writes += [
            partial(df.write.parquet, f"{folder}/{name}")
            for name, df in unbucketed.items()
        ]
        map_concurrently(spark, operator.call, writes)
        schemas = {
            name: schema_of(dict(df.dtypes))
            for name, df in (bucketed | unbucketed).items()
        }
        Folder(spark, folder).publish_text(
            _LAYOUT_FILE, json.dumps({"buckets": buckets, "schemas": schemas})
        )
    release(skewed_stores)
    return BucketedPanel(spark, destination)


class BucketedPanel:
    """Reads the current edition of a bucketed panel. Works from any session, without a shared catalog."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = EditionStore(spark, path).current().path
        self._layout = json.loads(Folder(spark, self._folder).read_text(_LAYOUT_FILE))

    def price_report(self, selection: DataFrame, scope: ReportScope) -> DataFrame:
        """Build the same report data as :func:`shelfscope.price_report`, as of when the panel was bucketed."""
        periods = self._plain("periods")
        period_ids = get_latest_period_ids(
            periods, scope.periodicity, scope.period_to, scope.periods_back
        )
        period_filter = ExtractFilter.period_condition(
            PERIOD_KEY, scope.periodicity, period_ids
        )
        facts = (
            self._bucketed("facts")
            .filter(period_filter)
            .filter(F.col("channel").isin(list(scope.channels)))
        )
        store_periods = (
            self._bucketed("store_periods").filter(period_filter).drop(*PERIOD_KEY)
        )
        enriched_df = (
            # A hash join builds one lookup bucket at a time and also avoids sorting the facts.
            facts.join(store_periods.hint("shuffle_hash"), _BUCKET_KEY, "left")
            .transform(look_up, selection.select("item_id").distinct(), "item_id")
            .transform(self._described)
            .transform(
                look_up,
                self._plain("items").join(collect_tags(selection), "item_id"),
                "item_id",
            )
            .transform(
                join_benchmarks,
                filter_selected_items(self._plain("benchmarks"), selection),
                "left",
                by_item=True,
            )
            .transform(in_listed_periods, periods, "period_label")
        )
        return in_data_layout(with_report_measures(enriched_df))

    def store_report(
        self, selection: DataFrame, scope: ReportScope, destination: ReportFolder
    ) -> Edition:
        """Write a report's selection and data, replacing any existing report at the destination."""
        with destination.new_edition() as edition:
            edition.write("selection", selection)
            edition.write("data", self.price_report(edition.read("selection"), scope))
        return edition

    def _described(self, facts: DataFrame) -> DataFrame:
        """Join descriptions to the facts. Editions written without ``code_texts`` already have them in the facts."""
        has_code_texts = "code_texts" in self._layout["schemas"]
        return (
            attach_descriptions(facts, self._plain("code_texts"))
            if has_code_texts
            else facts
        )

    def _plain(self, name: str) -> DataFrame:
        return self._spark.read.schema(self._layout["schemas"][name]).parquet(
            f"{self._folder}/{name}"
        )

    def _bucketed(self, name: str) -> DataFrame:
        """Read a bucketed table, registering it if needed because Spark only gets bucket specs from the catalog."""
        location = Folder(self._spark, f"{self._folder}/{name}").address
        table = _get_table_name(location)
        if not self._spark.catalog.tableExists(table):
            self._spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table} ({self._layout["schemas"][name]}) USING parquet
                    PARTITIONED BY ({", ".join(PERIOD_KEY)}) CLUSTERED BY ({", ".join(_BUCKET_KEY)})
                    INTO {int(self._layout["buckets"])} BUCKETS LOCATION :location""",
                args={"location": location},
            )
        self._spark.catalog.recoverPartitions(table)
        return self._spark.table(table)


def _find_skewed_stores(observations: DataFrame, buckets: int) -> DataFrame:
    """Return the stores with more than one bucket's share of a period's rows, with their salt count as ``lanes``."""
    store_counts = observations.groupBy(*STORE_PERIOD_KEY).agg(
        *named_exprs(of_store="count(*)")
    )
    bucket_sizes = store_counts.groupBy(*PERIOD_KEY).agg(
        *named_exprs(per_bucket=f"sum(of_store) / {buckets}")
    )
    skewed_stores = store_counts.join(F.broadcast(bucket_sizes), PERIOD_KEY).filter(
        "of_store > per_bucket"
    )
    return skewed_stores.selectExpr(
        *STORE_PERIOD_KEY, f"ceil({_LANES_PER_BUCKET} * of_store / per_bucket) AS lanes"
    )


def _write_bucketed(rows: DataFrame, path: str, buckets: int) -> None:
    location = Folder(rows.sparkSession, path).address
    writer = (
        rows.repartition(buckets, *_BUCKET_KEY)
        .write.partitionBy(*PERIOD_KEY)
        .bucketBy(buckets, *_BUCKET_KEY)
    )
    writer.saveAsTable(_get_table_name(location), format="parquet", path=location)


def _get_table_name(location: str) -> str:
    return f"bucketed_panel_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
