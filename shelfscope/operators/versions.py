"""Deduplicate repeated and corrected deliveries to the latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.vocabulary import STORE_PERIOD_KEY

RECORD_KEY = [*STORE_PERIOD_KEY, "record_type", "code_group", "code"]
HAS_RECORD_KEY = all_not_null_sql(*RECORD_KEY)

# The columns of a version, in order of precedence when comparing versions. Nulls sort lowest.
VERSION_COLUMNS = [
    "loaded_at",
    "modified_flag",
    "item_id",
    "conv_factor",
    "slot1",
    "slot2",
    "slot3",
    "slot4",
    "slot5",
]

MARKED_COLUMN = "is_marked"


def current_versions(
    observations: DataFrame, marked: DataFrame | None = None, by_range: bool = True
) -> DataFrame:
    """Return the latest version of each record, dropping rows with an incomplete key.

    This is a max aggregation, so it can be reapplied to its own output. Most records have a single version, so sorting
    for a partial aggregation before the shuffle would gain nothing. Rows are range-partitioned by key instead, which
    colocates a store's rows for better compression while still splitting large stores. Disable ``by_range`` if a join
    has already colocated the rows.

    If ``marked``, a DataFrame of record keys, is given, ``MARKED_COLUMN`` flags those records in the same shuffle.
    """
    versions = observations.select(*RECORD_KEY, *VERSION_COLUMNS)
    agg_exprs = {"latest": f"max(struct({', '.join(VERSION_COLUMNS)}))"}
    if marked is not None:
        marker_rows = marked.selectExpr(*RECORD_KEY, "true AS is_mark")
        versions = versions.unionByName(marker_rows, allowMissingColumns=True)
        agg_exprs = {
            "latest": f"{agg_exprs['latest']} FILTER (WHERE is_mark IS NULL)",
            MARKED_COLUMN: "count(is_mark) > 0",
        }
    versions = versions.filter(HAS_RECORD_KEY)
    if by_range:
        versions = versions.repartitionByRange(*RECORD_KEY)
    latest_records = (
        versions.groupBy(*RECORD_KEY)
        .agg(*named_exprs(**agg_exprs))
        .filter("latest IS NOT NULL")
    )
    return latest_records.select("*", "latest.*").drop("latest")
