"""Select the items for a report by hierarchy tag or by item key.

A selection has the columns in ``SELECTION_COLUMNS`` and one row per match, so an item can appear
more than once. A selection covering multiple requests also has ``request_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.columns import in_list_sql
from shelfscope.functions.tags import DEFAULT_ALPHABET, tag_to_node_id
from shelfscope.functions.text import sorted_string_agg
from shelfscope.operators.requests import SELECTS_BY_TAG
from shelfscope.scaling.joins import look_up

SELECTION_COLUMNS = ["hierarchy_id", "node_id", "item_id", "tag"]

# Items selected by key have no hierarchy, node or tag, so those columns use -1 as a sentinel value.
_KEY_SELECTION_EXPRS = [
    "-1L AS hierarchy_id",
    "'-1' AS node_id",
    "bigint(item_id) AS item_id",
    "'-1' AS tag",
]


def select_by_tags(
    hierarchy_nodes: DataFrame,
    tags: Sequence[str],
    hierarchy_ids: Sequence[int],
    alphabet: str = DEFAULT_ALPHABET,
) -> DataFrame:
    """Select every item under the given tags in the given hierarchies."""
    decoded_tags = _decode_tag_list(hierarchy_nodes.sparkSession, tags, alphabet)
    matching_nodes = hierarchy_nodes.filter(
        f"{in_list_sql('hierarchy_id', hierarchy_ids)} AND {in_list_sql('node_id', _collect_node_ids(decoded_tags))}"
    )
    return _join_node_items(decoded_tags, matching_nodes).select(*SELECTION_COLUMNS)


def get_tag_node_ids(
    spark: SparkSession, tags: Sequence[str], alphabet: str = DEFAULT_ALPHABET
) -> list[int]:
    """Return the node ids encoded by ``tags``, for pushing a filter down to the source."""
    return _collect_node_ids(_decode_tag_list(spark, tags, alphabet))


def select_by_keys(
    spark: SparkSession, item_ids: Sequence[int] | DataFrame
) -> DataFrame:
    """Select the distinct items in ``item_ids``, either a sequence or a DataFrame with an ``item_id`` column."""
    if not isinstance(item_ids, DataFrame):
        item_ids = spark.createDataFrame(
            pa.table({"item_id": pa.array(item_ids, pa.int64())})
        )
    return (
        item_ids.select("item_id")
        .filter("item_id IS NOT NULL")
        .distinct()
        .selectExpr(*_KEY_SELECTION_EXPRS)
    )


def decode_tags(requests: DataFrame, alphabet: str = DEFAULT_ALPHABET) -> DataFrame:
    """Explode each request's ``tags`` into one row per tag, adding ``tag_position``, ``tag`` and ``node_id``."""
    return (
        requests.selectExpr("*", "posexplode(tags) AS (tag_index, tag)")
        .withColumns(
            {
                "tag_position": F.expr("tag_index + 1"),
                "node_id": tag_to_node_id(F.col("tag"), alphabet),
            }
        )
        .drop("tags", "tag_index")
    )


def resolve_tags(
    requests: DataFrame, hierarchy_nodes: DataFrame, alphabet: str = DEFAULT_ALPHABET
) -> DataFrame:
    """Return the selections for requests that select by tag."""
    return (
        _join_node_items(
            decode_tags(requests.filter(SELECTS_BY_TAG), alphabet), hierarchy_nodes
        )
        .filter("array_contains(hierarchy_ids, hierarchy_id)")
        .select("request_id", *SELECTION_COLUMNS)
    )


def select_items(requests: DataFrame) -> DataFrame:
    """Return the selections for requests that select by item key."""
    return (
        requests.filter(f"NOT ({SELECTS_BY_TAG})")
        .selectExpr("request_id", "explode(array_distinct(item_ids)) AS item_id")
        .filter("item_id IS NOT NULL")
        .selectExpr("request_id", *_KEY_SELECTION_EXPRS)
    )


def request_selections(
    requests: DataFrame, hierarchy_nodes: DataFrame, alphabet: str = DEFAULT_ALPHABET
) -> DataFrame:
    """Return the union of the tag-based and key-based selections for all requests."""
    return resolve_tags(requests, hierarchy_nodes, alphabet).unionByName(
        select_items(requests)
    )


def requested_items(
    requests: DataFrame, hierarchy_nodes: DataFrame, alphabet: str = DEFAULT_ALPHABET
) -> DataFrame:
    """Return each ``item_id`` selected by any request. Nodes are deduplicated across requests before expansion."""
    requested_nodes = (
        decode_tags(requests.filter(SELECTS_BY_TAG), alphabet)
        .selectExpr(
            "node_id", "explode(array_distinct(hierarchy_ids)) AS requested_hierarchy"
        )
        .distinct()
    )
    items_by_tag = _join_node_items(requested_nodes, hierarchy_nodes).filter(
        "hierarchy_id = requested_hierarchy"
    )
    return items_by_tag.select("item_id").unionByName(
        select_items(requests).select("item_id")
    )


def collect_tags(selection: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per selected item with ``tags``, its matching tags in sorted order, including duplicates.

    ``group_cols`` are additional grouping columns, such as ``request_id``.
    """
    return (
        selection.filter("item_id IS NOT NULL")
        .groupBy(*group_cols, "item_id")
        .agg(sorted_string_agg("tag").alias("tags"))
    )


def filter_selected_items(df: DataFrame, selection: DataFrame) -> DataFrame:
    """Filter to the selected items with a semi join, so items selected more than once do not duplicate rows."""
    return look_up(df, selection.select("item_id").distinct(), "item_id", "left_semi")


def _decode_tag_list(
    spark: SparkSession, tags: Sequence[str], alphabet: str
) -> DataFrame:
    tags_df = spark.createDataFrame(pa.table({"tag": pa.array(tags, pa.string())}))
    return tags_df.withColumn("node_id", tag_to_node_id(F.col("tag"), alphabet))


def _collect_node_ids(decoded_tags: DataFrame) -> list[int]:
    return sorted({int(row.node_id) for row in decoded_tags.collect() if row.node_id})


def _join_node_items(decoded_tags: DataFrame, hierarchy_nodes: DataFrame) -> DataFrame:
    """Join on ``node_id`` as a string. Stored ids have no leading zero, so tags of unknown types never match."""
    return hierarchy_nodes.withColumn("node_id", F.expr("string(node_id)")).join(
        decoded_tags, "node_id"
    )
