"""Data quality checks on the mapping from product codes to items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.functions.text import trigrams
from shelfscope.operators.observations import DESCRIPTION_KEY, get_descriptions
from shelfscope.scaling.components import find_component_roots
from shelfscope.scaling.joins import look_up
from shelfscope.vocabulary import IS_SCAN_OR_AUDIT
from shelfscope.workspace import materialize

_CODE_KEY = ["code_group", "code"]
_IS_CODED = f"{IS_SCAN_OR_AUDIT} AND {all_not_null_sql(*_CODE_KEY, 'item_id')}"


def code_reassignments(observations: DataFrame) -> DataFrame:
    """Return periods in which a code's most frequent item changed since the code's previous period.

    Frequency is the row count across all stores; ties go to the smallest item ID.
    """
    code_cols = ["periodicity", *_CODE_KEY]
    window = Window.partitionBy(*code_cols).orderBy("period_id")
    return (
        observations.filter(f"{_IS_CODED} AND period_id IS NOT NULL")
        .groupBy(*code_cols, "period_id", "item_id")
        .agg(*named_exprs(records="count(*)"))
        .groupBy(*code_cols, "period_id")
        .agg(*named_exprs(item_id="min(struct(-records, item_id)).item_id"))
        .withColumns(
            {
                f"previous_{col_name}": F.lag(col_name).over(window)
                for col_name in ("period_id", "item_id")
            }
        )
        .filter("item_id <> previous_item_id")
    )


def description_mismatches(
    observations: DataFrame,
    products: DataFrame,
    code_texts: DataFrame,
    min_overlap: float = 0.25,
) -> DataFrame:
    """Return code descriptions whose trigram overlap with the mapped item's name is below ``min_overlap``.

    ``overlap`` is the overlap coefficient: shared trigrams divided by the size of the smaller trigram set.
    Observations are pre-aggregated, so each description-item pair is compared only once.
    """
    pair_counts = observations.groupBy(*DESCRIPTION_KEY, "item_id").agg(
        *named_exprs(observation_rows="count(*)")
    )
    descriptions = (
        get_descriptions(code_texts)
        .distinct()
        .withColumn("said", trigrams("description"))
    )
    item_names = products.select(
        "item_id", "item_name", trigrams("item_name").alias("meant")
    )
    overlap_sql = "try_divide(array_size(array_intersect(said, meant)), least(array_size(said), array_size(meant)))"
    return (
        pair_counts.join(descriptions, DESCRIPTION_KEY)
        .join(item_names, "item_id")
        .withColumn("overlap", F.expr(overlap_sql))
        .filter(F.col("overlap") < min_overlap)
        .select(
            *DESCRIPTION_KEY,
            "item_id",
            "description",
            "item_name",
            "overlap",
            "observation_rows",
        )
    )


def linked_item_groups(observations: DataFrame) -> DataFrame:
    """Find connected components of items that share codes, labeling each with its smallest item ID.

    Edges link each of a code's items to its smallest item ID, which avoids generating all item pairs.
    """
    code_items = materialize(
        observations.filter(_IS_CODED).select(*_CODE_KEY, "item_id").distinct()
    )
    shared_codes = (
        code_items.groupBy(*_CODE_KEY)
        .agg(*named_exprs(anchor="min(item_id)", items="count(*)"))
        .filter("items > 1")
    )
    roots = find_component_roots(
        look_up(code_items, shared_codes, _CODE_KEY), "item_id", "anchor"
    )
    group_sizes = roots.groupBy(*named_exprs(group_id="root")).agg(
        *named_exprs(group_size="count(*) + 1")
    )
    return (
        code_items.select("item_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "item_id"), "item_id", "left")
        .selectExpr("item_id", "coalesce(root, item_id) AS group_id")
        .transform(look_up, group_sizes, "group_id", "left")
        .selectExpr("item_id", "group_id", "coalesce(group_size, 1) AS group_size")
    )
