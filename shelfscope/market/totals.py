"""Aggregate expanded sales and value by market, category, hierarchy and brand.

Records are pre-aggregated to the coarsest usable grain before any join that fans out rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.functions.money import sum_money
from shelfscope.functions.tags import DEFAULT_ALPHABET, node_id_to_tag
from shelfscope.operators.items import pivot_attributes, with_category
from shelfscope.operators.stores import MARKET_KEY, valid_memberships
from shelfscope.scaling.joins import look_up
from shelfscope.scaling.ranking import rank_descending
from shelfscope.scaling.shares import in_shares
from shelfscope.vocabulary import (
    IS_MONTHLY,
    ITEM_PERIOD_KEY,
    PERIOD_KEY,
    REPORT_ATTRIBUTES,
    STORE_PERIOD_KEY,
)
from shelfscope.workspace import materialize


def _expanded_total_columns() -> list[Column]:
    return named_exprs(
        expanded_sales=sum_money("expanded_sales"),
        expanded_value=sum_money("expanded_value"),
    )


def _aggregate_item_totals(expanded_df: DataFrame) -> DataFrame:
    return (
        expanded_df.filter("period_id IS NOT NULL")
        .groupBy(*ITEM_PERIOD_KEY)
        .agg(*_expanded_total_columns())
    )


def market_totals(
    expanded_df: DataFrame,
    products: DataFrame,
    store_markets: DataFrame,
    markets: DataFrame,
) -> DataFrame:
    """Aggregate totals by period, market and module. Markets overlap, so they do not sum to the panel total."""
    memberships = (
        valid_memberships(store_markets, markets)
        .select(*STORE_PERIOD_KEY, *MARKET_KEY)
        .distinct()
    )
    return (
        with_category(expanded_df, products, "module_id")
        .groupBy(*STORE_PERIOD_KEY, "module_id")
        .agg(*_expanded_total_columns())
        .join(memberships, STORE_PERIOD_KEY)
        .groupBy(*PERIOD_KEY, *MARKET_KEY, "module_id")
        .agg(*named_exprs(store_count="count(*)"), *_expanded_total_columns())
    )


def category_rollup(
    expanded_df: DataFrame,
    products: DataFrame,
    unweighted_df: DataFrame | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Roll up totals per period and channel at three grains: ``module``, ``supergroup`` and ``total``.

    Every measure is first made additive at module grain, so only module rows are rolled up. Each item
    belongs to one module already. At coarser grains, a store is counted only in the first module it sells.

    Item counts need no weights, so they use ``unweighted_df``, the same records before expansion, if provided.
    A store has few records per module and period, so records are repartitioned into ``num_tasks`` before aggregation.
    """
    channel_key = [*PERIOD_KEY, "channel"]
    module_key = [*channel_key, "supergroup_id", "module_id"]
    records = with_category(
        expanded_df.filter("period_id IS NOT NULL"),
        products,
        "supergroup_id",
        "module_id",
    )
    store_window = Window.partitionBy(*STORE_PERIOD_KEY).orderBy(
        "supergroup_id", "module_id"
    )
    module_totals = (
        in_shares(records, STORE_PERIOD_KEY, num_tasks)
        .groupBy(*module_key, "store_id")
        .agg(*_expanded_total_columns())
        .withColumn("previous", F.lag("supergroup_id").over(store_window))
        .groupBy(*module_key)
        .agg(
            *named_exprs(
                module_stores="count(*)",
                supergroup_stores="count_if(previous IS DISTINCT FROM supergroup_id)",
                total_stores="count_if(previous IS NULL)",
            ),
            *_expanded_total_columns(),
        )
    )
    sold_items = (
        (expanded_df if unweighted_df is None else unweighted_df)
        .filter("period_id IS NOT NULL")
        .select(*channel_key, "item_id")
    )
    categories = products.select("item_id", "supergroup_id", "module_id").distinct()
    item_counts = (
        with_category(sold_items.distinct(), categories, "supergroup_id", "module_id")
        .groupBy(*module_key)
        .agg(*named_exprs(items="count(*)"))
    )
    grain_case_sql = "CASE grouping_id() WHEN 0 THEN {} WHEN 1 THEN {} ELSE {} END"
    return (
        module_totals.unionByName(item_counts, allowMissingColumns=True)
        .groupingSets(
            [module_key, [*channel_key, "supergroup_id"], channel_key], *module_key
        )
        .agg(
            *named_exprs(
                grain=grain_case_sql.format("'module'", "'supergroup'", "'total'"),
                store_count=grain_case_sql.format(
                    "sum(module_stores)", "sum(supergroup_stores)", "sum(total_stores)"
                ),
                item_count="sum(items)",
            ),
            *_expanded_total_columns(),
        )
        .selectExpr(
            *channel_key, "grain", f"* EXCEPT ({', '.join(channel_key)}, grain)"
        )
    )


def tag_totals(
    expanded_df: DataFrame, hierarchy_nodes: DataFrame, alphabet: str = DEFAULT_ALPHABET
) -> DataFrame:
    """Aggregate monthly totals for each hierarchy node that can be encoded as a tag, keyed by that tag."""
    required_cols = ["hierarchy_id", "node_id", "item_id"]
    item_tags = (
        hierarchy_nodes.filter(all_not_null_sql(*required_cols))
        .distinct()
        .select(
            "hierarchy_id",
            "item_id",
            node_id_to_tag(F.col("node_id"), alphabet).alias("tag"),
        )
        .filter("tag IS NOT NULL")
    )
    return (
        _aggregate_item_totals(expanded_df.filter(IS_MONTHLY))
        .join(item_tags, "item_id")
        .groupBy("hierarchy_id", "tag", "period_id")
        .agg(*named_exprs(item_count="count(*)"), *_expanded_total_columns())
    )


def brand_shares(
    expanded_df: DataFrame,
    products: DataFrame,
    attributes: Mapping[str, int] = REPORT_ATTRIBUTES,
) -> DataFrame:
    """Compute each brand's share and rank by positive expanded value within its module and period."""
    module_key = [*PERIOD_KEY, "module_id"]
    brand_totals = materialize(
        _aggregate_item_totals(expanded_df.filter("expanded_value > 0"))
        .join(pivot_attributes(products, attributes), "item_id")
        .groupBy(*module_key, "brand")
        .agg(*named_exprs(expanded_value=sum_money("expanded_value")))
    )
    module_totals = brand_totals.groupBy(*module_key).agg(
        *named_exprs(module_value=sum_money("expanded_value"))
    )
    return look_up(
        rank_descending(brand_totals, module_key, "expanded_value", "value_rank"),
        module_totals,
        module_key,
    ).selectExpr(
        *brand_totals.columns,
        "expanded_value / module_value AS value_share",
        "value_rank",
    )
