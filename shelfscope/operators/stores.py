"""Store lookups: store group, and markets, samples and weight per period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.functions.text import sorted_string_agg
from shelfscope.operators.calendar import with_period_number, with_run_id
from shelfscope.vocabulary import STORE_PERIOD_KEY

# Market ids are only unique within a projection index.
MARKET_KEY = ["index_id", "market_id"]

_SAMPLE_WEIGHT = "round(max(sample_weight), 2)"


def with_store(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner join the store columns and ``store_group``, dropping rows with an unknown store."""
    return df.join(
        stores.withColumn("store_group", F.expr("concat(country, ':', shop_type)")),
        "store_id",
    )


def valid_memberships(store_markets: DataFrame, markets: DataFrame) -> DataFrame:
    """Join each market membership to every version of the market that is valid in its period."""
    return (
        store_markets.filter("store_id IS NOT NULL")
        .join(markets, ["periodicity", *MARKET_KEY])
        .filter("period_id BETWEEN valid_from AND valid_to")
    )


def stores_with_valid_membership(
    store_markets: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return the distinct store-period keys that have a valid market membership."""
    return (
        valid_memberships(store_markets, markets).select(*STORE_PERIOD_KEY).distinct()
    )


def summarize_markets(store_markets: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one row per period and store with ``markets``, a sorted list of ``id: label`` entries."""
    market_list = sorted_string_agg(
        "concat(market_id, ': ', coalesce(market_label, ''))",
        order_by="market_id, market_label",
    )
    return (
        valid_memberships(store_markets, markets)
        .groupBy(*STORE_PERIOD_KEY)
        .agg(market_list.alias("markets"))
    )


def summarize_samples(market_summary: DataFrame, store_samples: DataFrame) -> DataFrame:
    """Filter to the store-periods that are in a sample, adding ``samples`` and the maximum ``sample_weight``."""
    sample_summary = store_samples.groupBy(*STORE_PERIOD_KEY).agg(
        *named_exprs(
            samples=sorted_string_agg("string(sample_id)", order_by="sample_id"),
            sample_weight=_SAMPLE_WEIGHT,
        )
    )
    return market_summary.join(sample_summary, STORE_PERIOD_KEY)


def sample_weights(
    store_samples: DataFrame, store_markets: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute the same ``sample_weight`` as :func:`summarize_samples` without building the market and sample lists."""
    weights = store_samples.groupBy(*STORE_PERIOD_KEY).agg(
        *named_exprs(sample_weight=_SAMPLE_WEIGHT)
    )
    return weights.join(
        stores_with_valid_membership(store_markets, markets),
        STORE_PERIOD_KEY,
        "left_semi",
    )


def market_history(store_markets: DataFrame, periods: DataFrame) -> DataFrame:
    """Collapse memberships into one row per store, market and run of consecutive periods (gaps and islands)."""
    membership_key = ["periodicity", "store_id", *MARKET_KEY]
    memberships = with_period_number(
        store_markets.filter(all_not_null_sql(*membership_key)).distinct(), periods
    )
    return (
        with_run_id(memberships, membership_key)
        .groupBy(*membership_key, "run")
        .agg(
            *named_exprs(
                valid_from="min(period_id)",
                valid_to="max(period_id)",
                period_count="count(*)",
            )
        )
        .drop("run")
    )
