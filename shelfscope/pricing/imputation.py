"""Impute missing audit prices, which the report shows as zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.scaling.joins import look_up
from shelfscope.scaling.medians import group_medians
from shelfscope.vocabulary import IS_AUDIT, ITEM_PERIOD_KEY, OBSERVATION_KEY, SERIES_KEY

_SERIES_PERIOD_KEY = [*SERIES_KEY, "period_id"]


def impute_audit_prices(
    observations: DataFrame, keep_cols: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Return ``keep_cols``, an imputed ``price`` and its source (``filled_from``) for each unpriced audit record.

    Forward-fills the store's last known price for the item (``history``), falling back to the item's
    median audit price in the same period (``peers``). Imputed prices are never used to fill other rows.
    """
    audits = observations.filter(
        f"{IS_AUDIT} AND {all_not_null_sql(*_SERIES_PERIOD_KEY)}"
    )
    peer_medians = group_medians(
        audits.filter("slot3 > 0"), ITEM_PERIOD_KEY, "slot3", "peer_price"
    )
    return (
        audits.filter("slot3 IS NULL")
        .transform(look_up, _get_last_known_prices(audits), _SERIES_PERIOD_KEY, "left")
        .transform(look_up, peer_medians, ITEM_PERIOD_KEY, "left")
        .selectExpr(
            *keep_cols,
            "coalesce(earlier_price, peer_price) AS price",
            """CASE WHEN earlier_price IS NOT NULL THEN 'history'
                    WHEN peer_price IS NOT NULL THEN 'peers'
                    ELSE 'none' END AS filled_from""",
        )
    )


def _get_last_known_prices(audits: DataFrame) -> DataFrame:
    """Return the latest price from an earlier period for each store, item and period with a null price."""
    prior_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("period_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        audits.groupBy(*_SERIES_PERIOD_KEY)
        .agg(
            *named_exprs(
                known_price="max(IF(slot3 > 0, slot3, NULL))",
                has_blank="bool_or(slot3 IS NULL)",
            )
        )
        .withColumn(
            "earlier_price", F.last("known_price", ignorenulls=True).over(prior_window)
        )
        .filter("has_blank")
        .select(*_SERIES_PERIOD_KEY, "earlier_price")
    )
