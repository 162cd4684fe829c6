"""Extract the observations for a report and join their retailer descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.calendar import in_listed_periods
from shelfscope.operators.selection import filter_selected_items
from shelfscope.operators.stores import with_store
from shelfscope.vocabulary import IS_SCAN_OR_AUDIT

DESCRIPTION_KEY = ["signature", "code"]


def extract_observations(
    observations: DataFrame,
    stores: DataFrame,
    periods: DataFrame,
    selection: DataFrame,
    channels: Sequence[str],
) -> DataFrame:
    """Return the scan and audit records for the selected items, periods and channels, with store columns."""
    records = in_listed_periods(observations.filter(IS_SCAN_OR_AUDIT), periods)
    return with_store(
        filter_selected_items(records, selection),
        stores.filter(F.col("channel").isin(list(channels))),
    )


def get_descriptions(code_texts: DataFrame) -> DataFrame:
    """Return retailer descriptions keyed by signature and code. Keys are not necessarily unique."""
    return code_texts.filter("text_kind = 'DESCRIPTION'").select(
        *DESCRIPTION_KEY, "description"
    )


def get_suffixes(code_texts: DataFrame) -> DataFrame:
    """Return description suffixes keyed by signature, code group and code, with their validity ranges."""
    return code_texts.filter("text_kind = 'SUFFIX'").drop("text_kind", "description")


def attach_descriptions(observations: DataFrame, code_texts: DataFrame) -> DataFrame:
    """Add ``description`` and the ``description_suffix`` valid in the row's period.

    Left joins preserve unmatched rows. A row with multiple matches fans out to one row per
    combination, so that ambiguous lookups stay visible in the report.
    """
    suffix_key_aliases = {
        "signature": "suffix_signature",
        "code_group": "suffix_code_group",
        "code": "suffix_code",
    }
    # Match code_group with a range predicate to keep it out of the join key, so both joins share one shuffle.
    suffix_join_condition = F.expr(
        "signature = suffix_signature AND code = suffix_code AND period_id BETWEEN valid_from AND valid_to"
        " AND code_group BETWEEN suffix_code_group AND suffix_code_group"
    )
    return (
        observations.join(
            get_suffixes(code_texts).withColumnsRenamed(suffix_key_aliases),
            suffix_join_condition,
            "left",
        )
        .drop(*suffix_key_aliases.values(), "valid_from", "valid_to")
        .join(get_descriptions(code_texts), DESCRIPTION_KEY, "left")
    )
