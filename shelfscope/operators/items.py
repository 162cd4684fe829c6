"""Item lookups: category, attributes and registered conversion factors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.functions.text import plain_decimal
from shelfscope.vocabulary import IS_REGISTERED_CODE, REPORT_ATTRIBUTES

ITEM_DETAILS = [
    "supergroup_id",
    "supergroup_name",
    "module_id",
    "module_name",
    "item_type",
    "item_name",
]
HAS_CATEGORY = all_not_null_sql("module_id", "supergroup_id")


def has_attributes(attributes: Mapping[str, int] = REPORT_ATTRIBUTES) -> Column:
    """Return whether a product has an entry for any of the attributes, even if its value is null."""
    attribute_ids = ", ".join(
        str(int(attribute_id)) for attribute_id in attributes.values()
    )
    return F.expr(
        f"arrays_overlap(item_attributes.attribute_id, array({attribute_ids})) <=> true"
    )


def attribute_columns(
    attributes: Mapping[str, int] = REPORT_ATTRIBUTES,
) -> list[Column]:
    """Return one column per attribute, taking the lexicographic maximum if a product has multiple values."""
    return named_exprs(
        **{
            name: f"array_max(filter(item_attributes, a -> a.attribute_id = {int(attribute_id)}).attribute_value)"
            for name, attribute_id in attributes.items()
        }
    )


def pivot_attributes(
    products: DataFrame, attributes: Mapping[str, int] = REPORT_ATTRIBUTES
) -> DataFrame:
    """Return one row per reportable item, with its category path and one column per attribute.

    An item is reportable if it has a category and at least one of the attributes.
    """
    reportable_products = products.filter(HAS_CATEGORY).filter(
        has_attributes(attributes)
    )
    return reportable_products.select(
        "item_id", *ITEM_DETAILS, *attribute_columns(attributes)
    )


def with_category(df: DataFrame, products: DataFrame, *category_cols: str) -> DataFrame:
    """Inner join ``category_cols`` from ``products``, dropping rows where any of them is null."""
    return df.join(
        products.select("item_id", *category_cols).filter(
            all_not_null_sql(*category_cols)
        ),
        "item_id",
    )


def registered_factors(cross_codes: DataFrame) -> DataFrame:
    """Return one row per item with ``registered``, its distinct conversion factors in ascending order.

    Only codes with a key of zero or less are included. Factors are deduplicated before the shuffle.
    """
    return (
        cross_codes.filter(f"item_id IS NOT NULL AND {IS_REGISTERED_CODE}")
        .groupBy("item_id")
        .agg(*named_exprs(registered="sort_array(collect_set(conv_factor))"))
    )


def list_factors(cross_codes: DataFrame) -> DataFrame:
    """Return one row per item with ``factors``, a comma-separated string of its registered factors in numeric order."""
    formatted_factors = F.array_join(F.transform("registered", plain_decimal), ", ")
    return registered_factors(cross_codes).select(
        "item_id",
        F.when(F.expr("size(registered) > 0"), formatted_factors).alias("factors"),
    )
