"""Tests for selections with more key ranges than a database can compile into a single predicate."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from dataclasses import replace

import pyarrow as pa
import pytest

from shelfscope import ReportScope
from shelfscope.sources.extract import ExtractFilter, ItemFilter
from shelfscope.sources.key_ranges import KeyRanges
from shelfscope.sources.schemas import CATALOGUE_SCHEMAS
from tests import builders as build
from tests.builders import arrow_table, to_multiset, day, rows_of, scan
from tests.databases import create_database_from_tables

SCOPE = ReportScope(["GROC"], "weekly", 202401, 1)
ITEMS = range(-500, 2000)
# 500 ranges of three consecutive keys, covering negative and positive values of one to four digits.
SELECTED_ITEMS = [item for item in ITEMS if item % 5 < 3]


@pytest.fixture(scope="module")
def database(spark):
    tables = {
        "periods": build.weeks(202401),
        "stores": [build.store()],
        "observations": [
            scan(item_id=item, signature=item // 5, loaded_at=day(item))
            for item in ITEMS
        ]
        * 2,
        "hierarchy_nodes": [
            *(build.node(item, build.GROUP_NODE + 1) for item in SELECTED_ITEMS),
            *(build.node(item, build.PRODUCT_NODE + item) for item in ITEMS),
        ],
        "code_texts": [
            build.description("COLA", signature=signature)
            for signature in range(-110, 410)
        ],
    }
    source_db = create_database_from_tables(
        spark, **{name: arrow_table(name, rows) for name, rows in tables.items()}
    )
    return replace(source_db, rows_per_task=1000)


def test_attribute_value_shared_across_key_ranges_is_fetched_once(spark):
    shared_value_id = 5000
    item_attributes = pa.table(
        {"item_id": [*ITEMS] * 2, "value_id": [*ITEMS, *[shared_value_id] * len(ITEMS)]}
    )
    database = create_database_from_tables(
        spark,
        item_attributes=item_attributes,
        attribute_values=pa.table({"value_id": [*ITEMS, shared_value_id]}),
    )
    values_table = database.table("attribute_values").linked_to(
        "item_attributes", "value_id", "item_id"
    )
    values_df = values_table.read(
        spark,
        CATALOGUE_SCHEMAS["attribute_values"],
        ExtractFilter(items=ItemFilter(SELECTED_ITEMS)),
    )
    assert rows_of(values_df, "value_id") == to_multiset(
        *zip([*SELECTED_ITEMS, shared_value_id])
    )


def test_key_range_predicate_limits_comparisons_per_key():
    condition = KeyRanges.of_spans((item, item) for item in SELECTED_ITEMS).condition(
        "noted(:item)"
    )
    compared_items = []
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.create_function(
            "noted", 1, lambda item: compared_items.append(item) or item
        )
        matched_items = [
            item
            for item in ITEMS
            if connection.execute(
                f"SELECT 1 WHERE {condition}", {"item": item}
            ).fetchall()
        ]
    assert matched_items == SELECTED_ITEMS
    assert max(to_multiset(*zip(compared_items)).values()) <= 22
