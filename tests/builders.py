"""Builders for panel test data. Columns omitted from a row are null."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfscope import Panel, Site
from shelfscope.functions.columns import cast_decimals_to_double
from shelfscope.sources.schemas import SCHEMAS
from shelfscope.vocabulary import AUDIT, SCAN

Record = dict[str, Any]

GROUP_NODE = 10**20
PRODUCT_NODE = 2 * 10**20


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp ``offset_days`` days after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def observation(**columns: Any) -> Record:
    defaults = {
        "periodicity": "weekly",
        "period_id": 202401,
        "store_id": "S1",
        "item_id": 1,
        "modified_flag": 0,
    }
    return {
        **defaults,
        "signature": 10,
        "code_group": "BAR",
        "code": "001",
        "loaded_at": day(8),
        **columns,
    }


def scan(units: Any = 1, value: Any = 1, **columns: Any) -> Record:
    return observation(
        **{"record_type": SCAN, "slot1": units, "slot2": value, **columns}
    )


def audit(
    stock: Any = 0, purchases: Any = 0, price: Any = 1, units: Any = 1, **columns: Any
) -> Record:
    return observation(
        record_type=AUDIT,
        slot1=stock,
        slot2=purchases,
        slot3=price,
        slot4=units,
        **columns,
    )


def store(store_id: str = "S1", **columns: Any) -> Record:
    defaults = {
        "channel": "GROC",
        "retailer": "R1",
        "country": "XA",
        "shop_type": "SUPER",
        "area": "North",
    }
    return {"store_id": store_id, **defaults, "default_weight": 1, **columns}


def product(
    item_id: int = 1, attributes: Iterable[tuple] = ((1318, "BRAND"),), **columns: Any
) -> Record:
    entries = [
        {"attribute_id": attribute_id, "attribute_value": value}
        for attribute_id, value in attributes
    ]
    return {
        "item_id": item_id,
        "module_id": 10,
        "supergroup_id": 1,
        "item_attributes": entries,
        **columns,
    }


def benchmark(
    price: Any, item_key: str | None = "1", store_group: str | None = "XA:SUPER"
) -> Record:
    return {
        "key_type": "_NAN_",
        "item_key": item_key,
        "store_group": store_group,
        "mean_price": price,
    }


def weeks(*period_ids: int) -> list[Record]:
    """Build consecutive weekly periods with the given ids, starting on 1 January 2024."""
    start_dates = (
        date(2024, 1, 1) + timedelta(weeks=i) for i in range(len(period_ids))
    )
    return [
        {
            "periodicity": "weekly",
            "period_id": period_id,
            "period_label": f"W{period_id}",
            "start_date": start_date,
            "end_date": start_date + timedelta(days=6),
        }
        for period_id, start_date in zip(period_ids, start_dates, strict=True)
    ]


def market(
    market_id: str = "M1", label: str | None = "Total", **columns: Any
) -> Record:
    defaults = {
        "periodicity": "weekly",
        "index_id": 1,
        "valid_from": 0,
        "valid_to": 999999,
    }
    return {"market_id": market_id, "market_label": label, **defaults, **columns}


def membership(market_id: str = "M1", **columns: Any) -> Record:
    defaults = {
        "periodicity": "weekly",
        "period_id": 202401,
        "store_id": "S1",
        "index_id": 1,
    }
    return {"market_id": market_id, **defaults, **columns}


def sample(sample_id: int | None = 1, weight: Any = 1, **columns: Any) -> Record:
    defaults = {"periodicity": "weekly", "period_id": 202401, "store_id": "S1"}
    return {"sample_id": sample_id, "sample_weight": weight, **defaults, **columns}


def description(text: str | None, **columns: Any) -> Record:
    return {
        "text_kind": "DESCRIPTION",
        "signature": 10,
        "code": "001",
        "description": text,
        **columns,
    }


def suffix(
    text: str, valid_from: int | None, valid_to: int | None, **columns: Any
) -> Record:
    key = {"text_kind": "SUFFIX", "signature": 10, "code_group": "BAR", "code": "001"}
    return {
        **key,
        "description_suffix": text,
        "valid_from": valid_from,
        "valid_to": valid_to,
        **columns,
    }


def node(
    item_id: int | None, node_id: int | None, hierarchy_id: int | None = 1
) -> Record:
    return {"item_id": item_id, "node_id": node_id, "hierarchy_id": hierarchy_id}


def request(request_id: int = 1, **columns: Any) -> Record:
    defaults = {
        "periodicity": "weekly",
        "period_to": 999999,
        "periods_back": 99,
        "channels": ["GROC"],
    }
    return {"request_id": request_id, **defaults, **columns}


def review(review_id: int = 1, fact_price: Any = 1, **columns: Any) -> Record:
    """Build a review that matches the default :func:`scan` record."""
    record_key = {
        "periodicity": "weekly",
        "period_id": 202401,
        "store_id": "S1",
        "code_group": "BAR",
        "code": "001",
    }
    defaults = {**record_key, "record_type": SCAN, "item_id": 1, "reviewed_at": day(20)}
    return {"review_id": review_id, "fact_price": fact_price, **defaults, **columns}


def arrow_table(name: str, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, converting numbers in decimal columns."""
    schema = to_arrow_schema(SCHEMAS[name])
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_rows = [
        {
            key: (
                Decimal(str(value))
                if key in decimal_cols and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in rows
    ]
    assert all(
        row.keys() <= set(schema.names) for row in typed_rows
    ), f"unknown column for {name}"
    return pa.Table.from_pylist(typed_rows, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def make_panel(
    spark: SparkSession, site: Site = Site(), **tables: Iterable[Record]
) -> Panel:
    """Build a panel from the given rows, defaulting to one store, one product and four weeks."""
    rows = {
        "stores": [store()],
        "products": [product()],
        "periods": weeks(202401, 202402, 202403, 202404),
        **tables,
    }
    return Panel(
        spark,
        site=site,
        **{name: table(spark, name, rows.get(name, [])) for name in SCHEMAS},
    )


def write_panel(folder: Path, **tables: Iterable[Record]) -> str:
    """Write a panel to a folder as Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows_of(result: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, casting decimals to doubles."""
    return Counter(
        map(
            tuple,
            cast_decimals_to_double(
                result.select(*columns) if columns else result
            ).collect(),
        )
    )


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)
