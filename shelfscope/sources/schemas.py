"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT_TYPE = StringType()
_INT_TYPE = IntegerType()
_KEY_TYPE = LongType()
_MEASURE_TYPE = DecimalType(18, 4)
_FACTOR_TYPE = DecimalType(12, 6)
# Node ids have 21 digits, more than a 64-bit integer or a double can hold.
_NODE_ID_TYPE = DecimalType(38, 0)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "observations": _build_schema(
        item_id=_KEY_TYPE,
        store_id=_TEXT_TYPE,
        periodicity=_TEXT_TYPE,
        period_id=_INT_TYPE,
        record_type=_TEXT_TYPE,
        signature=_KEY_TYPE,
        code_group=_TEXT_TYPE,
        code=_TEXT_TYPE,
        matched_code_group=_TEXT_TYPE,
        code_suffix=_TEXT_TYPE,
        conv_factor=_FACTOR_TYPE,
        modified_flag=_INT_TYPE,
        slot1=_MEASURE_TYPE,
        slot2=_MEASURE_TYPE,
        slot3=_MEASURE_TYPE,
        slot4=_MEASURE_TYPE,
        slot5=_MEASURE_TYPE,
        loaded_at=TimestampType(),
    ),
    "periods": _build_schema(
        period_id=_INT_TYPE,
        periodicity=_TEXT_TYPE,
        period_label=_TEXT_TYPE,
        start_date=DateType(),
        end_date=DateType(),
    ),
    "stores": _build_schema(
        store_id=_TEXT_TYPE,
        channel=_TEXT_TYPE,
        retailer=_TEXT_TYPE,
        shop_type=_TEXT_TYPE,
        country=_TEXT_TYPE,
        area=_TEXT_TYPE,
        store_status=_TEXT_TYPE,
        default_weight=_FACTOR_TYPE,
    ),
    "markets": _build_schema(
        market_id=_TEXT_TYPE,
        index_id=_KEY_TYPE,
        periodicity=_TEXT_TYPE,
        valid_from=_INT_TYPE,
        valid_to=_INT_TYPE,
        market_label=_TEXT_TYPE,
    ),
    "store_markets": _build_schema(
        store_id=_TEXT_TYPE,
        periodicity=_TEXT_TYPE,
        period_id=_INT_TYPE,
        market_id=_TEXT_TYPE,
        index_id=_KEY_TYPE,
    ),
    "store_samples": _build_schema(
        store_id=_TEXT_TYPE,
        periodicity=_TEXT_TYPE,
        period_id=_INT_TYPE,
        sample_id=_KEY_TYPE,
        sample_weight=_FACTOR_TYPE,
    ),
    "products": _build_schema(
        item_id=_KEY_TYPE,
        item_type=_TEXT_TYPE,
        item_name=_TEXT_TYPE,
        module_id=_KEY_TYPE,
        module_name=_TEXT_TYPE,
        supergroup_id=_KEY_TYPE,
        supergroup_name=_TEXT_TYPE,
        item_attributes=ArrayType(
            _build_schema(attribute_id=_INT_TYPE, attribute_value=_TEXT_TYPE)
        ),
    ),
    "hierarchy_nodes": _build_schema(
        item_id=_KEY_TYPE, hierarchy_id=_KEY_TYPE, node_id=_NODE_ID_TYPE
    ),
    "code_texts": _build_schema(
        signature=_KEY_TYPE,
        code=_TEXT_TYPE,
        text_kind=_TEXT_TYPE,
        description=_TEXT_TYPE,
        code_group=_TEXT_TYPE,
        valid_from=_INT_TYPE,
        valid_to=_INT_TYPE,
        description_suffix=_TEXT_TYPE,
    ),
    "price_benchmarks": _build_schema(
        item_key=_TEXT_TYPE,
        key_type=_TEXT_TYPE,
        store_group=_TEXT_TYPE,
        mean_price=_MEASURE_TYPE,
    ),
    "cross_codes": _build_schema(
        item_id=_KEY_TYPE, code_key=_KEY_TYPE, conv_factor=_FACTOR_TYPE
    ),
    "report_requests": _build_schema(
        request_id=_KEY_TYPE,
        periodicity=_TEXT_TYPE,
        period_to=_INT_TYPE,
        periods_back=_INT_TYPE,
        selection_mode=_TEXT_TYPE,
        channels=ArrayType(_TEXT_TYPE),
        tags=ArrayType(_TEXT_TYPE),
        hierarchy_ids=ArrayType(_KEY_TYPE),
        item_ids=ArrayType(_KEY_TYPE),
    ),
    "report_reviews": _build_schema(
        review_id=_KEY_TYPE,
        periodicity=_TEXT_TYPE,
        period_id=_INT_TYPE,
        store_id=_TEXT_TYPE,
        record_type=_TEXT_TYPE,
        code_group=_TEXT_TYPE,
        code=_TEXT_TYPE,
        item_id=_KEY_TYPE,
        fact_price=_MEASURE_TYPE,
        comments=_TEXT_TYPE,
        corrected_price=_MEASURE_TYPE,
        corrected_factor=_FACTOR_TYPE,
        reviewer=_TEXT_TYPE,
        reviewed_at=TimestampType(),
    ),
}

# Tables used to build reports. Reviews are excluded because they are downstream of reports.
REPORT_INPUTS = tuple(name for name in SCHEMAS if name != "report_reviews")

# The tables that make up ``products`` when the catalogue is normalised.
CATALOGUE_SCHEMAS: dict[str, StructType] = {
    "items": _build_schema(
        item_id=_KEY_TYPE,
        module_id=_KEY_TYPE,
        item_type=_TEXT_TYPE,
        item_name=_TEXT_TYPE,
    ),
    "modules": _build_schema(
        module_id=_KEY_TYPE, supergroup_id=_KEY_TYPE, module_name=_TEXT_TYPE
    ),
    "supergroups": _build_schema(supergroup_id=_KEY_TYPE, supergroup_name=_TEXT_TYPE),
    "item_attributes": _build_schema(item_id=_KEY_TYPE, value_id=_KEY_TYPE),
    "attribute_values": _build_schema(
        value_id=_KEY_TYPE, attribute_id=_INT_TYPE, attribute_value=_TEXT_TYPE
    ),
}

# Tables that contain both weekly and monthly rows.
PERIODIC_TABLES = (
    "observations",
    "periods",
    "markets",
    "store_markets",
    "store_samples",
)


class SchemaError(ValueError):
    """Raised when a source's columns or types do not match its table's declared schema."""


def enforce_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of ``table``, raising :class:`SchemaError` on a missing column or type mismatch."""
    if errors := find_schema_errors(table, SCHEMAS[table], df.schema):
        raise SchemaError("; ".join(errors))
    return df.selectExpr(*SCHEMAS[table].names)


def find_schema_errors(
    table: str, expected_schema: StructType, actual_schema: StructType
) -> list[str]:
    """Return an error message for each expected column that is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    return errors
