"""Tests for schema validation, per-table sources, normalised layouts and JDBC sources."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope import Database, Panel
from shelfscope.operators.items import pivot_attributes
from shelfscope.sources.queries import load_tables
from shelfscope.sources.schemas import SchemaError
from tests.builders import (
    arrow_table,
    description,
    node,
    store,
    suffix,
    table,
    weeks,
    write_panel,
)
from tests.databases import create_in_process_database


def test_load_tables_reports_missing_and_mistyped_columns(spark, tmp_path):
    panel_dir = write_panel(tmp_path)
    pq.write_table(
        pa.table({"item_id": [1], "node_id": [1e20]}),
        tmp_path / "hierarchy_nodes.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="hierarchy_nodes.hierarchy_id is missing; hierarchy_nodes.node_id is double",
    ):
        load_tables(spark, panel_dir)


def test_each_table_can_have_its_own_source(spark, tmp_path, empty_folder):
    node_id = 100000000000000000001
    pq.write_table(
        arrow_table("hierarchy_nodes", [node(1, node_id)]),
        tmp_path / "elsewhere.parquet",
    )
    stores_df = table(spark, "stores", [store("007")]).selectExpr("1 AS extra", "*")
    panel = Panel(
        spark,
        empty_folder,
        hierarchy_nodes=str(tmp_path / "elsewhere.parquet"),
        stores=stores_df,
    )
    assert panel.hierarchy_nodes.first().node_id == node_id
    assert panel.stores.first()[0] == "007"
    assert panel.products.isEmpty()


def test_unknown_tables_and_missing_sources_raise_value_error(spark):
    with pytest.raises(ValueError, match="unknown tables: shops"):
        Panel(spark, shops="somewhere")
    with pytest.raises(ValueError, match="no source was given for table stores"):
        Panel(spark).table("stores")


@pytest.fixture(scope="module")
def hierarchy_database(spark):
    return create_in_process_database(
        spark,
        "CREATE TABLE hierarchy_nodes (item_id DECIMAL(19), hierarchy_id INT, node_id DECIMAL(21))",
        """INSERT INTO hierarchy_nodes VALUES
           (1, 1, 100000000000000000001), (1, 2, 100000000000000000001),
           (2, 1, 100000000000000000002), (3, 3, 100000000000000000001)""",
    )


@pytest.fixture(scope="module")
def panel_database(spark):
    return create_in_process_database(
        spark,
        """CREATE TABLE periods (period_id INT, periodicity VARCHAR(9), period_label VARCHAR(9),
                                 start_date DATE, end_date DATE)""",
        "INSERT INTO periods (period_id, periodicity) VALUES (1, 'monthly'), (2, 'monthly'), (3, 'monthly')",
        """CREATE TABLE stores (store_id VARCHAR(9), channel VARCHAR(9), retailer VARCHAR(9), shop_type VARCHAR(9),
               country VARCHAR(9), area VARCHAR(9), store_status VARCHAR(9), default_weight DECIMAL(12, 6))""",
        "INSERT INTO stores (store_id, channel) VALUES ('S1', 'GROC'), ('S2', 'GROC ')",
        """CREATE TABLE observations (item_id BIGINT, store_id VARCHAR(9), periodicity VARCHAR(9) DEFAULT 'monthly',
               period_id INT, record_type VARCHAR(20), signature BIGINT, code_group VARCHAR(9), code VARCHAR(20),
               matched_code_group VARCHAR(9), code_suffix VARCHAR(9), conv_factor DECIMAL(12, 6) DEFAULT 0.333333,
               modified_flag INT, slot1 DECIMAL(18, 4) DEFAULT 3, slot2 DECIMAL(18, 4) DEFAULT 99999999999999.9999,
               slot3 DECIMAL(18, 4), slot4 DECIMAL(18, 4), slot5 DECIMAL(18, 4), loaded_at TIMESTAMP)""",
        """INSERT INTO observations (code, item_id, store_id, period_id, record_type) VALUES
           ('wanted', 1, 'S1', 2, 'VOLUMETRIC'), ('wanted', 1, 'S1', 2, 'VOLUMETRIC'),
           ('old period', 1, 'S1', 1, 'VOLUMETRIC'), ('next node', 2, 'S1', 2, 'VOLUMETRIC'),
           ('other hierarchy', 3, 'S1', 2, 'VOLUMETRIC'), ('padded type', 1, 'S1', 3, 'VOLUMETRIC '),
           ('padded store', 1, 'S1 ', 3, 'VOLUMETRIC'), ('padded channel', 1, 'S2', 3, 'VOLUMETRIC')""",
        "CREATE VIEW failing AS SELECT period_id / 0 AS period_id, periodicity, period_label, start_date, end_date"
        " FROM periods",
    )


def test_jdbc_read_partitions_by_period_and_slice_and_preserves_decimal_precision(
    spark, panel_database
):
    source = panel_database.table(
        "observations", slices=["item_id < 2", "item_id >= 2"]
    )
    observations_df = (
        Panel(spark, observations=source).during("monthly", [2, 3]).observations
    )
    assert observations_df.rdd.getNumPartitions() == 4
    rows = observations_df.collect()
    assert sorted(row.code for row in rows) == [
        "next node",
        "other hierarchy",
        "padded channel",
        "padded store",
        "wanted",
        "wanted",
    ]
    assert {row.slot2 for row in rows} == {Decimal("99999999999999.9999")}


def test_connections_are_released_after_a_failure(spark, panel_database):
    def count_open_connections() -> int:
        url = panel_database.url
        properties = dict(panel_database.properties)
        return spark.read.jdbc(
            url, "syscs_diag.transaction_table", properties=properties
        ).count()

    initial_count = count_open_connections()
    with pytest.raises(Exception, match="divide by zero"):
        Panel(spark, periods=panel_database.table("failing")).periods.collect()
    assert count_open_connections() == initial_count


def test_repr_omits_connection_url_and_credentials():
    # The JDBC URL and password are dummy values.
    assert "secret" not in repr(
        Database("jdbc:example://secret", {"password": "secret"}).table("stores")
    )
