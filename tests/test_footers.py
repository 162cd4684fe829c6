"""A schema mismatch in a single Parquet file must fail the job, regardless of file order."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope import Panel
from shelfscope.cli import main
from shelfscope.sources import footers
from shelfscope.sources.queries import load_tables
from shelfscope.sources.schemas import SchemaError
from tests.builders import arrow_table, product, scan

VALID_TABLE = arrow_table("observations", [scan(conv_factor=6)])
TABLE_WITHOUT_FACTOR = VALID_TABLE.drop_columns("conv_factor")


def stored(folder: Path, **files: pa.Table) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in files.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(("faulty", "sound"), ["ab", "ba"])
def test_missing_column_in_one_file_fails_every_entry_point(
    spark, empty_folder, tmp_path, faulty, sound
):
    path = stored(
        tmp_path / "observations.parquet",
        **{faulty: TABLE_WITHOUT_FACTOR, sound: VALID_TABLE},
    )
    entry_points = [
        lambda: Panel(spark, observations=path).observations,
        lambda: load_tables(spark, Panel(spark, empty_folder, observations=path)),
        lambda: main(
            f"run derive_measures --data {tmp_path} --destination {tmp_path}/out".split()
        ),
    ]
    for entry_point in entry_points:
        with pytest.raises(
            SchemaError,
            match=rf"^observations.conv_factor is missing in file:\S+/{faulty}.parquet$",
        ):
            entry_point()


def test_driver_reads_only_one_footer_per_distinct_schema(spark, tmp_path, monkeypatch):
    files = {
        f"{i:03d}": TABLE_WITHOUT_FACTOR if i in (170, 171, 290) else VALID_TABLE
        for i in range(300)
    }
    driver_calls = []
    original_outline = footers.parquet_outline
    monkeypatch.setattr(
        footers,
        "parquet_outline",
        lambda *args: driver_calls.append(args) or original_outline(*args),
    )
    with pytest.raises(
        SchemaError, match=r"conv_factor is missing in \S+/170.parquet and 2 more$"
    ):
        Panel(spark, observations=stored(tmp_path, **files)).table("observations")
    assert len(driver_calls) == 2


def test_allows_reordered_and_extra_columns(spark, tmp_path):
    reordered = VALID_TABLE.select(VALID_TABLE.column_names[::-1]).append_column(
        "note", pa.array(["x"])
    )
    panel = Panel(
        spark,
        observations=stored(
            tmp_path / "a b", **{"é [1]": reordered, "b%20": VALID_TABLE}
        ),
    ).checked()
    assert [row.conv_factor for row in panel.observations.collect()] == [6, 6]


def test_type_validation_reports_file_with_mismatched_type(spark, tmp_path):
    path = stored(
        tmp_path,
        a=VALID_TABLE,
        b=TABLE_WITHOUT_FACTOR.append_column("conv_factor", pa.array([6.0])),
    )
    with pytest.raises(
        SchemaError,
        match=r"conv_factor is double, expected decimal\(12,6\) in \S+/b.parquet",
    ):
        Panel(spark, observations=path).checked().table("observations")


def test_missing_nested_field_raises_schema_error(spark, tmp_path):
    valid_table = arrow_table("products", [product()])
    invalid_table = valid_table.drop_columns("item_attributes").append_column(
        "item_attributes", pa.array([[{"attribute_id": 1}]])
    )
    with pytest.raises(
        SchemaError, match=r"products.item_attributes is .* in \S+/b.parquet"
    ):
        Panel(spark, products=stored(tmp_path, a=valid_table, b=invalid_table)).table(
            "products"
        )


def test_partition_columns_are_accepted_without_masking_missing_columns(
    spark, tmp_path
):
    stored(
        tmp_path / "period_id=1",
        a=VALID_TABLE.drop_columns("period_id"),
        b=VALID_TABLE.drop_columns("period_id"),
    )
    assert (
        Panel(spark, observations=str(tmp_path))
        .checked()
        .observations.first()
        .period_id
        == 1
    )
    stored(tmp_path / "period_id=2", a=TABLE_WITHOUT_FACTOR.drop_columns("period_id"))
    with pytest.raises(
        SchemaError,
        match=r"^observations.conv_factor is missing in \S+/period_id=2/a.parquet$",
    ):
        Panel(spark, observations=str(tmp_path)).table("observations")


def test_validates_files_on_spark_only_filesystems(spark, mounted, tmp_path):
    stored(tmp_path / "facts", a=VALID_TABLE, b=VALID_TABLE)
    assert Panel(spark, observations=f"{mounted}/facts").observations.count() == 2
    stored(tmp_path / "facts", c=TABLE_WITHOUT_FACTOR)
    with pytest.raises(
        SchemaError, match=r"conv_factor is missing in viewfs:\S+/c.parquet$"
    ):
        Panel(spark, observations=f"{mounted}/facts").table("observations")
