"""A versioned Parquet table with atomic partition overwrites and appends.

Spark's built-in overwrite deletes old files before the new ones are in place, and cannot overwrite a
table that it is reading from. Here each write goes to a new directory, and a small manifest then maps
each partition to its directories. Readers see the previous version until the manifest is committed.

    <path>/files/<write id>/part=<partition>/*.parquet
    <path>/versions/<version>.json

Only one writer at a time is supported. Files are never deleted; see :meth:`VersionedTable.unused_folders`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.sinks.filesystem import Folder

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

Partition = int | str


class AppendResult(NamedTuple):
    """The rows written by :meth:`VersionedTable.append` and the affected partitions."""

    rows: DataFrame
    partitions: list[Partition]


class VersionedTable:
    """A snapshot of the table at ``path``: the given ``version``, or the latest as of opening or last writing to it.

    ``partition_by`` is a SQL expression that maps each row to a low-cardinality integer or simple string,
    such as its period. Without it, every write overwrites the whole table. ``notes`` holds the commit
    metadata recorded by the writer. Rows are shuffled by partition before writing, unless ``clustered``
    indicates that each task already holds only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        version: int | None = None,
        clustered: bool = False,
    ) -> None:
        self.path = path
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._clustered = clustered
        self._schema: StructType | None = None
        self._locations: dict[str, list[str]] = {}
        manifest_file = (
            self._folder.last_match("versions/*.json")
            if version is None
            else _manifest_name(version)
        )
        if manifest_file:
            self._adopt(
                int(manifest_file.removesuffix(".json")),
                self._folder.read_text(f"versions/{manifest_file}"),
            )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version > 0

    def layers(self) -> dict[Partition, int]:
        """Return the number of layers in each partition. A layer is the data added by one write."""
        return {
            partition: len(folders) for partition, folders in self._locations.items()
        }

    def layer_sizes(self, partition: Partition) -> list[int]:
        """Return the size in bytes of each layer in a partition, oldest first."""
        return [self._folder.size(folder) for folder in self._locations[str(partition)]]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        selected = (
            self._locations.keys()
            if partitions is None
            else self._locations.keys() & map(str, partitions)
        )
        return self._read_folders(
            folder
            for partition in sorted(selected)
            for folder in self._locations[partition]
        )

    def read_last_layers(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read only the latest layer of each given partition."""
        return self._read_folders(
            self._locations[partition][-1] for partition in sorted(map(str, partitions))
        )

    def write(
        self,
        df: DataFrame,
        clear: Iterable[Partition] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a version that overwrites the partitions present in ``df``.

        Partitions in ``clear`` that receive no rows are emptied. All other partitions keep their files.
        """
        cleared = set(map(str, clear))
        retained = {
            partition: folders
            for partition, folders in self._locations.items()
            if partition not in cleared
        }
        self._commit(
            df,
            retained
            | {partition: [folder] for partition, folder in self.stage(df).items()},
            notes,
        )

    def append(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> AppendResult:
        """Commit a version that appends the rows of ``df`` to their partitions."""
        staged = self.stage(df)
        updated = {
            partition: [*self._locations.get(partition, ()), folder]
            for partition, folder in staged.items()
        }
        self._commit(df, self._locations | updated, notes)
        return AppendResult(self._read_folders(staged.values()), list(staged))

    def fold(
        self,
        layer_counts: Mapping[Partition, int],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Commit a version that compacts the newest ``layer_counts[partition]`` layers using ``merge_fn``."""
        layers = {
            str(partition): self._locations[str(partition)][-count:]
            for partition, count in layer_counts.items()
        }
        merged_df = merge_fn(
            self._read_folders(
                folder for folders in layers.values() for folder in folders
            )
        )
        updated = {
            partition: self._locations[partition][: -len(folders)]
            for partition, folders in layers.items()
        }
        for partition, folder in self.stage(merged_df).items():
            updated[partition].append(folder)
        self._commit(merged_df, self._locations | updated, notes=None)

    def stage(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` without committing it and return the directory of each partition."""
        staging_dir = f"files/{uuid.uuid4().hex}"
        if self._partition_by is None:
            df.write.parquet(
                f"{self.path}/{staging_dir}/{_PARTITION_COLUMN}={_DEFAULT_PARTITION}"
            )
            return {
                _DEFAULT_PARTITION: f"{staging_dir}/{_PARTITION_COLUMN}={_DEFAULT_PARTITION}"
            }
        partitioned_df = df.withColumn(_PARTITION_COLUMN, F.expr(self._partition_by))
        if not self._clustered:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{staging_dir}"
        )
        return {
            folder.rpartition("=")[2]: folder
            for folder in self._partition_folders(staging_dir)
        }

    def unused_folders(self) -> list[str]:
        """List directories left by overwritten partitions and failed writes, for a retention job to delete."""
        write_ids = self._folder.names_in("files")
        all_folders = {
            folder
            for write_id in write_ids
            for folder in self._partition_folders(f"files/{write_id}")
        }
        return sorted(
            f"{self.path}/{folder}"
            for folder in all_folders.difference(*self._locations.values())
        )

    def _partition_folders(self, staging_dir: str) -> list[str]:
        return [
            f"{staging_dir}/{name}"
            for name in self._folder.names_in(staging_dir)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _commit(
        self,
        df: DataFrame,
        locations: Mapping[str, list[str]],
        notes: Mapping[str, Any] | None,
    ) -> None:
        notes = self.notes if notes is None else notes
        manifest_json = json.dumps(
            {"schema": df.schema.jsonValue(), "locations": locations, "notes": notes}
        )
        self._folder.publish_text(
            f"versions/{_manifest_name(self.version + 1)}", manifest_json
        )
        self._adopt(self.version + 1, manifest_json)

    def _adopt(self, version: int, manifest_json: str) -> None:
        manifest = json.loads(manifest_json)
        self.version = version
        self.notes = manifest["notes"]
        self._schema = StructType.fromJson(manifest["schema"])
        # Legacy manifests, written before append support, store a single directory per partition.
        self._locations = {
            partition: [folders] if isinstance(folders, str) else folders
            for partition, folders in manifest["locations"].items()
        }


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
