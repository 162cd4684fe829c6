"""Fixity audits of WARC collection replicas using Merkle trees.

The leaves of a tree are the stored records. Above them are offset ranges of 64 KiB, 2 MiB and 64 MiB,
then the files, then two levels of file name hash buckets, and the root. A node's hash covers the names and
hashes of its children in order. Records are assigned to ranges by offset, so corruption changes only the
ancestor nodes. Trees are built at each replica's location and stored as tables; an audit reads no archives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.llm.frames import settle
from shelfscope.llm.warc import read_warc
from shelfscope.workspace import materialize_and_release, new_work_dir

# Path segments from the root to a record. A node's name is its path segments joined by slashes.
_PATH_SEGMENT_EXPRS = [
    "substring(sha2(file, 256), 1, 2)",
    "substring(sha2(file, 256), 3, 2)",
    "substring(sha2(file, 256), 5, 28)",
    *(f"lpad(shiftright(offset, {bits}), 5, '0')" for bits in (26, 21, 16)),
    "lpad(offset, 10, '0')",
]
_LEAF_DEPTH = len(_PATH_SEGMENT_EXPRS)


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree with one table of ``node`` and ``sha256`` per depth, root first. The last level holds the records."""

    levels: list[DataFrame]

    @classmethod
    def build(
        cls, spark: SparkSession, archive_folder: str, path: str | None = None
    ) -> MerkleTree:
        """Hash the archives in a directory and write the tree to the new directory ``path`` or a work directory."""
        path = path or new_work_dir(spark, "merkle-tree")
        records = (
            read_warc(spark, archive_folder, with_content=False)
            .filter("place = 0")
            .drop("place")
        )
        leaves = records.withColumn(
            "node", F.expr(f"concat_ws('/', {', '.join(_PATH_SEGMENT_EXPRS)})")
        )
        levels = [settle(leaves, f"{path}/depth-{_LEAF_DEPTH}")]
        for depth in reversed(range(_LEAF_DEPTH)):
            children_expr = (
                "array_join(sort_array(collect_list(node || '=' || sha256)), ';')"
            )
            parents = (
                levels[0]
                .groupBy(_ancestor_at_depth(depth))
                .agg(F.expr(f"sha2({children_expr}, 256)"))
            )
            levels.insert(
                0, settle(parents.toDF("node", "sha256"), f"{path}/depth-{depth}")
            )
        return cls(levels)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> MerkleTree:
        """Load a stored tree, for example to audit a collection against an earlier snapshot."""
        return cls(
            [
                spark.read.parquet(f"{path}/depth-{depth}")
                for depth in range(_LEAF_DEPTH + 1)
            ]
        )

    def root(self) -> str | None:
        """Return the root hash, or ``None`` if the collection contains no bytes."""
        row = self.levels[0].first()
        return row.sha256 if row else None


def audit_replica(primary: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Find the records that differ between two collections, traversing only branches with mismatched hashes.

    Returns ``file``, ``offset``, ``length``, the ``url`` if readable on either side, both sides' hashes,
    and a ``finding``: ``missing_in_primary``, ``missing_in_replica``, ``damaged_in_primary``,
    ``damaged_in_replica``, ``damaged_in_both``, or ``different`` if both records are intact.
    Inserted or deleted bytes shift the subsequent records in the file, so those are reported too.
    Records that were gzipped together are reported as one. Identical collections, even empty ones, return no rows.
    """
    mismatched_ranges = _find_mismatched_ranges(primary, replica)
    primary_records, replica_records = (
        _select_children(
            tree.levels[_LEAF_DEPTH], mismatched_ranges, _LEAF_DEPTH
        ).alias(side)
        for side, tree in (("ours", primary), ("theirs", replica))
    )
    finding_expr = """CASE
        WHEN ours.sha256 IS NULL THEN 'missing_in_primary'
        WHEN theirs.sha256 IS NULL THEN 'missing_in_replica'
        WHEN ours.intact AND theirs.intact THEN 'different'
        WHEN ours.intact THEN 'damaged_in_replica'
        WHEN theirs.intact THEN 'damaged_in_primary'
        ELSE 'damaged_in_both' END"""
    detail_columns = named_exprs(
        length="IF(ours.intact, ours.length, coalesce(theirs.length, ours.length))",
        url="coalesce(ours.url, theirs.url)",
        finding=finding_expr,
        primary_sha256="ours.sha256",
        replica_sha256="theirs.sha256",
    )
    pairs = primary_records.join(replica_records, ["file", "offset"], "full")
    return pairs.filter("ours.sha256 IS DISTINCT FROM theirs.sha256").select(
        "file", "offset", *detail_columns
    )


def _find_mismatched_ranges(primary: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return the smallest offset ranges whose hashes differ. If the roots match, no other level is read."""
    combined_levels = [
        left.unionByName(right)
        for left, right in zip(primary.levels, replica.levels, strict=True)
    ]
    mismatches = _find_mismatched_nodes(combined_levels[0])
    if primary.root() == replica.root():
        return mismatches.limit(0)
    for depth in range(1, _LEAF_DEPTH):
        # Both trees are joined to the mismatches, so without materializing them the plan would double at every level.
        mismatches = materialize_and_release(
            mismatches,
            _find_mismatched_nodes(
                _select_children(combined_levels[depth], mismatches, depth)
            ),
        )
    return mismatches


def _ancestor_at_depth(depth: int) -> Column:
    return F.substring_index("node", "/", depth)


def _select_children(level: DataFrame, parents: DataFrame, depth: int) -> DataFrame:
    """Return the nodes at ``depth`` whose parent is in ``parents``."""
    return level.withColumn("parent", _ancestor_at_depth(depth - 1)).join(
        parents.toDF("parent"), "parent", "left_semi"
    )


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    """Given the nodes of both trees, return those that are missing from one tree or whose hashes differ."""
    compared = nodes.groupBy("node").agg(
        F.expr("count(*) = 1 OR min(sha256) <> max(sha256) AS differs")
    )
    return compared.filter("differs").select("node")
