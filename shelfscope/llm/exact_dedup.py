"""Incremental exact deduplication against a persistent digest index, using only built-in DataFrame functions."""

from __future__ import annotations

import hashlib
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.llm.frames import (
    settle,
    replicate_rows,
    from_working_copy,
    to_working_copy,
)
from shelfscope.scaling.joins import look_up
from shelfscope.sinks.filesystem import Folder

_LAYOUT_FILE = "layout.json"
# Matches runs of ASCII whitespace, except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: str | Column) -> Column:
    """Return the SHA-256 of a text after collapsing ASCII whitespace runs to one space. Null is treated as empty."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN, " "), 256
        )
    )


class DigestIndex:
    """A persistent index mapping the digest of every text seen so far to the id of the retained document.

    The index is a Parquet table at ``path``, bucketed and sorted by digest. Each batch is shuffled into the
    same buckets for a sort-merge join, so the index itself is never shuffled. The number of ``buckets``
    is fixed at creation and limits the parallelism of that join: allow one per ten million expected
    texts, or :meth:`rewrite` the index when it needs more. Any later session can open the same path,
    but concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        folder = Folder(spark, path)
        if not folder.exists(_LAYOUT_FILE):
            num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            folder.publish_text(_LAYOUT_FILE, json.dumps({"buckets": num_buckets}))
        location = folder.make("digests")
        self._spark, self._location = spark, location
        self._buckets = int(json.loads(folder.read_text(_LAYOUT_FILE))["buckets"])
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION :location",
            args={"location": location},
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Open an existing index. Raise if there is none, so a mistyped path is not treated as an empty index."""
        if not Folder(spark, path).exists(_LAYOUT_FILE):
            raise FileNotFoundError(f"{path} holds no digest index")
        return cls(spark, path)

    def entries(self) -> DataFrame:
        """Refresh the table and return every ``digest`` with its ``keep_id``."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame, entries: DataFrame | None = None) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index or, if given, in ``entries`` already read from it."""
        entries = self.entries() if entries is None else entries
        return self._in_buckets(digests).join(
            entries.hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame, instalments: int = 1) -> DataFrame:
        """Append a batch's new digests to the index and return the deduplication result for each input row.

        The retained document is the one with the smallest ``doc_id`` (nulls last) in the first batch that
        contained the text. The result has ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with that
        text), ``kept`` and ``digest``. Only one of a set of duplicate rows is kept. Texts are hashed in full, other
        columns are ignored regardless of name, and an empty batch is a no-op that returns no rows.

        The index is scanned once. A large batch can be split into ``instalments`` by ascending id, each of which
        scans the index including earlier appends. The operation is idempotent: retrying a batch after a failure
        appends only the missing digests and returns the same results.
        """
        digests = to_working_copy(docs).select(
            "doc_id", text_digest("text").alias("digest")
        )
        doc_counts = settle(
            digests.groupBy("digest", "doc_id").agg(F.count("*").alias("copies"))
        )
        groups = _group_by_digest(doc_counts)
        sub_batches = (
            map(_group_by_digest, _split_by_id_range(doc_counts, instalments))
            if instalments > 1
            else [groups]
        )
        entries = settle(
            reduce(DataFrame.unionByName, map(self._merge, sub_batches)).distinct()
        )

        resolved_groups = groups.drop("keep_id").join(entries, "digest")
        expanded_rows = replicate_rows(doc_counts, "copies").withColumnRenamed(
            "copies", "copy"
        )
        return look_up(expanded_rows, resolved_groups, "digest").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AND copy = 0 AS kept",
            "digest",
        )

    def admit(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`add`, but return the deduplicated documents."""
        retained_keys = (
            self.add(docs)
            .filter("kept")
            .selectExpr("struct(doc_id, digest) AS identity")
        )
        working_df = to_working_copy(docs).withColumn(
            "identity", F.struct("doc_id", text_digest("text").alias("digest"))
        )
        return from_working_copy(
            docs,
            working_df.join(retained_keys, "identity", "left_semi").dropDuplicates(
                ["identity"]
            ),
        )

    def rewrite(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Compact the entries into a new index at ``path``, by default with the same number of ``buckets``.

        Every batch adds a sorted file to each bucket. The new index has one file per bucket and gives the same
        results. This index is not modified, and calling this again completes a failed rewrite.
        """
        new_index = DigestIndex(self._spark, path, buckets or self._buckets)
        # Read as plain Parquet so the entries are shuffled into the new buckets regardless of the old bucket count.
        entries = self._spark.read.schema(self.entries().schema).parquet(self._location)
        new_index.unseen(entries).write.insertInto(new_index._table)
        return new_index

    def _merge(self, groups: DataFrame) -> DataFrame:
        """Insert the new digests from the materialized ``groups`` and return every group's entry, in one index scan."""
        existing_entries = settle(
            self.entries()
            .hint("merge")
            .join(self._in_buckets(groups), "digest", "left_semi")
        )
        new_entries = self.unseen(groups, existing_entries).select(
            *existing_entries.columns
        )
        new_entries.write.insertInto(self._table)
        return existing_entries.unionByName(new_entries)

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._buckets, "digest")


def _group_by_digest(rows: DataFrame) -> DataFrame:
    """Aggregate by digest and materialize, or Spark joins a small index first and skews a text's duplicates to one task."""
    return settle(
        rows.groupBy("digest").agg(
            *named_exprs(keep_id="min(doc_id)", group_size="sum(copies)")
        )
    )


def _split_by_id_range(rows: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split the rows into ``doc_id`` ranges of roughly equal size. Null ids go to the last range."""
    boundaries = (
        rows.agg(
            F.percentile_approx(
                "doc_id", [i / num_splits for i in range(1, num_splits)]
            )
        ).first()[0]
        or []
    )
    split_index_expr = " + ".join(
        ["0", *(f"IF(doc_id <= {boundary}, 0, 1)" for boundary in boundaries)]
    )
    return [
        rows.filter(f"{split_index_expr} = {i}") for i in range(len(boundaries) + 1)
    ]
