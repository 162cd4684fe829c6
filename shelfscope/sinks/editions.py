"""Versioned output directories where each publish atomically replaces the previous content."""

from __future__ import annotations

import random
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sinks.filesystem import Folder

# Marker file written when an edition is complete. It contains the edition's file format.
_COMPLETE = "_COMPLETE"
_CLAIM_PREFIX = "_CLAIM-"
_INITIAL_BACKOFF_SECONDS = 0.02

# Completed editions that this process wrote and may delete, keyed by destination.
_OWN_EDITIONS: defaultdict[str, set[str]] = defaultdict(set)


class PublishedEdition(NamedTuple):
    """The path and file format of a completed edition."""

    path: str
    file_format: str


class EditionStore:
    """Manages ``<path>/edition-<number>`` directories, of which the latest completed one is current.

    A failed write leaves the previous edition current and does not block a retry. Concurrent runs get separate
    editions, and the run that started last wins. A run deletes the editions that this process completed before the
    run started, except those written with ``keep``. Editions from other processes may contain an analyst's
    comments and are never deleted; :meth:`superseded` lists them for a retention job.
    """

    def __init__(self, spark: SparkSession, path: str, keep: bool = False) -> None:
        self.path = path
        self._folder = Folder(spark, path)
        self._keep = keep

    def current(self) -> PublishedEdition:
        """Return the latest completed edition."""
        for name in self._names():
            if self._folder.exists(f"{name}/{_COMPLETE}"):
                return PublishedEdition(
                    f"{self.path}/{name}", self._folder.read_text(f"{name}/{_COMPLETE}")
                )
        raise FileNotFoundError(f"{self.path} holds no complete edition")

    def superseded(self) -> list[str]:
        """Return the paths of all editions older than the current one, including incomplete ones."""
        edition_paths = [f"{self.path}/{name}" for name in self._names()]
        return edition_paths[edition_paths.index(self.current().path) + 1 :]

    @contextmanager
    def new(self, file_format: str = "parquet") -> Iterator[str]:
        """Yield the directory for a new edition, and publish the edition if the block succeeds.

        The directory already exists and contains only hidden files.
        """
        owned_editions = _OWN_EDITIONS[self._folder.address]
        stale_editions = owned_editions.copy().intersection(self._names())
        name = self._claim()
        yield f"{self.path}/{name}"
        self._folder.publish_text(f"{name}/{_COMPLETE}", file_format)
        owned_editions -= stale_editions
        for stale_edition in stale_editions:
            self._folder.remove(stale_edition)
        if not self._keep:
            owned_editions.add(name)

    def _claim(self) -> str:
        """Reserve the next edition number exclusively and return its directory name.

        A run writes a claim file to the edition's directory and then checks for other claims. If two runs race, at
        least one sees the other's claim and retries with a higher number. This requires only list-after-write
        consistency, not locks or atomic renames, so it also works on object stores.
        """
        backoff = _INITIAL_BACKOFF_SECONDS
        while True:
            name, claim_file = (
                f"edition-{max(map(_parse_edition_number, self._names()), default=0) + 1:04d}",
                _CLAIM_PREFIX + uuid.uuid4().hex,
            )
            self._folder.touch(f"{name}/{claim_file}")
            if [
                entry
                for entry in self._folder.names_in(name)
                if entry.startswith(_CLAIM_PREFIX)
            ] == [claim_file]:
                return name
            time.sleep(random.uniform(0, backoff))
            backoff *= 2

    def _names(self) -> list[str]:
        """Return all edition directory names, newest first."""
        names = (
            name
            for name in self._folder.names_in(".")
            if re.fullmatch(r"edition-[0-9]+", name)
        )
        return sorted(names, key=_parse_edition_number, reverse=True)


def publish_table(df: DataFrame, destination: str) -> DataFrame:
    """Write ``df`` as Parquet to a new edition at ``destination`` and return a DataFrame that reads it back."""
    with EditionStore(df.sparkSession, destination).new() as edition_path:
        df.write.parquet(edition_path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(edition_path)


def read_published(spark: SparkSession, destination: str) -> DataFrame:
    """Read the latest table published at ``destination``."""
    return spark.read.parquet(EditionStore(spark, destination).current().path)


def _parse_edition_number(name: str) -> int:
    return int(name.removeprefix("edition-"))
