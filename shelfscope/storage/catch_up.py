"""Union a stored copy of the observations with the rows loaded since it was written.

Clustering rewrites the whole panel, which is too expensive to run after every delivery. Each copy records its
high-water mark, so a report can read history from the copy and only recent deliveries from the live source.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfscope.sources.extract import ExtractFilter
from shelfscope.sources.panel import CompositeSource, SourceSpec, Reader, Source
from shelfscope.sources.schemas import enforce_schema
from shelfscope.storage.clustering import ClusteredObservations
from shelfscope.storage.mirror import ObservationMirror


@dataclass(frozen=True)
class CatchUpSource(CompositeSource):
    """An ``observations`` source that unions a stored ``copy`` with newer rows from the ``live`` source.

    ``live`` can be any source that ingests deliveries atomically and in ``loaded_at`` order: files, a database, a
    mirror, or another catch-up source. It need not retain rows already in the copy, and those rows are never fetched
    from a database. A report's item and period filters are pushed down to both sides. A null ``loaded_at`` counts as
    older than any other, and a copy with no high-water mark, such as an empty one, is skipped.
    """

    copy: ClusteredObservations | ObservationMirror
    live: Source

    def assemble(
        self, read: Reader, schema: StructType, extract: ExtractFilter
    ) -> DataFrame:
        def read_side(
            source: Source, side_schema: StructType, side_filter: ExtractFilter
        ) -> DataFrame:
            return side_filter.applied_to(
                enforce_schema("observations", read(source, side_schema, side_filter)),
                side_schema.names,
            )

        return reduce(
            DataFrame.unionByName, starmap(read_side, self._sides(schema, extract))
        )

    def stacked(self, schema: StructType, extract: ExtractFilter) -> list[SourceSpec]:
        return [
            spec for side in self._sides(schema, extract) for spec in side.unstacked()
        ]

    def _sides(self, schema: StructType, extract: ExtractFilter) -> list[SourceSpec]:
        """Return a spec for each side that can contain matching rows, split at the copy's high-water mark."""
        watermark = self.copy.reach
        if watermark is None or (
            extract.loaded_after is not None and extract.loaded_after >= watermark
        ):
            return [SourceSpec(self.live, schema, extract)]
        if extract.loaded_until is not None and extract.loaded_until <= watermark:
            return [SourceSpec(self.copy, schema, extract)]
        return [
            SourceSpec(self.copy, schema, extract),
            SourceSpec(self.live, schema, replace(extract, loaded_after=watermark)),
        ]
