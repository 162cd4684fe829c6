"""The panel's typed input tables, each loaded lazily from its own source."""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import starmap
from pathlib import PurePosixPath
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscope.session import tune_session
from shelfscope.sources.databases import DatabaseTable
from shelfscope.sources.extract import ExtractFilter, ItemFilter
from shelfscope.sources.footers import validate_file_schemas
from shelfscope.sources.schemas import SCHEMAS, enforce_schema
from shelfscope.sources.site import Site
from shelfscope.vocabulary import PERIODICITIES


class SourceSpec(NamedTuple):
    """A source with the schema and extract filter used to read it."""

    source: Source
    schema: StructType
    extract: ExtractFilter

    def unstacked(self) -> list[SourceSpec]:
        """Flatten this spec into the specs whose union produces its rows."""
        return (
            self.source.stacked(self.schema, self.extract)
            if isinstance(self.source, CompositeSource)
            else [self]
        )


class CompositeSource(ABC):
    """A source composed of other sources."""

    @abstractmethod
    def assemble(
        self, read: Reader, schema: StructType, extract: ExtractFilter
    ) -> DataFrame:
        """Build a DataFrame with the given schema. ``read`` loads a child source with its own schema and filter."""

    def stacked(self, schema: StructType, extract: ExtractFilter) -> list[SourceSpec]:
        """Return the source specs whose union produces the table."""
        return [SourceSpec(self, schema, extract)]


type Source = str | DataFrame | DatabaseTable | CompositeSource
type Reader = Callable[[Source, StructType, ExtractFilter], DataFrame]


def _validate_table_names(sources: dict[str, Source]) -> dict[str, Source]:
    unknown = sorted(set(sources) - set(SCHEMAS))
    if unknown:
        raise ValueError(f"unknown tables: {', '.join(unknown)}")
    return sources


def _table(name: str) -> property:
    return property(lambda panel: panel.table(name), doc=f"The ``{name}`` table.")


class Panel:
    """Provides the input tables with their declared schemas, along with the ``site`` configuration.

    A table is read from ``<folder>/<table>.parquet`` unless a keyword argument overrides its source with a
    Parquet path, a database table, or any DataFrame such as ``spark.table(...)``. A job only needs
    sources for the tables it uses, and fails if one of them, or any of its files, is missing a
    declared column. File listings are cached, so create a new panel to pick up new files.
    """

    observations = _table("observations")
    periods = _table("periods")
    stores = _table("stores")
    markets = _table("markets")
    store_markets = _table("store_markets")
    store_samples = _table("store_samples")
    products = _table("products")
    hierarchy_nodes = _table("hierarchy_nodes")
    code_texts = _table("code_texts")
    price_benchmarks = _table("price_benchmarks")
    cross_codes = _table("cross_codes")
    report_requests = _table("report_requests")
    report_reviews = _table("report_reviews")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        site: Site = Site(),
        **sources: Source,
    ) -> None:
        tune_session(spark)
        self.spark = spark
        self.site = site
        default_sources = (
            {name: f"{folder}/{name}.parquet" for name in SCHEMAS} if folder else {}
        )
        self._sources: dict[str, Source] = {
            **default_sources,
            **_validate_table_names(sources),
        }
        self._extract = ExtractFilter()
        self._checks_types = False
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Load the named table and apply the panel's filters."""
        source = self._source(name)
        if isinstance(source, str):
            df = self._open_files(name, source)
        else:
            df = enforce_schema(name, self._read(source, SCHEMAS[name], self._extract))
        return self._extract.applied_to(df, SCHEMAS[name].names)

    def checked(self) -> Panel:
        """Return a copy that validates Parquet column types when a source is opened, not just when it is scanned."""
        panel = copy.copy(self)
        panel._checks_types = True
        panel._opened = {}
        return panel

    def with_sources(self, **sources: Source) -> Panel:
        """Return a copy with the given table sources overridden."""
        panel = copy.copy(self)
        panel._sources = {**self._sources, **_validate_table_names(sources)}
        panel._opened = {
            name: df for name, df in self._opened.items() if name not in sources
        }
        return panel

    def during(self, periodicity: str, period_ids: Sequence[int]) -> Panel:
        """Filter each source to the given periods and to scan and audit records."""
        return self.during_each({periodicity: period_ids})

    def during_each(self, periods: Mapping[str, Sequence[int]]) -> Panel:
        """Like :meth:`during`, but with period ids for multiple periodicities."""
        if unknown := periods.keys() - PERIODICITIES:
            raise ValueError(
                f"periodicity must be one of {PERIODICITIES}, not {unknown.pop()!r}"
            )
        return self._narrowed(
            periods={name: sorted(set(map(int, ids))) for name, ids in periods.items()}
        )

    def for_periodicity(self, periodicity: str) -> Panel:
        """Let sources with separate weekly and monthly tables skip the other periodicity."""
        return self._narrowed(periodicities=[periodicity])

    def for_items(self, items: Sequence[int] | DataFrame) -> Panel:
        """Push down a best-effort item filter; the job must still join to its own items.

        Databases and clustered observations prune by key ranges for any ``items``; plain files only prune when
        they are passed as values. A panel that already has an item filter is returned unchanged.
        """
        return self if self._extract.items else self._narrowed(items=ItemFilter(items))

    def for_channels(self, channels: Sequence[str]) -> Panel:
        """Push down a channel filter on stores and their observations to database sources."""
        return self._narrowed(channels=channels)

    def for_nodes(self, hierarchy_ids: Sequence[int], node_ids: Sequence[int]) -> Panel:
        """Push down hierarchy and node filters to database sources."""
        return self._narrowed(hierarchy_ids=hierarchy_ids, node_ids=node_ids)

    def for_report_details(self) -> Panel:
        """Let database sources skip lookup rows that no report on this panel's observations uses.

        This excludes attributes not configured for the site, unregistered codes, and descriptions and
        suffixes that match no observation.
        """
        attribute_ids = list(self.site.attributes.values())
        return self._narrowed(
            attribute_ids=attribute_ids,
            registered_codes_only=True,
            observed_codes_only=True,
        )

    def high_water_mark(self) -> int | None:
        """Return the observations' latest ``loaded_at`` in epoch microseconds, pushing the max down to databases."""
        specs = self._observation_parts()
        if any(isinstance(spec.source, DatabaseTable) for spec in specs):
            load_times = reduce(DataFrame.union, starmap(self._arrivals, specs))
        else:
            load_times = self.observations
        return load_times.selectExpr("unix_micros(max(loaded_at))").first()[0]

    def loaded(self, after: int | None = None, until: int | None = None) -> Panel:
        """Filter observations to those loaded between two high-water marks, as the interval ``(after, until]``."""
        return self._narrowed(loaded_after=after, loaded_until=until)

    def pinned(self) -> Panel:
        """Pin database observations to the current high-water mark so that every task reads the same snapshot.

        Each task has its own connection, so without a shared mark only some tasks would see a new delivery.
        This assumes deliveries are committed atomically and in ``loaded_at`` order. Files need no mark because
        they are listed once, and a panel that is already pinned keeps its mark.
        """
        has_database_source = any(
            isinstance(spec.source, DatabaseTable) for spec in self._observation_parts()
        )
        if not has_database_source or self._extract.loaded_until is not None:
            return self
        return self._narrowed(loaded_until=self.high_water_mark() or 0)

    def _source(self, name: str) -> Source:
        if name not in self._sources:
            raise ValueError(f"no source was given for table {name}")
        source = self._sources[name]
        stores = self._sources.get("stores")
        if name == "observations" and _share_database(source, stores):
            return source.linked_to(stores.name, "store_id", "channel")
        return source

    def _observation_parts(self) -> list[SourceSpec]:
        return SourceSpec(
            self._source("observations"), SCHEMAS["observations"], self._extract
        ).unstacked()

    def _arrivals(
        self, source: Source, schema: StructType, extract: ExtractFilter
    ) -> DataFrame:
        """Return ``loaded_at`` values that include the source's latest.

        A database is queried only once, so the result reflects only complete deliveries.
        """
        if isinstance(source, DatabaseTable):
            return source.last_arrival(self.spark, schema, extract)
        return extract.applied_to(
            self._read(source, schema, extract), schema.names
        ).select("loaded_at")

    def _narrowed(self, **filters: Any) -> Panel:
        panel = copy.copy(self)
        panel._extract = replace(self._extract, **filters)
        return panel

    def _read(
        self, source: Source, schema: StructType, extract: ExtractFilter
    ) -> DataFrame:
        if isinstance(source, CompositeSource):
            return source.assemble(self._read, schema, extract)
        if isinstance(source, DatabaseTable):
            if extract.observed_codes_only and {
                "description",
                "description_suffix",
            } & set(schema.names):
                observation_specs = self._observation_parts()
                if _share_database(
                    source, *(spec.source for spec in observation_specs)
                ):
                    source = source.of_observed_codes(
                        self.spark, schema.names, observation_specs
                    )
            return source.read(self.spark, schema, extract)
        return self._open_part(source, schema) if isinstance(source, str) else source

    def _open_files(self, name: str, path: str) -> DataFrame:
        """Open a Parquet table and cache its file listing, so all steps of a job see the same files as more arrive."""
        if name not in self._opened:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
            validate_file_schemas(name, df, SCHEMAS[name], self._checks_types)
            self._opened[name] = df
        return self._opened[name]

    def _open_part(self, path: str, schema: StructType) -> DataFrame:
        """Open one Parquet input of a composite source and cache its file listing.

        It may contain only a subset of the ``schema`` columns, but every file must contain that subset.
        """
        if path not in self._opened:
            df = self.spark.read.option("mergeSchema", True).parquet(path)
            available_schema = StructType(
                [field for field in schema if field.name in df.columns]
            )
            validate_file_schemas(PurePosixPath(path).stem, df, available_schema)
            self._opened[path] = df
        return self._opened[path]


def _share_database(*sources: Source | None) -> bool:
    return all(
        isinstance(source, DatabaseTable) and source.database == sources[0].database
        for source in sources
    )


def open_panel(spark: SparkSession, data: str | Panel) -> Panel:
    """Open a folder of Parquet tables as a panel, or return an existing panel unchanged."""
    return data if isinstance(data, Panel) else Panel(spark, data)
