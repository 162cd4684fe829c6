"""The part of a panel that a job needs, in terms that each kind of source can act on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from shelfscope.functions.columns import in_list_sql
from shelfscope.sources.key_ranges import KeyRanges
from shelfscope.vocabulary import IS_SCAN_OR_AUDIT, PERIODICITIES


class ItemFilter:
    """Item keys, given as values or as a table with an ``item_id`` column. Only values are ``listed``."""

    def __init__(self, items: Sequence[int | None] | DataFrame) -> None:
        self._items = items
        self.listed = (
            None
            if isinstance(items, DataFrame)
            else sorted({int(key) for key in items if key is not None})
        )

    @cached_property
    def ranges(self) -> KeyRanges:
        """Ranges around the keys. A table's are worked out once, and only if a source can skip by them."""
        if self.listed is None:
            return KeyRanges.of_column(self._items, "item_id")
        return KeyRanges.of_spans((key, key) for key in self.listed)


@dataclass(frozen=True)
class ExtractFilter:
    """Restrictions on the rows to be read; ``None`` stands for no restriction.

    Periods are applied exactly, and with them go all but scan and audit records. So are the instants of arrival,
    given in microseconds since 1970; a row without one counts as older than all. The other restrictions only tell
    a source what it may leave out.
    """

    periods: Mapping[str, Sequence[int]] | None = None
    loaded_after: int | None = None
    loaded_until: int | None = None
    periodicities: Sequence[str] = PERIODICITIES
    items: ItemFilter | None = None
    channels: Sequence[str] | None = None
    hierarchy_ids: Sequence[int] | None = None
    node_ids: Sequence[int] | None = None
    attribute_ids: Sequence[int] | None = None
    registered_codes_only: bool = False
    observed_codes_only: bool = False

    def applied_to(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Filter a table with these ``columns`` by literal conditions, which file scans can skip by."""
        conditions = []
        if self.periods is not None and "periodicity" in columns:
            alternatives = [
                self.period_condition(columns, *chosen)
                for chosen in self.periods.items()
            ]
            conditions.append(f"({' OR '.join(alternatives or ['false'])})")
        if self.items and self.items.listed is not None and "item_id" in columns:
            conditions.append(in_list_sql("item_id", self.items.listed))
        if self.loaded_after is not None and "loaded_at" in columns:
            conditions.append(f"loaded_at > timestamp_micros({self.loaded_after})")
        if self.loaded_until is not None and "loaded_at" in columns:
            conditions.append(
                f"(loaded_at <= timestamp_micros({self.loaded_until}) OR loaded_at IS NULL)"
            )
        return rows.filter(" AND ".join(conditions)) if conditions else rows

    @staticmethod
    def period_condition(
        columns: Sequence[str], periodicity: str, period_ids: Sequence[int]
    ) -> str:
        """The rows of some periods in a table with these ``columns``, in SQL that databases accept too."""
        terms = {
            "periodicity": f"periodicity = '{periodicity}'",
            "period_id": in_list_sql("period_id", period_ids),
            "record_type": IS_SCAN_OR_AUDIT,
        }
        return (
            " AND ".join(term for column, term in terms.items() if column in columns)
            or "1 = 1"
        )
