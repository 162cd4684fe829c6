"""Split a database read into partitions with similar row counts, one per task.

The database computes a histogram of a key, and adjacent buckets are coalesced into partitions. A bucket that is too
large for one task is split recursively into finer buckets, or by the next key if it holds a single value, such as a
hot item. The driver collects only a few dozen aggregates per task, never a list of keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import batched
from os.path import commonprefix
from typing import Any, NamedTuple

# Strings that every database parses the same way in a quoted literal.
_SAFE_TEXT_PATTERN = re.compile(r"[A-Za-z0-9_ .+-]+")
_BUCKETS_PER_TASK = 32

type Key = int | Decimal | str


class KeyStats(NamedTuple):
    """The minimum, maximum and non-null count of a key column."""

    low: Key | None
    high: Key | None
    filled: int


class BucketStats(NamedTuple):
    """The row count and per-key statistics of a bucket."""

    rows: int
    spreads: dict[str, KeyStats]

    def varies_in(self, key: str) -> bool:
        low, high, non_null_count = self.spreads[key]
        return low != high or 0 < non_null_count < self.rows


@dataclass(frozen=True)
class PartitionPlanner:
    """Plans partitioned reads of one ``table``. ``ask`` runs a query against its database and returns the rows."""

    ask: Callable[[str], Sequence[Sequence[Any]]]
    table: str
    rows_per_task: int

    def slices(self, condition: str, keys: Sequence[str]) -> list[str]:
        """Split ``condition`` into disjoint partition predicates that cover all its rows, even ones inserted later.

        Each predicate matches at most ``rows_per_task`` existing rows, unless ``keys`` cannot split them further.
        """
        if not keys:
            return [condition]
        (stats,) = self._buckets(f"{self.table} WHERE {condition}", keys)
        return self._divide(condition, stats, keys)

    def _divide(
        self, condition: str, stats: BucketStats, keys: Sequence[str]
    ) -> list[str]:
        keys = [key for key in keys if stats.varies_in(key)]
        if stats.rows <= self.rows_per_task or not keys:
            return [condition]
        key = keys[0]
        num_tasks = -(-stats.rows // self.rows_per_task)
        bucket_expr = _build_bucket_expression(
            key, stats.spreads[key], num_tasks * _BUCKETS_PER_TASK
        )
        subquery = f"(SELECT {', '.join(keys)}, {bucket_expr} AS bucket FROM {self.table} WHERE {condition}) keyed"
        groups = _coalesce_buckets(
            self._buckets(f"{subquery} GROUP BY bucket", keys),
            key,
            stats.rows / num_tasks,
            self.rows_per_task,
        )
        if len(groups) < 2:
            return self._divide(condition, stats, keys[1:])
        predicates = []
        for group, terms in zip(
            groups,
            _build_range_predicates(
                key, [group.spreads[key].low for group in groups[1:]]
            ),
            strict=True,
        ):
            predicates += self._divide(
                " AND ".join([condition, *terms]),
                group,
                keys[group.rows >= stats.rows :],
            )
        return predicates

    def _buckets(self, from_clause: str, keys: Sequence[str]) -> list[BucketStats]:
        aggregates = ", ".join(
            f"{agg}({key}) AS {agg}_{key}"
            for key in keys
            for agg in ("MIN", "MAX", "COUNT")
        )
        return [
            BucketStats(
                int(row_count),
                dict(
                    zip(keys, map(KeyStats._make, batched(agg_values, 3)), strict=True)
                ),
            )
            for row_count, *agg_values in self.ask(
                f"SELECT COUNT(*) AS counted, {aggregates} FROM {from_clause}"
            )
        ]


def literal(value: Key | None) -> str | None:
    """Format a value as a SQL literal. Return ``None`` for a null or a string that databases may parse differently."""
    if isinstance(value, str):
        return f"'{value}'" if _SAFE_TEXT_PATTERN.fullmatch(value) else None
    return None if value is None else f"{Decimal(value):f}"


def _build_bucket_expression(key: str, key_stats: KeyStats, num_buckets: int) -> str:
    """Build SQL that buckets strings by their common prefix plus two characters, and numbers into fixed-width bins."""
    low, high, _ = key_stats
    if isinstance(low, str):
        return f"SUBSTR({key} || '{' ' * (len(high) + 2)}', 1, {len(commonprefix([low, high])) + 2})"
    bucket_width = round(Decimal(high - low) / num_buckets, 6) + Decimal("0.000001")
    return f"FLOOR(({key} - {literal(max(low, 0))}) / {bucket_width:E})"


def _coalesce_buckets(
    buckets: Sequence[BucketStats], key: str, target_rows: float, max_rows: int
) -> list[BucketStats]:
    """Merge adjacent buckets, nulls first, until a group reaches ``target_rows`` or would exceed ``max_rows``."""
    groups: list[BucketStats] = []
    for bucket in sorted(
        buckets,
        key=lambda stats: (stats.spreads[key].filled > 0, stats.spreads[key].low),
    ):
        is_full = groups and (
            groups[-1].rows >= target_rows or groups[-1].rows + bucket.rows > max_rows
        )
        if not groups or is_full and literal(bucket.spreads[key].low):
            groups.append(bucket)
        else:
            groups[-1] = _merge_buckets(groups[-1], bucket)
    return groups


def _merge_buckets(left: BucketStats, right: BucketStats) -> BucketStats:
    def merge_stats(first: KeyStats, second: KeyStats) -> KeyStats:
        if not (first.filled and second.filled):
            return first if first.filled else second
        return KeyStats(
            min(first.low, second.low),
            max(first.high, second.high),
            first.filled + second.filled,
        )

    return BucketStats(
        left.rows + right.rows,
        {
            key: merge_stats(left.spreads[key], right.spreads[key])
            for key in left.spreads
        },
    )


def _build_range_predicates(key: str, boundaries: Sequence[Key]) -> list[list[str]]:
    """Build the predicate terms for each range between ascending boundaries.

    Each list is a path through a binary search tree, so every row matches exactly one, even if the database's
    collation orders strings differently.
    """
    if not boundaries:
        return [[]]
    mid = len(boundaries) // 2
    below = f"({key} < {literal(boundaries[mid])} OR {key} IS NULL)"
    above = f"{key} >= {literal(boundaries[mid])}"
    return [
        *([below, *terms] for terms in _build_range_predicates(key, boundaries[:mid])),
        *(
            [above, *terms]
            for terms in _build_range_predicates(key, boundaries[mid + 1 :])
        ),
    ]
