"""Summarize a set of integer keys, such as a report's item ids, as a bounded number of ranges.

The ranges are pushed down to the source as a filter, and a semi-join in Spark removes the false positives.
This lets a selection of any size prune a scan without collecting its keys to the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges of one or two keys go into an IN list, which some databases limit to 1,000 values.
RANGES_PER_STATEMENT = 500
MAX_RANGES = 32 * RANGES_PER_STATEMENT

# Longer ranges use bound comparisons. Derby limits a compiled predicate to 64 KB, and each range takes 150 bytes.
_RANGES_PER_CONDITION = 250
# Strings are trimmed in every comparison (330 bytes per range), and ranges are split where the digit count changes.
_RANGES_PER_TEXT_CONDITION = 100
_KEY_DIGITS = 19


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, disjoint, non-adjacent key ranges, stored as inclusive ``spans``."""

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def of_spans(cls, spans: Iterable[tuple[int, int]]) -> KeyRanges:
        """Build ranges that cover exactly the given spans, merging adjacent and overlapping ones."""
        merged: list[tuple[int, int]] = []
        for low, high in sorted(spans):
            if merged and low <= merged[-1][1] + 1:
                merged[-1] = (merged[-1][0], max(merged[-1][1], high))
            else:
                merged.append((low, high))
        return cls(tuple(merged))

    @classmethod
    def of_column(
        cls, df: DataFrame, column: str, limit: int = MAX_RANGES
    ) -> KeyRanges:
        """Compute the tightest ranges, at most ``limit``, that cover a column's non-null values.

        Executors find the gaps between consecutive keys. Only the widest gaps and each partition's minimum and
        maximum keys are collected.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        window = Window.partitionBy("part").orderBy("key")
        boundaries = (
            df.selectExpr(f"bigint({column}) AS key")
            .dropna()
            .distinct()
            .repartitionByRange(num_partitions, "key")
            .withColumn("part", F.spark_partition_id())
            .withColumns(
                {
                    "previous": F.lag("key").over(window),
                    "is_last": F.lead("key").over(window).isNull(),
                }
            )
            .filter("IF(previous IS NULL OR is_last, true, key - 1 > previous)")
            .orderBy(
                F.expr("IF(is_last, NULL, double(key) - previous)").desc_nulls_first(),
                "key",
            )
            .limit(limit + 2 * num_partitions)
            .collect()
        )
        ends = [row.previous for row in boundaries if row.previous is not None]
        ends += [row.key for row in boundaries if row.is_last]
        return cls.of_spans(
            zip(sorted(row.key for row in boundaries), sorted(ends), strict=True)
        ).coarsened(limit)

    def __len__(self) -> int:
        return len(self.spans)

    def coarsened(self, limit: int) -> KeyRanges:
        """Reduce to at most ``limit`` ranges by merging across the smallest gaps."""
        if len(self) <= limit:
            return self
        indices_by_gap = sorted(
            range(1, len(self)), key=lambda i: self.spans[i - 1][1] - self.spans[i][0]
        )
        starts = sorted([0, *indices_by_gap[: limit - 1]])
        index_ranges = zip(starts, [*starts[1:], len(self)], strict=True)
        return KeyRanges(
            tuple(
                (self.spans[start][0], self.spans[stop - 1][1])
                for start, stop in index_ranges
            )
        )

    def batches(
        self, size: int = RANGES_PER_STATEMENT, most_runs: int = _RANGES_PER_CONDITION
    ) -> list[KeyRanges]:
        """Split the ranges into batches that each fit in one predicate.

        A batch has at most ``size`` ranges, of which at most ``most_runs`` cover three or more keys.
        """
        batches: list[list[tuple[int, int]]] = []
        num_runs = 0
        for low, high in self.spans:
            if not batches or len(batches[-1]) == size or num_runs == most_runs:
                batches.append([])
                num_runs = 0
            batches[-1].append((low, high))
            num_runs += high - low >= 2
        return [KeyRanges(tuple(batch)) for batch in batches]

    def within(self, low: int, high: int) -> KeyRanges:
        """Clip the ranges to the inclusive interval from ``low`` to ``high``."""
        first = bisect_left(self.spans, low, key=itemgetter(1))
        stop = bisect_right(self.spans, high, key=itemgetter(0))
        return KeyRanges(
            tuple(
                (max(start, low), min(end, high))
                for start, end in self.spans[first:stop]
            )
        )

    def condition(self, column: str) -> str:
        """Build a SQL predicate for a numeric column. It starts with the overall bounds so an index can be used."""
        if not self:
            return "1 = 0"
        bounds = f"{column} >= {self.spans[0][0]} AND {column} <= {self.spans[-1][1]}"
        return bounds if len(self) == 1 else f"{bounds} AND {self._among(column)}"

    def conditions(self, column: str) -> list[str]:
        """Split :meth:`condition` into disjoint predicates, each short enough for a database to compile."""
        return [batch.condition(column) for batch in self.batches()]

    def text_condition(self, column: str) -> str:
        """Build a SQL predicate for keys stored as strings, allowing for padding, a sign and leading zeros.

        The column is never cast, because the database would fail on the first non-numeric value.
        """
        negated = KeyRanges.of_spans((-high, -low) for low, high in self.spans)
        is_negative = f"TRIM({column}) LIKE '-%' AND {negated._spelled(column, '-')}"
        return f"{self._by_first_characters(column)} AND ({self._spelled(column, '+')} OR {is_negative})"

    def text_conditions(self, column: str) -> list[str]:
        """Split :meth:`text_condition` into disjoint predicates, each short enough for a database to compile."""
        return [
            batch.text_condition(column)
            for batch in self.batches(most_runs=_RANGES_PER_TEXT_CONDITION)
        ]

    def _by_first_characters(self, column: str) -> str:
        """Build a coarse prefilter on the untrimmed column so an index can be used."""
        terms = [f"{column} LIKE '{prefix}%'" for prefix in " +-0"]
        if bounds := [
            str(key)
            for part in self._by_length().values()
            for key in (part.spans[0][0], part.spans[-1][1])
        ]:
            terms.append(f"{column} >= '{min(bounds)}' AND {column} < '{max(bounds)}0'")
        return join_with_or(terms)

    def _spelled(self, column: str, sign: str) -> str:
        """Match the trimmed digits by length, since equal-length numbers sort the same way as strings."""
        digits = f"TRIM(LEADING '0' FROM TRIM(LEADING '{sign}' FROM TRIM({column})))"
        terms = [f"{digits} = ''"] if self.within(0, 0) else []
        for length, ranges in self._by_length().items():
            terms.append(
                f"{digits} LIKE '{'_' * length}' AND "
                + ranges._among(digits, quote="'")
            )
        return join_with_or(terms)

    def _by_length(self) -> dict[int, KeyRanges]:
        """Group the positive keys by digit count."""
        parts = {
            length: self.within(10 ** (length - 1), 10**length - 1)
            for length in range(1, _KEY_DIGITS + 1)
        }
        return {length: ranges for length, ranges in parts.items() if ranges}

    def _among(self, expr: str, quote: str = "") -> str:
        in_list = [
            f"{quote}{key}{quote}"
            for low, high in self.spans
            if high - low < 2
            for key in range(low, high + 1)
        ]
        terms = [f"{expr} IN ({', '.join(in_list)})"] if in_list else []
        if runs := [
            (f"{quote}{low}{quote}", f"{quote}{high}{quote}")
            for low, high in self.spans
            if high - low >= 2
        ]:
            terms.append(
                " AND ".join(
                    [
                        f"{expr} >= {runs[0][0]}",
                        f"{expr} <= {runs[-1][1]}",
                        *_search(expr, runs),
                    ]
                )
            )
        return join_with_or(terms)


def _search(expr: str, runs: list[tuple[str, str]]) -> list[str]:
    """Build a predicate that excludes any gaps between runs, as a binary search to minimize comparisons per row."""
    if len(runs) < 2:
        return []
    lower = runs[: len(runs) // 2]
    upper = runs[len(runs) // 2 :]
    below = [f"{expr} <= {lower[-1][1]}", *_search(expr, lower)]
    above = [f"{expr} >= {upper[0][0]}", *_search(expr, upper)]
    return [join_with_or([" AND ".join(below), " AND ".join(above)])]


def join_with_or(conditions: list[str]) -> str:
    """Combine conditions with OR, as a balanced tree to limit parser recursion depth."""
    if len(conditions) < 2:
        return f"({conditions[0]})" if conditions else "1 = 0"
    middle = len(conditions) // 2
    return (
        f"({join_with_or(conditions[:middle])} OR {join_with_or(conditions[middle:])})"
    )
