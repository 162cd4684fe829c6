"""JDBC sources that push filters down to the database, so a job fetches only the rows it needs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from shelfscope.functions.columns import in_list_sql
from shelfscope.sources.extract import ExtractFilter
from shelfscope.sources.key_ranges import RANGES_PER_STATEMENT, KeyRanges, join_with_or
from shelfscope.sources.slicing import PartitionPlanner, literal
from shelfscope.vocabulary import IS_REGISTERED_CODE, ITEM_KEY_TYPE

_EXACT_NUMERIC_TYPES = (DecimalType, IntegralType)
# Preferred keys for partitioning a read, in priority order. Other exact numeric columns are used after these.
_PARTITION_KEYS = ("item_id", "item_key", "period_id", "store_id")
_MAX_PARTITION_KEYS = 4

# Per-code aggregates over the observations, and the condition under which a suffix may apply to one of them.
_OBSERVED_CODE_COLUMNS = (
    "signature AS seen_signature, code AS seen_code, MIN(code_group) AS least_group, MAX(code_group) AS greatest_group,"
    " MIN(period_id) AS first_period, MAX(period_id) AS last_period"
)
_SUFFIX_MAY_APPLY = "code_group BETWEEN least_group AND greatest_group AND valid_from <= last_period AND valid_to >= first_period"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for a database.

    Spark opens one connection per read task and closes it when the task ends, even if it fails.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch_size: int = 10_000
    rows_per_task: int = 500_000

    def table(self, name: str, slices: Sequence[str] = ()) -> DatabaseTable:
        """Return a reference to a table or view.

        Reads larger than ``rows_per_task`` are split into equi-depth partitions using histograms of the keys.
        To skip the histogram queries, pass ``slices``: SQL predicates such that every row matches exactly one.
        Each period is then partitioned by these predicates.
        """
        return DatabaseTable(self, name, tuple(slices))

    def read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table or aliased subquery, with one task for each of the ``predicates``."""
        properties = {
            "fetchsize": str(self.fetch_size),
            **self.properties,
            "pushDownPredicate": "false",
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


@dataclass(frozen=True)
class DatabaseTable:
    """A table in a :class:`Database` that can be used as a panel source."""

    database: Database
    name: str
    slices: tuple[str, ...] = ()
    link: tuple[str, str, str] | None = None

    def linked_to(self, table: str, join_key: str, filter_column: str) -> DatabaseTable:
        """Return a copy semi-joined on ``join_key`` to the ``table`` rows whose ``filter_column`` passes the filter."""
        return replace(self, link=(table, join_key, filter_column))

    def of_observed_codes(
        self,
        spark: SparkSession,
        columns: Sequence[str],
        observations: Iterable[tuple[DatabaseTable, StructType, ExtractFilter]],
    ) -> DatabaseTable:
        """Semi-join this description or suffix table to the filtered observation tables, inside the database.

        The query joins to one row per signature and code, because a database might execute a correlated subquery
        by scanning the observations once per description or suffix.
        """
        observations_sql = " UNION ALL ".join(
            table._select(
                spark,
                "signature, code, code_group, period_id",
                schema.names,
                extract_filter,
            )
            for table, schema, extract_filter in observations
        )
        join_condition = "signature = seen_signature AND code = seen_code"
        if "text_kind" in columns:
            join_condition += f" AND (text_kind = 'DESCRIPTION' OR {_SUFFIX_MAY_APPLY})"
        elif "description_suffix" in columns:
            join_condition += f" AND {_SUFFIX_MAY_APPLY}"
        return self._joined_to(
            f"SELECT {_OBSERVED_CODE_COLUMNS} FROM ({observations_sql}) wanted GROUP BY signature, code",
            join_condition,
        )

    def read(
        self, spark: SparkSession, schema: StructType, extract_filter: ExtractFilter
    ) -> DataFrame:
        """Read each row matching the filter exactly once, in partitions of bounded size.

        The result may include extra rows, which Spark filters out later: many databases ignore case or trailing
        spaces, and the key ranges for a very sparse selection also cover items between the selected ones.
        """
        if joined_table := self._with_link_as_join(spark, extract_filter):
            return joined_table.read(spark, schema, extract_filter)
        base_predicates = self._fetches(spark, schema.names, extract_filter)
        if self.slices:
            period_predicates = _build_period_predicates(schema.names, extract_filter)
            slice_predicates = [
                f"{period} AND ({predicate})"
                for period in period_predicates
                for predicate in self.slices
            ]
            predicates = [
                f"{base} AND {predicate}"
                for base in base_predicates
                for predicate in slice_predicates
            ]
        else:
            planner = PartitionPlanner(
                lambda query: self._ask(spark, query).collect(),
                self.name,
                self.database.rows_per_task,
            )
            partition_keys = _choose_partition_keys(
                self.database.read(spark, self.name).schema, schema.names
            )
            predicates = [
                predicate
                for base in base_predicates
                for predicate in planner.slices(base, partition_keys)
            ]
        df = self.database.read(spark, self.name, predicates or ["1 = 0"])
        declared_types = {column.name: column.dataType for column in schema}
        return df.selectExpr(
            *(
                _normalize_column_sql(
                    column.name,
                    column.dataType,
                    declared_types.get(column.name.lower()),
                )
                for column in df.schema
            )
        )

    def last_arrival(
        self, spark: SparkSession, schema: StructType, extract_filter: ExtractFilter
    ) -> DataFrame:
        """Return one row with the maximum ``loaded_at`` of the matching rows, computed in the database."""
        max_loaded_at_sql = self._select(
            spark, "MAX(loaded_at) AS loaded_at", schema.names, extract_filter
        )
        return self._ask(
            spark,
            f"SELECT MAX(loaded_at) AS loaded_at FROM ({max_loaded_at_sql}) arrivals",
        )

    def _joined_to(self, keys_sql: str, join_condition: str) -> DatabaseTable:
        """Return a copy restricted to rows with a match in ``keys_sql``, which must return distinct keys."""
        alias = self.name.split()[-1]
        join_sql = f"SELECT {alias}.* FROM ({keys_sql}) seen JOIN {self.name} ON {join_condition}"
        return replace(self, name=f"({join_sql}) {alias.rpartition('.')[2]}")

    def _with_link_as_join(
        self, spark: SparkSession, extract_filter: ExtractFilter
    ) -> DatabaseTable | None:
        """Rewrite the link as a join if it needs multiple subqueries, which a database might run once per row."""
        if not self.link:
            return None
        table, join_key, filter_column = self.link
        linked_table = self.database.table(table)
        if len(linked_table._conditions(spark, [filter_column], extract_filter)) == 1:
            return None
        filtered_sql = linked_table._select(
            spark, join_key, [filter_column], extract_filter
        )
        keys_sql = f"SELECT {join_key} AS seen_key FROM ({filtered_sql}) wanted GROUP BY {join_key}"
        return replace(self, link=None)._joined_to(keys_sql, f"{join_key} = seen_key")

    def _select(
        self,
        spark: SparkSession,
        select_list: str,
        columns: Sequence[str],
        extract_filter: ExtractFilter,
    ) -> str:
        """Build a query for ``select_list`` with one UNION ALL branch per filter predicate."""
        predicates = self._conditions(spark, columns, extract_filter)
        return " UNION ALL ".join(
            f"SELECT {select_list} FROM {self.name} WHERE {predicate}"
            for predicate in predicates
        )

    def _fetches(
        self, spark: SparkSession, columns: Sequence[str], extract_filter: ExtractFilter
    ) -> list[str]:
        """Build disjoint predicates for the filter, one per batch of item ranges that fits in a statement."""
        if not (extract_filter.items and "item_id" in columns):
            return self._conditions(spark, columns, extract_filter)
        other_predicates = self._conditions(
            spark, [column for column in columns if column != "item_id"], extract_filter
        )
        return [
            " AND ".join(terms)
            for terms in product(
                extract_filter.items.ranges.conditions("item_id"), other_predicates
            )
        ]

    def _conditions(
        self, spark: SparkSession, columns: Sequence[str], extract_filter: ExtractFilter
    ) -> list[str]:
        """Build disjoint predicates of bounded length that together cover all rows matching the filter."""
        predicate_groups = _build_pushdown_predicates(spark, columns, extract_filter)
        if self.link:
            table, join_key, filter_column = self.link
            for group in _build_pushdown_predicates(
                spark, [filter_column], extract_filter
            ):
                predicate_groups.append(
                    [
                        join_with_or(
                            [
                                f"{join_key} IN (SELECT {join_key} FROM {table} WHERE {predicate})"
                                for predicate in group
                            ]
                        )
                    ]
                )
        return [
            " AND ".join(terms) or "1 = 1" for terms in product(*predicate_groups)
        ] or ["1 = 0"]

    def _ask(self, spark: SparkSession, query: str) -> DataFrame:
        return self.database.read(spark, f"({query}) answer")


def _build_pushdown_predicates(
    spark: SparkSession, columns: Sequence[str], extract_filter: ExtractFilter
) -> list[list[str]]:
    """Return a group of disjoint predicates per filter on these columns. A matching row satisfies one in each group."""
    terms, range_groups = [], []
    if extract_filter.periods is not None and {"periodicity", "period_id"} & set(
        columns
    ):
        terms.append(
            join_with_or(
                [
                    extract_filter.period_condition(columns, *selection)
                    for selection in extract_filter.periods.items()
                ]
            )
        )
    # Databases may store timestamps at finer precision than Spark, so each bound uses the next microsecond.
    if extract_filter.loaded_after is not None and "loaded_at" in columns:
        terms.append(
            f"loaded_at >= {_jdbc_timestamp_literal(spark, extract_filter.loaded_after + 1)}"
        )
    if extract_filter.loaded_until is not None and "loaded_at" in columns:
        terms.append(
            f"(loaded_at < {_jdbc_timestamp_literal(spark, extract_filter.loaded_until + 1)} OR loaded_at IS NULL)"
        )
    if extract_filter.items and "item_id" in columns:
        range_groups.append(
            extract_filter.items.ranges.coarsened(RANGES_PER_STATEMENT).conditions(
                "item_id"
            )
        )
    if extract_filter.items and "item_key" in columns:
        terms.append(f"key_type = '{ITEM_KEY_TYPE}'")
        range_groups.append(
            extract_filter.items.ranges.coarsened(RANGES_PER_STATEMENT).text_conditions(
                "item_key"
            )
        )
    if (
        extract_filter.channels is not None
        and "channel" in columns
        and all(map(literal, extract_filter.channels))
    ):
        terms.append(
            join_with_or(
                [
                    f"channel = {literal(channel)}"
                    for channel in sorted(set(extract_filter.channels))
                ]
            )
        )
    if extract_filter.hierarchy_ids is not None and "hierarchy_id" in columns:
        terms.append(in_list_sql("hierarchy_id", extract_filter.hierarchy_ids))
    if extract_filter.node_ids is not None and "node_id" in columns:
        node_ranges = KeyRanges.of_spans(
            (int(node_id), int(node_id)) for node_id in extract_filter.node_ids
        )
        range_groups.append(node_ranges.conditions("node_id"))
    if extract_filter.attribute_ids is not None and "attribute_id" in columns:
        terms.append(in_list_sql("attribute_id", extract_filter.attribute_ids))
    if extract_filter.registered_codes_only and "code_key" in columns:
        terms.append(IS_REGISTERED_CODE)
    return [*([term] for term in terms), *range_groups]


def _build_period_predicates(
    columns: Sequence[str], extract_filter: ExtractFilter
) -> list[str]:
    if extract_filter.periods is None:
        return ["1 = 1"]
    predicates = (
        extract_filter.period_condition(columns, periodicity, [period_id])
        for periodicity, period_ids in extract_filter.periods.items()
        for period_id in period_ids
    )
    return list(dict.fromkeys(predicates))


def _jdbc_timestamp_literal(spark: SparkSession, microseconds: int) -> str:
    """Format a JDBC timestamp escape literal in the JVM time zone, which drivers also use to read stored values."""
    timestamp = spark.sparkContext._jvm.java.sql.Timestamp(
        microseconds // 1_000_000 * 1000
    )
    timestamp.setNanos(microseconds % 1_000_000 * 1000)
    return f"{{ts '{timestamp.toString()}'}}"


def _choose_partition_keys(
    source_schema: StructType, declared_columns: Sequence[str]
) -> list[str]:
    source_types = {column.name.lower(): column.dataType for column in source_schema}
    numeric_columns = (
        name
        for name in declared_columns
        if isinstance(source_types.get(name), _EXACT_NUMERIC_TYPES)
    )
    return list(
        dict.fromkeys(
            [*(key for key in _PARTITION_KEYS if key in source_types), *numeric_columns]
        )
    )[:_MAX_PARTITION_KEYS]


def _normalize_column_sql(
    name: str, source_type: DataType, declared_type: DataType | None
) -> str:
    """Build SQL that lowercases a column name and casts numerics to the declared type if no rounding is needed."""
    expr = f"`{name}`"
    if isinstance(source_type, _EXACT_NUMERIC_TYPES) and isinstance(
        declared_type, _EXACT_NUMERIC_TYPES
    ):
        if getattr(source_type, "scale", 0) <= getattr(declared_type, "scale", 0):
            expr = f"CAST({expr} AS {declared_type.simpleString()})"
    return f"{expr} AS `{name.lower()}`"
