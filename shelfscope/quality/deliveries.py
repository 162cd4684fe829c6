"""Completeness and consistency checks for store deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.operators.calendar import (
    in_listed_periods,
    adjacent_period_value,
    with_period_number,
)
from shelfscope.operators.measures import derive_measures
from shelfscope.operators.versions import (
    HAS_RECORD_KEY,
    RECORD_KEY,
    VERSION_COLUMNS,
    current_versions,
)
from shelfscope.pricing.deviations import flag_deviations
from shelfscope.sources.schemas import SCHEMAS
from shelfscope.vocabulary import (
    IS_AUDIT,
    IS_MONTHLY,
    IS_SCAN,
    IS_SCAN_OR_AUDIT,
    IS_WEEKLY,
    PERIOD_KEY,
    STORE_PERIOD_KEY,
)

# Scorecard column name -> SQL predicate. The predicates never evaluate to null.
_FAULT_CONDITIONS = {
    "uncoded": "item_id IS NULL",
    "unpriced": "(fact_price > 0) IS NOT TRUE",
    "edited": "(modified_flag <> 0) IS TRUE",
    "deviating": "deviates",
}


def store_quality_scorecard(
    records: DataFrame, price_benchmarks: DataFrame
) -> DataFrame:
    """Count each store's measured records by fault type and compute the fraction with no faults."""
    return (
        flag_deviations(records, price_benchmarks)
        .select(
            "periodicity", "store_id", "retailer", *named_exprs(**_FAULT_CONDITIONS)
        )
        .groupBy("periodicity", "store_id", "retailer")
        .agg(
            *named_exprs(
                records="count(*)",
                **{fault: f"count_if({fault})" for fault in _FAULT_CONDITIONS},
                clean_share=f"count_if(NOT ({' OR '.join(_FAULT_CONDITIONS)})) / count(*)",
            )
        )
    )


def missing_deliveries(observations: DataFrame, store_samples: DataFrame) -> DataFrame:
    """Find periods in which a sampled store delivered no rows, or less than half its median row count."""
    expected = (
        store_samples.filter(all_not_null_sql(*STORE_PERIOD_KEY))
        .select(*STORE_PERIOD_KEY)
        .distinct()
    )
    delivered = observations.groupBy(*STORE_PERIOD_KEY).agg(
        *named_exprs(row_count="count(*)")
    )
    return (
        expected.join(delivered, STORE_PERIOD_KEY, "left")
        .fillna(0, ["row_count"])
        .withColumn(
            "usual_rows",
            F.median("row_count").over(Window.partitionBy("periodicity", "store_id")),
        )
        .filter("row_count = 0 OR 2 * row_count < usual_rows")
        .withColumn("finding", F.expr("IF(row_count = 0, 'missing', 'short')"))
    )


def double_counted_value(
    reportable: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Find stores and periods whose reportable observations include duplicate or superseded records.

    ``reported_value`` sums every row and ``current_value`` only the latest version of each record;
    ``added_value`` is the difference. Rows without a code or code group are deduplicated on exact matches only.

    Most records have one version, so rows are range-partitioned by record key into ``num_partitions`` partitions
    before they are sorted. This splits a large store but keeps its records contiguous, so partial aggregation
    leaves little data for the second shuffle.
    """
    partitioned = (
        reportable.repartitionByRange(num_partitions, *RECORD_KEY)
        if num_partitions
        else reportable.repartitionByRange(*RECORD_KEY)
    )
    keyless_row_sql = f"IF({HAS_RECORD_KEY}, NULL, struct({', '.join(SCHEMAS['observations'].names)}))"
    latest_value_sql = f"max(struct({', '.join(VERSION_COLUMNS)}, value)).value"
    return (
        derive_measures(partitioned)
        .groupBy(*RECORD_KEY, *named_exprs(keyless_row=keyless_row_sql))
        .agg(
            *named_exprs(
                versions="count(*)", value="sum(value)", latest_value=latest_value_sql
            )
        )
        .groupBy(*STORE_PERIOD_KEY)
        .agg(
            *named_exprs(
                reported_rows="sum(versions)",
                reported_value="coalesce(sum(value), 0)",
                current_rows="count(*)",
                current_value="coalesce(sum(latest_value), 0)",
            )
        )
        .filter("reported_rows > current_rows")
        .withColumn("added_value", F.expr("reported_value - current_value"))
    )


def audit_stock_balance(observations: DataFrame, periods: DataFrame) -> DataFrame:
    """Find current audit records whose stock differs from the previous stock plus purchases minus sales."""
    stock_key = ["periodicity", "store_id", "code_group", "code"]
    audits = with_period_number(
        current_versions(observations.filter(IS_AUDIT)), periods
    ).withColumnsRenamed({"slot1": "stock", "slot2": "purchases", "slot4": "sales"})
    return (
        audits.withColumn(
            "opening_stock", adjacent_period_value("stock", stock_key, -1)
        )
        .select(
            *STORE_PERIOD_KEY,
            "code_group",
            "code",
            "item_id",
            "opening_stock",
            "purchases",
            "sales",
            "stock",
        )
        .withColumn("imbalance", F.expr("opening_stock + purchases - sales - stock"))
        .filter("imbalance <> 0")
    )


def weekly_monthly_reconciliation(
    observations: DataFrame, periods: DataFrame
) -> DataFrame:
    """Find months, stores and items whose current weekly and monthly scan values differ by more than 1%."""
    scans = current_versions(observations.filter(IS_SCAN)).filter("item_id IS NOT NULL")
    return (
        in_listed_periods(scans, _map_periods_to_months(periods), "month_id")
        .groupBy(*named_exprs(period_id="month_id"), "store_id", "item_id")
        .agg(
            *named_exprs(
                weekly_records=f"count_if({IS_WEEKLY})",
                monthly_records=f"count_if({IS_MONTHLY})",
                weekly_value=f"coalesce(sum(IF({IS_WEEKLY}, slot2, NULL)), 0)",
                monthly_value=f"coalesce(sum(IF({IS_MONTHLY}, slot2, NULL)), 0)",
            )
        )
        .filter(
            "100 * abs(weekly_value - monthly_value) > greatest(abs(weekly_value), abs(monthly_value))"
        )
    )


def _map_periods_to_months(periods: DataFrame) -> DataFrame:
    """Map each period to a ``month_id``. A week belongs to the month that contains its end date."""
    months = periods.filter(IS_MONTHLY)
    days = months.filter("start_date <= end_date").selectExpr(
        "period_id AS month_id", "explode(sequence(start_date, end_date)) AS end_date"
    )
    weeks = (
        periods.filter(IS_WEEKLY).join(days, "end_date").select(*PERIOD_KEY, "month_id")
    )
    return weeks.unionByName(months.selectExpr(*PERIOD_KEY, "period_id AS month_id"))
