"""Random sampling and bootstrapping. Seeded hashes of the data keep retries and reruns deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, computed_once, named_exprs
from shelfscope.operators.items import with_category
from shelfscope.scaling.ranking import assign_member_positions, top_n_per_group
from shelfscope.vocabulary import STORE_PERIOD_KEY
from shelfscope.workspace import materialize, materialize_and_release

_MODULE_PERIOD_KEYS = ["period_id", "module_id"]


def draw_review_sample(prices: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a uniform random sample of ``size`` prices per period and channel, for manual review."""
    stratified = prices.selectExpr(
        "*", "struct(periodicity, period_id, channel) AS stratum"
    )
    random_key = F.expr(
        f"xxhash64({int(seed)}L, periodicity, period_id, store_id, item_id)"
    )
    sampled = top_n_per_group(
        stratified, ["stratum"], [random_key, "store_id", "item_id"], size, "draw"
    )
    stratum_sizes = stratified.groupBy("stratum").agg(
        *named_exprs(stratum_rows="count(*)")
    )
    return sampled.join(stratum_sizes, "stratum").select(
        *STORE_PERIOD_KEY, "item_id", "channel", "price", "stratum_rows"
    )


def bootstrap_expanded_value_intervals(
    expanded_records: DataFrame,
    products: DataFrame,
    replicates: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return the expanded value per module and period, with its bootstrap standard error and 95% confidence interval.

    ``expanded_records`` must have a single periodicity. Each replicate samples as many stores as the period
    has, with replacement. Records are pre-aggregated by store, so only the store totals are resampled.
    """
    store_totals = (
        with_category(
            expanded_records.filter(all_not_null_sql("period_id", "expanded_value")),
            products,
            "module_id",
        )
        .groupBy(*_MODULE_PERIOD_KEYS, "store_id")
        .agg(*named_exprs(cents="sum(rint(expanded_value * 100))"))
        .groupBy("period_id", "store_id")
        .agg(*named_exprs(modules="collect_list(struct(module_id, cents))"))
    )
    store_totals = materialize(store_totals)
    indexed_stores = materialize_and_release(
        store_totals, assign_member_positions(store_totals, ["period_id"], "store_id")
    )
    point_estimates = (
        indexed_stores.selectExpr(
            "period_id", "member_count AS panel_stores", "inline(modules)"
        )
        .groupBy(*_MODULE_PERIOD_KEYS, "panel_stores")
        .agg(*named_exprs(expanded_value="sum(cents) / 100"))
    )
    # A replicate that sampled none of a module's stores produces no sum, so pad with zeros.
    padded_sums = f"concat(coalesce(sums, array()), array_repeat(0D, {replicates}))"
    sum_squared_deviations = (
        "aggregate(sums, 0D, (total, x) -> total + pow(x - mean, 2))"
    )
    return (
        point_estimates.join(
            _compute_bootstrap_sums(indexed_stores, replicates, seed),
            _MODULE_PERIOD_KEYS,
            "left",
        )
        .withColumn(
            "sums", F.expr(f"sort_array(slice({padded_sums}, 1, {replicates}))")
        )
        .withColumn(
            "mean",
            F.expr(f"aggregate(sums, 0D, (total, x) -> total + x) / {replicates}"),
        )
        .transform(computed_once, "mean")
        .selectExpr(
            *point_estimates.columns,
            f"sqrt({sum_squared_deviations} / {replicates - 1}) AS standard_error",
            f"{_percentile_sql('sums', replicates, 0.025)} AS low_value",
            f"{_percentile_sql('sums', replicates, 0.975)} AS high_value",
        )
    )


def _compute_bootstrap_sums(
    indexed_stores: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Return the replicate ``sums`` per period and module. Each store row generates one draw per replicate.

    Rows fan out here, so the partition count is set explicitly; AQE would size partitions by their input.
    """
    num_partitions = int(
        indexed_stores.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["period_id", "position"]
    sampled_position = (
        f"pmod(xxhash64({int(seed)}L, period_id, position, replicate), member_count)"
    )
    draws = (
        indexed_stores.repartition(num_partitions, *join_keys)
        .selectExpr(
            *join_keys,
            "member_count",
            f"explode(sequence(1, {int(replicates)})) AS replicate",
        )
        .selectExpr("period_id", f"{sampled_position} AS position", "replicate")
    )
    return (
        draws.repartition(num_partitions, *join_keys)
        .join(indexed_stores, join_keys)
        .selectExpr("period_id", "replicate", "inline(modules)")
        .groupBy(*_MODULE_PERIOD_KEYS, "replicate")
        .agg(*named_exprs(value="sum(cents) / 100"))
        .groupBy(*_MODULE_PERIOD_KEYS)
        .agg(*named_exprs(sums="collect_list(value)"))
    )


def _percentile_sql(sorted_array: str, length: int, quantile: float) -> str:
    """Build SQL for a quantile of an ascending array, interpolating linearly between the two nearest elements."""
    index, fraction = divmod(quantile * (length - 1), 1)
    lower = f"{sorted_array}[{int(index)}]"
    upper = f"{sorted_array}[{int(index) + 1}]"
    return f"{lower} + {fraction}D * ({upper} - {lower})"
