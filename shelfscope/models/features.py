"""Feature hashing for linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.functions.columns import named_exprs
from shelfscope.scaling.ranking import assign_member_positions
from shelfscope.workspace import materialize, release

_HASH_BUCKETS_PER_VALUE = 16


def build_feature_hasher(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> FeatureHasher:
    """Build a hasher that outputs ``features``, with enough buckets to make collisions in ``train_df`` rare."""
    dtypes = dict(train_df.dtypes)
    cardinality_exprs = (
        f"approx_count_distinct({name})" if dtypes[name] == "string" else "1"
        for name in feature_cols
    )
    (num_values,) = train_df.selectExpr(f"1 + {' + '.join(cardinality_exprs)}").first()
    num_buckets = 1 << (_HASH_BUCKETS_PER_VALUE * num_values).bit_length()
    return FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=num_buckets
    )


def drop_empty_buckets(hashed: DataFrame) -> DataFrame:
    """Remove the hash buckets that no row uses from ``features`` and materialize the result.

    Empty buckets don't affect a linear model, but every training iteration would send them all to the driver.
    """
    rows = materialize(hashed.withColumn("_row", F.monotonically_increasing_id()))
    other_cols = [name for name in rows.columns if name != "features"]
    entries = rows.withColumn("features", F.unwrap_udt("features")).selectExpr(
        *other_cols,
        "inline_outer(arrays_zip(features.indices, features.values)) AS (_slot, _amount)",
    )
    used_buckets = entries.select("_slot").dropna().distinct().hint("merge")
    positions = materialize(
        assign_member_positions(used_buckets, [], "_slot").selectExpr(
            "_slot", "int(position) AS _position"
        )
    )
    sorted_entries = "sort_array(collect_list(struct(_position, _amount)) FILTER (WHERE _slot IS NOT NULL))"
    # Spark SQL has no sparse vector constructor, but can parse one from its serialized form.
    vector_struct = f"struct(0 AS type, {positions.count()} AS size, entries._position AS indices, entries._amount AS values)"
    vector = F.from_json(
        F.expr(f"to_json(struct({vector_struct} AS features))"),
        StructType().add("features", VectorUDT()),
    )
    compacted = materialize(
        entries.join(positions, "_slot", "left")
        .groupBy(*other_cols)
        .agg(*named_exprs(entries=sorted_entries))
        .withColumn("features", vector["features"])
        .select(*hashed.columns)
    )
    release(rows, positions)
    return compacted
