"""Distribute pairwise comparisons across tasks for large regions that pivots cannot shrink, such as templated pages.

Each such region is hash-partitioned into strips, and each pair of strips forms a *tile*. Tiling runs in two passes.
The first shuffles only the sets' :mod:`~shelfscope.llm.sketches`, and each tile emits the ids of its sets that may
have a match, never the pairs themselves. The second tiles only those candidate sets, with their full shingles.

The functions take the region ``members`` and a table of the ``regions`` to tile, with the counts ``sets`` and
``core_sets`` and each region's ``load``. ``in_core`` is a SQL predicate for whether a member is in its region's core.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.regions import MAX_DEPTH, core_bit, select_probes, replica_bit
from shelfscope.llm.sketches import (
    ELEMENTS_PER_WORD,
    MAX_SKETCH_WORDS,
    compute_hamming_budgets,
    compute_candidate_mask,
    sketch_cells,
)
from shelfscope.llm.tasks import make_arrow_udf, unpack_arrays
from shelfscope.scaling.joins import look_up

# A tile with fewer pairs costs more to shuffle than to compare.
_MIN_TILE_PAIRS = 1 << 10
# Fixed weight per sketch, added to its word count. This limits a tile of sketches to a few seconds of comparisons.
_SKETCH_WEIGHT = 32


def find_candidate_members(
    members: DataFrame, regions: DataFrame, in_core: str, percent: int, task_weight: int
) -> DataFrame:
    """Return the ``region`` and ``set_id`` of members with a sketch close to another's, skipping pairs excluded by ``apart``.

    ``regions`` must also provide the mean number of ``shared`` shingles per set, which determines the sketch width.
    """
    num_words = F.expr(f"least(ceil(shared / {ELEMENTS_PER_WORD}), {MAX_SKETCH_WORDS})")
    regions = regions.withColumns(
        {"words": num_words, "load": F.col("sets") * (num_words + _SKETCH_WEIGHT)}
    )
    sketch_col = make_arrow_udf(members.sparkSession, sketch_cells, "binary")(
        "shingles", "words"
    )
    sketches_df = (
        look_up(members, _with_strip_counts(regions, task_weight), "region")
        .withColumns(
            {
                "origin": F.col("region"),
                "sketch": sketch_col,
                "sketched": F.expr("length(shingles) DIV 8"),
            }
        )
        .select(
            "region",
            "origin",
            "loose",
            "firm",
            "set_id",
            "apart",
            "n_shingles",
            "sketched",
            "sketch",
        )
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        set_sizes, sketched_counts, exclusion_masks = (
            tile[name].to_numpy() for name in ("n_shingles", "sketched", "apart")
        )
        sketch_bits = unpack_arrays(tile["sketch"], np.uint64)[0].reshape(len(tile), -1)
        is_candidate = compute_candidate_mask(
            sketch_bits,
            compute_hamming_budgets(set_sizes, sketched_counts, percent),
            exclusion_masks,
            select_probes(exclusion_masks),
        )
        return pa.table({"region": tile["origin"], "set_id": tile["set_id"]}).filter(
            is_candidate
        )

    return (
        _assign_tiles(sketches_df, in_core)
        .groupBy("region")
        .applyInArrow(filter_candidates, "region string, set_id long")
        .distinct()
    )


def tiled(
    members: DataFrame, regions: DataFrame, in_core: str, task_weight: int
) -> DataFrame:
    """Replicate each member to every tile it belongs to, replacing ``region`` with the tile id."""
    return _assign_tiles(
        look_up(members, _with_strip_counts(regions, task_weight), "region"), in_core
    ).select(*members.columns)


def _with_strip_counts(regions: DataFrame, task_weight: int) -> DataFrame:
    """Add each region's number of strips for its non-core sets (``loose``) and for its core sets (``firm``).

    Tiles are sized to spread the pairs of all regions evenly across tasks, or smaller if they would exceed ``task_weight``.
    """
    num_tasks = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_pairs = (
        regions.selectExpr(
            "sum(double(sets - core_sets) * (sets + core_sets) / 2)"
        ).first()[0]
        or 0
    )
    pairs_per_tile = max(math.ceil(total_pairs / num_tasks), _MIN_TILE_PAIRS)
    max_strip_size_expr = f"greatest({task_weight // 2}D * sets / load, 1)"
    return regions.withColumn(
        "loose",
        F.expr(
            f"ceil((sets - core_sets) / least(sqrt({pairs_per_tile}D), {max_strip_size_expr}))"
        ),
    ).withColumn(
        "firm",
        F.expr(
            f"ceil(core_sets / least({pairs_per_tile}D * loose / (sets - core_sets), {max_strip_size_expr}))"
        ),
    )


def _assign_tiles(members: DataFrame, in_core: str) -> DataFrame:
    """Pair each non-core strip with every strip. In off-diagonal tiles, set ``apart`` bits to exclude same-strip pairs."""
    strip_expr = f"IF({in_core}, loose + pmod(xxhash64(set_id), firm), pmod(xxhash64(set_id), loose))"
    side_bit_expr = f"CASE WHEN strip < other THEN {replica_bit(MAX_DEPTH)} WHEN strip > other THEN {core_bit(MAX_DEPTH)} ELSE 0 END"
    return (
        members.withColumn("strip", F.expr(strip_expr))
        .withColumn(
            "other",
            F.expr(f"explode(sequence(0, IF({in_core}, loose, loose + firm) - 1))"),
        )
        .withColumn(
            "region",
            F.expr(
                "concat_ws(':', region, least(strip, other), greatest(strip, other))"
            ),
        )
        .withColumn("apart", F.expr(f"apart | {side_bit_expr}"))
        .drop("loose", "firm", "strip", "other")
    )
