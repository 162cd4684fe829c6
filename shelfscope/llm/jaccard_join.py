"""Exact similarity self-join of documents on their word shingles, in the Jaccard metric space.

Unrelated texts are all at distance 1 from each other and from any pivot, so pivots sampled from the whole
corpus would not partition it. The initial regions therefore come from prefix filtering: two matching sets must
share one of the rarest few shingles of each (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). These
regions are then split by pivots, as described in :mod:`shelfscope.llm.regions`: by Spark while they are too
large for one task, and within the task after that. A large region that pivots cannot shrink is compared in
:mod:`~shelfscope.llm.tiles`, skipping pairs that are already connected. No size caps apply, and no match is lost.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.llm.frames import (
    settle,
    replicate_rows,
    from_working_copy,
    to_working_copy,
)
from shelfscope.llm.regions import (
    MAX_DEPTH,
    NUM_PIVOTS,
    SHRINK_FACTOR,
    Region,
    Search,
    core_bit,
    replica_bit,
)
from shelfscope.llm.tally import (
    SHARD_BYTES,
    GlobalCounts,
    distinct_pairs,
    map_with_global_counts,
)
from shelfscope.llm.tasks import BLOCK_BYTES, batch_by_size
from shelfscope.llm.tiles import find_candidate_members, tiled
from shelfscope.llm.words import WHITESPACE_LOWER_TABLE, TokenizedTexts, word_pieces
from shelfscope.scaling.components import find_component_roots
from shelfscope.scaling.joins import look_up
from shelfscope.workspace import release

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 75
# Maximum total weight of the sets joined by one task. A set's weight is its shared shingle count plus a fixed overhead.
MAX_TASK_WEIGHT = 1 << 20

# Spark splits a region with more sets even if it would fit in one task, because comparing them can be quadratic.
_MAX_LEAF_SETS = NUM_PIVOTS**2
_SET_OVERHEAD_WEIGHT = 256
_WEIGHT_EXPR = f"length(shingles) DIV 8 + {_SET_OVERHEAD_WEIGHT}"
_SET_COLUMN_TYPES = {
    "doc_id": "long",
    "n_shingles": "long",
    "shingles": "binary",
    "weight": "long",
    "oddness": "double",
}
_MEMBER_COLUMNS = ["region", "set_id", *_SET_COLUMN_TYPES, "apart"]
_LINKABLE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "rarest": pa.list_(pa.int64()),
        "oddness": pa.float64(),
    }
)
_PROFILE_SCHEMA = (
    "doc_id long, repeats long, n_shingles long, "
    "linkable struct<digest binary, shingles binary, rarest array<long>, oddness double>"
)
_PAIR_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "partner": pa.int64(), "similarity": pa.float64()}
)


class _ProfiledCorpus(NamedTuple):
    """Document profiles, the distinct candidate sets, and edges from each document to the smallest id with the same set."""

    profiles: DataFrame
    sets: DataFrame
    copies: DataFrame


def similarity_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    task_weight: int = MAX_TASK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set holds the 64-bit hashes of its distinct ``shingle_words``-word shingles; a shorter text is
    a single shingle. Words are split on ASCII whitespace, with A-Z lowercased. Two documents match if their
    Jaccard similarity is at least ``percent`` percent. Null texts and texts without words match nothing. Rows with
    the same id are one node of the graph. A row with a null id matches nothing and has no component.
    Each text is processed in full by one task, which needs up to about forty times the text's size in memory.
    Other columns are ignored, and empty input returns no rows.
    """
    profiles, sets, duplicate_edges = _profile_corpus(
        docs, shingle_words, percent, shard_bytes
    )
    edges = _join_regions(
        _assign_initial_regions(sets, percent), Search(percent), task_weight
    )
    roots = find_component_roots(
        edges.unionByName(duplicate_edges), "doc_id", "partner"
    )
    release(sets, edges)
    expanded_rows = replicate_rows(profiles.drop("linkable"), "repeats")
    return expanded_rows.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr("doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    task_weight: int = MAX_TASK_WEIGHT,
) -> DataFrame:
    """Return the edges of :func:`similarity_groups`: a ``doc_id``, a smaller ``partner`` id and their ``similarity``.

    Documents with identical sets are paired only with the smallest id among them, at similarity 1, which represents
    them in all other pairs. Every match between different sets is listed once, so the result can be quadratic
    in the size of a near-duplicate cluster. If an id has several texts, the highest similarity is reported.
    """
    profiles, sets, duplicate_edges = _profile_corpus(
        docs, shingle_words, percent, shard_bytes
    )
    edges = _join_regions(
        _assign_initial_regions(sets, percent),
        Search(percent, every_link=True),
        task_weight,
    )
    pairs = settle(
        edges.unionByName(duplicate_edges.withColumn("similarity", F.lit(1.0)))
        .filter("doc_id <> partner")
        .groupBy(
            *named_exprs(
                doc_id="greatest(doc_id, partner)", partner="least(doc_id, partner)"
            )
        )
        .agg(F.max("similarity").alias("similarity"))
    )
    release(profiles, sets, edges)
    return pairs


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`similarity_groups`.

    Rows with a null id are kept. Rows with the same id and text are deduplicated.
    """
    duplicates = similarity_groups(docs, shingle_words, percent).filter(
        "component_id < doc_id"
    )
    retained_docs = to_working_copy(docs).join(duplicates, "doc_id", "left_anti")
    return from_working_copy(docs, retained_docs.dropDuplicates(["doc_id", "text"]))


def _profile_corpus(
    docs: DataFrame, shingle_words: int, percent: int, shard_bytes: int
) -> _ProfiledCorpus:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and percent must be from 1 to 100"
        )
    extract_shingles = partial(_ShardShingles, width=shingle_words)
    build_profiles = partial(_build_shard_profiles, percent=percent)
    profiles = settle(
        map_with_global_counts(
            to_working_copy(docs),
            extract_shingles,
            build_profiles,
            _PROFILE_SCHEMA,
            shard_bytes,
        )
    )

    candidates = profiles.filter(
        "doc_id IS NOT NULL AND linkable.digest IS NOT NULL"
    ).select("*", "linkable.*")
    set_aggs = [
        F.first(name).alias(name)
        for name in ("n_shingles", "shingles", "rarest", "oddness")
    ]
    distinct_sets = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *set_aggs
    )
    sets = settle(
        distinct_sets.select(
            "*",
            *named_exprs(set_id="monotonically_increasing_id()", weight=_WEIGHT_EXPR),
        )
    )
    duplicate_edges = look_up(
        candidates.select("digest", "doc_id"),
        sets.selectExpr("digest", "doc_id AS partner"),
        "digest",
    )
    return _ProfiledCorpus(profiles, sets, duplicate_edges.drop("digest"))


class _ShardShingles:
    """The row index and hash of every shingle in a shard. Texts are tokenized one block at a time."""

    def __init__(self, texts: list[bytes], width: int) -> None:
        split_text = partial(word_pieces, size=BLOCK_BYTES, overlap=width - 1)
        hashed_blocks = []
        chunks = (
            (row, *chunk)
            for row, text in enumerate(texts)
            for chunk in split_text(text)
        )
        for block in batch_by_size(chunks, size=lambda chunk: len(chunk[-1])):
            rows, starts, contents = zip(*block, strict=True)
            rows = np.array(rows, np.int32)
            is_first = np.equal(starts, 0)
            words = TokenizedTexts(contents, WHITESPACE_LOWER_TABLE)
            chunk_indices, window_starts = words.windows(width)
            hashed_blocks.append(
                (rows[chunk_indices], words.window_hashes(window_starts, width))
            )
            for num_words in range(1, width):
                chunk_indices = np.flatnonzero(is_first & (words.counts == num_words))
                hashed_blocks.append(
                    (
                        rows[chunk_indices],
                        words.window_hashes(words.bounds[chunk_indices], num_words),
                    )
                )
        self.rows, self.hashes = map(np.concatenate, zip(*hashed_blocks, strict=True))


def _build_shard_profiles(
    shard: pa.Table, shingles: _ShardShingles, tally: GlobalCounts, percent: int
) -> pa.Table:
    """Compute each text's set size and, if enough of its shingles occur elsewhere for a match, its join inputs.

    These are a digest of the set, its shared shingles, its prefix (``rarest``), which any matching set must overlap,
    and its mean inverse shingle frequency (``oddness``), which is lowest for the original among near-duplicates.
    """
    rows, ranks = distinct_pairs(shingles.rows, tally.ranks)
    offsets = np.searchsorted(rows, np.arange(len(shard) + 1))
    sizes = np.diff(offsets)
    overlap_slack = (
        np.bincount(rows[tally.counts[ranks] > 1], minlength=len(shard))
        + (-percent * sizes) // 100
    )

    join_inputs = [None] * len(shard)
    for row in np.flatnonzero((overlap_slack >= 0) & (sizes > 0)):
        row_ranks = ranks[offsets[row] : offsets[row + 1]]
        hashes = tally.distinct[row_ranks]
        counts = tally.counts[row_ranks]
        shared_hashes = hashes[
            np.argsort(counts, kind="stable")[np.count_nonzero(counts == 1) :]
        ]
        prefix = shared_hashes[: overlap_slack[row] + 1].view(np.int64)
        join_inputs[row] = (
            hashlib.sha256(hashes).digest(),
            shared_hashes.tobytes(),
            prefix,
            np.mean(1 / counts),
        )
    return (
        shard.select(["doc_id", "repeats"])
        .append_column("n_shingles", pa.array(sizes))
        .append_column("linkable", pa.array(join_inputs, _LINKABLE_TYPE))
    )


def _assign_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's candidate groups (``circles``): sets sharing a prefix shingle, keyed by their smallest ``set_id``.

    Two sets can overlap only in their rarest common shingle and those after it. This positional filter bounds the
    size of a match (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), so a set
    is excluded from groups where every member is too large for it, or it is too large for every member.
    """
    max_partner_size_expr = f"(100 + {percent}) * (weight - {_SET_OVERHEAD_WEIGHT} - place) DIV {percent} - n_shingles"
    prefix_shingles = sets.selectExpr(
        "*", "posexplode(rarest) AS (place, shingle)"
    ).select(
        "set_id",
        "shingle",
        "n_shingles",
        *named_exprs(largest_partner=max_partner_size_expr),
    )
    group_aggs = named_exprs(
        circle="min(set_id)",
        sets="count(*)",
        smallest="min(n_shingles)",
        largest="max(largest_partner)",
    )
    return (
        look_up(
            prefix_shingles,
            prefix_shingles.groupBy("shingle").agg(*group_aggs).filter("sets > 1"),
            "shingle",
        )
        .filter("smallest <= largest_partner AND n_shingles <= largest")
        .groupBy("set_id")
        .agg(F.expr("collect_set(circle) AS circles"))
    )


def _assign_initial_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets that share a candidate group to a common region.

    Near-duplicates share many small groups, so each group is mapped to the smallest group id of any of its members,
    which leaves most sets in a single region.
    """
    candidate_groups = settle(_assign_candidate_groups(sets, percent))
    memberships = candidate_groups.withColumn(
        "first_circle", F.array_min("circles")
    ).withColumn("circle", F.explode("circles"))
    group_to_region = memberships.groupBy("circle").agg(
        F.expr("string(min(first_circle)) AS region")
    )
    regions = (
        look_up(memberships, group_to_region, "circle")
        .select("set_id", "region")
        .distinct()
    )
    members = settle(
        sets.join(regions, "set_id")
        .withColumn("apart", F.expr("0L"))
        .select(*_MEMBER_COLUMNS)
    )
    release(candidate_groups)
    return members


def _join_regions(members: DataFrame, search: Search, task_weight: int) -> DataFrame:
    """Self-join each region and return the ``doc_id`` to ``partner`` edges requested by ``search``."""
    temp_tables, leaves, edge_dfs = [members], [], []
    members = members.withColumn("parent_load", F.lit(None).cast("long"))
    for depth in range(MAX_DEPTH + 1):
        in_core_expr = f"(apart & {core_bit(depth - 1) if depth else 0}) <> 0"
        regions = settle(_plan_regions(members, in_core_expr, depth, task_weight))
        temp_tables.append(regions)
        plans = {
            "join",
            *(row.plan for row in regions.select("plan").distinct().collect()),
        }
        regions_by_plan = {
            plan: regions.filter(F.col("plan") == plan) for plan in plans
        }
        leaves.append(
            look_up(members, regions_by_plan["join"], "region").select(
                *_MEMBER_COLUMNS, F.lit(depth).alias("depth")
            )
        )
        if "tile" in regions_by_plan:
            tiles, *tile_temp_tables = _tiles(
                members, regions_by_plan["tile"], in_core_expr, search, task_weight
            )
            leaves.append(tiles)
            temp_tables += tile_temp_tables
        if "divide" not in regions_by_plan:
            break
        members = settle(
            _divide(
                look_up(members, regions_by_plan["divide"], "region"),
                depth,
                search,
                task_weight,
            )
        )
        temp_tables.append(members)
        if not search.every_link:
            edge_dfs.append(members.select("doc_id", "partner").dropna())

    join_leaves = _find_leaf_pairs if search.every_link else _connect_leaf_regions
    edge_dfs.append(join_leaves(reduce(DataFrame.unionByName, leaves), search))
    edges = settle(reduce(DataFrame.unionByName, edge_dfs))
    release(*temp_tables)
    return edges


def _plan_regions(
    members: DataFrame, in_core_expr: str, depth: int, task_weight: int
) -> DataFrame:
    """Return the regions that still have pairs to compare, with their size statistics and processing ``plan``."""
    can_shrink = f"{depth} < {MAX_DEPTH} AND coalesce(sum(weight) <= {SHRINK_FACTOR} * max(parent_load), true)"
    is_small = f"sum(weight) <= {task_weight} AND count(*) <= {_MAX_LEAF_SETS}"
    region_aggs = named_exprs(
        load="sum(weight)",
        sets="count(*)",
        core_sets=f"count_if({in_core_expr})",
        shared=f"avg(weight - {_SET_OVERHEAD_WEIGHT})",
        has_pairs="count(*) > 1 AND bit_and(apart) = 0",
        plan=f"CASE WHEN {is_small} THEN 'join' WHEN {can_shrink} THEN 'divide' ELSE 'tile' END",
    )
    return members.groupBy("region").agg(*region_aggs).filter("has_pairs")


def _divide(
    members: DataFrame, depth: int, search: Search, task_weight: int
) -> DataFrame:
    """Split regions that are too large for one task. A region's pivots are replicated to each of its chunks."""
    members = members.select(
        *_MEMBER_COLUMNS, "load", F.expr(f"ceil(load / {task_weight}) AS chunks")
    )
    pivots = (
        members.groupBy(
            "region", F.expr(f"pmod(xxhash64(set_id, region), {NUM_PIVOTS}) AS pivot")
        )
        .agg(
            F.min_by(
                F.struct(*_MEMBER_COLUMNS[1:], "load", "chunks"),
                F.struct("oddness", "set_id"),
            ).alias("best")
        )
        .selectExpr(
            "region",
            "pivot",
            "best.*",
            "explode(sequence(0, best.chunks - 1)) AS chunk",
        )
    )
    chunked_members = members.selectExpr(
        "*", "pmod(xxhash64(set_id), chunks) AS chunk", "bigint(NULL) AS pivot"
    )
    passthrough_columns = {
        "region": "string",
        "set_id": "long",
        **_SET_COLUMN_TYPES,
        "load": "long",
    }

    def split_chunk(chunk: pa.Table) -> pa.Table:
        pivot_rows = chunk.filter(chunk["pivot"].is_valid()).sort_by("pivot")
        member_rows = chunk.filter(chunk["pivot"].is_null())
        rows = pa.concat_tables(
            [
                pivot_rows,
                member_rows.filter(
                    ~np.isin(member_rows["set_id"], pivot_rows["set_id"])
                ),
            ]
        )
        region = Region.of(rows, search)
        division = region.divide(np.arange(len(pivot_rows)), depth)
        return (
            rows.select(list(passthrough_columns))
            .take(division.members)
            .append_column("apart", pa.array(division.apart))
            .append_column("cell", pa.array(division.cells))
            .append_column(
                "partner",
                pa.array(region.doc_ids[division.partners], mask=division.partners < 0),
            )
            .filter(np.isin(rows["set_id"], member_rows["set_id"])[division.members])
        )

    schema = (
        ", ".join(map(" ".join, passthrough_columns.items()))
        + ", apart long, cell long, partner long"
    )
    cells = (
        chunked_members.unionByName(pivots)
        .groupBy("region", "chunk")
        .applyInArrow(split_chunk, schema)
    )
    cells = cells.withColumn("region", F.concat_ws("/", "region", "cell"))
    return cells.selectExpr(*_MEMBER_COLUMNS, "partner", "load AS parent_load")


def _tiles(
    members: DataFrame,
    regions: DataFrame,
    in_core_expr: str,
    search: Search,
    task_weight: int,
) -> list[DataFrame]:
    """Return the leaf tiles for comparing ``regions`` directly, followed by the materialized tables they depend on."""
    candidate_keys = find_candidate_members(
        members, regions, in_core_expr, search.percent, task_weight
    )
    candidates = settle(members.join(candidate_keys, ["region", "set_id"], "left_semi"))
    regions = settle(_plan_regions(candidates, in_core_expr, MAX_DEPTH, task_weight))
    return [
        tiled(candidates, regions, in_core_expr, task_weight).select(
            *_MEMBER_COLUMNS, F.lit(MAX_DEPTH).alias("depth")
        ),
        candidates,
        regions,
    ]


def _connect_leaf_regions(leaves: DataFrame, search: Search) -> DataFrame:
    """Self-join each region within a task and link each set to the first document in its connected component."""

    def join_leaf(leaf: pa.Table) -> pa.Table:
        region = Region.of(leaf.sort_by("oddness"), search)
        partners = region.components(leaf["depth"][0].as_py())
        is_linked = partners != region.doc_ids
        return pa.table(
            {"doc_id": region.doc_ids[is_linked], "partner": partners[is_linked]}
        )

    return leaves.groupBy("region").applyInArrow(join_leaf, "doc_id long, partner long")


def _find_leaf_pairs(leaves: DataFrame, search: Search) -> DataFrame:
    """Self-join each region within a task and emit every matching pair at least once, in either direction."""

    def join_leaf(leaf: pa.Table) -> pa.Table:
        matches = Region.of(leaf.sort_by("oddness"), search).matches(
            leaf["depth"][0].as_py()
        )
        batch_columns = (
            [np.full(len(partners), doc_id), partners, similarities]
            for doc_id, partners, similarities in matches
        )
        return pa.Table.from_batches(
            [
                pa.record_batch(columns, schema=_PAIR_SCHEMA)
                for columns in batch_columns
            ],
            _PAIR_SCHEMA,
        )

    return leaves.groupBy("region").applyInArrow(
        join_leaf, "doc_id long, partner long, similarity double"
    )
