"""Substring deduplication by compacting the De Bruijn graph of the corpus.

A window of k words is an *edge* from the *node* of its first k - 1 words to that of its last k - 1, so a
document is a walk through the graph.

1. Drop edges that occur in only one document. This leaves short *walks*, and identical walks are
   deduplicated into one *route*, regardless of how many documents contain them.
2. Find the *junctions*: nodes that routes enter or leave in more than one way, where ending counts as one way.
3. Join the routes with the junctions to split them into nonbranching *paths*. Each repeated edge belongs to
   exactly one path, and a document that contains the edge contains the whole path.
4. Reconstruct each path's text from its source offsets. Paths are grouped by exact text, so no word is
   ever removed based on an edge hash alone.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.llm.frames import (
    TEXT_KEY_COLUMNS,
    settle,
    from_working_copy,
    to_working_copy,
)
from shelfscope.llm.spans import merge_span_lists, slices_outside_spans, clip_spans
from shelfscope.llm.tally import SHARD_BYTES, GlobalCounts, map_with_global_counts
from shelfscope.llm.tasks import (
    BLOCK_BYTES,
    make_arrow_udf,
    iter_utf8_bytes,
    find_run_bounds,
)
from shelfscope.llm.words import WHITESPACE_TABLE, TokenizedTexts, word_pieces
from shelfscope.scaling.joins import look_up
from shelfscope.workspace import release

WINDOW_WORDS = 13


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word in a ``window``-word sequence that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces). Words are
    split on ASCII whitespace and compared without normalization. Null text has no words. Repeats within a
    document, or across rows with the same id, are kept. Rows with a null id neither lose words nor cause removals.
    Texts larger than ``shard_bytes`` are searched in overlapping chunks across tasks, with the same result.
    Output columns overwrite existing columns of the same name. Empty input produces empty output.
    """
    working_df = to_working_copy(docs)
    spans = _find_duplicate_spans(working_df, window, shard_bytes)
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        _remove_word_spans,
        "n_words long, n_removed long, kept_text string",
    )
    result_df = working_df.join(spans, TEXT_KEY_COLUMNS, "left").withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    return from_working_copy(
        docs,
        result_df,
        n_words="cut.n_words",
        n_removed="cut.n_removed",
        kept_text="cut.kept_text",
    )


def find_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the paths that :func:`remove_repeated_passages` removes, with the location of each first occurrence.

    The words at zero-based offsets ``[start, stop)`` of ``doc_id`` match those of ``source_id`` beginning at
    ``source_start``. Consecutive paths overlap by one node.
    """
    return _find_duplicate_spans(to_working_copy(docs), window, shard_bytes).selectExpr(
        "doc_id", "inline(spans)"
    )


def _find_duplicate_spans(
    working_df: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return a ``spans`` array for each text that repeats paths from earlier documents."""
    if window < 2:
        raise ValueError("a window needs at least two words")
    raw_walks = map_with_global_counts(
        working_df.filter("doc_id IS NOT NULL"),
        partial(_ShardEdges, window=window),
        _find_repeated_walks,
        "doc_id long, text_key long, start long, words string",
        shard_bytes,
        cut=partial(word_pieces, overlap=window - 1),
    )
    walks = settle(raw_walks.withColumn("digest", F.expr("unhex(sha2(words, 256))")))
    routes = settle(
        walks.groupBy("digest")
        .agg(*named_exprs(origin="min(struct(doc_id, start))", words="first(words)"))
        .withColumn("route", F.monotonically_increasing_id())
    )
    paths = settle(_split_into_nonbranching_paths(routes, window))
    spans = settle(_find_later_occurrences(walks, paths))
    release(walks, routes, paths)
    return spans


class _ShardEdges:
    """Positions and hashes of all word windows (graph edges) in a shard's texts."""

    def __init__(self, texts: list[bytes], window: int) -> None:
        self.window = window
        self.words = TokenizedTexts(texts, WHITESPACE_TABLE)
        self.rows, self.first_words = self.words.windows(window)
        self.hashes = self.words.window_hashes(self.first_words, window)


def _find_repeated_walks(
    shard: pa.Table, edges: _ShardEdges, tally: GlobalCounts
) -> pa.Table:
    """Return the maximal runs of edges that also occur in other documents, with their text."""
    is_repeated = tally.counts[tally.ranks] > 1
    bounds = find_run_bounds(is_repeated, edges.rows)
    is_repeated_run = is_repeated[bounds[:-1]]
    first_edges = bounds[:-1][is_repeated_run]
    lengths = np.diff(bounds)[is_repeated_run] + edges.window - 1
    rows = edges.rows[first_edges]
    first_words = edges.first_words[first_edges]
    return (
        shard.select(TEXT_KEY_COLUMNS)
        .take(rows)
        .append_column(
            "start",
            pa.array(
                shard["start"].to_numpy()[rows] + first_words - edges.words.bounds[rows]
            ),
        )
        .append_column(
            "words", pa.array(map(edges.words.spell, first_words, lengths), pa.string())
        )
    )


def _split_into_nonbranching_paths(routes: DataFrame, window: int) -> DataFrame:
    """Split routes at junctions into paths, each with its word offset (``place``), ``length`` and ``words``."""
    tokens_col = F.split("words", " ")
    last_node = f"size(tokens) - {window - 1}"
    neighbour_hash = (
        f"xxhash64(get(tokens, place - 1), get(tokens, place + {window - 1}))"
    )
    node_cols = named_exprs(
        node=f"xxhash64(slice(tokens, place + 1, {window - 1}))",
        way=f"IF(place IN (0, {last_node}), 0, {neighbour_hash})",
    )
    nodes = (
        routes.withColumn("tokens", tokens_col)
        .withColumn("place", F.expr(f"explode(sequence(0, {last_node}))"))
        .select("route", "place", *node_cols)
    )
    junctions = (
        nodes.groupBy("node")
        .agg(F.expr("min(way) <> max(way) AS branches"))
        .filter("branches")
    )
    split_points = (
        look_up(nodes, junctions, "node", "left_semi")
        .groupBy("route")
        .agg(F.expr("collect_list(place) AS cuts"))
    )
    return (
        routes.join(split_points, "route", "left")
        .withColumn("tokens", tokens_col)
        .withColumn(
            "cuts",
            F.expr(
                f"sort_array(array_union(array(0, {last_node}), coalesce(cuts, array())))"
            ),
        )
        .selectExpr("*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (step, place)")
        .withColumn("length", F.expr(f"cuts[step + 1] - place + {window - 1}"))
        .selectExpr(
            "digest",
            "origin",
            "place",
            "length",
            "array_join(slice(tokens, place + 1, length), ' ') AS words",
        )
    )


def _find_later_occurrences(walks: DataFrame, paths: DataFrame) -> DataFrame:
    """Find each path's first occurrence and collect its spans in documents with a larger ``doc_id``."""
    sources = paths.groupBy("words").agg(
        F.expr("min(struct(origin.doc_id, origin.start + place AS start)) AS source")
    )
    paths_by_route = (
        look_up(paths, sources, "words")
        .groupBy("digest")
        .agg(F.expr("collect_list(struct(place, length, source)) AS paths"))
    )
    later_spans_expr = """transform(
        filter(paths, path -> path.source.doc_id < doc_id),
        path -> named_struct(
            'start', start + path.place, 'stop', start + path.place + path.length,
            'source_id', path.source.doc_id, 'source_start', path.source.start))"""
    return (
        look_up(walks.drop("words").distinct(), paths_by_route, "digest")
        .groupBy(*TEXT_KEY_COLUMNS)
        .agg(F.expr(f"flatten(collect_list({later_spans_expr})) AS spans"))
        .filter("size(spans) > 0")
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, merged_spans in zip(
        iter_utf8_bytes(texts), merge_span_lists(spans), strict=True
    ):
        n_words, kept_parts = 0, []
        for word_offset, chunk in word_pieces(text, BLOCK_BYTES):
            words = chunk.split()
            n_words += len(words)
            kept_parts += (
                b" ".join(part)
                for part in slices_outside_spans(
                    words, clip_spans(merged_spans, word_offset, n_words)
                )
                if part
            )
        results.append(
            (
                n_words,
                sum(stop - start for start, stop in merged_spans),
                b" ".join(kept_parts),
            )
        )
    return pa.array(
        results,
        pa.struct(
            {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
        ),
    )
