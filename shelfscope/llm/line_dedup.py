"""Line-level deduplication of boilerplate such as menus and footers, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import computed_once, named_exprs
from shelfscope.llm.frames import (
    TEXT_KEY_COLUMNS,
    settle,
    from_working_copy,
    to_working_copy,
)
from shelfscope.scaling.joins import look_up

WINDOW_LINES = 3

# Two independent 64-bit hashes identify a window.
_FINGERPRINT_COLUMNS = ["forward", "backward"]
_KEPT_LINES_EXPR = "transform(array_except(sequence(0, size(lines) - 1), covered), line -> lines[line])"
_KEPT_TEXT_EXPR = rf"IF(covered IS NULL, text, array_join({_KEPT_LINES_EXPR}, '\n'))"


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove every line in a sliding ``window`` of consecutive lines that duplicates an earlier window.

    Windows are ordered by ``doc_id``, then by line number. They overlap and are evaluated against the
    original input. Lines are split on line feeds and compared without normalization; a window that
    contains only blank lines is ignored.

    Adds ``n_lines``, ``n_removed`` and ``kept_text``. A null text has no lines and stays null. Duplicate rows get
    identical results. Rows with a null id are left unchanged and do not affect other rows. Texts are never
    truncated. Output columns overwrite existing columns of the same name, and empty input yields empty output.
    """
    return from_working_copy(
        docs,
        _with_duplicate_lines(to_working_copy(docs), window),
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_removed="bigint(coalesce(array_size(covered), 0))",
        kept_text=_KEPT_TEXT_EXPR,
    )


def deduplicate_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Replace each text with the output of :func:`remove_repeated_lines`, dropping documents that become blank."""
    deduped_df = _with_duplicate_lines(to_working_copy(docs), window).withColumn(
        "text", F.expr(_KEPT_TEXT_EXPR)
    )
    return from_working_copy(
        docs,
        computed_once(deduped_df, "text").filter(
            F.isnull("covered") | F.col("text").rlike(r"\S")
        ),
    )


def _with_duplicate_lines(working_df: DataFrame, window: int) -> DataFrame:
    """Add each text's ``lines`` and ``covered``, the indices of its duplicate lines (null if there are none)."""
    if window < 1:
        raise ValueError("a window needs at least one line")
    duplicates_df = settle(
        _find_duplicate_lines(
            _fingerprint_windows(working_df.filter("doc_id IS NOT NULL"), window),
            window,
        )
    )
    # The duplicates grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return working_df.join(
        duplicates_df.hint("shuffle_hash"), TEXT_KEY_COLUMNS, "left"
    ).withColumn("lines", F.split("text", "\n"))


def _fingerprint_windows(working_df: DataFrame, window: int) -> DataFrame:
    """Compute the fingerprint of the window that starts at each ``line``."""
    line_exprs = [f"get(lines, line + {offset})" for offset in range(window)]
    return (
        working_df.withColumn("lines", F.split("text", "\n"))
        .withColumn(
            "line",
            F.expr(
                f"explode(IF(size(lines) < {window}, NULL, sequence(0, size(lines) - {window})))"
            ),
        )
        .filter(
            " OR ".join(
                rf"btrim({line_expr}, ' \t\r') <> ''" for line_expr in line_exprs
            )
        )
        .select(
            *TEXT_KEY_COLUMNS,
            "line",
            *named_exprs(
                forward=f"xxhash64({', '.join(line_exprs)})",
                backward=f"xxhash64(1, {', '.join(line_exprs[::-1])})",
            ),
        )
    )


def _find_duplicate_lines(windows_df: DataFrame, window: int) -> DataFrame:
    """For each text that repeats an earlier window, collect the indices of the affected lines as ``covered``."""
    repeated_df = (
        windows_df.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(*named_exprs(earliest="min(struct(doc_id, line))", occurrences="count(*)"))
        .filter("occurrences > 1")
    )
    line_ranges_expr = (
        f"transform(collect_set(line), start -> sequence(start, start + {window - 1}))"
    )
    return (
        look_up(windows_df, repeated_df, _FINGERPRINT_COLUMNS)
        .filter("struct(doc_id, line) > earliest")
        .groupBy(*TEXT_KEY_COLUMNS)
        .agg(F.expr(f"array_distinct(flatten({line_ranges_expr})) AS covered"))
    )
