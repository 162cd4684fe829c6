"""Classify retailer descriptions into product categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.text import strip_inner_vowels_sql, words
from shelfscope.operators.items import with_category
from shelfscope.operators.observations import DESCRIPTION_KEY, get_descriptions
from shelfscope.scaling.joins import look_up
from shelfscope.workspace import materialize

# Text features: words, plus their prefixes and vowel-stripped forms, which link abbreviations to full spellings.
_TEXT_FEATURES = f"""
    array_distinct(concat(
        words,
        transform(words, w -> concat(left(w, 4), '.')),
        transform(words, w -> concat({strip_inner_vowels_sql("w")}, '-'))))"""

# A feature only counts for modules with at least this share of its occurrences, which limits it to about ten modules.
_MIN_FEATURE_SHARE = 0.1


def count_code_matches(observations: DataFrame) -> DataFrame:
    """Count the ``records`` that match each signature and code to each item."""
    matched = observations.filter("item_id IS NOT NULL")
    return matched.groupBy(*DESCRIPTION_KEY, "item_id").agg(
        *named_exprs(records="count(*)")
    )


def label_descriptions(
    code_texts: DataFrame, match_counts: DataFrame, label_col: str
) -> DataFrame:
    """Return one row per distinct description, with a ``text_id``, its ``words`` and ``known_<label_col>``.

    The known label is the one with the most records; ties go to the smallest label. The result is
    materialized to keep the ids stable, so later steps can shuffle ids instead of the text.
    """
    descriptions = (
        get_descriptions(code_texts).filter("description IS NOT NULL").distinct()
    )
    return materialize(
        descriptions.join(match_counts, DESCRIPTION_KEY, "left")
        .groupBy("description", label_col)
        .agg(*named_exprs(records="sum(records)"))
        .groupBy("description")
        .agg(
            *named_exprs(
                leader=f"min(struct(-records, {label_col})) FILTER (WHERE records > 0)"
            )
        )
        .select(
            "description",
            F.expr(f"leader.{label_col} AS known_{label_col}"),
            *named_exprs(
                text_id="monotonically_increasing_id()", words=words("description")
            ),
        )
    )


def classify_descriptions(
    observations: DataFrame, products: DataFrame, code_texts: DataFrame
) -> DataFrame:
    """Return each description's ``known_module_id`` and the ``predicted_module_id`` based on its text alone.

    The model is a table of feature counts per module. A description with no informative feature
    falls back to the most common module. Scoring is leave-one-out: each description is excluded
    from the counts used to score it, which prevents label leakage.
    """
    match_counts = with_category(
        count_code_matches(observations), products, "module_id"
    )
    descriptions = label_descriptions(code_texts, match_counts, "module_id")
    predicted = F.coalesce("module_id", _leave_one_out_majority_module(descriptions))
    return descriptions.join(
        _predict_top_module(descriptions), "text_id", "left"
    ).select("description", "known_module_id", predicted.alias("predicted_module_id"))


def _predict_top_module(descriptions: DataFrame) -> DataFrame:
    """Return the highest-scoring ``module_id`` for each ``text_id``.

    A feature's score grows steeply with the module's share of it, so one discriminative word outweighs
    many ambiguous ones. Scores are summed as integers, which makes ties independent of row order.
    """
    features = descriptions.selectExpr(
        "text_id", "known_module_id", f"explode({_TEXT_FEATURES}) AS clue"
    )
    counts = (
        features.filter("known_module_id IS NOT NULL")
        .groupBy("clue", *named_exprs(module_id="known_module_id"))
        .agg(*named_exprs(in_module="count(*)"))
    )
    totals = counts.groupBy("clue").agg(*named_exprs(in_all="sum(in_module)"))
    model = counts.join(totals, "clue").filter(
        f"in_module >= {_MIN_FEATURE_SHARE} * (in_all - 1)"
    )
    share = "(in_module - int(known_module_id <=> module_id)) / (in_all - nvl2(known_module_id, 1, 0) + 0.5D)"
    return (
        look_up(features, model, "clue")
        .selectExpr("text_id", "module_id", f"{share} AS share")
        .filter(f"share >= {_MIN_FEATURE_SHARE}")
        .groupBy("text_id", "module_id")
        .agg(*named_exprs(evidence="sum(bigint(-1e9 * share * ln(1 - share)))"))
        .groupBy("text_id")
        .agg(*named_exprs(module_id="min(struct(-evidence, module_id)).module_id"))
    )


def _leave_one_out_majority_module(descriptions: DataFrame) -> Column:
    """Return the module with the most descriptions, excluding the current row; ties go to the smallest id.

    Excluding one description can only promote the runner-up, so only the top two modules are collected.
    """
    module_counts = (
        descriptions.filter("known_module_id IS NOT NULL")
        .groupBy("known_module_id")
        .count()
    )
    top_two = module_counts.orderBy(F.desc("count"), "known_module_id").take(2)

    def majority_module(held_out_id: int | None) -> Column:
        counts = {
            module_id: count - (module_id == held_out_id)
            for module_id, count in sorted(top_two)
        }
        return F.lit(
            max(filter(counts.get, counts), key=counts.get, default=None)
        ).cast("bigint")

    top_id = top_two[0].known_module_id if top_two else None
    return F.when(
        F.col("known_module_id") == top_id, majority_module(held_out_id=top_id)
    ).otherwise(majority_module(held_out_id=None))
