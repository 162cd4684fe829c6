"""Fuzzy matching of retailer descriptions to catalogue items.

1. Normalization: each word of a description is resolved to the catalogue word that it abbreviates or misspells.
2. Blocking: descriptions and items are joined on hashes of word sets, a few per word. Each blocking key yields the
   item with the lowest name weight. These pairs are scored on their full texts, and the best is the seed match.
3. Candidate search: only some subsets of a description's words have enough weight to reach the seed's score. A
   prefix index gives the best item for each such subset, once for all descriptions that share it. These candidates
   are scored too, so the proposed item is the best match in the whole catalogue.

An item's words come from its name and its attributes, so items with the same name are distinguished by brand or pack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import computed_once, named_exprs
from shelfscope.functions.text import strip_inner_vowels_sql, words
from shelfscope.models.descriptions import count_code_matches, label_descriptions
from shelfscope.scaling.joins import look_up
from shelfscope.session import map_concurrently
from shelfscope.workspace import materialize, release

_ATTRIBUTE_TEXT = "concat_ws(' ', item_attributes.attribute_value)"
_NAME_TEXT = f"coalesce(item_name, concat_ws(' ', module_name, {_ATTRIBUTE_TEXT}))"

# Blocking keys are also built from stems of this length, since a truncated word may match several full words.
_STEM_LENGTH = 6

# Minimum length for a prefix to match a word.
_MIN_PREFIX_LENGTH = 3

# Scores are rounded and their bounds are summed in a different order; this keeps tied items from being pruned.
_FLOAT_TOLERANCE = 1e-9

# Weight of description coverage in the score. The remainder goes to coverage of the item's name.
_TEXT_COVERAGE_WEIGHT = 0.75
_NAME_COVERAGE = "coalesce(try_divide(sums.mentioned, name_weight), 0)"

# Each word form that a candidate may lack doubles a text's subsets. Above this limit, candidates are searched per form.
_MAX_OPTIONAL_FORMS = 10

# 64-bit columns holding a Bloom filter of an item's keys, to prune most items that lack a form without reading them.
_BLOOM_FILTER_COLUMNS = [f"sieve_{i}" for i in range(6)]


def match_descriptions_to_items(
    observations: DataFrame, products: DataFrame, code_texts: DataFrame
) -> DataFrame:
    """Return each description's ``known_item_id``, and a ``proposed_item_id`` and ``similarity`` from text alone."""
    descriptions = label_descriptions(
        code_texts, count_code_matches(observations), "item_id"
    )
    proposals = propose_items(descriptions.select("text_id", "words"), products)
    return descriptions.join(proposals, "text_id", "left").select(
        "description", "known_item_id", "proposed_item_id", "similarity"
    )


def propose_items(texts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the best item and its similarity (at most 1) for each ``text_id`` whose ``words`` resemble an item's."""
    item_words = products.select(
        "item_id", *named_exprs(name=words(_NAME_TEXT), other=words(_ATTRIBUTE_TEXT))
    ).selectExpr(
        "item_id",
        """inline(transform(name, word -> struct(word AS word, true AS in_name))
                  || transform(array_except(other, name), word -> struct(word AS word, false AS in_name)))""",
    )
    vocabulary = materialize(
        item_words.groupBy("word").agg(
            *named_exprs(weight=f"ln(1 + {products.count()} / count(*))")
        )
    )
    tokens = texts.selectExpr("text_id", "explode(words) AS written")
    resolved_tokens = look_up(
        tokens, _resolve_vocabulary_words(tokens, vocabulary), "written"
    ).withColumn("form", F.expr("IF(startswith(word, written), written, word)"))
    # Items with identical terms are indistinguishable, so deduplicate them and keep the smallest id.
    distinct_items = (
        _collect_terms(look_up(item_words, vocabulary, "word"), "item_id", "in_name")
        .groupBy("terms")
        .agg(*named_exprs(item_id="min(item_id)"))
        .filter("item_id IS NOT NULL")
        .withColumn(
            "name_weight",
            F.expr(_total_weight_sql("filter(terms, term -> term.in_name)")),
        )
    )
    items, text_terms = map_concurrently(
        texts.sparkSession,
        materialize,
        [distinct_items, _collect_terms(resolved_tokens, "text_id", "form")],
    )
    release(vocabulary)
    seed_matches = materialize(
        _select_best_match(
            _scored(_generate_seed_pairs(text_terms, items), text_terms, items)
        )
    )
    candidates = _scored(
        _generate_candidate_pairs(seed_matches, text_terms, items), text_terms, items
    )
    return _select_best_match(seed_matches.unionByName(candidates)).withColumnRenamed(
        "item_id", "proposed_item_id"
    )


def _scored(pairs: DataFrame, read: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the ``similarity`` of each ``text_id`` and ``item_id`` pair. ``read`` holds each text's ``terms``."""
    return (
        pairs.join(read.withColumnRenamed("terms", "said"), "text_id")
        .join(items, "item_id")
        .selectExpr("text_id", "item_id", f"{_similarity_sql()} AS similarity")
    )


def _select_best_match(scored_pairs: DataFrame) -> DataFrame:
    """Return the most similar item for each text; ties go to the smallest id."""
    aggregations = named_exprs(
        item_id="min(struct(-similarity, item_id)).item_id",
        similarity="max(similarity)",
    )
    return scored_pairs.groupBy("text_id").agg(*aggregations)


def _resolve_vocabulary_words(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each ``written`` token to the closest catalogue ``word``; ties go to the most common word.

    A token may be an exact match, a prefix, a word without its vowels, or a word with one typo. These
    variants are hashed immediately, so a word of any length produces only a few bytes per letter.
    """
    variants_sql = f"""
        concat(
            array({_word_form_sql("word", 0)}),
            transform(sequence(3, greatest(3, length(word))), n -> {_word_form_sql("left(word, n)", 1)}),
            array({_word_form_sql(strip_inner_vowels_sql("word"), 2)}),
            {_deletion_variants_sql("word")})"""
    forms = (
        vocabulary.selectExpr(
            "xxhash64(word) AS word_key", "weight", f"inline({variants_sql})"
        )
        .groupBy("form")
        .agg(*named_exprs(best="min(struct(distance, weight, word_key))"))
    )
    distinct_tokens = (
        tokens.select("written")
        .distinct()
        .withColumn("written_key", F.xxhash64("written"))
    )
    return (
        distinct_tokens.selectExpr(
            "written_key",
            f"inline(concat(array({_word_form_sql('written', 0)}), {_deletion_variants_sql('written')}))",
        )
        .join(forms, "form")
        .groupBy("written_key")
        .agg(
            *named_exprs(
                word_key="min(struct(distance + best.distance, best.weight, best.word_key)).word_key"
            )
        )
        .transform(
            look_up, vocabulary.withColumn("word_key", F.xxhash64("word")), "word_key"
        )
        .join(distinct_tokens, "written_key")
        .select("written", "word", "weight")
    )


def _word_form_sql(text: str, distance: int) -> str:
    return f"struct(xxhash64({text}) AS form, {distance} AS distance)"


def _deletion_variants_sql(word: str) -> str:
    """Build SQL for the single-letter deletions of a word of five or more letters. Words one typo apart share a form."""
    deletion = _word_form_sql(f"concat(left({word}, n - 1), substr({word}, n + 1))", 3)
    all_deletions = f"transform(sequence(1, length({word})), n -> {deletion})"
    return rf"IF({word} RLIKE r'^\p{{L}}{{5,}}$', {all_deletions}, array())"


def _collect_terms(weighted_words: DataFrame, id_col: str, extra_col: str) -> DataFrame:
    """Collect the words of each ``id_col`` value into a ``terms`` array, rarest first."""
    terms = f"sort_array(collect_list(struct(weight, word, {extra_col})), false)"
    return weighted_words.groupBy(id_col).agg(*named_exprs(terms=terms))


def _generate_seed_pairs(read: DataFrame, items: DataFrame) -> DataFrame:
    """Generate a few ``text_id`` and ``item_id`` pairs per word. Higher-scoring seeds prune more candidates."""
    name_and_all_terms = (
        "array_distinct(array(filter(terms, term -> term.in_name), terms))"
    )
    index = with_blocking_keys(
        items.withColumn("terms", F.expr(f"explode({name_and_all_terms})"))
    )
    best_item_per_key = index.groupBy("key").agg(
        *named_exprs(item_id="min(struct(name_weight, item_id)).item_id")
    )
    return (
        look_up(with_blocking_keys(read), best_item_per_key, "key")
        .select("text_id", "item_id")
        .distinct()
    )


def _generate_candidate_pairs(
    seed_matches: DataFrame, read: DataFrame, items: DataFrame
) -> DataFrame:
    """Generate ``text_id`` and ``item_id`` pairs that include each text's best item, unless it is the seed match."""
    index = _build_prefix_index(items)
    key_stats = {
        "uses": "count(*)",
        "heaviest": "max(weight_in_name)",
        "lightest_name": "min(name_weight)",
        "heaviest_name": "max(name_weight)",
        "most_words": "max(word_count)",
    }
    form_shares = (
        read.selectExpr(
            "text_id", f"{_total_weight_sql('terms')} AS text_weight", "inline(terms)"
        )
        .groupBy("text_id", "form")
        .agg(*named_exprs(share="sum(weight / text_weight)", key="xxhash64(form)"))
    )
    rarest_first = """
        sort_array(collect_list(struct(uses, key, form, share, heaviest, lightest_name, heaviest_name, most_words)))"""
    thresholds = seed_matches.selectExpr(
        "text_id", "item_id AS guess", f"similarity - {_FLOAT_TOLERANCE} AS goal"
    )
    # `slack` is the share of a text that an item can leave unmatched and still reach the score threshold (`goal`).
    texts = materialize(
        look_up(
            form_shares,
            index.groupBy("key").agg(*named_exprs(**key_stats)).hint("merge"),
            "key",
        )
        .groupBy("text_id")
        .agg(*named_exprs(forms=rarest_first, explainable="sum(share)"))
        .join(thresholds, "text_id")
        .withColumn(
            "slack",
            F.expr(
                f"({_weighted_score_sql('explainable', '1')} - goal) / {_TEXT_COVERAGE_WEIGHT}"
            ),
        )
    )
    has_few_subsets = F.expr(
        f"size(filter(forms, f -> f.share <= slack)) <= {_MAX_OPTIONAL_FORMS}"
    )
    by_subset = _find_candidates_by_subset(texts.filter(has_few_subsets), index, items)
    by_form = _find_candidates_by_form(texts.filter(~has_few_subsets), index)
    return (
        by_subset.unionByName(by_form)
        .filter("item_id <> guess")
        .select("text_id", "item_id")
        .distinct()
    )


def _build_prefix_index(items: DataFrame) -> DataFrame:
    """Build an inverted index with one row per item, word and prefix. ``key`` is the hash of the prefix."""
    prefixes = f"""
        transform(sequence(least({_MIN_PREFIX_LENGTH}, length(t.word)), length(t.word)),
                  n -> struct(xxhash64(left(t.word, n)) AS key, IF(t.in_name, t.weight, 0D) AS weight_in_name))"""
    return (
        items.withColumn(
            "entries", F.expr(f"flatten(transform(terms, t -> {prefixes}))")
        )
        .select(
            "item_id",
            "name_weight",
            "entries",
            *named_exprs(
                word_count="size(terms)", **_bloom_filter_exprs("entries.key")
            ),
        )
        .selectExpr("* EXCEPT (entries)", "inline_outer(entries)")
    )


def _bloom_filter_exprs(keys: str, prefix: str = "") -> dict[str, str]:
    """Build Bloom filter expressions. Each key sets one bit per column, so a superset has all the bits of its subsets."""
    return {
        prefix
        + name: f"aggregate({keys}, 0L, (bits, k) -> bits | shiftleft(1L, int(shiftright(k, {6 * n}) & 63)))"
        for n, name in enumerate(_BLOOM_FILTER_COLUMNS)
    }


def _find_candidates_by_subset(
    texts: DataFrame, index: DataFrame, items: DataFrame
) -> DataFrame:
    """For each subset of a text's forms that could reach its threshold, find the best item that matches all of them.

    Items that match the same forms have equal coverage of any text, and differ only in how much of their name those
    forms cover. Each subset is therefore looked up once, by its rarest form, however many texts share it.
    """
    text_subsets = materialize(_generate_viable_subsets(texts))
    size_buckets = f"explode(sequence({_size_bucket_sql('lightest_name')}, {_size_bucket_sql('heaviest_name')}))"
    subsets = (
        text_subsets.groupBy("shared")
        .agg(
            *named_exprs(
                lightest_name="min(lightest_name)", heaviest_name="max(heaviest_name)"
            )
        )
        .withColumn("keys", F.expr("transform(shared, form -> xxhash64(form))"))
        .select("*", *named_exprs(**_bloom_filter_exprs("keys", "wanted_")))
        .select("*", *named_exprs(key="keys[0]", band=size_buckets))
    )
    passes_bloom_filter = " AND ".join(
        f"({name} & wanted_{name}) = wanted_{name}" for name in _BLOOM_FILTER_COLUMNS
    )
    name_coverage = _term_overlap_sql(
        f"IF(sums.explained = size(said), round({_NAME_COVERAGE}, 12), NULL)"
    )
    best_items = (
        subsets.join(
            index.withColumn("band", F.expr(_size_bucket_sql("name_weight"))).hint(
                "merge"
            ),
            ["key", "band"],
        )
        .filter(f"name_weight <= heaviest_name AND {passes_bloom_filter}")
        .select("shared", "item_id")
        .join(items.hint("merge"), "item_id")
        .withColumn(
            "said",
            F.expr("transform(shared, form -> struct(form AS form, 1D AS weight))"),
        )
        .selectExpr("shared", "item_id", f"{name_coverage} AS fit")
        .transform(computed_once, "fit")
        .filter("fit IS NOT NULL")
        .groupBy("shared")
        .agg(*named_exprs(item_id="min(struct(-fit, item_id)).item_id"))
    )
    return look_up(text_subsets, best_items.hint("merge"), "shared").select(
        "text_id", "guess", "item_id"
    )


def _generate_viable_subsets(texts: DataFrame) -> DataFrame:
    """Enumerate the form subsets (``shared``) a text may share with a candidate, with bounds on its name weight."""
    subsets = """
        aggregate(forms, array(struct(0D AS lost, slice(forms, 1, 0) AS kept)), (sets, f) ->
            transform(sets, s -> struct(s.lost AS lost, s.kept || array(f) AS kept))
            || transform(filter(sets, s -> s.lost + f.share <= slack),
                         s -> struct(s.lost + f.share AS lost, s.kept AS kept)))"""
    min_name_coverage = f"(goal - {_TEXT_COVERAGE_WEIGHT} * (explainable - lost)) / {1 - _TEXT_COVERAGE_WEIGHT}"
    max_matched_weight = "aggregate(kept, 0D, (total, f) -> total + f.heaviest)"
    bounds = named_exprs(
        lightest_name="array_max(kept.lightest_name)",
        heaviest_name=f"least(array_min(kept.heaviest_name), try_divide({max_matched_weight}, greatest({min_name_coverage}, 0)))",
    )
    return (
        texts.selectExpr(
            "text_id", "guess", "goal", "explainable", f"inline({subsets})"
        )
        .select("text_id", "guess", *named_exprs(shared="kept.form"), *bounds)
        .filter("lightest_name <= heaviest_name")
    )


def _size_bucket_sql(size: str) -> str:
    """Build SQL for a log-scale size bucket. In a join key, it reduces skew on common forms and prunes by size."""
    return f"int(8 * ln(1 + {size}))"


def _find_candidates_by_form(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Find every item that could reach a text's score threshold, using prefix and length filtering.

    A text's forms are sorted from most common to rarest. An item's overlap is at most the cumulative weight up to the
    last form it matches, so it is looked up by that form, and only if that weight could reach the threshold.
    Items with too few words to cover enough of a long text are pruned.
    """
    # A word can only match forms with a common prefix, so it covers at most their combined share.
    prefix_window = Window.partitionBy("text_id", "beginning")
    largest_first = Window.partitionBy("text_id").orderBy(
        F.desc("joint_share"), "beginning"
    )
    cumulative_window = Window.partitionBy("text_id").orderBy(F.desc("uses"), "key")
    sufficient_words = F.when(
        F.sum("share").over(largest_first) >= F.col("to_explain"),
        F.dense_rank().over(largest_first),
    )
    min_words = F.greatest(
        F.min("enough_words").over(Window.partitionBy("text_id")),
        F.ceil(F.col("to_explain") / F.max("joint_share").over(cumulative_window)),
    )
    bounds = named_exprs(
        explainable=F.sum("share").over(cumulative_window),
        mentionable=F.sum("heaviest").over(cumulative_window),
        fewest_words=min_words,
    )
    score_upper_bound = _weighted_score_sql(
        "explainable", "least(1, try_divide(mentionable, name_weight))"
    )
    return (
        texts.selectExpr(
            "text_id",
            "guess",
            "goal",
            "explainable - slack AS to_explain",
            "inline(forms)",
        )
        .withColumn("beginning", F.expr(f"left(form, {_MIN_PREFIX_LENGTH})"))
        .withColumn("joint_share", F.sum("share").over(prefix_window))
        .withColumn("enough_words", sufficient_words)
        .select("text_id", "guess", "goal", "key", "most_words", *bounds)
        .filter(
            f"{_weighted_score_sql('explainable', '1')} >= goal AND fewest_words <= most_words"
        )
        .withColumn(
            "band",
            F.expr(
                f"explode(sequence({_size_bucket_sql('fewest_words')}, {_size_bucket_sql('most_words')}))"
            ),
        )
        .join(
            index.withColumn("band", F.expr(_size_bucket_sql("word_count"))).hint(
                "merge"
            ),
            ["key", "band"],
        )
        .filter(f"word_count >= fewest_words AND {score_upper_bound} >= goal")
        .select("text_id", "guess", "item_id")
    )


def with_blocking_keys(texts: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per blocking ``key``: unigrams, bigrams, leading runs and leave-one-out sets.

    A word set's key is the XOR of its word hashes. Stems are keyed the same way, giving at most eight keys per word.
    """
    word_and_stem_hashes = f"""
        array(array_distinct(transform(terms, t -> xxhash64(t.word))),
              array_distinct(transform(terms, t -> xxhash64(left(t.word, {_STEM_LENGTH})))))"""
    keys = """
        aggregate(hashes, array(0L), (runs, h) -> array_append(runs, element_at(runs, -1) ^ h), runs -> concat(
            hashes,
            transform(slice(hashes, 2, size(hashes)), (h, before) -> h ^ hashes[before]),
            runs,
            transform(hashes, h -> element_at(runs, -1) ^ h)))"""
    all_keys = (
        f"array_distinct(flatten(transform({word_and_stem_hashes}, hashes -> {keys})))"
    )
    return texts.selectExpr(
        "* EXCEPT (terms)", f"explode(array_remove({all_keys}, 0L)) AS key"
    )


def _similarity_sql() -> str:
    """Build SQL for the similarity score, a weighted average of description coverage and item name coverage.

    Retailers omit words more often than they add them, so description coverage has the higher weight.
    """
    text_coverage = f"sums.explained / {_total_weight_sql('said')}"
    return _term_overlap_sql(
        f"round({_weighted_score_sql(text_coverage, _NAME_COVERAGE)}, 12)"
    )


def _term_overlap_sql(result_sql: str) -> str:
    """Build SQL that evaluates ``result_sql`` on ``sums``, the matched weights of item ``terms`` and text forms ``said``.

    The sums are computed in a single pass over all words in descending order, which places an item's word just
    before the forms that are prefixes of it.
    """
    merged_terms = """sort_array(
        transform(terms, t -> struct(t.word AS form, true AS meant, IF(t.in_name, t.weight, 0D) AS weight))
        || transform(said, s -> struct(s.form AS form, false AS meant, s.weight AS weight)), false)"""
    step = f"""CASE
        WHEN next.meant THEN {_overlap_accumulator_sql("next.form", "next.weight", "sums.explained", "sums.mentioned")}
        WHEN next.form = sums.word OR (length(next.form) >= {_MIN_PREFIX_LENGTH} AND startswith(sums.word, next.form))
            THEN {_overlap_accumulator_sql("sums.word", "0D", "sums.explained + next.weight", "sums.mentioned + sums.unmentioned")}
        ELSE sums END"""
    return f"""aggregate({merged_terms}, {_overlap_accumulator_sql("''", "0D", "0D", "0D")}, (sums, next) -> {step}, sums -> {result_sql})"""


def _weighted_score_sql(text_coverage: str, name_coverage: str) -> str:
    return f"{_TEXT_COVERAGE_WEIGHT} * {text_coverage} + {1 - _TEXT_COVERAGE_WEIGHT} * {name_coverage}"


def _overlap_accumulator_sql(
    word: str, pending_weight: str, text_overlap: str, name_overlap: str
) -> str:
    """Build SQL for the overlap accumulator: the current item word, its weight if still unmatched, and both totals."""
    return f"struct({word} AS word, {pending_weight} AS unmentioned, {text_overlap} AS explained, {name_overlap} AS mentioned)"


def _total_weight_sql(terms: str) -> str:
    return f"aggregate({terms}, 0D, (total, term) -> total + term.weight)"
