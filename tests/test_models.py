"""Test the models for out-of-sample accuracy, target leakage and edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from shelfscope import Panel
from shelfscope.models import matching, queries
from tests.builders import (
    to_multiset,
    benchmark,
    day,
    description,
    make_panel,
    product,
    rows_of,
    scan,
    store,
    weeks,
)
from tests.comparison import run_reference_query_as_pandas

MONTH = {"periodicity": "monthly", "period_id": 1}


def log_error(predicted, actual):
    return np.abs(np.log(predicted / actual))


def roc_auc(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_elasticity_ignores_store_size_constant_prices_and_decimal_point_errors(spark):
    prices = [1, 1.25, 1.6, 2] * 3
    rows = [
        scan(
            f"{size / price**2:.4f}",
            f"{size / price:.4f}",
            store_id=name,
            period_id=week,
        )
        for name, size in [("small", 64), ("large", 6400)]
        for week, price in enumerate(prices)
    ]
    rows += [
        scan(week + 1, 3 * (week + 1), store_id="constant", period_id=week)
        for week in range(12)
    ]
    rows += [scan(50, 5000, store_id="small", period_id=12)]
    stores = [store(name) for name in ("small", "large", "constant")]
    panel = make_panel(
        spark, observations=rows, stores=stores, periods=weeks(*range(13))
    )
    assert tuple(queries.price_elasticity(spark, panel).first()) == (
        1,
        36,
        3,
        pytest.approx(-2),
    )


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample_folder):
    key_columns = ["period_id", "store_id", "item_id"]
    forecast = (
        queries.forecast_store_sales(spark, sample_folder)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert len(forecast) >= 1000
    naive_error = log_error(forecast.last_sales, forecast.fact_sales).mean()
    assert (
        log_error(forecast.predicted_sales, forecast.fact_sales).mean()
        <= 0.9 * naive_error
    )

    panel = Panel(spark, sample_folder)
    doubled_panel = panel.with_sources(
        observations=panel.observations.union(
            panel.observations.where("period_id > 202509")
        )
    )
    doubled_forecast = (
        queries.forecast_store_sales(spark, doubled_panel)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    np.testing.assert_allclose(doubled_forecast.fact_sales, 2 * forecast.fact_sales)
    np.testing.assert_allclose(
        doubled_forecast.predicted_sales, forecast.predicted_sales
    )


def test_benchmark_estimates_beat_median_baseline_without_target_leakage(
    spark, sample_folder
):
    estimates = (
        queries.estimate_benchmarks(spark, sample_folder)
        .toPandas()
        .set_index("item_id")
    )
    labelled = estimates.dropna()
    assert len(labelled) >= 300
    assert (estimates.estimated_price > 0).all()
    naive_error = log_error(
        labelled.known_price.median(), labelled.known_price
    ).median()
    assert (
        log_error(labelled.estimated_price, labelled.known_price).median()
        <= 0.5 * naive_error
    )

    panel = Panel(spark, sample_folder)
    inflated_price = F.expr(
        "CAST(mean_price * IF(try_cast(item_key AS BIGINT) = 100, 1000, 1) AS DECIMAL(18, 4))"
    )
    inflated_panel = panel.with_sources(
        price_benchmarks=panel.price_benchmarks.withColumn("mean_price", inflated_price)
    )
    item = (
        queries.estimate_benchmarks(spark, inflated_panel)
        .where("item_id = 100")
        .first()
    )
    assert item.known_price > 900 * estimates.known_price[100]
    assert item.estimated_price == pytest.approx(
        estimates.estimated_price[100], rel=1e-3
    )


def test_single_benchmarked_item_yields_estimates_only_for_other_items(spark):
    products = [product(item_id, [(1015, "N/A")]) for item_id in range(1, 30)]
    panel = make_panel(
        spark,
        products=products,
        price_benchmarks=[benchmark(1), benchmark(4), benchmark(0)],
    )
    estimates = {
        row.item_id: row[1:]
        for row in queries.estimate_benchmarks(spark, panel).collect()
    }
    assert estimates == {
        1: (2.5, None),
        **{item_id: (None, pytest.approx(2.5)) for item_id in range(2, 30)},
    }


def test_edit_scores_rank_edited_rows_higher_without_label_leakage(
    spark, sample_folder
):
    scored = (
        queries.predict_edited_rows(spark, sample_folder)
        .select("edited", "score")
        .toPandas()
    )
    labelled = scored.dropna()
    assert scored.score.between(0, 1).all()
    assert roc_auc(labelled.score, labelled.edited.astype(bool)) >= 0.7

    panel = Panel(spark, sample_folder)
    masked_flag = F.expr(
        "IF(loaded_at < TIMESTAMP'2025-01-01 00:00:00Z', modified_flag, NULL)"
    )
    masked_panel = panel.with_sources(
        observations=panel.observations.withColumn("modified_flag", masked_flag)
    )
    masked_scores = (
        queries.predict_edited_rows(spark, masked_panel)
        .select("score")
        .toPandas()
        .score
    )
    np.testing.assert_allclose(np.sort(masked_scores), np.sort(scored.score), atol=1e-4)


def test_edit_score_is_low_constant_without_positive_training_labels(spark):
    rows = [
        *[scan()] * 8,
        scan(
            None,
            None,
            store_id=None,
            item_id=None,
            modified_flag=None,
            loaded_at=day(366),
        ),
    ]
    scored = queries.predict_edited_rows(spark, make_panel(spark, observations=rows))
    assert rows_of(scored, "edited", "score") == to_multiset((None, 0.1))


def test_edit_model_has_no_unused_features_and_scores_unseen_stores(spark, monkeypatch):
    models, original_fit = [], LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[-1],
    )
    train_rows = [scan(store_id=f"S{i}", modified_flag=i % 2) for i in range(4)]
    test_rows = [
        scan(store_id=name, loaded_at=day(366))
        for name in ("S0", "S3", "S3", "new", None)
    ]
    scored = queries.predict_edited_rows(
        spark, make_panel(spark, observations=train_rows + test_rows)
    ).collect()
    scores = {row.store_id: row.score for row in scored}
    assert len(scored) == len(test_rows) and scores["S0"] < scores[None] < scores["S3"]
    assert models[0].numFeatures <= 9


def make_description_panel(spark, texts_and_items, products):
    return make_panel(
        spark,
        products=products,
        code_texts=[
            description(text, signature=i)
            for i, (text, _) in enumerate(texts_and_items)
        ],
        observations=[
            scan(signature=i, item_id=item_id)
            for i, (_, item_id) in enumerate(texts_and_items)
        ],
    )


def test_description_classifier_meets_accuracy_threshold(spark, sample_folder):
    labelled = (
        queries.classify_descriptions(spark, sample_folder)
        .toPandas()
        .dropna(subset="known_module_id")
    )
    assert len(labelled) >= 500
    assert (labelled.predicted_module_id == labelled.known_module_id).mean() >= 0.85


def test_description_is_classified_without_its_own_label(spark):
    texts = [
        ("cola can", 1),
        ("cola bottle", 1),
        ("unique salted nuts", 2),
        ("?!", None),
    ]
    panel = make_description_panel(
        spark, texts, [product(1, module_id=10), product(2, module_id=20)]
    )
    assert rows_of(queries.classify_descriptions(spark, panel)) == to_multiset(
        ("cola can", 10, 10),
        ("cola bottle", 10, 10),
        ("unique salted nuts", 20, 10),
        ("?!", None, 10),
    )
    single_description_panel = make_description_panel(spark, texts[:1], [product(1)])
    assert rows_of(
        queries.classify_descriptions(spark, single_description_panel)
    ) == to_multiset(("cola can", 10, None))


def test_matching_meets_accuracy_threshold(spark, sample_folder):
    matches = queries.match_descriptions_to_items(spark, sample_folder).toPandas()
    labelled = matches.dropna(subset="known_item_id")
    assert len(labelled) >= 500
    assert (labelled.proposed_item_id == labelled.known_item_id).mean() >= 0.8
    assert matches.similarity.dropna().between(0, 1).all()
    assert matches.similarity.isna().equals(matches.proposed_item_id.isna())


def test_matching_handles_abbreviated_misspelt_and_long_descriptions(spark):
    names = [
        "FIZZWELL LEMONADE LIGHT 330ML",
        "FIZZWELL LEMONADE GOLD 330ML",
        "BRIGHTMOOR TOOTHPASTE MILD 75ML",
        None,
    ]
    products = [
        product(item_id, [(1318, "NAMELESS")], item_name=name)
        for item_id, name in enumerate(names)
    ]
    # The misspellings are synthetic. Every description is deliberately labelled with the wrong item.
    expected = {
        "lemo fizzwe. gol 330ml": 1,
        "Fizzewll Light 330Ml pk6": 0,
        "TTHPST 75ML": 2,
        "filler " * 1000 + "brightmoor": 2,
        "nameless": 3,
        "nothing alike": None,
    }
    panel = make_description_panel(spark, [(text, 99) for text in expected], products)
    matches = queries.match_descriptions_to_items(spark, panel)
    assert rows_of(matches, "description", "proposed_item_id") == to_multiset(
        *expected.items()
    )


def test_matching_disambiguates_same_name_items_by_brand_and_pack(spark):
    variants = [
        (brand, pack)
        for brand in ("FIZZWELL", "BRIGHTMOOR", "OAKVALE")
        for pack in ("CAN", "BOTTLE")
    ]
    products = [
        product(
            item_id,
            [(1318, brand), (1332, pack), (1015, "330")],
            item_name="COLA 330ML",
        )
        for item_id, (brand, pack) in enumerate(variants)
    ]
    expected = {
        f"{brand} COLA 330ML {pack}".title(): item_id
        for item_id, (brand, pack) in enumerate(variants)
    }
    expected |= {"BRIGHTMOOR COLA 330ML": 2, "cola bottle": 1, "cola": 0}
    matches = queries.match_descriptions_to_items(
        spark,
        make_description_panel(spark, [(text, 99) for text in expected], products),
    )
    assert rows_of(matches, "description", "proposed_item_id") == to_multiset(
        *expected.items()
    )


def test_long_names_and_words_match_with_bounded_blocking_keys_per_word(spark):
    many_words = [f"WORD{i}X" for i in range(500)]
    long_word = "ABCDEFGHIJ" * 8
    products = [
        product(1, item_name=" ".join(many_words)),
        product(2, item_name=long_word),
    ]
    expected = {
        " ".join(many_words[2:]): 1,
        long_word[:60]: 2,
        f"{long_word[:50]}Z{long_word[51:]}": 2,
    }
    matches = queries.match_descriptions_to_items(
        spark,
        make_description_panel(spark, [(text, 99) for text in expected], products),
    )
    assert rows_of(matches, "description", "proposed_item_id") == to_multiset(
        *expected.items()
    )
    terms_df = spark.createDataFrame(
        [(1, [(word,) for word in many_words])],
        "id int, terms array<struct<word string>>",
    )
    assert matching.with_blocking_keys(terms_df).count() <= 8 * len(many_words)


def brute_force_best_match(tokens, items):
    """Score the tokens against every item and return the index and score of the best match.

    Tokens are whole words or prefixes. Each item is a (name words, attribute words) pair.
    """
    doc_freq = Counter(
        word for name, attributes in items for word in {*name, *attributes}
    )
    idf = {word: math.log(1 + len(items) / count) for word, count in doc_freq.items()}
    token_weights = {
        token: idf.get(token) or min(idf[w] for w in idf if w.startswith(token))
        for token in tokens
    }
    scores = []
    for name, attributes in items:
        matches = {
            token: [
                w
                for w in name + attributes
                if w == token or len(token) > 2 and w.startswith(token)
            ]
            for token in token_weights
        }
        description_coverage = sum(
            token_weights[token] for token in token_weights if matches[token]
        ) / sum(token_weights.values())
        matched_words = {
            min(candidates) for candidates in matches.values() if candidates
        }
        name_coverage = sum(idf[word] for word in name if word in matched_words) / sum(
            idf[word] for word in name
        )
        scores.append(round(0.75 * description_coverage + 0.25 * name_coverage, 10))
    return scores.index(max(scores)), pytest.approx(max(scores))


def test_matching_agrees_with_brute_force(spark):
    # The catalogue and the abbreviated descriptions are synthetic.
    words = "FIZZ FIZZWELL FIZZWELLER OAKVALE OAKWOOD COLA COLD LEMON LEMONADE LIGHT GOLD MILD CAN BOTTLE 1L XL".split()
    rng = random.Random(1)
    items = [
        (rng.sample(words, rng.randint(2, 5)), rng.sample(words, 2)) for _ in range(120)
    ]
    texts = {
        " ".join(
            word[: rng.choice([3, 4, 7, None])]
            for word in rng.sample(words, rng.randint(1, 5))
        )
        for _ in range(300)
    }
    products = [
        product(
            item_id, [(1318, word) for word in attributes], item_name=" ".join(name)
        )
        for item_id, (name, attributes) in enumerate(items)
    ]
    matches = queries.match_descriptions_to_items(
        spark, make_description_panel(spark, [(text, 999) for text in texts], products)
    )
    proposals = {
        row.description: (row.proposed_item_id, row.similarity)
        for row in matches.collect()
    }
    assert proposals == {
        text: brute_force_best_match(text.split(), items) for text in texts
    }


def test_matching_ignores_products_with_null_id(spark):
    products = [product(None, item_name="COLA"), product(1, item_name="COLA LIGHT")]
    matches = queries.match_descriptions_to_items(
        spark, make_description_panel(spark, [("cola", 99)], products)
    )
    assert rows_of(matches, "description", "proposed_item_id") == to_multiset(
        ("cola", 1)
    )


def test_segments_are_compact_and_stores_are_assigned_to_nearest_centroid(
    spark, sample_folder
):
    products = (
        Panel(spark, sample_folder)
        .products.select("item_id", "supergroup_id")
        .dropna()
        .toPandas()
    )
    sales = (
        run_reference_query_as_pandas(sample_folder, "store_item_prices")
        .query("periodicity == 'monthly'")
        .merge(products)
    )
    values = sales.pivot_table("value", "store_id", "supergroup_id", "sum", 0).astype(
        float
    )
    profiles = values.div(values.sum(axis=1), axis=0)

    segments = (
        queries.store_segments(spark, sample_folder)
        .toPandas()
        .set_index("store_id")
        .loc[profiles.index]
    )
    centroids = profiles.groupby(segments.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert set(segments.segment) <= {1, 2, 3, 4, 5}
    np.testing.assert_allclose(segments.value, values.sum(axis=1))
    np.testing.assert_allclose(segments.distance, distances.min(axis=1), atol=1e-12)
    assert (segments.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_identical_stores_form_one_segment(spark):
    rows = [scan(store_id=name, **MONTH) for name in "ab"]
    panel = make_panel(
        spark,
        observations=rows,
        stores=map(store, "ab"),
        periods=[{**weeks(1)[0], **MONTH}],
    )
    assert rows_of(queries.store_segments(spark, panel)) == to_multiset(
        ("a", 1, 1, 0), ("b", 1, 1, 0)
    )


def test_anomalies_are_flagged_with_comments_and_promotions_are_not(spark):
    regular_sales = [
        scan(10 + week % 3, 2 * (10 + week % 3), period_id=week) for week in range(30)
    ]
    promotions = [scan(25, 35, period_id=week) for week in range(30, 36)]
    decimal_error_week = 36
    wrong_factor_week = 37
    zero_units_week = 38
    anomalies = [
        scan(11, 220, period_id=decimal_error_week),
        scan(11, 22, period_id=wrong_factor_week, conv_factor=6),
        scan(0, 22, period_id=zero_units_week),
    ]
    panel = make_panel(
        spark,
        observations=regular_sales + promotions + anomalies,
        periods=weeks(*range(39)),
        price_benchmarks=[benchmark(2)],
    )
    suspects = queries.price_anomaly_scores(spark, panel).where("suspect")
    comments = dict(suspects.select("period_id", "comments").collect())
    assert comments.keys() == {decimal_error_week, wrong_factor_week, zero_units_week}
    assert "price is 10.00 times this store's usual" in comments[decimal_error_week]
    assert "conversion factor is not registered" in comments[wrong_factor_week]
    assert comments[zero_units_week] == "no usable price"


def test_anomaly_scores_detect_injected_anomalies(spark, sample_folder):
    panel = Panel(spark, sample_folder)
    sampled_df = panel.observations.where(
        "record_type = 'VOLUMETRIC' AND slot1 > 0 AND slot2 > 0"
    ).sample(0.005, seed=1)
    injected_df = sampled_df.withColumns(
        {"code": F.lit("planted"), "slot2": F.expr("CAST(slot2 * 3 AS DECIMAL(18, 4))")}
    )
    scored = queries.price_anomaly_scores(
        spark, panel.with_sources(observations=panel.observations.union(injected_df))
    )
    rows = scored.select("code", "anomaly_score", "suspect").toPandas()
    assert roc_auc(rows.anomaly_score, rows.code == "planted") >= 0.95
    assert rows.suspect[rows.code == "planted"].mean() >= 0.95
    assert rows.suspect.mean() <= 0.1


@pytest.mark.parametrize(
    ("model", "is_sound"),
    [
        (
            queries.forecast_store_sales,
            "predicted_sales > 0 AND predicted_sales < double('inf')",
        ),
        (
            queries.estimate_benchmarks,
            "estimated_price > 0 AND estimated_price < double('inf')",
        ),
        (queries.predict_edited_rows, "score BETWEEN 0 AND 1"),
        (queries.classify_descriptions, "predicted_module_id IN (10, 11, 12)"),
        (
            queries.match_descriptions_to_items,
            "coalesce(similarity BETWEEN 0 AND 1, proposed_item_id IS NULL)",
        ),
        (
            queries.store_segments,
            "segment BETWEEN 1 AND 5 AND distance BETWEEN 0 AND 2",
        ),
        (
            queries.price_anomaly_scores,
            "anomaly_score < double('inf') AND suspect = (comments <> '')",
        ),
    ],
)
def test_models_return_valid_values_for_edge_case_rows(
    spark, awkward_folder, model, is_sound
):
    assert set(
        rows_of(model(spark, awkward_folder).selectExpr(f"{is_sound} AS is_sound"))
    ) == {(True,)}
