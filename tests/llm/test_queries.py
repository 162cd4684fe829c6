"""Test the corpus queries and pipeline on the sample corpus, empty tables and conflicting column names."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfscope import definitions
from shelfscope.llm import queries
from shelfscope.llm.packing import explode_pieces
from shelfscope.workspace import materialize
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    random_words,
    tokenizer_file,
)

TABLES = ["documents", "labels", "benchmark"]
QUERIES_WITH_SQL = [
    "substring_dedup",
    "line_dedup",
    "decontamination",
    "exact_dedup",
    "jaccard_join",
]
QUERIES = [
    *QUERIES_WITH_SQL,
    "quality_classifier",
    "language_id",
    "packing",
    "suffix_array_dedup",
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = [
    *(
        "text_key",
        "carried_0",
        "shard",
        "spans",
        "cut",
        "lines",
        "line",
        "covered",
        "hits",
        "digest",
        "guess",
    ),
    *(
        "score",
        "n_words",
        "n_removed",
        "kept_text",
        "start",
        "offset",
        "quality",
        "component_id",
        "a.b",
        "c d",
    ),
]


@pytest.fixture(scope="module")
def database(sample_folder):
    connection = duckdb.connect(config={"temp_directory": ""})
    for table in TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'")
    return connection


def copy_tables(sample_folder: str, output_dir: Path, max_rows: int) -> str:
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{sample_folder}/{table}.parquet")[:max_rows],
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus(sample_folder, tmp_path_factory):
    return copy_tables(sample_folder, tmp_path_factory.mktemp("empty-corpus"), 0)


@pytest.fixture(scope="module")
def odd_corpus(sample_folder, tmp_path_factory):
    """Write a corpus of sample documents, edge-case rows and a very long text, with all conflicting columns added."""
    corpus_dir = copy_tables(sample_folder, tmp_path_factory.mktemp("odd-corpus"), 100)
    docs = pq.read_table(f"{corpus_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in make_edge_case_rows(
            docs["text"][0].as_py(), first_id=10_000
        )
    ]
    edge_cases.append(
        {"doc_id": 20_000, "text": " ".join(random_words(random.Random(2), 80_000))}
    )
    docs = pa.concat_tables([docs, pa.Table.from_pylist(edge_cases, docs.schema)])
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("mine", len(docs)))
    pq.write_table(docs, f"{corpus_dir}/documents.parquet")
    return corpus_dir


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, sample_folder, database, name):
    expected = database.sql(definitions.build_statement(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample_folder).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_case_rows_and_empty_input(
    spark, odd_corpus, empty_corpus, name
):
    result_df = getattr(queries, name)(spark, odd_corpus)
    per_document_df = result_df.filter("start = 0") if name == "packing" else result_df
    expected = pq.read_table(f"{odd_corpus}/documents.parquet")["doc_id"].sort()
    assert per_document_df.toArrow()["doc_id"].sort() == expected
    empty_df = getattr(queries, name)(spark, empty_corpus)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def test_models_are_accurate_on_held_out_documents(spark, sample_folder, database):
    database.register(
        "scores", queries.quality_classifier(spark, sample_folder).toArrow()
    )
    database.register("guesses", queries.language_id(spark, sample_folder).toArrow())
    class_accuracy_sql = """
        SELECT avg((predicted = quality)::INT) FROM scores JOIN labels USING (doc_id) WHERE held_out GROUP BY quality
        UNION ALL
        SELECT avg((lang_pred = lang)::INT) FROM guesses JOIN documents USING (doc_id) WHERE held_out GROUP BY lang"""
    accuracies = [
        accuracy for (accuracy,) in database.sql(class_accuracy_sql).fetchall()
    ]
    assert len(accuracies) == 6 and min(accuracies) >= 0.9
    folds = database.sql(
        "SELECT doc_id, held_out FROM scores UNION SELECT doc_id, held_out FROM guesses"
    ).fetchall()
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out in folds
    )


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, sample_folder, tmp_path_factory
):
    original_dir, modified_dir = (
        copy_tables(sample_folder, tmp_path_factory.mktemp("folds"), 100)
        for _ in range(2)
    )
    for table, column, value in [("labels", "quality", 0), ("documents", "lang", "xx")]:
        source_table = pq.read_table(f"{modified_dir}/{table}.parquet")
        modified_rows = [
            (
                row
                if zlib.crc32(str(row["doc_id"]).encode()) % 5
                else row | {column: value}
            )
            for row in source_table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(modified_rows, source_table.schema),
            f"{modified_dir}/{table}.parquet",
        )
    for query in (queries.quality_classifier, queries.language_id):
        assert_same_table(
            query(spark, modified_dir).toArrow(), query(spark, original_dir).toArrow()
        )


def test_packing_plan_covers_all_tokens_with_little_padding(
    spark, sample_folder, database
):
    plan = queries.packing(spark, sample_folder).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in database.sql(
            "SELECT doc_id, text FROM documents"
        ).fetchall()
    }
    for piece in plan:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    total_tokens = sum(piece.length for piece in plan)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens / (2048 * len({piece.sequence_id for piece in plan})) > 0.98


def test_each_pipeline_stage_drops_its_target_and_keeps_clean_documents(
    spark, sample_folder, tmp_path
):
    corpus_dir = copy_tables(sample_folder, tmp_path, 1000)
    docs, labels, benchmark = (
        pq.read_table(f"{corpus_dir}/{table}.parquet") for table in TABLES
    )
    high_quality_docs = docs.join(
        labels.filter(pa.compute.field("quality") == 1), "doc_id", join_type="left semi"
    ).sort_by("doc_id")
    words = " ".join(high_quality_docs["text"].to_pylist()[:20]).split()[::-1]
    clean_text, line_dedup_text, contaminated_text = (
        " ".join(words[start : start + 200]) for start in (0, 200, 400)
    )
    boilerplate = "Home page\nAbout us\nContact us"
    injected_texts = {
        5001: clean_text,
        5002: f"{clean_text} again",
        5003: f"{boilerplate}\n{line_dedup_text[:600]}",
        5004: f"{line_dedup_text[600:]}\n{boilerplate}",
        5005: f"{boilerplate}\n{line_dedup_text[:600]}",
        5006: f"{contaminated_text} {benchmark['text'][0]}",
        5007: " ".join(f"{word.upper()}!!" for word in words[600:800]),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected_texts.items()
    ]
    pq.write_table(
        pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)]),
        f"{corpus_dir}/documents.parquet",
    )

    current_df = queries.read_table(spark, corpus_dir, "documents")
    for (_, stage), dropped_id in zip(
        corpus_pipeline.STAGES[:-1], (5007, 5005, 5002, 5006), strict=True
    ):
        result_df = materialize(stage(spark, current_df, corpus_dir))
        assert result_df.dtypes == current_df.dtypes
        del injected_texts[dropped_id]
        assert {
            row.doc_id for row in result_df.filter("doc_id > 5000").collect()
        } == injected_texts.keys()
        current_df = result_df
    injected_texts[5004] = line_dedup_text[600:]
    assert collect_multiset(current_df.filter("doc_id > 5000"), "text", "n_chars") == {
        (t, len(t)): 1 for t in injected_texts.values()
    }

    packed_ids = {}
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for piece in (
        explode_pieces(corpus_pipeline.run(spark, corpus_dir))
        .orderBy("start")
        .collect()
    ):
        packed_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(ids[:-1], skip_special_tokens=False)
        for doc_id, ids in packed_ids.items()
    }
    assert decoded == dict(current_df.select("doc_id", "text").collect())


def test_pipeline_preserves_conflicting_columns_and_accepts_empty_tables(
    spark, odd_corpus, empty_corpus
):
    docs_df = queries.read_table(spark, odd_corpus, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
    assert set(
        collect_multiset(docs_df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {("mine",) * len(CONFLICTING_COLUMNS)}
    assert (
        explode_pieces(corpus_pipeline.pack(spark, docs_df, odd_corpus))
        .filter("start = 0")
        .count()
        == docs_df.count()
    )
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
