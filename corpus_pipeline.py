"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER DESTINATION

The input folder contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage consumes the output
of the previous one, and all but the last preserve the input schema, including any extra columns. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.decontamination import drop_contaminated
from shelfscope.llm.frames import settle
from shelfscope.llm.jaccard_join import drop_near_duplicates
from shelfscope.llm.line_dedup import deduplicate_lines
from shelfscope.llm.queries import packed_sequences, quality_model, read_table
from shelfscope.session import build_session
from shelfscope.workspace import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop the documents it rejects.

    Rows are scored on their text only; null and empty texts are scored by the model's intercept. If there are
    no labels, all rows are kept.
    """
    return quality_model(docs, sf_dir).accepted(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that become empty as a result.

    ``n_chars`` is recomputed from the new text. Rows with null or blank text or a null id pass through unchanged.
    Duplicate rows all get the same result.
    """
    deduped = deduplicate_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows with null text, no words or a null id are not clustered. Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Rows are evaluated on their text only. Null texts and texts with no words are kept. If the benchmark is
    empty, all rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens and return each sequence's ids and segments.

    A null or empty text yields only the end token. Rows with null or duplicate ids are packed like any other.
    """
    return packed_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = settle(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("destination", help="a new folder for the packed sequences")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.destination)


if __name__ == "__main__":
    main()
