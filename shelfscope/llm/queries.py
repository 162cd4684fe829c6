"""Corpus operators with production settings, applied to the tables in a data folder.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<table>.parquet``. Texts and
token ids are reported as digests so that runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.alignment import TokenizerPair
from shelfscope.llm.decontamination import mark_contamination
from shelfscope.llm.exact_dedup import DigestIndex
from shelfscope.llm.fixity import MerkleTree, audit_replica
from shelfscope.llm.jaccard_join import similarity_groups
from shelfscope.llm.language import train_language_model
from shelfscope.llm.lattice import Vocabulary
from shelfscope.llm.line_dedup import remove_repeated_lines
from shelfscope.llm.packing import pack_documents, explode_pieces
from shelfscope.llm.quality import QualityModel, train_quality_model
from shelfscope.llm.substring_dedup import remove_repeated_passages
from shelfscope.llm.suffix_dedup import remove_repeated_bytes
from shelfscope.llm.token_store import write_token_store
from shelfscope.llm.vector_codes import compress_vectors, with_group_error
from shelfscope.workspace import materialize, new_work_dir

# Hold out one document in five for evaluation. Rows with a null id are also excluded from training.
_FOLD_EXPR = "crc32(string(doc_id)) % 5"
_TRAINING_FILTER = f"{_FOLD_EXPR} <> 0"
_HELD_OUT_EXPR = f"{_FOLD_EXPR} = 0 AS held_out"

_BYTE_BPE_FILE = "byte_bpe_50k.json"
_PIECE_BPE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train a quality classifier on the ``docs`` that have labels in ``folder``, excluding the held-out set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").filter(_TRAINING_FILTER)
    )


def packed_sequences(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack documents into training sequences of 2,048 tokens using the byte-level tokenizer."""
    return pack_documents(
        docs, _resolve_tokenizer_path(tokenizer_folder, _BYTE_BPE_FILE)
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages that occur in earlier documents and summarize the result per document."""
    deduped_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether the classifier accepts it."""
    docs = read_table(spark, folder, "documents")
    return (
        quality_model(docs, folder)
        .score(docs)
        .selectExpr("doc_id", _HELD_OUT_EXPR, "score", "predicted")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen three-line spans from each document."""
    deduped_df = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduped_df.select("doc_id", "n_lines", "n_removed", "kept_text")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark and which items it matches."""
    flagged_df = mark_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def language_id(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Predict the most likely language of each document."""
    docs = read_table(spark, folder, "documents")
    vocabulary = Vocabulary.from_sentencepiece(
        _resolve_tokenizer_path(tokenizer_folder, _PIECE_BPE_FILE)
    )
    model = train_language_model(docs.filter(_TRAINING_FILTER), vocabulary)
    return model.identify(docs).selectExpr(
        "doc_id", _HELD_OUT_EXPR, "lang_pred", "score"
    )


def packing(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its packed token ids."""
    return explode_pieces(
        packed_sequences(read_table(spark, folder, "documents"), tokenizer_folder)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and summarize the result per document."""
    deduped_df = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def fixity_audit(
    spark: SparkSession, primary_folder: str, replica_folder: str
) -> DataFrame:
    """Return every record that differs between two folders of WARC files."""
    return audit_replica(
        MerkleTree.build(spark, primary_folder), MerkleTree.build(spark, replica_folder)
    )


def exact_dedup(
    spark: SparkSession, folder: str, index_path: str | None = None
) -> DataFrame:
    """Add documents to a digest index (a new one by default) and report which exact duplicate is kept per group.

    The lower half of the ids is indexed first, and the upper half is deduplicated against it.
    """
    index = DigestIndex(spark, index_path or new_work_dir(spark, "digest-index"))
    result_df = index.add(read_table(spark, folder, "documents"), instalments=2)
    return result_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return similarity_groups(read_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize valid embeddings to four-byte codes, with per-vector and per-label errors and a codebook digest."""
    compression = compress_vectors(
        read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    )
    digest = hashlib.sha256(
        ",".join(map(str, compression.codebooks.flat)).encode()
    ).hexdigest()
    return with_group_error(compression.rows, "label", "label_error").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def token_store(
    spark: SparkSession,
    folder: str,
    tokenizer_folder: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to a store (in a work directory by default) and read them back by key."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = _resolve_tokenizer_path(tokenizer_folder, _BYTE_BPE_FILE)
    store = write_token_store(
        docs, destination or new_work_dir(spark, "token-store"), tokenizer_path
    )
    return store.fetch(docs).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Align the two tokenizations of each document and score its alignment links by corpus-wide frequency."""
    tokenizers = TokenizerPair(
        *(
            _resolve_tokenizer_path(tokenizer_folder, name)
            for name in (_BYTE_BPE_FILE, _PIECE_BPE_FILE)
        )
    )
    aligned_df = tokenizers.align(read_table(spark, folder, "documents"))
    hashed_df = aligned_df.withColumn(
        "groups_sha256", F.expr("IF(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")
    materialized_df = materialize(hashed_df)
    return tokenizers.score_links(
        materialized_df, tokenizers.link_counts(materialized_df)
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _resolve_tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
