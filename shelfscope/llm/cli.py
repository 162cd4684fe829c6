"""Run a corpus operator on a Parquet table or a folder of archives and write the result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm.alignment import TokenizerPair
from shelfscope.llm.decontamination import mark_contamination, remove_hit_spans
from shelfscope.llm.exact_dedup import DigestIndex
from shelfscope.llm.jaccard_join import drop_near_duplicates, similar_pairs
from shelfscope.llm.language import train_language_model
from shelfscope.llm.lattice import Vocabulary
from shelfscope.llm.line_dedup import remove_repeated_lines
from shelfscope.llm.packing import pack_documents
from shelfscope.llm.quality import train_quality_model
from shelfscope.llm.queries import fixity_audit
from shelfscope.llm.substring_dedup import remove_repeated_passages
from shelfscope.llm.suffix_dedup import remove_repeated_bytes
from shelfscope.llm.token_store import TokenStore, write_token_store
from shelfscope.llm.vector_codes import QuantizationConfig, compress_vectors
from shelfscope.llm.warc import write_warc
from shelfscope.session import build_session
from shelfscope.sinks.filesystem import Folder
from shelfscope.workspace import materialize


def _dedup_exact(docs: DataFrame, index: str) -> DataFrame:
    """Deduplicate documents against a digest index and add the new ones to it."""
    return DigestIndex(docs.sparkSession, index).admit(docs)


def _score_quality(docs: DataFrame, labels: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and score all documents."""
    return train_quality_model(docs, docs.sparkSession.read.parquet(labels)).score(docs)


def _identify_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Train a language classifier on the labelled documents and predict the language of all documents."""
    return train_language_model(
        docs, Vocabulary.from_sentencepiece(vocabulary)
    ).identify(docs)


def _decontaminate(docs: DataFrame, benchmark: str) -> DataFrame:
    """Mark and remove the benchmark text in each document."""
    return remove_hit_spans(
        mark_contamination(docs, docs.sparkSession.read.parquet(benchmark))
    )


def _pack_sequences(docs: DataFrame, tokenizer: str, pad_id: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer, pad_id=int(pad_id))


def _align_tokenizations(
    docs: DataFrame, byte_bpe: str, sentencepiece: str
) -> DataFrame:
    """Align two tokenizations of each document and score its links by corpus frequency."""
    pair = TokenizerPair(byte_bpe, sentencepiece)
    aligned = materialize(pair.align(docs))
    return pair.score_links(aligned, pair.link_counts(aligned))


def _fetch_tokens(keys: DataFrame, store: str) -> DataFrame:
    """Fetch tokens from a token store for the document ids in a table."""
    return TokenStore.open(Folder(keys.sparkSession, store).store_address).fetch(keys)


def _store_tokens(
    spark: SparkSession, source: str, destination: str, tokenizer: str
) -> None:
    """Tokenize the documents into raw shards, indexed by document id."""
    write_token_store(spark.read.parquet(source), destination, tokenizer)


def _compress_vectors(
    spark: SparkSession, source: str, destination: str, parts: str
) -> None:
    """Train codebooks on a table of vec_id and embedding, then write the codebooks and each row's code."""
    compression = compress_vectors(
        spark.read.parquet(source), settings=QuantizationConfig(int(parts))
    )
    compression.rows.write.parquet(f"{destination}/codes")
    compression.codebook_table().write.parquet(f"{destination}/codebooks")


def _archive_pages(
    spark: SparkSession, source: str, destination: str, captured_at: str
) -> None:
    """Store a table of pages as WARC files."""
    write_warc(
        spark.read.parquet(source), destination, datetime.fromisoformat(captured_at)
    )


def _audit_replica(
    spark: SparkSession, source: str, destination: str, replica: str
) -> None:
    """List the records that differ between a folder of WARC files and its replica."""
    fixity_audit(spark, source, replica).write.parquet(destination)


def _rewrite_index(
    spark: SparkSession, source: str, destination: str, buckets: str
) -> None:
    """Copy a digest index into one sorted file per bucket."""
    DigestIndex.open(spark, source).rewrite(destination, int(buckets))


# Command name -> (handler, help text for each additional option).
_DOCUMENT_COMMANDS = {
    "dedup-exact": (
        _dedup_exact,
        {"--index": "folder of the digest index; made if it is new"},
    ),
    "dedup-near": (drop_near_duplicates, {}),
    "similar-pairs": (similar_pairs, {}),
    "dedup-lines": (remove_repeated_lines, {}),
    "dedup-passages": (remove_repeated_passages, {}),
    "dedup-bytes": (remove_repeated_bytes, {}),
    "score-quality": (
        _score_quality,
        {"--labels": "Parquet table of doc_id and quality"},
    ),
    "identify-language": (
        _identify_languages,
        {"--vocabulary": "a SentencePiece model file"},
    ),
    "decontaminate": (
        _decontaminate,
        {"--benchmark": "Parquet table of item_id and text"},
    ),
    "pack": (
        _pack_sequences,
        {
            "--tokenizer": "JSON file of a tokenizer",
            "--pad-id": "the id that fills up a sequence",
        },
    ),
    "align": (
        _align_tokenizations,
        {
            "--byte-bpe": "JSON file of a byte-level tokenizer",
            "--sentencepiece": "a model file",
        },
    ),
    "fetch-tokens": (
        _fetch_tokens,
        {"--store": "folder that store-tokens has written"},
    ),
}
_FOLDER_COMMANDS = {
    "store-tokens": (_store_tokens, {"--tokenizer": "JSON file of a tokenizer"}),
    "compress-vectors": (_compress_vectors, {"--parts": "bytes per code"}),
    "archive": (
        _archive_pages,
        {"--captured-at": "time of the crawl, such as 2025-01-01T00:00Z"},
    ),
    "audit": (_audit_replica, {"--replica": "folder of the other copy"}),
    "rewrite-index": (
        _rewrite_index,
        {"--buckets": "buckets of the copy; allow one per ten million texts"},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = ArgumentParser(prog="shelfscope.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in (_DOCUMENT_COMMANDS | _FOLDER_COMMANDS).items():
        subparser = subparsers.add_parser(name, help=handler.__doc__.splitlines()[0])
        subparser.add_argument("source", help="the input table or folder")
        subparser.add_argument("destination", help="a new folder for the result")
        for option, help_text in options.items():
            subparser.add_argument(option, required=True, help=help_text)

    args = vars(parser.parse_args(argv))
    name, source, destination = map(args.pop, ("command", "source", "destination"))
    spark = build_session()
    if name in _FOLDER_COMMANDS:
        job, _ = _FOLDER_COMMANDS[name]
        job(spark, source, destination, **args)
    else:
        operator, _ = _DOCUMENT_COMMANDS[name]
        operator(spark.read.parquet(source), **args).write.parquet(destination)
