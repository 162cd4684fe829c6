"""Small synthetic text corpora for tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_SPACES = [" "] * 12 + ["  ", "\n", "\t", "\r\n", "\x0b", "\x0c"]

# Fragments whose boundaries exercise different pre-tokenization rules.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 　'.,_1٣aéß漢🙂́",
    "  ",
    "'s",
    "'ll",
    "the",
    " the",
    "<|endoftext|>",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, converting list values to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in (df.select(*columns) if columns else df).collect()
    )


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate words of varying length, case and script. A no-break space is not a word separator."""
    stems = ["a", "Word", "éß", "漢字", "no break", "longerthaneight", "x" * 40]
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [f"{stems[word_id % len(stems)]}{word_id}" for word_id in word_ids]


def edited(
    rng: random.Random, words: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a near-duplicate in which each edit replaces a word with zero to two random words."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + 1] = random_words(rng, rng.randrange(3), vocabulary)
    return words


def generate_overlapping_corpus(
    seed: int, size: int = 120, vocabulary: int = 5000
) -> list[Document]:
    """Generate exact duplicates, near-duplicates and overlapping texts with random ids, followed by edge-case rows."""
    rng = random.Random(seed)
    word_lists = [random_words(rng, 60, vocabulary)]
    while len(word_lists) < size:
        base = rng.choice(word_lists)
        other = rng.choice(word_lists)
        new_words = random_words(rng, 50, vocabulary)
        split = rng.randrange(40)
        variants = [
            base,
            edited(rng, base, 1, vocabulary),
            base[:split] + other[split:],
            new_words[:split] + base[5:30] * 2,
        ]
        word_lists.append(rng.choice([*variants, new_words[:split], new_words]))
    texts = [
        (
            " ".join(words)
            if rng.random() < 0.7
            else "".join(word + rng.choice(_SPACES) for word in words)
        )
        for words in word_lists
    ]
    ids = rng.sample(range(-size, 10 * size), size)
    return [
        *zip(ids, texts, strict=True),
        *make_edge_case_rows(texts[0], first_id=10 * size),
    ]


def make_edge_case_rows(text: str, first_id: int) -> list[Document]:
    """Build edge cases around ``text``: null, empty and blank texts; null, duplicate and extreme ids; duplicate rows."""
    distinct_text = " ".join(f"own{i}" for i in range(30))
    rows = list(
        enumerate(
            [
                None,
                None,
                "",
                "",
                " \n\t",
                "one",
                "ONE",
                "\0" * 70,
                "\0" * 60,
                "ha " * 40,
            ],
            first_id,
        )
    )
    duplicate_id = first_id + len(rows)
    return [
        *rows,
        (None, text),
        (None, None),
        (duplicate_id, distinct_text),
        (duplicate_id, distinct_text),
        (duplicate_id, f"{text} {distinct_text}"),
        (2**63 - 1, text),
        (-(2**63), "ha " * 30),
    ]
