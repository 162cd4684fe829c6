"""Text helpers. String arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_string_agg(value: str, order_by: str | None = None) -> Column:
    """Aggregate non-null values into a sorted, comma-separated string; null if there are none."""
    return F.expr(f"listagg({value}, ', ') WITHIN GROUP (ORDER BY {order_by or value})")


def parse_integer(text: str) -> Column:
    """Parse an integer, allowing a sign and surrounding spaces; return null for invalid input."""
    return F.expr(
        rf"IF({text} RLIKE r'\A *[+-]?[0-9]+ *\z', try_cast({text} AS BIGINT), NULL)"
    )


def plain_decimal(number: Column) -> Column:
    """Format a decimal as a string without trailing fractional zeros or a trailing point."""
    return F.regexp_replace(number.cast("string"), r"(\.[0-9]*[1-9])0+$|\.0+$", "$1")


def trigrams(text: str) -> Column:
    """Return the distinct uppercase trigrams of a string, using only ASCII letters and digits."""
    normalized = f"upper(regexp_replace({text}, '[^A-Za-z0-9]+', ''))"
    return F.expr(f"array_distinct(regexp_extract_all({normalized}, '(?=(...))', 1))")


def words(text: str) -> Column:
    """Tokenize a string into distinct uppercase alphanumeric words."""
    return F.expr(
        rf"array_distinct(regexp_extract_all(upper({text}), r'[\p{{L}}\p{{N}}]+', 0))"
    )


def strip_inner_vowels_sql(word: str) -> str:
    """Return SQL that drops an uppercase word's non-leading vowels, as POS abbreviations do."""
    return f"regexp_replace({word}, '(?<=.)[AEIOU]', '')"
