"""Conversion between hierarchy tags and node ids.

A tag is a type prefix followed by a base-36 number. Its node id is a type digit (1 for a group
``L``, 2 for a product ``P``, 0 otherwise) followed by the number zero-padded to 20 decimal digits.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ALPHABET = string.digits + string.ascii_uppercase

# Maximum number of base-36 digits guaranteed to fit in 63 bits.
_MAX_DIGITS = 12


def validate_alphabet(alphabet: str) -> None:
    """Raise ``ValueError`` unless ``alphabet`` consists of exactly 36 distinct characters."""
    if len(alphabet) != 36 or len(set(alphabet)) != 36:
        raise ValueError("a tag alphabet has 36 different characters")


def tag_to_node_id(tag: Column, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Convert a tag to its 21-digit node id string, or null if the tag is malformed.

    ``alphabet`` lists the 36 digits in ascending order.
    """
    validate_alphabet(alphabet)
    digits = F.regexp_extract(
        tag, rf"(?s)\A.([{re.escape(alphabet)}]{{1,{_MAX_DIGITS}}})\z", 1
    )
    if alphabet != DEFAULT_ALPHABET:
        digits = F.translate(digits, alphabet, DEFAULT_ALPHABET)
    prefix = (
        F.when(tag.startswith("L"), "1").when(tag.startswith("P"), "2").otherwise("0")
    )
    return F.when(
        digits != "", F.concat(prefix, F.lpad(F.conv(digits, 36, 10), 20, "0"))
    )


def node_id_to_tag(node_id: Column, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Return the shortest tag that selects a node, or null if there is none."""
    id_str = node_id.cast("string")
    number = F.regexp_extract(id_str, r"\A[12]([0-9]{20})\z", 1).try_cast("bigint")
    prefix = F.when(id_str.startswith("1"), "L").otherwise("P")
    digits = F.translate(
        F.conv(number.cast("string"), 10, 36), DEFAULT_ALPHABET, alphabet
    )
    return F.when(number < 36**_MAX_DIGITS, F.concat(prefix, digits))
