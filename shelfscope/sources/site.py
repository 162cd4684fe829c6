"""Configuration that varies between panel deployments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from shelfscope.functions.tags import DEFAULT_ALPHABET, validate_alphabet
from shelfscope.vocabulary import REPORT_ATTRIBUTES


@dataclass(frozen=True)
class Site:
    """Deployment-specific settings, stored on the panel so that reports, requests and analyses all share them."""

    alphabet: str = DEFAULT_ALPHABET
    """The base-36 digits used to encode hierarchy tags, in ascending order."""
    attributes: Mapping[str, int] = field(default_factory=REPORT_ATTRIBUTES.copy)
    """Maps each of a report's five attribute columns to its attribute id."""

    def __post_init__(self) -> None:
        validate_alphabet(self.alphabet)
        if self.attributes.keys() != REPORT_ATTRIBUTES.keys():
            raise ValueError(
                f"attributes must give an id for each of {', '.join(REPORT_ATTRIBUTES)}"
            )
