"""Parameters for the standard reports and models, which run without an analyst's request."""

from datetime import UTC, datetime

CHANNELS = ("GROC", "TOBA", "LCON")
TAGS = ("L1", "L5", "LA", "LZ", "L10", "L1E", "P2S", "X7")
HIERARCHY_IDS = (1, 2)

LAST_WEEK = 202506
WEEKS_BACK = 12

LAST_MONTH = 202502
MONTHS_BACK = 6

# Training cutoffs: models train on earlier data and predict on later data.
LAST_HISTORY_WEEK = 202509
EDIT_HISTORY_END = datetime(2025, 1, 1, tzinfo=UTC)
