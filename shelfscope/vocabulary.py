"""Shared domain codes, SQL predicates and key columns for the panel."""

WEEKLY = "weekly"
MONTHLY = "monthly"
PERIODICITIES = (WEEKLY, MONTHLY)
IS_WEEKLY = f"periodicity = '{WEEKLY}'"
IS_MONTHLY = f"periodicity = '{MONTHLY}'"

# Record types that carry prices: point-of-sale scans and manual in-store audits.
SCAN = "VOLUMETRIC"
AUDIT = "AUDIT_DTYPE"
IS_SCAN = f"record_type = '{SCAN}'"
IS_AUDIT = f"record_type = '{AUDIT}'"
IS_SCAN_OR_AUDIT = f"record_type IN ('{SCAN}', '{AUDIT}')"

# Sales channels that a report can request.
REPORTABLE_CHANNELS = ("GROC", "TOBA", "LCON", "HREV")

# Product attributes shown in a report, as a mapping of column name to attribute id.
REPORT_ATTRIBUTES = {
    "pnu": 1016,
    "wtu": 1015,
    "piece": 1043,
    "brand": 1318,
    "packaging": 1332,
}

# Key type of item-level benchmark rows.
ITEM_KEY_TYPE = "_NAN_"

# Matches the cross codes whose conversion factors count as registered for their item.
IS_REGISTERED_CODE = "code_key <= 0"

# A review counts as a correction only if it supplies a different, positive price. Never evaluates to null.
HAS_PRICE_CORRECTION = (
    "(corrected_price > 0 AND corrected_price IS DISTINCT FROM fact_price) IS TRUE"
)

# Weekly and monthly period ids overlap, so the period key must include the periodicity.
PERIOD_KEY = ["periodicity", "period_id"]
STORE_PERIOD_KEY = [*PERIOD_KEY, "store_id"]
ITEM_PERIOD_KEY = [*PERIOD_KEY, "item_id"]

# Identifies the time series of one item in one store.
SERIES_KEY = ["periodicity", "store_id", "item_id"]

# The columns that results use to reference an observation. Not a unique key: duplicates are possible.
OBSERVATION_KEY = [*STORE_PERIOD_KEY, "item_id", "code"]
