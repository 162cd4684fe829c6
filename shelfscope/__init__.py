"""Price reports and price checks for retail panels, built on Spark."""

from shelfscope.operators.selection import select_by_keys, select_by_tags
from shelfscope.plans.report import (
    ReportScope,
    price_report,
    run_item_report,
    run_tag_report,
)
from shelfscope.session import build_session
from shelfscope.sources.databases import Database
from shelfscope.sources.panel import Panel
from shelfscope.sources.site import Site

__all__ = [
    "Database",
    "Panel",
    "ReportScope",
    "Site",
    "build_session",
    "price_report",
    "run_item_report",
    "run_tag_report",
    "select_by_keys",
    "select_by_tags",
]
