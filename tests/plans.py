"""Reading query plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from threading import Lock

from pyspark.sql import DataFrame

_STDOUT_LOCK = Lock()


def get_query_plan(rows: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as printed:
        rows.explain()
    return printed.getvalue()


def find_unshuffled_scans(plan: str) -> list[str]:
    """The scans whose rows reach the result without passing an exchange."""
    scans, exchange_depth = [], None
    for line in plan.splitlines():
        step = line.lstrip(" :+-")
        depth = len(line) - len(step)
        if exchange_depth is None or depth <= exchange_depth:
            exchange_depth = depth if "Exchange" in step else None
            if step.startswith(("FileScan", "LocalTableScan")):
                scans.append(step)
    return scans
