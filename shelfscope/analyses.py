"""Registry of the built-in analyses exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfscope.estimation import queries as estimation
from shelfscope.market import queries as market
from shelfscope.models import queries as models
from shelfscope.operators import queries as operators
from shelfscope.plans import queries as plans
from shelfscope.pricing import queries as pricing
from shelfscope.quality import queries as quality
from shelfscope.reviews import queries as reviews
from shelfscope.sources import queries as sources
from shelfscope.storage import queries as storage

# Every public function in a package's ``queries`` module takes a SparkSession and a panel or its folder path.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        sources,
        storage,
        operators,
        pricing,
        reviews,
        quality,
        market,
        estimation,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
