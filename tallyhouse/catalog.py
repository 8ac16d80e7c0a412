"""Registry of built-in jobs: the public functions of each package's `jobs` module, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.incremental import jobs as incremental
from tallyhouse.ingest import jobs as ingest
from tallyhouse.learning import jobs as learning
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.reports import jobs as reports

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (ingest, plans, incremental, quality, reports, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
