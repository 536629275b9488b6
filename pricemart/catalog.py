"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricemart.plans import (
    analysis,
    build,
    extract,
    handover,
    incremental,
    learning,
    load,
    lookups,
    marts,
    publishing,
    quality,
    revisions,
    stored,
)
from pricemart.streaming import marts as live_marts
from pricemart.streaming import monitors, requests

_WRITE_MODULES = (
    extract,
    handover,
    load,
    marts,
    build,
    incremental,
    revisions,
    publishing,
)
_READ_MODULES = (stored, quality, lookups, analysis, learning)
_STREAMING_MODULES = (live_marts, monitors, requests)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (*_WRITE_MODULES, *_READ_MODULES, *_STREAMING_MODULES)
    for name in module.__all__
}
