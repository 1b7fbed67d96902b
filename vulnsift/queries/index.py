"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vulnsift.queries import (
    catalogue,
    feeds,
    mitre,
    models,
    nvd,
    reports,
    scoring,
    streams,
    watchlist,
)

TOPICS = (reports, catalogue, nvd, mitre, feeds, scoring, watchlist, streams, models)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
