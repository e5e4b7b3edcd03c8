"""Registry of all built-in queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gramloom.plans import (
    audits,
    corpus,
    estimates,
    evaluation,
    history,
    learning,
    lexicon,
    models,
    serving,
    stages,
    streams,
)

_QUERY_MODULES = (
    corpus,
    stages,
    models,
    audits,
    serving,
    evaluation,
    history,
    lexicon,
    estimates,
    learning,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
