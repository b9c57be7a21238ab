"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from txfeatures.plans import (
    archive,
    backfill,
    features,
    history,
    ingestion,
    lifecycle,
    live,
    models,
    monitoring,
    reports,
    streams,
)

_MODULES = (
    ingestion,
    archive,
    live,
    history,
    backfill,
    lifecycle,
    monitoring,
    features,
    streams,
    reports,
    models,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}
