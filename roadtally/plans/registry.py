"""Registry of jobs by name. Every public function defined in a job module is registered."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from roadtally.plans import audits, estimates, reports, streams, tables, updates

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (tables, updates, streams, audits, reports, estimates)
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
