"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadmill.plans import (
    captures,
    companies,
    end_to_end,
    exports,
    landed,
    leads,
    models,
    people,
    recovery,
    refresh,
    reports,
    signals,
    top_up,
)
from leadmill.streaming import ingest, scores
from leadmill.streaming import people as people_streams
from leadmill.streaming import signals as signal_streams

_JOB_MODULES = (
    captures,
    landed,
    companies,
    refresh,
    people,
    leads,
    top_up,
    signals,
    recovery,
    exports,
    reports,
    end_to_end,
    models,
    ingest,
    people_streams,
    signal_streams,
    scores,
)


def _is_job(name: str, member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(name, member, module.__name__)
}
