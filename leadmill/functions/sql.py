"""Builders for Spark SQL literals and common expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

Scalar = str | int | float | bool | date | None


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. All configurable values enter expressions through this function."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Spark applies ${name} variable substitution even inside quotes, so escape that as well.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    return str(value)


def literal_list(values: Iterable[Scalar]) -> str:
    """Render values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def is_in(value: str, allowed_values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``allowed_values`` is empty."""
    literals = literal_list(allowed_values)
    return f"({value} IN ({literals}))" if literals else "false"


def case_when(
    branches: Iterable[tuple[str, str | int]], otherwise: str | int = "NULL"
) -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return (
        f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else str(otherwise)
    )


def coalesce(values: Iterable[str]) -> str:
    """Return the first non-null value."""
    return f"coalesce({', '.join(values)})"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def map_lookup(key: str, mapping: Mapping[Scalar, Scalar]) -> str:
    """Look up the key in a literal map, returning null if it is missing."""
    entries = literal_list(item for pair in mapping.items() for item in pair)
    return f"try_element_at(map({entries}), {key})"


def find_first(array: str, predicate: str) -> str:
    """Return the first array element that satisfies a SQL lambda such as ``x -> x > 0``, or null."""
    return f"get(filter({array}, {predicate}), 0)"


def first_non_null(array: str) -> str:
    """Return the first non-null array element, or null if there is none."""
    return find_first(array, "candidate -> candidate IS NOT NULL")
