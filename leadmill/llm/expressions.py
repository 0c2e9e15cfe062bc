"""SQL expression builders for processing token arrays within a single row."""

from __future__ import annotations


def let(body: str, /, **bindings: str) -> str:
    """Return SQL that evaluates each binding once, in order, and then evaluates ``body``.

    Catalyst inlines a derived column into any lambda that references it, so it is recomputed for every
    array element. Lambda variables are not inlined.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def hash_pairs(values: str, distance: int = 1) -> str:
    """Return SQL that hashes each array element together with the element ``distance`` positions after it."""
    pair_count = f"greatest(size({values}) - {distance}, 0)"
    left = f"slice({values}, 1, {pair_count})"
    right = f"slice({values}, {distance + 1}, {pair_count})"
    return f"zip_with({left}, {right}, (one, other) -> xxhash64(one, other))"
