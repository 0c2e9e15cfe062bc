"""Skew handling for joins: hot key detection and salting.

Adaptive query execution (AQE) splits a partition only when its compressed size is an outlier. Narrow rows
that share a key compress so well that a key holding a third of all rows can go undetected, so these joins
use row counts instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from leadmill.frames import add_columns, lookup, project, sort
from leadmill.functions.sql import map_lookup
from leadmill.runtime import get_broadcast_threshold, estimate_size_bytes

_MAX_HOT_KEYS = 100
# Salt buckets hash to arbitrary partitions, so a key gets several for each partition that it would fill.
_SALT_BUCKETS_PER_PARTITION = 8
# People from the same search response share an ``ord``, so ``person_no`` is needed to tell them apart.
_POSITION_COLUMNS = ("ord", "person_no")


def _hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return salt bucket counts, by key hash, for keys that would fill over half of a shuffle partition.

    Exact counts are computed in one pass over the key columns. Only the 100 most frequent keys are
    considered, which covers every key with more than 1% of the rows.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        project(rows.dropna(subset=list(keys)), key=_hash_expr(keys))
        .rollup("key")
        .count()
    )
    top_counts = dict(
        sort(key_counts, ["count DESC", "key"]).limit(_MAX_HOT_KEYS + 1).collect()
    )
    total_rows = top_counts.pop(None, 0)
    return {
        key: _SALT_BUCKETS_PER_PARTITION * num_partitions * count // total_rows
        for key, count in top_counts.items()
        if 2 * count * num_partitions > total_rows
    }


class SaltedKeys:
    """Salted joins that spread each hot key's rows across salt buckets and replicate its lookup rows to each bucket.

    Keys in ``source_df`` are counted at most once. This costs an extra scan, so it should be materialized or cheap to
    recompute. The counts can be reused for any join of rows derived from it, since the choice of salted keys does not
    affect results. Counting is skipped if either side is small enough to broadcast.
    """

    def __init__(self, source_df: DataFrame, keys: Sequence[str]):
        self._counted, self._keys = source_df, keys

    @cached_property
    def _lanes(self) -> dict[int, int]:
        return (
            {} if _is_small(self._counted) else find_hot_keys(self._counted, self._keys)
        )

    def lookup(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Return the same result as an unsalted ``lookup``. ``rows`` needs an ``ord`` column to derive the salt from."""
        if _is_small(table) or not self._lanes:
            return lookup(rows, table, self._keys, how)
        bucket_count_expr = (
            f"coalesce({map_lookup(_hash_expr(self._keys), self._lanes)}, 1)"
        )
        position_hash_expr = _hash_expr(
            [name for name in _POSITION_COLUMNS if name in rows.columns]
        )
        rows = add_columns(
            rows, _lane=f"int(pmod({position_hash_expr}, {bucket_count_expr}))"
        )
        table = add_columns(
            table, _lane=f"explode(sequence(0, {bucket_count_expr} - 1))"
        )
        return lookup(rows, table, [*self._keys, "_lane"], how).drop("_lane")


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a single salted join, detecting hot keys from ``rows``."""
    return SaltedKeys(rows, keys).lookup(rows, table, how)
