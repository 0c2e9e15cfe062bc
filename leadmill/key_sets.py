"""Filter a large table by a much smaller set of keys at scan time, without shuffling the full table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.frames import (
    aggregate,
    add_pushdown_barrier,
    add_columns,
    lookup,
    project,
    union,
)
from leadmill.runtime import get_broadcast_threshold, materialize

NUM_HASH_BUCKETS = 1024

# Four keys per 64-bit word and four bits per key give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# Caps the filter at 8 MB. Above four million keys the false positive rate rises, but there are no false negatives.
_MOST_WORDS = 1 << 20
_BYTES_PER_HASH_ENTRY = 32


def hash_bucket(column: str) -> str:
    """Build a SQL expression that hashes a column into one of ``NUM_HASH_BUCKETS`` buckets."""
    return f"int(pmod(xxhash64({column}), {NUM_HASH_BUCKETS}))"


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, num_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``keys``.

    The Bloom filter is sized from ``num_keys``, up to a fixed limit. ``keys`` should be materialized,
    and is counted if ``num_keys`` is omitted.
    """
    num_words = min(
        (keys.count() if num_keys is None else num_keys) // _KEYS_PER_WORD + 1,
        _MOST_WORDS,
    )
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"int(pmod(shiftright(_hash, {6 * _BITS_PER_KEY}), {num_words}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bitmasks_df = union(
        [
            project(project(keys, _hash=hash_expr), word=word_index, bits=bitmask),
            project(
                keys.sparkSession.range(0, num_words, numPartitions=1),
                word="int(id)",
                bits="0L",
            ),
        ]
    )
    sorted_words = "sort_array(collect_list(struct(word, bits))).bits"
    bloom_filter = aggregate(
        aggregate(bitmasks_df, ["word"], bits="bit_or(bits)"), bits=sorted_words
    ).scalar()
    might_contain = F.get(bloom_filter, F.expr(word_index)).bitwiseAND(
        F.expr(bitmask)
    ) == F.expr(bitmask)
    df = add_pushdown_barrier(add_columns(df, _hash=hash_expr), "_hash")
    return df.filter(might_contain).drop("_hash"), df.filter(~might_contain).drop(
        "_hash"
    )


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, num_keys: int | None = None
) -> DataFrame:
    """Return all rows that match ``keys``, plus some false positives. See ``split_by_bloom_filter``."""
    return split_by_bloom_filter(df, keys, num_keys)[0]


class KeySet:
    """A materialized set of distinct join keys, excluding any that contain a null.

    ``rows`` holds the keys, and ``slots`` lists the hash buckets of the first key column.
    """

    def __init__(self, keys: DataFrame):
        self.columns = keys.columns
        self.rows = materialize(keys.dropna().distinct())
        self.count, estimated_bytes, self.slots = aggregate(
            self.rows,
            count="count(*)",
            size=f"coalesce(sum(octet_length(string(struct(*))) + {_BYTES_PER_HASH_ENTRY}), 0)",
            slots=f"sort_array(collect_set({hash_bucket(self.columns[0])}))",
        ).first()
        self._is_small = estimated_bytes <= get_broadcast_threshold(keys.sparkSession)

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys, using a left semi join.

        The keys are broadcast if they fit within the session's broadcast threshold. Otherwise ``df`` is
        prefiltered with a Bloom filter so that only candidate rows are shuffled.
        """
        if self._is_small:
            matched_df = df.join(F.broadcast(self.rows), self.columns, "left_semi")
        else:
            matched_df = lookup(
                apply_bloom_filter(df, self.rows, self.count),
                self.rows,
                self.columns,
                "left_semi",
            )
        return project(matched_df, *df.columns)
