"""Sum corpus-level statistics over each row's items, such as the corpus frequencies of a document's words.

The lookup table grows with the corpus, so it cannot be broadcast. Joining it to every occurrence would
shuffle several times the size of the corpus, with the most frequent items as hot keys. Instead, a fixed
number of the most frequent items is broadcast for a map-side lookup, and only the rest are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from leadmill.frames import aggregate, add_columns, lookup, project, sort


class BagBatch(NamedTuple):
    """Row ``keys`` and sparse item counts: ``items[i]`` occurs ``times[i]`` times in row ``owners[i]``."""

    keys: pa.RecordBatch
    owners: np.ndarray
    items: pa.DictionaryArray
    times: np.ndarray


BagReader = Callable[[Iterator[pa.RecordBatch]], Iterator[BagBatch]]


def _split_by_frequency(
    batches: Iterator[pa.RecordBatch], read: BagReader, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each input row, yield a null-item row with the sums over its frequent items, plus one row per rare entry."""
    frequent_items, values = frequent.value["item"], frequent.value.drop_columns("item")
    values = {
        name: np.append(values[name].to_numpy(), 0) for name in values.column_names
    }

    def build_batch(
        keys: pa.RecordBatch,
        items: pa.Array,
        counts: np.ndarray,
        sums: list[np.ndarray],
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [*keys.columns, items, counts, *sums],
            [*keys.column_names, "item", "times", *values],
        )

    for keys, row_indices, items, counts in read(batches):
        lookup_indices = (
            pc.index_in(items.dictionary, frequent_items)
            .fill_null(-1)
            .to_numpy()[items.indices.to_numpy()]
        )
        sums = [np.zeros(len(keys), column.dtype) for column in values.values()]
        for total, column in zip(sums, values.values(), strict=True):
            np.add.at(total, row_indices, column[lookup_indices] * counts)
        yield build_batch(
            keys,
            pa.nulls(len(keys), frequent_items.type),
            np.ones(len(keys), np.int64),
            sums,
        )
        rare_indices = np.flatnonzero(lookup_indices < 0)
        zero_sums = [np.zeros(len(rare_indices), total.dtype) for total in sums]
        yield build_batch(
            keys.take(row_indices[rare_indices]),
            items.take(rare_indices).dictionary_decode(),
            counts[rare_indices],
            zero_sums,
        )


def sum_over_items(
    df: DataFrame,
    key_cols: Sequence[str],
    read: BagReader,
    lookup_df: DataFrame,
    max_broadcast_items: int,
) -> DataFrame:
    """Sum the values in ``lookup_df`` over each row's items, grouped by the integer ``key_cols`` that ``read`` emits.

    ``lookup_df`` has one row per ``item``, with its ``frequency`` and value columns of type long or double. At most
    ``max_broadcast_items`` items are broadcast. Items with a null frequency are never broadcast; use this for items
    of unbounded size. Items missing from ``lookup_df`` contribute zero. Rows with the same key must be exact
    duplicates and are counted once.
    """
    dtypes = dict(lookup_df.dtypes)
    value_cols = [name for name in dtypes if name not in ("item", "frequency")]
    frequent = sort(
        lookup_df.filter("frequency IS NOT NULL"), ["frequency DESC", "item"]
    ).limit(max_broadcast_items)
    frequent = df.sparkSession.sparkContext.broadcast(
        frequent.drop("frequency").toArrow().combine_chunks()
    )
    schema_fields = [
        *((key, "long") for key in key_cols),
        ("item", dtypes["item"]),
        ("times", "long"),
    ]
    schema_fields += [(name, dtypes[name]) for name in value_cols]
    entries_df = df.mapInArrow(
        partial(_split_by_frequency, read=read, frequent=frequent),
        ", ".join(map(" ".join, schema_fields)),
    )

    # The join uses ``ord`` as a salt to spread null-item rows across partitions.
    entries_df = add_columns(entries_df, ord=f"xxhash64({', '.join(key_cols)})")
    joined_df = lookup(
        entries_df,
        project(lookup_df, "item", rare=f"struct({', '.join(value_cols)})"),
        ["item"],
    )
    return aggregate(
        joined_df,
        key_cols,
        **{
            name: f"sum(coalesce(times * rare.{name}, {name})) {'/' if dtypes[name] == 'double' else 'div'} "
            "count_if(item IS NULL)"
            for name in value_cols
        },
    )
