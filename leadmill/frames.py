"""DataFrame helpers that stay distributed under heavy key skew.

Sort orders are lists of SQL expressions, each optionally followed by `` DESC``. Every sort order in this
library ends with a unique tiebreaker column, so results do not depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.functions.sql import literal, literal_list
from leadmill.runtime import materialize

# monotonically_increasing_id() stores the position within a partition in its low 33 bits.
_POSITION_BITS = 33
# Rows whose unique ``ord`` values differ only in this many low bits form a block of at most 65,536 rows.
_BLOCK_BITS = 16
# Spark's default for spark.sql.optimizer.windowGroupLimitThreshold.
_GROUP_LIMIT_THRESHOLD = 1000


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def project(df: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select columns and aliased expressions. An expression may reference an earlier alias."""
    return df.selectExpr(*kept, *_alias_expressions(expressions))


def add_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Append columns defined by SQL expressions."""
    return project(df, "*", **expressions)


def add_or_replace_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. References to a replaced column resolve to its original value."""
    replaced_cols = [name for name in df.columns if name in expressions]
    return project(
        df,
        f"* EXCEPT ({', '.join(replaced_cols)})" if replaced_cols else "*",
        **expressions,
    )


def conform_to_schema(df: DataFrame, schema: StructType, *extra_cols: str) -> DataFrame:
    """Select the schema's columns, filling missing ones with null, followed by ``extra_cols``."""
    existing_cols = set(df.columns)
    columns = (
        (
            field.name
            if field.name in existing_cols
            else f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        )
        for field in schema
    )
    return project(df, *columns, *extra_cols)


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters and joins from recomputing expensive derived columns.

    Catalyst pushes a predicate down by inlining the expression of each column it references, which
    repeats regex matching and JSON parsing. It cannot push such a predicate through a generator.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def aggregate(df: DataFrame, keys: Sequence[str] = (), /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute named aggregates. With no keys, return exactly one row."""
    if not keys:
        return project(df, **measures)
    return df.groupBy(*keys).agg(*map(F.expr, _alias_expressions(measures)))


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    combined_df = union(
        [add_columns(left_df, _side="1"), add_columns(right_df, _side="-1")]
    )
    return (
        aggregate(combined_df, left_df.columns, _surplus="sum(_side)")
        .filter("_surplus <> 0")
        .drop("_surplus")
    )


def sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally using range partitioning."""
    sort_keys = [
        (
            F.expr(key.removesuffix(" DESC")).desc()
            if key.endswith(" DESC")
            else F.expr(key)
        )
        for key in order
    ]
    return df.orderBy(*sort_keys)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this filter as a partial ``WindowGroupLimit``: each task shuffles at most ``limit``
    rows per key, so hot keys are reduced map-side. Spark skips this optimization for large limits, so
    in that case each key is first salted into one bucket per shuffle partition and limited per bucket.
    """

    def rank_and_limit(rows: DataFrame, *salt_exprs: str) -> DataFrame:
        window = f"PARTITION BY {', '.join([*keys, *salt_exprs])} ORDER BY {', '.join(order)}"
        return add_columns(rows, **{rank_col: f"row_number() OVER ({window})"}).filter(
            f"{rank_col} <= {limit}"
        )

    if limit > _GROUP_LIMIT_THRESHOLD:
        num_buckets = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        df = rank_and_limit(
            df, f"pmod(xxhash64({order[-1].removesuffix(' DESC')}), {num_buckets})"
        ).drop(rank_col)
    return rank_and_limit(df)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first complete row per key, reducing before the shuffle. Null keys compare equal."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def top_n_rows(
    df: DataFrame, order: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered from 1. Each task emits at most ``limit`` rows."""
    top_df = sort(df, order).limit(limit)
    return add_columns(
        top_df, **{rank_col: f"row_number() OVER (ORDER BY {', '.join(order)})"}
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table whose join keys have the same names and types.

    Spark broadcasts the table if its measured size is small, and otherwise splits a hot key's rows
    across tasks. Skew join optimization only applies when the join has its own shuffle on both sides,
    not when it shares partitioning with the aggregate that built the table or with the next step. Adding
    a hash of the keys as an extra join key forces those shuffles. Rows with a null key never match, so
    their hash is salted with ``ord`` to spread them across partitions.
    """
    hash_inputs = list(keys)
    if how in ("left", "left_anti") and "ord" in rows.columns:
        hash_inputs.append(
            f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, ord, NULL)"
        )
    rows = add_columns(rows, _route=f"xxhash64({', '.join(hash_inputs)})")
    table = add_columns(table, _route=f"xxhash64({', '.join(keys)})")
    return rows.join(table, ["_route", *keys], how).drop("_route")


def add_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers from 1, globally or per group of the non-null ``within`` columns.

    A window function would send an entire group to one task. Instead, the rows are range-sorted, which
    spreads a large group across partitions, and materialized. Each row's position is then offset by the
    row count of the preceding partitions. Without ``within``, the result is in sort order.
    """
    indexed_df = add_columns(
        sort(df, [*within, *order]), _slot="monotonically_increasing_id()"
    )
    indexed_df = add_columns(
        materialize(indexed_df), _part=f"int(shiftright(_slot, {_POSITION_BITS}))"
    )
    partition_stats_df = aggregate(
        indexed_df, ["_part", *within], _rows="count(*)", _first="min(_slot)"
    )
    if within:
        preceding_rows = (
            f"sum(_rows) OVER (PARTITION BY {', '.join(within)} ORDER BY _part) - _rows"
        )
        offsets_df = project(
            partition_stats_df, "_part", *within, _shift=f"{preceding_rows} - _first"
        )
        indexed_df = lookup(indexed_df, offsets_df, ["_part", *within])
        offset = "_shift"
    else:
        # Collects only one count per partition, regardless of the number of rows.
        partition_sizes = {
            row["_part"]: row["_rows"] for row in partition_stats_df.collect()
        }
        counts = (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        )
        preceding_rows = (
            f"get(array({literal_list(accumulate(counts, initial=0))}), _part)"
        )
        offset = f"{preceding_rows} - shiftleft(bigint(_part), {_POSITION_BITS})"
    return add_columns(indexed_df, **{output_col: f"_slot + {offset} + 1"}).drop(
        "_slot", "_part", "_shift"
    )


def concat_ordered(
    df: DataFrame,
    key: str,
    entry: str,
    separator: str,
    before_ord: Sequence[str] = (),
    after_ord: Sequence[str] = (),
) -> DataFrame:
    """Concatenate each key's entries in ``ord`` order, returning ``entries`` (count), ``first_entry`` and ``text``.

    Aggregation runs in two stages. Bounded blocks of adjacent rows are first sorted and concatenated in
    parallel, so the final task for a key only has to merge those partial results into a single value.
    """

    def concat_groups(
        partials_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        sorted_partials = (
            f"sort_array(collect_list(struct({', '.join(order)}, first_entry, text)))"
        )
        return project(
            aggregate(
                partials_df, keys, entries="sum(entries)", _pieces=sorted_partials
            ),
            *keys,
            "entries",
            first_entry="_pieces[0].first_entry",
            text=f"array_join(_pieces.text, {literal(separator)})",
        )

    block_keys = [*before_ord, "_block"]
    rows = project(
        df,
        key,
        *before_ord,
        "ord",
        *after_ord,
        _block=f"shiftright(ord, {_BLOCK_BITS})",
        text=entry,
    )
    rows = add_columns(rows, entries="1", first_entry="text")
    return concat_groups(
        concat_groups(rows, [key, *block_keys], ["ord", *after_ord]), [key], block_keys
    )


def concat_in_blocks(
    df: DataFrame,
    key: str,
    entry: str,
    separator: str,
    order: Sequence[str],
    block_size: int,
    skipped: int = 0,
) -> DataFrame:
    """Concatenate each key's sorted entries, after the first ``skipped``, in blocks of at most ``block_size``.

    Each output row has a 1-based ``block_no``, an ``entries`` count and the concatenated ``text``. Unlike
    ``concat_ordered``, no task or value has to hold an entire key, so a key may have any number of entries.
    """
    if block_size < 1:
        raise ValueError("A block must hold at least one entry.")
    numbered_df = add_row_number(
        project(df, key, *order, _entry=entry), order, "_place", within=[key]
    )
    blocks_df = add_columns(
        numbered_df.filter(f"_place > {skipped}"),
        block_no=f"(_place - {skipped + 1}) div {block_size} + 1",
    )
    text = f"array_join(sort_array(collect_list(struct(_place, _entry)))._entry, {literal(separator)})"
    return aggregate(blocks_df, [key, "block_no"], entries="count(*)", text=text)
