"""Readers for the input folder, which has one file or folder per table. Every read uses a declared schema."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_columns,
    first_per_key,
    add_row_number,
    project,
    union,
)
from leadmill.functions.sql import literal
from leadmill.schemas import SCHEMAS, build_schema
from leadmill.sources.csv_files import read_csv_by_header
from leadmill.sources.folders import Folder, escape_glob

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "json")

# Below this size per core, a table may have too few files or row groups to use all cores.
_SPLITTABLE_BYTES_PER_CORE = 16 << 20


class _Overlay(NamedTuple):
    """Landed rows appended to a stored table at read time.

    Adding ``shift`` to their ``ord`` orders them after ``last``, the upper bound of the stored ``ord`` values.
    """

    rows: DataFrame
    count: int
    last: int
    shift: int


class Inputs:
    """Reads ``<table>.parquet``, ``<table>.csv`` or ``<table>.json`` (JSON lines) from a folder.

    If ``before`` is set, tables with an arrival timestamp are filtered to rows that arrived before that time.
    ``landed`` may return additional rows for a table from an append-only source. They are read in place
    and ordered after all rows in the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        before: datetime | None = None,
        landed: Callable[[str], DataFrame | None] = lambda _: None,
    ):
        self.spark = spark
        self._before = before
        self._shows_rest = False
        self._landed = landed
        self.folder = Folder(spark, path)
        self._stored, self._layer = cache(self._read), cache(self._find_layer)
        self._states: dict[str, str] = {}

    def split(self, cutoff: datetime) -> tuple[Inputs, Inputs]:
        """Split the inputs into rows that arrived before ``cutoff`` and all remaining rows.

        Tables without an arrival timestamp are unfiltered in both. Both share this instance's cached file
        listings and fingerprints, so a new file is visible to all three instances or to none.
        """
        earlier, later = copy(self), copy(self)
        earlier._before = later._before = cutoff
        earlier._shows_rest, later._shows_rest = False, True
        return earlier, later

    def _file_name(self, table: str) -> str | None:
        names = (f"{table}.{extension}" for extension in FORMATS)
        return next((name for name in names if self.folder.has(name)), None)

    def has(self, table: str) -> bool:
        """Return whether the table exists in any supported format or has landed rows."""
        return bool(self._file_name(table) or self._layer(table))

    def _find_layer(self, table: str) -> _Overlay | None:
        landed_df = self._landed(table)
        if landed_df is None:
            return None
        row_count, first_ord = aggregate(
            landed_df, count="count(*)", first="coalesce(min(ord), 0)"
        ).first()
        last_ord = first_ord - 1
        if self._file_name(table):
            (last_ord,) = aggregate(
                self._stored(table), last=f"greatest(max(ord), {last_ord})"
            ).first()
        return _Overlay(landed_df, row_count, last_ord, last_ord + 1 - first_ord)

    def table(self, table: str) -> DataFrame:
        """Read a table. CSV rows without ``ord`` are numbered by file name, then by position in the file."""
        overlay = self._layer(table)
        predicate = self.shown(table)
        dfs = [self._stored(table)] if not overlay or self._file_name(table) else []
        if overlay:
            dfs.append(
                project(
                    add_or_replace_columns(overlay.rows, ord=f"ord + {overlay.shift}L"),
                    *SCHEMAS[table].names,
                )
            )
        return union(dfs).filter(predicate) if predicate else union(dfs)

    def with_origin(self, table: str, df: DataFrame) -> DataFrame:
        """Add lineage columns derived from the table's ``ord``.

        ``origin`` is the row's source (stored or landed), and ``origin_ord`` is its ``ord`` in that source.
        """
        overlay = self._layer(table)
        is_landed, offset = (
            (f"ord > {overlay.last}", overlay.shift) if overlay else ("false", 0)
        )
        origin_ord = f"ord - if({is_landed}, {offset}, 0)"
        return add_columns(
            df, origin=f"if({is_landed}, 'landed', 'stored')", origin_ord=origin_ord
        )

    def shown(self, table: str) -> str | None:
        """Return the SQL predicate that filters the table by arrival time, or None if no filter applies."""
        arrival_col = next(
            (name for name in SCHEMAS[table].names if name.endswith("_at")), None
        )
        is_earlier = (
            arrival_col and self._before and f"{arrival_col} < {literal(self._before)}"
        )
        return (
            f"({is_earlier}) IS NOT TRUE"
            if is_earlier and self._shows_rest
            else is_earlier
        )

    def _read(self, table: str) -> DataFrame:
        name = self._file_name(table)
        schema = SCHEMAS[table]
        if name is None:
            raise FileNotFoundError(f"No table {table} in {self.folder.path}")
        path = self.folder.child(name)
        extension = name.rpartition(".")[2]
        if extension != "csv":
            return (
                self.spark.read.schema(schema).format(extension).load(escape_glob(path))
            )
        df = read_csv_by_header(self.spark, [path], schema)
        df = add_row_number(df, ["_file", "_position"], "_row")
        return project(
            add_or_replace_columns(df, ord="coalesce(ord, _row)"), *schema.names
        )

    def any_of(self, *tables: str) -> list[DataFrame]:
        """Read alternative source tables, at least one of which must exist.

        Each missing table logs a warning and is returned as an empty DataFrame.
        """
        missing = [table for table in tables if not self.has(table)]
        if len(missing) == len(tables):
            raise FileNotFoundError(
                f"None of {', '.join(tables)} is in {self.folder.path}"
            )
        for table in missing:
            log.warning(
                "Table %s is not in %s; going on without it", table, self.folder.path
            )
        return [
            (
                self.spark.createDataFrame([], SCHEMAS[table])
                if table in missing
                else self.table(table)
            )
            for table in tables
        ]

    def spread(self, table: str, df: DataFrame | None = None) -> DataFrame:
        """Return the table, or ``df`` if given, repartitioned across all cores if the table is too small to split.

        Use this when processing the rows is far more expensive than shuffling them.
        """
        df = self.table(table) if df is None else df
        name = self._file_name(table)
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            name and self.folder.size(name) < num_cores * _SPLITTABLE_BYTES_PER_CORE
        )
        return df.repartition(num_cores, "ord") if is_small else df

    def stream(self, table: str, options: Mapping[str, str]) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        # Spark requires a directory unless the path is a glob pattern, which can also match a single file.
        pattern = f"{escape_glob(self.folder.path)}/{{{table}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(pattern)
        )

    def fingerprint(self, tables: Sequence[str], *parameters: object) -> str:
        """Return a short hash that changes when any of the tables or parameters changes."""
        for table in tables:
            if table not in self._states:
                overlay = self._layer(table)
                landed_suffix = f" and {overlay.count} landed rows" if overlay else ""
                self._states[table] = (
                    self.folder.state(self._file_name(table) or table) + landed_suffix
                )
        states = [(self._states[table], self.shown(table)) for table in tables]
        return hashlib.sha256(repr((states, parameters)).encode()).hexdigest()[:16]


def choose_files(
    spark: SparkSession, explicit_path: str | None, batch_paths: Sequence[str]
) -> list[str]:
    """Return the explicit path if given, else the batch paths if they all exist, else an empty list."""
    if explicit_path:
        return [explicit_path]
    return (
        list(batch_paths)
        if all(Folder(spark, path).has("") for path in batch_paths)
        else []
    )


def read_company_list(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``domain`` and ``company_id`` from CSV files, keeping the first occurrence of each domain."""
    companies_df = union(
        add_columns(
            read_csv_by_header(spark, [path], build_schema("domain company_id")),
            _list=str(index),
        )
        for index, path in enumerate(paths)
    )
    deduped_df = first_per_key(
        companies_df, ["domain"], ["_list", "_file", "_position"]
    )
    return project(deduped_df, "domain", "company_id")
