"""Versioned Parquet tables and CSV exports in the output folder, with atomic commits.

Every write goes to a new numbered folder, ``<table>/<number>-<kind>-<label>``, and becomes visible only
once it is committed with a success marker. A job can therefore overwrite a table that it is reading, and
a failed job leaves the previous state intact. Each table supports only one writer at a time. This module
never deletes data; ``unused_paths`` lists the folders that a cleanup job can remove.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from itertools import takewhile
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadmill.frames import lookup, project
from leadmill.key_sets import KeySet
from leadmill.sources.csv_files import write_csv
from leadmill.sources.folders import Folder, escape_glob

log = logging.getLogger(__name__)

# A merged part supersedes the preceding appends, starting at the part number stored in its label.
_FULL, ADDED, _MERGED = "full", "added", "merged"
_SUCCESS_MARKER = "_SUCCESS"
_PART_NAME_PATTERN = re.compile(rf"([0-9]+)-({_FULL}|{ADDED}|{_MERGED})(?:-(.+))?")


class _Part(NamedTuple):
    number: int
    kind: str
    label: str | None
    name: str


def count_folders_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest folders to compact (zero or at least three), given their sizes, oldest first.

    Compaction starts at the oldest folder whose newer folders total at least twice its size. This keeps both
    the folder count and the write amplification logarithmic in the size of the table.
    """
    return next(
        (
            len(sizes) - i
            for i in range(len(sizes) - 2)
            if 2 * sizes[i] <= sum(sizes[i + 1 :])
        ),
        0,
    )


class Warehouse:
    """Saves, appends to and loads the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._schemas: dict[str, StructType] = {}

    def _all_parts(self, table: str) -> list[_Part]:
        matches = filter(
            None, map(_PART_NAME_PATTERN.fullmatch, self.folder.names_in(table))
        )
        return sorted(
            _Part(int(match[1]), match[2], match[3], f"{table}/{match[0]}")
            for match in matches
        )

    def _is_complete(self, part: _Part) -> bool:
        return self.folder.has(f"{part.name}/{_SUCCESS_MARKER}")

    def newest(self, table: str) -> str | None:
        """Return the path of the table's latest committed write, relative to the root folder."""
        return next(
            (
                part.name
                for part in reversed(self._all_parts(table))
                if self._is_complete(part)
            ),
            None,
        )

    def _live_parts(self, table: str) -> list[_Part]:
        """Return the latest committed full write and the appends after it, oldest first."""
        live_parts: dict[str, _Part] = {}
        merged_from = inf
        for part in reversed(self._all_parts(table)):
            if part.number < merged_from and self._is_complete(part):
                live_parts.setdefault(part.label or part.name, part)
                if part.kind == _FULL:
                    break
                if part.kind == _MERGED:
                    merged_from = int(part.label)
        return sorted(live_parts.values())

    def publish(
        self,
        name: str,
        write_fn: Callable[[str], None],
        kind: str = _FULL,
        label: str | None = None,
    ) -> str:
        """Call ``write_fn`` with the next numbered folder, commit that folder and return its path."""
        number = max((part.number for part in self._all_parts(name)), default=0) + 1
        part_name = f"{name}/{number:06d}-{kind}" + (f"-{label}" if label else "")
        write_fn(self.folder.child(part_name))
        self.folder.touch(f"{part_name}/{_SUCCESS_MARKER}")
        log.info("Wrote %s", self.folder.child(part_name))
        return self.folder.child(part_name)

    def mark(self, name: str, label: str) -> None:
        """Commit an empty write that records only a ``label``."""
        self.publish(name, lambda _: None, label=label)

    def _write(
        self,
        table: str,
        df: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str],
    ) -> DataFrame:
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        path = self.publish(table, writer.parquet, kind, label)
        self._schemas[path] = df.schema
        return self.read([path])

    def paths(self, table: str) -> list[str]:
        """Return the folders that hold the current contents of a table or export, oldest first."""
        return [self.folder.child(part.name) for part in self._live_parts(table)]

    def unused_paths(self, table: str) -> list[str]:
        """Return the folders that were superseded or left uncommitted by a failed job."""
        live_parts = self._live_parts(table)
        older_parts = (
            part
            for part in self._all_parts(table)
            if live_parts and part.number < live_parts[-1].number
        )
        return [
            self.folder.child(part.name)
            for part in older_parts
            if part not in live_parts
        ]

    def read(self, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
        """Read the given ``paths`` of a table. The schema defaults to that of the last path."""
        patterns = [escape_glob(path) for path in paths]
        if schema is None and paths[-1] not in self._schemas:
            self._schemas[paths[-1]] = self.spark.read.parquet(patterns[-1]).schema
        return self.spark.read.schema(schema or self._schemas[paths[-1]]).parquet(
            *patterns
        )

    def label(self, table: str) -> str | None:
        """Return the label that the table was last saved with, if any."""
        return next((part.label for part in self._live_parts(table)), None)

    def load(self, table: str, label: str | None = None) -> DataFrame | None:
        """Load the table, or return None if it does not exist or was not last saved with the given label."""
        parts = self._live_parts(table)
        if not parts or (label and parts[0].label != label):
            return None
        return self.read([self.folder.child(part.name) for part in parts])

    def save(
        self,
        table: str,
        df: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        return self._write(table, df, _FULL, label, partition_by)

    def _merge_appends(self, table: str) -> None:
        """Compact the newest appends selected by ``count_folders_to_compact``.

        Labelled appends are not compacted because they may still be overwritten.
        """
        parts = reversed(self._live_parts(table))
        parts = list(
            takewhile(
                lambda part: part.kind == _MERGED
                or (part.kind, part.label) == (ADDED, None),
                parts,
            )
        )
        if count := count_folders_to_compact(
            [self.folder.size(part.name) for part in reversed(parts)]
        ):
            oldest_part = parts[count - 1]
            df = self.read([self.folder.child(part.name) for part in parts[:count]])
            self._write(
                table, df, _MERGED, oldest_part.label or str(oldest_part.number), ()
            )

    def append(
        self,
        table: str,
        df: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows and return them as stored, replacing any earlier append with the same label.

        Earlier appends are compacted first if needed, so that small files do not accumulate.
        """
        self._merge_appends(table)
        return self._write(table, df, ADDED, label, partition_by)

    def unseen(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table. Stored keys absent from ``df`` are not shuffled."""
        stored_df = self.load(table)
        if stored_df is None:
            return df
        existing_keys_df = KeySet(project(df, *keys)).pick(project(stored_df, *keys))
        return lookup(df, existing_keys_df.distinct(), keys, "left_anti")

    def append_unseen(
        self, table: str, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append the rows with new keys and return the full table. The operation is idempotent."""
        self.append(table, project(self.unseen(table, df, keys), *df.columns))
        return self.load(table)

    def stage(
        self, table: str, label: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Reuse the table if it was last committed with this label; otherwise build and save it."""
        stored_df = self.load(table, label)
        if stored_df is None:
            return self.save(table, build_fn(), label)
        log.info("Reusing %s", self.folder.child(table))
        return stored_df

    def export(
        self, name: str, df: DataFrame, columns: Sequence[str], *, bom: bool
    ) -> str:
        """Overwrite the CSV export ``exports/<name>`` and return the folder that contains its files."""
        return self.publish(
            f"exports/{name}", lambda path: write_csv(df, path, columns, bom=bom)
        )
