"""Merge-on-read Parquet tables that support upserts, partitioned by a hash bucket of the key.

Each write adds one folder per bucket, ``<write>/rows/_bucket=<n>``, containing only the changed keys. It also
compacts a few buckets by merging in their newest folders. Its ``folders.json`` manifest lists the live folders.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from leadmill.frames import (
    aggregate,
    add_columns,
    conform_to_schema,
    lookup,
    project,
    union,
)
from leadmill.functions.sql import is_in
from leadmill.key_sets import NUM_HASH_BUCKETS, KeySet, hash_bucket
from leadmill.runtime import materialize
from leadmill.sources.warehouse import ADDED, Warehouse, count_folders_to_compact

_MANIFEST_FILE = "folders.json"
_METADATA_COLUMNS = ("_present", "_write", "_slot")


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table in which each write replaces the rows for some keys and leaves the rest unchanged.

    Reads return the latest version of each key. Keys must not be null. The number of ``buckets`` is fixed by the
    first write. Each write compacts at most a quarter of them, and write amplification is logarithmic. Files are
    sorted by the key's hash (``_slot``), so reading a few keys skips most Parquet pages.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    buckets: int = 8
    partition_by: Sequence[str] = ()

    def _listing(self) -> dict:
        """Load the manifest: the number of ``writes``, the ``schema``, and ``buckets`` as folder-to-size mappings."""
        latest_write = self.warehouse.newest(self.name)
        if latest_write is None:
            return {
                "writes": 0,
                "buckets": [{} for _ in range(min(self.buckets, NUM_HASH_BUCKETS))],
            }
        return json.loads(
            self.warehouse.folder.read_text(f"{latest_write}/{_MANIFEST_FILE}")
        )

    def _scan(self, manifest: dict, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = list(map(self.warehouse.folder.child, folders))
        if not paths:
            return conform_to_schema(self.warehouse.spark.range(0).select(), schema)
        # Spark's partition discovery does not support multiple root paths in one read.
        path_groups = [[path] for path in paths] if self.partition_by else [paths]
        return union(self.warehouse.read(group, schema) for group in path_groups)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        last_writes_df = aggregate(changes_df, self.keys, _write="max(_write)")
        return project(
            lookup(changes_df, last_writes_df, [*self.keys, "_write"], "left_semi"),
            *changes_df.columns,
        )

    def _compacted(self, manifest: dict) -> list[DataFrame]:
        """Remove the folders due for compaction from the manifest, in place, and return the rows to rewrite.

        Tombstones are retained only for buckets that still have older folders.
        """
        buckets = manifest["buckets"]
        counts = {
            bucket: count_folders_to_compact(list(sizes.values()))
            for bucket, sizes in enumerate(buckets)
        }
        to_compact = sorted(filter(counts.get, counts), key=counts.get, reverse=True)[
            : (len(buckets) + 3) // 4
        ]
        folders = [
            buckets[bucket].popitem()[0]
            for bucket in to_compact
            for _ in range(counts[bucket])
        ]
        has_older_rows = is_in(
            f"_slot % {len(buckets)}",
            (bucket for bucket in to_compact if buckets[bucket]),
        )
        return (
            [
                self._latest(self._scan(manifest, folders)).filter(
                    f"_present OR {has_older_rows}"
                )
            ]
            if to_compact
            else []
        )

    def writes(self) -> int:
        """Return the number of committed writes."""
        return self._listing()["writes"]

    def upsert(self, df: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """Insert or replace the rows for the keys in ``df`` and return them as stored.

        Keys in ``touched`` that have no row in ``df`` are deleted. The operation is idempotent.
        """
        manifest, folder = self._listing(), self.warehouse.folder
        changes_df = add_columns(df, _present="true")
        if touched is not None:
            changes_df = union(
                [changes_df, project(touched, *self.keys, _present="false")]
            )
        changes_df = add_columns(
            changes_df,
            _write=str(manifest["writes"] + 1),
            _slot=hash_bucket(self.keys[0]),
        )
        output_df = add_columns(
            union([changes_df, *self._compacted(manifest)]),
            _bucket=f"_slot % {len(manifest['buckets'])}",
        )
        output_df = output_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", *self.partition_by, "_slot"
        )
        manifest |= {
            "writes": manifest["writes"] + 1,
            "schema": changes_df.schema.jsonValue(),
        }
        new_folders = []

        def write_buckets(path: str) -> None:
            output_df.write.partitionBy("_bucket", *self.partition_by).parquet(
                f"{path}/rows"
            )
            part_name = path.removeprefix(folder.child(""))
            for name in folder.names_in(f"{part_name}/rows"):
                if bucket := name.partition("_bucket=")[2]:
                    new_folders.append(f"{part_name}/rows/{name}")
                    manifest["buckets"][int(bucket)][new_folders[-1]] = folder.size(
                        new_folders[-1]
                    )
            folder.write_text(f"{part_name}/{_MANIFEST_FILE}", json.dumps(manifest))

        self.warehouse.publish(self.name, write_buckets, ADDED)
        return (
            self._scan(manifest, new_folders)
            .filter(f"_present AND _write = {manifest['writes']}")
            .drop(*_METADATA_COLUMNS)
        )

    def offer(self, df: DataFrame, wins: str) -> DataFrame:
        """Upsert the rows whose key is new or that satisfy the SQL condition ``wins``.

        ``df`` must have one row per key. The condition can reference the existing row as ``held``.
        Returns all input rows, materialized, so that a replayed batch still sees every key it affects.
        """
        if not self.writes():
            return self.upsert(df)
        df = materialize(df)
        existing_df = project(
            self.read(only=project(df, *self.keys)), *self.keys, held="struct(*)"
        )
        updates_df = lookup(df, existing_df, self.keys).filter(
            f"held.{self.keys[0]} IS NULL OR {wins}"
        )
        self.upsert(project(updates_df, *df.columns))
        return df

    def read(self, only: DataFrame | KeySet | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those that match ``only`` on its columns.

        Non-matching rows are not shuffled. If the first column of ``only`` is the table's first key column,
        the scan is pruned to the buckets and slots of those values.
        """
        manifest = self._listing()
        key_set = KeySet(only) if isinstance(only, DataFrame) else only
        if not manifest["writes"]:
            raise FileNotFoundError(
                f"No table {self.name} in {self.warehouse.folder.path}"
            )
        slots = (
            key_set.slots
            if key_set and key_set.columns[0] == self.keys[0]
            else range(NUM_HASH_BUCKETS)
        )
        buckets = sorted({slot % len(manifest["buckets"]) for slot in slots})
        df = self._scan(
            manifest,
            (name for bucket in buckets for name in manifest["buckets"][bucket]),
        )
        if key_set:
            df = key_set.pick(
                df.filter(is_in("_slot", slots))
                if 2 * len(slots) < NUM_HASH_BUCKETS
                else df
            )
            if not set(key_set.columns) <= set(self.keys):
                # A match on non-key columns may be a stale version, so re-read by key and filter again.
                return key_set.pick(self.read(project(df, *self.keys)))
        return (
            (self._latest(df) if manifest["writes"] > 1 else df)
            .filter("_present")
            .drop(*_METADATA_COLUMNS)
        )

    def paths(self) -> list[str]:
        """Return the live bucket folders. Cleanup jobs may delete all others, but must keep the latest write."""
        return [
            self.warehouse.folder.child(name)
            for sizes in self._listing()["buckets"]
            for name in sizes
        ]
