"""Execution context for a single job run."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadmill.measured import ObservedDataFrame
from leadmill.operators.domains import SuffixList
from leadmill.runtime import run_concurrently, get_shared_folder
from leadmill.settings import DEFAULTS, Settings
from leadmill.sources.inputs import Inputs
from leadmill.sources.keyed_table import KeyedTable
from leadmill.sources.suffixes import load_bundled_suffix_rules
from leadmill.sources.warehouse import Warehouse


class Run:
    """The Spark session, input tables, output warehouse and settings for one job run."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, input_dir, landed=self.landed)
        self.settings = settings
        self._output_dir = output_dir
        self._scratch_name = f"run-{uuid4().hex}"

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at ``output_dir``, defaulting to a new directory under the cluster's shared folder."""
        root = (
            self._output_dir or f"{get_shared_folder(self.spark)}/{self._scratch_name}"
        )
        return Warehouse(self.spark, root)

    @cached_property
    def suffixes(self) -> SuffixList:
        """The public suffix list from the input directory, falling back to the one bundled with Spark."""
        has_input_rules = self.inputs.has("suffix_rules")
        return SuffixList(
            self.table("suffix_rules")
            if has_input_rules
            else load_bundled_suffix_rules(self.spark)
        )

    def before(self, cutoff: datetime) -> Run:
        """Return a run with the same output directory that reads only rows that arrived before ``cutoff``."""
        before_run = Run(
            self.spark,
            self.inputs.folder.path,
            self.warehouse.folder.path,
            self.settings,
        )
        before_run.inputs = Inputs(
            self.spark, self.inputs.folder.path, cutoff, self.landed
        )
        return before_run

    def split(self, cutoff: datetime) -> tuple[Run, Run]:
        """Return two runs with the same output directory: one for rows that arrived before ``cutoff``, one for the rest."""
        paths = self.inputs.folder.path, self.warehouse.folder.path
        before_run, after_run = (
            Run(self.spark, *paths, self.settings) for _ in range(2)
        )
        before_run.inputs, after_run.inputs = self.inputs.split(cutoff)
        return before_run, after_run

    def landed(self, table_name: str) -> DataFrame | None:
        """Load an input table's rows that were ingested from provider lines into ``output_dir``, if any."""
        return self.warehouse.load(f"landed/{table_name}") if self._output_dir else None

    def table(self, name: str) -> DataFrame:
        """Load an input table with its ``landed`` rows appended."""
        return self.inputs.table(name)

    def keyed(self, name: str, *keys: str) -> KeyedTable:
        """Return an output table that supports upserts by key."""
        return KeyedTable(self.warehouse, name, keys, self.settings.store_buckets)

    def stage(
        self,
        name: str,
        input_tables: Sequence[str],
        build: Callable[[], DataFrame],
        *parameters: object,
    ) -> DataFrame:
        """Build and write a table, or reuse it if a previous run completed it with the same inputs and settings."""
        fingerprint = self.inputs.fingerprint(input_tables, self.settings, *parameters)
        return self.warehouse.stage(name, fingerprint, build)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``reports/<name>``."""
        return self.warehouse.save(f"reports/{name}", df)

    @contextmanager
    def reporting(
        self, name: str, df: DataFrame, metrics: Mapping[str, str]
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame for the caller to write once, then save that write's metrics as a one-row report."""
        observed = ObservedDataFrame(df, metrics)
        yield observed.rows
        self.report(name, observed.report())

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps concurrently so that none waits on another's straggler tasks."""
        return run_concurrently(self.spark, *steps)
