"""Runs streaming queries over all available input, with checkpoint recovery and backfills."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadmill.frames import symmetric_difference, union
from leadmill.plans.run import Run
from leadmill.runtime import materialize


class Flow(NamedTuple):
    """A streaming DataFrame and its micro-batch handler, which must be idempotent as Spark may replay a batch."""

    name: str
    rows: DataFrame
    apply: Callable[[DataFrame], object]


class StaticSide(NamedTuple):
    """The static side of a stream-static join. If ``is_changed``, ``changes`` holds the added and removed rows."""

    rows: DataFrame
    changes: DataFrame
    is_changed: bool


class StreamRun(Run):
    """One execution of a streaming job. It reads only the input folder and ignores landed provider rows."""

    def landed(self, table: str) -> None:
        """Return None, since landed rows would be visible to backfills but never to the stream itself."""

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return self.inputs.stream(table, self.settings.stream_options)

    @contextmanager
    def static_side(
        self, name: str, input_tables: Sequence[str], build_fn: Callable[[], DataFrame]
    ) -> Iterator[StaticSide]:
        """Yield a table built from static inputs to a block that runs a stream and backfills the table's changes.

        The new table replaces the old one only after the block succeeds. Until then, changes accumulate in
        ``<name>_changes``, so none are lost on failure, even if the inputs change again before the next run.
        """
        warehouse = self.warehouse
        label = self.inputs.fingerprint(input_tables, self.settings)
        saved_label = warehouse.label(name)
        if saved_label in (None, label):
            df = warehouse.stage(name, label, build_fn)
            yield StaticSide(df, df.limit(0), False)
            return
        df = materialize(build_fn())
        diff_df = symmetric_difference(warehouse.load(name), df)
        pending_df = warehouse.load(f"{name}_changes", saved_label)
        if pending_df is not None:
            diff_df = union([diff_df, pending_df]).distinct()
        yield StaticSide(
            df, warehouse.save(f"{name}_changes", diff_df, saved_label), True
        )
        warehouse.save(name, df, label)

    @contextmanager
    def watching(self, name: str, input_tables: Sequence[str]) -> Iterator[bool]:
        """Yield whether any of the input tables has changed since a block with this name last succeeded."""
        marker = f"checkpoints/{name}-inputs"
        label = self.inputs.fingerprint(input_tables)
        saved_label = self.warehouse.label(marker)
        if saved_label != label:
            self.warehouse.mark(marker, "unsettled" if saved_label else label)
        yield saved_label not in (None, label)
        if saved_label not in (None, label):
            self.warehouse.mark(marker, label)

    def _pin_settings(self, checkpoint: str) -> None:
        """Record the settings fingerprint, raising if the checkpoint used different rules or as-of date."""
        folder = self.warehouse.folder
        marker = f"{checkpoint}-settings-{self.inputs.fingerprint([], self.settings)}"
        if folder.has(checkpoint) and not folder.has(marker):
            raise ValueError(
                f"{folder.child(checkpoint)} began with other settings; use a new output folder."
            )
        folder.touch(marker)

    def _start(self, flow: Flow) -> StreamingQuery:
        self._pin_settings(f"checkpoints/{flow.name}")
        # Adaptive query execution is disabled in a streaming query's session. A union with an empty DataFrame
        # moves each micro-batch to the caller's session, so its joins get the same skew handling as batch jobs.
        empty_df = self.spark.range(0).select()
        return (
            flow.rows.writeStream.foreachBatch(
                lambda batch_df, _: flow.apply(union([empty_df, batch_df]))
            )
            .outputMode("update")
            .option(
                "checkpointLocation",
                self.warehouse.folder.child(f"checkpoints/{flow.name}"),
            )
            .trigger(availableNow=True)
            .start()
        )

    def drain(self, *flows: Flow) -> None:
        """Run the flows concurrently until each has processed all files that were available when it started."""
        queries = []
        try:
            for flow in flows:
                queries.append(self._start(flow))
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        for flow in flows:
            if not self.warehouse.folder.size(f"checkpoints/{flow.name}/commits"):
                # No files have arrived yet, so process an empty batch to create the flow's tables.
                flow.apply(self.spark.createDataFrame([], flow.rows.schema))
