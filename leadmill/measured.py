"""Aggregate metrics observed during a write, so that single-row reports need no extra scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from leadmill.frames import aggregate, project
from leadmill.functions.sql import literal


class ObservedDataFrame:
    """Wraps ``rows`` to collect aggregate metrics while they are written. Write them only once.

    Do not shuffle before the write: Spark counts each task in a job's final stage once, even if it is retried.
    """

    def __init__(self, rows: DataFrame, metrics: Mapping[str, str]):
        self._observation = Observation()
        self._types = aggregate(rows, **metrics).dtypes
        self.rows = rows.observe(
            self._observation,
            *(F.expr(sql).alias(name) for name, sql in metrics.items()),
        )

    def values(self) -> dict[str, str]:
        """Return each metric as a typed SQL literal. Blocks until the write completes."""
        observed = self._observation.get
        return {
            name: f"cast({literal(observed[name])} AS {dtype})"
            for name, dtype in self._types
        }

    def report(self, **labels: str) -> DataFrame:
        """Return a single-row DataFrame of the constant ``labels`` and the metric ``values``."""
        return project(
            self.rows.sparkSession.range(0, 1, numPartitions=1),
            **labels,
            **self.values(),
        )
