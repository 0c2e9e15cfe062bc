"""Materialize intermediate tables in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadmill.runtime import get_shared_folder
from leadmill.sources.folders import escape_glob

_ROW_GROUP_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()
_active_scratch_dir: ContextVar[ScratchDirectory | None] = ContextVar(
    "owner", default=None
)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query finishes instead of waiting for JVM garbage collection."""
    with _conf_lock:
        was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        if was_unset:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{get_shared_folder(spark)}/corpus-{uuid4().hex}"


def materialize_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path defaults to a new scratch directory.

    Unlike a checkpoint, this uses columnar compression and gives Spark size statistics for join planning.
    """
    spark = df.sparkSession
    scratch = _active_scratch_dir.get()
    path = path or (scratch.new_path() if scratch else new_scratch_path(spark))
    with _shuffle_cleanup_enabled(spark):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(escape_glob(path))


class ScratchDirectory:
    """A temporary directory for one operator call's intermediate tables, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def new_path(self) -> str:
        """Return a unique path in this directory."""
        return f"{self._folder}/{uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in this directory. The result is valid until the ``with`` block exits."""
        return materialize_parquet(df, self.new_path())

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the tables backing this thread's operator results when the block exits.

    Otherwise they persist as long as the shared directory does. Write the results elsewhere before leaving the block.
    """
    with ScratchDirectory(spark) as scratch:
        reset_token = _active_scratch_dir.set(scratch)
        try:
            yield
        finally:
            _active_scratch_dir.reset(reset_token)
