"""Spark session setup, checkpointing to shared storage and concurrent job submission."""

from __future__ import annotations

import atexit
import tempfile
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CONTEXT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share many wide stages. These settings avoid repeated codegen and plan description overhead.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Favour throughput over GC pause times, and reserve enough memory for generated code.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=8 "
    "-XX:ReservedCodeCacheSize=768m -XX:MetaspaceSize=512m"
)

_scratch_lock = threading.Lock()


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``conf`` and the cluster config take precedence over ``SESSION_DEFAULTS``."""
    context = SparkContext.getOrCreate(
        SparkConf().setAll(list({**_CONTEXT_SETTINGS, **(conf or {})}.items()))
    )
    context_conf = context.getConf()
    defaults = {
        name: value
        for name, value in SESSION_DEFAULTS.items()
        if not context_conf.contains(name)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core and on-heap state."""
    return build_session(
        {
            "spark.app.name": "leadmill",
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            **(conf or {}),
        }
    )


def _create_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="leadmill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder until Python exits.
    """
    context = spark.sparkContext
    with _scratch_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = context.getCheckpointDir()
        if configured_dir and urlsplit(configured_dir).path.strip("/.") not in (
            current_dir or ""
        ):
            context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not configured_dir and context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that the cluster shares."
                )
            context.setCheckpointDir(configured_dir or _create_temp_folder())
        return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses at planning time to choose broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
