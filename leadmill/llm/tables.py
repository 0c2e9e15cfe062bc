"""Readers for the corpus tables in an input folder, and tokenizer path resolution."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadmill.sources.folders import Folder, escape_glob

# A table with fewer bytes per core than this may have too few row groups to use all cores.
_SPLITTABLE_BYTES_PER_CORE = 4 << 20


def read_table(
    spark: SparkSession, input_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read ``<name>.parquet``. If it is too small to split, repartition it across all cores by ``spread_by``."""
    folder = Folder(spark, input_dir)
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(escape_glob(folder.child(f"{name}.parquet")))
    if (
        spread_by
        and folder.size(f"{name}.parquet") < num_cores * _SPLITTABLE_BYTES_PER_CORE
    ):
        return df.repartition(num_cores, spread_by)
    return df


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table, which has at least ``doc_id`` and ``text``."""
    return read_table(spark, input_dir, "documents", spread_by="doc_id")


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``pages`` table, which has ``page_id``, ``url`` and ``html``."""
    return read_table(spark, input_dir, "pages", spread_by="page_id")


def read_trusted_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document that ``labels`` marks as high quality and does not mark as toxic."""
    return (
        read_table(spark, input_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
