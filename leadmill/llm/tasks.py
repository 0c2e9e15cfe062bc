"""Helpers for applying a generator to the rows of each partition, using Arrow for data transfer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmill.llm.arrays import rows_to_batches, batches_to_rows


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition by ``keys`` and sort each partition by ``keys``, then by the ``order_by`` SQL expressions.

    The rows cost far more to process than to shuffle, so an explicit count stops Spark coalescing small partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, *map(F.expr, order_by)
    )


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields tuples in column order."""
    columns = df.columns
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: rows_to_batches(
            func(batches_to_rows(batches, *columns)), arrow_schema
        ),
        spark_schema,
    )
