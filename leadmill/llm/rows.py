"""Helpers for joining results back to input rows that may have null or duplicate ids and conflicting column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadmill.frames import add_columns, lookup, project

# Sentinel that makes null ids sort last.
NULL_ID = 2**63 - 1
# Rows with the same id and text share a join key and therefore get the same result.
DOC_KEY_COLUMNS = ["_id", "_variant"]
TEXT_BYTES = "binary(coalesce(text, ''))"


class PassthroughTable:
    """Wraps a DataFrame and aliases the columns that an operator does not read, to avoid name collisions."""

    def __init__(self, df: DataFrame, *read: str):
        self._names = {
            name if name in read else f"_carried{index}": name
            for index, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def result(self, rows: DataFrame, /, **columns: str) -> DataFrame:
        """Restore the original column names and append the given expressions, replacing columns of the same name."""
        original_names = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in columns
        }
        return project(rows, *original_names, **columns).toDF(
            *original_names.values(), *columns
        )


def keyed(documents_df: DataFrame) -> DataFrame:
    """Add the non-null join key columns listed in ``DOC_KEY_COLUMNS``."""
    return add_columns(
        documents_df,
        _id=f"coalesce(bigint(doc_id), {NULL_ID})",
        _variant="xxhash64(text)",
    )


def join_on_doc_key(
    documents_df: DataFrame, attributes_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a narrower table on ``DOC_KEY_COLUMNS``, using a shuffle hash join to avoid sorting them.

    The narrower table grows with the corpus, so it is not broadcast even when it happens to be small.
    """
    return lookup(
        documents_df, attributes_df.hint("shuffle_hash"), DOC_KEY_COLUMNS, how
    )
