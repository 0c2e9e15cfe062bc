"""Reads provider responses stored as JSON lines and conforms them to the input table schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import add_columns, conform_to_schema, add_row_number, project
from leadmill.functions import json_text
from leadmill.functions.sql import literal
from leadmill.functions.text import is_not_blank
from leadmill.operators import landed
from leadmill.schemas import SCHEMAS
from leadmill.sources.folders import escape_glob


class LandedBatch(NamedTuple):
    """Valid rows to append to the feed's input table, and the lines that are not valid JSON objects."""

    rows: DataFrame
    unreadable: DataFrame


def read_landed(
    spark: SparkSession, path: str, kind: str, run_id: int = 1, after_ord: int = 0
) -> LandedBatch:
    """Read one provider run of jobs, posts, emails, employees, people or profiles. Missing fields are null.

    ``ord`` continues from ``after_ord`` in file name and line order, and ``landed_at`` is the file's
    modification time. People and profiles have no stable schema, so their payloads remain JSON strings.
    """
    lines_df = project(
        spark.read.text(escape_glob(path)).filter(is_not_blank("value")),
        payload="value",
        landed_at="cast(_metadata.file_modification_time AS TIMESTAMP_NTZ)",
        _file="_metadata.file_path",
        _split="_metadata.file_block_start",
        _position="monotonically_increasing_id()",
    )
    lines_df = add_columns(
        add_row_number(lines_df, ["_file", "_split", "_position"], "_line"),
        ord=f"_line + {after_ord}",
        run_id=f"bigint({run_id})",
        kind=literal(kind),
    )
    is_object = f"{json_text.object_status('payload')} = 'ok'"
    items_df = conform_to_schema(lines_df, SCHEMAS["provider_items"])
    valid_df = items_df.filter(is_object)
    malformed_df = items_df.filter(f"NOT ({is_object})")
    if kind in landed.TABLES:
        parse = landed.read_items if kind in landed.ITEM_FEEDS else landed.read_answers
        valid_df = landed.to_table_rows(
            parse(add_columns(valid_df, feed="kind", line="payload")), kind
        )
    return LandedBatch(valid_df, malformed_df)
