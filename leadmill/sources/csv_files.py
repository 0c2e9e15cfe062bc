"""Lossless CSV readers and writers for spreadsheets and upload tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from leadmill.frames import project
from leadmill.functions.csv_text import BOM
from leadmill.functions.numbers import to_int
from leadmill.sources.folders import escape_glob

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would strip NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, columns: Sequence[str], *, bom: bool) -> None:
    """Write the columns in the given order to a new folder, one CSV file with a header per partition.

    Row order follows file name order. Booleans are written as Yes and No, and columns missing from ``df``
    are left blank. Spreadsheets need the BOM to recognise UTF-8, but upload tools often fail to parse it.
    """
    column_types = {field.name: field.dataType for field in df.schema}

    def format_column(name: str) -> str:
        if name not in column_types:
            return "string(NULL)"
        if column_types[name] == BooleanType():
            return f"CASE `{name}` WHEN true THEN 'Yes' WHEN false THEN 'No' END"
        return f"`{name}`"

    headers = [BOM + columns[0] if bom else columns[0], *columns[1:]]
    csv_df = project(df, **dict(zip(headers, map(format_column, columns), strict=True)))
    csv_df.write.options(
        **_CSV_OPTIONS, emptyValue="", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose columns match the schema, with or without a BOM. Empty cells are read as null.

    A header or value that does not match the schema raises an error instead of silently producing nulls.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(escape_glob(path))


def read_csv_by_header(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files with a common header, selecting the schema's columns by case-insensitive name.

    Extra columns are dropped; missing columns and unparsable values become null. Sort by ``_file`` and
    ``_position`` to recover the original row order.
    """
    options = {**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False}
    raw_df = spark.read.options(**options).csv([escape_glob(path) for path in paths])
    headers = {
        name.lstrip(BOM).strip().lower(): name.replace("`", "``")
        for name in raw_df.columns
    }

    def cast_column(field: StructField) -> str:
        raw_expr = (
            f"`{headers[field.name]}`" if field.name in headers else "string(NULL)"
        )
        # Spreadsheets often export integers as decimals, e.g. the year 2024 as 2024.0.
        is_int = field.dataType == IntegerType()
        return (
            to_int(raw_expr)
            if is_int
            else f"try_cast({raw_expr} AS {field.dataType.simpleString()})"
        )

    column_exprs = {field.name: cast_column(field) for field in schema}
    return project(
        raw_df,
        **column_exprs,
        _file="_metadata.file_path",
        _position="monotonically_increasing_id()",
    )
