"""Helpers for building small test tables and reading results. All names and addresses are synthetic."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from leadmill.plans import sql
from leadmill.schemas import SCHEMAS

SUFFIX_RULES = [
    *(
        {"suffix_rule": rule, "section": "icann"}
        for rule in "test co.test *.wild.test !ok.wild.test".split()
    ),
    {"suffix_rule": "pagehost.test", "section": "private"},
]
_DEFAULT_TIMESTAMP = datetime(2026, 9, 1, 12)
_REQUIRED_DEFAULTS = {
    "site_captures": {
        "url": "https://directory.test/lead-generation",
        "content_type": "text/html",
    },
    "employee_searches": {"company_linkedin_url": "https://worknet.test/company/acme"},
    "provider_items": {"run_id": 1},
    "contacts": {"dm_source": "feed"},
}


def build_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows; ``ord`` defaults to the 1-based row number."""
    schema = to_arrow_schema(SCHEMAS[table])
    defaults = {
        name: _DEFAULT_TIMESTAMP for name in schema.names if name.endswith("_at")
    } | _REQUIRED_DEFAULTS.get(table, {})
    return pa.Table.from_pylist(
        [
            defaults | {"ord": row_number} | row
            for row_number, row in enumerate(rows, 1)
        ],
        schema,
    )


def frame(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(build_arrow_table(table, rows), SCHEMAS[table])


def append_table_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_folder = folder / f"{table}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_folder.iterdir()))
    pq.write_table(
        build_arrow_table(table, rows), table_folder / f"part-{part_number}.parquet"
    )


def overwrite_table_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Overwrite a table's first part file with the given rows."""
    pq.write_table(
        build_arrow_table(table, rows), folder / f"{table}.parquet/part-0.parquet"
    )


def write_input_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except ``suffix_rules``, which gets the default rules."""
    for table in SCHEMAS:
        append_table_file(
            folder,
            table,
            tables.get(table, SUFFIX_RULES if table == "suffix_rules" else []),
        )
    return str(folder)


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
    return connection


def run_reference_sql(folder: str, name: str) -> Counter:
    return Counter(connect_duckdb(folder).sql(sql.build_statement(name)).fetchall())


def collect_row_counts(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted by the first column."""
    return sorted(
        (tuple(row) for row in df.selectExpr(*columns).collect()),
        key=lambda row: row[0],
    )


def evaluate_expression(spark, expression: str, values) -> dict:
    """Evaluate a SQL expression over the string column ``x`` and map each input value to its result."""
    input_df = spark.createDataFrame(
        pa.table({"x": pa.array(list(values), pa.string())})
    )
    return dict(input_df.selectExpr("x", f"{expression} AS result").collect())


def read_csv_rows(folder: str) -> list[list[str]]:
    """Return a CSV export's raw header, followed by the records from all part files in order."""
    header, records = [], []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file)
            records += data_rows
    return [header, *records]


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
