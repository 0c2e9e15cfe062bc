"""Synthetic text, edge-case rows and shared helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq

# Column names that collide with the operators' own columns or need quoting in SQL.
CONFLICTING_COLUMNS = [
    "_id",
    "data",
    "size",
    "group",
    "words",
    "KEPT",
    "n_removed",
    "score",
    "_carried0",
    "a.b",
    "x y",
]

_SYLLABLES = "ba de ki lo mu né pa rö si tu ve 語".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words. Different seeds are very unlikely to produce the same word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def edge_case_rows() -> list[tuple]:
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank, repetitive and very long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "no break wide \x00 \x1c 😀 İß"),
        (9006, generate_text(9006, 70)),
        (9006, generate_text(9006, 70)),
        (9007, generate_text(9007, 70)),
        (9007, generate_text(9107, 70)),
        (None, generate_text(9008, 70)),
        (None, generate_text(9007, 70)),
        (None, None),
        (-5, "z" * 700),
        (9009, "ha ho " * 300),
        (9010, generate_text(9010, 60_000)),
    ]


def documents(spark, rows, base_schema="doc_id long, text string"):
    """Build a multi-partition DataFrame from the rows, adding ``CONFLICTING_COLUMNS`` filled with their own names."""
    schema = ", ".join(
        [base_schema, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).coalesce(3)


def collect_checked_results(df, *columns) -> Counter:
    """Count the value tuples of ``columns``, asserting that each conflicting column was preserved or replaced, not duplicated."""
    rows = df.collect()
    assert {name.lower() for name in CONFLICTING_COLUMNS} <= {
        name.lower() for name in df.columns
    }
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    passthrough_columns = [
        name
        for name, dtype in df.dtypes
        if name in CONFLICTING_COLUMNS and dtype == "string"
    ]
    assert all(row[name] == name for row in rows for name in passthrough_columns)
    return Counter(tuple(row[column] for column in columns) for row in rows)


def sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def query_duckdb(folder: str, query: str) -> Counter:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return Counter(connection.execute(query).fetchall())


def collect_rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))
