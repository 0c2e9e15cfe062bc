"""Tests for KeyedTable correctness across writes and compactions, and for its read and write costs."""

from __future__ import annotations

import json
import random
import subprocess
import sys
from pathlib import Path

import pytest

from leadmill.sources.folders import Folder
from leadmill.sources.keyed_table import KeyedTable
from leadmill.sources.warehouse import count_folders_to_compact
from tests.batch_costs import BATCH_ROWS, BATCHES
from tests.support import get_executed_plan, collect_sorted


@pytest.fixture
def rows(spark):
    return lambda *values: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, values))} AS t (key, value)"
    )


def test_random_upserts_and_deletes_match_reference_dict_across_compactions(
    warehouse, rows
):
    table, expected, rng = (
        KeyedTable(warehouse, "t", ["key"], buckets=2),
        {},
        random.Random(3),
    )
    for batch in range(10):
        keys = range(3000) if batch == 0 else rng.sample(range(30), 8)
        deleted_keys = rng.sample(range(30), 5)
        table.upsert(
            rows(*[(key, batch) for key in keys], (keys[0], -batch)),
            rows(*((key, 0) for key in deleted_keys)),
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        }
        expected |= {key: [batch] for key in keys} | {keys[0]: [batch, -batch]}
    pairs = sorted((key, value) for key, values in expected.items() for value in values)
    assert sorted(collect_sorted(table.read(), "*")) == pairs
    assert sorted(
        collect_sorted(table.read(rows((1, 0), (7, 0)).select("key")), "*")
    ) == [p for p in pairs if p[0] in (1, 7)]
    assert sorted(collect_sorted(table.read(rows((0, 4)).select("value")), "*")) == [
        pair for pair in pairs if pair[1] == 4
    ]
    assert len(table.paths()) <= 10 and all(
        Path(path).name.startswith("_bucket=") for path in table.paths()
    )


def test_conditional_upsert_skips_rejected_rows_and_key_lookup_prunes_buckets(
    spark, warehouse, rows, configure
):
    table = KeyedTable(warehouse, "t", ["key"])
    table.offer(rows(("a", 5), ("b", 5), ("c", 5)), wins="value < held.value")
    assert (
        table.offer(
            rows(("a", 4), ("b", 5), ("c", 6), ("d", 7)), wins="value < held.value"
        ).count()
        == 4
    )
    assert collect_sorted(table.read(), "*") == [("a", 4), ("b", 5), ("c", 5), ("d", 7)]
    assert spark.read.parquet(*table.paths()).count() == 5
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "In(_slot" in get_executed_plan(
        table.read(rows(("a", 0), ("b", 0)).select("key"))
    )
    single_key_df = KeyedTable(warehouse, "t", ["key"], buckets=3).read(
        rows(("a", 0)).select("key")
    )
    assert (
        collect_sorted(single_key_df, "*") == [("a", 4)]
        and len({Path(file).parent.name for file in single_key_df.inputFiles()}) == 1
    )


def test_write_interrupted_before_manifest_commit_leaves_table_unchanged(
    warehouse, rows, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    table = KeyedTable(warehouse, "t", ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.upsert(rows(("a", 1)).limit(0)).isEmpty() and table.read().isEmpty()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "write_text", raise_interrupted)
        table.upsert(rows(("a", 2)))
    table.upsert(rows(("b", 3)))
    assert collect_sorted(table.read(), "*") == [("b", 3)]


@pytest.mark.parametrize("first_size", [1, 10**6])
def test_compaction_keeps_folder_count_and_write_amplification_logarithmic(first_size):
    sizes, rewritten_size = [first_size], 0
    for _ in range(10_000):
        num_retained = len(sizes) - count_folders_to_compact(sizes)
        rewritten_size += sum(sizes[num_retained:])
        sizes = [*sizes[:num_retained], sum(sizes[num_retained:]) + 1]
        assert len(sizes) <= 20
    assert rewritten_size < 10 * 10_000


def test_equal_sized_batches_avoid_full_table_shuffles_and_rewrites(tmp_path):
    command = [sys.executable, "-m", "tests.batch_costs", str(tmp_path)]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=900,
    )
    metrics = json.loads(process.stdout.splitlines()[-1])
    assert (metrics["stored"], len(metrics["costs"])) == (BATCHES * BATCH_ROWS, BATCHES)
    for batch, cost in enumerate(metrics["costs"]):
        rewritten_count = cost["written"] - BATCH_ROWS
        assert 0 <= rewritten_count <= 0.3 * batch * BATCH_ROWS
        assert cost["shuffled"] <= 5 * cost["written"]
    assert sum(cost["written"] for cost in metrics["costs"]) < 3 * metrics["stored"]
