"""Tests for input readers, CSV I/O, the warehouse and the shared checkpoint directory."""

from __future__ import annotations

import os
import random
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from leadmill import runtime
from leadmill.functions.csv_text import BOM
from leadmill.plans.run import Run
from leadmill.schemas import SCHEMAS, build_schema
from leadmill.sources.csv_files import read_csv, write_csv
from leadmill.sources.inputs import Inputs
from leadmill.sources.landed import read_landed
from leadmill.sources.warehouse import Warehouse
from tests.support import (
    collect_row_counts,
    read_csv_rows,
    append_table_file,
    get_executed_plan,
    frame,
    collect_sorted,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "odd [name] {a,b}"))


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("bom", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, bom):
    rng = random.Random(1)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "é🔒",
        "'",
        "\0",
        BOM,
    ]
    texts = ["NA", "null", "2024.0", '""', "x" * 200_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(600)]
    scraped_at = datetime(2026, 5, 1, 2, 3, 4, 567891)
    rows = [
        {"company_name": text, "description": text[::-1], "scraped_at": scraped_at}
        for text in texts
    ]
    source_df = frame(spark, "registry_raw", [*rows, {}])
    schema = build_schema("ord company_name scraped_at description")
    write_csv(source_df, str(tmp_path / "out"), schema.names, bom=bom)
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "out"), schema), "*"
    ) == collect_sorted(source_df, *schema.names)
    assert all(
        path.read_bytes().startswith(BOM.encode()) == bom
        for path in tmp_path.glob("out/*.csv")
    )


def test_export_formats_booleans_and_fills_missing_columns(spark, warehouse):
    flags_df = spark.sql(
        "SELECT * FROM VALUES (1, true, ''), (2, false, 'x'), (3, NULL, NULL) AS t (id, flag, text)"
    )
    path = warehouse.export(
        "flags", flags_df, ["flag", "absent", "text", "id"], bom=False
    )
    assert read_csv_rows(path) == [
        ["flag", "absent", "text", "id"],
        ["Yes", "", "", "1"],
        ["No", "", "x", "2"],
        ["", "", "", "3"],
    ]
    latest_path = warehouse.export("flags", flags_df.limit(1), ["id"], bom=False)
    assert warehouse.paths("exports/flags") == [latest_path]


def test_reads_csv_and_json_inputs(spark, tmp_path):
    (tmp_path / "contacts.csv").mkdir()
    header = f"{BOM}Domain,founded_year,unknown\n"
    (tmp_path / "contacts.csv/2.csv").write_text(
        header + "c.test,soon,x\n", encoding="utf-8"
    )
    (tmp_path / "contacts.csv/1.csv").write_text(
        header + '"a\n.test",2020,x\nb.test,2024.0,x\n', encoding="utf-8"
    )
    (tmp_path / "employee_searches.json").write_text(
        '{"ord": 5, "results": [{"location": {"city": "Leeds"}}]}'
    )
    inputs = Inputs(spark, str(tmp_path))
    contacts_df = inputs.table("contacts")
    assert contacts_df.schema.simpleString() == SCHEMAS["contacts"].simpleString()
    assert collect_sorted(contacts_df, "ord", "domain", "founded_year", "title") == [
        (1, "a\n.test", 2020, None),
        (2, "b.test", 2024, None),
        (3, "c.test", None, None),
    ]
    assert collect_sorted(
        inputs.table("employee_searches"), "ord", "results[0].location.city"
    ) == [(5, "Leeds")]


def test_landed_responses_conform_to_table_schema(spark, tmp_path):
    lines = [
        '{"query": {"targetUrl": "/in/ana"}, "postedAt": {"date": "2026-09-01"}}',
        '{"cut off',
        "",
        "{}",
    ]
    (tmp_path / "run.jsonl").write_text("\n".join(lines))
    posts_df, malformed_df = read_landed(spark, str(tmp_path), "posts", after_ord=10)
    assert posts_df.schema.simpleString() == SCHEMAS["profile_posts"].simpleString()
    assert collect_sorted(posts_df, "ord", "target_url", "posted_date") == [
        (11, "/in/ana", "2026-09-01"),
        (13, None, None),
    ]
    assert collect_sorted(malformed_df, "ord", "payload") == [(12, lines[1])]


@pytest.mark.parametrize(
    ("kind", "line", "column"),
    [
        ("jobs", '{"companyUrl": "x"}', "company_url"),
        ("emails", '{"contacts": [{"org_domain": "x"}]}', "org_domain"),
        ("employees", '{"results": [{"headline": "x"}]}', "results[0].headline"),
        ("people", '{"any": "x"}', "get_json_object(payload, '$.any')"),
    ],
)
def test_read_landed_parses_other_response_kinds(spark, tmp_path, kind, line, column):
    (tmp_path / "run.jsonl").write_text(line)
    assert collect_sorted(
        read_landed(spark, str(tmp_path), kind).rows, "ord", column
    ) == [(1, "x")]


def test_falls_back_to_bundled_suffix_list(spark, tmp_path):
    expected = {
        "https://www.Example.com/a": "example.com",
        "a@mail.example.co.uk": "example.co.uk",
        "co.uk": None,
    }
    sites_df = frame(spark, "registry_raw", [{"website": site} for site in expected])
    domains_df = Run(spark, str(tmp_path)).suffixes.add_root_domains(
        sites_df, domain="website"
    )
    assert dict(domains_df.select("website", "domain").collect()) == expected


def test_any_of_requires_at_least_one_source(spark, tmp_path, caplog):
    append_table_file(tmp_path, "directory_raw", [{}])
    inputs = Inputs(spark, str(tmp_path))
    assert [df.count() for df in inputs.any_of("registry_raw", "directory_raw")] == [
        0,
        1,
    ]
    assert "registry_raw" in caplog.text
    with pytest.raises(FileNotFoundError):
        inputs.any_of("employee_searches", "provider_items")


def test_fingerprint_depends_only_on_given_tables_and_parameters(spark, tmp_path):
    def compute_fingerprint(*parameters):
        return Inputs(spark, str(tmp_path)).fingerprint(["contacts"], *parameters)

    fingerprints = [compute_fingerprint()]
    for _ in range(2):
        append_table_file(tmp_path, "contacts", [{"domain": "a.test"}])
        fingerprints.append(compute_fingerprint())
    for path in tmp_path.glob("contacts.parquet/*"):
        os.utime(path, (0, 0))
    fingerprints += [compute_fingerprint("other"), compute_fingerprint()]
    append_table_file(tmp_path, "email_index", [{}])
    assert (
        len(set(fingerprints)) == len(fingerprints)
        and compute_fingerprint() == fingerprints[-1]
    )


@pytest.mark.parametrize("files", [3, 20])
def test_fingerprint_detects_same_size_file_edits(spark, tmp_path, files):
    for _ in range(files):
        append_table_file(tmp_path, "contacts", [{"domain": "a.test"}])
    fingerprints = [
        Inputs(spark, str(tmp_path)).fingerprint(["contacts"]) for _ in range(2)
    ]
    for path in sorted(tmp_path.glob("contacts.parquet/*"))[:3]:
        path.write_bytes(path.read_bytes().replace(b"a.test", b"z.test"))
        fingerprints.append(Inputs(spark, str(tmp_path)).fingerprint(["contacts"]))
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_spread_returns_same_rows_with_or_without_repartitioning(
    spark, tiny, monkeypatch
):
    shuffled_df = Inputs(spark, tiny).spread("site_captures")
    monkeypatch.setattr("leadmill.sources.inputs._SPLITTABLE_BYTES_PER_CORE", 0)
    unshuffled_df = Inputs(spark, tiny).spread("site_captures")
    assert [
        "Exchange" in get_executed_plan(df) for df in (shuffled_df, unshuffled_df)
    ] == [True, False]
    assert collect_row_counts(shuffled_df) == collect_row_counts(unshuffled_df)


def test_save_can_overwrite_its_source_table(spark, warehouse):
    assert warehouse.load("t") is None
    warehouse.save("t", warehouse.save("t", spark.range(3)).filter("id > 0"))
    assert ids(warehouse.load("t")) == [1, 2]


def test_interrupted_write_leaves_table_unchanged(spark, warehouse):
    def fail_mid_write(path):
        Path(path).mkdir()
        (Path(path) / "part-0.parquet").write_text("deliberately cut off")
        raise InterruptedError

    warehouse.save("t", spark.range(2))
    with pytest.raises(InterruptedError):
        warehouse.publish("t", fail_mid_write)
    assert ids(warehouse.append_unseen("t", spark.range(1, 4), ["id"])) == [0, 1, 2, 3]
    assert [Path(path).name for path in warehouse.unused_paths("t")] == ["000002-full"]


def test_append_replaces_previous_append_with_same_label(spark, warehouse):
    for start, label in [(0, "a"), (10, "b"), (20, "b"), (30, None), (40, None)]:
        warehouse.append("t", spark.range(start, start + 1), label)
    assert ids(warehouse.load("t")) == [0, 20, 30, 40]


def test_stage_is_rebuilt_only_when_label_changes(spark, warehouse):
    assert ids(warehouse.stage("t", "one", lambda: spark.range(1))) == [0]
    assert ids(warehouse.stage("t", "one", lambda: spark.range(2))) == [0]
    assert ids(warehouse.stage("t", "two", lambda: spark.range(2))) == [0, 1]


def test_repeated_appends_are_compacted(spark, warehouse):
    for row_id in range(12):
        warehouse.append("t", spark.range(row_id, row_id + 1, numPartitions=1))
    assert ids(warehouse.load("t")) == list(range(12))
    assert len(warehouse.paths("t")) < 6 and len(warehouse.unused_paths("t")) >= 9


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_cluster_session(None))
    session = make_cluster_session("hdfs:///scratch")
    runtime.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
