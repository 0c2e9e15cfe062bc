"""Tests that streams converge to the batch result despite restarts and split, out-of-order or duplicate input."""

from __future__ import annotations

import json
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from leadmill.catalog import JOBS
from leadmill.settings import DEFAULTS
from leadmill.sources.keyed_table import KeyedTable
from leadmill.sources.warehouse import Warehouse
from leadmill.streaming import ingest, people, signals
from tests import brute_force
from tests.awkward import corrupt_tables
from tests.support import (
    collect_row_counts,
    append_table_file,
    write_input_folder,
    collect_sorted,
    read_tables,
    run_reference_sql,
)

STREAMED_TABLES = {
    "stream_contacts_to_scored_leads": (
        "contacts",
        "job_postings",
        "profile_posts",
        "provider_items",
    ),
    "stream_lead_scores": ("job_postings", "profile_posts", "provider_items"),
    "stream_company_qualification": ("employee_searches", "provider_items"),
    "stream_listing_ingest": ("site_captures",),
    "stream_post_signal": ("profile_posts",),
    "stream_hiring_signal": ("job_postings",),
    "stream_new_leader_signal": ("provider_items",),
    "stream_email_enrichment": ("contacts",),
    "stream_registry_ingest": ("registry_raw",),
}


def read_all_row_versions(spark, output_dir, table_name):
    """Read all rows in a keyed table's files, including superseded versions."""
    return spark.read.parquet(
        *KeyedTable(Warehouse(spark, str(output_dir)), table_name, []).paths()
    )


@pytest.fixture(scope="module")
def tables(data_dir):
    return corrupt_tables(read_tables(str(data_dir / "sf0.01")), seed=11)


@pytest.fixture(scope="module")
def whole(tables, tmp_path_factory):
    return write_input_folder(tmp_path_factory.mktemp("whole"), **tables)


@pytest.fixture(scope="module")
def piecemeal(spark, tables, tmp_path_factory, request):
    """Run each selected stream three times, appending out-of-order, overlapping input before each run."""

    def run_incrementally(name, base_dir):
        input_dir = write_input_folder(
            base_dir / "in", **(tables | dict.fromkeys(STREAMED_TABLES[name], []))
        )
        for batch_index in range(3):
            for table in STREAMED_TABLES[name]:
                duplicates = random.Random(batch_index).sample(
                    tables[table], len(tables[table]) // 10
                )
                append_table_file(
                    base_dir / "in", table, tables[table][batch_index::3] + duplicates
                )
            result_df = JOBS[name](spark, input_dir, str(base_dir / "out"))
        return result_df, Warehouse(spark, str(base_dir / "out"))

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "piecemeal" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_incrementally, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_converges_to_batch_result(piecemeal, whole, name):
    result_df, warehouse = piecemeal[name].result()
    if name == "stream_listing_ingest":
        expected_rows = brute_force.stream_listing_ingest(brute_force.Tables(whole))
        assert collect_row_counts(result_df) == Counter(
            tuple(row[column] for column in result_df.columns) for row in expected_rows
        )
    else:
        assert collect_row_counts(result_df) == run_reference_sql(whole, name)
    if "provider_items" in STREAMED_TABLES[name]:
        invalid_payloads = sorted(
            (row[0], row[3])
            for row in run_reference_sql(whole, "payload_validation")
            if row[3] != "ok"
        )
        assert (
            collect_sorted(warehouse.load("set_aside/payloads"), "ord", "status")
            == invalid_payloads
        )


def test_partially_failed_batch_is_replayed_without_duplicates(
    spark, tiny, tmp_path, monkeypatch
):
    def fail_signal_upsert(table, rows):
        if table.name == "live/hiring_signal":
            raise ConnectionError("simulated failure")
        return original_upsert(table, rows)

    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(KeyedTable, "upsert", fail_signal_upsert)
        signals.stream_hiring_signal(spark, tiny, str(tmp_path))
    assert collect_row_counts(
        signals.stream_hiring_signal(spark, tiny, str(tmp_path))
    ) == run_reference_sql(tiny, "stream_hiring_signal")
    hits_table = KeyedTable(
        Warehouse(spark, str(tmp_path)), "live/job_hits", ["domain", "ord"]
    )
    assert collect_row_counts(hits_table.read()) == run_reference_sql(tiny, "job_hits")


def test_newer_posts_evict_older_matching_post(spark, tmp_path):
    profile_url = "https://worknet.test/in/ana"
    input_dir = write_input_folder(
        tmp_path / "in",
        contacts=[{"domain": "acme.test", "person_linkedin_url": profile_url}],
        profile_posts=[
            {
                "ord": 0,
                "target_url": profile_url,
                "content": "Cold email",
                "posted_date": "2026-08-01",
            }
        ],
    )
    assert signals.stream_post_signal(spark, input_dir, str(tmp_path)).count() == 1
    append_table_file(
        tmp_path / "in",
        "profile_posts",
        [{"target_url": profile_url, "posted_date": "2026-08-02"}] * 10,
    )
    assert signals.stream_post_signal(spark, input_dir, str(tmp_path)).count() == 0


def test_stores_deduplicated_posts_for_tracked_profiles_only(spark, tmp_path):
    posts = [
        {"target_url": f"https://worknet.test/in/{name}", "post_url": "p"}
        for name in ("ana", "stranger")
    ]
    contact = {"domain": "acme.test", "person_linkedin_url": posts[0]["target_url"]}
    input_dir = write_input_folder(tmp_path / "in", contacts=[contact])
    output_dir = tmp_path / "out"
    for _ in range(2):
        append_table_file(tmp_path / "in", "profile_posts", posts)
        for name in (
            "stream_post_signal",
            "stream_lead_scores",
            "stream_registry_ingest",
        ):
            JOBS[name](spark, input_dir, str(output_dir))
    assert collect_sorted(
        read_all_row_versions(spark, output_dir, "live/posts"), "person_key"
    ) == [("ana",)]
    assert collect_sorted(
        read_all_row_versions(spark, output_dir, "live/evidence"), "key"
    ) == [("ana",)]
    assert not list(output_dir.glob("checkpoints/*/state"))


def test_stream_restart_rejects_changed_settings(spark, tmp_path):
    job_args = (spark, write_input_folder(tmp_path / "in"), str(tmp_path))
    ingest.stream_registry_ingest(*job_args)
    with pytest.raises(ValueError, match="other settings"):
        ingest.stream_registry_ingest(
            *job_args, replace(DEFAULTS, as_of=date(2027, 1, 1))
        )


def test_late_item_with_lower_ord_reassigns_person_to_another_company(spark, tmp_path):
    def make_provider_item(ordinal, domain):
        person = {
            "name": "Ana",
            "title": "Head of Sales",
            "linkedin": "/in/ana",
            "domain": domain,
        }
        return {"ord": ordinal, "kind": "people", "payload": json.dumps(person)}

    company_profile = {
        "hq_country": "US",
        "employee_range": "11-50",
        "founded_year": "2020",
        "linkedin_url": "x",
    }
    registry_rows = [
        company_profile | {"website": domain} for domain in ("a.test", "b.test")
    ]
    input_dir = write_input_folder(
        tmp_path / "in",
        registry_raw=registry_rows,
        provider_items=[make_provider_item(2, "a.test")],
    )
    assert collect_sorted(
        people.stream_company_qualification(spark, input_dir, str(tmp_path)), "domain"
    ) == [("a.test",)]
    append_table_file(
        tmp_path / "in", "provider_items", [make_provider_item(1, "b.test")]
    )
    assert collect_sorted(
        people.stream_company_qualification(spark, input_dir, str(tmp_path)), "domain"
    ) == [("b.test",)]


def test_stream_starts_on_empty_source_and_honors_max_files_per_trigger(
    spark, tmp_path
):
    settings = replace(DEFAULTS, stream_options={"maxFilesPerTrigger": "1"})
    (tmp_path / "in/registry_raw.parquet").mkdir(parents=True)
    job_args = (spark, str(tmp_path / "in"), str(tmp_path / "out"), settings)
    assert ingest.stream_registry_ingest(*job_args).count() == 0
    for ordinal in (5, 3):
        append_table_file(
            tmp_path / "in", "registry_raw", [{"ord": ordinal, "company_name": "Acme"}]
        )
    assert collect_sorted(
        ingest.stream_registry_ingest(*job_args), "record_key", "ord"
    ) == [("Acme", 3)]
    assert len(list(tmp_path.glob("out/checkpoints/registry/commits/[0-9]"))) == 2
