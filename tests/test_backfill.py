"""Streams must converge to the batch result when their static tables change between runs. All people are fictional."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadmill.catalog import JOBS
from leadmill.sources.warehouse import Warehouse
from leadmill.streaming import scores, signals
from tests.support import (
    collect_row_counts,
    append_table_file,
    write_input_folder,
    collect_sorted,
    read_tables,
    overwrite_table_file,
    run_reference_sql,
)

STATIC_TABLES = {
    "stream_lead_scores": ("contacts", "web_research"),
    "stream_contacts_to_scored_leads": ("web_research",),
    "stream_company_qualification": ("registry_raw", "directory_raw"),
    "stream_post_signal": ("contacts",),
    "stream_hiring_signal": ("contacts",),
    "stream_new_leader_signal": ("contacts",),
    "stream_email_enrichment": ("email_index",),
}
SHUFFLED_COLUMNS = ("domain", "company_name", "website", "email_address")


def make_stale_snapshot(rows):
    """Simulate a stale snapshot by dropping a fifth of the rows and assigning another fifth to other companies."""
    return [
        row
        | {
            name: rows[i // 2][name]
            for name in SHUFFLED_COLUMNS
            if name in row and i % 5 == 1
        }
        for i, row in enumerate(rows)
        if i % 5
    ]


@pytest.fixture(scope="module")
def backfilled(spark, data_dir, tmp_path_factory, request):
    """Run each selected stream on stale and then current static tables; return futures of (before, after) rows."""
    tables = read_tables(str(data_dir / "sf0.01"))

    def run_backfill(name, root):
        folder = write_input_folder(
            root / "in",
            **(
                tables
                | {
                    table: make_stale_snapshot(tables[table])
                    for table in STATIC_TABLES[name]
                }
            ),
        )
        before = collect_row_counts(JOBS[name](spark, folder, str(root / "out")))
        for table in STATIC_TABLES[name]:
            overwrite_table_file(root / "in", table, tables[table])
        return before, collect_row_counts(JOBS[name](spark, folder, str(root / "out")))

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "backfilled" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_backfill, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", STATIC_TABLES)
def test_stream_backfills_after_static_tables_change(backfilled, data_dir, name):
    before, after = backfilled[name].result()
    assert before != after == run_reference_sql(str(data_dir / "sf0.01"), name)


def make_contact(number, name, domain="acme.test", **overrides):
    profile_url = f"https://worknet.test/in/{name.lower()}"
    return {
        "ord": number,
        "domain": domain,
        "full_name": name,
        "person_linkedin_url": profile_url,
    } | overrides


PROFILE_POST = {
    "target_url": "https://worknet.test/in/ana",
    "content": "cold email",
    "posted_date": "2026-09-01",
}


def test_interrupted_backfill_is_rolled_back_when_contacts_revert(
    spark, tmp_path, output, monkeypatch
):
    def fail_on_final_save(warehouse, table, *args):
        if table == "live/post_targets":
            raise InterruptedError
        return original_save(warehouse, table, *args)

    original_save = Warehouse.save
    folder = write_input_folder(tmp_path / "in", profile_posts=[PROFILE_POST])
    assert signals.stream_post_signal(spark, folder, output).isEmpty()
    overwrite_table_file(tmp_path / "in", "contacts", [make_contact(1, "Ana")])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Warehouse, "save", fail_on_final_save)
        signals.stream_post_signal(spark, folder, output)
    overwrite_table_file(tmp_path / "in", "contacts", [])
    assert signals.stream_post_signal(spark, folder, output).isEmpty()


def test_late_arriving_contact_reassigns_earlier_signals_to_its_company(
    spark, tmp_path, output
):
    def collect_scored_leads():
        scored_df = scores.stream_contacts_to_scored_leads(spark, folder, output)
        return collect_sorted(
            scored_df,
            "ord",
            "is_primary_contact",
            "job_count",
            "linkedin_post_topic",
            "email",
        )

    company_fields = {"company_linkedin_url": "https://worknet.test/company/acme"}
    job_posting = {
        "company_url": company_fields["company_linkedin_url"],
        "title": "SDR",
        "posted_date": "2026-09-01",
    }
    tables = {
        "contacts": [make_contact(1, "Ana", **company_fields)],
        "job_postings": [job_posting],
        "profile_posts": [PROFILE_POST],
    }
    folder = write_input_folder(tmp_path / "in", **tables)
    assert collect_scored_leads() == [(1, True, 1, "HIGH", None)]
    append_table_file(
        tmp_path / "in",
        "contacts",
        [
            make_contact(2, "Ana", "brio.test", **company_fields),
            make_contact(3, "Bob", "brio.test"),
        ],
    )
    assert collect_scored_leads() == [
        (1, True, 0, None, None),
        (2, True, 1, "HIGH", None),
        (3, False, 1, "HIGH", None),
    ]
    append_table_file(
        tmp_path / "in",
        "email_index",
        [{"person_linkedin_url": "/in/bob", "email_address": "bob@brio.test"}],
    )
    assert collect_scored_leads() == [
        (1, True, 0, "HIGH", None),
        (2, False, 1, None, None),
        (3, True, 1, None, "bob@brio.test"),
    ]
