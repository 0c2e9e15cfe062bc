"""Tests for row corrections, landed feeds, contact top-ups and large note lists. All data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from leadmill.operators import companies as company_steps
from leadmill.plans import (
    companies,
    end_to_end,
    exports,
    landed,
    recovery,
    refresh,
    signals,
    top_up,
)
from leadmill.schemas import SCHEMAS
from tests.support import (
    collect_row_counts,
    read_csv_rows,
    append_table_file,
    write_input_folder,
    collect_sorted,
    read_tables,
    overwrite_table_file,
    run_reference_sql,
)

COMPLETE_COMPANY = {
    "hq_country": "US",
    "employee_range": "11-50",
    "founded_year": "2020",
    "scraped_at": datetime(2026, 8, 1),
    "linkedin_url": "https://worknet.test/company/acme",
}


def registry(*websites):
    return [COMPLETE_COMPANY | {"website": website} for website in websites]


def make_feed_line(number, feed, **fields):
    return {"ord": number, "feed": feed, "line": json.dumps(fields)}


JOB_POSTING = {
    "companyUrl": COMPLETE_COMPANY["linkedin_url"],
    "title": "SDR",
    "postedDate": "2026-09-01",
}


def stop(*_):
    raise InterruptedError


def test_refresh_applies_source_updates_and_deletes(
    spark, tmp_path, output, warehouse, monkeypatch
):
    def run_refresh(*websites):
        overwrite_table_file(tmp_path / "in", "registry_raw", registry(*websites))
        changes = dict(
            collect_sorted(
                refresh.company_master_refresh(spark, folder, output),
                "domain",
                "change",
            )
        )
        master_df = warehouse.load("refresh/master").select(
            *company_steps.MASTER_COLUMNS
        )
        assert collect_row_counts(master_df) == run_reference_sql(
            folder, "company_master"
        )
        return changes, dict(
            collect_sorted(
                warehouse.load("reports/refresh_changed_companies"), "domain", "change"
            )
        )

    folder = write_input_folder(
        tmp_path / "in",
        registry_raw=registry("same.test", "typo.test", *["a.test"] * 3),
    )
    refresh.company_master_refresh(spark, folder, output)
    changes, report = run_refresh("same.test", "fixed.test", "no site", "a.test")
    assert changes == {
        "same.test": "unchanged",
        "fixed.test": "added",
        "a.test": "replaced",
    }
    assert report == {
        "typo.test": "dropped",
        "fixed.test": "added",
        "a.test": "replaced",
    }

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(company_steps, "merge_into_master", stop)
        run_refresh("same.test", "halfway.test")
    _, report = run_refresh("same.test", "final.test")
    assert report == {
        "fixed.test": "dropped",
        "a.test": "dropped",
        "final.test": "added",
    }


def test_corrections_replace_pool_and_are_idempotent(
    spark, tmp_path, output, warehouse
):
    original_rows = [
        row | {"source_url": row["website"]}
        for row in registry("a.test", "b.test", "c.test")
    ]
    corrections = [
        original_rows[0] | {"founded_year": " "},
        original_rows[1] | {"hq_country": "France"},
    ]
    folder = write_input_folder(
        tmp_path / "in", registry_raw=original_rows + corrections
    )
    expected = [
        ("a.test", "corrected", False),
        ("b.test", "dropped", None),
        ("c.test", "renumbered", True),
    ]
    assert (
        collect_sorted(
            refresh.company_master_corrections(spark, folder, output),
            "domain",
            "change",
            "in_pool",
        )
        == expected
    )
    master_paths = warehouse.paths("corrections/master")
    assert {
        row.change
        for row in refresh.company_master_corrections(spark, folder, output).collect()
    } == {"unchanged"}
    assert warehouse.paths("corrections/master") == master_paths
    assert (
        collect_sorted(
            warehouse.load("reports/corrections_changed_companies"),
            "domain",
            "change",
            "in_pool",
        )
        == expected
    )
    assert collect_sorted(warehouse.load("corrections/pool"), "domain") == [("c.test",)]
    assert [
        row[3]
        for row in read_csv_rows(*warehouse.paths("exports/corrected_top_companies"))[
            1:
        ]
    ] == ["a.test", "c.test"]


def test_landed_and_stored_job_postings_with_same_ord_are_both_counted(
    spark, tmp_path, output
):
    folder = write_input_folder(
        tmp_path / "in",
        contacts=[
            {"domain": "acme.test", "company_linkedin_url": JOB_POSTING["companyUrl"]}
        ],
        job_postings=[
            {
                "ord": 7,
                "company_url": JOB_POSTING["companyUrl"],
                "title": "BDR",
                "posted_date": "2026-09-01",
            }
        ],
        landed_lines=[
            make_feed_line(7, "jobs", **JOB_POSTING),
            make_feed_line(-3, "jobs", **JOB_POSTING),
        ]
        * 2,
    )
    assert collect_sorted(
        signals.hiring_feed_signal(spark, folder, output),
        "job_count",
        "hiring_job_title",
    ) == [(1, "BDR")]
    landed.landed_feed_ingest(spark, folder, output)
    assert collect_sorted(
        signals.hiring_feed_signal(spark, folder, output),
        "job_count",
        "hiring_job_title",
    ) == [(3, "BDR")]


def test_new_feed_records_propagate_to_score_and_export(
    spark, tmp_path, output, warehouse
):
    ana = {
        "full_name": "Ana Lee",
        "headline": "Head of Sales",
        "linkedin_url": "https://worknet.test/in/ana",
    }
    search = {"domain": "acme.test", "company_name": "Acme"}
    folder = write_input_folder(
        tmp_path / "in",
        registry_raw=registry("acme.test"),
        web_research=[{"kind": "keep", "company_name": "Acme"}],
        landed_lines=[
            make_feed_line(1, "employees", **search, results=[3]),
            make_feed_line(2, "employees", **search, results=[ana]),
        ],
    )

    def run_pipeline():
        ranked_df = end_to_end.landed_to_ranked_leads(spark, folder, output)
        (score,) = warehouse.load("flow/scored_leads").select("lead_score").first()
        return score, collect_sorted(
            ranked_df,
            "contact_name",
            "job_count",
            "hiring_job_title",
            "linkedin_post_topic",
            "email",
        )

    assert run_pipeline() == (45, [("Ana Lee", 0, None, None, None)])
    post = {
        "query": {"targetUrl": ana["linkedin_url"]},
        "content": "cold email",
        "postedAt": {"date": "2026-09-01"},
    }
    email_matches = [
        {"person_linkedin_url": ana["linkedin_url"], "email_address": "ana@acme.test"}
    ]
    new_lines = [
        make_feed_line(3, "jobs", **JOB_POSTING),
        make_feed_line(4, "posts", **post),
        make_feed_line(5, "emails", contacts=email_matches),
    ]
    append_table_file(tmp_path / "in", "landed_lines", new_lines)
    assert run_pipeline() == (70, [("Ana Lee", 1, "SDR", "HIGH", "ana@acme.test")])
    assert "ana@acme.test" in read_csv_rows(*warehouse.paths("exports/consolidated"))[1]
    for table, origin_ord in (("job_hits", 3), ("post_hits", 4)):
        assert collect_sorted(
            warehouse.load(f"flow/signals/{table}"), "origin", "origin_ord"
        ) == [("landed", origin_ord)]


def test_contact_top_up_is_idempotent_and_preserves_emails(
    spark, tiny, tmp_path, output, warehouse
):
    first_run_df = top_up.contact_file_top_up(spark, tiny, output)
    updated_contacts_df = warehouse.load("top_up/contacts")
    assert (
        updated_contacts_df.schema.simpleString() == SCHEMAS["contacts"].simpleString()
    )
    assert (
        warehouse.load("reports/top_up_people").count()
        == first_run_df.filter("origin <> 'contacts'").count()
        > 0
    )
    assert read_csv_rows(*warehouse.paths("exports/topped_up_leads"))[0][0] == "domain"
    folder = write_input_folder(
        tmp_path / "in",
        **(read_tables(tiny) | {"contacts": updated_contacts_df.toArrow().to_pylist()}),
    )
    second_run_df = top_up.contact_file_top_up(spark, folder)
    columns = ("domain", "contact_name", "email", "is_primary_contact")
    assert collect_row_counts(second_run_df.select(*columns)) == collect_row_counts(
        first_run_df.select(*columns)
    )
    assert collect_row_counts(second_run_df.select("origin", "ord")) == {
        ("contacts", ordinal): 1
        for (ordinal,) in collect_sorted(updated_contacts_df, "ord")
    }


def test_hot_domain_notes_are_stored_in_blocks_without_truncation(
    spark, tmp_path, output, warehouse, many_partitions
):
    eligible_agency = {
        "website": "busy.test",
        "hq_country": "US",
        "team_size": "10 - 49",
    }
    folder = write_input_folder(
        tmp_path / "in",
        directory_raw=[
            eligible_agency | {"category": f"kind {i}"} for i in range(2502)
        ],
    )
    master_df = companies.company_master(spark, folder, output, notes_in_blocks=True)
    assert collect_sorted(master_df, "domain", "ord", "notes") == [
        ("busy.test", 1, None)
    ]
    block_numbers, entry_counts, note_blocks = zip(
        *collect_sorted(warehouse.load("company_notes"), "block_no", "entries", "notes")
    )
    assert (block_numbers, entry_counts) == ((1, 2, 3), (1000, 1000, 501))
    assert ["; ".join(note_blocks)] == [
        row[-1] for row in run_reference_sql(folder, "company_dedupe")
    ]


@pytest.mark.parametrize("is_empty", [False, True])
def test_metrics_observed_during_write_match_report_jobs(
    spark, tiny, tmp_path, output, warehouse, is_empty
):
    folder = write_input_folder(tmp_path / "in") if is_empty else tiny
    exports.final_lead_export(spark, folder, output)
    exports.all_contacts_export(spark, folder, output)
    recovery.recovery_primary_merge(spark, folder, output)
    score_summary, email_coverage = (
        {row[0]: row for row in run_reference_sql(folder, name)}
        for name in ("score_summary", "email_coverage")
    )
    assert list(collect_row_counts(warehouse.load("reports/final_leads"))) == [
        (*score_summary["companies"][1:], *email_coverage["stored"][4:6])
    ]
    assert list(collect_row_counts(warehouse.load("reports/email_coverage"))) == [
        email_coverage["round1"][2:6]
    ]
    assert list(collect_row_counts(warehouse.load("reports/all_contacts"))) == [
        score_summary["contacts"][1:]
    ]
    recovery.recovery_contact_upsert(spark, folder, output)
    assert list(collect_row_counts(warehouse.load("reports/email_coverage"))) == [
        email_coverage["round2"][2:6]
    ]
