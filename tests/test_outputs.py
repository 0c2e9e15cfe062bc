"""Tests for job outputs and rerun behavior."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from leadmill.functions.csv_text import BOM
from leadmill.operators import recovery as recovery_steps
from leadmill.plans import (
    companies,
    end_to_end,
    exports,
    leads,
    people,
    recovery,
    signals,
)
from leadmill.plans.refresh import company_master_refresh
from leadmill.settings import DEFAULTS, IdealCustomer
from tests.support import (
    collect_row_counts,
    read_csv_rows,
    append_table_file,
    write_input_folder,
    collect_sorted,
    run_reference_sql,
)

# Synthetic sales leader contact.
SALES_LEADER = {
    "domain": "acme.test",
    "company_name": "Acme",
    "title": "Head of Sales",
    "company_linkedin_url": "https://worknet.test/company/acme",
    "person_linkedin_url": "https://worknet.test/in/ana",
}


def read_export(warehouse, name):
    (path,) = warehouse.paths(f"exports/{name}")
    return read_csv_rows(path)


def test_interrupted_pipeline_resumes_without_rerunning_completed_stages(
    spark, tiny, output, warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(recovery_steps, "upsert_contacts", interrupt)
        end_to_end.raw_to_ranked_leads(spark, tiny, output)
    stages = (
        "company_master",
        "flow/people",
        "flow/emailed_contacts",
        "flow/signals/post",
        "flow/leads_with_signals",
    )
    completed_paths = [warehouse.paths(stage) for stage in stages]

    ranked_df = end_to_end.raw_to_ranked_leads(spark, tiny, output)
    assert collect_row_counts(ranked_df) == run_reference_sql(
        tiny, "raw_to_ranked_leads"
    )
    assert all(completed_paths) and completed_paths == [
        warehouse.paths(stage) for stage in stages
    ]
    assert collect_row_counts(warehouse.load("reports/funnel")) == run_reference_sql(
        tiny, "lead_funnel"
    )
    rejected_count = sum(
        row[-1] is not None for row in run_reference_sql(tiny, "icp_screen")
    )
    assert warehouse.load("set_aside/companies").count() == rejected_count
    invalid_count = sum(
        row[3] != "ok" for row in run_reference_sql(tiny, "payload_validation")
    )
    assert warehouse.load("set_aside/payloads").count() == invalid_count
    assert read_export(warehouse, "all_contacts")[0] == exports.ALL_CONTACTS_COLUMNS
    assert len(read_export(warehouse, "consolidated")) == ranked_df.count() + 1


def test_consolidated_export_is_sorted_by_rank(
    spark, tiny, output, warehouse, many_partitions
):
    ranked_df = exports.consolidated_export(spark, tiny, output)
    header, *records = read_export(warehouse, "consolidated")
    assert header == [BOM + "rank", *exports.CONSOLIDATED_COLUMNS[1:]]
    assert [(int(record[0]), record[4]) for record in records] == collect_sorted(
        ranked_df, "rank", "domain"
    )
    assert {record[header.index("hiring_signal")] for record in records} == {
        "Yes",
        "No",
    }
    assert sum(
        tier.leads for tier in warehouse.load("reports/leads_by_tier").collect()
    ) == len(records)


def test_company_master_outputs(spark, tiny, output, warehouse):
    companies.company_master(
        spark, tiny, output, replace(DEFAULTS, customer=IdealCustomer(shortlist_size=3))
    )
    assert [record[1] for record in read_export(warehouse, "top_companies")[1:]] == [
        "c0001",
        "c0002",
        "c0003",
    ]
    assert collect_row_counts(
        warehouse.load("reports/company_drops")
    ) == run_reference_sql(tiny, "company_drop_ledger")


def test_incremental_refresh_merges_into_stored_master(spark, tmp_path, output):
    def make_agency(ordinal, website, month, **overrides):
        defaults = {
            "hq_country": "US",
            "team_size": "10 - 49",
            "category": str(ordinal),
        }
        return (
            {"ord": ordinal, "website": website, "scraped_at": datetime(2026, month, 2)}
            | defaults
            | overrides
        )

    def run_refresh():
        return collect_sorted(
            company_master_refresh(spark, folder, output), "domain", "change", "notes"
        )

    initial_rows = [
        make_agency(1, "a.test", 8),
        make_agency(9, "a.test", 9),
        make_agency(5, "b.test", 8),
        make_agency(6, "c.test", 8),
    ]
    folder = write_input_folder(tmp_path / "in", directory_raw=initial_rows)
    assert [change for _, change, _ in run_refresh()] == [
        "noted",
        "unchanged",
        "unchanged",
    ]
    new_rows = [
        make_agency(3, "a.test", 9),
        make_agency(4, "b.test", 9),
        make_agency(7, "d.test", 9, review_count="8"),
    ]
    append_table_file(tmp_path / "in", "directory_raw", new_rows)
    expected = [
        ("a.test", "noted", "dup:directory(3); dup:directory(9)"),
        ("b.test", "replaced", "dup:directory(5)"),
        ("c.test", "renumbered", None),
        ("d.test", "added", None),
    ]
    assert run_refresh() == expected
    assert run_refresh() == [
        (domain, "unchanged", notes) for domain, _, notes in expected
    ]


def test_feed_skips_companies_with_existing_people(spark, tmp_path, output):
    def make_search(ordinal, domain, *names):
        return {
            "ord": ordinal,
            "domain": domain,
            "results": [{"full_name": name} for name in names],
        }

    folder = write_input_folder(
        tmp_path / "in",
        employee_searches=[make_search(1, "a.test", "Ana"), make_search(2, "b.test")],
    )
    people.feed_decision_makers(spark, folder, output)
    append_table_file(
        tmp_path / "in",
        "employee_searches",
        [make_search(3, "a.test", "Again"), make_search(4, "b.test", "Ben")],
    )
    assert collect_sorted(
        people.feed_decision_makers(spark, folder, output), "full_name"
    ) == [("Ana",), ("Ben",)]


def test_export_people_match_company_file_or_complete_batch_set(
    spark, tmp_path, output, warehouse
):
    items = [
        {"kind": "people", "payload": json.dumps({"domain": domain})}
        for domain in ("a.test", "b.test", "")
    ]
    folder = write_input_folder(tmp_path / "in", provider_items=items)
    first_csv, second_csv, missing_csv = (
        tmp_path / f"{name}.csv" for name in ("first", "second", "absent")
    )
    first_csv.write_text("company_id,domain\nc1,a.test\n")
    second_csv.write_text("domain,company_id\na.test,c8\nb.test,c9\n")

    def collect_matches(**options):
        return collect_sorted(
            people.export_decision_makers(spark, folder, output, **options),
            "domain",
            "company_id",
        )

    assert collect_matches(batch_files=[str(first_csv), str(missing_csv)]) == []
    assert collect_matches(batch_files=[str(first_csv), str(second_csv)]) == [
        ("a.test", "c1"),
        ("b.test", "c9"),
    ]
    assert collect_matches(
        company_file=str(first_csv), batch_files=[str(second_csv)]
    ) == [("a.test", "c1")]
    assert warehouse.load("export_items").count() == 3
    report = warehouse.load("reports/export_matches").first()
    assert report.asDict() == {
        "people": 3,
        "no_domain": 1,
        "unknown_company": 1,
        "matched": 1,
    }


def test_lead_sheet_has_empty_signal_columns(spark, tmp_path, output, warehouse):
    leads.lead_sheet(
        spark, write_input_folder(tmp_path / "in", contacts=[SALES_LEADER]), output
    )
    header, record = read_export(warehouse, "lead_sheet")
    assert header[-8:] == ["is_primary_contact", *leads.SHEET_PLACEHOLDERS]
    assert record[-8:] == ["Yes", *[""] * 7]


def test_refreshing_one_signal_leaves_others_unchanged(spark, tmp_path, output):
    def make_research(ordinal, tools, job_title):
        return [
            {"ord": ordinal, "kind": "tools", "company_name": "Acme", "tools": tools},
            {
                "ord": ordinal + 1,
                "kind": "hiring",
                "company_name": "Acme",
                "job_title": job_title,
            },
        ]

    folder = write_input_folder(
        tmp_path / "in",
        contacts=[SALES_LEADER],
        web_research=make_research(1, "Sendlark", "SDR"),
    )
    columns = ("hiring_job_title", "tech_stack_tools", "tech_stack_tier")
    assert collect_sorted(signals.lead_signals(spark, folder, output), *columns) == [
        ("SDR", "Sendlark", "HIGH")
    ]
    append_table_file(tmp_path / "in", "web_research", make_research(3, "Paper", "BDR"))
    refreshed_df = signals.lead_signals(spark, folder, output, refresh=["tech_stack"])
    assert collect_sorted(refreshed_df, *columns) == [("SDR", "Paper", None)]
    with pytest.raises(ValueError, match="weather"):
        signals.lead_signals(spark, folder, output, refresh=["weather"])


def test_stored_new_leader_signal_persists_until_replaced(spark, tmp_path, output):
    def run_and_get_months(duration):
        profile = {
            "linkedinUrl": SALES_LEADER["person_linkedin_url"],
            "currentPosition": [{"duration": duration}],
        }
        items = [{"kind": "profiles", "payload": json.dumps(profile)}]
        folder = write_input_folder(
            tmp_path / duration, contacts=[SALES_LEADER], provider_items=items
        )
        return signals.new_leader_signal(spark, folder, output).first().months

    assert [
        run_and_get_months(duration) for duration in ("2 mos", "5 yrs", "9 mos")
    ] == [2, 2, 9]


def test_backfill_overwrites_only_requested_date(spark, tmp_path, output):
    posting = {
        "company_url": SALES_LEADER["company_linkedin_url"],
        "title": "SDR",
        "posted_date": "2026-08-20",
    }
    folder = write_input_folder(
        tmp_path / "in", contacts=[SALES_LEADER], job_postings=[posting]
    )
    history_df = signals.hiring_signal_backfill(spark, folder, output)
    assert collect_sorted(history_df, "as_of", "newly_hiring") == [
        (date(2026, 9, 4), True),
        (date(2026, 9, 11), False),
    ]
    no_postings_folder = write_input_folder(
        tmp_path / "withdrawn", contacts=[SALES_LEADER]
    )
    history_df = signals.hiring_signal_backfill(
        spark, no_postings_folder, output, only_date=date(2026, 9, 4)
    )
    assert collect_sorted(history_df, "as_of", "newly_hiring") == [
        (date(2026, 9, 11), True)
    ]


def test_gap_alternates_export_is_sorted_by_company_name(
    spark, tmp_path, output, warehouse
):
    contacts = [{"domain": f"{name}.test", "company_name": name} for name in "bbaac"]
    recovery.gap_alternates_export(
        spark, write_input_folder(tmp_path / "in", contacts=contacts), output
    )
    header, *records = read_export(warehouse, "gap_alternates")
    assert (header, [record[0] for record in records]) == (
        recovery.ALTERNATE_COLUMNS,
        ["a", "b"],
    )
    assert collect_sorted(
        warehouse.load("reports/gaps_without_alternates"), "domain"
    ) == [("c.test",)]
