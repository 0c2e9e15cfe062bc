"""Tests for rerunning jobs against the same output folder after the input changes. All people are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from leadmill.operators import companies as company_steps
from leadmill.operators import emails, payloads
from leadmill.plans import (
    companies,
    end_to_end,
    exports,
    landed,
    leads,
    recovery,
    signals,
)
from leadmill.plans.refresh import company_master_refresh
from leadmill.schemas import SCHEMAS
from leadmill.settings import DEFAULTS
from leadmill.sources.warehouse import Warehouse
from tests.support import (
    build_arrow_table,
    collect_row_counts,
    append_table_file,
    write_input_folder,
    collect_sorted,
    read_tables,
    run_reference_sql,
)


def make_contact(name, title, company="Acme", **overrides):
    profile_url = f"https://worknet.test/in/{name.lower()}"
    person = {"full_name": name, "title": title, "person_linkedin_url": profile_url}
    return (
        {"domain": f"{company.lower()}.test", "company_name": company}
        | person
        | overrides
    )


def make_agency(ordinal, website, month, day):
    defaults = {"hq_country": "US", "team_size": "10 - 49"}
    return {
        "ord": ordinal,
        "website": website,
        "scraped_at": datetime(2026, month, day),
    } | defaults


def stop(*_):
    raise InterruptedError


def test_refresh_merges_late_arriving_rows_after_interruption(
    spark, tmp_path, output, monkeypatch
):
    folder = str(tmp_path / "in")
    october_settings = replace(DEFAULTS, as_of=date(2026, 10, 2))
    write_input_folder(
        tmp_path / "in",
        directory_raw=[make_agency(2, "a.test", 8, 1), make_agency(3, "b.test", 9, 5)],
    )
    company_master_refresh(spark, folder, output)
    new_rows = [
        make_agency(4, "c.test", 9, 20),
        make_agency(5, "d.test", 10, 1),
        make_agency(1, "b.test", 5, 1),
    ]
    append_table_file(tmp_path / "in", "directory_raw", new_rows)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(company_steps, "merge_into_master", stop)
        company_master_refresh(spark, folder, output, october_settings)
    assert collect_sorted(
        company_master_refresh(spark, folder, output, october_settings),
        "domain",
        "ord",
        "change",
    ) == [
        ("a.test", 2, "renumbered"),
        ("b.test", 1, "replaced"),
        ("c.test", 4, "added"),
        ("d.test", 5, "added"),
    ]
    rebuilt_df = companies.company_master(spark, folder)
    assert collect_row_counts(
        Warehouse(spark, output).load("refresh/master").select(rebuilt_df.columns)
    ) == collect_row_counts(rebuilt_df)


def test_rerun_detects_corrected_email_in_overwritten_file(spark, tmp_path, output):
    folder = write_input_folder(tmp_path / "in", contacts=[make_contact("Ana", "CEO")])
    for email in ("bob@acme.test", "zed@acme.test"):
        table = build_arrow_table(
            "contacts", [make_contact("Bob", "CRO", ord=2, email=email)]
        )
        pq.write_table(table, tmp_path / "in/contacts.parquet/part-1.parquet")
        assert collect_sorted(
            leads.email_enrichment(spark, folder, output), "ord", "email"
        ) == [(1, None), (2, email)]


def test_stored_new_leader_signal_propagates_to_lead_signals_and_export(
    spark, tmp_path, output
):
    leader = make_contact("Ana", "Head of Sales")
    profile = {
        "linkedinUrl": leader["person_linkedin_url"],
        "currentPosition": [{"duration": "2 mos"}],
    }
    items = [{"kind": "profiles", "payload": json.dumps(profile)}]
    signals.new_leader_signal(
        spark,
        write_input_folder(tmp_path / "found", contacts=[leader], provider_items=items),
        output,
    )
    no_profile_folder = write_input_folder(tmp_path / "missed", contacts=[leader])
    for job in (
        signals.lead_signals,
        exports.consolidated_export,
        signals.new_leader_signal,
    ):
        assert collect_sorted(
            job(spark, no_profile_folder, output),
            "new_sales_hire_signal",
            "new_sales_hire_tier",
        ) == [(True, "HIGH")]


def test_new_contact_batch_preserves_recovered_people_and_signals(
    spark, tmp_path, output, warehouse
):
    folder = write_input_folder(
        tmp_path / "in",
        contacts=[make_contact("Ana", "CEO"), make_contact("Bob", "CRO", "Brio")],
        found_people=[
            {"kind": "round1", "company_name": "Acme", "email": "ana@acme.test"},
            make_contact("Cy", "Founder", "Brio", kind="round2", email="cy@brio.test"),
        ],
        web_research=[{"kind": "tools", "company_name": "Acme", "tools": "Sendlark"}],
    )
    signals.tech_stack_signal(spark, folder, output)
    recovery.recovery_contact_upsert(spark, folder, output)
    append_table_file(
        tmp_path / "in",
        "contacts",
        [make_contact("Di", "CRO", ord=3), make_contact("Ed", "CEO", "Core", ord=4)],
    )
    expected = [
        ("Ana", "ana@acme.test", True, "HIGH"),
        ("Bob", None, False, None),
        ("Cy", "cy@brio.test", True, None),
        ("Di", None, False, "HIGH"),
        ("Ed", None, True, None),
    ]
    for job in (signals.funding_signal, recovery.recovery_contact_upsert):
        job(spark, folder, output)
        stored_df = warehouse.load("leads")
        assert (
            collect_sorted(
                stored_df,
                "contact_name",
                "email",
                "is_primary_contact",
                "tech_stack_tier",
            )
            == expected
        )


def test_enriched_emails_are_applied_to_leads_on_request_and_persist(
    spark, tmp_path, output
):
    ana = make_contact("Ana", "CRO")
    bob = make_contact("Bob", "CEO")
    folder = write_input_folder(
        tmp_path / "in",
        contacts=[ana, bob],
        email_index=[
            {
                "person_linkedin_url": bob["person_linkedin_url"],
                "email_address": "bob@acme.test",
            }
        ],
        profile_posts=[
            {
                "target_url": "/in/bob",
                "content": "cold email",
                "posted_date": "2026-09-01",
            }
        ],
    )

    def run_export():
        ranked_df = exports.consolidated_export(spark, folder, output)
        return collect_sorted(
            ranked_df, "contact_name", "email", "linkedin_post_signal"
        )

    with pytest.raises(FileNotFoundError, match="email_enrichment"):
        leads.lead_sheet(spark, folder, output, from_lookup=True)
    leads.email_enrichment(spark, folder, output)
    assert run_export() == [("Ana", None, False)]
    fit_df = end_to_end.lead_fit_export(spark, folder, output, from_lookup=True)
    assert collect_sorted(fit_df.filter("is_primary_contact"), "email") == [
        ("bob@acme.test",)
    ]
    leads.lead_sheet(spark, folder, output, from_lookup=True)
    assert run_export() == [("Bob", "bob@acme.test", True)]
    append_table_file(tmp_path / "in", "contacts", [make_contact("Cy", "SDR", ord=3)])
    assert run_export() == [("Bob", "bob@acme.test", True)]


def test_leads_are_exported_when_duplicate_notes_step_fails(
    spark, tiny, output, warehouse, monkeypatch
):
    monkeypatch.setattr(company_steps, "duplicate_notes", stop)
    assert collect_row_counts(
        end_to_end.raw_to_lead_sheet(spark, tiny, output)
    ) == run_reference_sql(tiny, "raw_to_lead_sheet")
    with pytest.raises(InterruptedError):
        end_to_end.raw_to_ranked_leads(spark, tiny, output)
    assert warehouse.paths("exports/consolidated") and not warehouse.paths(
        "company_master"
    )


def test_ranked_leads_refresh_is_idempotent_on_redelivered_rows(
    spark, tiny, tmp_path, output, warehouse
):
    tables = read_tables(tiny)
    folder = write_input_folder(tmp_path / "in", **tables)
    changes_df = end_to_end.ranked_leads_refresh(spark, folder, output)
    assert collect_row_counts(
        warehouse.load("reports/changed_accounts")
    ) == collect_row_counts(changes_df.filter("change <> 'unchanged'"))
    for table in (
        "registry_raw",
        "employee_searches",
        "provider_items",
        "job_postings",
        "profile_posts",
    ):
        append_table_file(tmp_path / "in", table, tables[table][::2])
    assert {
        row.change
        for row in end_to_end.ranked_leads_refresh(spark, folder, output).collect()
    } == {"unchanged"}
    assert collect_row_counts(
        warehouse.load("reports/changed_accounts")
    ) == collect_row_counts(changes_df.filter("change <> 'unchanged'"))
    assert collect_row_counts(
        warehouse.load("refresh/ranked_leads")
    ) == run_reference_sql(tiny, "raw_to_ranked_leads")


def test_initial_refresh_screens_and_parses_each_row_once(
    spark, tmp_path, output, monkeypatch
):
    def track_input_rows(module, name):
        def counting_wrapper(df, *args):
            input_counts[name] += df.count()
            return original_step(df, *args)

        original_step = getattr(module, name)
        monkeypatch.setattr(module, name, counting_wrapper)

    # Synthetic companies, people and emails. The second company arrives exactly at the start of the month.
    registry = []
    items = []
    email_index = []
    input_counts = Counter()
    for name, arrived_at in (
        ("acme", datetime(2026, 8, 20)),
        ("brio", datetime(2026, 9, 1)),
    ):
        domain = f"{name}.test"
        profile_url = f"https://worknet.test/in/{name}-head"
        person = {
            "name": f"Ana {name}",
            "title": "Head of Sales",
            "linkedin_url": profile_url,
            "domain": domain,
        }
        profile = {
            "linkedinUrl": profile_url,
            "currentPosition": [{"position": "Head of Sales", "duration": "2 mos"}],
        }
        registry.append(
            {
                "company_name": name,
                "website": domain,
                "linkedin_url": f"https://worknet.test/company/{name}",
                "hq_country": "United States",
                "employee_range": "11-50",
                "founded_year": "2020",
                "scraped_at": arrived_at,
            }
        )
        items.append(
            {"kind": "people", "payload": json.dumps(person), "landed_at": arrived_at}
        )
        items.append(
            {
                "kind": "profiles",
                "payload": json.dumps(profile),
                "landed_at": arrived_at,
            }
        )
        email_index.append(
            {"person_linkedin_url": profile_url, "email_address": f"ana@{domain}"}
        )
    folder = write_input_folder(
        tmp_path / "in",
        registry_raw=registry,
        provider_items=items,
        email_index=email_index,
    )
    track_input_rows(company_steps, "screen_companies")
    track_input_rows(emails, "reduce_index")
    parsers = ("validate_payloads", "people_fields", "role_tenure")
    for name in parsers:
        track_input_rows(payloads, name)

    changes = collect_row_counts(end_to_end.ranked_leads_refresh(spark, folder, output))
    assert changes == run_reference_sql(folder, "ranked_leads_refresh")
    assert sorted(row[:2] for row in changes) == [
        ("acme.test", "unchanged"),
        ("brio.test", "added"),
    ]
    assert input_counts == {
        "screen_companies": 2,
        "reduce_index": 2,
        **dict.fromkeys(parsers, 4),
    }


def test_landed_lines_are_ingested_once_across_restarts_and_redeliveries(
    spark, tmp_path, output, warehouse, monkeypatch
):
    # Two of these lines are intentionally malformed.
    lines = [
        (
            "jobs",
            '{"title": "x", "title": " SDR", "url": 7, "more": {"companyUrl": "no"}}',
        ),
        (
            "posts",
            '{"query": {"targetUrl": "/in/ana"}, "postedAt": {"date": "x", "date": null}, "content": ""}\r',
        ),
        ("posts", "{} and more"),
        (
            "emails",
            '{"contacts": [{"email_address": "ana@acme.test"}, {"email_address": "no"}]}',
        ),
        ("emails", '{"ERR": null, "contacts": [{}]}'),
        ("emails", '{"contacts": ["{}", {}]}'),
        (
            "employees",
            '{"domain": "acme.test", "results": [3, {"location": {"city": "Leeds"}}]}',
        ),
        ("employees", '{"domain": "brio.test", "results": "[{}]"}'),
        ("employees", "{'domain': 'core.test'}"),
    ]
    rows = [
        {"ord": i, "feed": feed, "line": line} for i, (feed, line) in enumerate(lines)
    ]
    folder = write_input_folder(tmp_path / "in", landed_lines=rows[::2])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Warehouse, "append_unseen", stop)
        landed.landed_feed_ingest(spark, folder, output)
    landed.landed_answer_ingest(spark, folder, output)
    append_table_file(tmp_path / "in", "landed_lines", rows * 2)
    assert landed.landed_feed_ingest(spark, folder, output).count() == 3
    assert collect_sorted(
        landed.landed_answer_ingest(spark, folder, output), "ord", "person_no", "status"
    ) == [
        (3, 1, "ok"),
        (4, 0, "provider_error"),
        (5, 0, "empty"),
        (6, 2, "ok"),
        (7, 0, "empty"),
        (8, 0, "corrupt"),
    ]

    def check_schema_and_collect(table, *columns):
        assert (
            warehouse.load(f"landed/{table}").schema.simpleString()
            == SCHEMAS[table].simpleString()
        )
        return collect_sorted(warehouse.load(f"landed/{table}"), "ord", *columns)

    assert check_schema_and_collect("job_postings", "title", "url", "company_url") == [
        (0, " SDR", None, None)
    ]
    assert check_schema_and_collect(
        "profile_posts", "target_url", "posted_date", "content"
    ) == [(1, "/in/ana", None, "")]
    assert check_schema_and_collect("email_index", "email_address") == [
        (3, "ana@acme.test")
    ]
    assert check_schema_and_collect("employee_searches", "results.location.city") == [
        (6, [None, "Leeds"]),
        (7, []),
    ]
    assert collect_sorted(warehouse.load("set_aside/item_lines"), "line", "status") == [
        (lines[2][1], "corrupt")
    ]
    assert collect_sorted(warehouse.load("set_aside/answer_lines"), "ord", "line") == [
        (i, lines[i][1]) for i in (4, 8)
    ]
