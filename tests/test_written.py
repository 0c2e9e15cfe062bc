"""Tests for the files, tables and reports that jobs write in addition to their returned result."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from leadmill.catalog import JOBS
from leadmill.functions.csv_text import BOM
from leadmill.operators.companies import MASTER_COLUMNS
from leadmill.plans import end_to_end, exports, recovery, sql
from leadmill.sources.warehouse import Warehouse
from tests.support import (
    collect_row_counts,
    read_csv_rows,
    connect_duckdb,
    collect_sorted,
)

WRITER_JOBS = """
    contacts_to_ranked_leads lead_fit_export final_lead_export email_gap_export retry_worklist lead_scores
    expansion_contacts complete_profile_companies captures_to_company_master all_sources_company_master
    payload_validation hiring_feed_signal post_signal qualified_people recovery_contact_upsert
    hiring_signal_merge tech_stack_signal""".split()


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def written(spark, sample, tmp_path_factory):
    """Return each job's result and warehouse. Partition coalescing is disabled to mimic large, multi-file tables."""

    def run_job(name, folder):
        return name, (JOBS[name](spark, sample, folder), Warehouse(spark, folder))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with ThreadPoolExecutor(4) as pool:
            return dict(
                pool.map(
                    run_job,
                    WRITER_JOBS,
                    [str(tmp_path_factory.mktemp(name)) for name in WRITER_JOBS],
                )
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def read_in_file_order(warehouse, table):
    return pq.read_table(*warehouse.paths(table)).to_pylist()


def query_reference_rows(folder, statement_name, columns, condition="true"):
    return Counter(
        connect_duckdb(folder)
        .sql(
            f"SELECT {columns} FROM ({sql.build_statement(statement_name)}) WHERE {condition}"
        )
        .fetchall()
    )


def spelled(value):
    return (
        ""
        if value is None
        else ("No", "Yes")[value] if isinstance(value, bool) else str(value)
    )


@pytest.mark.parametrize(
    ("job", "export", "columns", "bom", "order"),
    [
        ("final_lead_export", "final_leads", exports.FINAL_COLUMNS, BOM, "rank"),
        ("email_gap_export", "email_gaps", exports.ALL_CONTACTS_COLUMNS, "", "gap_no"),
        ("retry_worklist", "retry_worklist", recovery.WORKLIST_COLUMNS, "", None),
        ("expansion_contacts", "expansion", recovery.EXPANSION_COLUMNS, "", None),
        (
            "lead_fit_export",
            "all_contacts_with_fit",
            end_to_end.FIT_UPLOAD_COLUMNS,
            "",
            "row_no",
        ),
    ],
)
def test_export_contains_result_rows_with_expected_columns(
    written, job, export, columns, bom, order
):
    result_df, warehouse = written[job]
    header, *records = read_csv_rows(*warehouse.paths(f"exports/{export}"))
    assert header == [bom + columns[0], *columns[1:]] and records
    common_columns = [name for name in columns if name in result_df.columns]
    actual = [
        [record[columns.index(name)] for name in common_columns] for record in records
    ]
    expected = [
        list(map(spelled, row[1:]))
        for row in collect_sorted(result_df, order or "0", *common_columns)
    ]
    assert actual == expected if order else sorted(actual) == sorted(expected)


def test_both_fit_exports_include_fit_columns(written):
    result_df, warehouse = written["lead_fit_export"]
    fit_columns = [
        "headcount_min",
        "headcount_max",
        "revenue_estimate",
        "cb_rank",
        "company_priority",
    ]
    header, *records = read_csv_rows(*warehouse.paths("exports/lead_sheet_with_fit"))
    assert header[0] == "domain" and header[-6:] == [
        "qualification_notes",
        *fit_columns,
    ]
    expected = Counter(
        ("", *map(spelled, row)) for row in result_df.select(fit_columns).collect()
    )
    assert Counter(tuple(record[-6:]) for record in records) == expected
    assert " ".join(["headcount", *fit_columns[:3], "founded_year"]) in " ".join(
        end_to_end.FIT_UPLOAD_COLUMNS
    )


@pytest.mark.parametrize(
    ("job", "table", "condition"),
    [
        ("complete_profile_companies", "company_pool", "true"),
        ("captures_to_company_master", "captured_company_master", "true"),
        ("all_sources_company_master", "combined/company_master", "true"),
        ("all_sources_company_master", "combined/company_pool", "in_pool"),
    ],
)
def test_company_tables_have_all_master_columns(written, job, table, condition):
    result_df, warehouse = written[job]
    stored_df = warehouse.load(table)
    common_columns = [name for name in MASTER_COLUMNS if name in result_df.columns]
    assert tuple(stored_df.columns[: len(MASTER_COLUMNS)]) == MASTER_COLUMNS
    assert collect_row_counts(stored_df.select(common_columns)) == collect_row_counts(
        result_df.filter(condition).select(common_columns)
    )


def test_combined_drop_report_reconciles_row_counts(written):
    result_df, warehouse = written["all_sources_company_master"]
    assert collect_sorted(
        warehouse.load("reports/combined_company_drops"),
        "source",
        "rows_in",
        "rows_out",
    ) == [
        (
            source,
            warehouse.load(f"combined/{source}").count(),
            result_df.filter(result_df.source == source).count(),
        )
        for source in ("directory", "registry")
    ]


@pytest.mark.parametrize(
    ("job", "table", "statement", "columns", "condition"),
    [
        ("hiring_feed_signal", "job_hits", "job_hits", "*", "true"),
        ("post_signal", "post_hits", "post_hits", "*", "true"),
        (
            "payload_validation",
            "payloads/people",
            "payload_validation",
            "ord",
            "kind = 'people' AND status = 'ok'",
        ),
        (
            "payload_validation",
            "payloads/profiles",
            "payload_validation",
            "ord",
            "kind = 'profiles' AND status = 'ok'",
        ),
        (
            "hiring_signal_merge",
            "reports/unmatched_hiring_research",
            "unmatched_research",
            "*",
            "kind IN ('hiring', 'keep')",
        ),
        (
            "tech_stack_signal",
            "reports/unmatched_tool_research",
            "unmatched_research",
            "*",
            "kind = 'tools'",
        ),
        (
            "contacts_to_ranked_leads",
            "reports/unmatched_research",
            "unmatched_research",
            "*",
            "true",
        ),
        (
            "recovery_contact_upsert",
            "reports/second_pass_rejections",
            "recovered_email_checks",
            "ord, email, email_domain",
            "outcome = 'rejected'",
        ),
        (
            "lead_scores",
            "reports/score_spread",
            "score_summary",
            "leads, at_least_50, emailed_50, max_score",
            "scope = 'contacts'",
        ),
    ],
)
def test_stored_table_matches_reference_sql(
    written, sample, job, table, statement, columns, condition
):
    actual = collect_row_counts(written[job][1].load(table).select(columns.split(", ")))
    assert actual and actual == query_reference_rows(
        sample, statement, columns, condition
    )


def test_recovery_reports_count_actions_and_rejections(written, sample):
    result_df, warehouse = written["recovery_contact_upsert"]
    assert dict(warehouse.load("reports/upsert_actions").collect()) == Counter(
        row.action for row in result_df.collect()
    )
    rejections_df = written["contacts_to_ranked_leads"][1].load(
        "reports/rejected_emails"
    )
    assert "email" not in rejections_df.columns
    assert Counter(row.step for row in rejections_df.collect()) == {
        "lookup": query_reference_rows(
            sample,
            "email_enrichment",
            "1",
            "email IS NULL AND email_status LIKE 'other_%'",
        ).total(),
        "first_pass": query_reference_rows(
            sample, "first_pass_email_checks", "1", "outcome = 'rejected'"
        ).total(),
        "second_pass": query_reference_rows(
            sample, "recovered_email_checks", "1", "outcome = 'rejected'"
        ).total(),
    }


def test_people_and_scored_leads_are_stored_in_order(written):
    scores = [
        row["lead_score"]
        for row in read_in_file_order(written["lead_scores"][1], "scored_leads")
    ]
    assert scores == sorted(scores, reverse=True)
    sort_keys = [
        (
            not row["company_qualified"],
            row["company_id"] or "none",
            row["domain"],
            row["seniority_rank"],
        )
        for row in read_in_file_order(written["qualified_people"][1], "people")
    ]
    assert sort_keys == sorted(sort_keys)
