"""Tests comparing every exact job with its SQL or brute-force reference implementation."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from leadmill.catalog import JOBS
from leadmill.plans import sql
from tests import brute_force
from tests.awkward import corrupt_tables
from tests.support import (
    collect_row_counts,
    connect_duckdb,
    write_input_folder,
    read_tables,
    run_reference_sql,
)

APPROXIMATE_JOBS = {
    "approx_feed_reach",
    "approx_feed_delay",
    "qualification_propensity",
    "email_findability",
    "agency_category_model",
}
EXACT_JOBS = [name for name in JOBS if name not in APPROXIMATE_JOBS]
BATCH_JOBS = [name for name in EXACT_JOBS if not name.startswith("stream_")]

# Jobs whose aggregations, scaling or loops must handle empty input.
EMPTY_INPUT_JOBS = """
    raw_to_ranked_leads captures_to_company_master company_crosstab company_drop_ledger field_coverage
    qualification_summary email_coverage signal_summary score_summary lead_funnel
    directory_quota_sample company_identity_clusters domain_alias_closure hiring_signal_backfill
    registry_csv_round_trip landed_answer_ingest company_master_corrections contact_file_top_up
    duplicate_note_blocks""".split()

CASES = [
    *(("sample", name) for name in EXACT_JOBS),
    *(("awkward", name) for name in BATCH_JOBS),
    *(("empty", name) for name in EMPTY_INPUT_JOBS),
]


@pytest.fixture(scope="module")
def folders(data_dir, tiny, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_input_folder(
            tmp_path_factory.mktemp("awkward"),
            **corrupt_tables(read_tables(tiny), seed=7),
        ),
        "empty": write_input_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_job(dataset, name):
        df = JOBS[name](spark, folders[dataset])
        return df.columns, collect_row_counts(df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["dataset"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def build_reference_master(folder, scratch, registry, agencies):
    """Build the company master in SQL from brute-force rows, preserving input order and enriching agencies."""

    def renumber(rows):
        return [row | {"ord": ordinal} for ordinal, row in enumerate(rows)]

    tables = read_tables(folder)
    unenriched_dir = write_input_folder(
        scratch / "a",
        directory_raw=renumber(agencies),
        site_captures=tables["site_captures"],
    )
    enriched_dir = write_input_folder(
        scratch / "b",
        suffix_rules=tables["suffix_rules"],
        registry_raw=renumber(registry),
        directory_raw=brute_force.directory_profile_enrich(
            brute_force.Tables(unenriched_dir)
        ),
    )
    master = connect_duckdb(enriched_dir).sql(sql.build_statement("company_master"))
    pool_domains = {
        row[0] for row in run_reference_sql(enriched_dir, "complete_profile_companies")
    }
    for values in master.fetchall():
        row = dict(zip(master.columns, values, strict=True))
        source_row = (registry if row["source"] == "registry" else agencies)[row["ord"]]
        yield row | {
            "ord": source_row["ord"],
            "origin": source_row.get("origin"),
            "in_pool": row["domain"] in pool_domains,
        }


def captured_sources(tables):
    return brute_force.registry_grid_ingest(
        tables
    ), brute_force.directory_listing_ingest(tables)


def all_sources(tables):
    def tag_origin(**rows_by_origin):
        return [
            row | {"origin": origin}
            for origin, rows in rows_by_origin.items()
            for row in rows
        ]

    registry = tag_origin(
        raw=tables.rows("registry_raw"),
        export=brute_force.registry_export_import(tables),
    )
    known_urls = {row["source_url"] for row in registry}
    grid_rows = [
        row
        for row in brute_force.registry_grid_ingest(tables)
        if row["record_key"] not in known_urls
    ]
    selected_rows = [
        row for row in brute_force.directory_top_up(tables) if row["taken"]
    ]
    return registry + tag_origin(grid=grid_rows), tag_origin(
        raw=tables.rows("directory_raw"), top_up=selected_rows
    )


MASTER_SOURCES = {
    "captures_to_company_master": captured_sources,
    "all_sources_company_master": all_sources,
}


def query_as_dicts(folder, statement):
    relation = connect_duckdb(folder).sql(statement)
    return [
        dict(zip(relation.columns, values, strict=True))
        for values in relation.fetchall()
    ]


def corrections_by_sql(folder, scratch):
    """Build company masters in SQL from the original and corrected brute-force records and diff them by domain."""

    def build_master(name, **raw_tables):
        input_dir = write_input_folder(
            scratch / name, suffix_rules=tables["suffix_rules"], **raw_tables
        )
        pool_domains = {
            row[0] for row in run_reference_sql(input_dir, "complete_profile_companies")
        }
        rows = query_as_dicts(input_dir, sql.build_statement("company_master"))
        return {
            row["domain"]: row | {"in_pool": row["domain"] in pool_domains}
            for row in rows
        }

    tables = read_tables(folder)
    original = {}
    latest = {}
    for table in ("registry_raw", "directory_raw"):
        records = brute_force.group_record_versions(
            brute_force.Tables(folder).rows(table)
        )
        original[table] = [versions[0] for versions in records]
        latest[table] = [
            versions[-1] | {"ord": versions[0]["ord"]} for versions in records
        ]
    unenriched_dir = write_input_folder(
        scratch / "unenriched", **latest, site_captures=tables["site_captures"]
    )
    latest["directory_raw"] = brute_force.directory_profile_enrich(
        brute_force.Tables(unenriched_dir)
    )
    return brute_force.diff_masters(
        build_master("old", **original), build_master("new", **latest)
    )


def landed_leads_by_sql(folder, scratch):
    """Rank leads in SQL after appending the landed records parsed by the brute-force reference."""
    tables = read_tables(folder)
    for table, rows in brute_force.landed_rows(brute_force.Tables(folder)).items():
        max_ord = max(row["ord"] for row in tables[table])
        tables[table] += [
            row | {"ord": ordinal} for ordinal, row in enumerate(rows, max_ord + 1)
        ]
    extended_dir = write_input_folder(scratch / "extended", **tables)
    qualified = [
        row | {"ord": row["contact_no"]}
        for row in query_as_dicts(
            extended_dir, sql.build_statement("qualified_contacts")
        )
    ]
    qualified_dir = write_input_folder(
        scratch / "listed", **(tables | {"contacts": qualified})
    )
    details = {
        row["domain"]: row
        for row in query_as_dicts(
            qualified_dir, sql.build_statement("stream_contacts_to_scored_leads")
        )
    }
    for row in query_as_dicts(
        qualified_dir, sql.build_statement("hiring_signal_merge")
    ):
        details[row["domain"]]["hiring_date"] = row["hiring_date"]
    return [
        details[row["domain"]] | row
        for row in query_as_dicts(
            qualified_dir, sql.build_statement("contacts_to_ranked_leads")
        )
    ]


COMPOSITE_REFERENCES = {
    "company_master_corrections": corrections_by_sql,
    "landed_to_ranked_leads": landed_leads_by_sql,
}


def get_expected_rows(job_name, folder, columns, scratch):
    if job_name in sql.names():
        relation = connect_duckdb(folder).sql(sql.build_statement(job_name))
        assert relation.columns == columns
        return relation.fetchall()
    tables = brute_force.Tables(folder)
    if job_name in MASTER_SOURCES:
        rows = build_reference_master(
            folder, scratch, *MASTER_SOURCES[job_name](tables)
        )
    elif job_name in COMPOSITE_REFERENCES:
        rows = COMPOSITE_REFERENCES[job_name](folder, scratch)
    else:
        rows = getattr(brute_force, job_name)(tables)
    return [tuple(row[column] for column in columns) for row in rows]


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_job_output_matches_reference(results, folders, tmp_path, dataset, name):
    columns, row_counts = results[dataset, name].result()
    assert row_counts == Counter(
        get_expected_rows(name, folders[dataset], columns, tmp_path)
    )
    assert row_counts or dataset != "sample"
