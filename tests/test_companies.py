"""Tests for the company master rules, using small synthetic datasets."""

from __future__ import annotations

from leadmill.frames import project
from leadmill.operators.companies import assign_company_ids
from leadmill.plans import companies
from leadmill.sources.warehouse import Warehouse
from tests.support import (
    SUFFIX_RULES,
    append_table_file,
    write_input_folder,
    collect_sorted,
)


def make_startup(website, **overrides):
    return {
        "website": website,
        "hq_country": "USA",
        "employee_range": "11-50",
    } | overrides


def make_agency(website, **overrides):
    return {
        "website": website,
        "hq_country": "Wales",
        "team_size": "10 - 49",
    } | overrides


def test_master_filters_deduplicates_and_ranks_companies(spark, tmp_path):
    folder = write_input_folder(
        tmp_path / "in",
        registry_raw=[
            make_startup("plain.test"),
            make_startup(
                "funded.test", revenue_range="$1M to $10M", last_funding_type="Seed"
            ),
            make_startup("abroad.test", hq_country="Germany", employee_range="1-10"),
            make_startup("www.plain.test", last_funding_type="Seed"),
            make_startup("n/a"),
        ],
        directory_raw=[
            make_agency("plain.test", category=" lead-generation"),
            make_agency("abroad.test", review_count="12.0"),
            make_agency("plain.test"),
            make_agency("small.test", team_size="2 - 9"),
        ],
    )
    master_df = companies.company_master(spark, folder, str(tmp_path))
    assert collect_sorted(
        master_df, "company_id", "domain", "source", "priority_score", "notes"
    ) == [
        ("c0001", "funded.test", "registry", 4, None),
        ("c0002", "abroad.test", "directory", 2, None),
        (
            "c0003",
            "plain.test",
            "registry",
            2,
            "dup:registry; dup:directory(lead-generation); dup:directory",
        ),
    ]
    assert collect_sorted(
        Warehouse(spark, str(tmp_path)).load("reports/company_drops"), "*"
    ) == [
        ("directory", 4, 0, 0, 1, 2, 1),
        ("registry", 5, 1, 1, 0, 1, 2),
    ]


def test_master_builds_when_one_source_is_missing(spark, tmp_path):
    append_table_file(tmp_path, "directory_raw", [make_agency("only.test")])
    append_table_file(tmp_path, "suffix_rules", SUFFIX_RULES)
    assert collect_sorted(
        companies.company_top_cut(spark, str(tmp_path)), "domain"
    ) == [("only.test",)]


def test_company_ids_are_zero_padded_without_truncation(spark):
    tied_sort_keys = dict.fromkeys(
        ("priority_score", "review_count", "source_rank", "item_no"), "0"
    )
    with_ids_df = assign_company_ids(
        project(spark.range(10_000), ord="id", **tied_sort_keys)
    )
    assert collect_sorted(with_ids_df.filter("ord IN (0, 9999)"), "company_id") == [
        ("c0001",),
        ("c10000",),
    ]


def test_master_from_captures_preserves_row_order_within_page(spark, tmp_path):
    def make_grid_row(name, website):
        cells = {
            "identifier": name,
            "website": website,
            "location_identifiers": "Leeds, UK",
            "num_employees_enum": "20",
        }
        cells_html = "".join(
            f'<grid-cell class="column-id-{column}">{text}</grid-cell>'
            for column, text in cells.items()
        )
        return f"<grid-row>{cells_html}</grid-row>"

    page = (
        make_grid_row("Zed", "z.test")
        + make_grid_row("Abe", "a.test")
        + make_grid_row("Zed again", "z.test")
        + make_grid_row("Zed", "repeat.test")
    )
    folder = write_input_folder(
        tmp_path, site_captures=[{"body": page}, {"body": None}]
    )
    assert collect_sorted(
        companies.captures_to_company_master(spark, folder),
        "company_no",
        "company_name",
        "notes",
    ) == [
        (1, "Zed", "dup:registry"),
        (2, "Abe", None),
    ]


def test_identity_clusters_link_rebrands_by_domain_and_linkedin_url(spark, tmp_path):
    links = [
        ("old.test", "/company/acme"),
        ("new.test", "/company/Acme-Inc"),
        ("new.test", "/company/brand"),
    ]
    links += [(None, "/company/brand"), (None, None), (None, None)]
    rows = [
        {"website": website, "linkedin_url": linkedin_url}
        for website, linkedin_url in links
    ]
    folder = write_input_folder(
        tmp_path, directory_raw=rows, registry_raw=[{"ord": 9, "website": "old.test"}]
    )
    clusters = collect_sorted(
        companies.company_identity_clusters(spark, folder),
        "ord",
        "cluster_ord",
        "cluster_size",
    )
    assert clusters == [
        (1, 9, 5),
        (2, 9, 5),
        (3, 9, 5),
        (4, 9, 5),
        (5, 5, 1),
        (6, 6, 1),
        (9, 9, 5),
    ]
