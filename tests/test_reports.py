"""Tests for the email recovery and directory coverage reports, using small synthetic datasets."""

from __future__ import annotations

from leadmill.plans import recovery, reports
from tests.support import write_input_folder, collect_sorted


def test_alias_candidates_are_counted_by_root_domain(spark, tmp_path):
    cases = [
        ("www.Acme.test", "old.test"),
        ("www.Acme.test", "post.test"),
        ("acme.test", "post.test"),
    ]
    cases += [("brio.test", "mail.post.test")]
    folder = write_input_folder(
        tmp_path,
        contacts=[
            {"domain": domain, "person_linkedin_url": f"/in/{i}"}
            for i, (domain, _) in enumerate(cases)
        ],
        email_index=[
            {"person_linkedin_url": f"/in/{i}", "email_address": f"x@{host}"}
            for i, (_, host) in enumerate(cases)
        ],
        found_people=[
            {"kind": "round2", "domain": "https://acme.test/", "email": "x@post.test"}
        ],
        web_research=[
            {"kind": "alias", "email_domain": "old.test", "company_domain": "acme.test"}
        ],
    )
    assert collect_sorted(reports.alias_candidates(spark, folder), "*") == [
        ("acme.test", "post.test", 3, 2),
        ("brio.test", "post.test", 1, 2),
    ]


def test_first_pass_email_checks_and_remaining_gaps(spark, tmp_path):
    results = [
        ("a", "x@b.test"),
        ("a", "x@mail.a.test"),
        ("b", "x@post.test"),
        ("c", " "),
        ("unknown", "x@a.test"),
    ]
    folder = write_input_folder(
        tmp_path,
        contacts=[{"domain": f"{name}.test", "company_name": name} for name in "abccd"],
        found_people=[
            {"kind": "round1", "company_name": name, "email": email}
            for name, email in results
        ],
    )
    assert collect_sorted(recovery.first_pass_email_checks(spark, folder), "*") == [
        ("a.test", "x@mail.a.test", "a.test", "a.test", "added"),
        ("b.test", None, "post.test", "b.test", "rejected"),
        ("c.test", None, None, "c.test", "not_found"),
    ]
    assert collect_sorted(recovery.gaps_without_alternates(spark, folder), "*") == [
        ("b.test", "b"),
        ("d.test", "d"),
    ]


def test_directory_crosstab_counts_agencies_in_target_markets(spark, tmp_path):
    cases = [
        ("ads", "TX"),
        (" ads", "Wales"),
        ("ads", "USA"),
        ("ads", "Peru"),
        (" ", "Canada"),
    ]
    folder = write_input_folder(
        tmp_path,
        directory_raw=[
            {"category": category, "hq_country": country} for category, country in cases
        ],
    )
    assert collect_sorted(
        reports.directory_crosstab(spark, folder),
        "category",
        "us",
        "uk",
        "ca",
        "au",
        "total",
    ) == [
        ("(blank)", 0, 0, 1, 0, 1),
        ("Total", 2, 1, 1, 0, 4),
        ("ads", 2, 1, 0, 0, 3),
    ]
