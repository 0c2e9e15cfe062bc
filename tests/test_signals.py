"""Tests for lead table and signal rules, using synthetic companies, people and posts."""

from __future__ import annotations

from datetime import date

from leadmill.plans import leads, signals
from tests.support import write_input_folder, collect_sorted


def make_contact(company, **overrides):
    urls = {
        "company_linkedin_url": f"/company/{company}",
        "person_linkedin_url": f"worknet.test/in/{company}",
    }
    return {"domain": f"{company}.test", "company_name": company} | urls | overrides


def make_job_posting(company, title, posted_date, **overrides):
    return {
        "company_url": f"/company/{company}-ltd/",
        "title": title,
        "posted_date": posted_date,
    } | overrides


def test_primary_contact_prefers_founder_with_email_over_sales_leader_without_email(
    spark, tmp_path
):
    contacts = [
        make_contact("a", title="Head of Sales", email=" "),
        make_contact("a", title="Intern", email="i@a.test"),
    ]
    contacts += [make_contact("a", title="Founder", email="f@a.test")] * 2
    sheet_df = leads.lead_sheet(spark, write_input_folder(tmp_path, contacts=contacts))
    assert collect_sorted(
        sheet_df.filter("is_primary_contact"), "ord", "has_sales_leader"
    ) == [(3, True)]


def test_hiring_signal_source_precedence(spark, tmp_path):
    shared_url_contact = make_contact("twin", company_linkedin_url="/company/feed")
    folder = write_input_folder(
        tmp_path,
        contacts=[
            make_contact("kept"),
            make_contact("web"),
            make_contact("feed"),
            shared_url_contact,
        ],
        job_postings=[
            make_job_posting("kept", "Growth Lead", "2026-09-11T23:00"),
            make_job_posting("kept", "SDR", "2026-08-12"),
            make_job_posting("kept", "SDR", "2026-08-12", ord=2),
            make_job_posting("kept", "BDR", "2026-08-11"),
            make_job_posting("kept", "Cook", "2026-09-01"),
            make_job_posting("web", "GTM Engineer", "2026-09-02"),
            make_job_posting("feed", "SDR", "2026-09-03"),
        ],
        web_research=[
            {"kind": "keep", "company_name": "kept"},
            {
                "kind": "hiring",
                "company_name": "web",
                "job_title": "Corrected",
                "found_on": "blog",
            },
            {
                "kind": "hiring",
                "company_name": "web",
                "job_title": " ",
                "found_on": "board",
            },
        ],
    )
    assert collect_sorted(
        signals.hiring_feed_signal(spark, folder), "domain", "job_count"
    ) == [
        ("feed.test", 0),
        ("kept.test", 2),
        ("twin.test", 1),
        ("web.test", 1),
    ]
    merged_df = signals.hiring_signal_merge(spark, folder).filter("hiring_signal")
    assert collect_sorted(
        merged_df, "domain", "hiring_job_title", "hiring_date", "hiring_source"
    ) == [
        ("kept.test", "SDR", date(2026, 8, 12), "feed"),
        ("web.test", None, date(2026, 9, 2), "board"),
    ]


def test_post_hits_deduplicate_by_first_delivery_and_search_full_text(spark, tmp_path):
    def make_post(url, day, content):
        return {
            "target_url": "https://worknet.test/in/A/",
            "share_url": url,
            "posted_date": day,
            "content": content,
        }

    posts = [
        make_post("old", "2026-06-10", "cold email"),
        make_post("old", "2026-09-01", "cold email"),
        make_post("long", "2026-06-11", "a\nb" + " filler" * 5000 + " Deliverability"),
        make_post(None, "2026-09-02", "our prospectus"),
        make_post(None, "2026-09-03", "outbounds"),
    ]
    folder = write_input_folder(
        tmp_path, contacts=[make_contact("a")], profile_posts=posts
    )
    hits_df = signals.post_hits(spark, folder)
    assert collect_sorted(
        hits_df, "ord", "tier", "left(snippet, 3)", "length(snippet)"
    ) == [
        (3, "HIGH", "a b", 200),
        (4, "MED", "our", 14),
    ]


def test_funding_recency_uses_calendar_months(spark, tmp_path):
    expected = {
        "Sep 1, 2025": (12, "HIGH"),
        "2025-08-31": (13, "MED"),
        "Sep 2024": (24, "MED"),
        "2024": (32, None),
        "Dec 2026": (-3, "HIGH"),
        "September 2025": (None, None),
    }
    folder = write_input_folder(
        tmp_path,
        contacts=[make_contact("a", last_funding_date=text) for text in expected],
    )
    rows = collect_sorted(
        signals.funding_signal(spark, folder),
        "ord",
        "funding_recency_months",
        "funding_intent",
    )
    assert [row[1:] for row in rows] == list(expected.values())
