"""Email lookup and recovery. All people and addresses are made up for the tests."""

from __future__ import annotations

from leadmill.operators import emails
from leadmill.plans import leads, recovery
from leadmill.sources.warehouse import Warehouse
from tests.support import (
    collect_row_counts,
    append_table_file,
    frame,
    write_input_folder,
    collect_sorted,
)


def test_lookup_order_and_domain_check(spark, suffixes):
    at_acme = {"domain": "acme.test"}
    contacts = [
        at_acme
        | {
            "email": " Kept@else.test ",
            "email_status": "OLD",
            "person_linkedin_url": "/in/ana",
        },
        at_acme | {"full_name": "Ana Bell", "person_linkedin_url": "/in/MOVED"},
        at_acme | {"full_name": " ANA\N{NO-BREAK SPACE}van  bell"},
        at_acme | {"full_name": "Solo"},
        at_acme | {"person_linkedin_url": "/in/junk"},
    ]
    ana = {"first_name": "Ana ", "last_name": "Bell", "org_domain": "ACME.test"}
    index = [
        ana | {"email_address": " "},
        ana
        | {
            "email_address": "Ana@mail.acme.test ",
            "email_status": " ",
            "person_linkedin_url": "/in/ana",
        },
        ana | {"email_address": "second@acme.test"},
        {"email_address": "ana@new.co.test", "person_linkedin_url": "/in/moved/"},
        {
            "first_name": "Solo",
            "last_name": "Solo",
            "org_domain": "acme.test",
            "email_address": "s@acme.test",
        },
        {"email_address": "n/a", "person_linkedin_url": "/in/junk"},
    ]
    reduced = emails.reduce_index(frame(spark, "email_index", index))
    found = emails.lookup_emails(frame(spark, "contacts", contacts), reduced, suffixes)
    assert collect_sorted(found, "ord", "email", "email_status", "matched_by") == [
        (1, "Kept@else.test", "OLD", "kept"),
        (2, None, "other_domain:new.co.test", "profile"),
        (3, "Ana@mail.acme.test", "VALID", "name"),
        (4, None, "not_found", None),
        (5, None, "other_domain:", "profile"),
    ]
    assert "ana@new" not in str(found.collect())


def test_a_second_lookup_keeps_finds_and_retries_the_rest(spark, tmp_path):
    contacts = [
        {"domain": "acme.test", "person_linkedin_url": f"/in/{name}"} for name in "ab"
    ]
    index = [{"ord": 9, "person_linkedin_url": "/in/a", "email_address": "a@acme.test"}]
    folder = write_input_folder(tmp_path / "in", contacts=contacts, email_index=index)
    leads.email_enrichment(spark, folder, str(tmp_path))
    more = [
        {"person_linkedin_url": f"/in/{name}", "email_address": f"new-{name}@acme.test"}
        for name in "ab"
    ]
    append_table_file(tmp_path / "in", "email_index", more)
    assert collect_sorted(
        leads.email_enrichment(spark, folder, str(tmp_path)),
        "ord",
        "email",
        "matched_by",
    ) == [
        (1, "a@acme.test", "profile"),
        (2, "new-b@acme.test", "profile"),
    ]
    assert tuple(
        Warehouse(spark, str(tmp_path)).load("reports/email_lookup").first()
    ) == (2, 2, 2, 2)


def test_aliases_work_one_way_and_do_not_chain(spark, tmp_path):
    aliases = [
        (" Old.test", "mid.test"),
        ("mid.test", "new.test"),
        ("mid.test", "new.test"),
    ]
    results = [
        ("a@old.test", "https://mid.test/"),
        ("a@mid.test", "old.test"),
        ("a@old.test", "new.test"),
    ]
    results += [("a@mid.test", "new.test"), ("junk", "junk"), (" ", "new.test")]
    folder = write_input_folder(
        tmp_path,
        web_research=[
            {"kind": "alias", "email_domain": mail, "company_domain": site}
            for mail, site in aliases
        ],
        found_people=[
            {"kind": "round2", "email": email, "domain": domain}
            for email, domain in results
        ],
    )
    outcomes = [
        row[1]
        for row in collect_sorted(
            recovery.recovered_email_checks(spark, folder), "ord", "outcome"
        )
    ]
    assert outcomes == [
        "accepted",
        "rejected",
        "rejected",
        "accepted",
        "rejected",
        "not_found",
    ]


def test_recovery_can_be_repeated_in_any_order(spark, tmp_path):
    def contact(company, **more):
        return {"domain": f"{company}.test", "company_name": company} | more

    def result(kind, company, mailbox, **more):
        return contact(company, kind=kind, email=f"{mailbox}@{company}.test") | more

    folder = write_input_folder(
        tmp_path / "in",
        contacts=[
            contact("a", title="CEO"),
            contact("a", person_linkedin_url="/in/known"),
            contact("b"),
            contact("c"),
        ],
        found_people=[
            result("round2", "b", "newcomer", title="Founder"),
            result("round2", "a", "known", person_linkedin_url="/in/KNOWN"),
            result("round1", "b", "first"),
            result("round1", "c", "first", email="first@elsewhere.test"),
        ],
    )
    once = recovery.recovery_contact_upsert(spark, folder, str(tmp_path))
    assert sorted(
        collect_sorted(once, "origin", "ord", "email", "is_primary_contact", "action")
    ) == [
        ("contacts", 1, None, False, "demoted"),
        ("contacts", 2, "known@a.test", True, "updated"),
        ("contacts", 3, "first@b.test", False, "demoted"),
        ("contacts", 4, None, True, "kept"),
        ("recovery", 1, "newcomer@b.test", True, "inserted"),
    ]
    merged_again = recovery.recovery_primary_merge(spark, folder, str(tmp_path))
    assert collect_row_counts(merged_again.drop("outcome")) == collect_row_counts(
        once.drop("origin", "action")
    )
    twice = recovery.recovery_contact_upsert(spark, folder, str(tmp_path))
    assert collect_row_counts(twice.drop("action")) == collect_row_counts(
        once.drop("action")
    )

    warehouse = Warehouse(spark, str(tmp_path))
    rejected = warehouse.load("reports/first_pass_results").filter(
        "outcome = 'rejected'"
    )
    assert collect_sorted(rejected, "company_domain", "email_domain", "email") == [
        ("c.test", "elsewhere.test", None)
    ]
    assert collect_sorted(warehouse.load("reports/email_gaps"), "domain") == [
        ("c.test",)
    ]
