"""Job that appends contacts from the people search and research to the manually maintained contact file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import aggregate, conform_to_schema, project
from leadmill.operators import people, recovery, top_up
from leadmill.operators.leads import build_leads
from leadmill.plans.companies import COMPANY_INPUTS, build_pool_with_ids
from leadmill.plans.leads import export_lead_sheet, look_up_contact_emails
from leadmill.plans.people import PEOPLE_INPUTS, build_pool_and_people
from leadmill.plans.run import Run
from leadmill.schemas import SCHEMAS
from leadmill.settings import DEFAULTS, Settings

_INPUTS = ("contacts", *COMPANY_INPUTS, *PEOPLE_INPUTS, "found_people", "email_index")
_ADDED_CONTACT_COLUMNS = "ord origin origin_ord domain company_name full_name title contact_status email email_status".split()
_LEAD_OUTPUT_COLUMNS = """
    domain company_name company_type country headcount company_linkedin_url last_funding_date
    has_sales_leader contact_name contact_title contact_seniority contact_linkedin_url contact_status
    email email_status email_source dm_source is_primary_contact""".split()


def _build_extended_contacts(run: Run) -> DataFrame:
    contacts = run.table("contacts")
    pool, classified_people = build_pool_and_people(
        run, lambda: build_pool_with_ids(run, *people.COMPANY_DETAILS)
    )
    expansion_contacts = recovery.expansion_contacts(
        pool, contacts, run.table("found_people"), run.suffixes
    )
    qualified_contacts = people.select_contacts(
        people.qualify_people(classified_people, pool)
    )
    return top_up.append_new_contacts(
        contacts,
        {
            "qualified": qualified_contacts,
            "founder": top_up.get_founder_contacts(expansion_contacts),
        },
    )


def contact_file_top_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add newly qualified people and researched founders to the contact file, look up emails and rebuild the leads.

    Existing contacts and emails are preserved. ``top_up/contacts`` is a drop-in replacement for the contact file,
    and rerunning the job on it adds no contacts. Also writes ``top_up/leads``, ``exports/topped_up_leads`` and the
    reports ``top_up_people``, ``top_up_companies`` and ``top_up_email_gaps``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    extended_contacts = run.stage(
        "top_up/emailed_contacts",
        _INPUTS,
        lambda: look_up_contact_emails(run, _build_extended_contacts(run)),
    )
    leads = run.stage(
        "top_up/leads", _INPUTS, lambda: build_leads(extended_contacts, settings.titles)
    )
    companies = aggregate(
        extended_contacts,
        ["domain"],
        company_name="min_by(company_name, ord)",
        people="count(*)",
        emails="count(email)",
        was_listed="bool_or(origin = 'contacts')",
    )
    run.together(
        lambda: run.stage(
            "top_up/contacts",
            _INPUTS,
            lambda: conform_to_schema(extended_contacts, SCHEMAS["contacts"]),
        ),
        lambda: export_lead_sheet(run, leads, "topped_up_leads"),
        lambda: run.report(
            "top_up_people",
            project(
                extended_contacts.filter("origin <> 'contacts'"),
                *_ADDED_CONTACT_COLUMNS,
            ),
        ),
        lambda: run.report(
            "top_up_companies", companies.filter("NOT was_listed").drop("was_listed")
        ),
        lambda: run.report("top_up_email_gaps", recovery.gap_companies(leads)),
    )
    leads_with_origin = leads.drop("origin").join(
        project(extended_contacts, "ord", "origin", "origin_ord", "contact_status"),
        "ord",
    )
    return project(
        leads_with_origin, "origin", "origin_ord AS ord", *_LEAD_OUTPUT_COLUMNS
    )
