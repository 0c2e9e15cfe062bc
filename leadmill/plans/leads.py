"""Jobs for the contacts input: title classification, join keys, email lookup and the shared lead table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import add_columns, project, union
from leadmill.functions.titles import role_flags, seniority_label, seniority_rank
from leadmill.functions.urls import company_key, person_key
from leadmill.operators import emails, leads, recovery, reports, signals
from leadmill.plans.run import Run
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings

# Exported as empty columns in the lead sheet; the signal and scoring steps populate them later.
SHEET_PLACEHOLDERS = """
    hiring_signal hiring_job_title hiring_date linkedin_post_signal linkedin_post_url lead_score
    qualification_notes""".split()

LOOKUP_INPUTS = ("email_index", "suffix_rules")
LOOKUP_COLUMNS = ("ord", "domain", "email", "email_status", "matched_by")


def build_leads_from_contacts(run: Run) -> DataFrame:
    """Build the lead table from the contacts input without persisting it."""
    return leads.build_leads(run.table("contacts"), run.settings.titles)


def build_accounts_from_contacts(run: Run) -> DataFrame:
    """Return the companies in the contacts input, for steps that do not need the lead table."""
    return leads.get_contact_accounts(run.table("contacts"))


def _contacts_fingerprint(run: Run) -> str:
    return run.inputs.fingerprint(["contacts"], run.settings.titles)


def get_leads_fingerprint(run: Run) -> str:
    """Return the current contacts fingerprint, suffixed with that of any email lookup ``leads`` was built from."""
    _, *lookup_suffix = (run.warehouse.label("leads") or "").split("-")
    return "-".join([_contacts_fingerprint(run), *lookup_suffix])


def _rebuild_leads(run: Run) -> DataFrame:
    """Rebuild the leads from the contacts input, carrying forward emails and signals from the stored table."""
    new_leads = build_leads_from_contacts(run)
    stored_leads = run.warehouse.load("leads")
    if stored_leads is None:
        return new_leads
    email_sources = (
        ["recovery"]
        if get_leads_fingerprint(run) == _contacts_fingerprint(run)
        else ["recovery", "index"]
    )
    rebuilt_leads = recovery.carry_forward_emails(
        materialize(new_leads), stored_leads, email_sources
    )
    return signals.carry_forward_signals(
        rebuilt_leads, stored_leads, run.settings.signals, run.settings.as_of
    )


def load_current_leads(run: Run) -> DataFrame:
    """Load the ``leads`` table as enriched by earlier jobs, rebuilding it if the contacts input has changed."""
    stored_leads = run.warehouse.load("leads", get_leads_fingerprint(run))
    return _rebuild_leads(run) if stored_leads is None else stored_leads


def ensure_leads_stored(run: Run) -> DataFrame:
    """Return the current leads, persisting them first if missing or stale, for jobs that read them repeatedly."""
    return run.warehouse.stage(
        "leads", get_leads_fingerprint(run), lambda: _rebuild_leads(run)
    )


def update_leads(run: Run, rows: DataFrame) -> DataFrame:
    """Overwrite the ``leads`` table."""
    return run.warehouse.save("leads", rows, get_leads_fingerprint(run))


def load_stored_lookup(run: Run) -> tuple[DataFrame, str]:
    """Load the latest ``email_enrichment`` output for the current contacts input, with a fingerprint of that write."""
    contacts = run.warehouse.load(
        "emailed_contacts", run.inputs.fingerprint(["contacts"])
    )
    if contacts is None:
        raise FileNotFoundError(
            f"Run email_enrichment on this contact file into {run.warehouse.folder.path} first."
        )
    return contacts, run.inputs.fingerprint([], run.warehouse.paths("emailed_contacts"))


def look_up_contact_emails(
    run: Run, contacts: DataFrame, email_index: emails.EmailIndex | None = None
) -> DataFrame:
    """Enrich contacts with emails from the ``email_index`` input, or from an already reduced index if given."""
    return emails.lookup_emails(
        contacts,
        email_index or emails.reduce_index(run.table("email_index")),
        run.suffixes,
    )


def export_lead_sheet(run: Run, stored: DataFrame, name: str) -> DataFrame:
    """Export a lead table for upload and return it without the placeholder columns."""
    sheet = project(stored, *leads.LEAD_COLUMNS)
    run.warehouse.export(
        name, sheet, [*leads.LEAD_COLUMNS[1:], *SHEET_PLACEHOLDERS], bom=False
    )
    return sheet


def title_seniority(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each contact's title by sales seniority, using both the discovery and the qualification rules."""
    return project(
        Run(spark, input_dir).table("contacts"),
        "ord",
        discovery_rank=seniority_rank("title", settings.titles.discovery),
        qualify_rank=seniority_rank("title", settings.titles.qualify),
        seniority=seniority_label("qualify_rank"),
    )


def title_role_flags(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each contact is in sales, is an excluded sales VP, and is eligible for outreach."""
    contacts = Run(spark, input_dir).table("contacts")
    return project(contacts, "ord", **role_flags("title", settings.titles))


def profile_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive join keys from contacts' company and profile URLs, for matching job postings, posts and emails."""
    return project(
        Run(spark, input_dir).table("contacts"),
        "ord",
        company_key=company_key("company_linkedin_url"),
        person_key=person_key("person_linkedin_url"),
    )


def email_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up missing emails, accepting only addresses at the contact's own company.

    Writes ``emailed_contacts`` and ``reports/email_lookup``. A rerun on the same contacts input
    resumes from that table, so it only looks up contacts that still have no email.
    """
    run = Run(spark, input_dir, output_dir)
    fingerprint = run.inputs.fingerprint(["contacts"])
    stored_contacts = run.warehouse.load("emailed_contacts", fingerprint)
    contacts = look_up_contact_emails(
        run, run.table("contacts") if stored_contacts is None else stored_contacts
    )
    with run.reporting(
        "email_lookup", contacts, reports.LOOKUP_METRICS
    ) as observed_contacts:
        contacts = run.warehouse.save(
            "emailed_contacts", observed_contacts, fingerprint
        )
    return project(contacts, *LOOKUP_COLUMNS)


def employer_moves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer likely employer changes from email addresses found at other companies' domains."""
    run = Run(spark, input_dir)
    contacts = run.table("contacts")
    return emails.employer_moves(look_up_contact_emails(run, contacts), contacts)


def lead_sheet(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    from_lookup: bool = False,
) -> DataFrame:
    """Initialise the shared lead table from the contacts input, with one primary contact per company.

    Overwrites ``leads``, which the signal, recovery and export jobs depend on, and writes
    ``exports/lead_sheet`` for upload. With ``from_lookup``, reads the contacts stored by
    ``email_enrichment`` instead, so that looked-up emails are included.
    """
    run = Run(spark, input_dir, output_dir, settings)
    contacts, *lookup_suffix = (
        load_stored_lookup(run) if from_lookup else [run.table("contacts")]
    )
    fingerprint = "-".join([_contacts_fingerprint(run), *lookup_suffix])
    stored_leads = run.warehouse.save(
        "leads", leads.build_leads(contacts, settings.titles), fingerprint
    )
    return export_lead_sheet(run, stored_leads, "lead_sheet")


def profile_targets(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the profiles to monitor: primary contacts for posts, sales leaders for tenure."""
    lead_table = build_leads_from_contacts(Run(spark, input_dir, settings=settings))
    targets = union(
        [
            add_columns(
                leads.select_post_targets(lead_table, settings.sites), purpose="'posts'"
            ),
            add_columns(
                leads.select_tenure_targets(
                    lead_table, settings.sites, settings.titles
                ),
                purpose="'tenure'",
            ),
        ]
    )
    return project(targets, "purpose", "person_key", "ord", "domain", "contact_name")
