"""Streaming jobs that incrementally update lead scores as feed data arrives.

The feeds are unioned into one query, so there is a single writer. Feed records about a *subject* (a company
page or a profile) are stored as evidence. Each micro-batch rescores the affected companies from all of their
evidence, so one feed cannot overwrite another's signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_columns,
    lookup,
    project,
    union,
)
from leadmill.functions.urls import company_key, person_key
from leadmill.key_sets import KeySet, apply_bloom_filter
from leadmill.operators import hiring, payloads, posts, scoring, signals
from leadmill.operators.leads import (
    get_lead_accounts,
    build_leads,
    select_post_targets,
    select_tenure_targets,
)
from leadmill.plans.exports import SCORE_COLUMNS
from leadmill.plans.leads import LOOKUP_INPUTS, build_leads_from_contacts
from leadmill.plans.people import quarantine_payloads
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings
from leadmill.sources.keyed_table import KeyedTable
from leadmill.streaming.people import email_lookup
from leadmill.streaming.runner import Flow, StreamRun

_SUBJECT_KEYS = ("key", "feed")
_EVIDENCE_KEYS = (*_SUBJECT_KEYS, "item")
# Fields stored from a post's first delivery.
_POST_FIELDS = "struct(ord, url, posted_date, posted_day, tier, snippet)"
# Lead columns that determine which subjects are attributed to the lead's company.
_LEAD_KEY_COLUMNS = """
    ord domain origin company_ord first_choice company_name company_linkedin_url contact_name contact_title
    contact_linkedin_url""".split()
_SCORED_CONTACT_COLUMNS = """
    ord domain contact_name email email_status is_primary_contact has_sales_leader hiring_signal job_count
    hiring_job_title linkedin_post_topic linkedin_post_url new_sales_hire_tier new_sales_hire_name
    tech_stack_tier funding_intent lead_score qualification_notes""".split()
_FEEDS = ("job_postings", "profile_posts", "provider_items")


def _union_feeds(
    settings: Settings, adverts: DataFrame, delivered: DataFrame, items: DataFrame
) -> DataFrame:
    """Union the three feeds into one DataFrame of adverts, posts and appointments."""
    rules, as_of = settings.signals, settings.as_of
    deliveries = posts.classify_deliveries(delivered, rules, as_of)
    tenures = payloads.role_tenure(
        payloads.validate_payloads(items), settings.titles, as_of
    )
    return union(
        [
            project(
                hiring.filter_recent_adverts(adverts, rules, as_of),
                feed="'jobs'",
                key="company_key",
                item="string(ord)",
                advert="struct(ord, title, posted_day, url)",
            ),
            project(
                deliveries,
                feed="'posts'",
                key="person_key",
                item="post_key",
                post=_POST_FIELDS,
            ),
            project(
                signals.filter_recent_appointments(tenures, rules),
                feed="'profiles'",
                key="person_key",
                item="''",
                appointment="struct(months, ord, run_id, role, start_text)",
            ),
        ]
    )


def _remember(evidence: KeyedTable, records: DataFrame) -> DataFrame:
    """Upsert each advert, each post's first delivery and each profile's latest appointment; return their subjects."""
    min_exprs = {name: f"min({name})" for name in ("advert", "post", "appointment")}
    deduped = aggregate(records.filter("key IS NOT NULL"), _EVIDENCE_KEYS, **min_exprs)
    return evidence.offer(
        deduped, wins="post < held.post OR appointment < held.appointment"
    ).select(*_SUBJECT_KEYS)


def _build_watched_subjects(leads: DataFrame, settings: Settings) -> DataFrame:
    """Return the watched company pages and profiles, each with the domain it is attributed to."""
    profile_columns = ("domain", "contact_name", "person_key AS key")
    return union(
        [
            project(
                hiring.resolve_page_owners(get_lead_accounts(leads)),
                "domain",
                feed="'jobs'",
                key="company_key",
            ),
            project(
                select_post_targets(leads, settings.sites),
                *profile_columns,
                feed="'posts'",
            ),
            project(
                select_tenure_targets(leads, settings.sites, settings.titles),
                *profile_columns,
                feed="'profiles'",
            ),
        ]
    )


def _score_companies(
    settings: Settings, leads: DataFrame, research: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Score all leads of the given companies from research and from all evidence about their subjects."""
    rules = settings.signals
    companies = get_lead_accounts(leads)

    def select_evidence(feed: str, struct_column: str) -> DataFrame:
        return project(
            evidence.filter(f"feed = '{feed}'"),
            "domain",
            "contact_name",
            "key",
            f"{struct_column}.*",
        )

    adverts = hiring.select_best_adverts(select_evidence("jobs", "advert"), rules)
    latest_posts = posts.get_latest_posts(
        add_columns(select_evidence("posts", "post"), person_key="key"), rules
    )
    hits = {
        signals.HIRING: hiring.merge_hiring(
            hiring.summarize_hiring_research(research, companies), adverts
        ),
        signals.POST: posts.select_best_posts(latest_posts.filter("tier IS NOT NULL")),
        signals.NEW_LEADER: signals.get_latest_appointments(
            select_evidence("profiles", "appointment"), rules
        ),
        signals.TECH_STACK: signals.classify_tech_stacks(research, companies, rules),
        signals.Signal("adverts", "has_adverts", ("job_count",)): adverts,
    }
    with_signals = add_or_replace_columns(
        signals.attach_signals(leads, hits), job_count="coalesce(job_count, 0)"
    )
    return scoring.score_leads(
        signals.add_funding(with_signals, rules, settings.as_of), settings.weights
    )


def _score_company_subset(
    run: StreamRun,
    leads: DataFrame,
    subjects: DataFrame,
    research: DataFrame,
    evidence: KeyedTable,
) -> DataFrame:
    """Run ``_score_companies`` on a subset of companies, reading only their research findings and evidence."""
    subject_evidence, company_names = run.together(
        lambda: materialize(
            lookup(
                evidence.read(subjects.select(*_SUBJECT_KEYS)),
                subjects,
                _SUBJECT_KEYS,
                "inner",
            )
        ),
        lambda: KeySet(get_lead_accounts(leads).select("company_name")),
    )
    return _score_companies(
        run.settings, leads, company_names.pick(research), subject_evidence
    )


def _load_findings(run: StreamRun) -> DataFrame:
    return run.table("web_research").filter("kind IN ('hiring', 'keep', 'tools')")


def _build_quarantine_flow(run: StreamRun, name: str) -> Flow:
    unreadable = payloads.filter_unreadable(
        payloads.validate_payloads(run.stream("provider_items"))
    )
    return Flow(name, unreadable, lambda items: quarantine_payloads(run, items))


def stream_lead_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update lead scores from the job, post and profile feeds.

    Evidence is stored only for watched subjects. When the contact file or the research has changed, evidence for
    new subjects is backfilled from the feeds' earlier files and the affected companies are rescored. Maintains
    ``live/evidence``, ``live/scored_leads`` and ``set_aside/payloads``.
    """
    run = StreamRun(spark, input_dir, output_dir, settings)
    evidence = run.keyed("live/evidence", *_EVIDENCE_KEYS)
    scores = run.keyed("live/scored_leads", "domain")

    def upsert_evidence(records: DataFrame, watched: DataFrame) -> DataFrame:
        watched = watched.select(*_SUBJECT_KEYS)
        return _remember(
            evidence,
            lookup(
                apply_bloom_filter(records, watched),
                watched,
                _SUBJECT_KEYS,
                "left_semi",
            ),
        )

    def rescore(*affected_dfs: DataFrame) -> None:
        affected_domains = KeySet(union(df.select("domain") for df in affected_dfs))
        leads_and_subjects = (
            materialize(affected_domains.pick(side.rows)) for side in (leads, subjects)
        )
        scores.upsert(
            _score_company_subset(run, *leads_and_subjects, research.rows, evidence),
            touched=affected_domains.rows,
        )

    def process_batch(batch: DataFrame) -> None:
        updated_subjects = upsert_evidence(batch, subjects.rows)
        if scores.writes():
            rescore(KeySet(updated_subjects).pick(subjects.rows))
        else:
            subject_evidence = materialize(
                lookup(evidence.read(), subjects.rows, _SUBJECT_KEYS, "inner")
            )
            scores.upsert(
                _score_companies(settings, leads.rows, research.rows, subject_evidence)
            )

    with (
        run.static_side(
            "live/leads", ["contacts"], lambda: build_leads_from_contacts(run)
        ) as leads,
        run.static_side(
            "live/subjects",
            ["contacts"],
            lambda: _build_watched_subjects(leads.rows, settings),
        ) as subjects,
        run.static_side(
            "live/research", ["web_research"], lambda: _load_findings(run)
        ) as research,
    ):
        feeds = _union_feeds(settings, *map(run.stream, _FEEDS))
        run.drain(
            Flow("scores", feeds, process_batch),
            _build_quarantine_flow(run, "score_payloads"),
        )
        if subjects.is_changed:
            upsert_evidence(
                _union_feeds(settings, *map(run.table, _FEEDS)), subjects.changes
            )
        if leads.is_changed or subjects.is_changed or research.is_changed:
            researched_accounts = KeySet(research.changes.select("company_name")).pick(
                get_lead_accounts(leads.rows)
            )
            rescore(leads.changes, subjects.changes, researched_accounts)
    return project(scores.read(), *SCORE_COLUMNS)


def _index_leads_by_key(leads: DataFrame) -> DataFrame:
    """Explode each lead into one row per ``key``: its company page key and its profile key."""
    keys = f"array({company_key('company_linkedin_url')}, {person_key('contact_linkedin_url')})"
    return project(
        leads, *_LEAD_KEY_COLUMNS, key=f"explode(array_distinct(array_compact({keys})))"
    )


def stream_contacts_to_scored_leads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich incoming contacts with emails and signals and score them, including feed items that arrived earlier.

    Evidence is stored for every subject, since its contact may arrive later. A new contact can become primary,
    rename its company or take over a page or profile from another company, so every company that claims one of
    its company's keys is rescored, and scores can decrease. Companies named in changed research are also
    rescored, as are all companies when the email index has changed. Maintains ``contacts``, ``claims``,
    ``evidence`` and ``leads`` under ``desk/``, and ``set_aside/payloads``.
    """
    run = StreamRun(spark, input_dir, output_dir, settings)
    contacts = run.keyed("desk/contacts", "domain", "ord")
    claims = run.keyed("desk/claims", "key", "ord")
    evidence = run.keyed("desk/evidence", *_EVIDENCE_KEYS)
    scores = run.keyed("desk/leads", "domain")
    look_up_emails = email_lookup(run)

    def upsert_contacts(enriched_contacts: DataFrame) -> DataFrame:
        """Upsert contacts and return their companies' domains and claimed keys."""
        domains = contacts.upsert(enriched_contacts).select("domain")
        upserted_claims = claims.upsert(
            _index_leads_by_key(build_leads(contacts.read(domains), settings.titles))
        )
        return union([domains, upserted_claims.select("key")])

    def rescore(affected: DataFrame) -> None:
        """Rescore the companies that match a ``domain`` value or claim a ``key`` value in ``affected``."""
        affected_domains = KeySet(
            union(
                [
                    affected.select("domain"),
                    claims.read(affected.select("key")).select("domain"),
                ]
            )
        )
        leads = materialize(
            build_leads(contacts.read(affected_domains), settings.titles)
        )
        keys = KeySet(_index_leads_by_key(leads).select("key"))
        subjects = materialize(
            affected_domains.pick(
                keys.pick(
                    _build_watched_subjects(materialize(claims.read(keys)), settings)
                )
            )
        )
        scores.upsert(
            _score_company_subset(run, leads, subjects, research.rows, evidence)
        )

    def process_batch(batch: DataFrame) -> None:
        batch = materialize(batch)
        new_contacts = project(batch.filter("contact IS NOT NULL"), "contact.*")
        rescore(
            union(
                run.together(
                    lambda: upsert_contacts(look_up_emails(new_contacts)),
                    lambda: _remember(evidence, batch),
                )
            )
        )

    feeds = _union_feeds(settings, *map(run.stream, _FEEDS))
    input_stream = union([feeds, project(run.stream("contacts"), contact="struct(*)")])
    with (
        run.static_side(
            "desk/research", ["web_research"], lambda: _load_findings(run)
        ) as research,
        run.watching("desk", LOOKUP_INPUTS) as index_is_changed,
    ):
        run.drain(
            Flow("desk", input_stream, process_batch),
            _build_quarantine_flow(run, "desk_payloads"),
        )
        if index_is_changed:
            rescore(upsert_contacts(look_up_emails(run.table("contacts"))))
        if research.is_changed:
            researched_contacts = contacts.read(research.changes.select("company_name"))
            rescore(project(researched_contacts, "domain", key="string(NULL)"))
    return project(scores.read(), *_SCORED_CONTACT_COLUMNS)
