"""Streaming jobs that each incrementally update one buying signal for the companies in the contact file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import lookup, project, union
from leadmill.key_sets import KeySet
from leadmill.operators import hiring, payloads, posts, signals
from leadmill.operators.leads import select_post_targets, select_tenure_targets
from leadmill.plans.leads import build_accounts_from_contacts, build_leads_from_contacts
from leadmill.plans.people import quarantine_payloads
from leadmill.plans.signals import FEED_HIRING_COLUMNS, JOB_HIT_COLUMNS
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings
from leadmill.streaming.runner import Flow, StreamRun


def stream_hiring_signal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each company's hiring signal from a job feed with late and duplicate records.

    Maintains ``live/job_hits`` (deduplicated matched adverts) and ``live/hiring_signal``. A company that gains
    or loses its page when the contact file changes also gains or loses that page's earlier adverts.
    """
    run = StreamRun(spark, input_dir, output_dir, settings)
    rules = settings.signals
    hits_table = run.keyed("live/job_hits", "domain", "ord")
    signal_table = run.keyed("live/hiring_signal", "domain")

    def match_recent_adverts(adverts: DataFrame, companies: DataFrame) -> DataFrame:
        recent_adverts = hiring.filter_recent_adverts(adverts, rules, settings.as_of)
        return project(
            hiring.match_adverts(recent_adverts, companies), *JOB_HIT_COLUMNS
        ).distinct()

    def process_batch(adverts: DataFrame) -> None:
        new_hits = hits_table.upsert(match_recent_adverts(adverts, owners.rows))
        signal_table.upsert(
            hiring.select_best_adverts(
                (
                    hits_table.read(new_hits.select("domain"))
                    if hits_table.writes() > 1
                    else new_hits
                ),
                rules,
            )
        )

    with run.static_side(
        "live/page_owners",
        ["contacts"],
        lambda: hiring.resolve_page_owners(build_accounts_from_contacts(run)),
    ) as owners:
        run.drain(Flow("hiring", run.stream("job_postings"), process_batch))
        if owners.is_changed:
            affected_domains = KeySet(owners.changes.select("domain"))
            backfilled_hits = hits_table.upsert(
                match_recent_adverts(
                    run.table("job_postings"), affected_domains.pick(owners.rows)
                ),
                touched=hits_table.read(affected_domains),
            )
            signal_table.upsert(
                hiring.select_best_adverts(backfilled_hits, rules),
                touched=affected_domains.rows,
            )
    return project(signal_table.read(), "domain", *FEED_HIRING_COLUMNS)


def stream_post_signal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each company's post signal from posts that arrive out of order.

    ``live/posts`` stores the first delivery of each post from a watched profile. When a changed contact file
    adds a watched profile, its posts are backfilled from the feed's earlier files. Newer posts can push a hit
    out of a profile's latest ten, which removes the company from ``live/post_signal``.
    """
    run = StreamRun(spark, input_dir, output_dir, settings)
    rules = settings.signals
    posts_table = run.keyed("live/posts", *posts.POST_KEY_COLUMNS)
    signal_table = run.keyed("live/post_signal", "domain")

    def upsert_posts(raw_posts: DataFrame, profiles: DataFrame) -> DataFrame:
        deliveries = posts.classify_deliveries(
            raw_posts, rules, settings.as_of, profiles
        )
        deliveries = lookup(
            deliveries, profiles.select("person_key"), ["person_key"], "left_semi"
        )
        return posts_table.offer(
            posts.dedupe_deliveries(deliveries), wins="ord < held.ord"
        )

    def recompute_signal(profiles: DataFrame, touched: DataFrame) -> None:
        latest_posts = posts.get_latest_posts(
            posts_table.read(profiles.select("person_key")), rules
        )
        signal_table.upsert(
            posts.select_best_posts(posts.match_posts(latest_posts, profiles)), touched
        )

    def process_batch(raw_posts: DataFrame) -> None:
        authors = KeySet(
            upsert_posts(raw_posts, targets.rows).select("person_key")
        ).pick(targets.rows)
        recompute_signal(authors, touched=authors)

    def build_targets() -> DataFrame:
        return select_post_targets(build_leads_from_contacts(run), settings.sites)

    with run.static_side("live/post_targets", ["contacts"], build_targets) as targets:
        run.drain(Flow("posts", run.stream("profile_posts"), process_batch))
        if targets.is_changed:
            affected_domains = KeySet(targets.changes.select("domain"))
            affected_targets = materialize(affected_domains.pick(targets.rows))
            upsert_posts(run.table("profile_posts"), affected_targets)
            recompute_signal(affected_targets, touched=affected_domains.rows)
    return project(signal_table.read(), "domain", *signals.POST.details)


def stream_new_leader_signal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Accumulate new-sales-leader hits across provider runs; a hit missing from a later run is not deleted.

    Each company keeps the best hit from the latest run that had any. A company whose leaders change in the
    contact file is recomputed over all runs. Maintains ``live/new_leader_signal`` and ``set_aside/payloads``.
    """
    run = StreamRun(spark, input_dir, output_dir, settings)
    rules = settings.signals
    signal_table = run.keyed("live/new_leader_signal", "domain")

    def match_recent_appointments(
        validated: DataFrame, leaders: DataFrame
    ) -> DataFrame:
        tenures = payloads.role_tenure(validated, settings.titles, settings.as_of)
        return signals.match_appointments(
            signals.filter_recent_appointments(tenures, rules), leaders
        )

    def select_best_hits(hits: DataFrame) -> DataFrame:
        return signals.get_latest_appointments(hits, rules, "run_id DESC")

    def merge_hits(hits: DataFrame) -> None:
        if signal_table.writes():
            hits = materialize(hits)
            hits = union([hits, signal_table.read(hits.select("domain"))])
        signal_table.upsert(select_best_hits(hits))

    def process_batch(items: DataFrame) -> None:
        validated = payloads.validate_payloads(items)
        run.together(
            lambda: merge_hits(match_recent_appointments(validated, targets.rows)),
            lambda: quarantine_payloads(run, validated),
        )

    def build_targets() -> DataFrame:
        return select_tenure_targets(
            build_leads_from_contacts(run), settings.sites, settings.titles
        )

    with run.static_side("live/tenure_targets", ["contacts"], build_targets) as targets:
        run.drain(Flow("new_leaders", run.stream("provider_items"), process_batch))
        if targets.is_changed:
            affected_domains = KeySet(targets.changes.select("domain"))
            all_payloads = payloads.validate_payloads(run.table("provider_items"))
            signal_table.upsert(
                select_best_hits(
                    match_recent_appointments(
                        all_payloads, affected_domains.pick(targets.rows)
                    )
                ),
                touched=affected_domains.rows,
            )
    return project(
        signal_table.read(), "domain", "run_id", *signals.NEW_LEADER.details, "months"
    )
