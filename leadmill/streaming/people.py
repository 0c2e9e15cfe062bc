"""Streaming jobs that qualify companies and look up emails as people records arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import project, union
from leadmill.key_sets import KeySet
from leadmill.operators import emails, payloads, people
from leadmill.plans.companies import COMPANY_INPUTS, build_company_pool
from leadmill.plans.leads import LOOKUP_COLUMNS, LOOKUP_INPUTS
from leadmill.plans.people import quarantine_payloads
from leadmill.settings import DEFAULTS, Settings
from leadmill.streaming.runner import Flow, StreamRun


def stream_company_qualification(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Requalify companies as records arrive from the employee feed or the people export.

    A late record can replace a stored search or move a person to another company, so counts can decrease
    as well as increase. Companies affected by a batch, or by a change to the company pool, are therefore
    recomputed from the stored searches and items. Maintains ``live/people`` and ``live/companies``.
    """
    run = StreamRun(spark, input_dir, output_dir, settings)
    searches_table = run.keyed("live/searches", "domain")
    items_table = run.keyed("live/items", "identity", "ord")
    people_table = run.keyed("live/people", "domain")
    companies_table = run.keyed("live/companies", "domain")

    def requalify(domains_df: DataFrame) -> None:
        keys = KeySet(domains_df)
        export_df = people.dedupe_export_items(
            items_table.read(items_table.read(keys).select("identity"))
        )
        people_df = people.classify_people(
            people.flatten_searches(searches_table.read(keys), settings.titles),
            people.filter_by_company_domain(export_df, keys.pick(company_pool.rows)),
            settings.titles,
        )
        companies_table.upsert(
            people.aggregate_company_staffing(
                people_table.upsert(people_df, keys.rows)
            ),
            keys.rows,
        )

    def process_batch(batch_df: DataFrame) -> None:
        payloads_df = payloads.validate_payloads(
            project(batch_df.filter("item IS NOT NULL"), "item.*")
        )
        items_df = people.add_item_identity(
            payloads.people_fields(payloads_df), run.suffixes
        )
        new_searches_df, new_items_df, _ = run.together(
            lambda: searches_table.offer(
                people.get_first_searches(project(batch_df, "search.*")),
                wins="ord < held.ord",
            ),
            lambda: items_table.upsert(
                people.dedupe_export_items(items_df.drop("payload"))
            ),
            lambda: quarantine_payloads(run, payloads_df),
        )
        requalify(
            union(
                df.select("domain")
                for df in (
                    new_searches_df,
                    items_table.read(new_items_df.select("identity")),
                )
            )
        )

    stream_df = union(
        [
            project(run.stream("employee_searches"), search="struct(*)"),
            project(run.stream("provider_items"), item="struct(*)"),
        ]
    )
    with run.static_side(
        "live/pool", COMPANY_INPUTS, lambda: build_company_pool(run).select("domain")
    ) as company_pool:
        run.drain(Flow("qualification", stream_df, process_batch))
        if company_pool.is_changed:
            requalify(company_pool.changes)
    return project(
        companies_table.read(),
        "domain",
        "people",
        "sales_people",
        "contact_count",
        "company_qualified",
    )


def email_lookup(run: StreamRun) -> Callable[[DataFrame], DataFrame]:
    """Return a function that looks up each distinct contact in the email index.

    The index is reduced and staged once rather than for every micro-batch.
    """

    def stage_table(name: str, df: DataFrame) -> DataFrame:
        return run.stage(f"live/emails_{name}", ["email_index"], lambda: df)

    index_dfs = emails.reduce_index(run.table("email_index"))._asdict()
    index = emails.EmailIndex(
        *run.together(*(partial(stage_table, *item) for item in index_dfs.items()))
    )
    return lambda contacts_df: emails.lookup_emails(
        contacts_df.distinct(), index, run.suffixes
    )


def stream_email_enrichment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Look up emails for contacts as they arrive and validate the email domains.

    Maintains ``live/emailed_contacts`` with one row per contact. If the index has changed, existing
    contacts are looked up again and the rows whose result changed are upserted.
    """
    run = StreamRun(spark, input_dir, output_dir, settings)
    contacts_table = run.keyed("live/emailed_contacts", "ord")
    enrich = email_lookup(run)
    with run.watching("emails", LOOKUP_INPUTS) as index_changed:
        run.drain(
            Flow(
                "emails",
                run.stream("contacts"),
                lambda batch_df: contacts_table.upsert(enrich(batch_df)),
            )
        )
        if index_changed:
            contacts_table.upsert(
                enrich(run.table("contacts")).subtract(contacts_table.read())
            )
    return project(contacts_table.read(), *LOOKUP_COLUMNS)
