"""Streaming ingestion jobs for the raw company tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import (
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    project,
    union,
)
from leadmill.functions.text import clean
from leadmill.operators import cards, directory
from leadmill.plans.captures import extract_pages, quarantine_captures
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings
from leadmill.streaming.runner import Flow, StreamRun

_REGISTRY_COLUMNS = "record_key ord company_name source_url website scraped_at".split()
_LISTING_COLUMNS = """
    source_url ord company_name website category hq_country team_size review_count
    scraped_at""".split()


def stream_registry_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally upsert scraped rows into the registry table, deduplicated by company.

    The row with the lowest ``ord`` is kept for each key, even if it arrives in a later batch. Maintains
    ``live/registry`` with all columns.
    """
    run = StreamRun(spark, input_dir, output_dir, settings)
    registry_table = run.keyed("live/registry", "record_key")

    def process_batch(batch_df: DataFrame) -> None:
        keyed_df = add_columns(
            batch_df,
            record_key=f"coalesce({clean('source_url')}, {clean('company_name')})",
        )
        keyed_df = add_pushdown_barrier(keyed_df, "record_key").filter(
            "record_key IS NOT NULL"
        )
        registry_table.offer(
            first_per_key(keyed_df, ["record_key"], ["ord"]), wins="ord < held.ord"
        )

    run.drain(Flow("registry", run.stream("registry_raw"), process_batch))
    return project(registry_table.read(), *_REGISTRY_COLUMNS)


def stream_listing_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally build directory records from listing and profile pages, which may arrive in any order.

    Each page is parsed once. Its cards and profile fields are stored, and only the agencies that it
    references are recomputed. Maintains ``live/directory`` and ``set_aside/captures``.
    """
    run = StreamRun(spark, input_dir, output_dir, settings)
    cards_table = run.keyed("live/cards", "source_url", "ord")
    profiles_table = run.keyed("live/profiles", "url", "ord")
    directory_table = run.keyed("live/directory", "source_url")

    def process_batch(captures_df: DataFrame) -> None:
        pages_df = materialize(extract_pages(captures_df, settings.sites, "directory"))
        new_cards_df, new_profiles_df, _ = run.together(
            lambda: cards_table.upsert(
                cards.extract_listing_cards(pages_df, settings.sites)
            ),
            lambda: profiles_table.upsert(cards.extract_profile_fields(pages_df)),
            lambda: quarantine_captures(run, pages_df),
        )
        urls_df = union(
            [project(new_cards_df, url="source_url"), project(new_profiles_df, "url")]
        )
        stored_dfs = run.together(
            lambda: cards_table.read(urls_df.toDF("source_url")),
            lambda: profiles_table.read(urls_df),
        )
        directory_table.upsert(
            directory.build_directory_records(*stored_dfs, settings.categories)
        )

    run.drain(
        Flow(
            "listings",
            run.inputs.spread("site_captures", run.stream("site_captures")),
            process_batch,
        )
    )
    return project(directory_table.read(), *_LISTING_COLUMNS)
