"""Jobs that incrementally update a stored company master as raw rows are inserted, updated and deleted.

Changes are detected with a ledger table that stores every screened row under the hash of its raw values. A hash
missing from the ledger is an insert, a hash missing from the input is a delete, and an update is one of each.
Only changed rows are screened, and only the affected domains are deduplicated again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import add_columns, project, union
from leadmill.key_sets import KeySet
from leadmill.operators import cards, companies, corrections, directory
from leadmill.plans.captures import extracted_pages
from leadmill.plans.companies import export_shortlist
from leadmill.plans.run import Run
from leadmill.runtime import materialize
from leadmill.schemas import SCHEMAS
from leadmill.settings import DEFAULTS, Settings

_RAW_TABLES = ("registry_raw", "directory_raw")
# The ledger keys valid rows by domain. Rejected rows need no grouping, so they are distributed by row hash.
_LEDGER_KEY_EXPR = "if(reject_reason IS NULL, domain, hex(row_hash))"


class StoredMaster:
    """Manages the ``<folder>/master`` table, its ledger ``<folder>/screened_rows`` and its latest change report."""

    def __init__(self, run: Run, folder: str):
        self._run = run
        self._name = f"{folder}/master"
        self._report = f"{folder}_changed_companies"
        self._ledger = run.keyed(f"{folder}/screened_rows", "home", "row_hash")

    def load(self) -> DataFrame | None:
        """Load the stored master, or return None if it does not exist."""
        return self._run.warehouse.load(self._name)

    def version(self) -> str:
        """Return a version label for the current state of the ledger."""
        return f"rows{self._ledger.writes()}"

    def _screened(self, hashed_sources: Sequence[DataFrame]) -> DataFrame:
        settings = self._run.settings
        df = companies.conform_companies(
            *hashed_sources, settings.categories, "row_hash"
        ).dropDuplicates(["row_hash"])
        return add_columns(
            companies.screen_companies(df, self._run.suffixes, settings.customer),
            home=_LEDGER_KEY_EXPR,
        )

    def _capture(self, sources: Sequence[DataFrame]) -> DataFrame | None:
        """Apply source changes to the ledger and return the affected ``home`` keys, or None if no row changed."""
        run, ledger = self._run, self._ledger
        # Screening results depend on the rules, so include them in the hash: a rule change invalidates every row.
        rules_fingerprint = run.inputs.fingerprint(
            ["suffix_rules"], run.settings.customer, run.settings.categories
        )
        hashed_sources = [
            corrections.with_row_hash(
                project(df, *SCHEMAS[table].names), table + rules_fingerprint
            )
            for table, df in zip(_RAW_TABLES, sources, strict=True)
        ]
        if not ledger.writes():
            return ledger.upsert(self._screened(hashed_sources)).select("home")
        source_hashes = union(df.select("row_hash") for df in hashed_sources)
        changes = materialize(
            corrections.find_changed_hashes(
                source_hashes, project(ledger.read(), *ledger.keys)
            )
        )
        if changes.isEmpty():
            return None
        new_hashes = KeySet(changes.filter("is_new").select("row_hash"))
        deleted = changes.filter("NOT is_new")
        inserted = ledger.upsert(
            self._screened([new_hashes.pick(df) for df in hashed_sources]),
            touched=deleted,
        )
        return union([inserted.select("home"), deleted.select("home")])

    def _kept(self, only: KeySet | None = None) -> DataFrame:
        return companies.filter_valid_companies(self._ledger.read(only)).drop(
            *self._ledger.keys
        )

    def update(self, registry: DataFrame, agencies: DataFrame) -> DataFrame:
        """Sync the master with the given raw tables and return it. Nothing is written if no row has changed.

        The master is written last, labelled with the ledger's ``version``. If an interrupted run left it stale,
        it is rebuilt from the full ledger, so neither the master nor the report misses a change.
        """
        warehouse = self._run.warehouse
        customer_profile = self._run.settings.customer
        old_master = self.load()
        was_current = warehouse.label(self._name) == self.version()
        changed_keys = self._capture([registry, agencies])
        if not was_current:
            master = companies.build_master(self._kept(), customer_profile)
        elif changed_keys is None:
            return old_master
        else:
            key_set = KeySet(changed_keys)
            master = companies.merge_into_master(
                old_master,
                key_set.rows.toDF("domain"),
                materialize(self._kept(key_set)),
                customer_profile,
            )
        if old_master is not None:
            self._run.report(
                self._report,
                corrections.diff_corrected_companies(old_master, master).filter(
                    "change <> 'unchanged'"
                ),
            )
        return warehouse.save(self._name, master, self.version())


def company_master_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    since: datetime | None = None,
) -> DataFrame:
    """Merge inserted, updated and deleted raw rows into the stored master and return the changes per company.

    The first run initialises ``refresh/master`` from the rows scraped before ``since``, by default the start of the
    as-of month. ``reports/refresh_changed_companies`` also lists the companies that were removed.
    """
    run = Run(spark, input_dir, output_dir, settings)
    stored_master = StoredMaster(run, "refresh")
    old_master = stored_master.load()
    if old_master is None:
        old_master = stored_master.update(
            *run.before(since or settings.month_start).inputs.any_of(*_RAW_TABLES)
        )
    return companies.detect_master_changes(
        old_master, stored_master.update(*run.inputs.any_of(*_RAW_TABLES))
    )


def company_master_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Correct the stored master from later scrapes and profile pages, and report added, removed and changed companies.

    A later row with the same source URL overwrites the earliest row's values instead of counting as a duplicate. The
    first run initialises ``corrections/master`` from the earliest rows. Also overwrites ``corrections/pool`` and
    ``exports/corrected_top_companies``, and ``reports/corrections_changed_companies`` if any row has changed.
    """
    run = Run(spark, input_dir, output_dir, settings)
    stored_master = StoredMaster(run, "corrections")
    raw_tables = run.inputs.any_of(*_RAW_TABLES)

    def load_or_init_master() -> DataFrame:
        master = stored_master.load()
        return (
            stored_master.update(*map(corrections.first_versions, raw_tables))
            if master is None
            else master
        )

    def build_corrected_agencies() -> DataFrame:
        profiles = cards.extract_profile_fields(extracted_pages(run, "directory"))
        return materialize(
            directory.enrich_directory(
                corrections.get_latest_versions(raw_tables[1]), profiles
            )
        )

    old_master, *corrected_tables = run.together(
        load_or_init_master,
        lambda: materialize(corrections.get_latest_versions(raw_tables[0])),
        build_corrected_agencies,
    )
    master = project(stored_master.update(*corrected_tables), *companies.MASTER_COLUMNS)
    pool = companies.filter_complete_profiles(master, settings.sites)
    run.together(
        lambda: run.warehouse.stage(
            "corrections/pool", stored_master.version(), lambda: pool
        ),
        lambda: export_shortlist(run, master, "corrected_top_companies"),
    )
    return corrections.diff_corrected_companies(old_master, master)
