"""Jobs that parse raw provider lines into the input table schemas.

Every batch job with the same output directory then reads the ingested rows in addition to its input tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import project
from leadmill.functions.sql import is_in
from leadmill.operators import landed
from leadmill.plans.run import Run

_RESPONSE_COLUMNS = """
    ord person_no feed status domain full_name first_name last_name title linkedin_url location
    email_address email_status""".split()


def _ingest(
    run: Run, name: str, feeds: Sequence[str], read: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse each new line once into ``landed/<name>``, then append any missing rows to each downstream table."""
    warehouse = run.warehouse
    new_lines_df = warehouse.unseen(
        f"landed/{name}",
        run.table("landed_lines").filter(is_in("feed", feeds)),
        ["ord"],
    )
    warehouse.append(
        f"landed/{name}",
        read(run.inputs.spread("landed_lines", new_lines_df).distinct()),
    )
    lines_df = warehouse.load(f"landed/{name}")
    outputs = {
        f"landed/{landed.TABLES[feed]}": landed.to_table_rows(lines_df, feed)
        for feed in feeds
    }
    outputs[f"set_aside/{name}"] = landed.filter_unusable_lines(lines_df)
    run.together(
        *(
            partial(warehouse.append_unseen, table, df, ["ord"])
            for table, df in outputs.items()
        )
    )
    return lines_df


def load_items(run: Run) -> DataFrame:
    """Ingest new job posting and profile post lines, and return all lines ingested so far."""
    return _ingest(run, "item_lines", landed.ITEM_FEEDS, landed.read_items)


def load_responses(run: Run) -> DataFrame:
    """Ingest new lookup and search responses, and return all responses ingested so far."""
    return _ingest(run, "answer_lines", landed.ANSWER_FEEDS, landed.read_answers)


def landed_feed_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw JSON lines of job postings and profile posts into their tables, and quarantine malformed lines.

    Appends to ``landed/job_postings``, ``landed/profile_posts`` and ``set_aside/item_lines``. Writes are
    idempotent on ``ord``, so the job can be interrupted, rerun or given more lines at any time.
    """
    return landed.extract_item_details(load_items(Run(spark, input_dir, output_dir)))


def landed_answer_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw email lookup and employee search responses, distinguishing errors from empty results.

    Appends to ``landed/email_index``, ``landed/employee_searches`` and ``set_aside/answer_lines``. Writes are
    idempotent on ``ord``, so the job can be interrupted, rerun or given more lines at any time.
    """
    run = Run(spark, input_dir, output_dir)
    return project(
        landed.explode_answer_people(load_responses(run), run.settings.titles),
        *_RESPONSE_COLUMNS,
    )
