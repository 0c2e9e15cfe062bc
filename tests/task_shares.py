"""Run jobs on skewed tables, where a third of the rows share one synthetic company, and print task skew metrics.

Metrics come from Spark's event log, which requires a dedicated session. Broadcast joins and adaptive execution are
disabled so that only the library can split a hot key. Arguments: a sample folder, a new scratch folder, job names.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from leadmill import local_session
from leadmill.catalog import JOBS
from tests.support import write_input_folder, read_tables

PARTITIONS = 16
# Smaller stages can look skewed from random variation alone.
MIN_STAGE_ROWS = 300
_HOT_COMPANY_URL = "https://worknet.test/company/busy"
HOT_VALUES = {
    "registry_raw": {"website": "busy.test", "linkedin_url": _HOT_COMPANY_URL},
    "directory_raw": {"website": "busy.test"},
    "contacts": {
        "domain": "busy.test",
        "company_name": "Busy",
        "company_linkedin_url": _HOT_COMPANY_URL,
        "email": None,
    },
    "found_people": {
        "domain": "busy.test",
        "company_name": "Busy",
        "email": "someone@postbox.test",
    },
    "web_research": {"company_name": "Busy"},
    "job_postings": {"company_url": _HOT_COMPANY_URL},
}


def add_hot_company(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Skew the tables toward one company. Only its first search is used, so all its employees go in one response."""
    first_search, *searches = tables["employee_searches"]
    employees = [
        person for search in searches[::2] for person in search["results"] or ()
    ]
    skewed_tables = {
        "employee_searches": [
            first_search | {"domain": "busy.test", "results": employees},
            *searches,
        ]
    }
    for name, values in HOT_VALUES.items():
        skewed_tables[name] = [
            row if i % 3 else row | values for i, row in enumerate(tables[name])
        ]
    return tables | skewed_tables


def get_max_task_shares(event_log: Path) -> dict[str, tuple[float, int]]:
    """Return each job group's largest single-task share of a stage's shuffle reads, with that stage's row count."""
    group_by_stage = {}
    reads_by_stage = defaultdict(list)
    max_shares = {}
    with event_log.open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerJobStart":
                group_by_stage |= dict.fromkeys(
                    event["Stage IDs"], event["Properties"].get("spark.jobGroup.id")
                )
            elif event["Event"] == "SparkListenerTaskEnd":
                reads_by_stage[event["Stage ID"]].append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
    for stage, counts in reads_by_stage.items():
        if len(counts) >= PARTITIONS and sum(counts) >= MIN_STAGE_ROWS:
            max_shares[group_by_stage[stage]] = max(
                max_shares.get(group_by_stage[stage], (0, 0)),
                (round(max(counts) / sum(counts), 2), sum(counts)),
            )
    return max_shares


def main(sample_dir: str, scratch_dir: str, *job_names: str) -> None:
    event_log_dir = Path(scratch_dir, "events")
    event_log_dir.mkdir()
    folder = write_input_folder(
        Path(scratch_dir, "in"), **add_hot_company(read_tables(sample_dir))
    )
    spark = local_session(
        8,
        "6g",
        {
            "spark.checkpoint.dir": f"{scratch_dir}/shared",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(PARTITIONS),
        },
    )

    def run_job(name: str) -> None:
        spark.sparkContext.setJobGroup(name, name)
        JOBS[name](spark, folder).write.format("noop").mode("overwrite").save()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, job_names))
    spark.stop()
    print(json.dumps(get_max_task_shares(next(event_log_dir.glob("local-*")))))


if __name__ == "__main__":
    main(*sys.argv[1:])
