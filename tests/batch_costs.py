"""Stream equal-sized micro-batches in a separate session and print per-batch costs from Spark's event log."""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

from leadmill import DEFAULTS, local_session
from leadmill.streaming.ingest import stream_registry_ingest
from tests.support import append_table_file

BATCHES, BATCH_ROWS = 20, 2000


def costs_by_batch(event_log: Path) -> list[Counter]:
    """Return the number of rows shuffled and written by each micro-batch."""
    batch_by_stage, costs = {}, defaultdict(Counter)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            batch_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "streaming.sql.batchId"
            )
        elif event["Event"] == "SparkListenerTaskEnd" and (
            batch_id := batch_by_stage[event["Stage ID"]]
        ):
            metrics = event.get("Task Metrics", {})
            costs[int(batch_id)].update(
                shuffled=metrics.get("Shuffle Write Metrics", {}).get(
                    "Shuffle Records Written", 0
                ),
                written=metrics.get("Output Metrics", {}).get("Records Written", 0),
            )
    return [costs[batch_id] for batch_id in sorted(costs)]


def main(root: Path) -> None:
    for batch_id in range(BATCHES):
        ords = range(batch_id * BATCH_ROWS, (batch_id + 1) * BATCH_ROWS)
        append_table_file(
            root / "in",
            "registry_raw",
            [{"ord": i, "company_name": f"Company {i}"} for i in ords],
        )
    (root / "log").mkdir()
    event_log_conf = {
        "enabled": "true",
        "dir": str(root / "log"),
        "compress": "false",
        "rolling.enabled": "false",
    }
    spark = local_session(
        2,
        "2g",
        {f"spark.eventLog.{name}": value for name, value in event_log_conf.items()},
    )
    settings = replace(DEFAULTS, stream_options={"maxFilesPerTrigger": "1"})
    row_count = stream_registry_ingest(
        spark, str(root / "in"), str(root / "out"), settings
    ).count()
    spark.stop()
    print(
        json.dumps(
            {
                "stored": row_count,
                "costs": costs_by_batch(next((root / "log").glob("local-*"))),
            }
        )
    )


if __name__ == "__main__":
    main(Path(sys.argv[1]))
