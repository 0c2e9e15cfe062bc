"""Backlog of pending paid lookups and page fetches, so that reruns skip completed work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadmill.frames import aggregate, add_row_number, project, union
from leadmill.functions.text import is_not_blank
from leadmill.operators.companies import PRIORITY_ORDER, FIRST_SEEN_ORDER
from leadmill.operators.directory import is_pending


def build_backlog(
    pool: DataFrame,
    feed: DataFrame,
    export: DataFrame,
    contacts: DataFrame,
    directory: DataFrame,
) -> DataFrame:
    """Build one queue per ``task``, ordering company searches by priority and other tasks by input order."""
    completed_tasks = union(
        [
            project(feed, "domain", task="'employee_search'"),
            project(export, "domain", task="'people_search'"),
        ]
    )
    eligible_tasks = "if(searchable, array('employee_search', 'people_search'), array('people_search'))"
    pending_searches = project(
        pool.join(
            aggregate(completed_tasks, ["domain"], done="collect_set(task)"),
            "domain",
            "left",
        ),
        "domain",
        "priority_score",
        "review_count",
        *FIRST_SEEN_ORDER,
        task=f"explode(array_except({eligible_tasks}, coalesce(done, array())))",
    )
    pending_tasks = union(
        [
            pending_searches,
            project(
                contacts.filter(f"NOT {is_not_blank('email')}"),
                "domain",
                "ord",
                task="'email_lookup'",
            ),
            project(directory.filter(is_pending()), "ord", task="'profile_fetch'"),
        ]
    )
    return project(
        add_row_number(pending_tasks, PRIORITY_ORDER, "queue_no", within=["task"]),
        "task",
        "queue_no",
        "domain",
        ord="if(priority_score IS NULL, ord, NULL)",
    )
