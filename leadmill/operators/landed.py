"""Parse raw provider JSON lines into the input table schemas. Malformed lines never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from leadmill.frames import (
    add_or_replace_columns,
    add_pushdown_barrier,
    add_columns,
    conform_to_schema,
    project,
    union,
)
from leadmill.functions import json_text
from leadmill.functions.sql import case_when, literal
from leadmill.functions.titles import TitleRules
from leadmill.operators.people import flatten_searches
from leadmill.schemas import SCHEMAS, build_schema

ITEM_FEEDS = ("jobs", "posts")
ANSWER_FEEDS = ("emails", "employees")
# The input table that each feed is loaded into.
TABLES = {
    "jobs": "job_postings",
    "posts": "profile_posts",
    "emails": "email_index",
    "employees": "employee_searches",
}

_EMAIL_ENTRY_SCHEMA = SCHEMAS["email_index"][1:]
_SEARCH_SCHEMA = SCHEMAS["employee_searches"][1:-1]

# For each feed: the schema of a line, and a mapping from table columns to JSON field paths.
_LINE_FORMATS: dict[str, tuple[StructType, dict[str, str]]] = {
    "jobs": (
        build_schema("companyUrl companyName title postedDate url"),
        {
            "company_url": "companyUrl",
            "company_name": "companyName",
            "title": "title",
            "posted_date": "postedDate",
            "url": "url",
        },
    ),
    "posts": (
        build_schema(
            "query content postedAt linkedinUrl shareLinkedinUrl",
            query=build_schema("targetUrl"),
            postedAt=build_schema("date"),
        ),
        {
            "target_url": "query.targetUrl",
            "content": "content",
            "posted_date": "postedAt.date",
            "post_url": "linkedinUrl",
            "share_url": "shareLinkedinUrl",
        },
    ),
    "emails": (
        build_schema("contacts", contacts=ArrayType(_EMAIL_ENTRY_SCHEMA)),
        {name: f"contacts[0].{name}" for name in _EMAIL_ENTRY_SCHEMA.names},
    ),
    "employees": (_SEARCH_SCHEMA, {name: name for name in _SEARCH_SCHEMA.names}),
}
# The response to a failed lookup or search contains this key.
_ERROR_KEY = "ERR"
_IS_READABLE = "status IN ('ok', 'empty')"


def _read(lines: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """Add each ``line``'s ``status`` and parse its content into a struct column named after its ``feed``."""
    lines = add_pushdown_barrier(
        add_columns(lines, status=json_text.object_status("line")), "status"
    )
    return add_columns(
        add_pushdown_barrier(
            add_columns(
                lines,
                _object=f"if(status = 'ok', {json_text.mark_string_values('line')}, NULL)",
            ),
            "_object",
        ),
        **{
            feed: f"if(feed = '{feed}', {json_text.parse_with_shape('_object', _LINE_FORMATS[feed][0])}, NULL)"
            for feed in feeds
        },
    )


def _clear_parsed_lines(lines: DataFrame) -> DataFrame:
    return add_or_replace_columns(
        lines.drop("_object"), line=f"if({_IS_READABLE}, NULL, line)"
    )


def read_items(lines: DataFrame) -> DataFrame:
    """Parse advert and post lines with status missing, corrupt, not_object or ok. Invalid lines keep their raw text."""
    return _clear_parsed_lines(_read(lines, ITEM_FEEDS))


def read_answers(lines: DataFrame) -> DataFrame:
    """Parse lookup and search responses, whose status can also be provider_error or empty (no people found)."""
    has_results = "get(emails.contacts, 0) IS NOT NULL OR exists(employees.results, person -> person IS NOT NULL)"
    status = case_when(
        [
            ("status <> 'ok'", "status"),
            (
                f"map_contains_key({json_text.parse_object_as_map('_object')}, {literal(_ERROR_KEY)})",
                "'provider_error'",
            ),
            (has_results, "'ok'"),
        ],
        otherwise="'empty'",
    )
    return _clear_parsed_lines(
        add_or_replace_columns(_read(lines, ANSWER_FEEDS), status=status)
    )


def to_table_rows(read: DataFrame, feed: str) -> DataFrame:
    """Conform one feed's valid lines to its table schema. Employee searches with no results are kept."""
    is_usable = _IS_READABLE if feed == "employees" else "status = 'ok'"
    columns = {
        column: f"{feed}.{path}" for column, path in _LINE_FORMATS[feed][1].items()
    }
    if feed == "employees":
        columns |= {
            "results": f"if(status = 'ok', {columns['results']}, array())",
            "searched_at": "landed_at",
        }
    return conform_to_schema(
        add_columns(read.filter(f"feed = '{feed}' AND {is_usable}"), **columns),
        SCHEMAS[TABLES[feed]],
    )


def filter_unusable_lines(read: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and status."""
    return conform_to_schema(
        read.filter(f"NOT {_IS_READABLE}"), SCHEMAS["landed_lines"], "status"
    )


def extract_item_details(read: DataFrame) -> DataFrame:
    """Flatten the output of ``read_items`` to one row per line, with both advert and post columns."""
    advert_columns, post_columns = (
        {name: f"{feed}.{path}" for name, path in _LINE_FORMATS[feed][1].items()}
        for feed in ITEM_FEEDS
    )
    columns = (
        advert_columns
        | post_columns
        | {
            "posted_date": f"coalesce({advert_columns['posted_date']}, {post_columns['posted_date']})"
        }
    )
    return project(read, "ord", "feed", "status", **columns, landed_at="landed_at")


def explode_answer_people(read: DataFrame, titles: TitleRules) -> DataFrame:
    """Explode ``read_answers`` output to one row per person, numbered from 1. Lines without people get one row numbered 0."""
    ok_responses = read.filter("status = 'ok'")
    email_matches = add_columns(
        to_table_rows(ok_responses, "emails"),
        person_no="1",
        domain="org_domain",
        title="job_title",
        linkedin_url="person_linkedin_url",
    )
    return union(
        [
            add_columns(email_matches, feed="'emails'", status="'ok'"),
            add_columns(
                flatten_searches(to_table_rows(ok_responses, "employees"), titles),
                feed="'employees'",
                status="'ok'",
            ),
            project(
                read.filter("status <> 'ok'"), "ord", "feed", "status", person_no="0"
            ),
        ]
    )
