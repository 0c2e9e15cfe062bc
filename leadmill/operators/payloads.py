"""Validate provider JSON payloads, normalize people records with varying keys, and compute role tenure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from leadmill.frames import add_pushdown_barrier, add_columns, project
from leadmill.functions import dates, json_text
from leadmill.functions.json_text import (
    parse_object_as_struct,
    parse_integer_text,
    string_value,
)
from leadmill.functions.sql import case_when, find_first, is_in, literal, literal_list
from leadmill.functions.text import (
    blank_to_null,
    clean,
    is_not_blank,
    concat_non_null,
    contains_keyword,
    trim,
)
from leadmill.functions.titles import TitleRules
from leadmill.functions.urls import person_key

KINDS = ("people", "profiles")

# Known provider key names for each field, most specific first.
PEOPLE_KEYS = {
    "full_name": ("full_name", "fullName", "name"),
    "first_name": ("first_name", "firstName"),
    "last_name": ("last_name", "lastName"),
    "title": ("title", "headline", "job_title", "jobTitle"),
    "linkedin_url": ("linkedin_url", "linkedinUrl", "linkedin", "person_linkedin_url"),
    "provider_email": ("email", "work_email", "emailAddress"),
    "seniority": ("seniority", "seniority_level"),
    "company_site": (
        "organization_domain",
        "company_domain",
        "companyDomain",
        "domain",
        "organization_website_url",
        "website_url",
        "website",
    ),
}

_KEY_SEPARATOR = "','"


def validate_payloads(items: DataFrame) -> DataFrame:
    """Add ``status``: unknown_kind, missing, corrupt, not_object or ok. Malformed items never fail the job."""
    status = f"if({is_in('kind', KINDS)}, {json_text.object_status('payload')}, 'unknown_kind')"
    return add_pushdown_barrier(add_columns(items, status=status), "status")


def filter_unreadable(validated: DataFrame) -> DataFrame:
    """Return the items to quarantine, with their payload and status."""
    return validated.filter("status <> 'ok'")


def readable(validated: DataFrame, kind: str) -> DataFrame:
    """Return the valid items of the given kind."""
    return validated.filter(f"kind = {literal(kind)} AND status = 'ok'")


def describe_shapes(validated: DataFrame) -> DataFrame:
    """Add the sorted ``field_names`` and the ``position_count`` of each valid item."""
    return add_columns(
        validated,
        _object=f"if(status = 'ok', {json_text.mark_string_values('payload')}, NULL)",
        _positions=f"{parse_object_as_struct('_object', 'currentPosition')}.currentPosition",
        field_names=f"array_join(sort_array(array_distinct(map_keys({json_text.parse_object_as_map('_object')}))), ',')",
        position_count=f"array_size({json_text.elements('_positions')})",
    ).drop("_object", "_positions")


def _exact_key_position(candidates: Sequence[str]) -> str:
    """Return an expression for the 1-based index of the key equal to the first matching candidate, or null."""
    candidate_array = f"array({literal_list(name.lower() for name in candidates)})"
    return f"array_position(_keys, get(array_intersect({candidate_array}, _keys), 0))"


def _substring_key_position(candidates: Sequence[str]) -> str:
    """Return an expression for the 1-based index of the first key containing the first matching candidate."""
    candidate_literals = [literal(name.lower()) for name in candidates]
    prefix = case_when(
        (f"contains(_key_list, {c})", f"substring_index(_key_list, {c}, 1)")
        for c in candidate_literals
    )
    return f"array_size(split({prefix}, {_KEY_SEPARATOR}))"


def people_fields(validated: DataFrame) -> DataFrame:
    """Normalize valid people items to a fixed schema, regardless of their key names.

    Each field is resolved by exact key match, falling back to a substring match. Separate first and last
    names take precedence over a substring match for the full name, which could be the employer's name.
    """

    def field_value(name: str) -> str:
        key_position = (
            f"coalesce(_{name}_at, {_substring_key_position(PEOPLE_KEYS[name])})"
        )
        return f"get(_values, int({key_position}) - 1)"

    items = add_columns(
        readable(validated, "people"),
        _object=json_text.mark_string_values("payload"),
        _members=json_text.parse_object_as_map("_object"),
        _keys=f"transform(map_keys(_members), key -> replace(lower(key), {_KEY_SEPARATOR}, ' '))",
        _key_list=f"array_join(_keys, {_KEY_SEPARATOR})",
        _values="map_values(_members)",
        **{
            f"_{name}_at": _exact_key_position(candidates)
            for name, candidates in PEOPLE_KEYS.items()
        },
        **{f"_{name}": field_value(name) for name in PEOPLE_KEYS},
    )
    columns = {name: clean(string_value(f"_{name}")) for name in PEOPLE_KEYS}
    use_name_parts = (
        "_full_name_at IS NULL AND coalesce(_first_name_at, _last_name_at) IS NOT NULL"
    )
    joined_name = concat_non_null(
        " ", columns.pop("first_name"), columns.pop("last_name")
    )
    columns["full_name"] = (
        f"if({use_name_parts}, {joined_name}, {columns['full_name']})"
    )
    return add_pushdown_barrier(project(items, "ord", "payload", **columns), *columns)


def _select_current_roles(validated: DataFrame, titles: TitleRules) -> DataFrame:
    """Select each profile's first current leader role as ``entry``, falling back to its first current role.

    Profiles without a current position are dropped. A profile is keyed by the person who was queried,
    even if the response has a new URL.
    """
    id_fields = ("_query.url", "_query.publicIdentifier", "_profile.linkedinUrl")
    profile_id = find_first(
        f"array({', '.join(map(string_value, id_fields))})",
        f"address -> {is_not_blank('address')}",
    )
    first_leader_role = find_first(
        "_positions",
        f"job -> {contains_keyword(string_value('job.position'), titles.leader)}",
    )
    position_struct = parse_object_as_struct("job", "position", "duration", "startDate")
    profiles = add_columns(
        readable(validated, "profiles"),
        _object=json_text.mark_string_values("payload"),
        _profile=parse_object_as_struct(
            "_object", "originalQuery", "linkedinUrl", "currentPosition"
        ),
        _query=parse_object_as_struct(
            "_profile.originalQuery", "url", "publicIdentifier"
        ),
        _positions=f"transform({json_text.elements('_profile.currentPosition')}, job -> {position_struct})",
        person_key=person_key(profile_id),
        entry=f"coalesce(if(size(_positions) > 1, {first_leader_role}, NULL), get(_positions, 0))",
        _employed="array_size(_positions) > 0",
    )
    employed = add_pushdown_barrier(
        profiles, "person_key", "entry", "_employed"
    ).filter("_employed")
    return project(employed, "ord", "run_id", "person_key", "entry")


def role_tenure(validated: DataFrame, titles: TitleRules, as_of: date) -> DataFrame:
    """Return the main ``role`` and its tenure in ``months`` for each profile with a current position.

    Tenure comes from the stated duration, falling back to the start date's year and month, then to the
    start date's text. The month defaults to January if it is missing or is an unrecognized month name.
    """
    roles = add_columns(
        _select_current_roles(validated, titles),
        _title=string_value("entry.position"),
        _duration=string_value("entry.duration"),
        _start=parse_object_as_struct("entry.startDate", "year", "month", "text"),
        _text=string_value("_start.text"),
        _month_text=f"if(_start.month IS NULL, '', {string_value('_start.month')})",
        _stated=dates.has_duration("_duration"),
        _written=f"if(_stated OR _start.year IS NOT NULL, NULL, {trim('_text')})",
        _started=dates.parse_date("_written", dates.ROLE_START_FORMATS),
    )
    start_year = f"try_cast({parse_integer_text('_start.year')} AS INT)"
    month_from_name = f"if(_month_text IS NULL, NULL, string(coalesce({dates.parse_month_name('_month_text')}, 1)))"
    start_month = f"coalesce({parse_integer_text('_start.month')}, {month_from_name})"
    tenure_months = case_when(
        [
            ("_stated", dates.parse_duration_months("_duration")),
            (
                "_started IS NOT NULL",
                dates.months_since("year(_started)", "month(_started)", as_of),
            ),
        ],
        otherwise=dates.months_since(
            start_year, f"try_cast({start_month} AS INT)", as_of
        ),
    )
    tenures = add_columns(
        roles,
        role=blank_to_null("_title"),
        start_text=blank_to_null("_text"),
        months=tenure_months,
    )
    return add_pushdown_barrier(
        project(tenures, "ord", "run_id", "person_key", "role", "start_text", "months"),
        "months",
    )
