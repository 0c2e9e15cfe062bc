"""Tests for provider JSON validation and parsing. All people and malformed payloads are synthetic."""

from __future__ import annotations

import json

from leadmill.frames import add_or_replace_columns
from leadmill.operators import payloads
from leadmill.settings import DEFAULTS
from tests.support import frame, collect_sorted


def validate_documents(spark, kind, documents):
    texts = [
        document if isinstance(document, str | None) else json.dumps(document)
        for document in documents
    ]
    return payloads.validate_payloads(
        frame(spark, "provider_items", [{"kind": kind, "payload": t} for t in texts])
    )


def collect_results(df, *columns):
    return [row[1:] for row in collect_sorted(df, "ord", *columns)]


def test_payload_status_and_shape(spark):
    cases = {
        None: ("missing", None, None),
        "\t ": ("missing", None, None),
        '{"a": 1': ("corrupt", None, None),
        '{"a": 1}{"a": 2}': ("corrupt", None, None),
        "null": ("not_object", None, None),
        '[{"a": 1}]': ("not_object", None, None),
        " {}": ("ok", "", None),
        '{"b": null, "é": 1, "Z": 2, "b": 3}': ("ok", "Z,b,é", None),
        '{"currentPosition": "[1, 2]"}': ("ok", "currentPosition", None),
        '{"currentPosition": [1, null, {"a": 1, "a": 2}]}': (
            "ok",
            "currentPosition",
            3,
        ),
    }
    shapes_df = payloads.describe_shapes(validate_documents(spark, "profiles", cases))
    assert collect_results(
        shapes_df, "status", "field_names", "position_count"
    ) == list(cases.values())
    assert validate_documents(spark, "People", ["{}"]).first().status == "unknown_kind"


def test_parses_duplicate_nested_keys_and_large_numbers_regardless_of_session_config(
    spark, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    extra = f'"extra": {{"a": 1, "a": {"9" * 1200}}}'
    person_df = validate_documents(
        spark,
        "people",
        [f'{{"name": "Ana", {extra}, "title": "CEO \\"]\\": x", "email": 7}}'],
    )
    assert collect_results(
        payloads.people_fields(person_df), "full_name", "title", "provider_email"
    ) == [("Ana", 'CEO "]": x', None)]
    position = (
        f'{{"position": "Advisor", "position": "CRO", "duration": "2 mos", {extra}}}'
    )
    profile_df = validate_documents(
        spark,
        "profiles",
        [f'{{{extra}, "linkedinUrl": "/in/ana", "currentPosition": [{position}]}}'],
    )
    assert collect_results(
        payloads.describe_shapes(profile_df), "status", "field_names", "position_count"
    ) == [("ok", "currentPosition,extra,linkedinUrl", 1)]
    tenure_df = payloads.role_tenure(profile_df, DEFAULTS.titles, DEFAULTS.as_of)
    assert collect_results(tenure_df, "person_key", "role", "months") == [
        ("ana", "CRO", 2)
    ]


def test_pathological_payloads_do_not_fail_job(spark):
    texts = [
        '{"a": ' * 50_000,
        '{"a": ' + "9" * 5000 + "}",
        '{"name": "\\ud83d", "b": 1e999}',
        '{"name": "BYTE"}',
    ]
    items_df = frame(
        spark, "provider_items", [{"kind": "people", "payload": text} for text in texts]
    )
    items_df = payloads.validate_payloads(
        add_or_replace_columns(
            items_df, payload="replace(payload, 'BYTE', string(X'FF'))"
        )
    )
    statuses = [
        status
        for status, _ in collect_results(
            payloads.describe_shapes(items_df), "status", "field_names"
        )
    ]
    assert len(statuses) == len(texts) and statuses[0] == "corrupt"
    assert len(
        collect_results(payloads.people_fields(items_df), "full_name")
    ) == statuses.count("ok")


def test_extracts_people_fields_from_key_variants(spark):
    cases = [
        (
            {"NAME": " Ana ", "fullName": "Ana B", "headline": "H", "Title": None},
            ("Ana B", None, None),
        ),
        (
            {"employerName": "Acme", "firstName": "Ana", "theLastName": "B"},
            ("Ana B", None, None),
        ),
        (
            {"a,b": 1, "contactName": "Ana", "employerName": "Acme", "myTitle": "CEO"},
            ("Ana", "CEO", None),
        ),
        (
            {
                "first_name": " ",
                "name_x": "no",
                "email_state": "x",
                "work_email": "a@b.test",
            },
            (None, None, "a@b.test"),
        ),
        (
            {"name": 7, "title": ["CEO"], "email": {"email": "a@b.test"}},
            (None, None, None),
        ),
        (
            '{"name": "First", "name": "Second", "x": {"y": 1, "y": 2}}',
            ("First", None, None),
        ),
        ({}, (None, None, None)),
    ]
    people_df = payloads.people_fields(
        validate_documents(spark, "people", [document for document, _ in cases])
    )
    assert collect_results(people_df, "full_name", "title", "provider_email") == [
        fields for _, fields in cases
    ]


def test_months_in_role(spark):
    cases = [
        ({"duration": "1 yr 2 mos", "startDate": {"year": 2000}}, 14),
        ({"duration": "3yrs"}, 36),
        ({"duration": "9 months"}, 9),
        ({"duration": "999999999 yrs"}, None),
        (
            {
                "duration": "Less than a year",
                "startDate": {"year": 2026, "month": "JUNE"},
            },
            3,
        ),
        ({"startDate": {"year": "2025", "month": "09"}}, 12),
        ({"startDate": {"year": 2026, "month": 12}}, -3),
        ({"startDate": {"year": 2026}}, 8),
        ({"startDate": {"year": 2026, "month": "Spring"}}, 8),
        ({"startDate": {"year": 2026, "month": 6.5}}, None),
        ({"startDate": {"year": None, "text": " June 2026 "}}, 3),
        ({"startDate": {"text": "2025"}}, 20),
        ({"startDate": {"year": "soon", "text": "2025"}}, None),
        ({"startDate": {"year": 2025.5}}, None),
        ({"startDate": {"year": 2025.0}}, None),
        ({"startDate": {"year": 2026, "month": 10**12}}, None),
        ({"startDate": "Jun 2026"}, None),
        ("not an object", None),
    ]
    items_df = validate_documents(
        spark, "profiles", [{"currentPosition": [position]} for position, _ in cases]
    )
    tenure_df = payloads.role_tenure(items_df, DEFAULTS.titles, DEFAULTS.as_of)
    assert collect_results(tenure_df, "months") == [(months,) for _, months in cases]


def test_role_tenure_selects_first_leadership_role_of_queried_person(spark):
    positions = [
        None,
        {"position": "Advisor"},
        {"position": " VP, Growth"},
        {"position": "CRO"},
    ]
    documents = [
        {
            "originalQuery": {"url": " ", "publicIdentifier": "/in/Asked"},
            "linkedinUrl": "/in/own",
        },
        {"originalQuery": {"publicIdentifier": "bare-slug"}, "linkedinUrl": "/in/own"},
        {"originalQuery": "text", "linkedinUrl": "/in/own"},
    ]
    documents = [
        *(document | {"currentPosition": positions} for document in documents),
        {"currentPosition": []},
    ]
    tenure_df = payloads.role_tenure(
        validate_documents(spark, "profiles", documents),
        DEFAULTS.titles,
        DEFAULTS.as_of,
    )
    assert collect_results(tenure_df, "person_key", "role") == [
        (key, " VP, Growth") for key in ("asked", None, "own")
    ]
