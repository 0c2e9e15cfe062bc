"""Tests for row-level SQL expressions using hand-picked values."""

from __future__ import annotations

import csv
import io
import random
from datetime import date

import pytest

from leadmill.functions import (
    csv_text,
    dates,
    geo,
    json_text,
    numbers,
    text,
    titles,
    urls,
)
from leadmill.functions.sql import literal
from leadmill.settings import DEFAULTS
from tests.support import evaluate_expression


def assert_evaluates_to(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def struct_expr(expressions):
    return f"struct({', '.join(expressions)})"


def test_literal_escapes_quotes_backslashes_and_variables(spark):
    values = [
        "it's",
        "back\\slash \\n \\%",
        "${env:HOME}",
        "line\nbreak",
        "--",
        "é🔒",
        date(2026, 1, 2),
        7,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_trimming_handles_unicode_whitespace(spark):
    padded = "\t\N{NO-BREAK SPACE}a  b\N{IDEOGRAPHIC SPACE}\n"
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert_evaluates_to(
        spark,
        text.clean("x"),
        {padded: "a  b", text.WHITESPACE: None, None: None, zero_width: zero_width},
    )
    assert_evaluates_to(
        spark,
        text.blank_to_null("x"),
        {padded: padded, text.WHITESPACE: None, "": None},
    )


def test_whole_word_keywords_respect_word_boundaries(spark):
    expected = {
        "SDR": True,
        "(sdr)": True,
        "sdrs": False,
        "ésdr": False,
        "sdr2": False,
        "_sdr": False,
        None: False,
    }
    expected |= {
        "\N{MATHEMATICAL BOLD CAPITAL A}sdr": False,
        "a\N{ROCKET}sdr": True,
        "a sdr": True,
    }
    assert_evaluates_to(
        spark, text.contains_keyword("x", text.KeywordSet(words=("sdr",))), expected
    )


def test_keywords_match_literally_and_empty_set_matches_nothing(spark):
    keywords = text.KeywordSet(("c++", "^", "a&&b"))
    assert_evaluates_to(
        spark,
        text.contains_keyword("x", keywords),
        {"C++": True, "cc": False, "x^": True, "a&&b": True},
    )
    assert_evaluates_to(
        spark,
        f"{text.contains_keyword('x', text.KeywordSet())} OR {text.KeywordSet().found_in('x')}",
        {"anything": False},
    )


@pytest.mark.parametrize(
    "terms", [DEFAULTS.signals.high_post_topics, DEFAULTS.signals.med_post_topics]
)
def test_found_in_agrees_with_contains_keyword(spark, terms):
    keywords = terms.substrings + terms.words
    texts = [
        variant
        for term in keywords
        for variant in (term, f"so {term}.", f"x{term}x", term[:-1], term[1:])
    ]
    matches = evaluate_expression(
        spark,
        f"array({terms.found_in('x')}, {text.contains_keyword('x', terms)})",
        texts,
    )
    assert all(
        found_in_result == contains_result
        for found_in_result, contains_result in matches.values()
    )
    assert all(matches[term][0] for term in keywords)


def test_numbers_must_be_plain_decimals(spark):
    assert_evaluates_to(
        spark,
        numbers.to_int("x"),
        {
            " 12.0": 12,
            "-7.9": -7,
            "1e2": 100,
            "+.5": 0,
            "2147483647.5": 2147483647,
            "2147483648": None,
            "1,204": None,
            "none": None,
            "NaN": None,
            "5d": None,
            "": None,
        },
    )
    assert_evaluates_to(
        spark,
        numbers.extract_year("x"),
        {"Jan 1, 2014": "2014", "1899": None, "c.120245": "2024"},
    )


def test_parses_headcount_bounds(spark):
    assert_evaluates_to(
        spark,
        struct_expr(numbers.parse_headcount_bounds("x", numbers.extract_numbers("x"))),
        {
            "11-50": (11, 50),
            "1,001 - 5,000": (1001, 5000),
            "1,000+": (1000, 999_999),
            "7": (7, 7),
            "50-10 or 3": (50, 10),
            "Freelancer": (None, None),
            "+": (None, None),
            "5-99999999999": (None, None),
            "99999999999+": (None, None),
            None: (None, None),
        },
    )


def test_revenue_labels_must_match_exactly(spark):
    expected = {
        "$1M to $10M": (10**6, 10**7),
        "Less than $1M": (0, 10**6),
        "$1m to $10m": (None, None),
    }
    assert_evaluates_to(spark, struct_expr(numbers.parse_revenue_bounds("x")), expected)


def test_maps_countries_to_markets(spark):
    assert_evaluates_to(
        spark,
        geo.country_to_market("x"),
        {
            "Scotland": "UK",
            "u.s.a.": "US",
            "TX": "US",
            "DC": "US",
            "ON": "CA",
            "CA": "CA",
            "aus": "AU",
            "tx": None,
            "GB": None,
            "Germany": None,
            None: None,
        },
    )
    assert (len(set(geo.US_STATES)), len(set(geo.CANADIAN_PROVINCES))) == (51, 13)


def test_location_parsing_is_source_specific(spark):
    parts = text.pieces("x", ",")
    assert_evaluates_to(
        spark,
        struct_expr(geo.parse_registry_location(parts).values()),
        {
            "Leeds, England": ("Leeds", None, "England"),
            "A, B, C, D": ("A", "B", "D"),
            " , Oslo,": ("Oslo", None, None),
            None: (None, None, None),
        },
    )
    assert_evaluates_to(
        spark,
        struct_expr(geo.parse_card_location(parts).values()),
        {
            "Leeds, England": ("Leeds", "England", "UK"),
            "San Diego, CA": ("San Diego", "CA", "US"),
            "Ottawa, ON": ("Ottawa", "ON", None),
            ",": (None, None, None),
        },
    )


def test_parses_funding_dates(spark):
    assert_evaluates_to(
        spark,
        dates.parse_date(dates.normalize_whitespace("x"), dates.FUNDING_DATE_FORMATS),
        {
            "Sep 8, 2026": date(2026, 9, 8),
            " SEPTEMBER\t 08, 2026": date(2026, 9, 8),
            "2026-9-8": date(2026, 9, 8),
            "sep 2026": date(2026, 9, 1),
            "2026": date(2026, 1, 1),
            "Feb 29, 2024": date(2024, 2, 29),
            "Feb 30, 2026": None,
            "September 2025": None,
            "Sept 8, 2026": None,
            "2026-13-01": None,
            "0000": None,
            "26": None,
            None: None,
        },
    )


def test_parses_iso_dates(spark):
    expected = {
        "2026-09-11T23:00:00Z": date(2026, 9, 11),
        "2026-09-31": None,
        "2026-9-1": None,
        " 2026-09-11": None,
    }
    assert_evaluates_to(spark, dates.parse_iso_date("x"), expected)


def test_extracts_keys_from_profile_urls(spark):
    assert_evaluates_to(
        spark,
        urls.company_key("x"),
        {
            "https://uk.worknet.test/company/Acme-Group-Inc/?trk=1": "acme",
            "/company/zinc": "z",
            "/company/the-co": None,
            "/Company/acme": None,
            "/company/a" + "co" * 20_000: "a",
            None: None,
        },
    )
    assert_evaluates_to(
        spark,
        urls.person_key("x"),
        {"worknet.test/in/Ana-B#top": "ana-b", "worknet.test/in/": None},
    )


def test_extracts_redirect_targets(spark):
    redirect_url = "https://r.directory.test/redirect?"
    assert_evaluates_to(
        spark,
        urls.extract_redirect_target("x", "directory.test"),
        {
            redirect_url
            + "u=https%3A%2F%2Fa.test%2F%3Fq%3Da%2Bb": "https://a.test/?q=a+b",
            redirect_url + "url=https%253A%252F%252Fa.test": "https://a.test",
            redirect_url + "u=&u=+b%C3%BC.test+": "https://bü.test",
            redirect_url
            + "provider_website=c.test&u=ads.directory.test": "https://c.test",
            redirect_url + "u=a.test/100%&x=1": "https://a.test/100%",
            redirect_url
            + "u=a.test/?from=directory.test": "https://a.test/?from=directory.test",
            redirect_url + "u=httpish.test": None,
            redirect_url + "menu=a.test#&u=b.test": None,
            None: None,
        },
    )


def test_title_seniority_rank_and_role_flags(spark):
    rules = DEFAULTS.titles
    expected = {
        "Head of Sales": (1, True, False, True),
        "VP of Sales": (1, True, True, False),
        "Founder & VP Sales": (1, True, True, False),
        "Microservices Engineer": (1, False, False, False),
        "Business Development Manager": (2, True, False, True),
        "Head of Growth": (2, False, False, False),
        "Co-Founder & Advisor": (3, False, False, True),
        "President": (3, False, False, True),
        "President\nand Vice President of Product": (3, False, False, False),
        "Assistant to the CEO": (3, False, False, False),
        "Product Owner": (3, False, False, False),
        "S.V.P., Global Sales": (4, True, True, False),
        "VP\nSales": (4, True, False, True),
        None: (4, False, False, False),
    }
    flag_exprs = [
        f"{expression} AS {name}"
        for name, expression in titles.role_flags("x", rules).items()
    ]
    rows = spark.range(1).selectExpr(
        f"explode(array({', '.join(map(literal, expected))})) AS x"
    )
    rows = rows.selectExpr(
        "x", titles.seniority_rank("x", rules.qualify), *flag_exprs
    ).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == expected


def test_seniority_rank_with_whole_word_and_recovery_tiers(spark):
    whole_word_tiers = titles.to_whole_word_tiers(titles.QUALIFY_TIERS)
    assert_evaluates_to(
        spark,
        titles.seniority_rank("x", whole_word_tiers),
        {"Microservices Engineer": 4, "CRO": 1},
    )
    recovery_rank = titles.seniority_rank("x", titles.RECOVERY_TIERS)
    assert_evaluates_to(
        spark,
        recovery_rank,
        {"Vice President, Sales": 3, "VP Product": 1, "SDR": 2, "Microbiologist": 4},
    )


def test_json_must_be_one_complete_value(spark):
    valid = [
        "{}",
        ' {"a": 1, "a": {"b": 1, "b": 2}}\n',
        "null",
        '"text"',
        "[1, [2]]",
        "1e3",
    ]
    # Deliberately malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "1, 2",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        '"\\q"',
        "01",
        None,
    ]
    assert_evaluates_to(
        spark,
        json_text.is_valid_json("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(malformed, False),
    )


def test_csv_parsing_matches_standard_library(spark):
    def parse_records(body):
        """Parse with csv.reader, but skip space-only lines. Quoted fields of spaces are preserved."""
        lines = list(io.StringIO(body, newline=""))
        reader = csv.reader(lines)
        return [
            row
            for row in reader
            if "".join(row).strip(" ") or lines[reader.line_num - 1].strip()
        ]

    rng = random.Random(5)
    bodies = [
        "".join(rng.choices(['"', '""', ",", "\n", "\r\n", "a", " ", "é"], k=14))
        for _ in range(400)
    ]
    bodies.append('"' + 'long ""x"" ' * 30_000 + '",end')
    csv.field_size_limit(10**6)
    expected = {body: parse_records(body) for body in bodies}
    fields_expr = f"transform({csv_text.split_raw_fields('record')}, field -> {csv_text.unquote_field('field')})"
    assert_evaluates_to(
        spark,
        f"transform({csv_text.split_records('x')}, record -> {fields_expr})",
        expected,
    )
