"""Deliberately corrupted copies of the sample tables; all edge-case values here are synthetic test data.

A third of the rows are skewed onto one hot key, ``ord`` is sparse and partly negative, values are swapped
between rows, and text is nulled, padded, uppercased or replaced with edge cases.
"""

from __future__ import annotations

import random

NON_NULLABLE_COLUMNS = {
    "url",
    "content_type",
    "kind",
    "feed",
    "dm_source",
    "domain",
    "company_linkedin_url",
}
PRESERVED_COLUMNS = {"content_type", "kind", "body", "payload"}

HOT_KEY_COLUMNS = {
    "registry_raw": "website",
    "directory_raw": "linkedin_url",
    "contacts": "domain",
    "email_index": "person_linkedin_url",
    "job_postings": "company_url",
    "profile_posts": "target_url",
    "web_research": "company_domain",
    "found_people": "company_name",
}

_SITES = [
    "test",
    ".test",
    "a..test",
    "x.wild.test",
    "a.b.wild.test",
    "ok.wild.test",
    "10.0.0.1",
    "//",
    "ftp://u:p@a@Bücher.TEST.:80/x@y.test",
    "mailto:a@shop.co.test",
    "shop.test?u=b.test",
]
_SIZES = [
    "200",
    "10 +",
    "1,0+,",
    "50-10",
    "99999999999+",
    "11-99999999999",
    "+",
    "about 12 to 40 or 900",
]
_NUMBERS = [
    "+5",
    "-7.9",
    ".5",
    "5.",
    "1e1",
    "4.99",
    "3e10",
    "NaN",
    "Infinity",
    "0x10",
    "5d",
    "1,000",
]
_TITLES = [
    "S.V.P. Sales",
    "VP\nSales",
    "vp_sales",
    "Vice President & Founder",
    "Owner's coach",
    "Présales",
    "CRO",
    "director of presales",
    "President, ex vice president",
    "évp sales",
    "Head  of Sales",
]
_DAYS = [
    "2026-09-31",
    "2026-09-11T23:59",
    "2026-09-12",
    "2026-08-12",
    "2026-8-20",
    "2026-06-11x",
    "2026-09",
]
EDGE_CASES = {
    "website": _SITES,
    "email": _SITES,
    "email_address": _SITES,
    "employee_range": _SIZES,
    "team_size": _SIZES,
    "review_count": _NUMBERS,
    "rating": _NUMBERS,
    "num_founders": _NUMBERS,
    "title": _TITLES,
    "posted_date": _DAYS,
    "hq_country": ["tx", "TX", "CA", "ON", "GB", "U.S.A.", "nu"],
    "last_funding_date": [
        "feb 30, 2026",
        "SEP  8,\t2026",
        "September 2025",
        "2025-9-1",
        "2027",
        "May 1, 2025",
    ],
    "tools": ["sendlark/ DEALNOOK", "Sendlark Pro", ",,/", "\tTablewren\n"],
    "content": [
        "sdr_team",
        "go-to market\r\n",
        "GTM!",
        "é" * 300 + " reply rate",
        "outbounds",
        "ñsdr",
    ],
}


def _corrupt_value(column: str, value, column_values: list, rng: random.Random):
    candidates = [
        "",
        " \N{NO-BREAK SPACE}",
        rng.choice(column_values),
        rng.choice(column_values),
    ]
    candidates += rng.sample(EDGE_CASES[column], 4) if column in EDGE_CASES else []
    if value:
        candidates += [f"\t{value}\N{EM SPACE}", value.upper()]
    return rng.choice(
        candidates if column in NON_NULLABLE_COLUMNS else [*candidates, None]
    )


def corrupt_tables(tables: dict[str, list[dict]], seed: int) -> dict[str, list[dict]]:
    """Corrupt every table except the suffix list. Duplicate rows remain duplicates."""
    rng = random.Random(seed)
    result = {"suffix_rules": tables["suffix_rules"]}
    for table in sorted(tables.keys() - result.keys()):
        rows = {row["ord"]: dict(row) for row in tables[table]}
        median_ord = sorted(rows)[len(rows) // 2]
        for column in tables[table][0].keys() - PRESERVED_COLUMNS:
            values = [
                row[column] for row in rows.values() if isinstance(row[column], str)
            ]
            column_rng = random.Random(f"{seed} {table} {column}")
            for row in rows.values() if values else ():
                if column == HOT_KEY_COLUMNS.get(table) and column_rng.random() < 1 / 3:
                    row[column] = values[0]
                elif column_rng.random() < 0.1:
                    row[column] = _corrupt_value(
                        column, row[column], values, column_rng
                    )
        result[table] = [
            rows[row["ord"]] | {"ord": (row["ord"] - median_ord) * 40_009}
            for row in tables[table]
        ]
        rng.shuffle(result[table])
    return result
