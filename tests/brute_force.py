"""Single-machine reference implementations of the jobs that cannot be expressed in SQL.

They use the standard library's parsers and share no code with the library under test. Each reference function
is named after its job and returns the job's rows as dicts.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter
from functools import cached_property
from html.parser import HTMLParser
from urllib.parse import parse_qs, unquote, urlsplit

import pyarrow.parquet as pq

PROFILE_FIELDS = "linkedin_url facebook_url twitter_url instagram_url founded_year hq_full_address".split()
# Postal abbreviations for the US states and DC.
US_STATE = (
    "AK|AL|AR|AZ|CA|CO|CT|DC|DE|FL|GA|HI|IA|ID|IL|IN|KS|KY|LA|MA|MD|ME|MI|MN|MO|MS|"
    "MT|NC|ND|NE|NH|NJ|NM|NV|NY|OH|OK|OR|PA|RI|SC|SD|TN|TX|UT|VA|VT|WA|WI|WV|WY"
)


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.classes = (attributes.get("class") or "").split()
        self.href = attributes.get("href") if tag == "a" else None

    @cached_property
    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return " ".join(
            " ".join(c if isinstance(c, str) else c.text for c in self.children).split()
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def tagged(self, tag):
        return [element for element in self.descendants() if element.tag == tag]

    def classed(self, *names):
        return [
            element
            for element in self.descendants()
            if set(names) & set(element.classes)
        ]

    def links(self, substring=""):
        return [
            e for e in self.descendants() if e.href is not None and substring in e.href
        ]


class TreeBuilder(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.root = self.current = Element("document", {}, None)
        self.feed(markup or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs), self.current)
        self.current.children.append(element)
        if tag not in ("img", "meta", "br", "link", "input", "hr"):
            self.current = element

    def handle_endtag(self, tag):
        if self.current.tag == tag:
            self.current = self.current.parent

    def handle_data(self, data):
        self.current.children.append(data)


class Tables:
    """Reads the input tables in a directory as lists of dicts sorted by ``ord``."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        return sorted(
            pq.read_table(f"{self.folder}/{name}.parquet").to_pylist(),
            key=lambda r: r["ord"],
        )

    @cached_property
    def pages(self):
        pages = [
            row
            for row in self.rows("site_captures")
            if row["content_type"] == "text/html"
        ]
        for page in pages:
            page["tree"] = TreeBuilder(page["body"]).root
            page["status"] = _classify_page(page)
        return pages

    def usable(self, profile):
        return [
            p
            for p in self.pages
            if p["status"] == "ok" and ("/profile/" in p["url"]) == profile
        ]


def first(values):
    return next((value for value in values if value is not None), None)


def found(pattern, text, group=0):
    match = re.search(pattern, text or "")
    return match[group] if match else None


def deduplicate_by(rows, key):
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(row[key], row)
    return list(first_by_key.values())


def _classify_page(page):
    tree = page["tree"]
    title = (first(e.text for e in tree.tagged("title")) or "").lower()
    body = first(e.text for e in tree.tagged("body")) or ""
    if re.search(
        "just a moment|attention required|checking your browser", title
    ) or re.search(
        "checking your browser|verify you are human|needs to review the security",
        body[:600].lower(),
    ):
        return "interstitial"
    has_content = (
        tree.tagged("grid-row")
        or tree.links("/profile/")
        or ("/profile/" in page["url"] and body)
    )
    return "ok" if has_content else "empty"


def _pieces(location):
    return [part.strip() for part in (location or "").split(",") if part.strip()]


def _parse_headquarters(location):
    parts = _pieces(location)
    return {
        "hq_city": first(parts),
        "hq_region": parts[1] if len(parts) >= 3 else None,
        "hq_country": parts[-1] if len(parts) >= 2 else None,
    }


def _ensure_url_prefix(value, prefix):
    return value if value is None or value.startswith("http") else prefix + value


def capture_triage(tables):
    return tables.pages


def _parse_grid_row(row):
    def find_cells(*ids):
        return [
            cell
            for cell in row.classed(*(f"column-id-{i}" for i in ids))
            if cell.tag == "grid-cell"
        ]

    def get_text(cell):
        return cell.text if re.search("[A-Za-z0-9]", cell.text) else None

    def extract_social_url(cell_id):
        href = first(
            link.href for cell in find_cells(cell_id)[::-1] for link in cell.links()
        )
        return href and href.split("?")[0].rstrip("/").removesuffix("/home")

    cell_ids = {
        "company_name": "identifier",
        "industries": "categories",
        "location": "location_identifiers",
        "hq_regions": "location_group_identifiers",
        "employee_range": "num_employees_enum",
        "last_funding_date": "last_funding_at",
        "last_funding_amount": "last_funding_total",
        "founders": "founder_identifiers",
        "primary_industry": "primary_category",
        "cb_rank": "rank_org_company",
        "growth_confidence": "growth_insight_confidence",
    }
    passthrough_columns = "company_type last_funding_type num_founders growth_score_tier operating_status founded_on"
    fields = {
        name: first(map(get_text, find_cells(cell_ids.get(name, name))))
        for name in [*cell_ids, *passthrough_columns.split()]
    }
    fields |= {
        name: first(map(get_text, find_cells(cell_ids.get(name, name))[-1:]))
        for name in ("company_name", "founded_on")
    }
    organization_href = first(
        link.href
        for cell in find_cells("identifier")[::-1]
        for link in cell.links("/organization/")
    )
    descriptions = filter(
        None, map(get_text, find_cells("short_description", "description"))
    )
    return fields | {
        "source_url": _ensure_url_prefix(
            organization_href, "https://www.registry.test"
        ),
        "description": max(descriptions, key=len, default=None),
        "founded_year": found("(19|20)[0-9]{2}", fields["founded_on"]),
        "website": first(
            first(
                a.href.split("?")[0] for a in cell.links() if a.href.startswith("http")
            )
            or get_text(cell)
            for cell in find_cells("website")[-1:]
        ),
        "linkedin_url": extract_social_url("linkedin"),
        "facebook_url": extract_social_url("facebook"),
    }


def registry_grid_rows(tables):
    rows = [
        _parse_grid_row(row)
        | {"ord": page["ord"], "row_no": row_no, "scraped_at": page["fetched_at"]}
        for page in tables.pages
        if page["status"] == "ok"
        for row_no, row in enumerate(page["tree"].tagged("grid-row"), 1)
    ]
    return [row for row in rows if row["company_name"]]


def registry_grid_ingest(tables):
    rows = [
        row
        | _parse_headquarters(row["location"])
        | {"record_key": row["source_url"] or row["company_name"]}
        for row in registry_grid_rows(tables)
    ]
    return deduplicate_by(rows, "record_key")


def _parse_export_rows(capture):
    text = (capture["body"] or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    header = [
        "" if name in header[:i] else name.strip().lower()
        for i, name in enumerate(header)
    ]
    records = [record + [""] * len(header) for record in records]
    header_matches = (
        i
        for i, h in enumerate(header)
        if "url" in h and ("organization" in h or "cb" in h)
    )
    value_matches = (
        i
        for i in range(len(header))
        if any("registry.test/organization/" in r[i] for r in records[:20])
    )
    url_index = first([*header_matches, *value_matches])
    passthrough_columns = """website industries primary_industry description company_type last_funding_type
        last_funding_amount last_funding_date founders growth_confidence growth_score_tier
        operating_status founded_date headquarters_location"""
    source_headers = {
        name: name.replace("_", " ") for name in passthrough_columns.split()
    } | {
        "company_name": "organization name",
        "linkedin_url": "linkedin",
        "employee_range": "number of employees",
        "revenue_range": "estimated revenue range",
    }
    if "full description" in header:
        source_headers["description"] = "full description"
    if "last funding amount currency (in usd)" in header:
        source_headers["last_funding_amount"] = "last funding amount currency (in usd)"
    last_index_by_header = {name: i for i, name in enumerate(header)}
    column_indexes = {
        name: last_index_by_header.get(h) for name, h in source_headers.items()
    } | {"url": url_index}
    for row_no, record in enumerate(records, 1):
        row = {
            name: None if i is None else record[i].strip() or None
            for name, i in column_indexes.items()
        }
        yield row | _parse_headquarters(row["headquarters_location"]) | {
            "ord": capture["ord"],
            "row_no": row_no,
            "founded_year": found("(19|20)[0-9]{2}", row["founded_date"]),
            "source_url": _ensure_url_prefix(
                row["url"], "https://www.registry.test/organization/"
            ),
        }


def registry_export_import(tables):
    csv_captures = [
        row for row in tables.rows("site_captures") if row["content_type"] == "text/csv"
    ]
    return [row for capture in csv_captures for row in _parse_export_rows(capture)]


def _parse_highlights(block):
    fields = dict.fromkeys(("hourly_rate", "min_project_size", "team_size", "location"))
    for text in (
        item.text for item in reversed(block.classed("provider__highlights-item"))
    ):
        if re.search(r"/ ?hr\b", text, re.IGNORECASE):
            fields["hourly_rate"] = text
        elif re.fullmatch(r"\$[0-9,]+\+?", text.replace(" ", "")):
            fields["min_project_size"] = text.replace(" ", "")
        elif re.fullmatch(r"1,000\+|freelancer|[0-9,]+ ?- ?[0-9,]+", text.lower()):
            fields["team_size"] = text
        elif "," in text:
            fields["location"] = text
    parts = _pieces(fields["location"])
    last_part = parts[-1] if parts else ""
    country_patterns = {
        "US": f"{US_STATE}|(?i:united states|usa)",
        "UK": "(?i)united kingdom|uk|england|scotland|wales|northern ireland",
        "CA": "(?i)canada",
        "AU": "(?i)australia",
    }
    country = first(
        code
        for code, pattern in country_patterns.items()
        if re.fullmatch(pattern, last_part)
    )
    return fields | {
        "hq_city": first(parts),
        "hq_region": first(parts[1:]),
        "country": country,
    }


def _extract_slug(link):
    return found("/profile/([^/?#]*)", link.href, 1)


def _find_enclosing_card(link):
    block = link
    for _ in range(6):
        block = block.parent or block
        if len(block.text) > 60 and re.search(
            r"Visit Website|reviews|/ hr|Min\.? project", block.text
        ):
            return block
    return link.parent


def _card_candidates(tree):
    roots = [
        element for element in tree.classed("provider-list-item") if element.tag == "li"
    ]
    for root in roots:
        if link := first(root.links("/profile/")):
            yield True, root, _extract_slug(link), first(
                [*root.classed("provider__title"), link]
            ).text
    for link in [] if roots else tree.links("/profile/"):
        yield False, _find_enclosing_card(link), _extract_slug(link), link.text


def _cards(tables):
    tagline_classes = (
        "provider__description-text",
        "provider__description",
        "provider-description",
    )
    rating_pattern = r"(?i)([0-5](?:\.[0-9])?) ([0-9]+) reviews?\b"
    for page in tables.usable(profile=False):
        cards = [
            _parse_highlights(block)
            | {
                "regular": is_regular,
                "block": block,
                "page": page,
                "ord": page["ord"],
                "slug": slug,
                "company_name": name,
                "rating": found(rating_pattern, block.text, 1),
                "review_count": found(rating_pattern, block.text, 2)
                or found(r"(?i)([0-9]+) reviews?\b", block.text, 1),
                "tagline": first(
                    element.text[:300] for element in block.classed(*tagline_classes)
                )
                or None,
            }
            for is_regular, block, slug, name in _card_candidates(page["tree"])
            if slug and name
        ]
        for card_no, card in enumerate(deduplicate_by(cards, "slug"), 1):
            yield card | {"card_no": card_no}


def listing_cards(tables):
    return [card for card in _cards(tables) if card["regular"]]


def listing_cards_fallback(tables):
    return [card for card in _cards(tables) if not card["regular"]]


def card_highlights(tables):
    return list(_cards(tables))


def _is_off_site(url):
    host = urlsplit(url).hostname
    return bool(host) and "directory.test" not in host


def _target(href):
    query = parse_qs(urlsplit(href).query)
    values = (
        unquote(query[name][0]).strip()
        for name in ("u", "url", "provider_website")
        if name in query
    )
    return first(
        filter(
            _is_off_site, (_ensure_url_prefix(value, "https://") for value in values)
        )
    )


def _visit_hrefs(element):
    return [
        link.href for link in element.links() if "visit website" in link.text.lower()
    ]


def card_websites(tables):
    profile_hrefs = {
        page["url"]: _visit_hrefs(page["tree"]) for page in tables.usable(profile=True)
    }
    rows = []
    for card in _cards(tables):
        hrefs = [link.href for link in card["block"].links()]
        redirect_hrefs = [
            href
            for href in hrefs
            if re.search(r"r\.directory\.test/redirect|provider_website=", href)
        ]
        href = first([*_visit_hrefs(card["block"]), *redirect_hrefs, ""])
        source_url = "https://directory.test/profile/" + card["slug"]
        website_by_method = {
            "redirect": _target(href),
            "direct": (
                href if re.match("(?i)https?://", href) and _is_off_site(href) else None
            ),
            "profile": first(map(_target, profile_hrefs.get(source_url, []))),
        }
        method = first(name for name, website in website_by_method.items() if website)
        rows.append(
            card
            | {
                "source_url": source_url,
                "website": website_by_method.get(method),
                "found_by": method,
            }
        )
    return rows


def profile_page_fields(tables):
    patterns = {
        "linkedin_url": r"worknet\.test/company/[A-Za-z0-9_%.-]+",
        "facebook_url": r"friendfold\.test/[A-Za-z0-9_%.-]+",
        "twitter_url": r"(?:chirpline|x)\.test/[A-Za-z0-9_]+",
        "instagram_url": r"snapgrove\.test/[A-Za-z0-9_%.-]+",
    }
    address_end_pattern = (
        r"[0-9]+ ?- ?[0-9]+|(?:Year founded|Founded|Languages|Locations|Timezones)\b"
    )
    rows = []
    for page in tables.usable(profile=True):
        text = page["tree"].text
        address = (
            found(f"Headquarters (.*?) (?:{address_end_pattern})", text, 1) or ""
        ).strip(" ,")
        links = {
            name: first(
                "https://www." + link
                for link in re.findall(r"(?<![^\W_])(?<!-)" + pattern, page["body"])
                if "directory" not in link.lower()
            )
            for name, pattern in patterns.items()
        }
        rows.append(
            page
            | links
            | {
                "founded_year": found("Founded ((?:19|20)[0-9]{2})", text, 1),
                "hq_full_address": (
                    address if 8 <= len(address) <= 120 and "," in address else None
                ),
            }
        )
    return rows


def directory_listing_ingest(tables):
    markets = {
        "us": "US",
        "united-states": "US",
        "uk": "UK",
        "united-kingdom": "UK",
        "gb": "UK",
    }
    markets |= {"ca": "CA", "canada": "CA", "au": "AU", "australia": "AU"}
    rows = []
    for card in card_websites(tables):
        url = card["page"]["url"]
        if category_slug := first(
            s
            for s in ("digital-marketing", "lead-generation", "sales-outsourcing")
            if s in url
        ):
            rows.append(
                card
                | {
                    "category": category_slug.replace("outsourcing", "consulting"),
                    "hq_country": first(
                        map(markets.get, urlsplit(url).path.lower().split("/"))
                    )
                    or card["country"],
                    "scraped_at": card["page"]["fetched_at"],
                }
            )
    return deduplicate_by(rows, "slug")


stream_listing_ingest = directory_listing_ingest


def directory_profile_enrich(tables):
    pages = {page["url"]: page for page in profile_page_fields(tables)}
    rows = []
    for row in tables.rows("directory_raw"):
        fields = {
            name: row[name] if (row[name] or "").strip() else None
            for name in PROFILE_FIELDS
        }
        outcome = "skipped"
        if (row["source_url"] or "").strip() and not any(fields.values()):
            outcome = "enriched" if row["source_url"] in pages else "no_page"
            fields = {
                name: pages.get(row["source_url"], fields)[name]
                for name in PROFILE_FIELDS
            }
        rows.append(row | fields | {"outcome": outcome})
    return rows


def directory_top_up(tables):
    existing_rows = tables.rows("directory_raw")
    existing_urls = {row["source_url"] for row in existing_rows}
    category_counts = Counter(row["category"] for row in existing_rows)
    segment_counts, rows = Counter(), []
    for row in directory_listing_ingest(tables):
        category = row["category"]
        segment = (row["category"], row["hq_country"])
        if row["hq_country"] and row["source_url"] not in existing_urls:
            segment_counts[segment] += 1
            limit, target = (
                (200, 800) if category == "sales-consulting" else (400, 1600)
            )
            cap = max(0, min(limit, target - category_counts[category]))
            quota_fields = {
                "pick_no": segment_counts[segment],
                "held": category_counts[category],
                "cap": cap,
            }
            rows.append(row | quota_fields | {"taken": segment_counts[segment] <= cap})
    return rows


def _reject_json_constant(constant):
    raise ValueError(constant)


def _landed(tables, *feeds):
    """Yield the deduplicated lines of the given feeds, each with its parse status and parsed JSON object."""
    for row in deduplicate_by(
        [row for row in tables.rows("landed_lines") if row["feed"] in feeds], "ord"
    ):
        try:
            value = json.loads(row["line"] or "", parse_constant=_reject_json_constant)
            status = "ok" if isinstance(value, dict) else "not_object"
        except ValueError:
            status = "corrupt" if (row["line"] or "").strip() else "missing"
        yield row | {"status": status}, value if status == "ok" else {}


def _at(value, path, kind=str):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def landed_feed_ingest(tables):
    paths = {
        "jobs": {
            "company_url": "companyUrl",
            "company_name": "companyName",
            "title": "title",
            "posted_date": "postedDate",
            "url": "url",
        },
        "posts": {
            "target_url": "query.targetUrl",
            "content": "content",
            "posted_date": "postedAt.date",
            "post_url": "linkedinUrl",
            "share_url": "shareLinkedinUrl",
        },
    }
    null_fields = dict.fromkeys(paths["jobs"] | paths["posts"])
    return [
        row
        | null_fields
        | {name: _at(item, path) for name, path in paths[row["feed"]].items()}
        for row, item in _landed(tables, *paths)
    ]


def _parse_employee(search, person):
    def concat_fields(separator, source, *paths):
        return (
            separator.join(
                filter(None, ((_at(source, path) or "").strip() for path in paths))
            )
            or None
        )

    jobs = _at(person, "experiences", list) or []
    company_url = _at(search, "company_linkedin_url")
    company_jobs = [
        job
        for job in jobs
        if company_url is not None and _at(job, "company_linkedin_url") == company_url
    ]
    return {
        "domain": _at(search, "domain"),
        "full_name": concat_fields("", person, "full_name")
        or concat_fields(" ", person, "first_name", "last_name"),
        "title": first(
            concat_fields("", job, "job_title") for job in company_jobs + jobs[:1]
        )
        or concat_fields("", person, "headline"),
        "linkedin_url": concat_fields("", person, "linkedin_url"),
        "location": concat_fields(
            ", ", person, "location.city", "location.country_code"
        ),
    }


def _parse_email_entry(_, person):
    keys = {
        "title": "job_title",
        "linkedin_url": "person_linkedin_url",
        "domain": "org_domain",
    }
    keys |= {
        name: name
        for name in ("first_name", "last_name", "email_address", "email_status")
    }
    return {name: _at(person, key) for name, key in keys.items()}


def landed_answer_ingest(tables):
    rows = []
    null_fields = _parse_employee({}, {}) | _parse_email_entry({}, {})
    for row, response in _landed(tables, "emails", "employees"):
        if row["feed"] == "emails":
            parse, entries = (
                _parse_email_entry,
                (_at(response, "contacts", list) or [])[:1],
            )
        else:
            parse, entries = _parse_employee, _at(response, "results", list) or []
        people = [
            parse(response, entry) | {"person_no": i}
            for i, entry in enumerate(entries, 1)
            if isinstance(entry, dict)
        ]
        if row["status"] == "ok" and ("ERR" in response or not people):
            row["status"], people = (
                "provider_error" if "ERR" in response else "empty"
            ), []
        rows += [row | null_fields | person for person in people or [{"person_no": 0}]]
    return rows


def _extract_text_fields(value, names):
    return (
        {name: _at(value, name) for name in names.split()}
        if isinstance(value, dict)
        else None
    )


def _parse_searched_person(person):
    fields = _extract_text_fields(
        person, "full_name first_name last_name headline linkedin_url job_level"
    )
    jobs = [
        _extract_text_fields(job, "company_linkedin_url job_title")
        for job in _at(person, "experiences", list) or []
    ]
    return fields and fields | {"experiences": jobs}


def landed_rows(tables):
    """Return the lines with status ``ok``, in order, as rows of the four tables they are appended to."""
    feed_rows = [row for row in landed_feed_ingest(tables) if row["status"] == "ok"]
    response_rows = [
        row for row in landed_answer_ingest(tables) if row["status"] == "ok"
    ]
    valid_ords = {row["ord"] for row in response_rows}
    searches = [
        response
        for row, response in _landed(tables, "employees")
        if row["ord"] in valid_ords
    ]
    return {
        "job_postings": [row for row in feed_rows if row["feed"] == "jobs"],
        "profile_posts": [row for row in feed_rows if row["feed"] == "posts"],
        "email_index": [
            row
            | {"person_linkedin_url": row["linkedin_url"], "org_domain": row["domain"]}
            for row in response_rows
            if row["feed"] == "emails"
        ],
        "employee_searches": [
            _extract_text_fields(search, "domain company_name company_linkedin_url")
            | {"results": list(map(_parse_searched_person, search["results"]))}
            for search in searches
        ],
    }


def group_record_versions(rows):
    """Group rows into records by source URL; a row without one forms its own record."""
    records = {}
    for row in rows:
        records.setdefault(
            row["source_url"] if (row["source_url"] or "").strip() else row["ord"], []
        ).append(row)
    return list(records.values())


def diff_masters(old, new):
    """Compare two master tables keyed by domain, yielding one row per domain with its change type."""
    for domain in old.keys() | new.keys():
        null_row = dict.fromkeys(old.get(domain) or new[domain])
        before, after = old.get(domain, null_row), new.get(domain, null_row)
        changed_columns = {name for name in null_row if before[name] != after[name]}
        change_conditions = {
            "added": domain not in old,
            "dropped": domain not in new,
            "replaced": changed_columns & {"source", "ord"},
            "corrected": changed_columns - {"company_no", "company_id"},
            "renumbered": changed_columns,
        }
        change = next(filter(change_conditions.get, change_conditions), "unchanged")
        yield after | {f"old_{name}": value for name, value in before.items()} | {
            "domain": domain,
            "change": change,
        }
