"""Tests for extraction from captured pages and export files. All inputs are hand-written synthetic data."""

from __future__ import annotations

from dataclasses import replace

import pytest

from leadmill.functions.csv_text import BOM
from leadmill.plans import captures
from leadmill.schemas import SCHEMAS
from leadmill.settings import DEFAULTS, Category
from leadmill.sources.warehouse import Warehouse
from tests.support import (
    collect_row_counts,
    append_table_file,
    write_input_folder,
    collect_sorted,
    read_tables,
)

PROFILE_URL_PREFIX = "https://directory.test/profile/"


def card(slug, inner=""):
    return f'<li class="x provider-list-item"><a href="/profile/{slug}">{slug.upper()}</a>{inner}</li>'


def make_grid_cell(column, inner):
    return f'<grid-cell class="wide column-id-{column}">{inner}</grid-cell>'


def pages(folder, *rows, **tables):
    rows = [row if isinstance(row, dict) else {"body": row} for row in rows]
    return write_input_folder(folder / "in", site_captures=rows, **tables)


def test_triage_classifies_captures_and_quarantines_unusable_pages(spark, tmp_path):
    cases = [
        ("<title>JUST  a\nmoment</title>" + card("a"), "interstitial"),
        ("<p>Verify you</p><p>are human</p>" + card("a"), "interstitial"),
        ("x" * 590 + " verify you are human" + card("a"), "ok"),
        ("<script>'verify you are human'</script><GRID-ROW></GRID-ROW>", "ok"),
        (f"<!-- {card('a')} --><link href='/profile/a'>", "empty"),
        (
            {"url": PROFILE_URL_PREFIX + "a", "body": "<title>Only a title</title>"},
            "empty",
        ),
        ({"url": PROFILE_URL_PREFIX + "a", "body": "text"}, "ok"),
        (None, "empty"),
        (f"<iframe>{card('a')}</iframe><template>{card('a')}</template>", "empty"),
    ]
    triaged_df = captures.capture_triage(
        spark, pages(tmp_path, *(page for page, _ in cases)), str(tmp_path)
    )
    assert collect_sorted(triaged_df, "ord", "status") == list(
        enumerate((status for _, status in cases), 1)
    )
    quarantined = dict(
        collect_sorted(
            Warehouse(spark, str(tmp_path)).load("set_aside/captures"), "ord", "body"
        )
    )
    assert list(quarantined) == [1, 2, 5, 6, 8, 9]
    assert quarantined[1] == cases[0][0]


def test_extracts_fields_from_grid_cells(spark, tmp_path):
    cells_html = (
        make_grid_cell(
            "identifier",
            '<a href="/other">*</a><a href="/organization/acme">Acme &amp; Co</a>',
        )
        + make_grid_cell("categories", "🔒")
        + make_grid_cell("categories", "<b>A,</b><b>B</b>")
        + make_grid_cell("categories", "later")
        + make_grid_cell("description", "same")
        + make_grid_cell("short_description", "size")
        + make_grid_cell("description", "no")
        + make_grid_cell("website", '<a href="/inside">acme.test</a>')
        + make_grid_cell("founded_on", "Mar 3, 2019")
        + make_grid_cell(
            "linkedin", '<a href="https://worknet.test/company/acme/home//?x=1"></a>'
        )
    )
    page = f"<grid-row>{make_grid_cell('identifier', '--')}</grid-row><grid-row>{cells_html}</grid-row>"
    columns = "row_no company_name source_url industries description website founded_year linkedin_url facebook_url"
    assert collect_sorted(
        captures.registry_grid_rows(spark, pages(tmp_path, page)), *columns.split()
    ) == [
        (
            2,
            "* Acme & Co",
            "https://www.registry.test/organization/acme",
            "A, B",
            "same",
            "acme.test",
            "2019",
            "https://worknet.test/company/acme",
            None,
        )
    ]


def test_resolves_duplicate_grid_cells(spark, tmp_path):
    def make_link(href, text=""):
        return f'<a href="{href}">{text}</a>'

    cells_html = (
        make_grid_cell("identifier", make_link("/organization/a", "First"))
        + make_grid_cell("identifier", make_link("/organization/b"))
        + make_grid_cell("identifier", "Last")
        + make_grid_cell("website", "a.test")
        + make_grid_cell("website", "--")
        + make_grid_cell("founded_on", "2001")
        + make_grid_cell("founded_on", "2002")
        + make_grid_cell("linkedin", make_link("/one"))
        + make_grid_cell("linkedin", make_link("/two"))
        + make_grid_cell("linkedin", "")
    )
    page = f"<grid-row>{cells_html}</grid-row><grid-row>{cells_html}{make_grid_cell('identifier', '')}</grid-row>"
    grid_df = captures.registry_grid_rows(spark, pages(tmp_path, page))
    assert collect_sorted(
        grid_df, "company_name", "source_url", "website", "founded_year", "linkedin_url"
    ) == [("Last", "https://www.registry.test/organization/b", None, "2002", "/two")]


def test_csv_import_handles_duplicate_headers_and_whitespace_lines(spark, tmp_path):
    body = ' \t\nWebsite,website ,Website\na,b,c\n  \n" "\nd,e,f'
    imported_df = captures.registry_export_import(
        spark, pages(tmp_path, {"content_type": "text/csv", "body": body})
    )
    assert collect_sorted(imported_df, "row_no", "website") == [
        (1, "b"),
        (2, None),
        (3, "e"),
    ]


def test_extracts_and_deduplicates_listing_cards(spark, tmp_path):
    page = "<ul>" + "".join(
        [
            card("a", '<h3 class="provider__title"> </h3>'),
            card(
                "b",
                f'<ul><li>4.8</li></ul> 12 Reviews <div class="provider-description"><div>{"é" * 400}</div></div>',
            ),
            card("b", "repeat"),
            card("", "no slug"),
            card("a", '<b class="provider__title">Named</b> 7 reviewed (3 review)'),
        ]
    )
    cards_df = captures.listing_cards(spark, pages(tmp_path, page))
    assert collect_sorted(
        cards_df, "card_no", "slug", "company_name", "rating", "review_count", "tagline"
    ) == [
        (1, "b", "B", "4.8", "12", "é" * 300),
        (2, "a", "Named", None, "3", None),
    ]


def test_fallback_extracts_listings_without_card_elements(spark, tmp_path):
    filler = "words " * 12

    def make_nested_link(slug, depth):
        return "<i>" * depth + f'<a href="/profile/{slug}">{slug}</a>' + "</i>" * depth

    page = f'<div>{filler} 4.5 9 reviews <a href="/profile/a"></a>{make_nested_link("a", 5)}{make_nested_link("b", 0)}{make_nested_link("c", 6)}</div>'
    cards_df = captures.listing_cards_fallback(spark, pages(tmp_path, page))
    assert collect_sorted(cards_df, "card_no", "slug", "review_count") == [
        (1, "a", "9"),
        (2, "b", "9"),
        (3, "c", None),
    ]


def test_highlights_are_classified_by_pattern(spark, tmp_path):
    items = [
        "Verified",
        "$ 5,000 +",
        "$10",
        "&lt; $25/HR",
        "1,000-9,999",
        "1,000+",
        "A, B, Wales",
        "X, TX",
    ]
    page = card(
        "a",
        "".join(
            f'<div class="provider__highlights-item">{item}</div>' for item in items
        ),
    )
    assert tuple(captures.card_highlights(spark, pages(tmp_path, page)).first())[
        2:
    ] == (
        "< $25/HR",
        "$5,000+",
        "1,000-9,999",
        "A",
        "B",
        "UK",
    )


def test_resolves_websites_by_link_priority(spark, tmp_path):
    def make_website_link(href):
        return f'<a href="{href}">Visit <b>WEBSITE</b></a>'

    folder = pages(
        tmp_path,
        card(
            "a",
            '<a href="/x?provider_website=no.test">ad</a>'
            + make_website_link("/go?u=a.test"),
        )
        + card("b", make_website_link("https://b.test/?from=directory.test"))
        + card("c", make_website_link("https://directory.test/c"))
        + card("d", '<a href="https://r.directory.test/redirect?url=d.test"></a>')
        + card("e", make_website_link("//e.test")),
        {"url": PROFILE_URL_PREFIX + "c", "body": make_website_link("?u=old.test")},
        {
            "url": PROFILE_URL_PREFIX + "c",
            "body": make_website_link("https://direct.test")
            + make_website_link("?u=new.test"),
        },
        {
            "url": PROFILE_URL_PREFIX + "c",
            "body": "<title>Attention required</title>"
            + make_website_link("?u=blocked.test"),
        },
    )
    assert collect_sorted(
        captures.card_websites(spark, folder), "slug", "website", "found_by"
    ) == [
        ("a", "https://a.test", "redirect"),
        ("b", "https://b.test/?from=directory.test", "direct"),
        ("c", "https://new.test", "profile"),
        ("d", "https://d.test", "redirect"),
        ("e", None, None),
    ]


def test_extracts_profile_page_fields(spark, tmp_path):
    bodies = [
        "<script>'box.test/no x.test/DirectoryHQ x.test/a_b-c snapgrove.test/a.b'</script>"
        "Headquarters <p>, 1 Road, Leeds ,</p> 10-49 Founded 1850 Founded <b>2014</b>",
        "Headquarters No comma here Languages",
        "Headquarters 1 Road, Leeds and nothing after",
    ]
    folder = pages(
        tmp_path, *({"url": PROFILE_URL_PREFIX + "a", "body": body} for body in bodies)
    )
    columns = ("ord", "twitter_url", "instagram_url", "founded_year", "hq_full_address")
    assert collect_sorted(captures.profile_page_fields(spark, folder), *columns) == [
        (
            1,
            "https://www.x.test/a_b",
            "https://www.snapgrove.test/a.b",
            "2014",
            "1 Road, Leeds",
        ),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("options", "files"),
    [({}, [1, 2]), ({"latest_only": True}, [1]), ({"file_name": "b.csv"}, [2])],
)
def test_imports_selected_export_files(spark, tmp_path, options, files):
    url_prefix = "https://www.registry.test/organization/"
    bodies = {
        "c.csv": f'{BOM}" Organization NAME",Description,Full Description,CB URL\r\n\r\n"A, ""B""\nC",short,,a\r\n',
        "b.csv": f"Link,organization name,Description,Extra\n{url_prefix}b,B, kept \n",
        "a.csv": None,
    }
    rows = [
        {"url": f"x.test/{name}", "content_type": "text/csv", "body": body}
        for name, body in bodies.items()
    ]
    imported_df = captures.registry_export_import(
        spark, pages(tmp_path, *rows), str(tmp_path), **options
    )
    expected = {
        1: (1, 1, 'A, "B"\nC', None, url_prefix + "a"),
        2: (2, 1, "B", "kept", url_prefix + "b"),
    }
    columns = ("ord", "row_no", "company_name", "description", "source_url")
    assert collect_sorted(imported_df, *columns) == [
        expected[file_ord] for file_ord in files
    ]
    stored_df = Warehouse(spark, str(tmp_path)).load("registry_from_exports")
    assert stored_df.columns == [*SCHEMAS["registry_raw"].names, "row_no"]


def test_incremental_grid_ingest_matches_full_load(spark, tiny, tmp_path):
    capture_rows = sorted(
        read_tables(tiny)["site_captures"], key=lambda row: row["ord"]
    )
    folder = pages(tmp_path, *capture_rows[:15])
    output = str(tmp_path / "out")
    captures.registry_grid_ingest(spark, folder, output)
    append_table_file(tmp_path / "in", "site_captures", capture_rows[15:])
    append_table_file(
        tmp_path / "in",
        "site_captures",
        [row | {"ord": row["ord"] + 10**9} for row in capture_rows],
    )
    assert collect_row_counts(
        captures.registry_grid_ingest(spark, folder, output)
    ) == collect_row_counts(captures.registry_grid_ingest(spark, tiny))


def test_listing_ingest_preserves_and_reports_existing_agencies(spark, tmp_path):
    folder = pages(
        tmp_path,
        {"url": "https://directory.test/lead-generation/UK", "body": card("a")},
        None,
    )
    captures.directory_listing_ingest(spark, folder, str(tmp_path))
    new_capture = {
        "ord": 3,
        "url": "https://directory.test/sales-outsourcing?from=/us/",
        "body": card("a") + card("b"),
    }
    append_table_file(tmp_path / "in", "site_captures", [new_capture])
    agencies_df = captures.directory_listing_ingest(spark, folder, str(tmp_path))
    assert collect_sorted(agencies_df, "ord", "company_name") == [(1, "A"), (3, "B")]
    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_sorted(warehouse.load("reports/agencies_by_segment"), "*") == [
        ("lead-generation", "UK", 1),
        ("sales-consulting", None, 1),
    ]
    assert warehouse.load("set_aside/captures").count() == 1


def test_enrichment_retries_only_pending_rows_unless_forced(spark, tmp_path):
    agencies = [
        {"source_url": PROFILE_URL_PREFIX + "a"},
        {"source_url": PROFILE_URL_PREFIX + "b", "twitter_url": " "},
    ]
    folder = pages(
        tmp_path,
        {"url": PROFILE_URL_PREFIX + "a", "body": "Founded 2001"},
        directory_raw=agencies,
    )

    def enrich(**options):
        enriched_df = captures.directory_profile_enrich(
            spark, folder, str(tmp_path), **options
        )
        return collect_sorted(enriched_df, "ord", "outcome", "founded_year")

    assert enrich() == [(1, "enriched", "2001"), (2, "no_page", None)]
    new_captures = [
        {"ord": ordinal, "url": PROFILE_URL_PREFIX + slug, "body": "Founded 2002"}
        for ordinal, slug in ((2, "a"), (3, "b"))
    ]
    append_table_file(tmp_path / "in", "site_captures", new_captures)
    assert enrich() == [(1, "skipped", "2001"), (2, "enriched", "2002")]
    assert enrich(force=True) == [(1, "enriched", "2002"), (2, "enriched", "2002")]


def test_quota_remainder_is_allocated_to_first_countries(spark, tmp_path):
    agencies = [
        {
            "source_url": f"{PROFILE_URL_PREFIX}{i}",
            "category": "ads",
            "hq_country": ["AU", "US", "UK", "CA"][i % 4],
        }
        for i in range(80)
    ]
    agencies.append(
        {
            "source_url": PROFILE_URL_PREFIX + "x",
            "category": "other",
            "hq_country": "US",
        }
    )
    settings = replace(
        DEFAULTS, categories=(Category("ads", "ads", "Ad Agency", 50, 20),)
    )
    sample_df = captures.directory_quota_sample(
        spark, write_input_folder(tmp_path, directory_raw=agencies), settings
    )
    assert collect_row_counts(sample_df.select("category", "country", "quota")) == {
        ("ads", "AU", 13): 13,
        ("ads", "US", 13): 13,
        ("ads", "UK", 12): 12,
        ("ads", "CA", 12): 12,
        ("other", "US", 25): 1,
    }


def test_top_up_appends_new_agencies_up_to_category_target(spark, tmp_path):
    page = {"url": "https://directory.test/ads/us", "body": "".join(map(card, "abcd"))}
    folder = pages(
        tmp_path,
        page,
        directory_raw=[
            {"ord": 40, "source_url": PROFILE_URL_PREFIX + "b", "category": "ads"}
        ],
    )
    settings = replace(
        DEFAULTS, categories=(Category("ads", "ads", "Ad Agency", 3, 20),)
    )
    decisions_df = captures.directory_top_up(spark, folder, str(tmp_path), settings)
    assert collect_sorted(decisions_df, "pick_no", "cap", "taken") == [
        (1, 2, True),
        (2, 2, True),
        (3, 2, False),
    ]
    stored_df = Warehouse(spark, str(tmp_path)).load("directory_topped_up")
    assert collect_sorted(stored_df, "ord", "source_url") == [
        (40, PROFILE_URL_PREFIX + "b"),
        (41, PROFILE_URL_PREFIX + "a"),
        (42, PROFILE_URL_PREFIX + "c"),
    ]
