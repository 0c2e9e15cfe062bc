"""Parse registry companies from captured result grids and CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadmill.frames import (
    add_or_replace_columns,
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    conform_to_schema,
    project,
    sort,
)
from leadmill.functions import csv_text, urls
from leadmill.functions.geo import parse_registry_location
from leadmill.functions.numbers import extract_year
from leadmill.functions.sql import (
    coalesce,
    first_non_null,
    find_first,
    is_in,
    literal,
    struct,
)
from leadmill.functions.text import clean, extract, matches, pieces, replace_all
from leadmill.operators.pages import GRID_CELL, GRID_ROW, inside, is_link, text_of
from leadmill.schemas import SCHEMAS
from leadmill.settings import Sites

# Maps each plain-text column to the ID in its grid cell's "column-id-" CSS class.
GRID_TEXT_CELLS = {
    "location": "location_identifiers",
    "hq_regions": "location_group_identifiers",
    "employee_range": "num_employees_enum",
    "industries": "categories",
    "primary_industry": "primary_category",
    "company_type": "company_type",
    "last_funding_type": "last_funding_type",
    "last_funding_amount": "last_funding_total",
    "last_funding_date": "last_funding_at",
    "founders": "founder_identifiers",
    "num_founders": "num_founders",
    "cb_rank": "rank_org_company",
    "growth_confidence": "growth_insight_confidence",
    "growth_score_tier": "growth_score_tier",
    "operating_status": "operating_status",
}
GRID_DESCRIPTION_CELLS = ("short_description", "description")

# Maps each column to its lowercase export headers. The first one present is used, even if its value is blank.
EXPORT_HEADERS = {
    "company_name": ("organization name",),
    "website": ("website",),
    "linkedin_url": ("linkedin",),
    "facebook_url": ("facebook",),
    "location": ("headquarters location",),
    "hq_regions": ("headquarters regions",),
    "employee_range": ("number of employees",),
    "revenue_range": ("estimated revenue range",),
    "industries": ("industries",),
    "primary_industry": ("primary industry",),
    "description": ("full description", "description"),
    "founded_year": ("founded date",),
    "company_type": ("company type",),
    "last_funding_type": ("last funding type",),
    "last_funding_amount": (
        "last funding amount currency (in usd)",
        "last funding amount",
    ),
    "last_funding_date": ("last funding date",),
    "founders": ("founders",),
    "num_founders": ("number of founders",),
    "cb_rank": ("cb rank", "cb rank (company)"),
    "growth_confidence": ("growth confidence",),
    "growth_score_tier": ("growth score tier",),
    "operating_status": ("operating status",),
}
# Number of records to scan for registry links when no header identifies the URL column.
URL_PROBE_RECORDS = 20

_ORGANIZATION_PATH = "/organization/"


def filter_grid_candidates(captures: DataFrame) -> DataFrame:
    """Filter out captures with no grid row tag in their body, to avoid parsing them."""
    return captures.filter(matches("body", f"(?i)<{GRID_ROW}"))


def find_grids(pages: DataFrame) -> DataFrame:
    """Add a ``grid`` column to parsed pages, holding each cell's column ID, text and links per grid row.

    Locked and empty cells contain only a padlock or dashes, so their value is set to null.
    """
    cell = struct(
        id=extract("c.classes", " column-id-([^ ]*)"),
        value=f"if({matches(text_of('c'), '[A-Za-z0-9]')}, {text_of('c')}, NULL)",
        hrefs=f"filter({inside('c')}, e -> {is_link('e')}).href",
    )
    is_named_cell = f"e.tag = '{GRID_CELL}' AND contains(e.classes, ' column-id-')"
    cells = f"transform(filter({inside('r')}, e -> {is_named_cell}), c -> {cell})"
    rows = f"transform(filter(elements, e -> e.tag = '{GRID_ROW}'), r -> {cells})"
    return add_columns(pages, grid=f"if(status = 'ok', {rows}, NULL)")


def extract_grid_rows(pages: DataFrame, sites: Sites) -> DataFrame:
    """Explode each page's ``grid`` into one row per named company, matching cells by column ID.

    If a column ID repeats, the name, website and founding year come from the last cell, even if it is
    empty. Links come from the last cell that has one, and other values from the first non-empty cell.
    """

    def get_first_text(cell_id: str) -> str:
        return f"get(_values, int(array_position(_ids, '{cell_id}')) - 1)"

    def get_reversed_values(cell_id: str, value_expr: str) -> str:
        return f"reverse(transform(filter(cells, c -> c.id = '{cell_id}'), c -> {value_expr}))"

    def get_last_link(cell_id: str, value_expr: str) -> str:
        return first_non_null(get_reversed_values(cell_id, value_expr))

    def get_last_value(cell_id: str, value_expr: str = "c.value") -> str:
        return f"get({get_reversed_values(cell_id, value_expr)}, 0)"

    organization_href = find_first(
        "c.hrefs", f"href -> contains(href, '{_ORGANIZATION_PATH}')"
    )
    website_url = urls.strip_query(
        find_first("c.hrefs", "href -> startswith(href, 'http')")
    )
    social_url = replace_all(urls.strip_query("get(c.hrefs, 0)"), r"(?:/home)?/*+\z")
    descriptions = (
        f"filter(_filled, c -> {is_in('c.id', GRID_DESCRIPTION_CELLS)}).value"
    )
    keep_longest = "(best, next) -> if(length(next) <= length(best), best, next)"

    rows = project(
        add_pushdown_barrier(pages, "grid"),
        "ord",
        "fetched_at",
        "posexplode(grid) AS (position, cells)",
    )
    rows = add_columns(
        rows,
        _filled="filter(cells, c -> c.value IS NOT NULL)",
        _ids="_filled.id",
        _values="_filled.value",
    )
    rows = project(
        rows,
        "ord",
        "fetched_at",
        row_no="position + 1",
        company_name=get_last_value("identifier"),
        **{name: get_first_text(cell_id) for name, cell_id in GRID_TEXT_CELLS.items()},
        source_url=urls.to_absolute_url(
            get_last_link("identifier", organization_href),
            f"https://www.{sites.registry}",
        ),
        website=get_last_value("website", f"coalesce({website_url}, c.value)"),
        linkedin_url=get_last_link("linkedin", f"nullif({social_url}, '')"),
        facebook_url=get_last_link("facebook", f"nullif({social_url}, '')"),
        description=f"aggregate({descriptions}, string(NULL), {keep_longest})",
        founded_year=extract_year(get_last_value("founded_on")),
    )
    return add_pushdown_barrier(rows, "company_name").filter("company_name IS NOT NULL")


def _to_registry_schema(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse ``location``, set ``scraped_at`` and conform to the schema. ``ord`` and ``row_no`` identify the source row."""
    rows = add_columns(
        rows,
        scraped_at="fetched_at",
        _parts=pieces("location", ","),
        **parse_registry_location("_parts"),
    )
    return conform_to_schema(rows, SCHEMAS["registry_raw"], "row_no", *extra_columns)


def build_grid_records(rows: DataFrame) -> DataFrame:
    """Deduplicate grid rows by ``record_key`` (URL, falling back to name) and conform to the raw registry schema."""
    keyed = add_columns(rows, record_key="coalesce(source_url, company_name)")
    return _to_registry_schema(
        first_per_key(keyed, ["record_key"], ["ord", "row_no"]), "record_key"
    )


def select_export_files(
    captures: DataFrame, file_name: str | None = None, latest_only: bool = False
) -> DataFrame:
    """Return CSV captures, optionally filtered by ``file_name`` or limited to the last in file name order."""
    file_name_expr = "substring_index(regexp_extract(url, '^[^?#]*', 0), '/', -1)"
    files = add_columns(
        captures.filter("content_type = 'text/csv'"), file_name=file_name_expr
    )
    if file_name is not None:
        files = files.filter(f"file_name = {literal(file_name)}")
    return (
        sort(files, ["file_name DESC", "ord DESC"]).limit(1) if latest_only else files
    )


def _resolve_column_positions(url_prefix: str) -> dict[str, str]:
    """Map each column to a SQL expression for its 1-based position in ``_headers``, or null if absent.

    If several headers match, the rightmost is used. The URL column is the leftmost with a matching header,
    falling back to the leftmost that contains a registry link in the first few ``_records``.
    """

    def find_position(array: str, value: str) -> str:
        return f"nullif(int(array_position({array}, {value})), 0)"

    def find_first_position(array: str, predicate: str) -> str:
        return find_position(f"transform({array}, item -> {predicate})", "true")

    is_url_header = "contains(item, 'url') AND (contains(item, 'organization') OR contains(item, 'cb'))"
    link_position = find_first_position(
        csv_text.split_raw_fields("record"), f"contains(item, {literal(url_prefix)})"
    )
    inferred_url_position = f"array_min(transform(slice(_records, 2, {URL_PROBE_RECORDS}), record -> {link_position}))"
    positions = {
        name: coalesce(
            f"size(_headers) + 1 - {find_position('reverse(_headers)', literal(header))}"
            for header in headers
        )
        for name, headers in EXPORT_HEADERS.items()
    }
    return positions | {
        "source_url": coalesce(
            [find_first_position("_headers", is_url_header), inferred_url_position]
        )
    }


def import_exports(files: DataFrame, sites: Sites) -> DataFrame:
    """Parse CSV export files into the raw registry schema, resolving headers once per file."""
    url_prefix = f"{sites.registry}{_ORGANIZATION_PATH}"
    positions = _resolve_column_positions(url_prefix)
    field_value = clean(csv_text.unquote_field("field"))

    files = project(files, "ord", "fetched_at", _records=csv_text.split_records("body"))
    files = add_columns(
        add_pushdown_barrier(files, "_records"),
        _written=f"transform({csv_text.split_raw_fields('get(_records, 0)')}, field -> {csv_text.unquote_field('field')})",
        # Ignore headers that exactly duplicate an earlier one.
        _headers=f"transform(_written, (h, at) -> if(array_position(_written, h) > at, lower({clean('h')}), NULL))",
        _places=f"array({', '.join(positions.values())})",
    )
    records = project(
        files,
        "ord",
        "fetched_at",
        "_places",
        "posexplode(_records) AS (row_no, record)",
    )
    records = add_pushdown_barrier(
        add_columns(
            records.filter("row_no > 0"), _fields=csv_text.split_raw_fields("record")
        ),
        "_fields",
    )
    records = add_columns(
        records,
        _values=f"transform(transform(_places, place -> try_element_at(_fields, place)), field -> {field_value})",
        **{name: f"_values[{index}]" for index, name in enumerate(positions)},
    )
    source_url = urls.to_absolute_url("source_url", f"https://www.{url_prefix}")
    return _to_registry_schema(
        add_or_replace_columns(
            records, founded_year=extract_year("founded_year"), source_url=source_url
        )
    )
