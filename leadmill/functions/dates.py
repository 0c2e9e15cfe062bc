"""SQL expressions for parsing dates and month counts from mixed-format text. Unparseable text yields null."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from leadmill.functions.sql import case_when, literal, map_lookup
from leadmill.functions.text import extract, matches, replace_all

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Each date format maps to a regex that the text must match before it is parsed. Matching first
# means one parse attempt per row, rather than one failed parse per format.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_PATTERNS_BY_FORMAT = {
    "MMM d, yyyy": f"[A-Za-z]{{3}} [0-9]{{1,2}}, {_YEAR_PATTERN}",
    "MMMM d, yyyy": f"[A-Za-z]{{4,9}} [0-9]{{1,2}}, {_YEAR_PATTERN}",
    "yyyy-M-d": f"{_YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}}",
    "MMM yyyy": f"[A-Za-z]{{3}} {_YEAR_PATTERN}",
    "MMMM yyyy": f"[A-Za-z]{{4,9}} {_YEAR_PATTERN}",
    "yyyy": _YEAR_PATTERN,
}
FUNDING_DATE_FORMATS = ("MMM d, yyyy", "MMMM d, yyyy", "yyyy-M-d", "MMM yyyy", "yyyy")
ROLE_START_FORMATS = ("MMM yyyy", "MMMM yyyy", "yyyy")


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space."""
    collapsed = replace_all(text, r"(?U)\s+", " ")
    return f"trim({collapsed})"


def parse_date(text: str, formats: Iterable[str]) -> str:
    """Parse text that fully matches one of the date formats. A missing month or day defaults to 1."""
    return case_when(
        (
            matches(text, rf"^{_PATTERNS_BY_FORMAT[date_format]}\z"),
            f"try_to_date({text}, {literal(date_format)})",
        )
        for date_format in formats
    )


def parse_iso_date(text: str) -> str:
    """Parse a valid yyyy-mm-dd date from the start of the text."""
    return f"try_cast({extract(text, f'^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}', 0)} AS DATE)"


def months_since(year: str, month: str, as_of: date) -> str:
    """Count calendar months from an integer year and month to the as-of date, ignoring days."""
    return f"try_cast(({as_of.year}L - {year}) * 12 + {as_of.month} - {month} AS INT)"


def parse_month_name(text: str) -> str:
    """Return the month number for text that starts with a three-letter English month abbreviation."""
    return map_lookup(
        f"lower(left({text}, 3))",
        {name: number for number, name in enumerate(MONTH_NAMES, 1)},
    )


def has_duration(text: str) -> str:
    """Check whether the text contains a duration in years or months, such as ``1 yr 2 mos``."""
    return matches(text, r"(?U)[0-9]\s*+(?:yr|mo)")


def parse_duration_months(text: str) -> str:
    """Parse a duration into total months. The text must satisfy ``has_duration``."""

    def extract_amount(unit: str) -> str:
        digits = extract(text, rf"(?U)(?<![0-9])([0-9]++)\s*+{unit}")
        return f"try_cast(coalesce({digits}, '0') AS INT)"

    return f"try_cast({extract_amount('yr')} * 12L + {extract_amount('mo')} AS INT)"
