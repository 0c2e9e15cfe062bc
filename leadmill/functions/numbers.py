"""SQL expressions for parsing numbers and numeric ranges from scraped text. Unparseable text yields null."""

from __future__ import annotations

from leadmill.functions.sql import map_lookup
from leadmill.functions.text import extract, extract_all, trim

# Upper headcount bound of an open-ended label such as "1,000+".
OPEN_ENDED_HEADCOUNT = 999_999

# The registry's revenue labels and their bounds in US dollars.
REVENUE_LABELS = {
    "Less than $1M": (0, 1_000_000),
    "$1M to $10M": (1_000_000, 10_000_000),
    "$10M to $50M": (10_000_000, 50_000_000),
    "$50M to $100M": (50_000_000, 100_000_000),
}

YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_DECIMAL_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def extract_year(text: str) -> str:
    """Extract the first 19xx or 20xx anywhere in the text as a string."""
    return extract(text, YEAR_PATTERN, 0)


def to_double(text: str) -> str:
    """Parse a plain decimal number. Thousands separators and special values such as ``NaN`` yield null."""
    return f"try_cast({extract(text, _DECIMAL_PATTERN)} AS DOUBLE)"


def to_int(text: str) -> str:
    """Parse a decimal number and truncate it toward zero, so ``12.0`` becomes 12."""
    return f"try_cast({to_double(text)} AS INT)"


def extract_numbers(label: str) -> str:
    """Extract all digit sequences from a size label after removing thousands separators."""
    return extract_all(f"replace({label}, ',', '')", "[0-9]+")


def parse_headcount_bounds(label: str, numbers: str) -> tuple[str, str]:
    """Return the lower and upper bounds of a size label, given its ``extract_numbers`` result.

    If either bound is null, both are.
    """
    is_open_ended = f"""endswith({trim(f"replace({label}, ',', '')")}, '+')"""
    lower = f"try_cast(get({numbers}, 0) AS INT)"
    parsed_upper = f"try_cast(coalesce(get({numbers}, 1), get({numbers}, 0)) AS INT)"
    upper = f"if({is_open_ended}, {OPEN_ENDED_HEADCOUNT}, {parsed_upper})"
    return f"if({upper} IS NULL, NULL, {lower})", f"if({lower} IS NULL, NULL, {upper})"


def parse_revenue_bounds(label: str) -> tuple[str, str]:
    """Return the lower and upper bounds in US dollars for an exact match in ``REVENUE_LABELS``."""
    lower_bounds = {name: lower for name, (lower, _) in REVENUE_LABELS.items()}
    upper_bounds = {name: upper for name, (_, upper) in REVENUE_LABELS.items()}
    return (
        f"bigint({map_lookup(label, lower_bounds)})",
        f"bigint({map_lookup(label, upper_bounds)})",
    )
