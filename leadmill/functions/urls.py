"""SQL expression builders that extract hosts, join keys and redirect targets from possibly malformed URLs."""

from __future__ import annotations

import re

from leadmill.functions.sql import find_first, literal
from leadmill.functions.text import extract, replace_all, trim

# Suffixes stripped from company slugs because they do not distinguish one company from another.
CORPORATE_SUFFIXES = (
    "inc",
    "llc",
    "ltd",
    "limited",
    "co",
    "corp",
    "company",
    "group",
    "hq",
    "the",
)

# Query parameters that hold a tracking link's destination, most reliable first.
REDIRECT_PARAMETERS = ("u", "url", "provider_website")

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*+:"
_HOST_PATTERN = "(?:[^/?#]*@)?+([^/?#:]*+)"


def extract_host(address: str) -> str:
    """Extract the lowercase host from a URL, bare hostname or email address."""
    pattern = literal(f"^(?:(?:{_SCHEME_PATTERN})?//)?+{_HOST_PATTERN}")
    return (
        f"lower(trim(TRAILING '.' FROM regexp_extract({trim(address)}, {pattern}, 1)))"
    )


def path(url: str) -> str:
    """Extract the path component of a URL."""
    return extract(url, f"^(?:(?:{_SCHEME_PATTERN})?//)?+[^/?#]*+([^?#]*+)")


def strip_query(url: str) -> str:
    """Remove the first question mark and everything after it from a URL."""
    return f"substring_index({url}, '?', 1)"


def to_absolute_url(url: str, prefix: str) -> str:
    """Prepend ``prefix`` unless the URL already starts with ``http``."""
    return f"concat(if(startswith({url}, 'http'), '', {literal(prefix)}), {url})"


def company_key(url: str) -> str:
    """Derive a join key from a company page URL: the lowercase alphanumeric slug without corporate suffixes."""
    slug = replace_all(
        f"lower(regexp_extract({url}, '/company/([^/?#]+)', 1))", "[^a-z0-9]+"
    )
    # Reversing the slug lets one anchored match strip any number of suffixes without backtracking.
    reversed_suffixes = "|".join(suffix[::-1] for suffix in CORPORATE_SUFFIXES)
    return f"reverse({extract(f'reverse({slug})', f'^(?:{reversed_suffixes})*+(.*)')})"


def person_key(url: str) -> str:
    """Derive a join key from a personal profile URL: the lowercase slug."""
    return f"lower({extract(url, '/in/([^/?#]+)')})"


def is_external_url(url: str, internal_host: str) -> str:
    """Check whether the URL is absolute and its host does not contain ``internal_host``."""
    url_host = extract(url, f"^{_SCHEME_PATTERN}//{_HOST_PATTERN}")
    return f"coalesce(NOT contains(lower({url_host}), {literal(internal_host)}), false)"


def _url_decode(text: str) -> str:
    """Decode percent escapes and plus signs, preserving percent signs that do not start a valid escape."""
    return f"try_url_decode({replace_all(text, '%(?![0-9A-Fa-f]{2})', '%25')})"


def extract_redirect_target(href: str, internal_host: str) -> str:
    """Extract the first external destination from a tracking link, where it may be URL-encoded up to twice."""
    query = f"regexp_extract({href}, '^[^?#]*+[?]([^#]*+)', 1)"
    param_values = ", ".join(
        extract(query, f"(?:^|&){re.escape(name)}=([^&]+)")
        for name in REDIRECT_PARAMETERS
    )
    decoded = trim(_url_decode(f"replace({_url_decode('encoded')}, '+', '%2B')"))
    targets = f"transform(array({param_values}), encoded -> {decoded})"
    urls = f"transform({targets}, target -> {to_absolute_url('target', 'https://')})"
    return find_first(
        urls, f"destination -> {is_external_url('destination', internal_host)}"
    )
