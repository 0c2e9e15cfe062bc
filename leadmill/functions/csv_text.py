"""SQL expressions for parsing records and fields from CSV content stored in a column."""

from __future__ import annotations

from leadmill.functions.sql import literal
from leadmill.functions.text import extract_all, replace_all

BOM = "\ufeff"

# A quote is special only at the start of a field. Possessive quantifiers keep matching linear.
_QUOTED_PATTERN = '"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"


def split_records(content: str) -> str:
    """Split CSV content into records, including the header.

    Lines containing only spaces and tabs are skipped. Quoted fields may span lines.
    """
    text = f"trim(LEADING {literal(BOM)} FROM {content})"
    records = extract_all(text, rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return rf"filter({records}, line -> trim(LEADING ' \t' FROM line) <> '')"


def split_raw_fields(record: str) -> str:
    """Split a record into fields, preserving their quotes."""
    return extract_all(f"concat(',', {record})", f",({_FIELD_PATTERN})", 1)


def unquote_field(field: str) -> str:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes inside them."""
    unescaped = f"""replace(regexp_extract({field}, {literal(_QUOTED_PATTERN)}, 1), '""', '"')"""
    suffix = replace_all(field, f"^{_QUOTED_PATTERN}")
    return f"""if(startswith({field}, '"'), concat({unescaped}, {suffix}), {field})"""
