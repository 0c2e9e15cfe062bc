"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements favour clarity over performance, and the tests compare each job's output with its
statement. A file may select from another file by name. ``{{macro argument}}`` expands one of the
macros below, and ``{{file}}`` inlines a whole statement so that it can run on substituted tables.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NON_WORD = r"[^\p{L}0-9_]"

# @ARG is the placeholder for a macro's argument.
_MACROS = {
    "space": _SPACE,
    "non_word": _NON_WORD,
    "word": f"(^|{_NON_WORD})(@ARG)($|{_NON_WORD})",
    "trim": f"regexp_replace(@ARG, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "clean": "nullif({{trim @ARG}}, '')",
    "filled": "({{clean @ARG}} IS NOT NULL)",
    "stored": "(CASE WHEN {{filled @ARG}} THEN @ARG END)",
    "day": r"try_cast(regexp_extract(@ARG, '^\d{4}-\d\d-\d\d') AS DATE)",
    "json_string": "(CASE WHEN json_type(@ARG) = 'VARCHAR' THEN (@ARG) ->> '$' END)",
    "person_key": "nullif(lower(regexp_extract(@ARG, '/in/([^/?#]+)', 1)), '')",
    "company_key": """nullif(regexp_replace(
        regexp_replace(lower(regexp_extract(@ARG, '/company/([^/?#]+)', 1)), '[^a-z0-9]', '', 'g'),
        '(inc|llc|ltd|limited|co|corp|company|group|hq|the)+$', ''), '')""",
    "root_domain": """(
        SELECT CASE WHEN labels[-depth - 1] <> '' THEN array_to_string(labels[-depth - 1:], '.') END
        FROM (
            SELECT any_value(labels) AS labels,
                coalesce(max(len(parts)) FILTER (is_exception) - 1, max(len(parts))) AS depth
            FROM (
                SELECT string_split(lower(rtrim(split_part(split_part(regexp_extract(
                    regexp_replace({{trim @ARG}}, '^([A-Za-z][A-Za-z0-9+.-]*:)?//', ''),
                    '^[^/?#]*'), '@', -1), ':', 1), '.')), '.') AS labels
            ), (
                SELECT suffix_rule LIKE '!%' AS is_exception,
                    string_split(ltrim(suffix_rule, '!'), '.') AS parts
                FROM suffix_rules WHERE section = 'icann'
            )
            WHERE len(labels) >= len(parts) AND parts[-1] IN ('*', labels[-1])
                AND parts[1] IN ('*', labels[-len(parts)])
                AND list_bool_and(list_transform(
                    parts, lambda part, place: part IN ('*', labels[place - len(parts) - 1])))))""",
    "discovery_rank": """(CASE
        WHEN regexp_matches(lower(@ARG),
            'vp sales|vp of sales|head of sales|sales director|director of sales|chief revenue|cro') THEN 1
        WHEN regexp_matches(lower(@ARG), 'growth|revops|revenue operations|revenue ops') THEN 2
        WHEN regexp_matches(lower(@ARG), 'founder|ceo|chief executive|owner') THEN 3
        ELSE 4 END)""",
    "qualify_rank": """(CASE
        WHEN {{discovery_rank @ARG}} = 1
            OR regexp_matches(lower(@ARG), 'chief sales|head of revenue|vp revenue|vp of revenue') THEN 1
        WHEN regexp_matches(lower(@ARG), 'revops|revenue operations|sales manager|business development|'
            || 'account executive|sdr|bdr|sales development|head of growth|vp growth|vp of growth') THEN 2
        WHEN regexp_matches(lower(@ARG), 'founder|ceo|chief executive|owner|president') THEN 3
        ELSE 4 END)""",
    "leader_title": """regexp_matches(lower(@ARG),
        'head of sales|head of growth|head of revenue|head of business development|chief revenue|'
        || 'chief commercial|{{word cro}}|vp.*sales|vice president.*sales|director.*sales|vp.*growth')""",
    "rescaled": """round_even(70 + (@ARG - min(@ARG) OVER ())
        / greatest(max(@ARG) OVER () - min(@ARG) OVER (), 1) * 30, 0)::INT""",
    "heat_tier": """(CASE WHEN @ARG >= 90 THEN 'Tier 1 (Hot)' WHEN @ARG >= 80 THEN 'Tier 2 (Warm)'
        ELSE 'Tier 3 (Qualified)' END)""",
    "letter_tier": """(CASE WHEN @ARG <= 76 THEN 'C' WHEN @ARG <= 82 THEN 'B'
        WHEN @ARG <= 90 THEN 'A' ELSE 'A+' END)""",
}


@cache
def _files() -> dict[str, str]:
    folders = (files(__name__), files("leadmill.streaming") / "sql")
    sql_files = (
        entry
        for folder in folders
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_files())


def _expand_macros(text: str) -> str:
    def expand_match(match: re.Match[str]) -> str:
        name, argument = match[1], match[2] or ""
        return (
            _expand_macros(_MACROS[name].replace("@ARG", argument))
            if name in _MACROS
            else build_statement(name)
        )

    return re.sub(r"\{\{(\w+)(?: (.*?))?\}\}", expand_match, text)


def _resolve_dependencies(name: str) -> list[str]:
    """Return the files that a file selects from, directly or transitively, in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _files()[name])
        if table in _files()
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in [*_resolve_dependencies(table), table]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over views named after the input tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_expand_macros(_files()[dep])})"
        for dep in _resolve_dependencies(name)
    )
    body = _expand_macros(_files()[name])
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body
