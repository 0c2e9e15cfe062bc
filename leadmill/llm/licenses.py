"""Detect licence texts and notices using the Dice coefficient of word bigrams, in native Spark SQL.

Dice is ``2 * shared / (a + b)`` for sets of sizes a and b. Since the intersection is no larger than the smaller
set, reaching a threshold t requires ``b * t / (2 - t) <= a <= b * (2 - t) / t``. This bound prunes templates
at two stages: when the whole text shares too few bigrams with them, and when a segment has the wrong size.
It also prunes every sliding window that contains too few of a template's bigrams.

A *match* pairs a template with the bigrams of a text from ``start`` up to ``stop``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import project
from leadmill.functions.sql import literal, literal_list, struct
from leadmill.llm.expressions import let, hash_pairs
from leadmill.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    COMMON_LICENSES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from leadmill.llm.rows import PassthroughTable

_WORD_PATTERN = literal(r"[\p{L}\p{N}]+")
# Separator patterns for each boundary type. A line without words, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK, _LINE_BREAK, _SENTENCE_BREAK = map(
    literal, (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s|\n")
)
# Spelling variants mapped to their canonical form.
_SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "https": "http",
    "non-commercial": "noncommercial",
    "share alike": "sharealike",
    "no derivative works": "noderivs",
}
_VERSION_SUFFIX_PATTERN = literal("-[0-9.]+(-Clause)?$")
# "All rights reserved" within this many words of a licence is treated as part of that licence's copyright line.
_MAX_RESERVATION_DISTANCE = 50
_PROFILES_SCHEMA = (
    "array<struct<license: string, strictness: int, least: int, most: int, span: int, "
    "bigrams: array<bigint>, needs: array<string>>>"
)


def _normalise_text(text_expr: str) -> str:
    text_expr = f"lower({text_expr})"
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text_expr = f"replace({text_expr}, '{variant}', '{canonical}')"
    return text_expr


def _get_required_terms(license_id: str, words: list[str]) -> list[str]:
    """Return the space-padded parts of a licence identifier, such as its version, that appear in the template."""
    padded_text = f" {' '.join(words)} "
    id_parts = license_id.lower().replace(".", " ").split("-")
    variants = ((f" {part} ", f" {part.removesuffix(' 0')} ") for part in id_parts)
    return [
        full if full in padded_text else short
        for full, short in variants
        if short in padded_text
    ]


def _build_profile(
    template: LicenseTemplate, words: list[str], bigram_hashes: list[int], percent: int
) -> dict:
    """Build a template's matching profile. Bigrams are sorted longest first, since long ones are rare."""
    lengths = {
        bigram: len(left + right)
        for bigram, (left, right) in zip(bigram_hashes, pairwise(words), strict=True)
    }
    return {
        "license": template.license,
        "strictness": LICENSE_CATEGORIES.index(template.terms),
        "least": -(-len(lengths) * percent // (200 - percent)),
        "most": len(lengths) * (200 - percent) // percent,
        "span": len(bigram_hashes),
        "bigrams": sorted(lengths, key=lengths.get, reverse=True),
        "needs": _get_required_terms(template.license, words),
    }


def _build_profiles(
    spark: SparkSession, templates: Sequence[LicenseTemplate], percent: int
) -> tuple[list[dict], int]:
    """Return the template profiles and the maximum paragraph count, using the same tokenisation as the documents."""
    texts_expr = f"from_json({literal(json.dumps([template.text for template in templates]))}, 'array<string>')"
    tokenised_df = project(
        spark.sql(f"SELECT posexplode({texts_expr}) AS (place, text)"),
        "place",
        words=f"regexp_extract_all({_normalise_text('text')}, {_WORD_PATTERN}, 0)",
        paragraphs=f"size(split(text, {_PARAGRAPH_BREAK}))",
    )
    rows = project(tokenised_df, "*", pairs=hash_pairs("words")).collect()
    profiles = [
        _build_profile(templates[row.place], row.words, row.pairs, percent)
        for row in rows
        if row.pairs
    ]
    return profiles, max((row.paragraphs for row in rows), default=1)


def _match_template(start: str, stop: str) -> str:
    """Build SQL that scores template ``t`` against ``own``, the distinct bigrams of a range.

    ``evidence`` is the size of the intersection minus that of the symmetric difference. Unlike Dice, it ranks a
    near match of a long template above an exact match of a fragment of it.
    """
    score = struct(
        percent="200 * shared / (size(own) + size(t.bigrams))",
        size="size(t.bigrams)",
        strictness="t.strictness",
        license="t.license",
    )
    rank = struct(evidence="3 * shared - size(own) - size(t.bigrams)", score=score)
    intersection_size = "size(array_intersect(own, t.bigrams))"
    return let(
        struct(start=start, stop=stop, rank=rank, needs="t.needs"),
        shared=intersection_size,
    )


def _match_segments(max_paragraphs: int) -> str:
    """Build SQL that matches size-compatible templates against the whole text, paragraph runs, lines and sentences."""

    def split_ranges(break_pattern: str, max_run: int = 1) -> str:
        ranges = ", ".join(
            struct(start="cut", stop=f"get(cuts, nth + {count}) - 1")
            for count in range(1, max_run + 1)
        )
        boundaries = f"filter(sequence(0, size(words)), at -> at % size(words) = 0 OR gaps[at] RLIKE {break_pattern})"
        return let(
            f"flatten(transform(cuts, (cut, nth) -> array({ranges})))", cuts=boundaries
        )

    full_range = f"array({struct(start='0', stop='size(pairs)')})"
    all_ranges = ", ".join(
        [
            full_range,
            split_ranges(_PARAGRAPH_BREAK, max_paragraphs),
            split_ranges(_LINE_BREAK),
            split_ranges(_SENTENCE_BREAK),
        ]
    )
    segments = let(
        f"filter(array_distinct(concat({all_ranges})), p -> p.start < p.stop)",
        gaps=f"split(body, {_WORD_PATTERN})",
    )
    eligible_templates = (
        "filter(candidates, t -> size(own) >= t.least AND size(own) <= t.most)"
    )
    matches = let(
        f"transform({eligible_templates}, t -> {_match_template('part.start', 'part.stop')})",
        own="array_distinct(slice(pairs, part.start + 1, part.stop - part.start))",
    )
    return f"flatten(transform({segments}, part -> {matches}))"


def _match_windows() -> str:
    """Build SQL that matches each template against sliding windows of its own length, ignoring segment boundaries.

    Each window is anchored at its first shared bigram and must contain at least ``t.least`` shared bigrams.
    """
    window_match = let(
        _match_template("start", "start + t.span"),
        own="array_distinct(slice(pairs, start + 1, t.span))",
    )
    anchor_matches = let(
        f"if(earliest <= latest, transform(sequence(earliest, latest), start -> {window_match}), array())",
        needed="coalesce(get(anchors, nth + t.least - 1), size(pairs))",
        earliest="greatest(needed - t.span + 1, get(anchors, nth - 1) + 1, 0)",
        latest="least(anchor, size(pairs) - t.span)",
    )
    template_matches = let(
        f"flatten(transform(anchors, (anchor, nth) -> {anchor_matches}))",
        anchors="filter(places, place -> array_contains(t.bigrams, pairs[place]))",
    )
    return let(
        f"flatten(transform(candidates, t -> {template_matches}))",
        places="filter(sequence(0, size(pairs) - 1), place -> array_contains(seen, pairs[place]))",
    )


def _suppress_overlapping_matches(matches: str, percent: int) -> str:
    """Build SQL that keeps the valid matches, dropping any that a higher-ranked match covers by more than half.

    Related licences differ in only a few words, so one notice also scores well against the others' templates.
    When sorted by text position, overlapping matches are at most ``reach`` indices apart.
    """
    matched_text = "concat(' ', array_join(slice(words, m.start + 1, m.stop - m.start + 1), ' '), ' ')"
    is_valid = f"m.rank.score.percent >= {percent} AND forall(m.needs, need -> contains({matched_text}, need))"
    has_no_overlap_at_offset = "far -> size(filter(close, (m, nth) -> get(close, nth + far).start < m.stop)) = 0"
    overlap = "least(rival.stop, m.stop) - greatest(rival.start, m.start)"
    is_suppressed = f"2 * ({overlap}) > m.stop - m.start AND rival.rank > m.rank"
    neighbours = "slice(close, greatest(nth - reach, 0) + 1, 2 * reach + 1)"
    return let(
        f"filter(close, (m, nth) -> NOT exists({neighbours}, rival -> {is_suppressed}))",
        close=f"sort_array(filter({matches}, m -> {is_valid}))",
        reach=f"array_min(filter(array(4, 32, 256, 2048, size(close)), {has_no_overlap_at_offset}))",
    )


def _resolve_license_scores(matches: str) -> str:
    """Build SQL that extracts the match scores, excluding redundant matches.

    Drops "All rights reserved" near a licence, and unversioned licence names when a versioned one also matched.
    """
    is_near = f"other.start - m.stop <= {_MAX_RESERVATION_DISTANCE} AND m.start - other.stop <= {_MAX_RESERVATION_DISTANCE}"
    is_copyright_line = f"m.rank.score.license = {literal(ALL_RIGHTS_RESERVED)} AND exists(grants, other -> {is_near})"
    return let(
        f"filter(standing, m -> NOT ({is_copyright_line} OR array_contains(families, m.rank.score.license))).rank.score",
        standing=matches,
        grants=f"filter(standing, m -> m.rank.score.license <> {literal(ALL_RIGHTS_RESERVED)})",
        versioned=f"filter(array_distinct(grants.rank.score.license), name -> name RLIKE {_VERSION_SUFFIX_PATTERN})",
        families=f"transform(versioned, name -> regexp_replace(name, {_VERSION_SUFFIX_PATTERN}, ''))",
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    percent: int = 80,
) -> DataFrame:
    """Detect the licences in each ``text``, without a shuffle.

    Case, punctuation and comment markers are ignored. A template matches the whole text, a run of paragraphs, a
    line, a sentence or a sliding window of its own length if the Dice score reaches ``percent`` and the range
    contains every part of the identifier that appears in the template. A version is therefore reported only if the
    text states it. Among overlapping matches, the one that explains the most text is kept, and "All rights reserved"
    near a licence counts as part of it. Templates are embedded in the query plan, at a cost independent of corpus size.

    Adds ``license`` and ``dice`` for the best remaining match, all ``licenses`` found, and the strictest of
    their ``terms``. Ties are broken by the longer template, then the stricter terms, then the later identifier.

    If nothing matches, as for null or empty text, ``licenses`` is empty and the other results are null. Texts are
    never truncated, and templates with fewer than two words match nothing. Rows are scanned independently, so
    ids and duplicate rows have no effect. Empty input returns no rows. Other columns are preserved unless their
    names collide with a result column.
    """
    profiles, max_paragraphs = _build_profiles(
        documents.sparkSession, templates, percent
    )
    all_bigrams = sorted(
        {bigram for profile in profiles for bigram in profile["bigrams"]}
    )
    # Prefix filter: a text with none of these bigrams cannot reach the threshold for any template.
    prefix_bigrams = sorted(
        {
            bigram
            for t in profiles
            for bigram in t["bigrams"][: len(t["bigrams"]) - t["least"] + 1]
        }
    )
    is_candidate = "t -> size(seen) >= t.least AND size(array_intersect(seen, t.bigrams)) >= t.least"
    candidates = f"filter(from_json({literal(json.dumps(profiles))}, '{_PROFILES_SCHEMA}'), {is_candidate})"
    best_matches = _suppress_overlapping_matches(
        f"concat({_match_windows()}, {_match_segments(max_paragraphs)})", percent
    )
    matches = let(
        f"if(size(candidates) > 0, {_resolve_license_scores(best_matches)}, array())",
        body=_normalise_text("coalesce(text, '')"),
        words=f"regexp_extract_all(body, {_WORD_PATTERN}, 0)",
        pairs=hash_pairs("words"),
        seen=f"array_intersect(from_json('{all_bigrams}', 'array<bigint>'), pairs)",
        candidates=f"if(arrays_overlap(from_json('{prefix_bigrams}', 'array<bigint>'), seen), {candidates}, array())",
    )
    table = PassthroughTable(documents, "text")
    return table.result(
        project(table.rows, "*", matches=f"explode(array({matches}))"),
        license="array_max(matches).license",
        dice="array_max(matches).percent / 100",
        licenses="sort_array(array_distinct(matches.license))",
        terms=f"get(array({literal_list(LICENSE_CATEGORIES)}), array_max(matches.strictness))",
    )
