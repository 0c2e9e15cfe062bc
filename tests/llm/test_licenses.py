"""Test license scanning on synthetic files and against brute-force Dice scoring of all templates without pruning."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from textwrap import fill

import pytest

from leadmill.llm.license_templates import (
    COMMON_LICENSES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from leadmill.llm.licenses import scan_licenses
from leadmill.llm.queries import license_scan
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    collect_checked_results,
    sample_rows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
RESULT_COLUMNS = ["license", "dice", "licenses", "terms"]


@cache
def words_of(text):
    text = (
        text.lower()
        .replace("licenc", "licens")
        .replace("https", "http")
        .replace("no derivative works", "noderivs")
    )
    return re.findall(
        r"[^\W_]+",
        text.replace("non-commercial", "noncommercial").replace(
            "share alike", "sharealike"
        ),
    )


def contains_phrase(words, phrase):
    return f" {' '.join(words_of(phrase))} " in f" {' '.join(words)} "


def part_ranges(text):
    ranges = {(0, len(words_of(text)))}
    for separator, max_segments in ((r"\n[\W_]*\n", 4), (r"\n", 1), (r"[.!?]\s|\n", 1)):
        boundaries = sorted(
            {
                0,
                *accumulate(
                    len(words_of(segment)) for segment in re.split(separator, text)
                ),
            }
        )
        ranges.update(
            pair
            for n_segments in range(1, max_segments + 1)
            for pair in zip(boundaries, boundaries[n_segments:])
        )
    return ranges


def find_close_matches(text, templates, percent):
    """Yield the bigram positions and rank of each segment or sliding window that meets the Dice threshold for a template."""
    words = words_of(text)
    segment_ranges = part_ranges(text)
    text_bigrams = set(pairwise(words))
    for name, terms, template_text in templates:
        template_words = words_of(template_text)
        template_bigrams = set(pairwise(template_words))
        if len(template_bigrams & text_bigrams) < 2:
            continue
        keywords = [
            keyword
            for part in name.split("-")
            for keyword in (part, part.removesuffix(".0"))
            if contains_phrase(template_words, keyword)
        ]
        for start, stop in segment_ranges | {
            (i, i + len(template_words))
            for i in range(len(words) - len(template_words) + 1)
        }:
            span_bigrams = set(pairwise(words[start:stop]))
            dice = (
                200
                * len(span_bigrams & template_bigrams)
                / (len(span_bigrams) + len(template_bigrams))
            )
            if dice >= percent and all(
                contains_phrase(words[start:stop], keyword) for keyword in keywords
            ):
                net_overlap = len(span_bigrams & template_bigrams) - len(
                    span_bigrams ^ template_bigrams
                )
                yield set(range(start, stop - 1)), (
                    net_overlap,
                    dice,
                    len(template_bigrams),
                    LICENSE_CATEGORIES.index(terms),
                    name,
                )


def reference_scan(text, templates=COMMON_LICENSES, percent=80):
    """Return the expected ``RESULT_COLUMNS`` values for a text."""
    matches = list(find_close_matches(text, templates, percent))
    unsuppressed_matches = [
        (positions, rank[1:])
        for positions, rank in matches
        if not any(
            other_rank > rank and 2 * len(positions & other_positions) > len(positions)
            for other_positions, other_rank in matches
        )
    ]
    grant_spans = [
        positions
        for positions, score in unsuppressed_matches
        if score[3] != ALL_RIGHTS_RESERVED
    ]
    near_grant_positions = {
        i
        for positions in grant_spans
        for i in range(min(positions) - 51, max(positions) + 52)
    }
    names = " ".join(score[3] for _, score in unsuppressed_matches)
    scores = [
        score
        for positions, score in unsuppressed_matches
        if not (
            score[3] == ALL_RIGHTS_RESERVED
            and positions & near_grant_positions
            or re.search(f"(^| ){score[3]}-[0-9]", names)
        )
    ]
    if not scores:
        return None, None, [], None
    strictest_terms, (dice, _, _, best_license) = LICENSE_CATEGORIES[
        max(score[2] for score in scores)
    ], max(scores)
    return (
        best_license,
        pytest.approx(dice / 100),
        sorted({score[3] for score in scores}),
        strictest_terms,
    )


def run_scan(spark, texts, *options):
    return [
        tuple(row)
        for row in scan_licenses(documents(spark, list(enumerate(texts))), *options)[
            RESULT_COLUMNS
        ].collect()
    ]


def longest_template_text(name):
    return max(
        (template.text for template in COMMON_LICENSES if template.license == name),
        key=len,
    )


def test_every_template_matches_its_own_license(spark):
    rows = [(i, template.text) for i, template in enumerate(COMMON_LICENSES)]
    expected = Counter(
        (i, template.license, 1.0) for i, template in enumerate(COMMON_LICENSES)
    )
    assert (
        collect_checked_results(
            scan_licenses(documents(spark, rows)), "doc_id", "license", "dice"
        )
        == expected
    )


def test_detects_notices_and_headers_embedded_in_text(spark):
    header = (
        longest_template_text("BSD-3-Clause")
        .replace("the copyright holder", "Example Ltd")
        .replace("\n", "\n * ")
    )
    cases = [
        (
            f"/* Copyright Example Ltd\n *\n * {header}\n */\n\n{generate_text(1, 400)}",
            "BSD-3-Clause",
            "permissive",
        ),
        (
            f"{generate_text(2, 40)}\nRELEASED under the  MIT licence!\n{generate_text(3, 40)}",
            "MIT",
            "permissive",
        ),
        (
            f"{generate_text(4, 40)}. Copyright Example Ltd. All rights reserved. {generate_text(5, 9)}",
            ALL_RIGHTS_RESERVED,
            "restricted",
        ),
        (
            "Licensed under CC BY-SA 4.0.\nDistributed under the MIT License.",
            "CC-BY-SA-4.0",
            "share-alike",
        ),
        ("Released under the Example License.", None, None),
        (
            "She was released under the terms of her parole, with all rights restored.",
            None,
            None,
        ),
    ]
    rows = [*((i, text) for i, (text, _, _) in enumerate(cases)), *edge_case_rows()]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert [row.terms for row in actual] == [terms for _, _, terms in cases] + [
        None
    ] * len(edge_case_rows())
    assert all(name in row.licenses for row, (_, name, _) in zip(actual, cases) if name)
    assert all(
        (row.license, row.dice, row.licenses) == (None, None, [])
        for row in actual
        if not row.terms
    )


def test_detects_embedded_line_wrapped_licenses_without_matching_similar_ones(spark):
    rows = [
        (i, fill(f"{generate_text(1, 150)} {t.text} {generate_text(2, 150)}", 60))
        for i, t in enumerate(COMMON_LICENSES)
    ]
    expected = [
        ([template.license], template.terms, 1.0) for template in COMMON_LICENSES
    ]
    assert [
        (row.licenses, row.terms, row.dice)
        for row in scan_licenses(documents(spark, rows)).collect()
    ] == expected


def test_detects_inline_edited_and_adjacent_licenses(spark):
    gpl = longest_template_text("GPL-3.0")
    bsd = longest_template_text("BSD-3-Clause").replace(
        "the copyright holder", "Example Ltd"
    )
    cases = [
        ("Copyright (c) 2024 Example Ltd, all rights reserved.", [ALL_RIGHTS_RESERVED]),
        (
            f"{generate_text(1, 90)}\n{gpl.replace('This program', 'Example')}\n{generate_text(2, 90)}",
            ["GPL-3.0"],
        ),
        (
            f"{generate_text(3, 90)} {' '.join(bsd.split())} {generate_text(4, 90)}",
            ["BSD-3-Clause"],
        ),
        (
            f"{generate_text(5, 9)} licensed under CC BY 4.0 released under the MIT licence {generate_text(6, 9)}",
            ["CC-BY-4.0", "MIT"],
        ),
        (
            f"{generate_text(7, 9)} this work is licensed under the Example License {generate_text(8, 9)}",
            [],
        ),
        ("all rights reserved " * 2000, [ALL_RIGHTS_RESERVED]),
    ]
    actual = run_scan(spark, [text for text, _ in cases])
    assert [row[2] for row in actual] == [names for _, names in cases]
    assert actual == [reference_scan(text) for text, _ in cases]


def test_ignores_all_rights_reserved_near_a_license_and_does_not_guess_versions(spark):
    copyright_notice = "Copyright (c) 2024 Example Ltd.\nAll rights reserved.\n\n"
    bsd = longest_template_text("BSD-3-Clause").replace(
        "the copyright holder", "the University"
    )
    cc_notice = "This work is licensed under a Creative Commons Attribution-NonCommercial {} License.".format
    cases = {
        copyright_notice + bsd: (["BSD-3-Clause"], "permissive"),
        copyright_notice
        + re.sub("[0-9][.]", "-", bsd): (["BSD-3-Clause"], "permissive"),
        f"{copyright_notice}{longest_template_text('BSD-2-Clause')}\n\n{generate_text(1, 90)}": (
            ["BSD-2-Clause"],
            "permissive",
        ),
        f"Released under the MIT License. {generate_text(2, 60)} {copyright_notice}": (
            [ALL_RIGHTS_RESERVED, "MIT"],
            "restricted",
        ),
        "Licensed under the GNU General Public License.": (["GPL"], "share-alike"),
        f"Licensed under the GNU General Public License. {longest_template_text('GPL-2.0')}": (
            ["GPL-2.0"],
            "share-alike",
        ),
        longest_template_text("GPL-3.0").replace("version 3", "version 7"): (
            ["GPL"],
            "share-alike",
        ),
        "Licensed under CC BY-NC-SA 3.0": (["CC-BY-NC-SA-3.0"], "restricted"),
        "Licensed under CC BY-NC-SA 5.0": (["CC-BY-NC-SA"], "restricted"),
        cc_notice("3.0 Unported"): (["CC-BY-NC-3.0"], "restricted"),
        cc_notice("3.0 United States"): (["CC-BY-NC-3.0"], "restricted"),
        cc_notice("2.5").replace("NonCommercial", "Non-Commercial-Share Alike"): (
            ["CC-BY-NC-SA-2.5"],
            "restricted",
        ),
        "// SPDX-License-Identifier: LGPL-2.0": (["LGPL-2.0"], "share-alike"),
        "SPDX-License-Identifier:": ([], None),
        f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n{generate_text(3, 900)}": (
            ["LGPL-3.0"],
            "share-alike",
        ),
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{generate_text(4, 900)}": (
            ["CC0-1.0"],
            "permissive",
        ),
    }
    actual = run_scan(spark, cases)
    assert [row[2:] for row in actual] == list(cases.values())
    assert actual == [reference_scan(text) for text in cases]


def test_ties_prefer_longer_then_stricter_then_later_template(spark):
    template_specs = {
        "A": ("permissive", 12),
        "B": ("restricted", 9),
        "C": ("permissive", 9),
        "D": ("permissive", 9),
    }
    templates = [
        LicenseTemplate(name, terms, generate_text(ord(name), size))
        for name, (terms, size) in template_specs.items()
    ]
    texts = [
        " ".join(template.text for template in templates[start:]) for start in range(3)
    ]
    actual = run_scan(spark, texts, templates)
    assert [row[0] for row in actual] == ["A", "B", "D"] and actual == [
        reference_scan(text, templates) for text in texts
    ]


def test_size_pruning_does_not_drop_matches(spark):
    templates = [
        LicenseTemplate(f"L{size}", "permissive", generate_text(1, size))
        for size in (1, 5, 21, 60)
    ]
    texts = [
        replace_random_words(generate_text(1, size), size, size % 3)
        for size in range(2, 130)
    ]
    assert run_scan(spark, texts, templates, 75) == [
        reference_scan(text, templates, 75) for text in texts
    ]


def test_handles_empty_documents_and_templates(spark):
    assert not collect_checked_results(scan_licenses(documents(spark, [])), "license")
    assert collect_checked_results(
        scan_licenses(documents(spark, [(1, "All rights reserved.")]), []), "license"
    ) == {(None,): 1}


def test_sample_documents_match_brute_force(spark, tiny):
    expected = {
        doc_id: reference_scan(text)
        for doc_id, text in sample_rows(tiny, "documents", "doc_id", "text")
    }
    assert {
        row.doc_id: row[1:] for row in license_scan(spark, tiny).collect()
    } == expected
