"""Tests for the HTML outline parser on malformed markup and against the standard library's parser."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.functions.markup import (
    PageOutlineParser,
    ElementSelector,
    outline_batches,
)
from tests.brute_force import TreeBuilder

TAGS = ("div", "span", "section", "grid-cell")
SELECTION = ElementSelector(
    frozenset(("a", "li", "p", "td", *TAGS)), frozenset(("wanted",)), "/profile/", 3
)


def read(page):
    """Return the page outline, replacing each element's body offset and length with its text."""
    *head, body, elements = PageOutlineParser(SELECTION).outline(page)
    return (
        *head,
        body,
        [
            (*fields, body[start : start + length], ancestors)
            for *fields, start, length, ancestors in elements
        ],
    )


def extract_texts(page):
    return [(element[2], element[5]) for element in read(page)[3]]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("a<b>b</b>\n c&nbsp;&amp;lt; &eacute;&#x41;", "a b c &lt; éA"),
        ("a<!-- <p>no</p> -->b<!-->c", "a b c"),
        ("<SCRIPT>if (a < b) x = '<p>no</p>'</SCRIPT >a<style>p>b{}</style>", "a"),
        ("<img alt=\"1 > 0\"><i title='<p>'>a</i>", "a"),
        ("1 < 2 <3", "1 < 2 <3"),
        ("<textarea><b>kept</b></textarea>", "<b>kept</b>"),
        ("a<!-- never closed <p>b", "a"),
        ("a<script>never closed", "a"),
        ("", ""),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};",
            "A \N{REPLACEMENT CHARACTER}",
            id="endless numbers",
        ),
    ],
)
def test_extracts_body_text(page, expected):
    assert read(page)[2] == expected


def test_only_head_title_is_excluded_from_body_text():
    page = (
        "<head><title> A &amp; <b> </title></head><body>x<svg><title>icon</title></svg>"
    )
    assert read(page)[:3] == ("A & <b>", "A & <b>", "x icon")


def test_missing_end_tags_are_implied_and_unmatched_end_tags_are_ignored():
    assert extract_texts("<ul><li>a<ul><li>b</ul>c<li>d</ul>e") == [
        ("li", "a b c"),
        ("li", "b"),
        ("li", "d"),
    ]
    assert extract_texts("<p>a<p>b<div>c</span>d</div>") == [
        ("p", "a"),
        ("p", "b"),
        ("div", "c d"),
    ]
    assert extract_texts("<div><span>a</div>b") == [("div", "a"), ("span", "a")]
    assert extract_texts("<table><tr><td>a<td>b<tr><td>c</table>") == [
        ("td", "a"),
        ("td", "b"),
        ("td", "c"),
    ]
    assert extract_texts('<br class="wanted">a') == [("br", "")]


def test_parses_attribute_syntax_variants():
    page = "<A HREF=/x CLASS='b\nc'>1</A><a data-href=no href = \"?a&copy=1&amp;b&#61;2\" href=no>2</a><a>3</a>"
    assert [element[3:5] for element in read(page)[3]] == [
        (" b c ", "/x"),
        ("  ", "?a&copy=1&b=2"),
        ("  ", None),
    ]


def test_matching_links_list_their_nearest_ancestors():
    elements = read(
        '<main>m<nav>n<h3><b><a href="/profile/x">x</a></b></h3></nav></main>'
    )[3]
    assert [elements[index][2] for index in elements[-1][6]] == ["b", "h3", "nav"]
    elements = read('top <a href="/profile/x">x</a>')[3]
    assert [elements[index][5] for index in elements[-1][6]] == ["top x", "top x"]


def test_deep_nesting():
    assert extract_texts("<b>" * 5000 + "<p>x</p>" + "</b>" * 5000) == [("p", "x")]


@pytest.mark.parametrize("tag", ["iframe", "noembed", "noframes", "XMP"])
def test_raw_text_is_not_parsed_as_elements(tag):
    page = f'<p>a<{tag}><a href="/profile/x">&amp;</a></{tag}>b'
    assert extract_texts(page) == [("p", 'a <a href="/profile/x">&amp;</a> b')]


def test_template_content_is_ignored():
    page = '<p>a<template><a href="/profile/x">x</a><Template id=t></p></template>y</template>b</template><p>c'
    assert extract_texts(page) == [("p", "a b"), ("p", "c")]


def test_outline_size_is_linear_in_page_size_with_unclosed_cells():
    page = "<grid-cell>some text" * 6000
    (outline,) = outline_batches([pa.record_batch({"body": [page]})], "body", SELECTION)
    assert outline.nbytes < 5 * len(page)
    assert outline["elements"][0][0]["text_length"].as_py() == len(
        " ".join(["some text"] * 6000)
    )


html_fragments = st.recursive(
    st.sampled_from(
        [
            "a",
            " b\n",
            "&lt;c&gt;",
            "&nbsp;",
            "<br>",
            "<!-- <div> -->",
            "<script>'</div>'</script>",
        ]
    ),
    lambda child_strategy: st.builds(
        lambda tag, children: f'<{tag} title="a>b">{"".join(children)}</{tag}>',
        st.sampled_from(TAGS),
        st.lists(child_strategy, max_size=4),
    ),
)


@given(html_fragments)
@settings(deadline=None, derandomize=True, database=None)
def test_well_formed_markup_parsing_matches_standard_library(page):
    root = TreeBuilder(page).root
    expected = [
        (
            element.tag,
            element.text,
            sum(descendant.tag in TAGS for descendant in element.descendants()),
        )
        for element in root.descendants()
        if element.tag in TAGS
    ]
    _, _, body_text, elements = read(page)
    assert body_text == root.text
    assert [(element[2], element[5], element[1]) for element in elements] == expected
