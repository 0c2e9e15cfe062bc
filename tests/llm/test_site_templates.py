"""Tests for main text extraction on synthetic pages: site template detection and markup-based boilerplate removal."""

from __future__ import annotations

import random
import re
from collections import Counter
from html import unescape

import pytest

from leadmill.llm.page_blocks import PageParser
from leadmill.llm.queries import html_extraction
from leadmill.llm.site_templates import extract_main_text
from tests.llm.corpus import (
    collect_rows,
    documents,
    generate_text,
    collect_checked_results,
    sample_rows,
)


def pages(spark, rows):
    return documents(spark, rows, "page_id long, url string, html string, text string")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>un<b>bro</b>ken &amp;lt;\n &eacute;<br>next<p>last",
            "unbroken &lt; é next last",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c -->a<template>b</template>",
            "a",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f<button>b</button></form><footer>f",
            "a",
        ),
        (
            '<div class="top-ad">x</div><div id="cookieNotice">y</div><div class="read">a</div><p hidden>z',
            "a",
        ),
        (
            "<div>stray</div><article><header><h1>Title</h1>by someone</header><p>a</p></article>",
            "Title a",
        ),
        (
            '<article><p>a</p></article><div class="comments"><article><h1>x</h1><p>a long remark</article></div>',
            "a",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>body</p><div class="sidebar">s</div></div></form>',
            "T body",
        ),
        (
            '<ul><li><a href="/">Home</a><li>an item</ul><p><a href="/">a link</a>',
            "an item a link",
        ),
        ('<nav>n</nav><div class="ad">only an advert</div><article></article>', ""),
        (
            "<div>x</div><div><div><h1>Title</h1></div><p>most of the text</div><div><p>remark",
            "Title most of the text remark",
        ),
        (
            '<article><p>a</p><ul><li><a href="/">More</a><li>b <a href="/">a source</a></ul></article>',
            "a b a source",
        ),
        ("<table><tr><td>a<td>b</table>c", "a b c"),
        pytest.param("<div>a" * 30_000, " ".join("a" * 30_000), id="deep"),
        ("", ""),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert PageParser().parse(html).main_text() == text


@pytest.mark.parametrize("share", [10, 25, 60, 95])
@pytest.mark.parametrize(
    "layout",
    [
        "<main><section><h1>T</h1><p>{}</p></section><section><h2>U</h2><p>{}</p></section></main>",
        "<div><h1>T</h1><p>{}</p></div><div>U<br>{}</div>",
        '<h1>T</h1><div class="post-intro">{}</div><h2>U</h2><div>{}</div>',
        '<div class="content"><h1>T</h1><p>{}</p></div><ul><li>U<li>{}</ul>',
        "<main><article><h1>T</h1><p>{}</p></article><section><h2>U</h2>{}</section></main>",
        "<h1>T</h1><div>{}</div><article><h2>U</h2><p>{}</p></article>",
    ],
)
def test_keeps_every_section_regardless_of_text_share(layout, share):
    first_section = generate_text(1, share)
    second_section = generate_text(2, 100 - share)
    html = f'<nav>n</nav>{layout.format(first_section, second_section)}<div class="comments"><p>c</p></div>'
    assert (
        PageParser().parse(html).main_text() == f"T {first_section} U {second_section}"
    )


@pytest.mark.parametrize("remark_words", [1, 500])
@pytest.mark.parametrize(
    "html",
    [
        '<article class="post tag-social"><h1>T</h1><p>a</p><p>b</p></article>',
        '<article class="post comments-open"><h1>T</h1><p>a b</p></article>',
        '<article class="social"><p>T a b</p></article>',
        '<div class="has-sidebar"><article><h1>T</h1><p>a b</p></article></div>',
        '<div class="sidebar-left"><article><h1>T</h1><p>a b</p></article><div class="sidebar">x</div></div>',
        '<h1>T</h1><div class="widget"><article><p>a b</p></article></div>',
        '<div class="site has-sticky-header"><main><article><h1>T</h1><p>a b</p></article></main></div>',
        '<div class="header-fixed"><header><h1>Site</h1></header><main><h1>T</h1><p>a b</p></main></div>',
        '<form><div class="content-sidebar"><p>T a</p><p>b</p></div></form>',
        '<article><h1>T</h1><section id="discussion">a</section><section id="related-work">b</section></article>',
        '<article><h1>T</h1><h2 id="comments">a</h2><p class="ad-hoc">b<div class="share-buttons">x</div></article>',
        "<article><h1>T</h1><section><header><h2>a</h2></header><p>b</p></section></article>",
        '<article><h1>T</h1><pre><span class="hljs-comment">a</span> <span class="comment">b</span></pre></article>',
        '<article><h1>T</h1><table><tr><td><a href="/a">a</a><td>b</table><div id="comments">x</div></article>',
        '<article><h1>T</h1><p>a b</p><div><a href="/1">Previous</a> <a href="/3">Next</a></div></article>',
        '<article><h1>T</h1><p>a b</p><p><a href="/1">Previous</a> | <a href="/3">Next</a></p></article>',
        "<p>Welcome</p><article><h1>T</h1><p>a b</p></article><div><h3>More</h3><p>x</p></div><p>Copyright</p>",
        '<article><h1>T</h1><p>a b</p></article><article><h2><a href="/2">Another</a></h2><p>x</p></article>',
        '<h1>T</h1><p>a</p><div class="related"><article><p>x</p></article></div><p>b</p>',
        "<h1>T</h1><p>a</p><article></article><p>b</p>",
        "<article><h1>T</h1></article><div><p>a b</p></div>",
    ],
)
def test_extracts_only_the_full_article_regardless_of_comment_length(
    html, remark_words
):
    page = f'{html}<div class="comments"><article><p>{generate_text(1, remark_words)}</p></article></div>'
    assert PageParser().parse(page).main_text() == "T a b"


def test_template_removal_matches_per_host_block_counts(spark):
    # For each block kind: its markup, and the minimum count and percentage of a host's pages that make it a template.
    block_specs = {
        "body": ("<p>{}</p>", 8, 80),
        "doubtful": ('<p class="related-note">{}</p>', 3, 40),
    }
    block_specs["unmarked"] = "<div>{}</div>", 3, 40
    rng = random.Random(5)
    rows = []
    expected = Counter()
    for host in range(40):
        kinds = ["unmarked"] if host % 2 else ["body", "doubtful"]
        block_probs = {
            (rng.choice(kinds), generate_text(seed, 6)): rng.random() ** 0.5
            for seed in range(8)
        }
        site_pages = [
            [block for block in block_probs if rng.random() < block_probs[block]]
            for _ in range(rng.randint(1, 20))
        ]
        block_counts = Counter(block for blocks in site_pages for block in blocks)
        thresholds = {
            kind: max(min_pages, min_percent * len(site_pages) / 100)
            for kind, (_, min_pages, min_percent) in block_specs.items()
        }
        for page_index, blocks in enumerate(site_pages):
            html = f"<p>story {page_index}</p>" + "".join(
                block_specs[kind][0].format(text) for kind, text in blocks
            )
            rows.append(
                (
                    len(rows),
                    f"http://h{host}.test/",
                    html if host % 2 else f"<article>{html}</article>",
                    "",
                )
            )
            kept_texts = (
                text
                for kind, text in blocks
                if block_counts[kind, text] < thresholds[kind]
            )
            expected[rows[-1][0], " ".join([f"story {page_index}", *kept_texts])] += 1
    assert (
        collect_checked_results(
            extract_main_text(pages(spark, rows)), "page_id", "text"
        )
        == expected
    )


def test_removes_unmarked_subtrees_only_on_hosts_that_repeat_them(spark):
    def make_unmarked_html(body):
        return f"<div><div>Welcome <i>home</i></div><div><p>{body} <b>the</b> end</p></div></div><p>Small print"

    def make_article_html(*paragraphs):
        return f"<article><p>{'<p>'.join(paragraphs)}</article>"

    format_full_text = "Welcome home {} the end Small print".format
    long_text = generate_text(1, 50_000)
    cases = [
        *(
            (
                f"https://A.test:8/{n}",
                make_unmarked_html(f"story {n}"),
                f"story {n} the end",
            )
            for n in range(4)
        ),
        ("http://a.test/long", make_unmarked_html(long_text), f"{long_text} the end"),
        ("http://a.test/bare", "<p>Small print", ""),
        *(
            (f"http://small.test/{n}", make_unmarked_html(n), format_full_text(n))
            for n in range(2)
        ),
        *[("http://copies.test/", make_unmarked_html("same"), format_full_text("same"))]
        * 9,
        *((None, make_unmarked_html(n), format_full_text(n)) for n in range(4)),
        *(
            (
                f"http://news.test/{n}",
                make_article_html(f"news {n}", "Tell a friend"),
                f"news {n}",
            )
            for n in range(9)
        ),
        *(
            (
                f"http://blog.test/{n}",
                make_article_html(f"post {n}", "A motto"),
                f"post {n} A motto",
            )
            for n in range(4)
        ),
        ("http://a.test/null", None, ""),
        ("", "", ""),
    ]
    rows = [
        (i % 7 or None, url, html, "replaced") for i, (url, html, _) in enumerate(cases)
    ]
    expected = Counter(
        (i % 7 or None, url, text) for i, (url, _, text) in enumerate(cases)
    )
    assert (
        collect_checked_results(
            extract_main_text(pages(spark, rows)), "page_id", "url", "text"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_checked_results(extract_main_text(pages(spark, [])), "text")


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    expected = Counter()
    for page_id, url, html in sample_rows(folder, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert collect_rows(html_extraction(spark, folder)) == expected
