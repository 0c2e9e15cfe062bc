"""Extract the main text of web pages by removing boilerplate that recurs across each site's pages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.frames import aggregate, add_columns, lookup, project
from leadmill.functions import urls
from leadmill.llm.arrays import batches_to_rows
from leadmill.llm.page_blocks import PageParser, text_hash
from leadmill.llm.rows import PassthroughTable
from leadmill.llm.scratch import ScratchDirectory, materialize_parquet
from leadmill.llm.tasks import map_partition_rows

_HOST = f"coalesce({urls.extract_host('url')}, '')"
_HTML = "make_valid_utf8(coalesce(html, ''))"


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and percentage of a host's distinct pages that must contain a subtree for it to be template.

    The higher ``article_*`` thresholds apply inside an element marked as the article, where authors do repeat
    themselves, unless the subtree's name suggests that it is boilerplate.
    """

    pages: int = 3
    percent: int = 40
    article_pages: int = 8
    article_percent: int = 80


def _extract_subtree_hashes(pages: Iterator[tuple]) -> Iterator[tuple]:
    parser = PageParser()
    for host, html in pages:
        page = parser.parse(html)
        yield host, text_hash(page.main_text()), sorted(
            {(subtree.hash, subtree.in_article) for subtree in page.subtrees}
        )


def _extract_main_texts(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    parser = PageParser()
    batch = pa.record_batch({"html": htmls, "template": templates})
    texts = (
        parser.parse(html).main_text(set(template or ()))
        for html, template in batches_to_rows([batch], "html", "template")
    )
    return pa.array(texts, pa.string())


def learn_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Count subtree hashes per ``host`` over all pages (``url``, ``html``) and return each host's ``template``.

    Pages are deduplicated by main text, so copies of an article are not mistaken for a template. Pages
    without a host are ignored. Regardless of a host's page count, its template size is bounded by the
    subtree count of its largest page divided by the required fraction of pages.
    """
    host_pages_df = project(pages, host=_HOST, markup=_HTML).filter("host <> ''")
    schema = "host string, content long, subtrees array<struct<subtree: long, in_article: boolean>>"
    with ScratchDirectory(pages.sparkSession) as scratch:
        page_hashes_df = map_partition_rows(
            host_pages_df, _extract_subtree_hashes, schema
        )
        distinct_pages_df = scratch.store(
            aggregate(page_hashes_df, ["host", "content"], subtrees="min(subtrees)")
        )
        subtrees_df = project(distinct_pages_df, "host", "inline(subtrees)")
        counts_df = aggregate(
            subtrees_df, ["host", "subtree", "in_article"], pages="count(*)"
        )
        counts_df = counts_df.filter(
            f"pages >= if(in_article, {thresholds.article_pages}, {thresholds.pages})"
        )
        counts_df = lookup(
            counts_df,
            aggregate(distinct_pages_df, ["host"], host_pages="count(*)"),
            ["host"],
            "inner",
        )
        min_percent_expr = (
            f"if(in_article, {thresholds.article_percent}, {thresholds.percent})"
        )
        recurring_df = counts_df.filter(
            f"100 * pages >= {min_percent_expr} * host_pages"
        )
        return materialize_parquet(
            aggregate(
                recurring_df, ["host"], template="sort_array(collect_list(subtree))"
            ).hint("rebalance")
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's main ``text`` with its host's template removed. Templates are learned from ``pages`` by default.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page
    order with a single space. Boilerplate identified from the markup is also removed (see ``page_signs``).

    Null or empty html produces an empty text, and pages are never truncated by length or depth. A page
    with a null url has no template. Ids are ignored, and duplicate rows get the same text. Empty input
    produces no rows. Other columns are preserved, except that an existing ``text`` column is replaced.
    """
    templates = learn_site_templates(pages) if templates is None else templates
    table = PassthroughTable(pages, "url", "html")
    joined_df = lookup(add_columns(table.rows, host=_HOST), templates, ["host"])
    extract_udf = F.arrow_udf(_extract_main_texts, "string")
    return table.result(
        joined_df.withColumn("text", extract_udf(F.expr(_HTML), "template")),
        text="text",
    )
