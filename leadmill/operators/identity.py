"""Company entity resolution: cluster by shared domains and pages, and resolve email alias chains.

Both algorithms need a number of iterations logarithmic in the length of the longest chain. Each
iteration is checkpointed to the shared folder to truncate its lineage and survive executor loss.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from leadmill.frames import aggregate, add_columns, lookup, project, union
from leadmill.functions.urls import company_key
from leadmill.runtime import materialize
from leadmill.skew import salted_lookup


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has columns ``high`` and ``low`` with ``high > low``. This is the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It uses only min aggregations and joins, so adjacency lists are never collected.
    ``checkpoint`` materializes the edges of each iteration, and the result reads from the last checkpoint.
    """
    edges = checkpoint(edges)
    while True:
        # Large star: replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any.
        min_neighbours = aggregate(
            project(edges, _via="high", _next="low"), ["_via"], _next="min(_next)"
        )
        edges = project(
            lookup(add_columns(edges, _via="low"), min_neighbours, ["_via"]),
            "high",
            low="coalesce(_next, low)",
            moved="_next IS NOT NULL",
        )
        # Small star: connect all of a node's smaller neighbours to the smallest of them.
        edges = project(
            lookup(edges, aggregate(edges, ["high"], _least="min(low)"), ["high"]),
            high="if(low = _least, high, low)",
            low="_least",
            moved="moved OR low <> _least",
        )
        edges = checkpoint(aggregate(edges, ["high", "low"], moved="bool_or(moved)"))
        if edges.filter("moved").isEmpty():
            return project(edges, node="high", root="low")


def cluster_companies(companies: DataFrame) -> DataFrame:
    """Cluster conformed rows that share a domain or company page. Requires a ``domain`` column.

    The graph includes only domains that share a page with another domain, so its size scales with
    the number of rebrands rather than the number of rows.
    """
    df = materialize(
        project(
            companies,
            "source",
            "source_rank",
            "ord",
            "domain",
            page=company_key("linkedin_url"),
        )
    )
    page_domains = project(df, "page", "domain").dropna().distinct()
    anchors = aggregate(page_domains, ["page"], anchor="min(domain)")
    edges = lookup(page_domains, anchors, ["page"]).filter("domain > anchor")
    roots = connected_components(project(edges, high="domain", low="anchor"))

    df = materialize(
        add_columns(
            salted_lookup(df, anchors, ["page"]), node="coalesce(domain, anchor)"
        )
    )
    # Domains never contain a slash, so the fallback IDs cannot collide with them.
    cluster_id = "coalesce(root, node, concat('page/', page), concat(source, '/', ord))"
    df = materialize(
        project(
            salted_lookup(df, roots, ["node"]),
            "source",
            "source_rank",
            "ord",
            cluster=cluster_id,
        )
    )
    clusters = aggregate(
        df,
        ["cluster"],
        head="min(struct(source_rank, ord, source))",
        cluster_size="count(*)",
    )
    return project(
        salted_lookup(df, clusters, ["cluster"]),
        "source",
        "ord",
        "head.source AS cluster_source",
        "head.ord AS cluster_ord",
        "cluster_size",
    )


def compute_alias_closure(edges: DataFrame) -> DataFrame:
    """Return every ``company_domain`` reachable from each ``email_domain``, with the minimum ``hops``.

    Each iteration doubles the path length covered. It extends the longest known paths by one edge, then
    joins only the newly reached pairs to all known paths. This avoids repeatedly traversing the cycles
    around a high-degree domain.
    """
    endpoints = ["email_domain", "company_domain"]
    is_not_self_loop = "email_domain <> company_domain"

    def join_paths(left: DataFrame, right: DataFrame) -> DataFrame:
        prefixes = project(left, "email_domain", _via="company_domain", _before="hops")
        joined = lookup(
            prefixes,
            project(right, "company_domain", "hops", _via="email_domain"),
            ["_via"],
            "inner",
        )
        return project(
            joined.filter(is_not_self_loop), *endpoints, hops="_before + hops"
        )

    paths = materialize(add_columns(edges.filter(is_not_self_loop), hops="1"))
    covered_hops = 1
    one_hop_paths = paths
    while True:
        extended_paths = join_paths(
            paths.filter(f"hops = {covered_hops}"), one_hop_paths
        )
        new_paths = materialize(
            aggregate(extended_paths, endpoints, hops="min(hops)").join(
                paths, endpoints, "left_anti"
            )
        )
        if new_paths.isEmpty():
            return paths
        paths = materialize(
            aggregate(
                union([paths, new_paths, join_paths(new_paths, paths)]),
                endpoints,
                hops="min(hops)",
            )
        )
        covered_hops = 2 * covered_hops + 1
