"""Tests comparing graph algorithms and fuzzy name matching with brute-force references."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa

from leadmill.operators import identity, research
from tests.support import collect_sorted


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(zip(*rows, strict=True)), names=columns))


def shortest_path_lengths(start, edges):
    """Return the minimum hop count from the start node to every reachable node."""
    distances, frontier = {start: 0}, {start}
    for hops in itertools.count(1):
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, hops)


def test_connected_components_with_long_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    pairs = [*itertools.pairwise(chain), *((250, leaf) for leaf in range(200, 300))]
    pairs += [rng.sample(range(400, 500), 2) for _ in range(60)]
    edges = [(max(pair), min(pair)) for pair in pairs if len(set(pair)) == 2]
    undirected_edges = edges + [(low, high) for high, low in edges]
    roots = {
        node: min(shortest_path_lengths(node, undirected_edges))
        for node, _ in undirected_edges
    }
    components_df = identity.connected_components(table(spark, edges, "high", "low"))
    assert collect_sorted(components_df, "node", "root") == sorted(
        item for item in roots.items() if item[0] != item[1]
    )


def test_alias_closure_with_chains_branches_and_cycles(spark):
    rng = random.Random(4)
    edges = {*itertools.pairwise(range(20)), (3, 9), (7, 7), (30, 31), (31, 30)}
    edges |= {(rng.randrange(40, 60), rng.randrange(40, 60)) for _ in range(30)}
    expected = [
        (start, end, hops)
        for start in {src for src, _ in edges}
        for end, hops in shortest_path_lengths(start, edges).items()
        if hops
    ]
    closure_df = identity.compute_alias_closure(
        table(spark, edges, "email_domain", "company_domain")
    )
    assert sorted(map(tuple, closure_df.collect())) == sorted(expected)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_suggest_companies_finds_all_names_within_edit_distance_one(spark):
    rng = random.Random(6)

    def generate_names(count):
        short_names = [
            "".join(rng.choices("aaAbé1 -", k=rng.randrange(6))) for _ in range(count)
        ]
        return [
            *short_names,
            None,
            *("x" * length + suffix for length in (62, 63, 64) for suffix in ("", "y")),
        ]

    def normalize(name):
        return re.sub(r"[\W_]", "", (name or "").lower())

    companies = [
        (f"d{ordinal:03}.test", name) for ordinal, name in enumerate(generate_names(60))
    ]
    findings = list(enumerate(generate_names(80)))
    expected = []
    for ordinal, query in findings:
        ranked = sorted(
            (edit_distance(normalize(query), normalize(name)), domain)
            for domain, name in companies
            if normalize(name)
        )
        matches = [
            candidate for candidate in ranked if candidate[0] <= 1 and normalize(query)
        ]
        expected.append(
            (ordinal, *(matches[0] if matches else (None, None)), len(matches))
        )
    suggestions_df = research.suggest_companies(
        table(spark, findings, "ord", "company_name"),
        table(spark, companies, "domain", "company_name"),
    )
    assert (
        collect_sorted(
            suggestions_df, "ord", "distance", "suggested_domain", "candidate_count"
        )
        == expected
    )
