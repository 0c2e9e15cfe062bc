"""Tests for root domain extraction, with the suffix list either inlined in the plan or joined as a table."""

from __future__ import annotations

import pytest

from leadmill.operators.domains import SuffixList
from tests.support import SUFFIX_RULES, get_executed_plan, frame

EXPECTED_DOMAINS = {
    " HTTPS://WWW.Acme.TEST/a?b=c.test ": "acme.test",
    "ana@mail.acme.co.test": "acme.co.test",
    "//guest:x@y@acme.test.:8443#z@other.test": "acme.test",
    "shop.pagehost.test": "pagehost.test",
    "www.bücher.test": "bücher.test",
    "a.b.north.wild.test": "b.north.wild.test",
    "a.ok.wild.test": "ok.wild.test",
    "x.a.north.deep.test": "x.a.north.deep.test",
    "x.b.north.deep.test": "deep.test",
    "wild.test": "wild.test",
    "north.wild.test": None,
    "co.test": None,
    "www..test": None,
    "acme.unknown": None,
    "10.0.0.1": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize(("max_inline_rules", "joins"), [(100, False), (2, True)])
def test_extracts_root_domains(spark, max_inline_rules, joins):
    rules_df = frame(
        spark,
        "suffix_rules",
        [*SUFFIX_RULES, {"suffix_rule": "a.*.deep.test", "section": "icann"}],
    )
    websites_df = frame(
        spark, "registry_raw", [{"website": website} for website in EXPECTED_DOMAINS]
    )
    domains_df = SuffixList(rules_df, max_inline_rules).add_root_domains(
        websites_df, domain="website"
    )
    assert domains_df.columns == [*websites_df.columns, "domain"]
    assert dict(domains_df.select("website", "domain").collect()) == EXPECTED_DOMAINS
    assert ("Join" in get_executed_plan(domains_df)) == joins


def test_root_domain_is_null_without_suffix_rules(spark):
    websites_df = frame(spark, "registry_raw", [{"website": "acme.test"}])
    empty_suffix_list = SuffixList(frame(spark, "suffix_rules", []))
    assert (
        empty_suffix_list.add_root_domains(websites_df, domain="website").first().domain
        is None
    )
